"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what is left of ``docs`` with the columns of
documents; the last returns the token ids of every piece and their place in the packed sequences.
Documents are told apart by id and text, so ids may repeat or be missing; null texts count as
empty, and extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm import exact_dedup, packing, repeated_bytes, shingle_join, subwords, toxicity
from pitwall.llm.lineage import shuffled, stored
from pitwall.llm.queries import SEQUENCE_TOKENS, tokenizer_path
from pitwall.llm.row_keys import row_key
from pitwall.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is among the chosen ones, one for each key."""
    same = Window.partitionBy("row_key").orderBy("text")
    return (docs.select(*COLUMNS, "row_key").join(shuffled(chosen.select("row_key")), "row_key", "left_semi")
            .withColumn("copy", F.row_number().over(same)).filter("copy = 1").select(COLUMNS))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not find toxic."""
    classifier = toxicity.learn(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs.select(COLUMNS), classifier).filter("score < 0.5").select(COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text. Different texts under one ``doc_id`` are judged each for itself."""
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    copies = exact_dedup.find_exact_copies(docs).filter("kept")
    return keep(docs.withColumn("row_key", row_key(digest)), copies.withColumn("row_key", row_key("text_sha256")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id."""
    return keep(docs.withColumn("row_key", row_key()), shingle_join.group_rows(docs).filter("first"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the strings of 100 bytes that start earlier. Characters cut in half go with them."""
    cleaned = repeated_bytes.remove_repeats(docs, 100, ("lang", "source"))
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    return (cleaned.select("doc_id", text.alias("text"), "lang", "source")
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document, in pieces, and where they go in sequences of 2048."""
    pieces = packing.cut_pieces(docs, subwords.tokenizer_file(tokenizer_path("byte_bpe_50k.json")), SEQUENCE_TOKENS)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    places = packing.place_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    return shuffled(places).join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
