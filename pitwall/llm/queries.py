"""Runnable corpus jobs: each takes a session and a folder of tables and returns the result over the whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_bpe, exact_dedup, language_id, lattice_lm, packing, repeated_bytes, repeated_sentences, source_divergence, subwords, token_counts, toxicity, vector_codes, vector_search
from pitwall.llm.lineage import stored
from pitwall.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, left_out: int) -> Column:
    """Whether a document belongs to the share of one in ``parts`` that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(left_out)) == left_out


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    found = exact_dedup.find_exact_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    ranks = subwords.tokenizer_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = packing.cut_pieces(read_table(spark, folder, "documents"), ranks, SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes of every document."""
    docs = read_table(spark, folder, "documents")
    ranks = subwords.rank_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(docs, ranks, byte_bpe.learn_frequent(docs, ranks))
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    cleaned = repeated_bytes.remove_repeats(read_table(spark, folder, "documents"), 100)
    kept = F.octet_length("kept").cast("long")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - kept).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of sentences that occur earlier."""
    return repeated_sentences.remove_repeated_sentences(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector, from all others."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select("vec_id", vector_search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return vector_search.nearest(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    training = ~held_out(5, 0)
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.learn(docs.filter(training), labels.filter(training)))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    docs = read_table(spark, folder, "documents").withColumn("training", ~held_out(7, 2))
    scored = lattice_lm.score_texts(docs, lattice_lm.vocabulary_scores(tokenizer_path("piece_bpe_32k.model")))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, its markup, its address and its host."""
    letters = language_id.letter_model(read_table(spark, folder, "documents"))
    return language_id.identify(read_table(spark, folder, "pages"), letters)


def text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 4096 tokens."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        counted = token_counts.count_tokens(read_table(spark, folder, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every vector, its error, the error of all vectors with its label, and a digest of the codebooks."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select("vec_id", "label", vector_search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    codes, codebooks = vector_codes.compress(vectors, 16, 64, 2, ["label"])
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    two_digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.concat_ws("", two_digits).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source differs from the other sources of its language, and its 50 most typical terms."""
    return source_divergence.audit(read_table(spark, folder, "documents"), 30, 50)
