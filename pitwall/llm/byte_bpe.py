"""Byte-level BPE encoding and decoding of whole corpora.

Frequent pieces are merged by Spark: a higher-order fold joins the pair of byte
strings with the lowest rank again and again, looking ranks up in a literal map. The
result is a table of at most 1 / FREQUENT_SHARE pieces, which every worker gets.
Rare pieces are as many as the corpus is large, so no worker could hold them all;
they are merged where they are met.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import hash_spans, text_chunks
from pitwall.llm.subwords import split_pieces, worker_encoder

#: A piece is frequent when it makes up more than this share of all pieces of the corpus.
FREQUENT_SHARE = 2e-5
BUCKETS = 1 << 16
NO_RANK = (1 << 31) - 1


def rank_lookup(ranks: dict[bytes, int]) -> Column:
    """A literal array of small maps from hexadecimal bytes to rank; the checksum of the bytes names the map.

    Spark searches a map from its first entry on, so one map of all ranks would be slow.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % BUCKETS][token.hex().upper()] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def merge_pieces(piece: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a short piece of text, by ranked merges over its bytes. Null stays null, empty gives no ids."""
    return F.get(F.transform(F.array(rank_lookup(ranks)), lambda table: _merge(piece.cast("binary"), table)), F.lit(0))


def _merge(data: Column, table: Column) -> Column:
    def rank(token: Column) -> Column:
        return F.get(table, F.pmod(F.crc32(token), F.lit(BUCKETS)).cast("int"))[F.hex(token)]

    def merge_best(parts: Column, _step: Column) -> Column:
        pairs = F.transform(F.slice(parts, 1, F.size(parts) - 1),
                            lambda part, i: F.coalesce(rank(F.concat(part, F.get(parts, i + 1))), F.lit(NO_RANK)))
        best = F.struct(F.array_min(pairs).alias("rank"), F.array_position(pairs, F.array_min(pairs)).cast("int").alias("at"))
        return F.get(F.transform(F.array(best), lambda b: F.when(b["rank"] < NO_RANK, F.concat(
            F.slice(parts, 1, b["at"] - 1), F.array(F.concat(F.get(parts, b["at"] - 1), F.get(parts, b["at"]))),
            F.slice(parts, b["at"] + 2, F.size(parts)))).otherwise(parts)), F.lit(0))

    singles = F.transform(F.sequence(F.lit(1), F.length(data)), lambda i: F.substring(data, i, F.lit(1)))
    merged = F.aggregate(F.slice(singles, 2, F.length(data)), singles,
                         lambda parts, step: F.when(F.size(parts) > 1, merge_best(parts, step)).otherwise(parts))
    return F.when(F.length(data) == 0, F.array().cast("array<int>")).otherwise(F.transform(merged, rank))


def frequent_pieces(texts: DataFrame) -> DataFrame:
    """Pieces above FREQUENT_SHARE of the one text column, with their counts.

    A piece above that share of the corpus is above it in some chunk, so counting only those in each
    chunk misses none. A few less frequent ones come along.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
                starts = split_pieces(points, leads[offsets])
                lengths = np.diff(np.append(starts, len(points)))
                _, first, counts = np.unique(hash_spans(points, starts, lengths), return_index=True, return_counts=True)
                often = counts > FREQUENT_SHARE * len(starts)
                pieces = [points[s:s + n].tobytes().decode("utf-32-le")
                          for s, n in zip(starts[first[often]].tolist(), lengths[first[often]].tolist())]
                yield pa.RecordBatch.from_pydict({"piece": pa.array(pieces, pa.string()), "n": counts[often]})

    return texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def learn_frequent(docs: DataFrame, ranks: dict[bytes, int]) -> dict[str, list[int]]:
    """Token ids of the frequent pieces of ``docs.text``, merged by Spark. At most 1 / FREQUENT_SHARE entries."""
    most = int(1 / FREQUENT_SHARE)
    top = frequent_pieces(docs.select("text")).orderBy(F.desc("n"), "piece").limit(most)
    short = top.filter(F.octet_length("piece") <= 32).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return {r.piece: list(r.ids) for r in short.select("piece", merge_pieces(F.col("piece"), ranks).alias("ids")).collect()}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], known: dict[str, list[int]] | None = None) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``. Null and empty texts have no ids; repeated rows stay repeated."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks, known)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                ids, ends = encoder.encode(data, offsets)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[first:end], "ids": pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the bytes of ``ids``, one binary piece after the other.

    Spark looks each id up in a literal array. The pieces are joined in hexadecimal, which takes one pass over a
    text of any length; joining binary values one by one would copy the text again for each token.
    """
    tokens = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    pieces = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    return encoded.select("doc_id", "ids", F.unhex(F.array_join(F.transform("ids", lambda i: F.get(pieces, i)), "")).alias("decoded"))
