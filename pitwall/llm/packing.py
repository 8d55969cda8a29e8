"""Pack documents of any length into training sequences of one size.

Texts become token ids; a document longer than a sequence is cut into full sequences
and a rest. How the pieces go together is decided on the histogram of their lengths,
which has one entry per length whatever the size of the corpus: lengths are placed
longest first, each into the shortest packs that have room, and only the number of
packs of each pattern is kept. Each piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.arrays import text_chunks
from pitwall.llm.lineage import cut
from pitwall.llm.subwords import worker_encoder

END_ID = 1


def cut_pieces(docs: DataFrame, ranks: dict[bytes, int], size: int, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document and one end id, cut at multiples of ``size``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    A null or empty text is the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks)
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(1)):
                ids, ends = encoder.encode(data, offsets)
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                tokens = np.diff(ends)
                pieces = -(-tokens // size)
                row = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                at = ends[row] + start
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + row)), pa.array(start), pa.array(np.minimum(tokens[row] - start, size)),
                    pa.array(tokens[row]), pa.Array.from_buffers(pa.binary(), len(row), [
                        None, pa.py_buffer((4 * np.append(at, len(ids))).astype(np.int32)), pa.py_buffer(ids)]),
                ], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns of lengths that share a sequence, each with the number of sequences that have it.

    Lengths are placed longest first, each into the shortest packs so far, or into new packs when not even
    those have room. Only the last packs that a length goes to can split a pattern in two, so there are at
    most two patterns for each length.
    """
    packs: list[tuple[int, int, int, dict[int, int]]] = []
    made = count()
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                used, _, packs_left, pattern = heappop(packs)
                taken = min(packs_left, left)
                if packs_left > taken:
                    heappush(packs, (used, next(made), packs_left - taken, pattern))
            else:
                used, taken, pattern = 0, left, {}
            heappush(packs, (used + length, next(made), taken, pattern | {length: pattern.get(length, 0) + 1}))
            left -= taken
    return [(n, pattern) for _, _, n, pattern in packs]


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there; all columns of ``pieces`` stay.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``size``). Pieces of one length are ranked
    within salted groups, so a length that most pieces share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = ["length", "salt"]
    pieces = cut(pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts))))
    counts = cut(pieces.groupBy(*group).count())
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, sequences = [], 0
    taken: dict[int, int] = defaultdict(int)
    for packs, pattern in pack_lengths(histogram, size):
        offset = 0
        for length, each in pattern.items():
            slots.append((length, taken[length], taken[length] + packs * each, packs, sequences, offset))
            taken[length] += packs * each
            offset += length * each
        sequences += packs
    slots = spark.createDataFrame(slots, "length long, low long, high long, packs long, first_sequence long, first_offset long")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (pieces.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "start")) - 1)
              .join(counts.select(*group, F.coalesce(before, F.lit(0)).alias("before")), group)
              .withColumn("rank", F.col("rank") + F.col("before")))
    slot = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(slots), "length").filter((slot >= 0) & (F.col("rank") < F.col("high")))
            .withColumn("sequence_id", F.col("first_sequence") + slot % F.col("packs"))
            .withColumn("offset", F.col("first_offset") + F.floor(slot / F.col("packs")) * F.col("length"))
            .select(*[c for c in pieces.columns if c != "salt"], "sequence_id", "offset"))
