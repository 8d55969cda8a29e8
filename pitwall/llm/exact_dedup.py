"""Exact de-duplication that no single text can slow down.

Texts are compared by a digest of their white-space-normalised form. A digest
shared by a large part of the corpus would send all its rows to one task, so the
work is split: Misra-Gries counters run over every partition and find the digests
that may be that frequent, an exact count confirms them, and the confirmed few are
broadcast and settled where their rows lie. All other digests are shuffled; none of
them holds more than 1 / HEAVY_SHARE of the rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.lineage import cut

#: A digest is frequent when more than one row in this many has it, so there are fewer frequent digests than this.
HEAVY_SHARE = 512


def normalised(text: Column) -> Column:
    """A text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Misra-Gries summary of each partition: at most ``counters`` values with a lower bound of their count."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            found = batch.column(0).value_counts()
            held.update(dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist())))
            if len(held) > counters:
                cut_off = sorted(held.values(), reverse=True)[counters]
                held = Counter({k: n - cut_off for k, n in held.items() if n > cut_off})
        yield pa.RecordBatch.from_pydict({column: pa.array(held.keys(), pa.string()),
                                          "at_least": pa.array(held.values(), pa.int64())})

    return df.select(column).mapInArrow(summarise, f"{column} string, at_least long")


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Say for each document which copy of its text stays.

    Returns one row per input row: ``doc_id``, ``text_sha256`` of the normalised text, ``keep_id``
    (smallest doc_id with that text), ``group_size`` and ``kept``. Of rows repeated under one doc_id
    only one is kept. Null and empty texts are equal texts. A null doc_id counts as larger than any
    other. An empty table gives an empty result; other columns are ignored.
    """
    digests = cut(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("row")))
    total = digests.count()
    likely = (frequent_values(digests, "text_sha256", 2 * HEAVY_SHARE).groupBy("text_sha256")
              .agg(F.sum("at_least").alias("at_least"))
              .filter(F.col("at_least") > total / (2 * HEAVY_SHARE)).select("text_sha256"))
    order = F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row")
    frequent = (digests.join(F.broadcast(likely), "text_sha256").groupBy("text_sha256")
                .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
                .filter(F.col("group_size") > total / HEAVY_SHARE))
    frequent = F.broadcast(cut(frequent))
    in_place = digests.join(frequent, "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    shuffled = (digests.join(frequent, "text_sha256", "left_anti")
                .withColumn("first", F.min(order).over(same_text))
                .withColumn("group_size", F.count("*").over(same_text)))
    return in_place.unionByName(shuffled).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
