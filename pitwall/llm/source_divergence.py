"""How far the word use of each source of a language lies from that of the other sources, and by which terms.

A term's share in a source depends only on how often it occurs there. So two sources are compared by how many
terms occur a times in one and b times in the other, not term by term. The terms of each source and count are
kept as sets of bits; the bits that two sets share are counted and weighed by the difference of both shares.
Terms that one source lacks follow from the sizes of the other's sets, without sets of their own.

Terms are numbered by frequency. The 64 terms of a word of bits then have similar counts, so that a source has
few sets in most words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.arrays import LOWER, find_words, gather_spans, text_chunks
from pitwall.llm.lineage import stored

#: ASCII characters other than letters stand between terms.
BETWEEN = np.zeros(256, bool)
BETWEEN[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
#: Bytes of text whose terms are counted together before Spark adds the counts up.
CHUNK_BYTES = 8_000_000
#: Shares are whole numbers of this fraction, and each term counts as seen this many times more.
SCALE, EXTRA = 1_000_000_000, 5


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term in every ``lang`` and ``source``; only A to Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
            for first, end, data, offsets in text_chunks(batch.column(2), CHUNK_BYTES):
                starts, lengths, rows = find_words(data, offsets, BETWEEN)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(gather_spans(LOWER[data], starts, lengths)))
                terms = words.dictionary_encode()
                n_terms = max(1, len(terms.dictionary))
                in_doc, n = np.unique(rows * n_terms + terms.indices.to_numpy(), return_counts=True)
                # Rows of one language and source share a number: that of the first of them.
                names = pc.binary_join_element_wise(*(part[first:end] for part in groups.flatten()), "\0").dictionary_encode()
                group = names.indices.to_numpy()
                leader = np.unique(group, return_index=True)[1]
                cells, at = np.unique(group[in_doc // n_terms] * n_terms + in_doc % n_terms, return_inverse=True)
                where = pa.array(leader[cells // n_terms] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(where), batch.column(1).take(where), terms.dictionary.take(pa.array(cells % n_terms)),
                     pa.array(np.bincount(at, n, len(cells)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(cells)))],
                    ["lang", "source", "term", "n", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, tokens: Column | str, terms: Column | str) -> Column:
    """Share of a term seen ``n`` times among ``tokens``, as a whole number; decimals keep the product exact."""
    seen = (F.coalesce(F.col(n) if isinstance(n, str) else n, F.lit(0)) + EXTRA).cast("decimal(20,0)")
    return F.call_function("div", seen * F.lit(SCALE).cast("decimal(10,0)"), (F.col(tokens) + EXTRA * F.col(terms)).cast("decimal(20,0)")) + 1


def compare_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for each two sources of a language, both ways round.

    With p(n) the share of a term seen n times, the sum of |p(a) - q(b)| over all terms is taken as if every term were
    absent from both sources, corrected for those that one source has, and corrected again for those in both.
    """
    levels = counts.groupBy("lang", "source", "n", "p", "absent", F.shiftright("number", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(number % 64 as int))")).alias("bits"))
    levels = stored(levels, "term-bits")
    left, right = levels.alias("l"), levels.alias("r")
    p, q, p0, q0 = (F.col(name) for name in ("l.p", "r.p", "l.absent", "r.absent"))
    together = (left.join(right, (F.col("l.lang") == F.col("r.lang")) & (F.col("l.word") == F.col("r.word")) & (F.col("l.source") < F.col("r.source")))
                .select("l.lang", F.col("l.source").alias("source"), F.col("r.source").alias("item"),
                        (F.bit_count(F.col("l.bits").bitwiseAND(F.col("r.bits")))
                         * (F.abs(p - q) - F.abs(p - q0) - F.abs(p0 - q) + F.abs(p0 - q0))).alias("value")))
    together = together.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    together = together.union(together.select("lang", "item", "source", "value"))
    sizes = levels.groupBy("lang", "source", "p", "absent").agg(F.sum(F.bit_count("bits")).alias("size"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("q0"))
    one_sided = (sizes.join(others, "lang").filter("source != item").groupBy("lang", "source", "item")
                 .agg(F.sum(F.col("size") * (F.abs(F.col("p") - F.col("q0")) - F.abs(F.col("absent") - F.col("q0")))).alias("value")))
    one_sided = one_sided.union(one_sided.select("lang", "item", "source", "value"))
    neither = groups.join(others, "lang").filter("source != item").select(
        "lang", "source", "item", (F.col("terms") * F.abs(F.col("absent") - F.col("q0"))).alias("value"))
    return neither.union(one_sided).union(together).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, min_docs: int, top_terms: int) -> DataFrame:
    """Differences in word use between the sources of each language.

    Terms are runs of letters and non-ASCII characters that at least ``min_docs`` documents of a language hold. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a row for each other source of the
    language with the summed difference of all shares, in units of 1 / SCALE. Part ``term`` has the ``top_terms`` terms that
    occur in the source with a larger share than in the whole language. Ties go to the smaller item.

    Null texts, languages and sources count as empty text, which is a language or source of its own. A source without
    terms is compared as well; where no term is frequent enough, all values are 0. Repeated rows count as documents of
    their own. A language with a single source has no pair. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = stored(count_terms(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    # Sorted partitions number their rows without gaps, and no language has to fit into one of them.
    terms = stored(terms.orderBy("lang", F.desc("in_lang"), "term").select(
        "lang", "term", "in_lang", F.monotonically_increasing_id().alias("number")), "frequent-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_tokens"))
    kept = counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"])
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("tokens")), ["lang", "source"], "left")
              .fillna(0, ["terms", "lang_tokens", "tokens"])
              .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), "tokens", "terms")).otherwise(0)))
    groups = stored(groups, "sources")
    kept = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "tokens", "terms"))
    pairs = compare_pairs(kept, groups).withColumn("part", F.lit("pair"))
    more = kept.select("lang", "source", F.col("term").alias("item"), (F.col("p") - share("in_lang", "lang_tokens", "terms")).alias("value"),
                       F.lit("term").alias("part")).filter("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(more.withColumn("rank", rank).filter(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")
