"""Language of web pages, by adding up independent evidence.

Four sources speak for each language, and Bayes' rule multiplies what they say:

- the text, by the frequencies of three-byte sequences in documents of known language;
- the language that the markup declares;
- the suffix of the address, such as ``.de``, and a language code in its path;
- the host, by the languages of its other pages. A host with few pages leans on its
  domain, and a domain with few pages on all pages.

How far declarations and suffixes can be trusted is counted on the pages themselves: how
often each comes with each language that the text shows. A page's own text is left out of every
such count for that page, or it would speak again through its host, its suffix and its markup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import LOWER, text_chunks
from pitwall.llm.lineage import stored

SLOTS = 1 << 16
#: Every letter lies in this many sequences, so each of them is worth a share of its evidence.
OVERLAP = 3
#: Pages that the level above counts for when a host or domain is judged.
SMOOTHING = 5.0


@dataclass
class Letters:
    """Log frequencies of hashed three-byte sequences for each language."""

    languages: list[str]
    log_chance: np.ndarray


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every three bytes of a text (A to Z lower-cased)."""
    wide = LOWER[data].astype(np.int64)
    if len(wide) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    same = row[2:] == row[:-2]
    return row[:-2][same], ((wide[:-2] * 7919 + wide[1:-1] * 263 + wide[2:]) % SLOTS)[same]


def letter_model(docs: DataFrame) -> Letters:
    """Learn from all documents with a ``lang``. The model has one number for each language and slot."""
    docs = docs.filter("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect())
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * SLOTS, np.int64)
        for batch in batches:
            lang = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            for first, _, data, offsets in text_chunks(batch.column(1)):
                rows, found = sequences(data, offsets)
                total += np.bincount(lang[first + rows] * SLOTS + found, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "n": total[at]})

    counts = np.full(len(languages) * SLOTS, 0.5)
    if languages:
        found = docs.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        counts[found["at"]] += found["n"]
    counts = counts.reshape(len(languages), SLOTS)
    return Letters(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def page_text(html: Column) -> Column:
    """What a page says: without scripts, styles, navigation, comments and tags."""
    for pattern in (r"(?is)<(script|style|nav|header|footer)\b.*?</\1\s*>", r"(?s)<!--.*?-->|<[^>]*>", r"&#?\w+;"):
        html = F.regexp_replace(html, pattern, " ")
    return html


def identify(pages: DataFrame, letters: Letters) -> DataFrame:
    """Most likely language of every page: ``page_id``, ``lang``, ``probability``, ``text_lang`` and ``declared``.

    A page without text, markup or address is judged by the evidence that is left, at last by how common each
    language is. Without any language to choose from, ``lang`` is null. Repeated rows are judged each for itself.
    """
    languages = letters.languages
    n = len(languages)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(0)):
                rows, found = sequences(data, offsets)
                score = np.stack([np.bincount(rows, row[found], minlength=end - first) for row in letters.log_chance], axis=1) if n else np.zeros((end - first, 0))
                score /= OVERLAP
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.ListArray.from_arrays(pa.array(np.arange(end - first + 1) * n, pa.int32()), pa.array(score.ravel()))],
                                                 ["page_id", "host", "declared", "suffix", "text_score"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1))
    path = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/]*/([a-zA-Z]{2})(?:[/?#]|$)", 1))
    read = stored(pages.select(page_text(F.coalesce("html", F.lit(""))).alias("text"), F.col("page_id").cast("long"), host.alias("host"), declared.alias("declared"),
                               F.concat_ws("/", F.substring_index(host, ".", -1), path).alias("suffix"))
                  .mapInArrow(weigh, "page_id long, host string, declared string, suffix string, text_score array<double>"), "pages")
    best = F.array_position("text_score", F.array_max("text_score")).cast("int") - 1
    # A text without letters speaks for no language.
    read = (read.withColumn("text_best", F.when(F.array_max("text_score") > F.array_min("text_score"), best))
            .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)))

    def counts(*keys: str) -> DataFrame:
        of = [F.count(F.when(F.col("text_best") == i, 1)).cast("double") for i in range(n)]
        return read.groupBy(*keys).agg(F.array(*of).cast("array<double>").alias("n_" + (keys[0] if keys else "all")))

    def of_others(counted: str) -> Column:
        own = F.coalesce(F.col("text_best"), F.lit(-1))
        return F.transform(counted, lambda x, i: x - F.when(i == own, 1.0).otherwise(0.0))

    def smoothed(counted: str, above: Column) -> Column:
        return F.zip_with(of_others(counted), above, lambda x, y: x + SMOOTHING * y)

    def scaled(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        return F.transform(values, lambda x: x / total)

    joined = read.crossJoin(F.broadcast(counts()))
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(counts(key), key, "left")
    everywhere = scaled(F.transform(of_others("n_all"), lambda x: x + 1))
    prior = scaled(smoothed("n_host", scaled(smoothed("n_domain", everywhere))))
    joined = joined.select("page_id", "declared", "text_best", "text_score", everywhere.alias("everywhere"), prior.alias("prior"),
                           scaled(smoothed("n_declared", everywhere)).alias("by_declared"), scaled(smoothed("n_suffix", everywhere)).alias("by_suffix"))
    # A source's share of a language over that language's share everywhere is its likelihood ratio.
    total = F.transform("text_score", lambda x, i: x + F.log(F.get("prior", i)) + F.log(F.get("by_declared", i) / F.get("everywhere", i))
                        + F.log(F.get("by_suffix", i) / F.get("everywhere", i)))
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    judged = joined.withColumn("total", total).withColumn("top", F.array_max("total"))
    chance = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return judged.select("page_id", F.get(names, F.array_position("total", F.col("top")).cast("int") - 1).alias("lang"),
                         F.when(F.col("top").isNotNull(), chance).alias("probability"), F.get(names, F.col("text_best")).alias("text_lang"),
                         F.nullif("declared", F.lit("")).alias("declared"))
