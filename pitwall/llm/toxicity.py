"""Score texts for toxicity, learning from confirmed toxic texts and unlabelled ones.

Labels name some toxic texts; the rest of the corpus is unlabelled, and some of it is toxic
too. The classifier therefore minimises the non-negative positive-unlabelled risk: with the
share of toxic texts as class prior, what the positives contribute is taken off the loss of
the unlabelled texts, and that difference may not fall below zero. Words are the features,
each counted once in a text, so a single insult weighs as much in a long text as in a short one.

A word gets a weight if its share among toxic texts differs from that among the others by more than chance
explains, given how many words are compared. So few labels give few weights, and more labels give more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pitwall.llm.arrays import LOWER, SPACE, find_words, hash_spans, text_chunks
from pitwall.llm.lineage import cut

#: The classifier is fitted on at most so many toxic and so many unlabelled texts, drawn by a hash of doc_id.
POSITIVE_SAMPLE, UNLABELLED_SAMPLE = 4_000, 16_000
#: Words end at white space and at ASCII characters that are neither letters nor digits.
BETWEEN = SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Classifier:
    """Weights of words, by their hash in ascending order, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def distinct_words(batch_column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Each distinct word of each text: first row, row after the last, row in the chunk and hash of the word."""
    for first, end, data, offsets in text_chunks(batch_column):
        starts, lengths, rows = find_words(data, offsets, BETWEEN)
        hashes = hash_spans(LOWER[data], starts, lengths)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        yield first, end, rows[new], hashes[new]


def lists_of(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """One list of values for each of ``n`` texts, from values that are in the order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values))


def look_up(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the ascending ``words``, and the places of those that are."""
    at = np.searchsorted(words, hashes)
    known = at < len(words)
    known[known] = words[at[known]] == hashes[known]
    return known, at[known]


@dataclass
class Texts:
    """How many texts there are, and which words they hold, as pairs of text and word numbers."""

    n: int
    text: np.ndarray
    word: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of each text's weights; the last weight is the bias."""
        return np.bincount(self.text, weights[self.word], self.n) + weights[-1]

    def slope(self, by_text: np.ndarray, size: int) -> np.ndarray:
        """Mean over all texts of a value for each, by weight."""
        return np.append(np.bincount(self.word, by_text[self.text], size - 1), by_text.sum()) / self.n


def fit_nonnegative(positive: Texts, unlabelled: Texts, words: int, prior: float, steps: int = 400, rate: float = 0.05,
                    decay: float = 7e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier with the least non-negative positive-unlabelled risk (Adam, full batches).

    ``decay`` pulls a weight to zero in proportion to the usual error of its word's share, so that rare words keep theirs.
    """
    common = (np.bincount(positive.word, minlength=words) + np.bincount(unlabelled.word, minlength=words)) / (positive.n + unlabelled.n)
    weights = np.zeros(words + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = positive.scores(weights), unlabelled.scores(weights)
        chance_p, chance_u = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        negative_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        slope = unlabelled.slope(chance_u, len(weights)) - prior * positive.slope(chance_p, len(weights))
        slope = slope - prior * positive.slope(1 - chance_p, len(weights)) if negative_risk >= 0 else -slope
        slope[:-1] += decay * np.sqrt(common) * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit the classifier: ``labels`` holds ``doc_id`` and ``toxic`` for some documents, and all ``docs`` count as unlabelled.

    Needs at least one toxic document with text; otherwise every text gets the same low score.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    prior = (counts.toxic + 0.5) / (counts.n + 1)

    def drawn(ids: DataFrame, n: int, kind: int) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).withColumn("positive", F.lit(kind))

    chosen = drawn(known.filter("toxic = 1"), POSITIVE_SAMPLE, 1).unionByName(drawn(docs, UNLABELLED_SAMPLE, 0))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, hashes in distinct_words(batch.column(2)):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists_of(rows, hashes.view(np.int64), end - first)],
                                                 ["doc_id", "positive", "words"])

    sample = cut(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "positive", "text")
                 .mapInArrow(list_words, "doc_id long, positive int, words array<long>").filter(F.size("words") > 0))
    sizes = {r.positive: r.n for r in sample.groupBy("positive").agg(F.countDistinct("doc_id").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    toxic, other = (F.count(F.when(F.col("positive") == kind, 1)) for kind in (1, 0))
    rated = cut(sample.select("positive", F.explode("words").alias("word")).groupBy("word")
                .agg((toxic / sizes[1] - other / sizes[0]).alias("difference"), ((toxic + other) / (sizes[1] + sizes[0] + 1)).alias("share")))
    # Among so many words without any meaning, the largest difference is about this many times its usual error.
    by_chance = np.sqrt(2 * np.log(rated.count() + 1))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) * (1 / sizes[1] + 1 / sizes[0]))
    telling = rated.filter(F.abs("difference") > float(by_chance) * error).select("word").toArrow()
    words = np.sort(telling["word"].to_numpy().view(np.uint64))

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            known, numbers = look_up(words, lists.flatten().to_numpy().view(np.uint64))
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths())[known]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists_of(rows, numbers.astype(np.int32), len(lists))],
                                             ["doc_id", "positive", "numbers"])

    # One row for each text, however many telling words it holds.
    found, texts = sample.mapInArrow(number_words, "doc_id long, positive int, numbers array<int>").toArrow(), []
    for kind in (1, 0):
        of_kind = found.filter(pc.equal(found["positive"], kind))
        numbers = of_kind["numbers"].combine_chunks()
        text = np.unique(of_kind["doc_id"].to_numpy(), return_inverse=True)[1]
        texts.append(Texts(sizes[kind], np.repeat(text, numbers.value_lengths()), numbers.flatten().to_numpy()))
    return Classifier(words, *fit_nonnegative(*texts, len(words), prior))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) to every row. Null and empty texts score by the bias alone.

    All columns stay; one that is already named ``score`` is replaced.
    """
    docs = docs.drop("score")
    at_text = docs.columns.index("text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, hashes in distinct_words(batch.column(at_text)):
                known, at = look_up(classifier.words, hashes)
                total = classifier.bias + np.bincount(rows[known], classifier.weights[at], minlength=end - first)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-total)))], [*part.schema.names, "score"])

    return docs.mapInArrow(rate, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
