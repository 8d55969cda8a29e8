"""Probability of texts under a unigram model of subwords, over all ways to segment them.

The subwords are those of a given vocabulary, weighted by its scores. The probability of a
word is the sum over all its segmentations, found by a forward recursion in log space; one
more arc spans the whole word and carries its frequency in the training texts. The share of
that arc follows from the words seen once, which is how often a new word comes next.

Each distinct word of the corpus is scored once. Frequent words, a table of bounded size, go
to every task; the others are joined with the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import LOWER, find_words, hash_spans, mix64, text_chunks
from pitwall.llm.lineage import stored

FREQUENT_WORDS = 65_536
LETTERS = mix64(np.arange(256, dtype=np.uint64) + np.uint64(1000))
STEP = np.uint64(0xD6E8FEB86659FD93)
SLOTS = 1 << 22


def vocabulary_scores(path: str) -> dict[bytes, float]:
    """Log probabilities of the subwords in a sentencepiece model; a space marks the start of a word.

    The model's scores are ranks below zero. A subword's weight is one over its rank, as word frequencies
    fall in natural text, and weights are scaled to sum to one. Every single byte gets the least weight.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    weights = {bytes([b]): 1 / (len(plain) + 2) for b in range(256)}
    for i in plain:
        weights[model.id_to_piece(i).replace("▁", " ").encode()] = 1 / (2 - min(0.0, model.get_score(i)))
    total = sum(weights.values())
    return {piece: float(np.log(w / total)) for piece, w in weights.items()}


class Lattice:
    """Sums over the segmentations of many words at once."""

    def __init__(self, scores: dict[bytes, float]):
        lengths = np.array([len(piece) for piece in scores])
        letters = np.frombuffer(b"".join(scores), np.uint8)
        first = np.cumsum(lengths) - lengths
        names = np.zeros(len(lengths), np.uint64)
        self.begun = np.zeros(SLOTS, bool)  # slots of all beginnings of subwords
        self.longest = int(lengths.max())
        for at in range(self.longest):
            longer = np.flatnonzero(lengths > at)
            names[longer] = self.extend(names[longer], LETTERS[letters[first[longer] + at]])
            self.begun[names[longer] % np.uint64(SLOTS)] = True
        self.in_order = names
        order = np.argsort(names)
        self.names, self.scores = names[order], np.array(list(scores.values()))[order]
        self.seen = np.zeros(SLOTS, bool)
        self.seen[names % np.uint64(SLOTS)] = True

    @staticmethod
    def extend(names: np.ndarray, letters: np.ndarray) -> np.ndarray:
        out = (names ^ letters) * STEP
        return out ^ (out >> np.uint64(29))

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which names are subwords, and the number of each."""
        maybe = np.flatnonzero(self.seen[names % np.uint64(SLOTS)])
        at = np.minimum(np.searchsorted(self.names, names[maybe]), len(self.names) - 1)
        hit = self.names[at] == names[maybe]
        return maybe[hit], at[hit]

    @staticmethod
    def with_space(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all words, each after a space, and the place of every byte in its word."""
        first = np.cumsum(lengths + 1) - (lengths + 1)
        letters = np.full(int((lengths + 1).sum()), 32, np.uint8)
        inner = np.ones(len(letters), bool)
        inner[first] = False
        letters[inner] = data[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))]
        return letters, np.arange(len(letters)) - np.repeat(first, lengths + 1)

    def log_probability(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word, with the space before it."""
        return self.segment(data, starts, lengths)[0]

    def expected_counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How often each subword, by number, is used in the words: the mean over all segmentations by their probability."""
        return self.segment(data, starts, lengths, count=True)[1]

    def segment(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The results of ``log_probability`` and, if asked for, ``expected_counts``."""
        order = np.argsort(-lengths, kind="stable")
        letters, place = self.with_space(data, starts[order], lengths[order])
        lengths = lengths[order] + 1
        first = np.cumsum(lengths) - lengths
        found = []  # for each size, where subwords of so many letters start, and their numbers
        names = np.zeros(len(letters), np.uint64)
        left = np.repeat(lengths, lengths) - place
        alive = np.arange(len(letters))
        for size in range(1, self.longest + 1):
            alive = alive[left[alive] >= size]
            names[alive] = self.extend(names[alive], LETTERS[letters[alive + size - 1]])
            alive = alive[self.begun[names[alive] % np.uint64(SLOTS)]]
            if not len(alive):
                break
            at, number = self.find(names[alive])
            found.append((size, alive[at], number))
        arcs = np.full((len(found), len(letters)), -np.inf)  # arcs[l - 1, i]: subword of l letters that starts at i
        for size, at, number in found:
            arcs[size - 1, at] = self.scores[number]
        word = np.repeat(np.arange(len(lengths)), lengths)
        node = first + np.arange(len(lengths))  # a word has a node before each letter and one at its end
        reached = np.full(len(letters) + len(lengths), -np.inf)
        reached[node] = 0
        steps = range(1, int(lengths[0]) + 1 if len(lengths) else 1)
        for end in steps:
            active = np.searchsorted(-lengths, -end, side="right")
            reached[node[:active] + end] = log_sum([reached[node[:active] + end - s] + arcs[s - 1, first[:active] + end - s]
                                                    for s in range(1, min(end, len(found)) + 1)])
        total = reached[node + lengths]
        out = np.empty(len(lengths))
        out[order] = total
        if not count:
            return out, None
        onward = np.full(len(reached), -np.inf)  # from each node to the end of its word
        onward[node + lengths] = 0
        for back in steps:
            active = np.searchsorted(-lengths, -back, side="right")
            here = lengths[:active] - back
            onward[node[:active] + here] = log_sum([onward[node[:active] + here + s] + arcs[s - 1, first[:active] + here]
                                                    for s in range(1, min(back, len(found)) + 1)])
        counts = np.zeros(len(self.names))
        for size, at, number in found:
            begin = at + word[at]
            share = np.exp(reached[begin] + self.scores[number] + onward[begin + size] - total[word[at]])
            counts += np.bincount(number, share, minlength=len(counts))
        return out, counts


def log_sum(paths: list[np.ndarray]) -> np.ndarray:
    """Log of the sum of probabilities given as logs; every sum has a path that is possible."""
    stacked = np.stack(paths)
    best = stacked.max(axis=0)
    return best + np.log(np.exp(stacked - best).sum(axis=0))


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word of ``text`` (A to Z lower-cased) and how often it occurs in rows with ``training``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(1).to_numpy(zero_copy_only=False)
            for first_row, _, data, offsets in text_chunks(batch.column(0)):
                data = LOWER[data]
                starts, lengths, rows = find_words(data, offsets)
                _, first, which = np.unique(hash_spans(data, starts, lengths), return_index=True, return_inverse=True)
                n = np.bincount(which, training[first_row + rows], minlength=len(first)).astype(np.int64)
                words = [data[s:s + m].tobytes() for s, m in zip(starts[first].tolist(), lengths[first].tolist())]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()).cast(pa.string()), "n": n})

    return docs.select("text", "training").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_scores(words: DataFrame, scores: dict[bytes, float], rounds: int = 2) -> dict[bytes, float]:
    """Fit a vocabulary's scores to the distinct words of ``words`` by expectation maximisation.

    Each round counts the subwords over all segmentations, weighted by their probability. The given scores
    count as ``len(scores)`` subwords more, so those that the corpus lacks keep their order and a chance. The
    result has one number for each subword, whatever the corpus.
    """
    given = np.exp(Lattice(scores).scores) * len(scores)
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], scores: dict[bytes, float] = scores) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(scores)
            total = np.zeros(len(scores))
            for batch in batches:
                for _, _, data, offsets in text_chunks(batch.column(0), 200_000):
                    total += lattice.expected_counts(data, offsets[:-1], np.diff(offsets))
            yield pa.RecordBatch.from_pydict({"number": np.arange(len(total), dtype=np.int32), "n": total})

        found = words.select("word").mapInArrow(count, "number int, n double").groupBy("number").agg(F.sum("n").alias("n")).toPandas()
        weights = given.copy()
        weights[found["number"].to_numpy()] += found["n"].to_numpy()
        lattice = Lattice(scores)
        fitted = np.log(weights / weights.sum())[np.searchsorted(lattice.names, lattice.in_order)]
        scores = dict(zip(scores, fitted.tolist()))
    return scores


def score_texts(docs: DataFrame, scores: dict[bytes, float], fit: bool = True) -> DataFrame:
    """Score every text, learning from the rows where ``training`` is true. ``fit`` adapts the subword
    scores to their words that occur once, as new words resemble those most.

    A text is its words and one end, which is a token too. Returns ``doc_id``, ``training``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``, ``base_score`` (word unigrams with one
    added to each count) and ``score``, both log10. Null and empty texts are the end alone; repeated rows are
    scored each for itself.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("training", F.lit(False)).alias("training"),
                       F.monotonically_increasing_id().alias("row"))
    counted = stored(count_words(docs), "words")
    if fit:
        scores = fit_scores(counted.filter("n = 1"), scores)
    ends = docs.filter("training").count()
    seen = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct"),
                       F.count(F.when(F.col("n") == 1, 1)).alias("once")).first()
    total, distinct = seen.n + ends, seen.distinct + (ends > 0)
    new_share = (seen.once + 1) / (total + 2)

    def chances(counts: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            whole = np.log((1 - new_share) * counts / max(total, 1))
        return np.logaddexp(whole, np.log(new_share) + subwords) / np.log(10)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(scores)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(0), 200_000):
                counts, lengths = batch.column(1)[first:end].to_numpy(), np.diff(offsets)
                yield pa.RecordBatch.from_pydict({"key": hash_spans(data, offsets[:-1], lengths).view(np.int64), "count": counts,
                                                  "chance": chances(counts, lattice.log_probability(data, offsets[:-1], lengths))})

    rated = "key long, count long, chance double"
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).mapInArrow(rate, rated).toPandas().sort_values("key")
    keys, counts, chance = (top[c].to_numpy() for c in ("key", "count", "chance"))
    end_chance = float(chances(np.array([ends]), np.array([-np.inf]))[0]) if ends else float(np.log10(new_share))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, ids, training = batch.column(0).to_numpy(), batch.column(1), batch.column(3)
            for first, end, data, offsets in text_chunks(batch.column(2)):
                starts, lengths, rows = find_words(data, offsets)
                words = hash_spans(LOWER[data], starts, lengths).view(np.int64)
                at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
                known = keys[at] == words if len(keys) else np.zeros(len(words), bool)
                n, here = end - first, at[known]

                def add(weights):
                    return np.bincount(rows[known], weights, minlength=n)

                whole = [np.bincount(rows, minlength=n) + 1, add(counts[here] > 0) + (ends > 0),
                         add(np.log10(counts[here] + 1)) + np.log10(ends + 1), add(chance[here]) + end_chance]
                order = np.lexsort((words[~known], rows[~known]))
                rare, row = words[~known][order], rows[~known][order]
                new = np.ones(len(rare), bool)
                new[1:] = (rare[1:] != rare[:-1]) | (row[1:] != row[:-1])
                begin = np.flatnonzero(new)
                zeros = np.zeros(len(begin))

                def both(texts, rare_words):
                    return np.concatenate([texts, rare_words])

                place = both(np.arange(n), row[begin])
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers[first + place]), ids.take(pa.array(first + place)), training.take(pa.array(first + place)),
                    pa.array(both(mix64(numbers[first:end]).view(np.int64), rare[begin])), pa.array(both(np.zeros(n, np.int64), np.diff(np.append(begin, len(rare))))),
                    *(pa.array(both(x, zeros).astype(t)) for x, t in zip(whole, (np.int64, np.int64, float, float)))],
                    ["row", "doc_id", "training", "key", "times", "n_tokens", "n_known", "base", "chances"])

    parts = docs.select("row", "doc_id", "text", "training").mapInArrow(
        look, "row long, doc_id long, training boolean, key long, times long, n_tokens long, n_known long, base double, chances double")
    times = F.col("times")
    joined = parts.join(counted.mapInArrow(rate, rated), "key", "left")
    return joined.groupBy("row", "doc_id", "training").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when((times > 0) & (F.col("count") > 0), times).otherwise(0)).alias("n_known"),
        (F.sum(F.col("base") + F.when(times > 0, times * F.log10(F.col("count") + 1)).otherwise(0))
         - F.sum("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        F.sum(F.col("chances") + F.when(times > 0, times * F.col("chance")).otherwise(0)).alias("score"),
    ).select("doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
