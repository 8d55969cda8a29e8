"""Remove runs of sentences that occur earlier in the corpus.

A passage counts when it has enough sentences and enough words as a whole, however short its
sentences are. From every sentence the shortest such passage that begins there and the shortest
that ends there are hashed and compared over all documents. Together they cover every longer
passage to its last sentence, and they depend on nothing outside it. A sentence goes when any of
them that covers it is not the first of its kind. Tasks settle equal passages among their own
rows first, so one that many documents share reaches the shuffle with one row from each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import LOWER, find_words, hash_spans, text_chunks, unspaced_words
from pitwall.llm.repeated_bytes import REPEATS, ROW, compare_blocks, settle
from pitwall.llm.row_keys import KEY, TEXT, place_rows, with_keys

STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences end with a word that ends in . ! or ?, with a line break, or with the text.

    Returns the first byte, the row, the number of words and a hash of the lower-cased words of each sentence.
    """
    starts, lengths, rows = find_words(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    new = np.ones(len(starts), bool)
    ends = starts + lengths
    new[1:] = STOPS[data[ends[:-1] - 1]] | (rows[1:] != rows[:-1]) | (breaks[starts[1:]] > breaks[ends[:-1]])
    first = np.flatnonzero(new)
    words = np.diff(np.append(first, len(starts)))
    hashes = hash_spans(hash_spans(LOWER[data], starts, lengths), first, words)
    return starts[first], rows[first], words + unspaced_words(data, starts[first]), hashes


def shortest_passages(rows: np.ndarray, words: np.ndarray, span: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First sentence and number of sentences of the shortest passages that begin or end at each sentence."""
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(rows))
    ends = np.maximum(at + span, np.searchsorted(total, total[:-1] + min_words))
    starts = np.minimum(at + 1 - span, np.searchsorted(total, total[1:] - min_words, side="right") - 1)
    forward, backward = ends <= len(rows), starts >= 0
    first = np.concatenate([at[forward], starts[backward]])
    stop = np.concatenate([ends[forward], at[backward] + 1])
    inside = rows[first] == rows[stop - 1]
    first, stop = np.divmod(np.unique(first[inside] * (len(rows) + 1) + stop[inside]), len(rows) + 1)
    return first, stop - first


def remove_repeated_sentences(docs: DataFrame, span: int = 2, min_words: int = 12) -> DataFrame:
    """Texts without the passages of at least ``span`` sentences and ``min_words`` words found earlier.

    Earlier means in a document of smaller ``doc_id``, or before it in the same document. Shorter passages are
    stock phrases and stay. Returns ``doc_id``, ``text`` (what is left), ``n_sentences`` and ``removed`` (numbers
    of the sentences that went, from 0). Null and empty texts have no sentences. Different texts under one
    ``doc_id`` are different documents, equal ones do not count as earlier than each other; a null ``doc_id``
    counts as the last.
    """

    def passages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, keys = place_rows(batch)
            found = []
            for first, _, data, offsets in text_chunks(batch.column(TEXT)):
                _, rows, words, hashes = find_sentences(data, offsets)
                at, n = shortest_passages(rows, words, span, min_words)
                number = at - np.searchsorted(rows, rows[at])
                found.append((place[first + rows[at]], number, n, hash_spans(hashes, at, n), hashes[at] & np.uint64(0xFFFFFFFF)))
            if found:
                yield settle(keys, *(np.concatenate(x) for x in zip(*found)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(2).flatten()
            ends = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().fill_null(0).to_numpy())])
            for first, end, data, offsets in text_chunks(batch.column(1)):
                starts, rows, _, _ = find_sentences(data, offsets)
                begin = np.searchsorted(rows, np.arange(end - first + 1))
                part = slice(ends[first], ends[end])
                number, n = (flat.field(i).to_numpy()[part] for i in (0, 1))
                at = begin[np.repeat(np.arange(end - first), np.diff(ends[first:end + 1]))] + number
                depth = np.zeros(len(starts) + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + n, -1)
                gone = np.cumsum(depth)[:-1] > 0
                # A sentence reaches to the next one; what comes before the first stays.
                stops = np.append(starts[1:], len(data))
                stops = np.minimum(stops, offsets[rows + 1])
                cut = np.zeros(len(data) + 1, np.int64)
                np.add.at(cut, starts[gone], 1)
                np.add.at(cut, stops[gone], -1)
                keep = np.cumsum(cut)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(keep)])[offsets]
                numbers = np.flatnonzero(gone)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:end],
                    pa.Array.from_buffers(pa.string(), end - first, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[keep])]),
                    pa.array(np.diff(begin)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(numbers, begin), pa.int32()), pa.array(numbers - begin[rows[numbers]])),
                ], ["doc_id", "text", "n_sentences", "removed"])

    docs = with_keys(docs)
    repeats = (compare_blocks(docs.mapInArrow(passages_of, ROW)).filter(F.col("kind") == REPEATS)
               .groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("repeats")))
    return (docs.join(repeats, KEY, "left").select("doc_id", "text", "repeats")
            .mapInArrow(remove, "doc_id long, text string, n_sentences long, removed array<long>"))
