"""Remove every byte that lies in a long string which also starts earlier in the corpus.

The work follows suffix-array construction by prefix doubling. A position is named by
its first byte, then pairs of names at growing offsets (1, 2, 4, ...) give the names of
prefixes twice as long; equal names mean equal prefixes. Inside a text this is a few
vector passes. Across texts Spark sorts (name, position) pairs, and positions are named
again with a longer prefix until they are unique or reach the length that counts.

Positions go through a round in blocks. Of all windows of ``length`` bytes, those next to
each other that share the smallest name of the round's prefix form a block, so equal
windows always lie in blocks of one key. In the first round about 3 in 100 positions start
a block. A block alone with its key is unique and leaves; a block equal to an earlier one
is removed; blocks that share a key but differ go to the next round. In the last round the
prefix is the whole window, so every block is one window.

Each task first settles equal blocks among its own rows, so a passage found in a third of
all documents reaches the sort with a few rows from each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.arrays import gather_spans, mix64, text_chunks
from pitwall.llm.lineage import stored
from pitwall.llm.row_keys import KEY, TEXT, place_rows, with_keys

CHUNK = 500_000
BYTE_NAMES = mix64(np.arange(256, dtype=np.uint64))
FACTOR = np.uint64(0x9FB21C651E98DF25)
#: What is known of a row: compare it with others of its key; open it; it repeats an earlier one; it is open already.
COMPARE, OPEN, REPEATS, OPENED = range(4)
ROW = "kind int, key long, name long, order_id long, text_key long, start long, n long"


def pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Name of two adjoining (or overlapping) prefixes from their names."""
    out = first * FACTOR
    out += second
    out ^= out >> np.uint64(32)
    return out


def name_prefixes(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """Names of the prefixes of each given length (ascending) at every position, by doubling."""
    names, size, out = BYTE_NAMES[data], 1, []
    for length in lengths:
        while 2 * size <= length:
            names = pair_names(names[:len(names) - size], names[size:])
            size *= 2
        rest = length - size
        out.append(pair_names(names[:len(names) - rest], names[rest:]) if rest else names)
    return out


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def prefix_lengths(length: int) -> list[int]:
    """Prefix of each round: a power of two of about a third of the window, doubled until the window is reached."""
    short = 1 << max(0, (length // 3).bit_length() - 1)
    return [*(short << i for i in range(length.bit_length()) if short << i < length), length]


def find_blocks(data: np.ndarray, offsets: np.ndarray, length: int, short: int) -> tuple[np.ndarray, ...]:
    """Blocks of windows: row, start in the row, number of windows, key and name of all bytes."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    keys, names = name_prefixes(data, [short, length])
    if short == length:  # the key names the whole window; half of it gives a second, independent name
        names = name_prefixes(data, [max(1, length // 2)])[0] & np.uint64(0xFFFFFFFF)
    least = least_in_window(keys, length - short + 1)
    begins = np.ones(len(least) + 1, bool)
    # A block ends when the smallest name changes or its position falls out of the window.
    begins[1:-1] = (least[1:] != least[:-1]) | (keys[:len(least) - 1] == least[:-1])
    inside = np.zeros(len(least) + 1, np.int8)
    sizes = np.diff(offsets)
    full = sizes >= length
    firsts, stops = offsets[:-1][full], offsets[1:][full] - length + 1
    begins[firsts] = True
    begins[stops] = True
    np.add.at(inside, firsts, 1)
    np.add.at(inside, stops, -1)
    at = np.flatnonzero(begins)
    starts, ends = at[:-1], at[1:]
    used = np.cumsum(inside)[starts] > 0
    starts, ends = starts[used], ends[used]
    row = np.searchsorted(offsets, starts, side="right") - 1
    n = ends - starts
    whole = names[starts] if short == length else pair_names(pair_names(names[starts], names[ends - 1]), n.astype(np.uint64))
    return row, starts - offsets[row], n, least[starts], whole


def runs(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that follow each other in a document into longer runs."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + n)[order]
    if not len(doc):
        return doc, start, end
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    at = np.flatnonzero(new)
    return doc[at], start[at], np.maximum.reduceat(end, at) - start[at]


def settle(docs: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray, key: np.ndarray, name: np.ndarray) -> pa.RecordBatch:
    """Compare the blocks of one batch with each other, so that at most one for each key is left to compare.

    ``doc`` is the place of a block's document in ``docs``, the keys of the batch's documents in their order.
    """
    order = np.lexsort((start, doc, name, key))
    doc, start, n, key, name = (x[order] for x in (doc, start, n, key, name))
    new_key, new_name = np.ones(len(doc), bool), np.ones(len(doc), bool)
    new_key[1:] = key[1:] != key[:-1]
    new_name[1:] = new_key[1:] | (name[1:] != name[:-1])
    first = np.maximum.accumulate(np.where(new_name, np.arange(len(doc)), 0))
    repeats = (doc != doc[first]) | (start != start[first])
    kind = np.where(repeats, REPEATS, COMPARE)
    group = np.cumsum(new_key) - 1
    several = np.bincount(group, new_name, minlength=1)[group] > 1 if len(doc) else new_key
    kind[several & ~repeats] = OPEN
    for_others = (kind == COMPARE) | (several & new_key)
    parts = [(np.where(several, OPENED, COMPARE)[for_others], *(x[for_others] for x in (key, name, doc, start, n)))]
    for of in (OPEN, REPEATS):
        d, s, m = runs(*(x[kind == of] for x in (doc, start, n)))
        parts.append((np.full(len(d), of), (docs[0] ^ docs[1])[d].view(np.uint64), np.zeros(len(d), np.uint64), d, s, m))
    kind, key, name, doc, start, n = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_pydict({"kind": kind.astype(np.int32), "key": key.view(np.int64), "name": name.view(np.int64),
                                       **dict(zip(KEY, docs[:, doc])), "start": start.astype(np.int64), "n": n.astype(np.int64)})


def compare_blocks(found: DataFrame) -> DataFrame:
    """Settle blocks of all batches: runs of windows that repeat earlier ones, and those to open in the next round."""
    settled = F.col("kind").isin(OPEN, REPEATS)
    same_key = Window.partitionBy("settled", "key")
    in_order = Window.partitionBy("settled", "key", "name").orderBy(*KEY, "start")
    several = (F.min("name").over(same_key) != F.max("name").over(same_key)) | (F.max("kind").over(same_key) == OPENED)
    found = found.withColumn("settled", settled).withColumn("several", several).withColumn("rank", F.rank().over(in_order))
    becomes = (F.when(F.col("settled") | (F.col("kind") == OPENED), F.col("kind"))
               .when(F.col("rank") > 1, REPEATS).when(F.col("several"), OPEN).otherwise(COMPARE))
    return found.select(*KEY, "start", "n", becomes.alias("kind")).filter(F.col("kind").isin(OPEN, REPEATS))


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows that start a string of ``length`` bytes found earlier: ``KEY``, ``start``, ``n`` windows.

    ``docs`` holds the columns of ``KEY`` and ``text``.
    """

    def blocks_of(short: int, opened: bool):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place, keys = place_rows(batch)
                found = []
                if opened:
                    flat = batch.column(3).flatten()
                    ends = np.concatenate([[0], np.cumsum(batch.column(3).value_lengths().to_numpy())])
                for first, end, data, offsets in text_chunks(batch.column(TEXT), CHUNK):
                    row, base = np.arange(first, end), np.zeros(end - first, np.int64)
                    if opened:
                        part = slice(ends[first], ends[end])
                        row, base, n = runs(np.repeat(row, np.diff(ends[first:end + 1])), *(flat.field(i).to_numpy()[part] for i in (0, 1)))
                        data = gather_spans(data, offsets[row - first] + base, n + length - 1)
                        offsets = np.concatenate([[0], np.cumsum(n + length - 1)])
                    span, start, *rest = find_blocks(data, offsets, length, short)
                    found.append((place[row[span]], base[span] + start, *rest))
                if found:
                    yield settle(keys, *(np.concatenate(x) for x in zip(*found)))

        return blocks

    repeats, left = None, None
    for short in prefix_lengths(length):
        texts = docs.join(left, KEY).select(*KEY, "text", "open") if left else docs
        found = compare_blocks(texts.mapInArrow(blocks_of(short, bool(left)), ROW))
        if not left:
            found = stored(found, "repeats")
        left = found.filter(F.col("kind") == OPEN).groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("open"))
        found = found.filter(F.col("kind") == REPEATS).select(*KEY, "start", "n")
        repeats = repeats.unionByName(found) if repeats else found
    return repeats


def remove_repeats(docs: DataFrame, length: int = 100, also: tuple[str, ...] = ()) -> DataFrame:
    """Cut each string of ``length`` bytes that also starts earlier out of the texts.

    Earlier means in a document of smaller ``doc_id``, or before it in the same document. Overlaps count,
    and strings are judged on the texts as given. Returns ``doc_id``, ``text``, ``removed`` (runs of bytes,
    from ``start`` to before ``end``), ``kept`` (the other bytes) and the columns in ``also``. Null and short
    texts lose nothing. Different texts under one ``doc_id`` are different documents, equal ones do not count
    as earlier than each other; a null ``doc_id`` counts as the last.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().fill_null(0).to_numpy())])
            flat = batch.column(2).flatten()
            starts, sizes = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            for first, end, data, offsets in text_chunks(batch.column(1)):
                part = slice(ends[first], ends[end])
                base = np.repeat(offsets[:-1], np.diff(ends[first:end + 1])) + starts[part]
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, base, 1)
                np.add.at(depth, base + sizes[part] + length - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                begins, stops = gone.copy(), gone.copy()
                begins[1:] &= ~gone[:-1] | edge[1:-1]
                stops[:-1] &= ~gone[1:] | edge[1:-1]
                begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
                row = np.searchsorted(offsets, begins, side="right") - 1
                spans = pa.StructArray.from_arrays([pa.array(begins - offsets[row]), pa.array(stops - offsets[row])], ["start", "end"])
                at = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:end], batch.column(1)[first:end],
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets), pa.int32()), spans),
                    pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data[~gone])]),
                    *(column[first:end] for column in batch.columns[3:]),
                ], ["doc_id", "text", "removed", "kept", *also])

    docs = with_keys(docs, *also)
    found = find_repeats(docs.select(*KEY, "text"), length).groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    others = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in also)
    return (docs.join(found, KEY, "left").select("doc_id", "text", "repeats", *also)
            .mapInArrow(remove, "doc_id long, text string, removed array<struct<start:long,end:long>>, kept binary" + others))
