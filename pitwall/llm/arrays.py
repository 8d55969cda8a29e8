"""Numpy views of Arrow text columns, shared by the operators that run in Arrow batches.

A column of texts is handled as one run of bytes plus row offsets, so that hashing
and splitting cost a few vector passes and no Python step per row. Null texts count
as empty. Work is cut into chunks of whole rows, which bounds memory by CHUNK_BYTES
plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Quarters of a word that a letter stands for in scripts without spaces between words, by the first two bytes of its UTF-8 form.
UNSPACED = np.zeros(1 << 16, np.uint8)
for _first, _last, _quarters in [(0xE0B8, 0xE0BF, 1), (0xE180, 0xE182, 1), (0xE19E, 0xE19F, 1),  # Thai to Tibetan, Burmese, Khmer
                                 (0xE381, 0xE383, 2), (0xE390, 0xE9BF, 2), (0xF0A0, 0xF0B3, 2)]:  # kana, Han
    UNSPACED[_first:_last + 1] = _quarters

_odd = np.zeros(0, np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_factors(n: int) -> np.ndarray:
    """The first n of a fixed sequence of odd 64-bit factors, one for each place in a word."""
    global _odd
    if len(_odd) < n:
        _odd = mix64(np.arange(max(n, 2 * len(_odd), 64), dtype=np.uint64)) | np.uint64(1)
    return _odd


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in one array, and the offset at which each row starts (one more at the end)."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``limit`` bytes: first row, row after the last, bytes, offsets."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``values``; spans may overlap and none is empty.

    Each value is multiplied by an odd factor for its place in the span and the products are summed,
    so two different spans share a hash with a chance of about 2 to the power -60.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = place + np.repeat(starts, lengths)
    parts = (values[at].astype(np.uint64) + np.uint64(1)) * odd_factors(int(lengths.max()))[place]
    return mix64(np.add.reduceat(parts, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space (space and bytes 9 to 13) or other given bytes: start, length and row of each. Rows never share a word."""
    solid = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | first[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | first[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(offsets, starts, side="right") - 1


def unspaced_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """About how many words each span holds in scripts without spaces; a span reaches to the next one or the end."""
    at = np.flatnonzero(data[:-1] >= 0xE0)
    if not len(at):
        return np.zeros(len(starts), np.int64)
    quarters = np.concatenate([[0], np.cumsum(UNSPACED[data[at].astype(np.int64) << 8 | data[at + 1]], dtype=np.int64)])
    return np.diff(quarters[np.searchsorted(at, np.append(starts, len(data)))]) // 4


def gather_spans(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate spans of ``pool``; spans may repeat and be empty."""
    total = int(lengths.sum())
    return pool[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)]
