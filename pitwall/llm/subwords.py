"""Byte-level BPE over Arrow batches: split texts with vector operations, merge each distinct word once.

The splitting rule is the one published for byte-level BPE vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Most pieces of a text repeat, so each worker keeps the token ids of the pieces it has seen and
merges only new ones.
"""

from __future__ import annotations

import base64
import json
import unicodedata
from functools import cache

import numpy as np
import tiktoken

from pitwall.llm.arrays import gather_spans, hash_spans

OTHER, LETTER, NUMBER, BLANK = range(4)
#: Code points with the Unicode property White_Space.
BLANKS = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: A worker forgets its pieces beyond this many; they are then merged again when met.
CACHE_PIECES = 2_000_000


@cache
def char_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[BLANKS] = BLANK
    return out


def split_pieces(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece starts, for texts given as code points with row offsets."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = char_classes()[points]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    blank, space = kind == BLANK, points == 32
    before, follows = np.ones(n, bool), np.zeros(n, bool)
    # A solid character starts a piece when its class changes, except right after a space, which joins it.
    before[1:] = (kind[1:] != kind[:-1]) & ~space[:-1]
    # A blank starts a piece at the start of its run, and again as the last of a run before a solid character.
    follows[:-1] = ~blank[1:] & ~edge[1:-1]
    starts = np.where(blank, follows, before)
    starts[1:] |= blank[1:] & ~blank[:-1]
    starts |= edge[:-1]
    quotes = np.flatnonzero(starts & (points == 39))
    if len(quotes):
        ends = offsets[np.searchsorted(offsets, quotes, side="right")]
        second = np.where(quotes + 1 < ends, points[np.minimum(quotes + 1, n - 1)], 0)
        third = np.where(quotes + 2 < ends, points[np.minimum(quotes + 2, n - 1)], 0)
        short = np.isin(second, [ord(c) for c in "stmd"])
        long = ((second == ord("r")) | (second == ord("v"))) & (third == ord("e")) | (second == ord("l")) & (third == ord("l"))
        for at, size in ((quotes[short], 2), (quotes[long], 3)):
            starts[at + 1] = False
            rest = at + size
            starts[rest[rest < n]] = True
    return np.flatnonzero(starts)


def rank_file(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_file(path: str) -> dict[bytes, int]:
    """Ranks of a byte-level BPE ``tokenizer.json``: its ids follow the order of its merges. Special tokens are left out."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"] for t in model.get("added_tokens", []) if t.get("special")}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(letters[c] for c in token): rank
            for token, rank in model["model"]["vocab"].items() if token not in special}


class Encoder:
    """Turns texts into token ids. ``known`` gives the ids of pieces that are already merged."""

    def __init__(self, ranks: dict[bytes, int], known: dict[str, list[int]] | None = None):
        self.merger = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.known = known or {}
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0
        if self.known:
            words = list(self.known)
            points = [np.frombuffer(w.encode("utf-32-le"), np.uint32) for w in words]
            lengths = np.array([len(p) for p in points])
            hashes = hash_spans(np.concatenate(points), np.cumsum(lengths) - lengths, lengths)
            self.learn(hashes[order := np.argsort(hashes)], [self.known[words[i]] for i in order])

    def learn(self, hashes: np.ndarray, ids: list[list[int]]) -> None:
        lengths = np.array([len(x) for x in ids], np.int64)
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(flat)] = flat
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(flat)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows in one array, and the row offsets into it."""
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        offsets = leads[offsets]
        starts = split_pieces(points, offsets)
        lengths = np.diff(np.append(starts, len(points)))
        hashes, first, which = np.unique(hash_spans(points, starts, lengths), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHE_PIECES:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            merge = self.merger._core_bpe.encode_single_piece
            spans = zip(starts[first[new]].tolist(), lengths[first[new]].tolist())
            self.learn(hashes[new], [merge(points[s:s + n].tobytes().decode("utf-32-le").encode()) for s, n in spans])
            at = np.searchsorted(self.hashes, hashes)
        entry = at[which]
        sizes = self.lengths[entry]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return gather_spans(self.pool, self.starts[entry], sizes), ends[np.searchsorted(starts, offsets)]


_current: tuple[int, Encoder] | None = None


def worker_encoder(ranks: dict[bytes, int], known: dict[str, list[int]] | None = None) -> Encoder:
    """The encoder of this Python worker, kept between tasks that use the same ranks and known pieces."""
    global _current
    key = hash((frozenset(ranks.items()), frozenset(known or ())))
    if _current is None or _current[0] != key:
        _current = key, Encoder(ranks, known)
    return _current[1]
