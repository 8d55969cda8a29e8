"""Token counts of whole texts by a SentencePiece BPE model, also for texts too long to encode at once.

The time and memory that one text takes grow faster than its length, so a long text is encoded in
chunks that overlap. Pieces near the edge of a chunk may differ from those of the whole text. Two
chunks are therefore joined at a piece that both hold at the same place of their overlap.

That the joined pieces are those of the whole text can be proven. BPE always merges the best pair, the
leftmost of equals. So a row of pieces is the encoding of its text exactly if each two neighbours are
the encoding of the two together: the first merge across a border between neighbours would also be made
in a text of only these two. Neighbours in a joined row are neighbours in one of the chunks, as the
piece at the joint belongs to both.

Where two chunks have no piece in common, as within a long run of one letter, their overlap is widened
until it holds both, that is, they are encoded as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Letters in a chunk and in the overlap of two, and letters encoded by one call.
CHUNK, OVERLAP, CALL = 16_384, 256, 1_000_000
#: Stands for a space inside pieces; the model also puts one before every text.
MARK = "▁"


@lru_cache(maxsize=1)
def load_model(model: bytes) -> tuple[SentencePieceProcessor, np.ndarray]:
    """The model, and the number of UTF-8 bytes that each piece stands for. One is kept per Python worker."""
    pieces = SentencePieceProcessor(model_proto=model)
    sizes = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).encode()) for i in range(pieces.get_piece_size())]
    odd = "  ﬁ́ \t "
    if pieces.normalize(odd) != MARK + odd.replace(" ", MARK) or not any(map(pieces.is_byte, range(len(sizes)))):
        raise ValueError("token counts need a model that leaves texts as they are and falls back to bytes")
    return pieces, np.array(sizes)


def encode_in_calls(pieces: SentencePieceProcessor, texts: list[str]) -> Iterator[list[int]]:
    """Piece ids of each text; a call of the library gets about CALL letters, which bounds what it returns."""
    first, letters = 0, 0
    for i, text in enumerate(texts):
        letters += len(text)
        if letters >= CALL or i == len(texts) - 1:
            yield from pieces.encode(texts[first:i + 1], num_threads=1)
            first, letters = i + 1, 0


def last_spans(ids: list[int], sizes: np.ndarray, width: int) -> np.ndarray:
    """Start and end of the pieces within the last ``width`` bytes of a chunk, counted from where these begin."""
    ends = width - np.append(np.cumsum(sizes[ids[:-width - 1:-1]])[::-1], 0)
    return np.stack([ends[:-1], ends[1:]], axis=1)[ends[:-1] >= 0]


def first_spans(ids: list[int], sizes: np.ndarray, width: int) -> np.ndarray:
    """Start and end of the first pieces of a chunk, as far as its first ``width`` bytes. The mark before the text comes first."""
    ends = np.append(0, np.cumsum(sizes[ids[:width + len(MARK.encode())]])) - len(MARK.encode())
    return np.stack([ends[:-1], ends[1:]], axis=1)


def counted_twice(left: np.ndarray, right: np.ndarray) -> int | None:
    """How many pieces two chunks count beyond those of their joined text; None if they share no piece to join them at."""
    _, at_left, at_right = np.intersect1d(left[:, 0] << 32 | left[:, 1], right[:, 0] << 32 | right[:, 1], return_indices=True)
    return len(left) - int(at_left[0]) + int(at_right[0]) if len(at_left) else None


def count_long(model: bytes, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of pieces of one text, from overlapping chunks."""
    pieces, sizes = load_model(model)
    text = text.replace(" ", MARK)
    starts = list(range(0, max(1, len(text) - overlap), chunk))
    done: dict[tuple[int, int], tuple[int, np.ndarray, np.ndarray]] = {}
    while True:
        spans = list(zip(starts, [s + overlap for s in starts[1:]] + [len(text)]))
        widths = [0] + [len(text[s:s + overlap].encode()) for s in starts[1:]] + [0]
        new = [i for i, span in enumerate(spans) if span not in done]
        for i, ids in zip(new, encode_in_calls(pieces, [text[slice(*spans[i])] for i in new])):
            done[spans[i]] = len(ids), first_spans(ids, sizes, widths[i]), last_spans(ids, sizes, widths[i + 1])
        twice = [counted_twice(done[a][2], done[b][1]) for a, b in zip(spans, spans[1:])]
        if None not in twice:
            return sum(done[span][0] for span in spans) - sum(twice)
        starts = [0] + [s for s, n in zip(starts[1:], twice) if n is not None]


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, as the library counts them for the whole text.

    ``model`` is the content of a SentencePiece BPE file. No begin, end or other special token is added, and
    their names inside a text are ordinary text. Null and empty texts have no bytes and no tokens; repeated rows
    and ids stay repeated; other columns are ignored; an empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = load_model(model)
        for batch in batches:
            letters = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            short = letters <= CHUNK + OVERLAP
            n = np.zeros(len(batch), np.int64)
            texts = pc.fill_null(batch.column(1).filter(pa.array(short)), "").to_pylist()
            n[short] = np.fromiter(map(len, encode_in_calls(pieces, texts)), np.int64, len(texts))
            for i in np.flatnonzero(~short):
                n[i] = count_long(model, batch.column(1)[int(i)].as_py())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n)], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
