"""Packing documents into training sequences of several context sizes.

Documents are routed to tiers by length: whole windows of the largest size are
cut off first, and what is left belongs to the smallest window that holds it.
Each tier is packed from the longest windows down; the gap behind a piece is
filled with the longest pieces of shorter tiers that fit, and at last by
cutting one.  So every sequence is full, at a power of two, and needs no
padding.  Sequences of one size form step groups with equal numbers of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokenizer import encoder
from fleetlens.llm.words import slices

# Tokens that a task packs together; more only lengthens the wait for the first sequence.
POOL_TOKENS = 2_000_000

# Text that a task encodes at once: encoding takes many times as much memory for a moment.
SLICE_BYTES = 1 << 20

_FIELDS = [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
           ("offset", pa.int64()), ("window", pa.int32()), ("step_id", pa.int64()), ("ids", pa.binary())]
_SPARK_TYPES = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary"}


class _Packer:
    """Packs pieces (document number, start, length) of one task into full windows."""

    def __init__(self, largest: int, step_tokens: int):
        self.top = largest.bit_length() - 1
        self.tiers: list[list[tuple[int, int, int]]] = [[] for _ in range(self.top + 1)]
        self.first = TaskContext.get().partitionId() << 36
        self.sequences, self.step_tokens = 0, step_tokens
        self.made = [0] * (self.top + 1)

    def _put(self, doc: int, start: int, length: int) -> None:
        if length:
            self.tiers[(length - 1).bit_length()].append((doc, start, length))

    def add(self, doc: int, length: int) -> Iterator[tuple]:
        start, window = 0, 1 << self.top
        while length - start >= window:
            yield from self._close([(doc, start, window)], self.top)
            start += window
        self._put(doc, start, length - start)

    def _close(self, pieces: list[tuple[int, int, int]], tier: int) -> Iterator[tuple]:
        step = self.made[tier] << tier
        step_id = self.first + (tier << 30) + step // self.step_tokens
        sequence, offset = self.first + self.sequences, 0
        for doc, start, length in pieces:
            yield doc, start, length, sequence, offset, 1 << tier, step_id
            offset += length
        self.sequences += 1
        self.made[tier] += 1

    def _next(self, gap: int) -> tuple[int, int, int] | None:
        """The longest piece that surely fits, else the start of the shortest piece left."""
        for tier in range(gap.bit_length() - 1, -1, -1):
            if self.tiers[tier]:
                return self.tiers[tier].pop()
        for tier in self.tiers:
            if tier:
                doc, start, length = tier.pop()
                self._put(doc, start + gap, max(0, length - gap))
                return doc, start, min(gap, length)
        return None

    def pack(self, last: bool) -> Iterator[tuple]:
        """Close all windows that can be filled; ``last``: also cut the rest into full, smaller windows."""
        for tier in range(self.top, -1, -1):
            while self.tiers[tier]:
                pieces = [self.tiers[tier].pop()]
                gap = (1 << tier) - pieces[0][2]
                while gap and (piece := self._next(gap)):
                    pieces.append(piece)
                    gap -= piece[2]
                if not gap:
                    yield from self._close(pieces, tier)
                    continue
                # Nothing else is left in the pool.
                if not last:
                    for piece in pieces:
                        self._put(*piece)
                    return
                filled = (1 << tier) - gap
                for size in range(tier, -1, -1):
                    if filled >> size & 1:
                        yield from self._close(self._cut(pieces, 1 << size), size)
                return

    @staticmethod
    def _cut(pieces: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, int]]:
        """Take ``size`` tokens off the front of ``pieces``."""
        out = []
        while size:
            doc, start, length = pieces.pop(0)
            taken = min(size, length)
            out.append((doc, start, taken))
            size -= taken
            if taken < length:
                pieces.insert(0, (doc, start + taken, length - taken))
        return out


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   largest: int = 4096, end_id: int = 2, step_tokens: int = 1 << 17,
                   pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``largest`` (a power of two) tokens.

    Every document, null and empty texts included, ends with ``end_id``; each
    of its ids lies in exactly one piece.  Repeated rows are packed as often as
    they occur.  Each partition is packed on its own, a bounded pool of tokens
    at a time, so no shuffle is needed, and sequence ids follow the order of
    the rows to within ``pool_tokens``.

    Returns one row per piece: ``id_col``, start (its document's ids before
    it), length, doc_tokens, sequence_id, offset (place in the sequence),
    window (the sequence's length), step_id (sequences of one window size with
    ``step_tokens`` tokens in all) and ids (little-endian unsigned 32-bit).
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = ", ".join([f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}",
                        *(f"{n} {_SPARK_TYPES[t]}" for n, t in _FIELDS)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_path).encode, _Packer(largest, step_tokens)
        kept: dict[int, tuple[object, np.ndarray]] = {}  # documents with pieces that wait for a sequence
        seen, waiting, closed = 0, 0, []

        def rows_of(closed: list[tuple]) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(closed), 5000):
                number, *columns = zip(*closed[i:i + 5000], strict=True)
                start, length, sequence, offset, window, step = columns
                ids = [kept[d][1][s:s + n].tobytes() for d, s, n in zip(number, start, length, strict=True)]
                data = [start, length, [len(kept[d][1]) for d in number], sequence, offset, window, step, ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kept[d][0] for d in number], id_type)]
                    + [pa.array(c, t) for c, (_, t) in zip(data, _FIELDS, strict=True)],
                    names=[id_col, *(n for n, _ in _FIELDS)])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("_id").type
            for part in slices(batch, "_text", SLICE_BYTES):
                ids, counts = encode(part.column("_text"))
                for key, own in zip(part.column("_id").to_pylist(), np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                    kept[seen] = key, np.append(own, np.uint32(end_id))
                    closed.extend(packer.add(seen, len(own) + 1))
                    waiting += len(own) + 1
                    seen += 1
                if waiting >= pool_tokens:
                    closed.extend(packer.pack(last=False))
                    yield from rows_of(closed)
                    rest = {piece[0] for tier in packer.tiers for piece in tier}
                    kept, waiting, closed = {d: kept[d] for d in rest}, 0, []
        closed.extend(packer.pack(last=True))
        yield from rows_of(closed)

    return rows.mapInArrow(pack, schema)
