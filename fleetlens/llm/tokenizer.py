"""Fast exact tokenizing of whole columns of text inside Spark tasks."""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.words import range_hashes, text_bytes

# Distinct pieces remembered by a worker before it starts afresh (about 40 MB).
MEMORY_PIECES = 1_000_000

WHITE, LETTER, DIGIT, OTHER, JOINED, EDGE = range(6)


def _kind(char: str) -> int:
    """Kind of a character as tokenizer patterns tell them apart; JOINED where that may depend on the context."""
    if char in "\t\n\x0b\x0c\r ":
        return WHITE
    kind = unicodedata.category(char)[0]
    return JOINED if char == "'" or kind in "MZ" or char in "\x1c\x1d\x1e\x1f\x85" else {"L": LETTER, "N": DIGIT}.get(kind, OTHER)


# Characters above Latin, Greek and Cyrillic count as JOINED: right for every script, though less is remembered.
_KINDS = np.array([_kind(chr(c)) for c in range(0x530)] + [JOINED] * (0x800 - 0x530), np.uint8)


class PieceEncoder:
    """Token ids of texts, the same as the tokenizer gives, with each distinct piece of text encoded once.

    Texts are cut where a tokenizer that splits text by character kinds before
    it merges characters (byte-level BPE, or BPE with word ends) always cuts:
    between letters, digits and signs, before a space that precedes a word, and
    before the last of several white characters.  A text that spells out one of
    the tokenizer's added tokens is encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.number = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    @staticmethod
    def _cuts(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Where pieces start."""
        kind = _KINDS[data]
        wide = np.flatnonzero(data >= 0xC0)
        if len(wide):
            lead = data[wide]
            two = lead < 0xE0
            code = ((lead & 31).astype(np.int64) << 6) | (data[np.minimum(wide + 1, len(data) - 1)] & 63)
            found = np.where(two, _KINDS[np.where(two, code, 0)], JOINED).astype(np.uint8)
            kind[wide] = found
            for more, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
                at = lead >= least
                inside = wide[at] + more
                ok = inside < len(data)
                kind[inside[ok]] = found[at][ok]
        kind[marks] = EDGE
        before = np.roll(kind, 1)
        solid = (kind == LETTER) | (kind == DIGIT) | (kind == OTHER)
        starts = np.where(
            kind == WHITE, np.roll(solid, 1) | np.roll(solid, -1),
            solid & np.where(before == WHITE, np.roll(data, 1) != 32, (before != kind) & (before != JOINED)))
        starts |= (kind == EDGE) | (before == EDGE)
        return starts & ~((data & 0xC0 == 0x80) & (kind != EDGE))

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        number = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(found))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.number = np.insert(self.hashes, at, hashes[order]), np.insert(self.number, at, number[order])
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) and the number of ids of each text (null: none)."""
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode(texts)
        ids, counts = self._encode(pc.if_else(pa.array(whole), "", texts))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(whole).tolist():
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(part) for part in parts])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.hashes) > MEMORY_PIECES:
            self._forget()
        data, marks = text_bytes(texts)
        starts = np.flatnonzero(self._cuts(data, marks))
        lengths = np.diff(starts, append=len(data))
        codes, distinct = pd.factorize(range_hashes(data, starts, lengths))
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            raw = data.tobytes()
            self._learn(distinct[new], [raw[s:s + n].decode("utf-8", "replace") if raw[s] != 0xFF else ""
                                        for s, n in zip(starts[example[new]], lengths[example[new]], strict=True)])
            at = np.searchsorted(self.hashes, distinct)
        number = self.number[at][codes]
        first, counts = self.ends[number], self.ends[number + 1] - self.ends[number]
        total = np.cumsum(counts)
        ids = self.ids[np.repeat(first - total + counts, counts) + np.arange(int(total[-1]) if len(total) else 0)]
        return ids, np.add.reduceat(counts, np.searchsorted(starts, marks)) if len(marks) else counts


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return PieceEncoder(path)
