"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  A run of three letters is bound into
one vector by multiplying the letters' vectors, each rotated by its place, so
that "abc" and "cba" differ.  The sum over all runs of a text is its profile;
profiles of texts in one language point the same way.  A language's prototype
bundles the profiles of its labelled texts, and a text gets the language whose
prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import slices

UNKNOWN = "und"
_MOST_RUNS = 60_000  # vectors of letter runs that a worker remembers

_letters = np.zeros(0, np.int32)


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    global _letters
    if not len(_letters):
        found = np.zeros(0x110000, np.int32)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                low = char.lower()
                found[code] = ord(low) if len(low) == 1 else code
        _letters = found
    return _letters


class Profiler:
    """Turns texts into profiles of ``size`` dimensions and unit length."""

    def __init__(self, size: int):
        self.size = size
        self.runs = np.zeros(0, np.int64)  # sorted
        self.place = np.zeros(0, np.int64)  # of each run's vector
        self.vectors = np.zeros((1024, size), np.float32)

    def _letter(self, codes: np.ndarray) -> np.ndarray:
        """Sign vectors of letters (0: a gap between words), the same in every worker."""
        out = np.empty((len(codes), self.size), np.int8)
        for i, code in enumerate(codes.tolist()):
            out[i] = np.random.default_rng(code).integers(0, 2, self.size, np.int8) * 2 - 1
        return out

    def _bound(self, runs: np.ndarray) -> np.ndarray:
        parts = [runs >> 42, runs >> 21 & 0x1FFFFF, runs & 0x1FFFFF]
        distinct, inverse = np.unique(np.concatenate(parts), return_inverse=True)
        signs = self._letter(distinct)
        first, second, third = np.split(inverse, 3)
        return (np.roll(signs, 2, axis=1)[first] * np.roll(signs, 1, axis=1)[second] * signs[third]).astype(np.float32)

    def _places(self, runs: np.ndarray) -> np.ndarray:
        """Where the vectors of sorted distinct runs (fewer than are remembered) lie."""
        at = np.searchsorted(self.runs, runs)
        new = runs[self.runs[np.minimum(at, len(self.runs) - 1)] != runs] if len(self.runs) else runs
        if len(new):
            if len(self.runs) + len(new) > _MOST_RUNS:
                self.runs, self.place, new = self.runs[:0], self.place[:0], runs
            have = len(self.runs)
            while have + len(new) > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
            self.vectors[have:have + len(new)] = self._bound(new)
            at = np.searchsorted(self.runs, new)
            self.runs = np.insert(self.runs, at, new)
            self.place = np.insert(self.place, at, np.arange(have, have + len(new)))
            at = np.searchsorted(self.runs, runs)
        return self.place[at]

    def profile(self, text: str | None) -> np.ndarray | None:
        """None if the text has no letter."""
        letters = _letter_table()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
        if not letters.any():
            return None
        letters = np.concatenate([[0], letters, [0]])
        letters = letters[(letters != 0) | np.append(True, letters[:-1] != 0)]  # one gap between words
        runs, counts = np.unique(letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:], return_counts=True)
        total = np.zeros(self.size, np.float32)
        for i in range(0, len(runs), 20_000):
            places = self._places(runs[i:i + 20_000])
            total += counts[i:i + 20_000].astype(np.float32) @ self.vectors[places]
        return total / max(float(np.linalg.norm(total)), 1e-9)


_profilers: dict[int, Profiler] = {}


def profiler(size: int) -> Profiler:
    """The worker's profiler, kept between tasks."""
    return _profilers.setdefault(size, Profiler(size))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  size: int = 512) -> dict[str, np.ndarray]:
    """A prototype of each language in ``lang_col``, from all texts with a language and a letter."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = profiler(size), {}
        for batch in batches:
            for text, lang in zip(batch.column("_text"), batch.column("_lang").to_pylist(), strict=True):
                if (found := own.profile(text.as_py())) is not None:
                    sums[lang] = sums.get(lang, 0) + found.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
            names=["lang", "sums"])

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    totals = (labelled.mapInArrow(bundle, "lang string, sums array<double>")
              .select("lang", F.posexplode("sums").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value")))
    found: dict[str, np.ndarray] = {}
    for lang, at, value in totals.collect():  # as many rows as languages times dimensions
        found.setdefault(lang, np.zeros(size))[at] = value
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(found.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, lang_pred and score (the cosine, 0 to 1).

    Texts that are null or have no letter get "und" and score 0, as do all
    texts if there is no prototype.  Ties go to the language first in order.
    """
    names = list(prototypes)
    matrix = np.array(list(prototypes.values()), np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                langs, scores = [], []
                for text in part.column("_text"):
                    found = profiler(matrix.shape[1]).profile(text.as_py()) if names else None
                    cosines = matrix @ found if found is not None else None
                    langs.append(UNKNOWN if cosines is None else names[int(cosines.argmax())])
                    scores.append(0.0 if cosines is None else float(np.clip(cosines.max(), 0, 1)))
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(langs), pa.array(scores)],
                                                 names=[id_col, "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        predict, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
