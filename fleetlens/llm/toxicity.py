"""Toxic passages by maximum-scoring segments.

Labelled texts give every word, and every word beginning, log-odds of standing
in toxic rather than clean text, smoothed by a Dirichlet prior that holds the
corpus-wide frequencies; only log-odds that are clearly above chance are kept.
All other words count slightly against.  In one pass over a text, the segments
whose sum cannot be raised by adding or removing words are its passages.  The
theory of extreme values tells how high the best segment of a clean text of that
length would score by chance; a passage counts if it is beyond that, and all
passages of a text together give its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import sized
from fleetlens.llm.words import range_hashes, slices, text_bytes
from fleetlens.session import materialize

# Word beginnings of so many bytes carry log-odds too, which catches inflected and compound forms.
STEMS = (4, 5, 6)

# Bytes inside a word: ASCII letters (upper case is folded first) and all bytes of other characters.
_INSIDE = np.array([chr(b).isalpha() and b < 128 or b >= 0x80 for b in range(256)])
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, word starts and lengths, the text of each word, and the position of each text's mark."""
    data, marks = text_bytes(texts)
    data = _FOLD[data]
    inside = _INSIDE[data]
    inside[marks] = False
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    return data, starts, lengths, np.searchsorted(marks, starts, "right") - 1, marks


def _features(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Hashes of each whole word and of its beginnings; a beginning differs from a whole word of the same letters."""
    out = [range_hashes(data, starts, lengths)]
    for size in STEMS:
        stem = range_hashes(data, starts, np.minimum(lengths, size)) ^ np.uint64(size)
        out.append(np.where(lengths > size, stem, out[0]))
    return out


def _counts(labelled: DataFrame) -> DataFrame:
    """For each feature, the number of toxic and of clean texts that hold it; summed per task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", 4 << 20):
                data, starts, lengths, text, _ = _words(part.column("_text"))
                toxic = part.column("_toxic").to_numpy(zero_copy_only=False).astype(np.int64)
                keys = np.concatenate(_features(data, starts, lengths))
                own = pd.DataFrame({"feature": keys.view(np.int64), "text": np.tile(text, len(STEMS) + 1)})
                own = own.drop_duplicates()
                own["toxic"] = toxic[own["text"]]
                sums = own.groupby("feature", sort=False)["toxic"].agg(["sum", "size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sums.index.to_numpy()), pa.array(sums["sum"].to_numpy(np.int64)),
                     pa.array((sums["size"] - sums["sum"]).to_numpy(np.int64))], names=["feature", "toxic", "clean"])

    return (labelled.mapInArrow(count, "feature long, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _surprise(toxic_texts: int, clean_texts: int) -> F.Column:
    """How far a feature's counts are from an even spread over all texts, in standard errors.

    This is the square root of twice the log-likelihood ratio.  Unlike an error
    of the log-odds it stays right for counts of zero: the more toxic texts hold
    a feature that no clean text holds, the surer it is.
    """
    held = F.col("toxic") + F.col("clean")
    total = toxic_texts + clean_texts
    terms = F.lit(0.0)
    for own, texts in (("toxic", toxic_texts), ("clean", clean_texts)):
        for seen, expected in ((F.col(own), held * texts / total), (texts - F.col(own), (total - held) * texts / total)):
            terms += F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    return F.sqrt(F.greatest(2 * terms, F.lit(0.0)))


@dataclass
class ToxicityModel:
    """Word scores and the calibration of whole texts."""

    features: np.ndarray  # sorted hashes
    scores: np.ndarray
    drift: float  # of any other word
    decay: float  # of the chance that a clean text's best segment reaches a score
    scale: float  # of the number of chances that a word gives
    weight: float
    bias: float

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, pd.DataFrame]:
        """The number of words of each text, and its significant segments: text, start and end byte, score."""
        data, starts, lengths, text, marks = _words(texts)
        count = np.bincount(text, minlength=len(texts))
        if not len(self.features) or not len(starts):
            return count, pd.DataFrame({"text": [], "start": [], "end": [], "score": []})
        score = np.full(len(starts), self.drift)
        for keys in _features(data, starts, lengths):
            at = np.minimum(np.searchsorted(self.features, keys), len(self.features) - 1)
            score = np.where(self.features[at] == keys, np.maximum(score, self.scores[at]), score)
        hits = np.flatnonzero(score > 0)
        found = []
        for own in np.split(hits, np.flatnonzero(np.diff(text[hits])) + 1) if len(hits) else []:
            number = text[own[0]]
            for first, last, total in best_segments(own, score[own], self.drift):
                if total * self.decay > math.log(self.scale * count[number] + 1):
                    found.append((number, starts[first] - marks[number] - 1,
                                  starts[last] + lengths[last] - marks[number] - 1, total))
        return count, pd.DataFrame(found, columns=["text", "start", "end", "score"])

    def strength(self, count: np.ndarray, found: pd.DataFrame) -> np.ndarray:
        """Evidence of each text: its passages' scores beyond what a clean text of its length reaches by chance."""
        text = found["text"].to_numpy(np.int64)
        beyond = found["score"].to_numpy(float) * self.decay - np.log(self.scale * count[text] + 1)
        return np.bincount(text, beyond, minlength=len(count)).astype(float)

    def probability(self, count: np.ndarray, found: pd.DataFrame) -> np.ndarray:
        evidence = np.log1p(self.strength(count, found))
        return 1 / (1 + np.exp(-np.clip(self.weight * evidence + self.bias, -30, 30)))


def best_segments(places: np.ndarray, scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text in linear time.

    ``places`` are the word numbers with positive ``scores``; every word
    between them adds ``drift`` (negative).  A segment is kept apart from the
    next one if joining them would lower either.
    """
    kept: list[tuple[int, int, float, float]] = []  # first and last word, sum before the segment, sum behind it
    total, last = 0.0, int(places[0]) - 1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total += drift * (place - last - 1)
        new = (place, place, total, total + score)
        total, last = new[3], place
        while True:
            k = len(kept) - 1
            while k >= 0 and kept[k][2] >= new[2]:
                k -= 1
            if k < 0 or kept[k][3] >= new[3]:
                kept.append(new)
                break
            new = (kept[k][0], new[1], kept[k][2], new[3])
            del kept[k:]
    return [(first, end, behind - before) for first, end, before, behind in kept]


def _decay(shares: np.ndarray, scores: np.ndarray, drift: float) -> float:
    """The positive x at which the mean of exp(x * score) over words of clean text is one."""
    low, high = 1e-6, 50.0
    for _ in range(200):
        x = (low + high) / 2
        mean = (shares * np.exp(np.minimum(x * scores, 500))).sum() + (1 - shares.sum()) * math.exp(x * drift)
        low, high = (x, high) if mean < 1 else (low, x)
    return low


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", prior: float = 50.0, surely: float = 3.0, least_odds: float = 2.0, drift: float = -0.25,
                 most_features: int = 50_000, calibration_rows: int = 20_000) -> ToxicityModel:
    """Learn from all documents with a label of 0 or 1 (others, and null labels, are left out).

    ``prior``: texts' worth of corpus-wide frequencies added to either class;
    ``surely``: standard errors by which a feature's counts must differ from
    chance at least, and more if many features are tested;
    ``least_odds``: the smallest log-odds that count, which keeps out common
    words that lean slightly to one class.  The model
    keeps the ``most_features`` clearest features.  The last step, from
    evidence to probability, is fitted on at most ``calibration_rows`` labelled
    rows, chosen by a hash of the id.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label_col).cast("int").alias("_toxic"))
    labelled = (docs.where(F.col(text_col).isNotNull())
                .select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                .join(sized(marks), "_id"))
    sizes = dict(marks.groupBy("_toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), drift, 1.0, 1.0, 0.0, -30.0 if clean else 0.0)
    share = (F.col("toxic") + F.col("clean") + 0.5) / (toxic + clean + 1)
    # Half a text more on either side: a class that lacks a word so far may still hold it in one of its next texts.
    yes, no = F.col("toxic") + share * prior + 0.5, F.col("clean") + share * prior + 0.5
    odds = F.log(yes / (toxic + prior - yes + 1)) - F.log(no / (clean + prior - no + 1))
    counts = materialize(_counts(labelled).where("toxic + clean > 1"))
    # Of so many features, fewer than one is expected to go beyond the second limit by chance.
    surely = max(surely, math.sqrt(2 * math.log(max(counts.count(), 1))))
    scored = (counts.withColumn("odds", odds).withColumn("surprise", _surprise(toxic, clean))
              .where((F.col("odds") > least_odds) & (F.col("surprise") > surely) & (F.col("toxic") > 1)))
    top = (scored.orderBy(F.col("surprise").desc(), "feature").limit(most_features)
           .select("feature", "odds", "clean").toPandas())
    order = np.argsort(top["feature"].to_numpy(np.int64).view(np.uint64))
    features = top["feature"].to_numpy(np.int64).view(np.uint64)[order]
    scores = top["odds"].to_numpy(float)[order]
    # Clean texts hold a word at least this often per word, taking a text to have a hundred words.
    shares = (top["clean"].to_numpy(float)[order] + 0.5) / clean / 100
    shares = shares / max(1.0, 2 * shares.sum())
    drift = min(drift, -2 * float((shares * scores).sum()))  # clean text must lose on average
    decay = _decay(shares, scores, drift)
    model = ToxicityModel(features, scores, drift, decay, float(shares.sum()), 1.0, 0.0)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array(model.strength(*model.passages(part.column("_text")))),
                                                  part.column("_toxic")], names=["strength", "toxic"])

    per_million = min(1_000_000, 1_000_000 * calibration_rows // (toxic + clean))
    chosen = labelled.where(F.pmod(F.xxhash64(F.col("_id").cast("string")), F.lit(1_000_000)) < per_million)
    sample = chosen.mapInArrow(evidence, "strength double, toxic int").toPandas()
    model.weight, model.bias = _logistic(np.log1p(sample["strength"].to_numpy(float)), sample["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and bias of a logistic curve through (x, y), by Newton steps with a slight pull to zero."""
    weight, bias = 1.0, -1.0
    columns = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weight * x + bias, -30, 30)))
        slope = columns.T @ (y - p) - 0.01 * np.array([weight, bias])
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 0.01 * np.eye(2)
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        weight, bias = weight + step[0], bias + step[1]
    return float(max(weight, 0)), float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, score (0 to 1) and passages (start and end byte in the UTF-8 text, score).

    Null and empty texts have no passage and get the lowest score.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            for part in slices(batch, "_text", 1 << 20):
                count, found = own.passages(part.column("_text"))
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for text, start, end, value in found.itertuples(index=False):
                    spans[int(text)].append({"start": int(start), "end": int(end), "score": value})
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(own.probability(count, found)),
                     pa.array(spans, pa.list_(span))], names=[id_col, "score", "passages"])

    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        score, f"`{id_col}` {id_type}, score double, passages array<struct<start: long, end: long, score: double>>")
