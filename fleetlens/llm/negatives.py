"""Hard negatives by a vertical scan of quantised vectors.

For training with contrastive losses, each anchor needs rows of another label
that score nearly as high as a row of its own.  Scores are inner products of
vectors whose components were rounded down to whole numbers, so they are exact
and the same on every machine.

Vectors are kept by dimension.  An anchor reads the dimensions in the order of
its own largest components, adding up each candidate's score.  What the unread
dimensions can still add lies between two sums that follow from each
dimension's smallest and largest value; candidates that cannot reach a wanted
score any more, or must pass it, are struck out early.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.session import materialize

# Dimensions read between two looks at the bounds.
STEP = 8
# Vector components that one task holds of the rows, and anchors that it serves at once.
BLOCK_CELLS, BLOCK_ANCHORS = 1 << 20, 10_000

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """Vectors (one per row of ``vectors``) kept by dimension, with each dimension's extremes."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` that ``keep`` never struck out, with their inner products with ``anchor``.

        ``keep`` gets the least and the greatest score that each row can still reach.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What all dimensions from a position on can add at least and at most.
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows))
        for begin in range(0, len(order), STEP):
            read = order[begin:begin + STEP]
            scores += anchor[read] @ self.values[np.ix_(read, rows)]
            stays = keep(scores + least[begin + len(read)], scores + most[begin + len(read)])
            rows, scores = rows[stays], scores[stays]
        return rows, scores


def _reaching(count: int) -> Keep:
    """Strike out what ``count`` others are sure to beat."""
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= (np.partition(low, -count)[-count] if len(low) > count else -np.inf)
    return keep


def _inside(windows: list[tuple[float, float]]) -> Keep:
    """Strike out what cannot end in any of the ``windows`` of scores."""
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(low), bool)
        for least, most in windows:
            stays |= (high >= least) & (low <= most)
        return stays
    return keep


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` highest scores with their ids, ties to the smaller id."""
    return [(int(ids[i]), int(scores[i])) for i in np.lexsort((ids, -scores))[:count]]


class _Block:
    """The rows of one task; of rows that share an id, the one with the smallest label and vector."""

    def __init__(self, rows: pa.Table):
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = _matrix(rows)
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.append(True, np.diff(ids[order]) != 0)]
            ids, labels, vectors = ids[order], labels[order], vectors[order]
        self.ids, self.labels, self.columns = ids, labels, Columns(vectors)


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _table(rows: list[tuple[int, ...]], names: str) -> pa.Table:
    return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names.split())})


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", block_cells: int = BLOCK_CELLS,
                   block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that come close.

    Every component becomes ``floor(scale * x)``; a row's score is its inner
    product with the anchor.  An anchor's positives are its ``positives``
    highest other rows of its label.  For each positive, the negatives are the
    ``negatives`` highest rows of another label that score between
    ``least_percent`` and ``most_percent`` of the positive's score.  Higher
    scores come first, ties go to the smaller id.

    Ids and labels are whole numbers.  Rows without id, label or vector, and
    vectors with a null or non-finite component, take no part.  Only vectors of
    the anchor's length have a score.  Rows that share an id count once.  Scores
    are exact below 2**53.  An anchor without any match has no row.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.
    """
    def whole(df: DataFrame) -> DataFrame:
        sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound
                        ).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                 F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
                                 .alias("vector")).withColumn("width", F.size("vector")).where("width > 0")

    points = materialize(whole(vectors))
    asked = materialize(whole(anchors).groupBy("id", "width").agg(F.min(F.struct("label", "vector")).alias("x"))
                        .select("id", "width", "x.*"))
    # Rows and anchors of one length are dealt into blocks; each pair of blocks meets in one task.
    blocks = (points.groupBy("width").agg(F.expr(f"1 + count(*) * width div {block_cells}").alias("shards"))
              .join(asked.groupBy("width").agg(F.expr(f"1 + count(*) div {block_anchors}").alias("groups")), "width"))
    blocks = materialize(blocks)
    keys = ["width", "shard", "group"]

    def dealt(df: DataFrame, own: str, count: str, other: str, others: str) -> DataFrame:
        return df.join(blocks, "width").withColumn(own, F.pmod(F.xxhash64("id"), F.col(count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))).drop("shards", "groups")

    rows = dealt(points, "shard", "shards", "group", "groups").groupBy(*keys)

    def same_label(own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asking.num_rows:
            block = _Block(own)
            for i, label, anchor in zip(asking["id"].to_pylist(), asking["label"].to_pylist(), _matrix(asking)):
                at = np.flatnonzero((block.labels == label) & (block.ids != i))
                at, scores = block.columns.scan(anchor, at, _reaching(positives))
                found += [(i, *x) for x in _first(block.ids[at], scores, positives)]
        return _table(found, "anchor_id id score")

    best = rows.cogroup(dealt(asked, "group", "groups", "shard", "shards").groupBy(*keys)).applyInArrow(
        same_label, "anchor_id long, id long, score long")
    order = W.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    asked = materialize(asked.join(best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("id").alias("positives"), F.collect_list("score").alias("scores")), "id"))

    def other_label(own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asking.num_rows:
            block = _Block(own)
            for i, label, anchor, names, reached in zip(*(asking[c].to_pylist() for c in ("id", "label")), _matrix(asking),
                                                        *(asking[c].to_pylist() for c in ("positives", "scores"))):
                windows = [(least_percent * x / 100, most_percent * x / 100) for x in reached]
                # One more on each side, for the rounding of the quotients; whole numbers decide below.
                at, scores = block.columns.scan(anchor, np.flatnonzero((block.labels != label) & (block.ids != i)),
                                                _inside([(low - 1, high + 1) for low, high in windows]))
                for name, score in zip(names, reached):
                    near = (100 * scores >= least_percent * score) & (100 * scores <= most_percent * score)
                    found += [(i, name, score, *x) for x in _first(block.ids[at[near]], scores[near], negatives)]
        return _table(found, "anchor_id positive_id positive_score negative_id negative_score")

    close = rows.cogroup(dealt(asked, "group", "groups", "shard", "shards").groupBy(*keys)).applyInArrow(
        other_label, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
