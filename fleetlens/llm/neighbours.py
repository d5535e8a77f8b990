"""Nearest neighbours with vantage-point trees.

Every vector belongs to the cell of its nearest pivot, one of a few vectors picked
from all.  Cells are cut into shards of bounded size, and each shard gets a tree:
a node keeps one vector, the vantage point, and parts the others by their
distance to it.  A query is first answered by its own cell.  It then visits only
the cells, and in them descends only to the sides, where the triangle inequality
does not rule out anything nearer than what it has.  The rule may be sharpened:
with a relaxation above one a cell or side is skipped although it might hold
something slightly nearer; at one the search is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.session import materialize

# Pivots are held by every worker, so their number has a limit; beyond it, cells have more shards.
MOST_PIVOTS = 2_000


class VantageTree:
    """A tree over the rows of ``vectors`` (float64); leaves of at most ``leaf`` rows are searched as a whole."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 64):
        self.ids, self.vectors = ids, vectors
        self.root = node = [None]  # holds the top node
        waiting = [(np.arange(len(ids)), node, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            if len(rows) <= leaf:
                parent[side] = rows
                continue
            point, rest = rows[0], rows[1:]
            away = distances(vectors[rest], vectors[point])
            order = np.argsort(away, kind="stable")
            half = len(rest) // 2
            inner, outer = order[:half], order[half:]
            parent[side] = node = [None, None, point, away[inner[[0, -1]]], away[outer[[0, -1]]]]
            waiting += [(rest[inner], node, 0), (rest[outer], node, 1)]

    def search(self, query: np.ndarray, count: int, skip: int | None, relaxation: float) -> list[tuple[float, int]]:
        """Distance and id of the nearest rows but ``skip``, nearest first, ties to the smaller id."""
        best: list[tuple[float, int]] = []  # negated, worst first

        def offer(away: np.ndarray, ids: np.ndarray) -> None:
            limit = -best[0][0] if len(best) == count else np.inf
            for i in np.flatnonzero(away <= limit).tolist():
                if (own := int(ids[i])) != skip:
                    item = (-float(away[i]), -own)
                    if len(best) < count:
                        heapq.heappush(best, item)
                    elif item > best[0]:
                        heapq.heapreplace(best, item)

        waiting: list[tuple[float, int, object]] = [(0.0, 0, self.root[0])]
        turn = 0
        while waiting:
            bound, _, node = heapq.heappop(waiting)
            if len(best) == count and bound * relaxation > -best[0][0]:
                break
            if isinstance(node, np.ndarray):
                offer(distances(self.vectors[node], query), self.ids[node])
                continue
            inner, outer, point, near, far = node
            own = distances(self.vectors[point:point + 1], query)
            offer(own, self.ids[point:point + 1])
            for child, (low, high) in ((inner, near), (outer, far)):
                turn += 1
                # A little is taken off for rounding, so that ties are never lost.
                least = max(bound, low - own[0], own[0] - high, 0.0) * (1 - 1e-12)
                heapq.heappush(waiting, (least, turn, child))
        return sorted((-away, -own) for away, own in best)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, each as the root of the summed squares of differences."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))


class Pivots:
    """The vectors around which cells lie.  A cell's number is its pivot's; vectors of a length without pivots form cell -1."""

    def __init__(self, vectors: list[list[float]]):
        lengths = np.array([len(v) for v in vectors], int)
        self.groups = {int(n): (np.flatnonzero(lengths == n), np.array([v for v in vectors if len(v) == n]))
                       for n in np.unique(lengths)}

    def away(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the pivots of this length, each row's distance to them, and what rounding may add to a distance."""
        numbers, pivots = self.groups[rows.shape[1]]
        own, other = np.square(rows).sum(axis=1)[:, None], np.square(pivots).sum(axis=1)[None, :]
        return numbers, np.sqrt(np.maximum(own + other - 2 * rows @ pivots.T, 0)), 1e-6 * (np.sqrt(own) + np.sqrt(other))


def _by_length(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Small batches whose vectors have one length, with these as a matrix."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector")).to_numpy()
        for n in np.unique(lengths).tolist():
            same = batch.take(pa.array(np.flatnonzero(lengths == n)))
            for start in range(0, same.num_rows, rows):
                part = same.slice(start, rows)
                yield part, part.column("vector").flatten().to_numpy().reshape(-1, n)


def _in_cells(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """``vectors`` with their length, their cell, and at most how far they are from its pivot."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_length(batches):
            cell, far = np.full(len(rows), -1), np.full(len(rows), np.inf)
            if rows.shape[1] in pivots.groups:
                numbers, away, slack = pivots.away(rows)
                best = away.argmin(axis=1)
                cell, far = numbers[best], (away + slack)[np.arange(len(rows)), best]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("vector"), pa.array(np.full(len(rows), rows.shape[1], np.int32)),
                 pa.array(cell.astype(np.int32)), pa.array(far)], names=["id", "vector", "n", "cell", "far"])
    return vectors.mapInArrow(place, "id long, vector array<double>, n int, cell int, far double")


def _other_cells(asked: DataFrame, pivots: Pivots, radius: dict[int, float], relaxation: float) -> DataFrame:
    """Each query with every cell but its own that may hold something nearer than ``limit``."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_length(batches):
            if rows.shape[1] in pivots.groups:
                numbers, away, slack = pivots.away(rows)
                reach = np.array([radius.get(int(i), -np.inf) for i in numbers])  # an empty cell is never visited
                least = away - slack - reach
                visit = (least * relaxation <= part.column("limit").to_numpy()[:, None]) & np.isfinite(reach)
                query, cell = np.nonzero(visit & (numbers != part.column("cell").to_numpy()[:, None]))
                chosen = part.take(pa.array(query))
                yield pa.RecordBatch.from_arrays(
                    [chosen.column("id"), chosen.column("vector"), chosen.column("n"), pa.array(numbers[cell].astype(np.int32))],
                    names=["id", "vector", "n", "cell"])
    return asked.mapInArrow(route, "id long, vector array<double>, n int, cell int")


def _answers(points: DataFrame, visits: DataFrame, sizes: DataFrame, count: int, relaxation: float,
             shard_rows: int, query_rows: int) -> DataFrame:
    """What each shard of a visited cell finds: query_id, other, score."""
    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asking.num_rows:
            (ids, rows), (names, wanted) = _matrix(own), _matrix(asking)
            order = np.argsort(ids, kind="stable")
            tree = VantageTree(ids[order], rows[order])
            found = [(int(name), other, away) for name, query in zip(names, wanted, strict=True)
                     for away, other in tree.search(query, count, int(name), relaxation)]
        query, other, away = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "other": pa.array(other, pa.int64()),
                         "score": pa.array(away, pa.float64())})

    # A shard's rows and one block of its queries meet in one task; a large cell has several shards, a popular one several blocks.
    asked = visits.groupBy("n", "cell").agg((1 + F.floor(F.count("id") / query_rows)).cast("int").alias("blocks"))
    layout = sizes.select("n", "cell", (1 + F.floor(F.col("rows") / shard_rows)).cast("int").alias("shards")).join(asked, ["n", "cell"])

    def pick(parts: str) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    def every(parts: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    keys = ["n", "cell", "shard", "block"]
    left = points.join(layout, ["n", "cell"]).select("n", "cell", pick("shards").alias("shard"), every("blocks").alias("block"), "id", "vector")
    right = visits.join(layout, ["n", "cell"]).select("n", "cell", every("shards").alias("shard"), pick("blocks").alias("block"), "id", "vector")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, other long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, relaxation: float = 1.0,
            id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 10_000,
            query_rows: int = 20_000) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` to each row of ``queries``, never the row with the query's own id.

    There is about one cell for ``shard_rows`` vectors.  Only vectors of equal
    length have a distance.  Vectors that are null, all zero, or that hold a null
    or non-finite component take no part.  Repeated ids are kept apart only by
    their vectors.

    Returns query_id, rank (from 1), ``id_col`` and score (the distance),
    ties going to the smaller id.
    """
    def usable(df: DataFrame) -> DataFrame:
        real = F.transform(vector_col, lambda x: x.cast("double"))
        sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col(vector_col).isNotNull() & sound & F.exists(vector_col, lambda x: x != 0))
                .select(F.col(id_col).cast("long").alias("id"), real.alias("vector")).where("id is not null"))

    points = materialize(usable(vectors))
    chosen = points.orderBy(F.xxhash64("id")).limit(min(MOST_PIVOTS, 1 + points.count() // shard_rows)).collect()
    pivots = Pivots([list(v) for v in {tuple(r.vector) for r in chosen}])
    points, asked = materialize(_in_cells(points, pivots)), materialize(_in_cells(usable(queries), pivots))
    sizes = materialize(points.groupBy("n", "cell").agg(F.count("id").alias("rows"), F.max("far").alias("radius")))
    radius = {r.cell: r.radius for r in sizes.where("cell >= 0").collect()}  # one row for each pivot at most

    home = materialize(_answers(points, asked, sizes, count, relaxation, shard_rows, query_rows))
    by_distance = W.partitionBy("query_id").orderBy("score", "other")
    limits = home.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") == count) \
        .select(F.col("query_id").alias("id"), F.col("score").alias("limit"))
    open_queries = asked.join(limits, "id", "left").withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
    visits = materialize(_other_cells(open_queries, pivots, radius, relaxation))
    found = home.unionByName(_answers(points, visits, sizes, count, relaxation, shard_rows, query_rows))
    ranked = found.withColumn("rank", F.row_number().over(by_distance))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", F.col("other").alias(id_col), "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = table.column("vector").combine_chunks().flatten().to_numpy()
    return table.column("id").to_numpy(), rows.reshape(table.num_rows, -1)
