"""Near duplicates among vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a limit lie within a certain distance, epsilon,
of each other.  All vectors are projected on a few leading principal
dimensions, which never makes a distance longer, and sorted by their cells in a
grid of that width.  The sorted sequence is cut into blocks.  Two blocks are
joined only if their bounding boxes come within epsilon, and the join halves
its intervals again and again, leaving out halves that are provably too far
apart; what remains is compared in full.

Vectors that are exactly equal are compared once, with their number as weight.
A task returns link counts and, for each linked vector, the smallest one that it
reaches there, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.frames import sized
from fleetlens.session import materialize

# Leading dimensions of the grid, and how many of them pick the blocks that may meet.
DIMS, KEYED = 6, 2
# Vector components in a block, intervals that are compared in full, and rows that the dimensions are learned from.
BLOCK_CELLS, LEAF, FIT_ROWS = 1 << 17, 128, 2_000
# Vector components (8 bytes each) of repeated vectors that may be sent to every executor.
COPY_CELLS = 1 << 21


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def leading_dimensions(sample: np.ndarray, count: int = DIMS) -> np.ndarray:
    """The ``count`` orthogonal directions along which ``sample`` varies most, as columns (fewer: zeros)."""
    _, _, found = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
    out = np.zeros((sample.shape[1], count))
    out[:, :len(found[:count])] = found[:count].T
    return out


def close_pairs(left: np.ndarray, right: np.ndarray, left_at: np.ndarray, right_at: np.ndarray, least: float,
                same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose cosine is ``least`` or more.

    ``left_at`` and ``right_at`` are their places in the grid.  With ``same``,
    both sides are one block and each pair comes once.
    """
    reach, found = 2 - 2 * least + 1e-9, [(np.zeros(0, np.int64),) * 2]
    waiting = [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        if same and d <= a + 1:
            continue  # the mirror image of what the other half compares
        ours, theirs = left_at[a:b], right_at[c:d]
        gap = np.maximum(0, np.maximum(theirs.min(axis=0) - ours.max(axis=0), ours.min(axis=0) - theirs.max(axis=0)))
        if gap @ gap > reach:
            continue
        if b - a <= LEAF and d - c <= LEAF:
            cosine = left[a:b] @ right[c:d].T
            i, j = np.nonzero(cosine >= least - 1e-12)
            # At the limit itself the order of summation could decide: sum those pairs one by one.
            edge = np.abs(cosine[i, j] - least) <= 1e-12
            sure = ~edge
            sure[edge] = [math.sumprod(left[a + x].tolist(), right[c + y].tolist()) >= least
                          for x, y in zip(i[edge], j[edge])]
            i, j = i[sure] + a, j[sure] + c
            found.append((i[i < j], j[i < j]) if same else (i, j))
        elif b - a >= d - c:
            waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
    return tuple(np.concatenate(x) for x in zip(*found))


def _reached(i: np.ndarray, j: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes the smallest one that it reaches by the links ``i``, ``j``."""
    root = np.arange(count)
    while (root[i] != root[j]).any():
        least = np.minimum(root[i], root[j])
        for side in (root[i], root[j]):
            np.minimum.at(root, side, least)
        while (root != root[root]).any():
            root = root[root]
    return root


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", block_cells: int = BLOCK_CELLS,
                   fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per vector: how many others of its label are near duplicates, and the group that links form.

    Two vectors are linked if their labels are equal and not null, their lengths
    are equal and their cosine, in double precision, is ``least_cosine`` (above
    0) or more.  Vectors that are null, empty, all zero or hold a null or
    non-finite component link with nothing.  A repeated row is a vector of its
    own and linked with its copy; rows that share an id but not a vector share
    their links too.  Ids are whole numbers; a row without one links with
    nothing.

    ``fit_rows`` bounds the rows from which the grid's dimensions are learned;
    they affect speed only.

    Returns ``id_col``, n_links, component_id (the smallest id that links reach,
    itself included) and kept (whether that is the row's own id).
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = materialize(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound
                      & F.exists(vector_col, lambda x: x != 0))
        .select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
                F.concat(F.col(label_col).cast("string"), F.lit(":"), F.size(vector_col)).alias("kind")))
    groups = materialize(points.groupBy("kind", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n")))

    sample = [unit(np.array([row[0]]))[0] for row in
              groups.orderBy(F.xxhash64("id"), "id").limit(fit_rows).select("vector").collect()]
    widest = groups.agg(F.max(F.size("vector"))).first()[0] or 1
    # Shorter vectors count as filled up with zeros: still no distance grows.
    basis = leading_dimensions(np.array([np.pad(x, (0, widest - len(x))) for x in sample] or [np.ones(widest)]))
    reach = 2 - 2 * least_cosine + 1e-9
    side = math.sqrt(reach)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            cells = np.zeros((len(widths), DIMS), np.int32)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                own = unit(batch.column("vector").take(pa.array(rows)).flatten().to_numpy().reshape(-1, width))
                cells[rows] = np.floor(own @ basis[:width] / side)
            cells = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), DIMS).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cell"])

    ordered = groups.mapInArrow(place, "kind string, vector array<double>, id long, n long, cell array<int>")
    ordered = ordered.repartitionByRange("kind", "cell", "id").sortWithinPartitions("kind", "cell", "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of consecutive vectors of one kind, each a row with its box, its cells and those around them."""
        number, part = 0, TaskContext.get().partitionId()
        around = np.stack(np.meshgrid(*[[-1, 0, 1]] * KEYED), -1).reshape(-1, KEYED)
        for batch in batches:
            kinds = np.array(batch.column("kind").to_pylist(), object)
            ends = [*(np.flatnonzero(kinds[1:] != kinds[:-1]) + 1).tolist(), len(kinds)]
            begin = 0
            for end in ends:
                width = len(batch.column("vector")[begin]) if end > begin else 1
                rows = max(LEAF, block_cells // width)
                for start in range(begin, end, rows):
                    own = batch.slice(start, min(rows, end - start))
                    values = unit(own.column("vector").flatten().to_numpy().reshape(own.num_rows, width))
                    at = values @ basis[:width]
                    cells = np.unique(np.floor(at[:, :KEYED] / side).astype(np.int64), axis=0)
                    near = np.unique((cells[:, None, :] + around).reshape(-1, KEYED), axis=0)
                    yield pa.RecordBatch.from_pylist([{
                        "kind": kinds[start], "block": (part << 32) + number, "low": at.min(axis=0).tolist(),
                        "high": at.max(axis=0).tolist(), "cells": cells.tolist(), "near": near.tolist(),
                        "ids": own.column("id").to_numpy().tobytes(), "n": own.column("n").to_numpy().tobytes(),
                        "vectors": values.tobytes()}], schema=stored)
                    number += 1
                begin = end

    cells = pa.list_(pa.list_(pa.int64()))
    stored = pa.schema([("kind", pa.string()), ("block", pa.int64()), ("low", pa.list_(pa.float64())),
                        ("high", pa.list_(pa.float64())), ("cells", cells), ("near", cells), ("ids", pa.binary()),
                        ("n", pa.binary()), ("vectors", pa.binary())])
    blocks = materialize(ordered.mapInArrow(
        cut, "kind string, block long, low array<double>, high array<double>, cells array<array<long>>, "
             "near array<array<long>>, ids binary, n binary, vectors binary"))

    ours = blocks.select("kind", F.explode("cells").alias("cell"), F.col("block").alias("a"), "low", "high")
    theirs = blocks.select("kind", F.explode("near").alias("cell"), F.col("block").alias("b"),
                           F.col("low").alias("_low"), F.col("high").alias("_high"))
    gap = F.expr("aggregate(sequence(0, size(low) - 1), 0D, (sum, i) -> sum + "
                 "power(greatest(0D, _low[i] - high[i], low[i] - _high[i]), 2))")
    pairs = ours.join(theirs, ["kind", "cell"]).where((F.col("a") <= F.col("b")) & (gap <= reach)).select("a", "b").distinct()

    def payload(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), F.struct("ids", "n", "vectors").alias(f"{name}_rows"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                same = batch.column("a")[row] == batch.column("b")[row]
                (left, left_ids, left_n), (right, right_ids, right_n) = (
                    _unpacked(batch.column(name)[row].as_py()) for name in ("a_rows", "b_rows"))
                i, j = close_pairs(left, right, left @ basis[:left.shape[1]], right @ basis[:left.shape[1]],
                                   least_cosine, same)
                if not len(i):
                    continue
                ids, weights = (left_ids, left_n) if same else (np.append(left_ids, right_ids), np.append(left_n, right_n))
                order = np.argsort(ids, kind="stable")
                place = np.empty(len(ids), np.int64)
                place[order] = np.arange(len(ids))
                i, j = place[i], place[j if same else j + len(left)]
                ids, weights = ids[order], weights[order]
                links = (np.bincount(i, weights[j], len(ids)) + np.bincount(j, weights[i], len(ids))).astype(np.int64)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(ids[_reached(i, j, len(ids))[linked]]), pa.array(links[linked])],
                    names=["a", "b", "links"])

    found = materialize(pairs.join(payload("a"), "a").join(payload("b"), "b").mapInArrow(join, "a long, b long, links long"))

    roots = components(found.select("a", "b"))
    copies = groups.where("n > 1").select("kind", "vector", F.col("id").alias("first"), "n")
    members = points.join(sized(copies, max_rows=COPY_CELLS // widest), ["kind", "vector"]).select("id", "first", "n")
    links = (groups.select("id", F.col("id").alias("first"), "n").where("n = 1").union(members)
             .join(found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
             .join(roots.withColumnRenamed("id", "first"), "first", "left")
             .groupBy("id").agg(F.max(F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                F.min(F.coalesce("root", "first")).alias("root")).where("n_links > 0"))
    return vectors.select(F.col(id_col).cast("long").alias("id")).join(links, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("root", "id")).alias("kept"))


def _unpacked(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, weights = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["n"], np.int64)
    return np.frombuffer(row["vectors"]).reshape(len(ids), -1), ids, weights
