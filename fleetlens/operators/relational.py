"""Set operations, distinct rows and bounded top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.temporal import HOUR_US, bucket_of


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: rows of all inputs by column name, each distinct row once."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct()


def append_all(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION ALL`` by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def ranked(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
           rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order`` (ties broken by ``order`` only).

    Spark plans ``row_number() <= k`` with a partial per-partition limit ahead
    of the shuffle, so at most ``k`` rows per group leave each map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def newest_per_group(df: DataFrame, group: Sequence[str], time_col: str, order: Sequence[Column],
                     k: int, bucket_us: int = HOUR_US, rank_col: str = "_rank") -> DataFrame:
    """The ``k`` newest rows per group, ordered by ``order`` (which starts with time descending).

    A group can be very large (one tenant may hold a third of all rows), so
    the rows are first cut at a per-group time bucket: per group and bucket
    the rows are counted (a partial aggregation), and the newest buckets that
    together hold at least ``k`` rows are kept.  Only those rows reach the
    final ranking, so its input is ``k`` plus one bucket per group, however
    large the group.  The cuts, one row per group, are sent to the rows, which
    are not gathered by group before.  The result is exact.
    """
    return _first_k_by_time(df, group, time_col, order, k, bucket_us, rank_col, newest=True)


def oldest_per_group(df: DataFrame, group: Sequence[str], time_col: str, order: Sequence[Column],
                     k: int, bucket_us: int = HOUR_US, rank_col: str = "_rank") -> DataFrame:
    """The ``k`` oldest rows per group, rows without a time last; ``order`` starts with time ascending, NULLs last.

    Cut like ``newest_per_group`` from the oldest bucket on; rows without a
    time are kept only for groups with fewer than ``k`` timed rows.
    """
    return _first_k_by_time(df, group, time_col, order, k, bucket_us, rank_col, newest=False)


def _first_k_by_time(df, group, time_col, order, k, bucket_us, rank_col, newest):
    b = bucket_of(time_col, bucket_us)
    counts = df.filter(F.col(time_col).isNotNull()).groupBy(*group, b.alias("_b")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    direction = F.col("_b").desc() if newest else F.col("_b").asc()
    w = Window.partitionBy(*group).orderBy(direction).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.withColumn("_cum", F.sum("_n").over(w)).filter(F.col("_cum") >= k).groupBy(*group)
    cutoff = reached.agg((F.max("_b") if newest else F.min("_b")).alias("_cut"))
    inside = (F.col("_b") >= F.col("_cut")) if newest else (F.col("_b") <= F.col("_cut"))
    kept = df.withColumn("_b", b).join(F.broadcast(cutoff), list(group), "left") \
        .filter(F.col("_cut").isNull() | (F.col("_b").isNotNull() & inside)).drop("_b", "_cut")
    return ranked(kept, group, order, k, rank_col)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, with one copy of each key column.

    Group keys of audit logs (user, device) can be NULL, and a NULL group is
    a group like any other.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")))
    return joined.drop(*[f"_r_{k}" for k in keys])
