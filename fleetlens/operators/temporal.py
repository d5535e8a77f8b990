"""Time-based operators over audit logs.

Range and as-of joins are expressed as equi-joins on the entity keys plus a
time bucket.  Windows are never partitioned by a bare entity key over the raw
log: one lab device can hold a tenth of all rows, so a window on
``(fqdn, handset_id)`` would send all of them to one task.  Bucketing keeps
every shuffle partition bounded by one bucket's worth of one entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def bucket_of(c: str | Column, bucket_us: int = HOUR_US) -> Column:
    """Index of the fixed-width time bucket holding instant ``c``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.unix_micros(c) / F.lit(bucket_us)).cast("long")


def bucket_span(start: str | Column, end: str | Column, closed: bool,
                bucket_us: int = HOUR_US) -> Column:
    """Array of bucket indexes covering ``[start, end]`` or ``[start, end)``.

    NULL (so ``explode`` emits nothing) for empty or reversed intervals.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    last_instant = end if closed else end - F.expr("INTERVAL 1 MICROSECOND")
    lo, hi = bucket_of(start, bucket_us), bucket_of(last_instant, bucket_us)
    non_empty = (end >= start) if closed else (end > start)
    return F.when(non_empty, F.sequence(lo, hi))


def outer_bounds(intervals: DataFrame, start: str, end: str) -> tuple[Column, Column] | None:
    """The earliest ``start`` and the latest ``end`` as literals for pruning scans; None without rows.

    They travel as microseconds: a timestamp fetched as a Python value would be
    turned into the local time of the driver machine.
    """
    row = intervals.agg(F.min(F.unix_micros(start)), F.max(F.unix_micros(end))).first()
    if row[0] is None or row[1] is None:
        return None
    return F.timestamp_micros(F.lit(row[0])), F.timestamp_micros(F.lit(row[1]))


def latest_version(log: DataFrame, keys: Sequence[str], order: str = "id") -> DataFrame:
    """The row with the highest ``order`` value per key.

    Written as ``max(struct(order, ...))`` so Spark aggregates partially on the
    map side: no group, however large, is ever collected in one task.  Rows
    tied on ``order`` are copies of one another in the logs this serves.
    NULL keys form one group of their own.
    """
    rest = [c for c in log.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order, *rest]])


def bucketed_range_pairs(intervals: DataFrame, events: DataFrame, keys: Sequence[str],
                         start: str, end: str, t: str, closed: bool,
                         extra_last_bucket: bool = False,
                         bucket_us: int = HOUR_US) -> DataFrame:
    """Interval rows paired with events of the same keys in the buckets they cover.

    Each interval is exploded into the buckets it spans (bounded by its own
    length) and equi-joined with events on ``keys + bucket``.  The caller
    applies the exact range test.  With ``extra_last_bucket`` the bucket of
    ``end`` is always included, for "first event at or after end" lookups.
    """
    span = bucket_span(start, end, closed=closed or extra_last_bucket, bucket_us=bucket_us)
    if extra_last_bucket:
        span = F.coalesce(span, F.array(bucket_of(end, bucket_us)))
    iv = intervals.withColumn("_bucket", F.explode(span))
    ev = events.withColumn("_bucket", bucket_of(t, bucket_us))
    return iv.join(ev, [*keys, "_bucket"], "inner")


def interval_sum(intervals: DataFrame, events: DataFrame, id_cols: Sequence[str],
                 keys: Sequence[str], start: str, end: str, t: str, value: str,
                 out: str, closed: bool = True, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``out`` = sum of ``value`` over events with matching keys and ``t`` in the interval.

    ``closed`` selects ``[start, end]`` rather than ``[start, end)``.
    Intervals with no such event get 0.  ``id_cols`` must identify an interval.
    """
    iv = intervals.select(*id_cols, *[k for k in keys if k not in id_cols], start, end).dropDuplicates(list(id_cols))
    ev = events.select(*keys, t, value)
    pairs = bucketed_range_pairs(iv, ev, keys, start, end, t, closed, bucket_us=bucket_us)
    hi = (F.col(t) <= F.col(end)) if closed else (F.col(t) < F.col(end))
    sums = pairs.filter((F.col(t) >= F.col(start)) & hi) \
        .groupBy(*id_cols).agg(F.sum(value).alias(out))
    return intervals.join(sums, list(id_cols), "left") \
        .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast(sums.schema[out].dataType)))


def next_event_after_bucket(probes: DataFrame, events: DataFrame, keys: Sequence[str],
                            probe_bucket: str, t: str, out: str,
                            bucket_us: int = HOUR_US) -> DataFrame:
    """For each probe, the earliest event time in a bucket *after* ``probe_bucket``.

    Events are first reduced to one row per ``keys`` and bucket (the earliest
    time), so the window below runs over at most one row per bucket per
    entity, however many raw events there are.  The window walks buckets in
    descending order with probes ahead of events in the same bucket, and takes
    the last event time seen: the earliest one in a later bucket.
    """
    per_bucket = events.groupBy(*keys, bucket_of(t, bucket_us).alias("_b")) \
        .agg(F.min(t).alias("_first")).withColumn("_is_probe", F.lit(0))
    p = probes.select(*keys, F.col(probe_bucket).alias("_b")).distinct() \
        .withColumn("_first", F.lit(None).cast("timestamp")).withColumn("_is_probe", F.lit(1))
    w = Window.partitionBy(*keys).orderBy(F.col("_b").desc(), F.col("_is_probe").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = per_bucket.unionByName(p) \
        .withColumn(out, F.last("_first", ignorenulls=True).over(w)) \
        .filter(F.col("_is_probe") == 1).select(*keys, F.col("_b").alias(probe_bucket), out)
    return probes.join(found, [*keys, probe_bucket], "left")


def first_event_at_or_after(probes: DataFrame, events: DataFrame, keys: Sequence[str],
                            at: str, t: str, out: str, id_cols: Sequence[str],
                            bucket_us: int = HOUR_US) -> DataFrame:
    """As-of forward join: the earliest event time ``>= at`` with the same keys.

    Exact, with no pairing of a probe with every later event: the same bucket
    is searched by an equi-join, later buckets through a per-bucket summary.
    """
    p = probes.select(*id_cols, *[k for k in keys if k not in id_cols], at).dropDuplicates(list(id_cols)) \
        .withColumn("_pb", bucket_of(at, bucket_us))
    ev = events.select(*keys, t)
    same = p.join(ev.withColumn("_pb", bucket_of(t, bucket_us)), [*keys, "_pb"], "inner") \
        .filter(F.col(t) >= F.col(at)).groupBy(*id_cols).agg(F.min(t).alias("_same"))
    later = next_event_after_bucket(p, ev, keys, "_pb", t, "_later", bucket_us)
    result = later.join(same, list(id_cols), "left") \
        .select(*id_cols, F.coalesce("_same", "_later").alias(out))
    return probes.join(result, list(id_cols), "left")


def without_near_match(rows: DataFrame, others: DataFrame, keys: Sequence[str], at: str, slack_us: int) -> DataFrame:
    """Rows for which ``others`` holds none with equal keys (NULL equals NULL) and ``at`` at most ``slack_us`` away.

    ``at`` is a time in microseconds; without one a row matches nothing.  The
    others are entered in each time bucket that they reach, so this is an
    anti-join on keys and bucket, and no pair is ever made.
    """
    width = max(1, 2 * slack_us)

    def bucket(c):
        return F.floor(c / F.lit(width)).cast("long")
    near = others.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col(at).alias("_o_at")).distinct()
    near = near.withColumn("_o_bucket", F.explode(F.array_distinct(F.array(
        bucket(F.col("_o_at") - slack_us), bucket(F.col("_o_at") + slack_us)))))
    match = (F.col("_bucket") == F.col("_o_bucket")) & (F.abs(F.col(at) - F.col("_o_at")) <= slack_us)
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    return rows.withColumn("_bucket", bucket(F.col(at))).join(near, match, "left_anti").drop("_bucket")
