"""Session analytics over the device session log.

*Used closes* are every stored close event that is not an error (NULL
status excluded) and has a positive duration; repeated rows count each time.
*Sessions* (for interval analytics) are the distinct
``(fqdn, handset_id, username, event_time, duration_in_millis)`` of
successful closes with a positive duration, each covering
``[event_time - duration, event_time)``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.operators import intervals as IV
from fleetlens.operators import relational as REL
from fleetlens.operators.temporal import HOUR_US, bucket_of, bucketed_range_pairs
from fleetlens.session import materialize
from fleetlens.sources.tables import FleetTables

DURATION_BANDS = (
    # (band name, lower bound in ms inclusive); each band ends where the next begins.
    ("lt_1m", 0),
    ("1m_5m", 60_000),
    ("5m_15m", 300_000),
    ("15m_1h", 900_000),
    ("1h_4h", 3_600_000),
    ("4h_24h", 14_400_000),
    ("ge_24h", 86_400_000),
)


def used_closes(t: FleetTables) -> DataFrame:
    return FL.used_closes(t.session_events)


def session_intervals(t: FleetTables) -> DataFrame:
    """Distinct successful sessions of positive length with their start time."""
    closes = t.session_events.filter((F.col("event_type") == "HS_CLOSE") & FL.is_success()
                                     & (F.col("duration_in_millis") > 0)) \
        .select("fqdn", "handset_id", "username", "event_time", "duration_in_millis").distinct()
    start = F.timestamp_micros(F.unix_micros("event_time") - F.col("duration_in_millis") * 1000)
    return closes.withColumn("start_time", start)


def monthly_active_users(t: FleetTables) -> DataFrame:
    """Exact distinct users (case-folded) with a used session, per tenant and month."""
    return (used_closes(t).filter(F.col("username").isNotNull())
            .groupBy("fqdn", F.year("event_time").alias("year"), F.month("event_time").alias("month"))
            .agg(F.countDistinct(F.lower("username")).alias("active_users")))


def approx_monthly_active_users(t: FleetTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of monthly active users; mergeable and constant-memory per group."""
    return (used_closes(t).filter(F.col("username").isNotNull())
            .groupBy("fqdn", F.year("event_time").alias("year"), F.month("event_time").alias("month"))
            .agg(F.approx_count_distinct(F.lower("username"), rsd).cast("double").alias("active_users")))


def top_users_by_hours(t: FleetTables, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` users (case-folded) with the most used hours."""
    per_user = (used_closes(t).filter(F.col("username").isNotNull())
                .groupBy("fqdn", F.lower("username").alias("username"))
                .agg(F.sum("duration_in_millis").alias("_ms"), F.count(F.lit(1)).alias("sessions")))
    top = REL.ranked(per_user, ["fqdn"], [F.col("_ms").desc(), F.col("username").asc()], k)
    return top.select("fqdn", F.col("rank").cast("int"), "username", C.to_hours("_ms").alias("hours"), "sessions")


def top_devices_by_sessions(t: FleetTables, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` devices with the most used sessions."""
    per_device = used_closes(t).groupBy("fqdn", "handset_id") \
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration_in_millis").alias("_ms"))
    top = REL.ranked(per_device, ["fqdn"], [F.col("sessions").desc(), F.col("handset_id").asc_nulls_first()], k)
    return top.select("fqdn", F.col("rank").cast("int"), "handset_id", "sessions", C.to_hours("_ms").alias("hours"))


def duration_band(ms: str = "duration_in_millis"):
    expr = None
    for name, lower in reversed(DURATION_BANDS):
        cond = F.col(ms) >= lower
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def session_duration_histogram(t: FleetTables) -> DataFrame:
    """Used sessions and hours per tenant and duration band."""
    return (used_closes(t).groupBy("fqdn", duration_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration_in_millis").alias("_ms"))
            .select("fqdn", "band", "sessions", C.to_hours("_ms").alias("hours")))


def approx_session_duration_quantiles(t: FleetTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of used session length per tenant (exact count)."""
    q = F.percentile_approx("duration_in_millis", [0.5, 0.9, 0.99], accuracy)
    return (used_closes(t).groupBy("fqdn")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("fqdn", "sessions", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def approx_distinct_handsets_daily(t: FleetTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices seen per tenant and UTC day, any event type."""
    return (t.session_events.filter(F.col("handset_id").isNotNull())
            .groupBy("fqdn", F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("handset_id", rsd).cast("double").alias("devices")))


def dormant_handsets(t: FleetTables, now, days: int = 30) -> DataFrame:
    """Devices with no session log row in the ``days`` before ``now``, with when last seen."""
    now_ts = C.ts_lit(now)
    seen = t.session_events.filter(F.col("event_time") < now_ts) \
        .groupBy("fqdn", F.col("handset_id").alias("name")).agg(F.max("event_time").alias("last_seen"))
    cutoff = now_ts - F.make_interval(days=F.lit(days))
    return (t.handsets.select("fqdn", F.col("id").alias("handset_id"), "name")
            .join(seen, ["fqdn", "name"], "left")
            .filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
            .select("fqdn", "handset_id", "name", "last_seen"))


def overlapping_sessions_audit(t: FleetTables, bucket_us: int = HOUR_US) -> DataFrame:
    """Users whose sessions on one device overlap, with the number of overlapping pairs."""
    s = session_intervals(t)
    counts = IV.overlapping_pair_counts(s, ["fqdn", "handset_id", "username"], "start_time", "event_time", bucket_us)
    return counts.filter(F.col("overlapping_pairs") > 0) \
        .select("fqdn", "handset_id", "username", "sessions", F.col("overlapping_pairs").cast("long"))


def peak_concurrent_sessions(t: FleetTables, bucket_us: int = HOUR_US) -> DataFrame:
    """Per tenant and UTC day, the most sessions open at once and when that was first reached.

    Concurrency changes only at session starts (+1) and ends (-1); deltas at
    one instant are netted.  Every day an interval touches also gets a
    zero delta at midnight, so sessions carried over from the day before are
    counted there.  The running count is a bucketed running sum, so a busy
    tenant is never sorted in one task.
    """
    s = session_intervals(t)
    deltas = s.select("fqdn", F.col("start_time").alias("_t"), F.lit(1).alias("_d")) \
        .unionByName(s.select("fqdn", F.col("event_time").alias("_t"), F.lit(-1).alias("_d")))
    last_day = F.to_date(F.col("event_time") - F.expr("INTERVAL 1 MICROSECOND"))
    days = s.select("fqdn", F.explode(F.sequence(F.to_date("start_time"), last_day)).alias("day")).distinct()
    midnights = days.select("fqdn", F.col("day").cast("timestamp").alias("_t"), F.lit(0).alias("_d"))
    net = deltas.unionByName(midnights).groupBy("fqdn", "_t").agg(F.sum("_d").alias("_d")) \
        .withColumn("_b", bucket_of("_t", bucket_us))
    counted = IV.bucketed_running_sum(net, ["fqdn"], "_b", [F.col("_t")], "_d", "_open")
    best = F.max(F.struct(F.col("_open"), (-F.unix_micros("_t")).alias("_neg")))
    per_day = counted.withColumn("day", F.to_date("_t")).join(days, ["fqdn", "day"], "left_semi") \
        .groupBy("fqdn", "day").agg(best.alias("_best"))
    return per_day.select("fqdn", "day", F.col("_best._open").alias("peak"),
                          F.timestamp_micros(-F.col("_best._neg")).alias("peak_at"))


def device_utilization_daily(t: FleetTables, bucket_us: int = HOUR_US) -> DataFrame:
    """Per device and UTC day: time in use (overlaps counted once), closes and share of the day."""
    s = session_intervals(t)
    covered = IV.union_length_us(s, ["fqdn", "handset_id"], "start_time", "event_time", bucket_us) \
        .withColumn("day", F.to_date(F.timestamp_micros(F.col("_b") * F.lit(bucket_us)))) \
        .groupBy("fqdn", "handset_id", "day").agg(F.sum("covered_us").alias("_us"))
    closes = s.groupBy("fqdn", "handset_id", F.to_date("event_time").alias("day")) \
        .agg(F.count(F.lit(1)).alias("closes"))
    joined = REL.join_null_safe(covered, closes, ["fqdn", "handset_id", "day"], "full")
    used_ms = F.coalesce(F.col("_us"), F.lit(0)).cast("double") / 1000
    return joined.select("fqdn", "handset_id", "day", used_ms.alias("used_ms"),
                         F.coalesce("closes", F.lit(0)).cast("long").alias("closes"),
                         (used_ms / 86_400_000).alias("utilization")) \
        .filter((F.col("used_ms") > 0) | (F.col("closes") > 0))


def unreserved_sessions(t: FleetTables, active_reservations: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Per device and month, sessions closed while the user held no active reservation on it."""
    s = session_intervals(t)
    res = active_reservations.select("fqdn", "handset_id", F.col("reserved_to").alias("username"),
                                     "start_time", "end_time")
    probes = s.select("fqdn", "handset_id", "username", F.col("event_time").alias("_t"),
                      F.col("duration_in_millis").alias("_ms")).distinct()
    pairs = bucketed_range_pairs(res, probes, ["fqdn", "handset_id", "username"], "start_time", "end_time",
                                 "_t", closed=False, bucket_us=bucket_us)
    reserved = pairs.filter((F.col("_t") >= F.col("start_time")) & (F.col("_t") < F.col("end_time"))) \
        .select("fqdn", "handset_id", "username", "_t", "_ms").distinct()
    unreserved = probes.join(reserved, ["fqdn", "handset_id", "username", "_t", "_ms"], "left_anti")
    return (unreserved.groupBy("fqdn", "handset_id", F.year("_t").alias("year"), F.month("_t").alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("_ms").alias("_ms"))
            .select("fqdn", "handset_id", "year", "month", "sessions", C.to_hours("_ms").alias("hours")))


def weekly_activity_trend(t: FleetTables, start: _dt.date, end: _dt.date, recent_weeks: int = 4,
                          internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """Customer hours per tenant and week from ``start`` to ``end`` (both Mondays), against the weeks just before.

    ``change`` is the growth over the mean of the ``recent_weeks`` weeks before;
    a week without sessions counts as 0 hours.  Sessions stored twice count once.
    """
    staff = F.coalesce(FL.ends_with_domain("username", internal_domain), F.lit(False))
    # A short hash stands for the rest of the row, so that long event texts are not shuffled.
    used = used_closes(t).filter(FL.in_window("event_time", start, end) & ~staff).select(
        "fqdn", F.to_date(F.date_trunc("week", "event_time")).alias("week"), F.lower("username").alias("_user"),
        "duration_in_millis", C.row_hash(t.session_events.columns).alias("_row")).distinct()
    weekly = materialize(used.groupBy("fqdn", "week").agg(
        F.sum("duration_in_millis").alias("_ms"), F.countDistinct("_user").alias("active_users")))
    last = C.date_lit(end - _dt.timedelta(weeks=1))
    weeks = weekly.select("fqdn").distinct().withColumn(
        "week", F.explode(F.sequence(C.date_lit(start), last, F.expr("INTERVAL 7 DAYS"))))
    filled = weeks.join(weekly, ["fqdn", "week"], "left").fillna(0, ["_ms", "active_users"])
    by_week = Window.partitionBy("fqdn").orderBy("week")
    before = F.sum("_ms").over(by_week.rowsBetween(-recent_weeks, -1))
    recent = F.when(F.row_number().over(by_week) > recent_weeks, C.to_hours(before) / recent_weeks)
    return filled.withColumn("hours", C.to_hours("_ms")).withColumn("recent_hours", recent).select(
        "fqdn", "week", "hours", "active_users", "recent_hours",
        F.when(F.col("recent_hours") > 0, F.col("hours") / F.col("recent_hours") - 1).alias("change"))


# Numbers of past weeks that a forecast may rest on.
FORECAST_WEEKS = (2, 4, 8, 12, 20)


def daily_sessions(t: FleetTables) -> DataFrame:
    """Used sessions per tenant and UTC day; days without any have no row."""
    return FL.used_closes(t.session_events).groupBy("fqdn", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"))


def weekday_forecast(daily: DataFrame, cutoff: _dt.date, days: int, weeks: int) -> DataFrame:
    """For each of ``days`` days from ``cutoff`` on, the mean of the same weekday in the last ``weeks`` weeks.

    Tenants that started later have their mean over the weeks since then.
    """
    past = daily.filter(F.col("day") < C.date_lit(cutoff))
    history = F.ceil(F.datediff(C.date_lit(cutoff), F.min("day")) / 7)
    tenants = past.groupBy("fqdn").agg(F.least(F.lit(weeks), history).alias("_weeks"))
    recent = past.filter(F.col("day") >= C.date_lit(cutoff - _dt.timedelta(weeks=weeks))) \
        .groupBy("fqdn", F.weekday("day").alias("_weekday")).agg(F.sum("sessions").alias("_sum"))
    last = C.date_lit(cutoff + _dt.timedelta(days=days - 1))
    ahead = tenants.withColumn("day", F.explode(F.sequence(C.date_lit(cutoff), last))).withColumn("_weekday", F.weekday("day"))
    return ahead.join(recent, ["fqdn", "_weekday"], "left").select(
        "fqdn", "day", (F.coalesce("_sum", F.lit(0)) / F.col("_weeks")).alias("forecast"))


def forecast_error(daily: DataFrame, forecast: DataFrame) -> float:
    """The sum of squared differences between a forecast and what happened."""
    joined = forecast.join(daily, ["fqdn", "day"], "left")
    return joined.agg(F.sum(F.pow(F.col("forecast") - F.coalesce("sessions", F.lit(0)), F.lit(2)))).first()[0] or 0.0


def forecast_daily_sessions(t: FleetTables, cutoff: _dt.date, days: int = 28) -> DataFrame:
    """Expected used sessions per tenant for each of the ``days`` days from ``cutoff`` on.

    How many past weeks count is tried out on the ``days`` days before
    ``cutoff``: the number that would have forecast those best is used.
    """
    daily = materialize(daily_sessions(t).filter(F.col("day") < C.date_lit(cutoff)))
    trial = cutoff - _dt.timedelta(days=days)
    weeks = min(FORECAST_WEEKS, key=lambda n: forecast_error(daily, weekday_forecast(daily, trial, days, n)))
    return weekday_forecast(daily, cutoff, days, weeks)
