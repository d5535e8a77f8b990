"""Reservation state from the reservation change log.

A reservation is the log row with the highest ``id`` among its rows (ids grow
with time within a tenant; rows equal in ``fqdn`` and ``id`` are copies).  It
is *live* when that row succeeded and is not a deletion logged before the
booked start.  The current-state table can be rebuilt from the whole log or
maintained by merging batches of log rows, higher id winning, which makes
re-applying a batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.operators import intervals as IV
from fleetlens.operators import temporal as TMP
from fleetlens.plans import activity as U
from fleetlens.sources.merged import MergedTable
from fleetlens.sources.tables import FleetTables

STATE_COLUMNS = ("fqdn", "reservation_id", "last_id", "event_type", "status", "event_time", "handset_id",
                 "username", "reserved_to", "start_time", "end_time", "live")

_LOG_COLUMNS = ("fqdn", "id", "reservation_id", "event_time", "event_type", "status", "handset_id",
                "username", "reserved_to", "start_time", "end_time")


def current_state(log: DataFrame) -> DataFrame:
    """Latest row per ``(fqdn, reservation_id)`` with its ``live`` flag; NULL ids ignored."""
    rows = log.select(*_LOG_COLUMNS).filter(F.col("reservation_id").isNotNull())
    last = TMP.latest_version(rows, ["fqdn", "reservation_id"], "id")
    return last.withColumn("live", FL.live_reservation()).withColumnRenamed("id", "last_id") \
        .select(*STATE_COLUMNS)


def reservation_current_state(t: FleetTables) -> DataFrame:
    return current_state(t.reservation_events)


def active_reservations(t: FleetTables) -> DataFrame:
    """Live current reservations that are not deletions."""
    return reservation_current_state(t).filter(F.col("live") & (F.col("event_type") != "RESERVATION_DELETE"))


def reservation_lifecycle(t: FleetTables) -> DataFrame:
    """Per reservation: creation time, edit counts, failures and first and last booked length."""
    rows = t.reservation_events.filter(F.col("reservation_id").isNotNull()) \
        .dropDuplicates(["fqdn", "id"])
    ok = FL.is_success()
    minutes = C.elapsed_us("start_time", "end_time").cast("double") / 60_000_000
    agg = rows.groupBy("fqdn", "reservation_id").agg(
        F.min(F.when(ok & (F.col("event_type") == "RESERVATION_ADD"), F.col("event_time"))).alias("created_at"),
        F.count(F.when(ok & (F.col("event_type") == "RESERVATION_UPDATE"), 1)).alias("updates"),
        F.count(F.when(ok & (F.col("event_type") == "RESERVATION_DELETE"), 1)).alias("deletes"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.min(F.struct(F.col("id"), minutes.alias("m"))).alias("_first"),
        F.max(F.struct(F.col("id"), minutes.alias("m"))).alias("_last"))
    return agg.select("fqdn", "reservation_id", "created_at", "updates", "deletes", "failed",
                      F.col("_first.m").alias("first_minutes"), F.col("_last.m").alias("last_minutes"),
                      ((F.col("updates") + F.col("deletes")) > 0).alias("modified"))


def double_booked_reservations(t: FleetTables, bucket_us: int = TMP.HOUR_US) -> DataFrame:
    """Pairs of active reservations booking one device for overlapping times.

    Reservations are exploded into the time buckets they cover and paired only
    within a device and bucket; each pair is kept in the one bucket holding
    the start of its overlap, so it is reported once.
    """
    act = active_reservations(t).select("fqdn", "handset_id", "reservation_id", "start_time", "end_time") \
        .dropDuplicates(["fqdn", "reservation_id"])
    span = TMP.bucket_span("start_time", "end_time", closed=False, bucket_us=bucket_us)
    ex = act.withColumn("_b", F.explode(span))
    a = ex.select("fqdn", "handset_id", "_b", F.col("reservation_id").alias("reservation_id_a"),
                  F.col("start_time").alias("_sa"), F.col("end_time").alias("_ea"))
    b = ex.select("fqdn", "handset_id", "_b", F.col("reservation_id").alias("reservation_id_b"),
                  F.col("start_time").alias("_sb"), F.col("end_time").alias("_eb"))
    pairs = a.join(b, ["fqdn", "handset_id", "_b"], "inner") \
        .filter(F.col("reservation_id_a") < F.col("reservation_id_b")) \
        .withColumn("overlap_start", F.greatest("_sa", "_sb")) \
        .withColumn("overlap_end", F.least("_ea", "_eb")) \
        .filter((F.col("overlap_end") > F.col("overlap_start"))
                & (TMP.bucket_of("overlap_start", bucket_us) == F.col("_b")))
    return pairs.select("fqdn", "handset_id", "reservation_id_a", "reservation_id_b", "overlap_start",
                        "overlap_end",
                        (C.elapsed_us("overlap_start", "overlap_end").cast("double") / 60_000_000)
                        .alias("overlap_minutes"))


def free_device_slots(t: FleetTables, start, end) -> DataFrame:
    """When each device is free: the stretches of ``[start, end)`` between its active reservations."""
    devices = t.handsets.select("fqdn", F.col("name").alias("handset_id")).distinct()
    gaps = IV.uncovered(devices, active_reservations(t), ["fqdn", "handset_id"], "start_time", "end_time",
                        C.ts_lit(start), C.ts_lit(end))
    return gaps.select("fqdn", "handset_id", F.col("gap_start").alias("free_from"), F.col("gap_end").alias("free_until"),
                       (C.elapsed_us("gap_start", "gap_end").cast("double") / 60_000_000).alias("free_minutes"))


def idle_reserved_hours_monthly(t: FleetTables) -> DataFrame:
    """Reserved and idle reserved hours of live reservations per tenant and month of their end."""
    idle = U.reservation_idle_hours(t)
    booked = C.elapsed_us("start_time", "end_time").cast("double") / 3.6e9
    return (idle.groupBy("fqdn", F.year("end_time").alias("year"), F.month("end_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("reservations"), F.sum(booked).alias("reserved_hours"),
                 F.coalesce(F.sum(F.when(F.col("duration_hours") > 0, F.col("duration_hours"))), F.lit(0.0))
                 .alias("idle_hours")))


STATE_SCHEMA = ("fqdn string, reservation_id string, last_id long, event_type string, status string, "
                "event_time timestamp, handset_id string, username string, reserved_to string, start_time timestamp, "
                "end_time timestamp, live boolean")


class ReservationStateTable:
    """Current-reservation table that batches of log rows are merged into, the higher id winning.

    The result does not depend on the order of the batches, and a batch that is
    merged again leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, ["fqdn", "reservation_id"], "last_id", STATE_SCHEMA)

    def merge(self, batch: DataFrame, number: int | None = None) -> None:
        self._table.merge(current_state(batch), number)

    def current(self) -> DataFrame:
        return self._table.current()
