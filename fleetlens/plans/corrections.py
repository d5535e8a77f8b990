"""Corrections of what daily exports sent or missed.

Sessions that landed too late for the daily export are sent in nightly
correction runs, each exactly once.  A correction run on a date sends the late sessions that landed before that day
began and that no earlier run sent.  What was sent, and up to when, is
published in one step at the end of a run: one that stops sends nothing, and the
next one takes over its part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.operators import relational as REL
from fleetlens.operators import temporal as TMP
from fleetlens.session import materialize
from fleetlens.sources.published import Published
from fleetlens.sources.tables import FleetTables


def resend_late_sessions(late: DataFrame, first: dt.date, until: dt.date, state_dir: str) -> DataFrame:
    """Hold the correction runs up to ``until`` that were not held yet, and sum up all runs so far.

    ``late`` holds the late sessions (``audits.late_arrival_audit``); ``first``
    is the date of the very first run.  The sessions of several runs are written
    in one job, to a folder per run date and tenant.  Returns fqdn, run_date,
    sessions, hours and oldest (event time).
    """
    spark = late.sparkSession
    state = Published(spark, state_dir)
    number, entry = state.newest()
    done = dt.date.fromisoformat(entry["until"]) if entry else None
    if done is None or done < until:
        waiting = late.filter(F.col("landed_at") < C.ts_lit(until))
        if done is not None:
            waiting = waiting.filter(F.col("landed_at") >= C.ts_lit(done))
        # A row that landed exactly at midnight waits for the run after.
        run_date = F.greatest(C.date_lit(first), F.date_add(F.to_date("landed_at"), 1))
        path = state.new_folder("sent")
        (waiting.withColumn("run_date", run_date).withColumn("tenant", F.col("fqdn"))
         .write.partitionBy("run_date", "tenant").parquet(path))
        entry = {"until": until.isoformat(), "sent": [*entry.get("sent", []), path]}
        state.publish(number, entry)
    return sent_sessions(late, entry["sent"]).groupBy("fqdn", "run_date").agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum("duration_in_millis").cast("double") / C.MS_PER_HOUR).alias("hours"),
        F.min("event_time").alias("oldest"))


def sent_sessions(late: DataFrame, paths: list[str]) -> DataFrame:
    """Every session that the runs writing to ``paths`` sent, with its run date."""
    schema = T.StructType([*late.schema.fields, T.StructField("run_date", T.DateType())])
    rows = [late.sparkSession.read.schema(schema).parquet(path).select(schema.names) for path in paths]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def _versions_sent(log: DataFrame, days: DataFrame) -> DataFrame:
    """What the export of each of ``days`` took for the current version of a reservation: the newest one logged before it."""
    keys = ["fqdn", "reservation_id"]
    # Exports run at midnight, so the last version of each day is enough.
    daily = TMP.latest_version(log.withColumn("_logged", F.to_date("event_time")), [*keys, "_logged"], "id")
    known = REL.join_null_safe(daily, days.withColumnRenamed("run_date", "_run"), keys).filter(F.col("_logged") < F.col("_run"))
    return TMP.latest_version(known, [*keys, "_run"], "id").filter(F.col("run_date") == F.col("_run")).drop("_run", "_logged")


def idle_hours_corrections(t: FleetTables, bucket_us: int = TMP.HOUR_US) -> DataFrame:
    """Idle reserved hours that daily exports sent wrongly, because a session or a change became known only later.

    The export of a day sends the reservations that ended the day before, from
    the changes logged and the sessions landed by then.  A row says what was
    sent for a reservation, what is true by now, and the difference; a
    reservation moved to another day after it was sent has a row for each day.
    """
    keys = ["fqdn", "reservation_id", "run_date"]
    log = t.reservation_events.withColumn("run_date", F.date_add(F.to_date(C.round_to_second("end_time")), 1))
    sent = _versions_sent(log, log.select(*keys).distinct()).withColumn("_sent", F.lit(1))
    true = TMP.latest_version(log, keys[:2], "id").withColumn("_sent", F.lit(0))
    versions = sent.unionByName(true).filter(FL.live_reservation()) \
        .groupBy(*keys, "id", "handset_id", "start_time", "end_time") \
        .agg(F.max("_sent").alias("_sent"), F.min("_sent").alias("_only_sent"))
    versions = materialize(versions)

    closes = t.session_landings.filter((F.col("event_type") == "HS_CLOSE") & FL.not_error()) \
        .select("fqdn", "handset_id", "event_time", "duration_in_millis", "landed_at")
    inside = (F.col("event_time") >= F.col("start_time")) & (F.col("event_time") <= F.col("end_time"))
    in_time = F.col("landed_at") < F.col("run_date").cast("timestamp")
    used = TMP.bucketed_range_pairs(versions.select("fqdn", "id", "run_date", "handset_id", "start_time", "end_time"), closes,
                                    ["fqdn", "handset_id"], "start_time", "end_time", "event_time", closed=True, bucket_us=bucket_us) \
        .filter(inside).groupBy("fqdn", "id").agg(
            F.sum("duration_in_millis").alias("_all_ms"), F.sum(F.when(in_time, F.col("duration_in_millis"))).alias("_known_ms"))

    def idle_us(used_ms: str, counts: Column) -> Column:
        free = C.elapsed_us("start_time", "end_time") - F.coalesce(used_ms, F.lit(0)) * 1000
        return F.sum(F.when(counts, F.greatest(free, F.lit(0))).otherwise(0))
    compared = versions.join(used, ["fqdn", "id"], "left").groupBy(*keys).agg(
        idle_us("_known_ms", F.col("_sent") == 1).alias("_was"), idle_us("_all_ms", F.col("_only_sent") == 0).alias("_is"))

    def hours(us) -> Column:
        return us.cast("double") / 3.6e9
    return compared.filter(F.col("_was") != F.col("_is")).select(
        *keys, hours(F.col("_was")).alias("sent_hours"), hours(F.col("_is")).alias("true_hours"),
        hours(F.col("_is") - F.col("_was")).alias("correction"))
