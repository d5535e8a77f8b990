"""Streaming jobs: stop after part of the log, restart on the same checkpoint, compare with batch."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.plans import oracle
from fleetlens.plans import activity as U
from fleetlens.sources.tables import SCHEMAS, load_tables
from fleetlens.streaming import jobs as ST
from tests.builders import land, ts
from tests.compare import assert_same, duck, spark_rows

SQL = oracle.all_sql()


def _land_in_parts(spark, root, table, folder, months):
    """Write the log as one file per month of event time, in month order (the arrival order here)."""
    log = load_tables(spark, root).get(table)
    for y, m in months:
        part = log.filter((F.year("event_time" if table != "billing_events" else "end_time") == y)
                          & (F.month("event_time" if table != "billing_events" else "end_time") == m))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging/{y}-{m:02d}")
        (src,) = [p for p in os.listdir(f"{folder}/staging/{y}-{m:02d}") if p.endswith(".parquet")]
        os.makedirs(f"{folder}/landing", exist_ok=True)
        os.replace(f"{folder}/staging/{y}-{m:02d}/{src}", f"{folder}/landing/{y}-{m:02d}.parquet")


MONTHS = [(2024, m) for m in range(1, 8)]


def _two_runs(spark, root, table, scratch, job, **kwargs):
    _land_in_parts(spark, root, table, scratch, MONTHS[:3])
    job(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out", files_per_trigger=1, **kwargs)
    _land_in_parts(spark, root, table, scratch, MONTHS[3:])
    return job(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out", files_per_trigger=2, **kwargs)


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


def test_hourly_used_hours_survive_restart(spark, sf0001, con, scratch):
    result = _two_runs(spark, sf0001, "session_events", scratch, ST.hourly_used_hours)
    assert_same(result, con, SQL["stream_hourly_used_hours"])


def test_charge_totals_survive_restart(spark, sf0001, con, scratch):
    result = _two_runs(spark, sf0001, "billing_events", scratch, ST.charge_totals)
    assert_same(result, con, SQL["stream_charge_totals"])


def test_dedup_emits_each_row_once_across_restarts(spark, sf0001, con, scratch):
    result = _two_runs(spark, sf0001, "session_events", scratch, ST.dedup_session_events)
    assert_same(result, con, SQL["stream_dedup_session_events"])


def test_device_status_does_not_depend_on_the_order_of_arrival(spark, sf0001, con, scratch):
    _land_in_parts(spark, sf0001, "session_events", scratch, MONTHS[4:])
    ST.device_status(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out", files_per_trigger=1)
    _land_in_parts(spark, sf0001, "session_events", scratch, MONTHS[:4])
    result = ST.device_status(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out", files_per_trigger=2)
    assert_same(result, con, SQL["stream_device_status"])


def test_at_one_instant_a_close_and_then_the_smallest_name_decide(spark, scratch):
    def row(device, kind, user, time="2024-03-01 10:00", status="Success"):
        return "a.example", ts(time), kind, status, user, device, 1, None, "C"
    land(spark, scratch, session_events=[
        row("D1", "HS_OPEN", "a"), row("D1", "HS_CLOSE", None), row("D1", "HS_CLOSE", "bb"), row("D1", "HS_CLOSE", "b"),
        row("D1", "HS_CLOSE", "\u00e9"), row("D1", "HS_OPEN", "z", "2024-03-01 11:00", None), row("D2", "HS_OPEN", None),
        row("D2", "HS_CLOSE", "a", "2024-03-01 09:00"), row("D3", "HS_REBOOT", "a"), row(None, "HS_OPEN", "a")])
    got = ST.device_status(spark, f"{scratch}/session_events.parquet", f"{scratch}/ckpt", f"{scratch}/out")
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        ("D1", "free", at(10), "b", at(11)), ("D2", "in use", at(10), None, at(10)), ("D3", "unknown", None, None, at(10))]


def test_used_sessions_stream_matches_batch_after_restart(spark, sf0001, scratch):
    t = load_tables(spark, sf0001)
    scope = U.fleet_scope(t, "2024-07-01")
    _land_in_parts(spark, sf0001, "session_events", scratch, MONTHS[:3])
    ST.used_sessions_stream(spark, f"{scratch}/landing", t, scope, f"{scratch}/ckpt", f"{scratch}/out",
                            files_per_trigger=1)
    _land_in_parts(spark, sf0001, "session_events", scratch, MONTHS[3:])
    got = ST.used_sessions_stream(spark, f"{scratch}/landing", t, scope, f"{scratch}/ckpt", f"{scratch}/out",
                                  files_per_trigger=2)
    # The stream drops rows landed twice; the batch feed merges them by its distinct.
    want = U.activity_feed(t, scope).filter(F.col("entry_type") != "Unused")
    assert spark_rows(got.distinct()) == spark_rows(want)


def test_rows_that_land_weeks_late_are_kept_apart_and_never_lost(spark, scratch):
    user, day = "ann@client.example", 86_400
    t = land(spark, f"{scratch}/tables",
             tenants=[("a.example", "192.0.2.1", "UTC", None, "Y", "A Corp", "production")])

    def row(time):
        return "a.example", ts(time), "HS_CLOSE", "Success", user, "D1", 600_000, None, "C"
    # Each file lands two hours after midnight of its day; the last one brings old sessions, one of them for the second time.
    files = {"2024-03-02": ["2024-03-01 10:00", "2024-03-01 11:00"], "2024-05-02": ["2024-05-01 10:00"],
             "2024-05-03": ["2024-03-01 12:00", "2024-05-01 10:00", "2024-05-02 10:00"]}
    os.makedirs(f"{scratch}/landing")
    for landed, times in files.items():
        path = f"{scratch}/landing/{landed}.parquet"
        pq.write_table(spark.createDataFrame([row(x) for x in times], SCHEMAS["session_events"]).toArrow(), path)
        os.utime(path, (ts(f"{landed} 02:00").timestamp(),) * 2)
    scope = U.fleet_scope(t, "2024-07-01")
    got = ST.used_sessions_stream(spark, f"{scratch}/landing", t, scope, f"{scratch}/ckpt", f"{scratch}/out",
                                  files_per_trigger=1)
    times = lambda df: sorted(r[0] for r in df.select(F.date_format("event_time", "yyyy-MM-dd HH:mm")).collect())
    assert times(got) == sorted({x for times in files.values() for x in times})
    assert times(ST.late_used_sessions(spark, f"{scratch}/out")) == ["2024-03-01 12:00"]


def test_hourly_windows_are_written_once_when_final(spark, sf0001, scratch):
    _land_in_parts(spark, sf0001, "session_events", scratch, MONTHS[:3])
    final = spark.read.schema("fqdn string, window_start timestamp, window_end timestamp")
    ST.hourly_used_hours(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out", files_per_trigger=1)
    first = set(map(tuple, final.parquet(f"{scratch}/out").collect()))
    assert first and max(row[2] for row in first) < dt.datetime(2024, 3, 20)
    _land_in_parts(spark, sf0001, "session_events", scratch, MONTHS[3:])
    ST.hourly_used_hours(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out")
    rows = list(map(tuple, final.parquet(f"{scratch}/out").collect()))
    assert len(rows) == len(set(rows)) > len(first) and first < set(rows)


def test_files_dated_to_1970_are_read(spark, sf0001, scratch):
    _land_in_parts(spark, sf0001, "session_events", scratch, MONTHS[:1])
    os.utime(f"{scratch}/landing/2024-01.parquet", (0, 0))
    got = ST.dedup_session_events(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out")
    want = spark.read.parquet(f"{scratch}/landing").distinct().count()
    assert got.count() == want > 0
