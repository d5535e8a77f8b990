"""Properties of the feed and the ledger."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import tokens as TK
from fleetlens.plans import activity as U
from fleetlens.sources.tables import load_tables
from tests.builders import land
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_tables(spark, sf0001)


def _biggest_tenant(tables):
    return tables.session_events.groupBy("fqdn").count().orderBy(F.desc("count"), "fqdn").first()["fqdn"]


def test_adjacent_windows_union_to_the_whole(spark, tables):
    fqdn = _biggest_tenant(tables)
    whole = U.activity_export(tables, spark, fqdn, "Europe/Berlin", "2024-01-01", "2024-07-01")
    parts = [U.activity_export(tables, spark, fqdn, "Europe/Berlin", a, b)
             for a, b in (("2024-01-01", "2024-02-15"), ("2024-02-15", "2024-05-03"), ("2024-05-03", "2024-07-01"))]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert spark_rows(union) == spark_rows(whole)


def test_fleet_feed_equals_each_listing_exported_alone(spark, tables):
    fleet = U.fleet_activity_export(tables, "2024-07-01")
    singles = None
    for r in U.active_tenants(tables.tenants).collect():
        one = U.activity_export(tables, spark, r.fqdn, r.tz, r.last_sync or U.DEFAULT_FIRST_SYNC, "2024-07-01")
        singles = one if singles is None else singles.unionByName(one)
    assert spark_rows(fleet) == spark_rows(singles)


def test_reserved_activity_is_the_true_overlap_for_disjoint_sessions(spark, tmp_path):
    rng = random.Random(21)
    day = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    rows = {k: [] for k in ("session_events", "reservation_events", "fleet_users", "handsets", "accounts")}
    expected = {}
    for n in range(40):
        fqdn = f"p{n}.example"
        user = f"u{n}@client.example"  # made-up customer
        rows["fleet_users"].append((fqdn, 1, user, user, "A", "B", "Co", 1))
        rows["accounts"].append((fqdn, 1, 2.0))
        rows["handsets"].append((fqdn, 1, "D", "L", "M", "X", "iOS", "1", "D"))
        start = day + dt.timedelta(minutes=rng.randrange(0, 600))
        end = start + dt.timedelta(minutes=rng.randrange(1, 300), seconds=rng.randrange(0, 60))
        rows["reservation_events"].append((fqdn, 1, "R", start - dt.timedelta(hours=1), "RESERVATION_ADD", "Success",
                                           "D", user, user, start, end))
        cursor, sessions = start - dt.timedelta(minutes=400), []
        while cursor < end + dt.timedelta(minutes=400):
            begin = cursor + dt.timedelta(minutes=rng.randrange(0, 120), seconds=rng.randrange(0, 60))
            close = begin + dt.timedelta(minutes=rng.randrange(1, 150), milliseconds=rng.randrange(0, 1000))
            sessions.append((begin, close))
            cursor = close
        overlap = sum(max(0.0, (min(e, end) - max(b, start)).total_seconds()) for b, e in sessions)
        expected[fqdn] = math.ceil(round(overlap * 1_000_000) / 60_000_000)
        for b, e in sessions:
            ms = round((e - b).total_seconds() * 1000)
            rows["session_events"].append((fqdn, e, "HS_CLOSE", "Success", user, "D", ms, None, "C"))
    t = land(spark, str(tmp_path), **rows)
    got = {r.fqdn: r.tokens_used for r in TK.token_reservations(t, "2024-01-01", "2025-01-01").collect()}
    assert got == expected
