"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans import oracle
from fleetlens.sources.tables import load_tables
from fleetlens.functions import filters as FL
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approx_monthly_active_users(spark, sf001, con):
    exact = {(r[0], r[1], r[2]): r[3] for r in con.execute(oracle.all_sql()["monthly_active_users"]).fetchall()}
    got = {(r.fqdn, r.year, r.month): r.active_users for r in jobs.approx_monthly_active_users(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_distinct_handsets_daily(spark, sf001):
    t = load_tables(spark, sf001)
    exact = {(r.fqdn, r.day): r.n for r in t.session_events.filter(F.col("handset_id").isNotNull())
             .groupBy("fqdn", F.to_date("event_time").alias("day")).agg(F.countDistinct("handset_id").alias("n"))
             .collect()}
    got = {(r.fqdn, r.day): r.devices for r in jobs.approx_distinct_handsets_daily(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_quantiles_are_data_values_near_their_rank(spark, sf001):
    t = load_tables(spark, sf001)
    durations = {}
    for r in FL.used_closes(t.session_events).select("fqdn", "duration_in_millis").collect():
        durations.setdefault(r.fqdn, []).append(r.duration_in_millis)
    for r in jobs.approx_session_duration_quantiles(spark, sf001).collect():
        values = sorted(durations[r.fqdn])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1
