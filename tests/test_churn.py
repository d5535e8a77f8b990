"""The risk of leaving: better than the mean, blind to the future, defined without history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import filters as FL
from fleetlens.plans import churn as CH
from fleetlens.sources.tables import load_tables
from tests.builders import land, ts


@pytest.mark.parametrize("cutoff", [dt.date(2024, 6, 3), dt.date(2024, 5, 6)])
def test_risk_beats_the_true_mean(spark, sf001, cutoff):
    t = load_tables(spark, sf001)
    risk = {(r.fqdn, r.username): r.risk for r in CH.user_churn_risk(t, cutoff).collect()}
    until = cutoff + dt.timedelta(days=CH.AHEAD)
    later = FL.used_closes(t.session_events).filter(FL.in_window("event_time", cutoff, until)) \
        .select("fqdn", F.lower("username")).distinct()
    stayed = set(map(tuple, later.collect()))
    outcome = {user: float(user not in stayed) for user in risk}
    mean = sum(outcome.values()) / len(outcome)
    error = sum((risk[u] - y) ** 2 for u, y in outcome.items())
    assert len(risk) >= 100 and 0 < mean < 1 and all(0 <= p <= 1 for p in risk.values())
    assert error <= 0.8 * sum((mean - y) ** 2 for y in outcome.values())


def test_only_earlier_rows_count(spark, sf0001):
    t, cutoff = load_tables(spark, sf0001), dt.date(2024, 6, 3)
    cut = load_tables(spark, sf0001)
    cut._frames["session_events"] = t.session_events.filter(F.col("event_time") < F.lit("2024-06-03").cast("timestamp"))
    assert sorted(CH.user_churn_risk(cut, cutoff).collect()) == sorted(CH.user_churn_risk(t, cutoff).collect())


def _risks(spark, path, *sessions):
    rows = [("t.example", ts(time), "HS_CLOSE", "Success", user, "D", 5, None, "C") for user, time in sessions]
    return {r.username: r.risk for r in CH.user_churn_risk(land(spark, path, session_events=rows), dt.date(2024, 6, 3)).collect()}


def test_little_history_gives_defined_risks(spark, scratch):
    assert _risks(spark, f"{scratch}/none") == {}
    recent = [("Ann", "2024-06-01 10:00"), ("ann", "2024-06-02 10:00"), (None, "2024-06-02 10:00"), ("o@fleetops.example", "2024-06-02 10:00"),
              ("late", "2024-06-03 00:00"), ("edge", "2024-05-06 00:00"), ("old", "2024-04-07 23:59")]
    assert _risks(spark, f"{scratch}/new", *recent[:5]) == {"ann": 0.5}
    assert set(_risks(spark, f"{scratch}/edge", *recent)) == {"ann", "edge"}
    stayed = _risks(spark, f"{scratch}/stayed", ("ann", "2024-05-01 10:00"), ("ann", "2024-05-20 10:00"))
    assert 0 <= stayed["ann"] <= 0.5
    left = _risks(spark, f"{scratch}/left", ("bob", "2024-03-01 10:00"), ("ann", "2024-06-01 10:00"))
    assert 0.5 <= left["ann"] <= 1
