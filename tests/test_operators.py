"""Generic operators against brute force on random data, with small buckets so cases cross them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import relational as REL
from fleetlens.operators import temporal as TMP

T0 = dt.datetime(2024, 1, 1)
BUCKET_US = 10 * 60 * 1_000_000  # ten-minute buckets


def _t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _events(rng, n, keys=("a", "b", None)):
    return [(rng.choice(keys), _t(rng.randrange(0, 600)), rng.randrange(-5, 50)) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_event_at_or_after(spark, seed):
    rng = random.Random(seed)
    events = _events(rng, 200)
    probes = [(i, rng.choice(("a", "b")), _t(rng.randrange(0, 700))) for i in range(60)]
    ev = spark.createDataFrame(events, "k string, t timestamp, v long")
    pr = spark.createDataFrame(probes, "pid long, k string, at timestamp")
    got = {r.pid: r.found for r in TMP.first_event_at_or_after(pr, ev, ["k"], "at", "t", "found", ["pid"],
                                                                BUCKET_US).collect()}
    for pid, k, at in probes:
        later = [t for kk, t, _ in events if kk == k and t >= at]
        assert got[pid] == (min(later) if later else None)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("closed", [True, False])
def test_interval_sum(spark, seed, closed):
    rng = random.Random(seed)
    events = _events(rng, 300)
    ivs = []
    for i in range(50):
        s = rng.randrange(0, 600)
        ivs.append((i, rng.choice(("a", "b")), _t(s), _t(s + rng.choice((0, 5, 10, 37, 120)))))
    ev = spark.createDataFrame(events, "k string, t timestamp, v long")
    iv = spark.createDataFrame(ivs, "iid long, k string, s timestamp, e timestamp")
    got = {r.iid: r.total for r in TMP.interval_sum(iv, ev, ["iid"], ["k"], "s", "e", "t", "v", "total", closed,
                                                      BUCKET_US).collect()}
    for iid, k, s, e in ivs:
        want = sum(v for kk, t, v in events if kk == k and s <= t and (t <= e if closed else t < e))
        assert got[iid] == want


def _sessions(rng, n):
    out = []
    for _ in range(n):
        s = rng.randrange(0, 900)
        out.append((rng.choice(("d1", "d2", None)), _t(s), _t(s + rng.randrange(1, 90))))
    return sorted(set(out), key=lambda r: (str(r[0]), r[1], r[2]))


def test_newest_per_group_equals_a_full_sort(spark):
    rng = random.Random(12)
    rows = [(rng.choice(("x", "y")), _t(rng.randrange(0, 3000)), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, t timestamp, id long")
    got = REL.newest_per_group(df, ["g"], "t", [F.col("t").desc(), F.col("id")], 25, BUCKET_US).collect()
    for g in ("x", "y"):
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-(r[1] - T0).total_seconds(), r[2]))[:25]
        assert sorted(r.id for r in got if r.g == g) == sorted(r[2] for r in want)


def test_latest_version_keeps_the_highest_id_per_key(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), (None, 5, "n1"), (None, 4, "n2")]
    df = spark.createDataFrame(rows, "key string, id long, v string")
    got = {r.key: (r.id, r.v) for r in TMP.latest_version(df, ["key"], "id").collect()}
    assert got == {"a": (3, "y"), None: (5, "n1")}


def test_oldest_per_group_puts_untimed_rows_last(spark):
    rng = random.Random(13)
    rows = [(rng.choice(("x", "y")), None if rng.random() < 0.3 else _t(rng.randrange(0, 3000)), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t timestamp, id long")
    for k in (10, 150, 400):
        got = REL.oldest_per_group(df, ["g"], "t", [F.col("t").asc_nulls_last(), F.col("id")], k, BUCKET_US).collect()
        for g in ("x", "y"):
            mine = [r for r in rows if r[0] == g]
            want = sorted(mine, key=lambda r: (r[1] is None, r[1] or T0, r[2]))[:k]
            assert sorted(r.id for r in got if r.g == g) == sorted(r[2] for r in want)


def test_newest_rows_are_cut_before_they_are_gathered_by_group(spark, shuffled_joins):
    df = spark.range(1000).select(F.lit("g").alias("g"), F.timestamp_seconds(F.col("id") * 60).alias("t"), "id")
    newest = REL.newest_per_group(df, ["g"], "t", [F.col("t").desc(), F.col("id")], 25, BUCKET_US)
    assert {r.id for r in newest.collect()} == set(range(975, 1000))
    assert "SortMergeJoin" not in newest._jdf.queryExecution().executedPlan().toString()
