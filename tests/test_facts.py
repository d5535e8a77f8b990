"""Clean sessions and quarantine, unpaired events and free device time, worked out by hand and by brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens.operators.temporal import without_near_match
from fleetlens.plans import facts as FA
from fleetlens.plans import reservations as RS
from tests.builders import land, ts

T = "t.example"


def test_sessions_resolve_or_go_to_quarantine(spark, scratch):
    users = [(T, 1, "Ann", None, None, None, None, None), (T, 2, "bob", None, None, None, None, None),
             (T, 3, "BOB", None, None, None, None, None), (T, 4, "eve", None, None, None, None, None),
             (T, 5, "eve", None, None, None, None, None), ("other.example", 6, "zoe", None, None, None, None, None)]
    devices = [(T, 10, "D1", None, "M", "X", None, None, None), (T, 11, "D2", None, "M", "X", None, None, None),
               (T, 12, "D2", None, "M", "X", None, None, None)]

    def close(user, device="D1", status="Success", ms=60_000, kind="HS_CLOSE"):
        return T, ts("2024-03-01 10:00"), kind, status, user, device, ms, None, "C"
    good = {"Ann": 1, "ANN": 1, "bob": 2, "BOB": 3}
    bad = {close("Bob"): ["user"], close("eve"): ["user"], close("EVE"): ["user"], close("zoe"): ["user"],
           close(None): ["user"], close("Ann", "D2"): ["device"], close("Ann", "d1"): ["device"],
           close("Ann", None, None, 0): ["status", "duration", "device"], close("Ann", status="Error"): ["status"],
           close("Ann", ms=None): ["duration"], close("no", "no", "Error", -1): ["status", "duration", "device", "user"]}
    rows = [close(name) for name in good] + list(bad)
    t = land(spark, f"{scratch}/tables", fleet_users=users, handsets=devices,
             session_events=rows + rows[:6] + [close("Ann", kind="HS_OPEN")])
    FA.write_session_facts(t, f"{scratch}/facts")
    clean = FA.session_facts(t, f"{scratch}/facts")
    assert clean.columns == list(FA.FACT_COLUMNS)
    assert sorted((r.user_id, r.device_id) for r in clean.collect()) == sorted((i, 10) for i in good.values())
    assert {(r.started_at, r.ended_at) for r in clean.collect()} == {(dt.datetime(2024, 3, 1, 9, 59), dt.datetime(2024, 3, 1, 10))}
    kept = {(r.username, r.handset_id, r.status, r.duration_in_millis): r.reasons
            for r in FA.quarantine(t, f"{scratch}/facts").collect()}
    assert kept == {(r[4], r[5], r[3], r[6]): reasons for r, reasons in bad.items()}


def test_opens_and_closes_pair_within_the_slack(spark, scratch):
    def event(kind, time, ms=None, user="u", status="Success", device="D"):
        return T, ts(f"2024-03-01 {time}"), kind, status, user, device, ms, None, "C"
    paired = [event("HS_OPEN", "10:00:00"), event("HS_CLOSE", "10:10:05", 600_000),  # exactly 5 s
              event("HS_OPEN", "11:00:05", user=None), event("HS_CLOSE", "11:10:00", 600_000, user=None),
              event("HS_OPEN", "12:00:00", status="Error"), event("HS_CLOSE", "12:01:00", 60_000)]
    alone = [event("HS_OPEN", "13:00:00"), event("HS_CLOSE", "13:10:05.000001", 600_000),
             event("HS_CLOSE", "14:00:00"), event("HS_OPEN", "14:00:00", device=None),
             event("HS_OPEN", "15:00:00"), event("HS_CLOSE", "15:00:10", 10_000, user="U")]
    silent = [event("HS_OPEN", "16:00:00", status=None), event("HS_CLOSE", "17:00:00", 5, status="Error")]
    rows = paired + alone + silent
    t = land(spark, scratch, session_events=rows + rows)
    got = [(r.event_type, r.event_time, r.handset_id, r.username) for r in FA.unpaired_session_events(t).collect()]
    assert sorted(got, key=str) == sorted([(r[2], r[1].replace(tzinfo=None), r[5], r[4]) for r in alone], key=str)


def test_near_matches_equal_a_comparison_of_all_rows(spark):
    rng = random.Random(2)
    own, other = ([(rng.choice(["a", "b", None]), rng.choice([None, *range(-60, 60)])) for _ in range(150)] for _ in range(2))
    for slack in (0, 1, 7):
        left, right = (spark.createDataFrame(rows, "k string, at long") for rows in (own, other))
        got = [tuple(r) for r in without_near_match(left, right.filter("at IS NOT NULL"), ["k"], "at", slack).collect()]
        want = [(k, at) for k, at in own if at is None
                or not any(k == l and x is not None and abs(at - x) <= slack for l, x in other)]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_free_time_is_what_no_booking_covers(spark, scratch):
    rng, hour = random.Random(6), dt.timedelta(hours=1)
    start, hours = dt.datetime(2024, 3, 1), 24 * 5
    devices, log, booked = [f"D{i}" for i in range(12)], [], {}
    for n in range(60):
        device = rng.choice([*devices[:10], "unknown"])
        begin, length = rng.randint(-30, hours + 10), rng.choice([-2, 0, 1, 3, 8, 30])
        booked.setdefault(device, set()).update(range(begin, begin + length))
        times = [(start + hour * x).replace(tzinfo=dt.timezone.utc) for x in (begin, begin + length)]
        log.append((T, n, f"r{n}", ts("2024-01-01 00:00"), "RESERVATION_ADD", "Success", device, "u", "u", *times))
    log.append((T, 100, "whole", ts("2024-01-01 00:00"), "RESERVATION_ADD", "Success", "D11", "u", "u",
                ts("2024-02-01 00:00"), ts("2024-04-01 00:00")))
    booked["D11"] = set(range(hours))
    t = land(spark, scratch, reservation_events=log,
             handsets=[(T, i, name, None, "M", "X", None, None, None) for i, name in enumerate([*devices, "D0"])])
    want = set()
    for device in devices:
        free = [x for x in range(hours) if x not in booked.get(device, ())]
        begins = [x for x in free if x - 1 not in free]
        ends = [x + 1 for x in free if x + 1 not in free]
        want |= {(device, start + hour * a, start + hour * b, 60.0 * (b - a)) for a, b in zip(begins, ends)}
    got = [tuple(r) for r in RS.free_device_slots(t, start.date(), (start + hour * hours).date()).drop("fqdn").collect()]
    assert len(got) == len(want) and set(got) == want and ("D10", start, start + hour * hours, 7200.0) in want
    assert not [r for r in got if r[0] == "D11"]
