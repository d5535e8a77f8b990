"""Worked reservation cases: tokens used by the booked user and idle reserved hours.

Each case is its own made-up tenant with one successful 10:00-11:00 booking
of one device for one metered customer in one group, so 60 tokens are
charged.  Sessions are successful closes on that device by that user unless
stated.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import tokens as TK
from fleetlens.plans import activity as U
from tests.builders import land, ts

DAY = "2024-03-05"
CASES = {
    # name: (closes as (close time, duration ms, user), expected tokens_used values, expected idle minutes or None)
    "none": ([], [0], 60.0),
    "inside": ([("10:30", 20 * 60_000, "u")], [20], 40.0),
    "began_before": ([("10:10", 30 * 60_000, "u")], [10], 30.0),
    "ran_past_end": ([("11:15", 25 * 60_000, "u")], [10], 60.0),
    "covers_all": ([("11:30", 120 * 60_000, "u")], [60], 60.0),
    "entirely_later": ([("12:00", 10 * 60_000, "u")], [0], 60.0),
    "closes_at_start": ([("10:00", 15 * 60_000, "u")], [0], 45.0),
    "closes_at_end": ([("11:00", 15 * 60_000, "u")], [15], 45.0),
    "another_user": ([("10:30", 20 * 60_000, "v")], [0], 40.0),
    "rounds_up": ([("10:30", 60_001, "u")], [2], 60.0 - 60_001 / 60_000),
    "overlapping": ([("10:10", 30 * 60_000, "u"), ("10:20", 40 * 60_000, "u")], [50], None),
    "tied_first_close": ([("10:10", 30 * 60_000, "u"), ("10:10", 15 * 60_000, "u")], [25, 40], 15.0),
}


def _tables(spark, root):
    rows = {k: [] for k in ("session_events", "reservation_events", "fleet_users", "handsets", "accounts",
                             "memberships", "group_defs")}
    for n, (case, (closes, _, _)) in enumerate(CASES.items()):
        fqdn = f"{case}.example"
        user, other = f"u{n}@client.example", f"v{n}@client.example"
        rows["fleet_users"] += [(fqdn, 1, user, user, "Ann", "Lee", "Client Co", 7),
                                (fqdn, 2, other, other, "Bo", "Kim", "Client Co", 7)]
        rows["accounts"].append((fqdn, 7, 1.0))
        rows["handsets"].append((fqdn, 10, "DEV-1", "Lab", "Maker", "M1", "Android", "14.1", "Dist"))
        rows["group_defs"].append((fqdn, 3, "Testers"))
        rows["memberships"].append((fqdn, "user_group", 1, 3))
        rows["reservation_events"].append(
            (fqdn, 1, "R1", ts(f"{DAY} 09:00"), "RESERVATION_ADD", "Success", "DEV-1", user, user,
             ts(f"{DAY} 10:00"), ts(f"{DAY} 11:00")))
        for at, ms, who in closes:
            rows["session_events"].append(
                (fqdn, ts(f"{DAY} {at}"), "HS_CLOSE", "Success", user if who == "u" else other, "DEV-1", ms,
                 None, "CR-1"))
    return land(spark, root, **rows)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return _tables(spark, str(tmp_path_factory.mktemp("reservation-cases")))


def test_tokens_charged_and_used(tables):
    got = TK.token_reservations(tables, dt.date(2024, 3, 1), dt.date(2024, 4, 1)).collect()
    by_case = {}
    for r in got:
        by_case.setdefault(r.fqdn.split(".")[0], []).append(r)
    for case, (_, used, _) in CASES.items():
        rows = by_case[case]
        assert sorted(r.tokens_used for r in rows) == sorted(used), case
        assert all(r.tokens_charged == 60 for r in rows), case
        assert all(r.modified is None and r.initiation_time == dt.datetime(2024, 3, 5, 9, 0) for r in rows), case


def test_idle_reserved_hours(tables):
    got = {r.fqdn.split(".")[0]: r.duration_hours for r in U.reservation_idle_hours(tables).collect()}
    for case, (closes, _, idle_minutes) in CASES.items():
        # Cases without a feed row still have their (non-positive) idle time here.
        expected = idle_minutes if idle_minutes is not None else 60.0 - sum(ms for _, ms, _ in closes) / 60_000
        assert got[case] * 60 == pytest.approx(expected, abs=1e-9), case


def test_feed_keeps_only_positive_idle_time(spark, tables):
    scope = U.tenant_scope(spark, "overlapping.example", "UTC", "2024-03-01", "2024-04-01")
    assert U.unused_reservations(tables, scope).count() == 0
    scope = U.tenant_scope(spark, "inside.example", "UTC", "2024-03-01", "2024-04-01")
    (row,) = U.unused_reservations(tables, scope).collect()
    assert row.entry_type == "Unused" and row.location == "N/A" and row.duration_hours * 60 == pytest.approx(40)
    assert row.group_name == "Testers" and row.organization == "Client Co"
