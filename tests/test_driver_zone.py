"""The feed must not depend on the time zone of the machine that plans it."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import activity as U
from tests.builders import land, ts


@pytest.fixture()
def machine_zone():
    """Sets the zone of this process; the former one comes back after the test."""
    before = os.environ.get("TZ")

    def use(name):
        os.environ.pop("TZ", None) if name is None else os.environ.__setitem__("TZ", name)
        time.tzset()
    yield use
    use(before)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_rows_at_the_edges_of_the_window_stay(spark, scratch, machine_zone, zone):
    machine_zone(zone)
    user = "ann@client.example"
    closes = ["2024-03-01 00:00", "2024-03-01 03:00", "2024-03-04 21:00", "2024-03-04 23:59:59"]
    outside = ["2024-02-29 23:59:59", "2024-03-05 00:00"]
    t = land(spark, scratch,
             tenants=[("a.example", "192.0.2.1", "UTC", dt.date(2024, 3, 1), "Y", "A Corp", "production")],
             session_events=[("a.example", ts(x), "HS_CLOSE", "Success", user, "D1", 600_000, None, "C")
                             for x in closes + outside],
             reservation_events=[("a.example", i, f"r{i}", ts("2024-03-01 00:00"), "RESERVATION_ADD", "Success", "D2",
                                  user, user, ts(start), ts(end))
                                 for i, (start, end) in enumerate([("2024-03-01 00:00", "2024-03-01 01:00"),
                                                                   ("2024-03-04 22:00", "2024-03-04 23:00")])])
    micros = F.unix_micros("event_time")
    want = sorted(int(ts(x).timestamp() * 1e6) for x in [*closes, "2024-03-01 01:00", "2024-03-04 23:00"])
    whole = U.fleet_activity_export(t, dt.date(2024, 3, 5))
    assert sorted(r[0] for r in whole.select(micros).collect()) == want
    one = U.activity_export(t, spark, "a.example", "UTC", dt.date(2024, 3, 1), dt.date(2024, 3, 5))
    assert sorted(r[0] for r in one.select(micros).collect()) == want
