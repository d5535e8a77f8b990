"""Late arrivals and the statistics relay on made-up data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetlens.plans import audits as A
from fleetlens.plans import corrections as CR
from fleetlens.plans import export as E
from tests.builders import land, ts


@pytest.fixture()
def late_tables(spark, scratch):
    """Made-up landings around two midnights, with a refused upload on the 3rd and a gap in its chunks on the 4th."""
    def row(time, landed, fqdn="t.example", kind="HS_CLOSE", ms=3_600_000):
        return fqdn, ts(f"2024-03-{time}"), kind, "Success", "u", "D", ms, ts(f"2024-03-{landed}")
    landings = [row("01 10:00", "01 10:10"), row("01 11:00", "02 00:00"), row("01 12:00", "02 00:10"),
                row("01 12:00", "05 00:10"),                             # the same session landed again
                row("01 13:00", "01 13:10"), row("01 13:00", "04 00:00"),  # exported in time, then landed again
                row("02 10:00", "04 23:50"), row("02 11:00", "05 00:00"),  # its day was first passed on the 5th
                row("01 14:00", "02 01:00", kind="HS_OPEN"), row("01 15:00", "02 01:00", ms=0),
                row("01 16:00", "03 00:00", fqdn="u.example", ms=1_800_000)]
    replies = [(2, 0, '{"result":true}'), (3, 0, '{"result":false}'), (4, 1, '{"result":true}'), (5, 0, '{"result":true}')]
    receipts = [("t.example", dt.date(2024, 3, day), chunk, body, ts(f"2024-03-0{day} 01:00")) for day, chunk, body in replies]
    return land(spark, f"{scratch}/tables", session_landings=landings, upload_receipts=receipts)


def test_sessions_that_landed_after_their_day_was_exported_are_late(late_tables):
    late = A.late_arrival_audit(late_tables.session_landings, late_tables.upload_receipts).collect()
    got = sorted((r.fqdn, r.event_time.strftime("%d %H"), r.landed_at.strftime("%d %H:%M"), r.passed.day, r.days_late)
                 for r in late)
    assert got == [("t.example", "01 11", "02 00:00", 2, 0), ("t.example", "01 12", "02 00:10", 2, 0),
                   ("t.example", "02 11", "05 00:00", 5, 0), ("u.example", "01 16", "03 00:00", 2, 1)]


def test_each_late_session_is_sent_once_even_after_a_stop(late_tables, scratch, monkeypatch):
    late = A.late_arrival_audit(late_tables.session_landings, late_tables.upload_receipts)
    first, last = dt.date(2024, 3, 2), dt.date(2024, 3, 6)
    want = [("t.example", 3, 2, 2.0, "01 11"), ("t.example", 6, 1, 1.0, "02 11"), ("u.example", 4, 1, 0.5, "01 16")]

    def resend(until, state):
        rows = CR.resend_late_sessions(late, first, until, f"{scratch}/{state}").collect()
        return sorted((r.fqdn, r.run_date.day, r.sessions, r.hours, r.oldest.strftime("%d %H")) for r in rows)
    assert resend(last, "at-once") == want
    for day in range(2, 7):
        with monkeypatch.context() as broken:  # every night's first attempt stops before it is published
            broken.setattr(CR.Published, "publish", lambda *args: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                resend(dt.date(2024, 3, day), "nightly")
        assert resend(dt.date(2024, 3, day), "nightly") == [row for row in want if row[1] <= day]
    assert resend(last, "nightly") == resend(first, "nightly") == want


def test_relay_writes_nothing_for_an_empty_day(spark, scratch):
    landed = os.path.join(scratch, "landed.csv")
    with open(landed, "w", encoding="utf-8") as f:
        f.write('id,ts,note\n1,2024-04-10T10:00:00Z,"a, ""quoted""\nnote"\n2,not a time,x\n')
    out = os.path.join(scratch, "relay")
    empty = E.relay_statistics(spark, landed, dt.datetime(2024, 4, 15, 12, 0), out, ts_col="ts")
    assert empty.count() == 0 and not os.path.exists(out)
    kept = E.relay_statistics(spark, landed, dt.datetime(2024, 4, 11, 0, 0), out, ts_col="ts")
    assert [tuple(r) for r in kept.collect()] == [("1", "2024-04-10T10:00:00Z", 'a, "quoted"\nnote')]
    assert spark.read.parquet(os.path.join(out, "count")).first()["rows"] == 1
