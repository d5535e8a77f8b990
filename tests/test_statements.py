"""Monthly account statements, report files and the session forecast."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F
from fleetlens.plans import sessions as S
from fleetlens.plans import tokens as TK
from fleetlens.sources.tables import load_tables
from tests.builders import land, ts

T = "t.example"


def test_balances_carry_over_months_without_entries(spark, scratch):
    mail = "x@client.example"
    # Two made-up users of one account, a second user of the same name, an internal one and one without an account.
    users = [(T, 1, "ann", mail, None, None, None, 7), (T, 2, "bob", mail, None, None, None, 7), (T, 3, "ann", mail, None, None, None, 8),
             (T, 4, "ops", "o@fleetops.example", None, None, None, 7), (T, 5, "eve", mail, None, None, None, None)]

    def order(user, month, tokens, kind="ORDER_CREATE", status="Success"):
        return T, ts(f"2024-{month}-10 00:00"), kind, status, user, tokens, f"o{month}"

    def segment(user, end, tokens, trigger="SCRIPT", device="D"):
        return T, user, device, "c", ts("2024-01-01 00:00"), ts(end), tokens, trigger, "Success"
    t = land(spark, scratch, fleet_users=users, accounts=[(T, 7, 1.0), (T, 8, 0.0)],
             handsets=[(T, 1, "D", None, "M", "X", None, None, None)],
             credit_events=[order("ann", "02", 100), order("ann", "02", 100), order("bob", "05", 50), order("bob", "05", 9, "ORDER_UPDATE"),
                            order("bob", "06", 9, status="Error"), order("ops", "01", 9), order("eve", "01", 9)],
             billing_events=[segment("bob", "2024-02-29 23:59:59", 30), segment("bob", "2024-03-01 00:00", 40),
                             segment("bob", "2024-03-02 00:00", 9, "RESERVATION"), segment("bob", "2024-03-02 00:00", 9, device="d")],
             reservation_events=[(T, i, "r", ts("2024-01-01 00:00"), "RESERVATION_ADD", "Success", "D", "ops", "ann",
                                  ts("2024-05-01 10:00"), ts(f"2024-05-01 1{1 + i}:00:01")) for i in (0, 1)])
    got = [tuple(r)[2:] for r in TK.account_statement_monthly(t).orderBy("month").collect()]
    month = lambda m: dt.date(2024, m, 1)
    assert got == [(month(2), 0, 100, 30, 0, 70), (month(3), 70, 0, 40, 0, 30), (month(4), 30, 0, 0, 0, 30),
                   (month(5), 30, 50, 0, 121, -41)]


def test_forecast_beats_last_week_and_ignores_what_comes_later(spark, sf0001):
    t, cutoff = load_tables(spark, sf0001), dt.date(2024, 6, 3)
    daily = S.daily_sessions(t).cache()
    forecast = S.forecast_daily_sessions(t, cutoff)
    rows = forecast.collect()
    tenants = daily.filter(F.col("day") < F.lit(cutoff)).select("fqdn").distinct().count()
    assert len(rows) == 28 * tenants and all(r.forecast >= 0 for r in rows)
    last_week = S.weekday_forecast(daily, cutoff, 28, 1)
    assert S.forecast_error(daily, forecast) <= 0.8 * S.forecast_error(daily, last_week)
    earlier = load_tables(spark, sf0001)
    earlier._frames["session_events"] = t.session_events.filter(F.col("event_time") < F.lit("2024-06-03").cast("timestamp"))
    assert sorted(S.forecast_daily_sessions(earlier, cutoff).collect()) == sorted(rows)
