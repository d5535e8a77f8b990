"""Token orders used up in turn, and device time against charges, compared with plain Python walks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from fleetlens.plans import tokens as TK
from fleetlens.sources.tables import load_tables
from tests.builders import land, ts

T = "t.example"
MAIL = "x@client.example"
LAYERS = ("a", "b", "c")


def _walk(orders, charges):
    """Use the orders up one by one; ``orders`` are (time, id, tokens), ``charges`` (time, tokens)."""
    rows, through = [], 0
    total = sum(tokens for _, tokens in charges)
    for seq, (at, name, tokens) in enumerate(sorted(orders, key=lambda o: (o[0], o[1] is not None, o[1] or "", o[2])), 1):
        used = max(0, min(tokens, total - through))
        through += tokens
        reached = [t for t, _ in charges if sum(n for u, n in charges if u <= t) >= through]
        rows.append((seq, name, at, tokens, used, tokens - used, max(at, min(reached)) if reached else None))
    return rows


@pytest.mark.parametrize("step", [7, 10_000])
def test_orders_are_used_up_in_turn(spark, scratch, step):
    rng = random.Random(step)
    users = [(T, i, f"u{i}", MAIL, None, None, None, i % 4) for i in range(8)]
    minute = lambda: ts("2024-03-01 00:00") + dt.timedelta(minutes=rng.randrange(20_000))
    orders = [(minute(), "ORDER_CREATE", "Success", f"u{rng.randrange(8)}", rng.choice([-5, 0, 10, 25, 60]), rng.choice([None, "a", "b"]))
              for _ in range(40)]
    orders = [o for o in orders if o[3] not in ("u3", "u7")]  # account 3 never buys
    segments = [(minute(), f"u{rng.randrange(8)}", rng.choice([0, 1, 12, 33])) for _ in range(60)]
    segments = [s for s in segments if s[1] not in ("u2", "u6")]  # account 2 is never charged
    t = land(spark, scratch, fleet_users=users, handsets=[(T, 1, "D", None, "M", "X", None, None, None)],
             credit_events=[(T, *o) for o in orders + orders[:5]],
             billing_events=[(T, user, "D", "c", ts("2024-01-01 00:00"), end, tokens, "SCRIPT", "Success") for end, user, tokens in segments])
    got = {}
    for r in TK.token_order_depletion(t, step=step).orderBy("account_id", "seq").collect():
        got.setdefault(r.account_id, []).append(tuple(r)[2:])
    utc = lambda x: x.replace(tzinfo=None)
    want = {}
    for account in range(4):
        mine = (f"u{account}", f"u{account + 4}")
        own = {(utc(o[0]), o[5], o[4], o[3]) for o in orders if o[3] in mine and o[4] > 0}
        if own:
            want[account] = _walk([o[:3] for o in own], [(utc(s[0]), s[2]) for s in set(segments) if s[1] in mine and s[2] > 0])
    assert got == want and {0, 1, 2} == set(got)


def test_used_tokens_add_up_to_what_was_bought_or_charged(spark, sf0001):
    t = load_tables(spark, sf0001)
    entries = TK.account_entries(t).filter(F.col("tokens") > 0).groupBy("fqdn", "account_id").agg(
        *[F.coalesce(F.sum(F.when((F.col("kind") == "bought") == bought, F.col("tokens"))), F.lit(0)).alias(name)
          for name, bought in (("bought", True), ("charged", False))])
    want = {r[:2]: min(r.bought, r.charged) for r in entries.collect() if r.bought}
    got = TK.token_order_depletion(t).groupBy("fqdn", "account_id").agg(F.sum("used")).collect()
    assert want and {r[:2]: r[2] for r in got} == want


def test_use_and_charges_are_told_apart_by_the_minute(spark, scratch):
    users = [(T, 1, "ann", MAIL, None, None, None, 7), (T, 2, "free", MAIL, None, None, None, 8)]

    def session(end, minutes, user="ann", device="D", status="Success"):
        return T, ts(end), "HS_CLOSE", status, user, device, minutes * 60_000, None, "C"

    def segment(start, end, tokens=5, trigger="SCRIPT", status="Success"):
        return T, "ann", "D", "c", ts(start), ts(end), tokens, trigger, status
    sessions = [session("2024-02-01 00:30", 60),            # half in January, half in February
                session("2024-02-01 00:20", 10),            # inside the first
                session("2024-02-10 12:00", 120), session("2024-02-10 12:00", 30, device="E"), session("2024-02-10 12:00", 30, device=None),
                session("2024-02-10 12:00", 60, user="free"), session("2024-02-10 12:00", 60, user="Ann"),
                session("2024-02-11 12:00", 60, status="Error")]
    segments = [segment("2024-02-10 10:30", "2024-02-10 10:50"), segment("2024-02-10 10:40", "2024-02-10 11:00"),
                segment("2024-02-10 11:50", "2024-02-10 12:15"), segment("2024-02-10 10:00", "2024-02-10 13:00", tokens=0),
                segment("2024-02-10 10:00", "2024-02-10 13:00", trigger="RESERVATION"), segment("2024-04-02 10:00", "2024-04-02 10:01")]
    booked = [(T, 1, "r", ts("2024-01-01 00:00"), "RESERVATION_ADD", "Success", "D", "ops", "ann", ts("2024-02-10 10:55"), ts("2024-02-10 11:10")),
              (T, 2, "s", ts("2024-01-01 00:00"), "RESERVATION_ADD", "Success", "D", "ops", "ann", ts("2024-03-10 10:00"), ts("2024-03-10 11:00"))]
    t = land(spark, scratch, fleet_users=users, accounts=[(T, 7, 1.0), (T, 8, 0.5)], session_events=sessions * 2,
             billing_events=segments * 2, reservation_events=booked * 2)
    got = sorted(tuple(r)[1:] for r in TK.billing_reconciliation_monthly(t).collect())
    # February: 30 + 120 + 30 minutes of use; charged or booked use is 10:30-11:10 and 11:50-12:00.
    assert got == [("ann", dt.date(2024, 1, 1), 30.0, 30.0, 0.0, 0.0), ("ann", dt.date(2024, 2, 1), 180.0, 130.0, 55.0, 15.0),
                   ("ann", dt.date(2024, 4, 1), 0.0, 0.0, 1.0, 1.0)]
