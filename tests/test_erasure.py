"""Erased people leave no name behind, and everything else stays as it was."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import erasure as ER
from fleetlens.sources.tables import load_tables
from tests.builders import land, ts

T, OTHER, DOMAIN = "t.example", "other.example", "oldco.example"
TIME = ts("2024-03-01 10:00")


@pytest.fixture()
def tables(spark, scratch):
    # Made-up people: two of the partner (one known by e-mail address only) and three others.
    users = [(T, 1, "Ann", "a@OLDCO.example", None, None, None, None), (T, 2, "bob@oldco.example", None, None, None, None, None),
             (T, 3, "ANN", "x@client.example", None, None, None, None), (T, 4, "eve", "e@client.example", None, None, None, None),
             (OTHER, 1, "ann", "a@client.example", None, None, None, None)]

    def session(user, fqdn=T):
        return fqdn, TIME, "HS_CLOSE", "Success", user, "D", 5, "text", "C"
    return land(spark, f"{scratch}/tables", fleet_users=users,
                session_events=[session(u) for u in ("ann", "ann", "Bob@OldCo.example", "gone@oldco.example", "eve", None)] + [session("ann", OTHER)],
                reservation_events=[(T, 1, "r", TIME, "RESERVATION_ADD", "Success", "D", "eve", "aNN", TIME, TIME)],
                credit_events=[(T, TIME, "ORDER_CREATE", "Success", "bob@oldco.example", 5, "o")],
                memberships=[(T, "user_role", 1, 9), (T, "user_group", 3, 9), (T, "handset_role", 1, 9), (T, "user_role", 4, 9),
                             (OTHER, "user_role", 1, 9)])


def test_one_code_per_person_in_all_logs(spark, tables, scratch):
    report = {tuple(r)[:2]: tuple(r)[2:] for r in ER.erase_users(tables, DOMAIN, f"{scratch}/out").collect()}
    assert report == {("session_events", T): (6, 4, 0), ("session_events", OTHER): (1, 0, 0), ("reservation_events", T): (1, 1, 0),
                      ("credit_events", T): (1, 1, 0), ("fleet_users", T): (4, 0, 3), ("fleet_users", OTHER): (1, 0, 0),
                      ("memberships", T): (4, 0, 2), ("memberships", OTHER): (1, 0, 0)}
    new = load_tables(spark, f"{scratch}/out")
    rows = {(r.fqdn, r.username): r.event_data for r in new.session_events.collect()}
    codes = {name for _, name in rows if name and name.startswith("erased-")}
    assert len(codes) == 3 and {k: v for k, v in rows.items() if k[1] not in codes} == {(T, "eve"): "text", (T, None): "text", (OTHER, "ann"): "text"}
    assert all(rows[T, code] is None for code in codes)
    booked, ordered = new.reservation_events.first(), new.credit_events.first()
    assert booked.username == "eve" and {booked.reserved_to, ordered.username} < codes
    assert new.session_events.filter(F.col("username") == booked.reserved_to).count() == 2
    assert [r.name for r in new.fleet_users.orderBy("fqdn").collect()] == ["ann", "eve"]


def test_a_second_run_finds_nothing_and_codes_differ_between_runs(tables, spark, scratch):
    ER.erase_users(tables, DOMAIN, f"{scratch}/a")
    ER.erase_users(tables, DOMAIN, f"{scratch}/b")
    codes = [{r[0] for r in load_tables(spark, f"{scratch}/{x}").credit_events.select("username").collect()} for x in "ab"]
    assert not codes[0] & codes[1]
    again = ER.erase_users(load_tables(spark, f"{scratch}/a"), DOMAIN, f"{scratch}/c")
    assert {(r.changed, r.removed) for r in again.collect()} == {(0, 0)}


def test_a_name_that_is_left_fails_the_job(tables):
    with pytest.raises(ER.NameLeft):
        ER.check_erased(tables, ER.erased_names(tables.fleet_users, DOMAIN), DOMAIN)
