"""Deliberate semantics on small made-up tables: status rules, name matching, rounding, lists."""

from __future__ import annotations

import copy
import datetime as dt

import pytest

from fleetlens.functions import columns as C
from fleetlens.operators import dimensions as DIM
from fleetlens.plans import tokens as TK
from fleetlens.plans import activity as U
from tests.builders import land, most_in_one_task, ts

F_ = "t.example"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up users: one stored with a capital letter, one internal, one customer.
    users = [(F_, 1, "Ann@client.example", "Ann@client.example", "Ann", "Lee", "Client, Co", 1),
             (F_, 2, "bob@client.example", "bob@client.example", "Bob", "Ray", "Client Co", 1),
             (F_, 3, "ops@fleetops.example", "ops@FLEETOPS.example", "Op", "S", "Fleetops", 1)]
    roles = [(F_, 1, "b"), (F_, 2, "Z"), (F_, 3, "a")]
    members = [(F_, "user_role", 2, r) for r in (1, 2, 3)] + [(F_, "user_role", 1, 1),
                                                              (F_, "user_group", 1, 9), (F_, "user_group", 2, 9)]
    closes = [
        (F_, ts("2024-03-10 07:30:00"), "HS_CLOSE", "Success", "bob@client.example", "D1", 600_000, None, "C"),
        (F_, ts("2024-03-10 08:00:00"), "HS_CLOSE", None, "bob@client.example", "D1", 600_000, None, "C"),
        (F_, ts("2024-03-31 23:59:59.600"), "HS_CLOSE", "Success", "bob@client.example", "D1", 60_000, None, "C"),
        (F_, ts("2024-03-11 10:00:00"), "HS_CLOSE", "Success", "Ann@client.example", "D1", 600_000, None, "C"),
        (F_, ts("2024-03-12 10:00:00.100"), "HS_CLOSE", "Success", "ops@fleetops.example", "D1", 5_000, None, "C"),
        (F_, ts("2024-03-12 10:00:00.200"), "HS_CLOSE", "Warning", "ops@fleetops.example", "D1", 5_000, None, "C"),
    ]
    return land(spark, str(tmp_path_factory.mktemp("semantics")),
                fleet_users=users, roles=roles, memberships=members,
                group_defs=[(F_, 9, "Group, One")],
                handsets=[(F_, 1, "D1", "Lab", "M", "X", "iOS", "11.2.4", "D")],
                accounts=[(F_, 1, 1.0)], session_events=closes,
                credit_events=[(F_, ts("2024-03-01 10:00"), "ORDER_CREATE", "Success", "bob@client.example", 100,
                                "O1")])


def _march(spark):
    return lambda t: U.used_sessions(t, U.tenant_scope(spark, F_, "US/Eastern", "2024-03-01", "2024-04-01"))


def test_local_hour_and_weekday_use_the_tenant_zone(spark, tables):
    (row,) = [r for r in _march(spark)(tables).collect() if r.event_time == dt.datetime(2024, 3, 10, 7, 30)]
    assert (row.hour_of_day, row.day) == ("03", "Sunday")
    assert row.os_and_version == "iOS 11.2.4" and row.os_major_version == "iOS 11"


def test_rounding_moves_a_close_into_the_next_window(spark, tables):
    april = U.used_sessions(tables, U.tenant_scope(spark, F_, "UTC", "2024-04-01", "2024-05-01")).collect()
    assert [r.event_time for r in april] == [dt.datetime(2024, 4, 1, 0, 0, 0)]


def test_folded_user_gets_organisation_but_no_roles(spark, tables):
    (ann,) = [r for r in _march(spark)(tables).collect() if r.username == "ann@client.example"]
    assert ann.organization == "Client, Co" and ann.user_roles is None and ann.group_name is None


def test_internal_sessions_merge_after_rounding(spark, tables):
    ops = [r for r in U.activity_feed(tables, U.tenant_scope(spark, F_, "UTC", "2024-03-01", "2024-04-01")).collect()
           if r.entry_type == "Fleetops"]
    assert len(ops) == 1 and ops[0].event_time == dt.datetime(2024, 3, 12, 10, 0, 0)


def test_wrapped_role_lists_are_byte_ordered(tables):
    rows = {r.user_id: r.user_roles for r in DIM.user_directory(
        tables.fleet_users, tables.memberships, tables.roles, tables.group_defs, tables.accounts).collect()}
    assert rows == {1: ";b;", 2: ";Z;a;b;", 3: None}


def test_credit_is_a_negative_charge(tables):
    ledger = TK.token_ledger(tables, "2024-01-01", "2025-01-01").collect()
    (credit,) = [r for r in ledger if r.entry_type == "Credit"]
    assert (credit.tokens_charged, credit.tokens_used, credit.tokens_wasted) == (-100, 0, -100)
    assert credit.modified == "" and credit.handset_id is None


def test_whole_seconds_and_rounded_hours(spark):
    from fleetlens.functions import columns as C
    df = spark.createDataFrame([(1_799_999, 1_799), (9_000 * 3600 // 3600, 0)], "ms long, secs long")
    out = df.select(C.whole_seconds("ms").alias("s"), C.rounded_hours("secs").alias("h")).collect()
    assert out[0].s == 1_799 and out[0].h == 0
    assert spark.createDataFrame([(9_000,)], "s long").select(C.rounded_hours("s")).first()[0] == 3
    assert spark.createDataFrame([(5_400,)], "s long").select(C.rounded_hours("s")).first()[0] == 2


def test_only_one_json_object_with_a_true_result_is_an_acceptance(spark):
    from fleetlens.functions import columns as C
    good = ['{"result":true}', ' \n{"id": 4, "result" : true} ', '{"result":true,"x":{"result":false}}']
    # Replies that are no acceptance: other values, other places, and text that is not JSON.
    bad = [None, "", "true", '{"result":"true"}', '{"result":false}', '{"result":null}', '{"x":{"result":true}}',
           '[{"result":true}]', '{"result":true} trailing', "{'result':true}", '{"result":true', '{"result":true},{"a":1}',
           "<html>{\"result\":true}</html>", '{"result":1}', 'true,"result":true']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "i int, body string")
    rows = df.select("i", C.ack_result("body").alias("ok")).collect()
    assert {r.i for r in rows if r.ok} == set(range(len(good)))
    assert all(r.ok is not None for r in rows)


def test_run_date_and_epoch_millis_count_in_utc(spark):
    late = dt.datetime(2024, 3, 5, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-8)))
    assert C.run_date(late) == dt.date(2024, 3, 6)
    row = spark.sql("SELECT timestamp'1970-01-02 00:00:01.9' AS t, CAST(NULL AS timestamp) AS n").select(
        C.epoch_millis("t"), C.epoch_millis("n")).first()
    assert tuple(row) == (86_401_000, None)


def test_feed_of_one_busy_user_is_compared_by_many_tasks(spark, shuffled_joins, tmp_path):
    # A made-up test robot that holds all sessions.
    user = "robot@client.example"
    closes = [(F_, ts("2024-03-10 00:00") + dt.timedelta(minutes=i), "HS_CLOSE", "Success", user, "D1", 30_000, None, "C")
              for i in range(400)]
    t = land(spark, str(tmp_path), session_events=closes + closes[:9], fleet_users=[(F_, 1, user, user, "R", "O", "Client", 1)],
             handsets=[(F_, 1, "D1", "Lab", "M", "X", "iOS", "11.2.4", "D")])
    feed = U.activity_export(t, spark, F_, "UTC", "2024-03-01", "2024-04-01")
    assert feed.count() == 400
    assert most_in_one_task(feed) < 0.5
