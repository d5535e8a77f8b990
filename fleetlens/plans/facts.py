"""The clean session table, its quarantine, and sessions that miss one of their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.operators.temporal import without_near_match
from fleetlens.sources.tables import SCHEMAS, FleetTables

FACT_COLUMNS = ("fqdn", "user_id", "device_id", "started_at", "ended_at", "duration_in_millis", "status", "event_data",
                "cradle_id")


def _ids_by_name(entities: DataFrame, name, out: str) -> DataFrame:
    """``(fqdn, name, out_n, out_id)``: how many entities have a name, and the id if it is one."""
    return entities.groupBy("fqdn", name.alias(f"{out}_name")).agg(
        F.count(F.lit(1)).alias(f"{out}_n"), F.min("id").alias(f"{out}_id"))


def resolved_sessions(t: FleetTables) -> DataFrame:
    """Every different close with the ids of its user and device, and the reasons against it (an empty list: none).

    A device is found by its exact name, a user by the exact name or, if nobody
    has that, regardless of case.  A name that several have does not count.
    """
    closes = t.session_events.filter(F.col("event_type") == "HS_CLOSE").distinct()
    users = t.fleet_users
    rows = (closes.withColumn("device_name", F.col("handset_id")).withColumn("exact_name", F.col("username"))
            .withColumn("folded_name", C.fold("username"))
            .join(_ids_by_name(t.handsets, F.col("name"), "device"), ["fqdn", "device_name"], "left")
            .join(_ids_by_name(users, F.col("name"), "exact"), ["fqdn", "exact_name"], "left")
            .join(_ids_by_name(users, C.fold("name"), "folded"), ["fqdn", "folded_name"], "left"))
    user_id = F.when(F.col("exact_n") == 1, F.col("exact_id")).when(
        F.col("exact_n").isNull() & (F.col("folded_n") == 1), F.col("folded_id"))
    against = {"status": ~F.coalesce(FL.not_error(), F.lit(False)),
               "duration": ~F.coalesce(F.col("duration_in_millis") > 0, F.lit(False)),
               "device": F.col("device_id").isNull(), "user": F.col("user_id").isNull()}
    return rows.withColumn("user_id", user_id).withColumn(
        "device_id", F.when(F.col("device_n") == 1, F.col("device_id"))).withColumn(
        "reasons", F.filter(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in against.items()]),
                            lambda x: x.isNotNull())).select(*closes.columns, "user_id", "device_id", "reasons")


def write_session_facts(t: FleetTables, path: str) -> None:
    """Write the clean and the quarantined sessions in one pass, for :func:`session_facts` and :func:`quarantine`."""
    resolved_sessions(t).withColumn("clean", F.size("reasons") == 0).write.partitionBy("clean").parquet(path)


def _written(t: FleetTables, path: str, clean: bool) -> DataFrame:
    schema = SCHEMAS["session_events"].simpleString()[len("struct<"):-1].replace(":", " ")
    rows = t.session_events.sparkSession.read.schema(
        f"{schema}, user_id long, device_id long, reasons array<string>, clean boolean").parquet(path)
    return rows.filter(F.col("clean") == clean).drop("clean")


def session_facts(t: FleetTables, path: str) -> DataFrame:
    """One row per real session: who used which device from when to when."""
    began = F.timestamp_micros(F.unix_micros("event_time") - F.col("duration_in_millis") * C.US_PER_MS)
    return _written(t, path, True).withColumn("started_at", began).withColumn("ended_at", F.col("event_time")) \
        .select(*FACT_COLUMNS)


def quarantine(t: FleetTables, path: str) -> DataFrame:
    """The closes that are no sessions or name nobody, as logged, with the ``reasons``."""
    return _written(t, path, False).drop("user_id", "device_id")


def unpaired_session_events(t: FleetTables, slack_seconds: int = 5) -> DataFrame:
    """Opens that were never closed and closes that were never opened.

    A close belongs to an open of the same user on the same device if its
    duration leads back to the time of the open, give or take ``slack_seconds``.
    Errors may pair but are not reported themselves.
    """
    columns = ["fqdn", "event_type", "event_time", "handset_id", "username", "duration_in_millis"]
    began = F.unix_micros("event_time") - F.when(F.col("event_type") == "HS_CLOSE", F.col("duration_in_millis") * C.US_PER_MS) \
        .otherwise(F.lit(0))
    events = t.session_events.filter(F.col("event_type").isin("HS_OPEN", "HS_CLOSE")) \
        .select(*columns, FL.not_error().alias("_reported"), began.alias("_began"))
    opens, closes = (events.filter(F.col("event_type") == kind) for kind in ("HS_OPEN", "HS_CLOSE"))
    keys, slack = ["fqdn", "handset_id", "username"], slack_seconds * 1_000_000
    alone = [without_near_match(own.filter("_reported"), other.filter("_began IS NOT NULL"), keys, "_began", slack)
             for own, other in ((opens, closes), (closes, opens))]
    return alone[0].unionByName(alone[1]).select(*columns).distinct()
