"""Data-quality audits and ingestion checks over the landed tables.

Every audit pre-aggregates on the map side before any join, so a hot tenant,
device or repeated value never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.operators import relational as REL
from fleetlens.sources.tables import TABLE_NAMES, FleetTables, load_tables

AUDITED_LOGS = ("session_events", "reservation_events", "billing_events", "credit_events", "memberships")


def load_fleet_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load every table with its documented schema and count stored rows per table and tenant.

    A file lacking a documented column, or storing one with an incompatible
    type, fails the job before any data is read.
    """
    t = load_tables(spark, root, check=True)
    parts = []
    for name in TABLE_NAMES:
        df = t.get(name)
        key = F.lower("url") if name == "tenants" else F.col("fqdn")
        parts.append(df.groupBy(key.alias("fqdn")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "fqdn", "rows"))
    return REL.append_all(*parts)


def duplicate_rows_audit(t: FleetTables) -> DataFrame:
    """Rows, distinct rows and repeated rows per log and tenant (NULLs compare equal)."""
    parts = []
    for name in AUDITED_LOGS:
        df = t.get(name)
        per_row = df.groupBy("fqdn", C.row_hash(df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.groupBy("fqdn").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "fqdn", "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return REL.append_all(*parts)


def orphan_references_audit(t: FleetTables) -> DataFrame:
    """Fact references to unknown users or devices, separating case-only mismatches.

    References are first counted per distinct value, so the lookups join
    distinct names rather than raw fact rows.
    """
    refs = [("session_events", "user", "username"), ("reservation_events", "user", "username"),
            ("billing_events", "user", "username"), ("credit_events", "user", "username"),
            ("session_events", "device", "handset_id"), ("reservation_events", "device", "handset_id"),
            ("billing_events", "device", "handsets")]
    values = REL.append_all(*[
        t.get(table).select("fqdn", F.lit(table).alias("table_name"), F.lit(ref).alias("reference"),
                            F.col(column).alias("value"))
        for table, ref, column in refs])
    counted = values.groupBy("fqdn", "table_name", "reference", "value").agg(F.count(F.lit(1)).alias("_n"))
    names = REL.append_all(
        t.fleet_users.select("fqdn", F.lit("user").alias("reference"), F.col("name").alias("value")),
        t.handsets.select("fqdn", F.lit("device").alias("reference"), F.col("name").alias("value")))
    exact = names.distinct().withColumn("_exact", F.lit(True))
    folded = names.select("fqdn", "reference", F.lower("value").alias("_folded")).distinct() \
        .withColumn("_case", F.lit(True))
    flagged = (counted.join(exact, ["fqdn", "reference", "value"], "left")
               .withColumn("_folded", F.lower("value"))
               .join(folded, ["fqdn", "reference", "_folded"], "left"))
    present = F.col("value").isNotNull()
    missing = present & F.col("_exact").isNull()
    n = F.col("_n")
    zero = F.lit(0).cast("long")
    return flagged.groupBy("fqdn", "table_name", "reference").agg(
        F.coalesce(F.sum(F.when(present, n)), zero).alias("total"),
        F.coalesce(F.sum(F.when(missing, n)), zero).alias("missing"),
        F.coalesce(F.sum(F.when(missing & F.col("_case").isNotNull(), n)), zero).alias("case_only"),
        F.coalesce(F.sum(F.when(~present, n)), zero).alias("nulls"))


def user_last_activity_any(t: FleetTables) -> DataFrame:
    """Latest activity per user across the four logs, naming the log it came from.

    On equal times the earlier log in (session, reservation, billing, credit)
    wins.
    """
    sources = ("session", "reservation", "billing", "credit")
    acts = REL.append_all(
        t.session_events.select("fqdn", F.col("username").alias("name"), F.col("event_time").alias("_t"),
                                F.lit(0).alias("_src")),
        t.reservation_events.select("fqdn", F.col("username").alias("name"), F.col("event_time").alias("_t"),
                                    F.lit(1).alias("_src")),
        t.reservation_events.select("fqdn", F.col("reserved_to").alias("name"), F.col("event_time").alias("_t"),
                                    F.lit(1).alias("_src")),
        t.billing_events.select("fqdn", F.col("username").alias("name"), F.col("end_time").alias("_t"),
                                F.lit(2).alias("_src")),
        t.credit_events.select("fqdn", F.col("username").alias("name"), F.col("event_time").alias("_t"),
                               F.lit(3).alias("_src")))
    latest = acts.filter(F.col("name").isNotNull() & F.col("_t").isNotNull()) \
        .groupBy("fqdn", "name").agg(F.max(F.struct(F.col("_t"), (-F.col("_src")).alias("_neg"))).alias("_best"))
    label = F.element_at(F.array(*[F.lit(s) for s in sources]), (-F.col("_best._neg") + 1).cast("int"))
    return (t.fleet_users.select("fqdn", F.col("id").alias("user_id"), "name")
            .join(latest, ["fqdn", "name"], "left")
            .select("fqdn", "user_id", F.col("name").alias("username"),
                    F.col("_best._t").alias("last_activity"),
                    F.when(F.col("_best").isNotNull(), label).alias("source")))


def handset_inventory_summary(t: FleetTables) -> DataFrame:
    """Device counts per tenant, manufacturer and operating system major version."""
    return (t.handsets.groupBy("fqdn", "manufacturer",
                               C.os_major_version("os", "os_version").alias("os_major_version"))
            .agg(F.count(F.lit(1)).alias("devices")))


def passed_on(receipts: DataFrame) -> DataFrame:
    """When the export cursor passed a day, where that was later than the next midnight: ``(fqdn, day, passed)``.

    Every run moves the cursor up to its date unless one of its chunks was
    refused or is missing; then the days before wait for the next run that
    succeeds.  One row per refused run.
    """
    status = receipts.groupBy("fqdn", "run_date", "chunk").agg(F.max(C.ack_result("body").cast("int")).alias("ok"))
    failed = status.groupBy("fqdn", "run_date").agg(
        F.min("ok").alias("ok"), F.countDistinct("chunk").alias("n"), F.max("chunk").alias("last")) \
        .filter((F.col("ok") == 0) | (F.col("n") <= F.col("last")))
    by_date = Window.partitionBy("fqdn").orderBy("run_date")
    streak = failed.withColumn("_streak", F.date_sub("run_date", F.row_number().over(by_date)))
    whole = Window.partitionBy("fqdn", "_streak")
    return streak.select("fqdn", F.date_sub("run_date", 1).alias("day"),
                         F.date_add(F.max("run_date").over(whole), 1).alias("passed"))


def late_arrival_audit(landings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Used sessions that landed when the export cursor had passed their day, so that no export sent them.

    ``landings`` is the loader's register of the session log.  A row landed
    twice counts once, by its first landing.  Returns its columns with the date
    of the run that passed its day (``passed``) and how many days later it landed.
    """
    columns = [c for c in landings.columns if c != "landed_at"]
    first = FL.used_closes(landings).groupBy(*columns).agg(F.min("landed_at").alias("landed_at")) \
        .withColumn("day", F.to_date("event_time"))
    passed = first.join(passed_on(receipts), ["fqdn", "day"], "left") \
        .withColumn("passed", F.coalesce("passed", F.date_add("day", 1)))
    return passed.filter(F.col("landed_at") >= F.col("passed").cast("timestamp")).select(
        *columns, "landed_at", "passed", F.datediff(F.to_date("landed_at"), F.col("passed")).alias("days_late"))
