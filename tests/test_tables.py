"""Loading with explicit schemas; the ingestion check fails on a schema mismatch."""

from __future__ import annotations

import os

import pytest

from fleetlens.functions.columns import row_hash
from fleetlens.plans import audits as A
from fleetlens.sources.tables import SchemaMismatch, load_tables
from tests.builders import land


def test_every_table_loads_with_its_documented_types(spark, sf0001):
    t = load_tables(spark, sf0001, check=True)
    assert t.session_events.schema["event_time"].dataType.simpleString() == "timestamp"
    assert t.upload_receipts.schema["run_date"].dataType.simpleString() == "date"


def test_missing_column_fails_the_ingestion_check(spark, scratch):
    land(spark, scratch)
    bad = spark.createDataFrame([("t", 1)], "fqdn string, id long")
    bad.write.mode("overwrite").parquet(os.path.join(scratch, "roles.parquet"))
    with pytest.raises(SchemaMismatch, match="roles: missing column name"):
        A.load_fleet_tables(spark, scratch)


def test_incompatible_type_fails_the_ingestion_check(spark, scratch):
    land(spark, scratch)
    bad = spark.createDataFrame([("t", "x", 1.5)], "fqdn string, id string, unit_cost double")
    bad.write.mode("overwrite").parquet(os.path.join(scratch, "accounts.parquet"))
    with pytest.raises(SchemaMismatch, match="accounts: id is string"):
        A.load_fleet_tables(spark, scratch)


def test_one_file_of_several_that_lacks_a_column_fails_the_ingestion_check(spark, scratch):
    land(spark, scratch)
    path = os.path.join(scratch, "group_defs.parquet")
    spark.createDataFrame([("t", 1, "x")], "fqdn string, id long, label string").write.mode("overwrite").parquet(path)
    spark.createDataFrame([("t", 2)], "fqdn string, id long").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="group_defs: missing column label"):
        A.load_fleet_tables(spark, scratch)


def test_row_hash_tells_null_from_empty_text_and_microseconds_apart(spark):
    rows = spark.sql("""
        SELECT * FROM VALUES (timestamp'2024-01-01 00:00:00.000001', 'a', ''),
            (timestamp'2024-01-01 00:00:00.000002', 'a', ''), (timestamp'2024-01-01 00:00:00.000001', 'a', NULL),
            (timestamp'2024-01-01 00:00:00.000001', NULL, 'a'), (timestamp'2024-01-01 00:00:00.000001', 'a', '') AS t(x, y, z)""")
    assert rows.select(row_hash(rows.columns)).distinct().count() == 4
