"""Explicit schemas and loaders for the landed fleet tables.

Every table carries ``fqdn``, the lower-case host name of the tenant's cloud,
except ``tenants`` (the registry itself, keyed by ``url``).  Facts name users
and devices by *name*; ``memberships`` links by *id*.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "session_events": _schema(
        ("fqdn", S), ("event_time", TS), ("event_type", S), ("status", S), ("username", S),
        ("handset_id", S), ("duration_in_millis", L), ("event_data", S), ("cradle_id", S)),
    "session_landings": _schema(
        ("fqdn", S), ("event_time", TS), ("event_type", S), ("status", S), ("username", S),
        ("handset_id", S), ("duration_in_millis", L), ("landed_at", TS)),
    "reservation_events": _schema(
        ("fqdn", S), ("id", L), ("reservation_id", S), ("event_time", TS), ("event_type", S),
        ("status", S), ("handset_id", S), ("username", S), ("reserved_to", S),
        ("start_time", TS), ("end_time", TS)),
    "billing_events": _schema(
        ("fqdn", S), ("username", S), ("handsets", S), ("charging_id", S), ("start_time", TS),
        ("end_time", TS), ("num_of_tokens", L), ("billing_trigger_type", S), ("status", S)),
    "credit_events": _schema(
        ("fqdn", S), ("event_time", TS), ("event_type", S), ("status", S), ("username", S),
        ("num_of_tokens", L), ("token_order_id", S)),
    "fleet_users": _schema(
        ("fqdn", S), ("id", L), ("name", S), ("email", S), ("first_name", S), ("last_name", S),
        ("company_name", S), ("account_id", L)),
    "handsets": _schema(
        ("fqdn", S), ("id", L), ("name", S), ("location", S), ("manufacturer", S), ("model", S),
        ("os", S), ("os_version", S), ("distributor", S)),
    "memberships": _schema(("fqdn", S), ("kind", S), ("owner_id", L), ("target_id", L)),
    "roles": _schema(("fqdn", S), ("id", L), ("name", S)),
    "group_defs": _schema(("fqdn", S), ("id", L), ("label", S)),
    "accounts": _schema(("fqdn", S), ("id", L), ("unit_cost", D)),
    "tenants": _schema(
        ("url", S), ("host_ip_address", S), ("tz", S), ("last_sync", DT), ("validity", S),
        ("sfname", S), ("env_stat", S)),
    "upload_receipts": _schema(
        ("fqdn", S), ("run_date", DT), ("chunk", L), ("body", S), ("received_at", TS)),
}

# The tables themselves, without the register that lists the session log's rows again.
TABLE_NAMES = tuple(name for name in SCHEMAS if name != "session_landings")


class SchemaMismatch(ValueError):
    """A landed file lacks a documented column or stores it with another type."""


def _compatible(found: T.DataType, expected: T.DataType) -> bool:
    if found == expected:
        return True
    # Timestamps landed without a zone are read as instants in the UTC session.
    if isinstance(expected, T.TimestampType) and isinstance(found, T.TimestampNTZType):
        return True
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(expected, T.LongType) and isinstance(found, ints):
        return True
    if isinstance(expected, T.DoubleType) and isinstance(found, (T.FloatType, *ints)):
        return True
    return False


def check_schema(name: str, found: T.StructType) -> None:
    """Fail if ``found`` lacks a documented column or has an incompatible type."""
    expected = SCHEMAS[name]
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, name: str, found: DataFrame) -> None:
    """Check every file of a table that is a folder of several, from the footers; a missing column would read as NULL."""
    files = [unquote(file) for file in found.inputFiles()]
    if len(files) > 1:
        with ThreadPoolExecutor(16) as pool:
            for schema in pool.map(lambda file: spark.read.option("basePath", path).parquet(file).schema, files):
                check_schema(name, schema)


def read_table(spark: SparkSession, root: str, name: str, check: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its documented schema.

    The documented schema is given to the reader, so no footer is inferred and
    Catalyst prunes columns and pushes filters into the scan.  With ``check``
    the file's own schema is first compared with it (from the Parquet footers
    only) and a missing column or incompatible type fails the read.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    if check:
        found = spark.read.parquet(path)
        check_schema(name, found.schema)
        check_files(spark, path, name, found)
        cols = []
        for field in SCHEMAS[name].fields:
            col = found[field.name]
            if found.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        return found.select(*cols)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class FleetTables:
    """The fleet tables of one folder, each read on first use."""

    def __init__(self, spark: SparkSession, root: str, check: bool = False):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)


def load_tables(spark: SparkSession, root: str, check: bool = False) -> FleetTables:
    """The fleet tables of a folder of ``<name>.parquet`` files, read lazily."""
    return FleetTables(spark, root, check)
