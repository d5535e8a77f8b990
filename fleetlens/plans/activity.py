"""Activity feed: used device sessions plus idle reserved time, for many tenants.

The feed has 19 columns in a fixed order (``FEED_COLUMNS``).  One plan serves
any number of tenants: a small *scope* DataFrame ``(fqdn, tz, window_start,
window_end)`` says which tenants to export, in which zone and for which
window, and is joined to the facts on ``fqdn``.

Two row kinds are combined with a distinct union:

* used sessions: closes that are not errors and have a positive length;
* ``Unused`` reservations: reserved hours minus the hours of every non-error
  close on that device, by any user, inside the booking (closed interval),
  where positive.

These behaviours are deliberate and kept stable for consumers: the session user is
lower-cased before roles and groups are looked up by the stored name (so
mixed-case users only get an organisation), the booker keeps its stored case
(so mixed-case bookers get roles and groups but no organisation), sessions
that become equal after rounding to the second merge, and a user in several
groups gives several rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.operators import dimensions as DIM
from fleetlens.operators import temporal as TMP
from fleetlens.operators.relational import union_distinct
from fleetlens.session import materialize
from fleetlens.sources.tables import FleetTables

FEED_COLUMNS = (
    "fqdn", "entry_type", "event_time", "hour_of_day", "day", "duration_hours", "location",
    "device_id", "manufacturer", "model", "os", "os_version", "os_and_version",
    "os_major_version", "device_roles", "organization", "group_name", "username", "user_roles",
)

DEFAULT_FIRST_SYNC = _dt.date(2017, 1, 1)


def tenant_scope(spark: SparkSession, fqdn: str, tz: str, start, end) -> DataFrame:
    """A one-tenant scope for a window ``[start, end)`` in zone ``tz``."""
    schema = "fqdn string, tz string, window_start timestamp, window_end timestamp"
    return spark.createDataFrame([(fqdn, tz, _as_dt(start), _as_dt(end))], schema)


def _as_dt(value) -> _dt.datetime:
    """An instant in UTC; without its zone, Spark would take it as local time of the driver machine."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=value.tzinfo or _dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    return _as_dt(_dt.date.fromisoformat(str(value)))


def with_listing(scope: DataFrame) -> DataFrame:
    """Give each scope row (one registry listing of a tenant) an identity."""
    if "_listing" in scope.columns:
        return scope
    return scope.withColumn("_listing", F.xxhash64("fqdn", "tz", "window_start", "window_end"))


def _window_bounds(scope: DataFrame):
    return TMP.outer_bounds(scope, "window_start", "window_end")


def _prune(df: DataFrame, column: str, bounds) -> DataFrame:
    """Rows within a second of the overall ``bounds``, as literal filters that reach the Parquet scan."""
    if bounds is None:
        return df.limit(0)
    second = F.expr("INTERVAL 1 SECOND")
    return df.filter((F.col(column) >= bounds[0] - second) & (F.col(column) < bounds[1] + second))


def feed_user_dimension(t: FleetTables) -> DataFrame:
    """User attributes of the feed keyed by ``(fqdn, username)``, built on the dimension side.

    A key matches role lists and groups by exact user name and the
    organisation by lower-cased user name, so one row per (group,
    organisation) combination of the key.
    """
    users = t.fleet_users
    keys = union_distinct(users.select("fqdn", F.col("name").alias("username")),
                          users.select("fqdn", F.lower("name").alias("username")))
    roles = DIM.user_role_lists(users, t.memberships, t.roles)
    groups = DIM.user_group_rows(users, t.memberships, t.group_defs).withColumnRenamed("name", "username")
    orgs = DIM.organization_by_folded_name(users).withColumnRenamed("folded_name", "username")
    return (keys.join(roles, ["fqdn", "username"], "left").join(groups, ["fqdn", "username"], "left")
            .join(orgs, ["fqdn", "username"], "left"))


def feed_device_dimension(t: FleetTables) -> DataFrame:
    """Device attributes and comma-joined roles keyed by ``(fqdn, device_id)``."""
    return DIM.device_info(t.handsets).join(DIM.device_roles_by_name(t.handsets, t.memberships, t.roles),
                                            ["fqdn", "device_id"], "left")


def enrich(rows: DataFrame, t: FleetTables, stored: bool = False) -> DataFrame:
    """Attach device attributes and roles, organisation, group and user roles: two joins.

    With ``stored``, both lookup tables are computed first.  Spark can then
    split the rows of one busy device or user among several tasks.
    """
    devices, users = feed_device_dimension(t), feed_user_dimension(t)
    if stored:
        devices, users = materialize(devices), materialize(users)
    return rows.join(devices, ["fqdn", "device_id"], "left").join(users, ["fqdn", "username"], "left")


def feed_select(df: DataFrame, *extra: str) -> DataFrame:
    location = F.when(F.col("entry_type") == "Unused", F.lit("N/A")).otherwise(F.col("location"))
    return df.select(*extra,
        "fqdn", "entry_type", "event_time", "hour_of_day", "day", "duration_hours", location.alias("location"),
        "device_id", "manufacturer", "model", "os", "os_version",
        C.os_and_version("os", "os_version").alias("os_and_version"),
        C.os_major_version("os", "os_version").alias("os_major_version"),
        "device_roles", "organization", "group_name", "username", "user_roles")


def used_sessions(t: FleetTables, scope: DataFrame, internal_domain: str = FL.INTERNAL_DOMAIN,
                  internal_label: str = "Fleetops") -> DataFrame:
    """Used sessions of every tenant in ``scope`` within its window, enriched."""
    rows = _used_rows(t, with_listing(scope), internal_domain, internal_label, _window_bounds(scope))
    return feed_select(enrich(rows, t))


def _used_rows(t: FleetTables, scope: DataFrame, internal_domain: str, internal_label: str,
               bounds) -> DataFrame:
    events = _prune(t.session_events, "event_time", bounds)
    return used_rows(events, scope, internal_domain, internal_label)


def used_rows(session_events: DataFrame, scope: DataFrame, internal_domain: str = FL.INTERNAL_DOMAIN,
              internal_label: str = "Fleetops", extra: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows of used closes inside each scope row's window, before enrichment, with ``extra`` columns of the log."""
    events = FL.used_closes(session_events)
    rounded = C.round_to_second("event_time")
    rows = (events.join(scope, "fqdn", "inner")
            .withColumn("_rounded", rounded)
            .filter((F.col("_rounded") >= F.col("window_start")) & (F.col("_rounded") < F.col("window_end")))
            .withColumn("_local", C.to_local("_rounded", F.col("tz")))
            .select("fqdn", "_listing", *extra,
                    FL.classify_activity("username", internal_domain, internal_label).alias("entry_type"),
                    F.col("_rounded").alias("event_time"),
                    C.hour_of_day("_local").alias("hour_of_day"),
                    C.day_name("_local").alias("day"),
                    C.to_hours("duration_in_millis").alias("duration_hours"),
                    F.lower("username").alias("username"),
                    F.col("handset_id").alias("device_id")))
    return rows


def reservation_idle_hours(t: FleetTables, bucket_us: int = TMP.HOUR_US) -> DataFrame:
    """Latest version of each reservation that is still live, with its idle hours.

    ``duration_hours`` is the booked length minus the summed duration of every
    non-error close on the device, by any user, with close time inside
    ``[start_time, end_time]``.  The latest version is picked *before* the
    liveness test, so a failed last edit hides the reservation, and rows
    without a reservation id form one group per tenant.
    """
    last = TMP.latest_version(t.reservation_events, ["fqdn", "reservation_id"], "id")
    return _idle_hours(t, last.filter(FL.live_reservation()), bucket_us)


def _idle_hours(t: FleetTables, live: DataFrame, bucket_us: int) -> DataFrame:
    live = materialize(live)
    bounds = TMP.outer_bounds(live, "start_time", "end_time")
    closes = _prune(t.session_events, "event_time", bounds).filter((F.col("event_type") == "HS_CLOSE") & FL.not_error()) \
        .select("fqdn", "handset_id", "event_time", "duration_in_millis")
    with_used = TMP.interval_sum(live, closes, ["fqdn", "id"], ["fqdn", "handset_id"],
                                 "start_time", "end_time", "event_time", "duration_in_millis",
                                 "_used_ms", closed=True, bucket_us=bucket_us)
    booked_hours = C.elapsed_us("start_time", "end_time").cast("double") / 3.6e9
    return with_used.withColumn("duration_hours", booked_hours - C.to_hours("_used_ms")).drop("_used_ms")


def unused_reservations(t: FleetTables, scope: DataFrame, bucket_us: int = TMP.HOUR_US) -> DataFrame:
    """Idle reserved hours of live reservations ending in each tenant's window, enriched."""
    return feed_select(enrich(_unused_rows(t, with_listing(scope), bucket_us, _window_bounds(scope)), t))


def _unused_rows(t: FleetTables, scope: DataFrame, bucket_us: int, bounds) -> DataFrame:
    last = TMP.latest_version(t.reservation_events, ["fqdn", "reservation_id"], "id")
    live = _prune(last.filter(FL.live_reservation()), "end_time", bounds) \
        .join(scope, "fqdn", "inner") \
        .withColumn("_rounded", C.round_to_second("end_time")) \
        .filter((F.col("_rounded") >= F.col("window_start")) & (F.col("_rounded") < F.col("window_end")))
    idle = _idle_hours(t, live, bucket_us).filter(F.col("duration_hours") > 0)
    rows = (idle.withColumn("_local", C.to_local("end_time", F.col("tz")))
            .select("fqdn", "_listing", F.lit("Unused").alias("entry_type"),
                    F.col("_rounded").alias("event_time"),
                    C.hour_of_day("_local").alias("hour_of_day"),
                    C.day_name("_local").alias("day"),
                    "duration_hours",
                    F.col("handset_id").alias("device_id"),
                    "username"))
    return rows


def listing_feed(t: FleetTables, scope: DataFrame, internal_domain: str = FL.INTERNAL_DOMAIN,
                 internal_label: str = "Fleetops", bucket_us: int = TMP.HOUR_US) -> DataFrame:
    """The feed with the scope row that each row belongs to, in the column ``_listing``."""
    scope = with_listing(scope)
    bounds = _window_bounds(scope)
    rows = _used_rows(t, scope, internal_domain, internal_label, bounds) \
        .unionByName(_unused_rows(t, scope, bucket_us, bounds))
    # Enriched rows lie together by user; one user can hold a tenth of the log, so they are dealt out anew to be compared.
    return feed_select(enrich(rows, t, stored=True), "_listing") \
        .repartition("_listing", "device_id", "username", "event_time").distinct()


def activity_feed(t: FleetTables, scope: DataFrame, **kwargs) -> DataFrame:
    """Used sessions and unused reservations as one 19-column feed, distinct per scope row.

    Each scope row (a registry listing of a tenant) is exported on its own
    and the exports are appended: rows are distinct within one listing, and a
    cloud listed twice is exported twice, each time in its own zone and from
    its own cursor.
    """
    return listing_feed(t, scope, **kwargs).drop("_listing")


def activity_export(t: FleetTables, spark: SparkSession, fqdn: str, tz: str, start, end,
                 **kwargs) -> DataFrame:
    """The feed of one tenant for ``[start, end)`` with local hours in ``tz``."""
    return activity_feed(t, tenant_scope(spark, fqdn, tz, start, end), **kwargs)


def active_tenants(tenants: DataFrame, exclude_owner: str = FL.OPERATOR_COMPANY) -> DataFrame:
    """Valid production clouds not owned by the operator, one row per distinct listing."""
    return (tenants.filter((F.col("validity") == "Y") & (F.col("env_stat") == "production")
                           & (F.col("sfname") != exclude_owner))
            .select(F.lower("url").alias("fqdn"), F.col("host_ip_address").alias("ip"), "tz", "last_sync")
            .distinct())


def sync_windows(tenants: DataFrame, end, default_start=DEFAULT_FIRST_SYNC,
                 exclude_owner: str = FL.OPERATOR_COMPANY) -> DataFrame:
    """Export window per active tenant: saved cursor (or the first-run default) to ``end``."""
    return active_tenants(tenants, exclude_owner).select(
        "fqdn", "tz",
        F.coalesce("last_sync", C.date_lit(default_start)).alias("window_start"),
        C.date_lit(end).alias("window_end"))


def windows_to_scope(windows: DataFrame) -> DataFrame:
    """Date windows as a timestamp scope (UTC midnights)."""
    extra = [c for c in windows.columns if c == "_listing"]
    return windows.select("fqdn", "tz", *extra,
                          F.col("window_start").cast(T.TimestampType()).alias("window_start"),
                          F.col("window_end").cast(T.TimestampType()).alias("window_end"))


def fleet_scope(t: FleetTables, end, default_start=DEFAULT_FIRST_SYNC) -> DataFrame:
    """One scope row per active registry listing: its zone and ``[cursor, end)``."""
    listings = active_tenants(t.tenants).select(
        "fqdn", "tz", F.coalesce("last_sync", C.date_lit(default_start)).alias("window_start"),
        C.date_lit(end).alias("window_end"),
        F.xxhash64("fqdn", "ip", "tz", "last_sync").alias("_listing"))
    return windows_to_scope(listings)


def fleet_activity_export(t: FleetTables, end, default_start=DEFAULT_FIRST_SYNC, **kwargs) -> DataFrame:
    """The feed for every active tenant, each in its own zone and from its own cursor.

    Every registry listing is one export; a cloud listed twice with another
    zone or cursor is exported once per listing.
    """
    return activity_feed(t, fleet_scope(t, end, default_start), **kwargs)
