"""Erasing people from all landed tables, while the logs stay countable.

In the logs a code takes the place of each erased name, the same one everywhere
in a tenant, so that sessions and bookings of one person still belong together.
The codes are made with a secret that is drawn anew for each run and kept
nowhere: nobody can find the code of a known name afterwards.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import filters as FL
from fleetlens.operators import dimensions as DIM
from fleetlens.operators import relational as REL
from fleetlens.sources.tables import FleetTables, load_tables

# The columns of each log that name users.
NAMED = {"session_events": ("username",), "session_landings": ("username",), "reservation_events": ("username", "reserved_to"),
         "billing_events": ("username",), "credit_events": ("username",)}


class NameLeft(RuntimeError):
    """A name that should be gone is still in a written table."""


def erased_names(users: DataFrame, domain: str) -> DataFrame:
    """``(fqdn, _name)``: lower-cased names of users whose e-mail address lies in ``domain``, whatever they are called."""
    return users.filter(FL.ends_with_domain("email", domain)).select("fqdn", F.lower("name").alias("_name")).distinct()


def _marked(rows: DataFrame, names: DataFrame, domain: str, columns) -> DataFrame:
    """``rows`` with a flag ``_erase_<column>`` for each name column: whether it holds a name to erase."""
    for c in columns:
        known = names.select("fqdn", F.col("_name").alias(f"_key_{c}"), F.lit(True).alias(f"_known_{c}"))
        rows = rows.withColumn(f"_key_{c}", F.lower(c)).join(known, ["fqdn", f"_key_{c}"], "left").withColumn(
            f"_erase_{c}", F.coalesce(F.col(f"_known_{c}"), FL.ends_with_domain(c, domain), F.lit(False)))
    return rows


def _code(name: str, secret: str) -> Column:
    digest = F.sha2(F.concat_ws("\n", F.lit(secret), F.col("fqdn"), F.lower(name)), 256)
    return F.concat(F.lit("erased-"), F.substring(digest, 1, 40))


def _any_erased(columns) -> Column:
    return F.greatest(*[F.col(f"_erase_{c}") for c in columns], F.lit(False))


def erase_users(t: FleetTables, domain: str, out: str) -> DataFrame:
    """Write the logs, users and memberships to the new folder ``out`` without the people of ``domain``.

    A name is erased if it ends with the domain or belongs to a user whose
    e-mail address does, regardless of case.  Their sessions also lose the free
    text ``event_data``; their user rows and memberships are left out.  The
    written name columns are read again, and a name left there fails the job.

    Returns per table and tenant the stored ``rows``, those ``changed`` and
    those ``removed``.  The tables read are not touched.
    """
    out, secret = out.rstrip("/"), secrets.token_hex(32)
    names = erased_names(t.fleet_users, domain)
    reports = []

    def report(name: str, rows: DataFrame, changed: Column, removed: Column) -> None:
        reports.append(rows.groupBy(F.lit(name).alias("table_name"), "fqdn").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed"), F.count_if(removed).alias("removed")))

    never = F.lit(False)
    for name, columns in NAMED.items():
        log = t.get(name)
        marked = _marked(log, names, domain, columns)
        new = {c: F.when(F.col(f"_erase_{c}"), _code(c, secret)).otherwise(F.col(c)) for c in columns}
        if "event_data" in log.columns:
            new["event_data"] = F.when(~_any_erased(columns), F.col("event_data"))
        marked.select(*[new.get(c, F.col(c)).alias(c) for c in log.columns]).write.parquet(f"{out}/{name}.parquet")
        report(name, marked, _any_erased(columns), never)

    users = _marked(t.fleet_users, names, domain, ["name"])
    users.filter(~F.col("_erase_name")).select(*t.fleet_users.columns).write.parquet(f"{out}/fleet_users.parquet")
    report("fleet_users", users, never, F.col("_erase_name"))

    gone = users.filter("_erase_name").select("fqdn", F.col("id").alias("owner_id"), F.lit(True).alias("_gone")).distinct()
    links = t.memberships.join(gone, ["fqdn", "owner_id"], "left").withColumn(
        "_gone", F.coalesce("_gone", never) & F.col("kind").isin(DIM.USER_ROLE, DIM.USER_GROUP))
    links.filter(~F.col("_gone")).select(*t.memberships.columns).write.parquet(f"{out}/memberships.parquet")
    report("memberships", links, never, F.col("_gone"))

    check_erased(load_tables(t.spark, out), names, domain)
    return REL.append_all(*reports)


def check_erased(written: FleetTables, names: DataFrame, domain: str) -> None:
    """Fail if a name column of the written tables still holds a name to erase."""
    for name, columns in {**NAMED, "fleet_users": ("name",)}.items():
        if not _marked(written.get(name), names, domain, columns).filter(_any_erased(columns)).isEmpty():
            raise NameLeft(f"{name} still holds names of {domain}")
