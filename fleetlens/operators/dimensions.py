"""Dimension-side lists and lookups.

Role and group lists are always aggregated on the small dimension side and
joined to facts afterwards, so a fact row is never grouped by its own columns
just to attach a list.  Every join and grouping key starts with ``fqdn``:
ids and names are per-tenant and recur in other tenants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_ROLE, USER_GROUP, HANDSET_ROLE = "user_role", "user_group", "handset_role"


def links(memberships: DataFrame, kind: str) -> DataFrame:
    """Membership links of one kind as ``(fqdn, owner_id, target_id)``."""
    return memberships.filter(F.col("kind") == kind).select("fqdn", "owner_id", "target_id")


def sorted_list(values: Column, sep: str) -> Column:
    """Values sorted in byte order and joined; one entry per element."""
    return F.array_join(F.array_sort(values), sep)


def wrapped_list(values: Column, sep: str = ";") -> Column:
    """Distinct values in byte order as ``;a;b;``; NULL when there are none."""
    arr = F.array_sort(F.array_distinct(values))
    return F.when(F.size(arr) > 0, F.concat(F.lit(sep), F.array_join(arr, sep), F.lit(sep)))


def linked_role_names(memberships: DataFrame, roles: DataFrame, kind: str) -> DataFrame:
    """``(fqdn, owner_id, role)`` for each link row that reaches an existing role."""
    r = roles.select("fqdn", F.col("id").alias("target_id"), F.col("name").alias("role"))
    return links(memberships, kind).join(r, ["fqdn", "target_id"], "inner") \
        .select("fqdn", "owner_id", "role")


def user_role_lists(users: DataFrame, memberships: DataFrame, roles: DataFrame) -> DataFrame:
    """Comma-joined role names per user *name*, one entry per link row.

    Users sharing one exact name pool their links; names differing in case
    are different keys.  Users without roles have no row.
    """
    u = users.select("fqdn", F.col("id").alias("owner_id"), F.col("name").alias("username"))
    return (linked_role_names(memberships, roles, USER_ROLE)
            .join(u, ["fqdn", "owner_id"], "inner")
            .groupBy("fqdn", "username")
            .agg(sorted_list(F.collect_list("role"), ",").alias("user_roles")))


def device_role_lists(handsets: DataFrame, memberships: DataFrame, roles: DataFrame) -> DataFrame:
    """Per device row: the comma form (per link) and the wrapped distinct form."""
    h = handsets.select("fqdn", F.col("id").alias("handset_id"), "name")
    lists = (linked_role_names(memberships, roles, HANDSET_ROLE)
             .groupBy("fqdn", F.col("owner_id").alias("handset_id"))
             .agg(sorted_list(F.collect_list("role"), ",").alias("device_roles"),
                  wrapped_list(F.collect_list("role")).alias("wrapped_roles")))
    return h.join(lists, ["fqdn", "handset_id"], "left") \
        .select("fqdn", "handset_id", "name", "device_roles", "wrapped_roles")


def device_roles_by_name(handsets: DataFrame, memberships: DataFrame, roles: DataFrame) -> DataFrame:
    """Comma-joined role names per device *name*, for the activity feed."""
    h = handsets.select("fqdn", F.col("id").alias("owner_id"), F.col("name").alias("device_id"))
    return (linked_role_names(memberships, roles, HANDSET_ROLE)
            .join(h, ["fqdn", "owner_id"], "inner")
            .groupBy("fqdn", "device_id")
            .agg(sorted_list(F.collect_list("role"), ",").alias("device_roles")))


def wrapped_roles_by_owner(memberships: DataFrame, roles: DataFrame, kind: str,
                           owner_col: str) -> DataFrame:
    """``;a;b;`` lists of distinct role names per owner id (user or device)."""
    return (linked_role_names(memberships, roles, kind)
            .groupBy("fqdn", F.col("owner_id").alias(owner_col))
            .agg(wrapped_list(F.collect_list("role")).alias("roles")))


def user_group_rows(users: DataFrame, memberships: DataFrame, groups: DataFrame,
                    by: str = "name") -> DataFrame:
    """One row per user and group: ``(fqdn, <by>, group_name)``; a link stored twice counts once, the label may be NULL."""
    g = groups.select("fqdn", F.col("id").alias("target_id"), F.col("label").alias("group_name"))
    u = users.select("fqdn", F.col("id").alias("owner_id"), F.col(by))
    return links(memberships, USER_GROUP).distinct().join(g, ["fqdn", "target_id"], "inner") \
        .join(u, ["fqdn", "owner_id"], "inner").select("fqdn", by, "group_name")


def user_group_lists(users: DataFrame, memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """Per user row: non-NULL linked labels in byte order joined by ``;``, NULL if none."""
    g = groups.filter(F.col("label").isNotNull()) \
        .select("fqdn", F.col("id").alias("target_id"), "label")
    lists = (links(memberships, USER_GROUP).join(g, ["fqdn", "target_id"], "inner")
             .groupBy("fqdn", F.col("owner_id").alias("user_id"))
             .agg(sorted_list(F.collect_list("label"), ";").alias("user_groups")))
    u = users.select("fqdn", F.col("id").alias("user_id"), "name")
    return u.join(lists, ["fqdn", "user_id"], "left").select("fqdn", "user_id", "name", "user_groups")


def metered_accounts(accounts: DataFrame, min_cost: float = 1.0) -> DataFrame:
    """Accounts that pay per token: ``unit_cost >= min_cost``."""
    return accounts.filter(F.col("unit_cost") >= min_cost).select("fqdn", F.col("id").alias("account_id"))


def user_directory(users: DataFrame, memberships: DataFrame, roles: DataFrame,
                   groups: DataFrame, accounts: DataFrame,
                   internal_domain: str = "fleetops.example") -> DataFrame:
    """One row per user with wrapped roles, group list, cost class and staff flag."""
    roles_by_user = wrapped_roles_by_owner(memberships, roles, USER_ROLE, "user_id") \
        .withColumnRenamed("roles", "user_roles")
    groups_by_user = user_group_lists(users, memberships, groups).select("fqdn", "user_id", "user_groups")
    metered = metered_accounts(accounts).withColumn("metered", F.lit(True))
    u = users.select("fqdn", F.col("id").alias("user_id"), "name", "email", "company_name", "account_id")
    return (u.join(roles_by_user, ["fqdn", "user_id"], "left")
            .join(groups_by_user, ["fqdn", "user_id"], "left")
            .join(metered, ["fqdn", "account_id"], "left")
            .select("fqdn", "user_id", "name", "email", "company_name", "user_roles", "user_groups",
                    F.coalesce("metered", F.lit(False)).alias("metered"),
                    F.coalesce(F.lower("email").endswith("@" + internal_domain), F.lit(False))
                    .alias("internal")))


def device_info(handsets: DataFrame) -> DataFrame:
    """Device attributes keyed by ``(fqdn, device_id)`` where ``device_id`` is the name."""
    return handsets.select("fqdn", F.col("name").alias("device_id"), "location", "manufacturer",
                           "model", "os", "os_version")


def organization_by_folded_name(users: DataFrame) -> DataFrame:
    """``(fqdn, folded_name, organization)``; case-variant names give several rows."""
    return users.select("fqdn", F.lower("name").alias("folded_name"),
                        F.col("company_name").alias("organization"))
