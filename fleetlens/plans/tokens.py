"""Token ledger: tokens charged, used and wasted for sessions, reservations and credits.

Three row kinds share one layout (``LEDGER_BASE``):

* ``Session``: billing segments of one charge collapsed per user, device and
  charging id; the report window applies to each segment's end before
  grouping, so a charge straddling the boundary is split.  Used = charged.
* ``Reservation``: the latest successful version of each reservation ending
  in the window, for metered customer users.  Charged is the booked length in
  whole minutes, rounded up.  Used is the booked user's session time on the
  device inside the booking, computed from close events: durations of closes
  inside ``[start, end)``, minus the part of the first one that ran before
  the start, plus the part of the first later close that fell inside.  This
  equals the true overlap while one user's sessions on a device do not
  overlap each other.  A tie at either boundary close gives one row per tied
  close, and repeated creation rows give one row each.
* ``Credit``: token orders, as negative charges with nothing used.

Each kind is returned as distinct rows, as a SQL ``UNION`` of the three
would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.operators import dimensions as DIM
from fleetlens.operators import intervals as IV
from fleetlens.operators import relational as REL
from fleetlens.operators import temporal as TMP
from fleetlens.plans import sessions as S
from fleetlens.session import materialize
from fleetlens.sources.tables import FleetTables

LEDGER_BASE = ("fqdn", "entry_type", "initiation_time", "start_time", "end_time", "tokens_charged",
               "tokens_used", "username", "initiated_by", "handset_id", "charging_or_reservation_id",
               "modified")

LEDGER_COLUMNS = (
    "fqdn", "entry_type", "initiation_time", "start_time", "end_time", "tokens_charged", "tokens_used",
    "tokens_wasted", "username", "initiated_by", "modified", "manufacturer", "model", "first_name",
    "last_name", "company_name", "email", "user_groups", "user_roles", "device_roles", "distributor",
    "handset_id", "charging_or_reservation_id", "location", "os", "os_version",
)


def _customers(t: FleetTables, email_like: str, internal_domain: str) -> DataFrame:
    return t.fleet_users.filter(FL.customer_email("email", email_like, internal_domain))


def token_sessions(t: FleetTables, start, end, email_like: str = "%",
                   internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """Billing segments collapsed to one charge per user, device and charging id."""
    users = _customers(t, email_like, internal_domain).select("fqdn", F.col("name").alias("username"))
    devices = t.handsets.select("fqdn", F.col("name").alias("handsets"))
    segments = FL.billable_segments(t.billing_events).filter(FL.in_window("end_time", start, end)) \
        .join(devices, ["fqdn", "handsets"], "left_semi").join(users, ["fqdn", "username"], "left_semi")
    charges = segments.groupBy("fqdn", "username", "handsets", "charging_id").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("num_of_tokens").alias("tokens_charged"))
    return charges.select(
        "fqdn", F.lit("Session").alias("entry_type"), F.col("start_time").alias("initiation_time"),
        "start_time", "end_time", "tokens_charged", F.col("tokens_charged").alias("tokens_used"),
        "username", F.col("username").alias("initiated_by"), F.col("handsets").alias("handset_id"),
        F.col("charging_id").alias("charging_or_reservation_id"),
        F.lit(None).cast("string").alias("modified"))


def finished_reservations(t: FleetTables, start, end, email_like: str = "%",
                          internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """Latest successful version of each reservation ending in ``[start, end)``,
    booked for a metered customer user.

    Unlike the activity feed, failures are filtered out *before* the latest
    version is picked, so a superseded row can be reported.
    """
    log = t.reservation_events.filter(FL.is_success() & F.col("reservation_id").isNotNull()
                                      & FL.in_window("end_time", start, end))
    last = TMP.latest_version(log, ["fqdn", "reservation_id"], "id")
    metered = DIM.metered_accounts(t.accounts)
    users = _customers(t, email_like, internal_domain).join(metered, ["fqdn", "account_id"], "left_semi") \
        .select("fqdn", F.col("name").alias("reserved_to"))
    return last.join(users, ["fqdn", "reserved_to"], "left_semi")


def _boundary_durations(rows: DataFrame, closes: DataFrame, at: str, out: str) -> DataFrame:
    """Durations of closes at exactly ``at``; ties give one row each, none gives NULL."""
    c = closes.select("fqdn", "handset_id", F.col("username").alias("reserved_to"),
                      F.col("event_time").alias(at), F.col("duration_in_millis").alias(out))
    return rows.join(c, ["fqdn", "handset_id", "reserved_to", at], "left")


def _began(closed: str, length: str):
    """When a session began, in microseconds, from its close and its length in milliseconds."""
    return F.unix_micros(closed) - F.col(length) * 1000


def token_reservations(t: FleetTables, start, end, email_like: str = "%",
                       internal_domain: str = FL.INTERNAL_DOMAIN,
                       bucket_us: int = TMP.HOUR_US) -> DataFrame:
    """Minutes charged and minutes used per reservation, with creation time and modified flag."""
    res = finished_reservations(t, start, end, email_like, internal_domain) \
        .select("fqdn", "id", "reservation_id", "handset_id", "reserved_to",
                F.col("username").alias("initiated_by"), "start_time", "end_time")
    res = materialize(res)
    keys = ["fqdn", "handset_id", "reserved_to"]
    # Only closes by a booked user on a booked device since the first booking matter; the log is scanned once.
    bounds = TMP.outer_bounds(res, "start_time", "end_time")
    since = F.col("event_time") >= bounds[0] if bounds else F.lit(False)
    close_keys = t.session_events.filter((F.col("event_type") == "HS_CLOSE") & FL.is_success() & since) \
        .select("fqdn", "handset_id", F.col("username").alias("reserved_to"), "event_time", "duration_in_millis") \
        .join(res.select(*keys).distinct(), keys, "left_semi")
    close_keys = materialize(close_keys)
    closes = close_keys.withColumnRenamed("reserved_to", "username")
    # One bucketed equi-join finds closes inside [start, end) and in the bucket of end.
    pairs = TMP.bucketed_range_pairs(res.select("fqdn", "id", *keys[1:], "start_time", "end_time"),
                                     close_keys, keys, "start_time", "end_time", "event_time",
                                     closed=False, extra_last_bucket=True, bucket_us=bucket_us)
    inside = (F.col("event_time") >= F.col("start_time")) & (F.col("event_time") < F.col("end_time"))
    end_bucket = TMP.bucket_of("end_time", bucket_us)
    stats = pairs.groupBy("fqdn", "id").agg(
        F.sum(F.when(inside, F.col("duration_in_millis"))).alias("closed_ms"),
        F.min(F.when(inside, F.col("event_time"))).alias("first_end"),
        F.min(F.when((F.col("event_time") >= F.col("end_time")) & (F.col("_bucket") == end_bucket),
                     F.col("event_time"))).alias("_after_same"))
    res_ids = res.select("fqdn", "id", *keys[1:], "end_time").dropDuplicates(["fqdn", "id"]) \
        .withColumn("_pb", TMP.bucket_of("end_time", bucket_us))
    later = TMP.next_event_after_bucket(res_ids, close_keys, keys, "_pb", "event_time", "_after_later",
                                        bucket_us).select("fqdn", "id", "_after_later")
    with_stats = (res.join(stats, ["fqdn", "id"], "left").join(later, ["fqdn", "id"], "left")
                  .withColumn("later_end", F.coalesce("_after_same", "_after_later"))
                  .drop("_after_same", "_after_later"))
    with_first = _boundary_durations(with_stats, closes, "first_end", "first_ms")
    with_later = _boundary_durations(with_first, closes, "later_end", "later_ms")

    adds = t.reservation_events.filter(FL.is_success() & (F.col("event_type") == "RESERVATION_ADD")) \
        .select("fqdn", "reservation_id", F.col("event_time").alias("initiation_time"))
    edited = t.reservation_events.filter(
        FL.is_success() & F.col("event_type").isin("RESERVATION_UPDATE", "RESERVATION_DELETE")) \
        .select("fqdn", "reservation_id").distinct().withColumn("modified", F.col("reservation_id"))
    rows = with_later.join(adds, ["fqdn", "reservation_id"], "left").join(edited, ["fqdn", "reservation_id"], "left")

    # All session time that closed inside the booking, without what the first session used before it, and with
    # what a session that closed later used inside it.
    start_us, end_us = F.unix_micros("start_time"), F.unix_micros("end_time")
    early = F.coalesce(F.greatest(F.lit(0), start_us - _began("first_end", "first_ms")), F.lit(0))
    late = F.when(F.col("later_ms").isNotNull(), F.greatest(
        F.lit(0), end_us - F.greatest(start_us, _began("later_end", "later_ms")))).otherwise(F.lit(0))
    used_us = F.coalesce(F.col("closed_ms"), F.lit(0)) * 1000 - early + late
    return rows.select(
        "fqdn", F.lit("Reservation").alias("entry_type"), "initiation_time", "start_time", "end_time",
        C.tokens_for_us(C.elapsed_us("start_time", "end_time")).alias("tokens_charged"),
        C.tokens_for_us(used_us).alias("tokens_used"),
        F.col("reserved_to").alias("username"), "initiated_by", "handset_id",
        F.col("reservation_id").alias("charging_or_reservation_id"), "modified").distinct()


def token_credits(t: FleetTables, start, end, email_like: str = "%",
                  internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """Successful token orders of customer users as negative charges."""
    users = _customers(t, email_like, internal_domain).select("fqdn", F.col("name").alias("username"))
    orders = t.credit_events.filter((F.col("event_type") == "ORDER_CREATE") & FL.is_success()
                                    & FL.in_window("event_time", start, end)) \
        .join(users, ["fqdn", "username"], "left_semi")
    return orders.select(
        "fqdn", F.lit("Credit").alias("entry_type"), F.col("event_time").alias("initiation_time"),
        F.col("event_time").alias("start_time"), F.col("event_time").alias("end_time"),
        C.credit_amount("num_of_tokens").alias("tokens_charged"), F.lit(0).cast("long").alias("tokens_used"),
        "username", F.lit(None).cast("string").alias("initiated_by"),
        F.lit(None).cast("string").alias("handset_id"),
        F.col("token_order_id").alias("charging_or_reservation_id"),
        F.lit(None).cast("string").alias("modified")).distinct()


def ledger_user_dimension(t: FleetTables) -> DataFrame:
    """User details for the ledger keyed by ``(fqdn, username)``: names, e-mail, groups, wrapped roles."""
    users = t.fleet_users.select("fqdn", F.col("name").alias("username"), F.col("id").alias("user_id"),
                                 "first_name", "last_name", "company_name", "email")
    groups = DIM.user_group_lists(t.fleet_users, t.memberships, t.group_defs).select("fqdn", "user_id", "user_groups")
    roles = DIM.wrapped_roles_by_owner(t.memberships, t.roles, DIM.USER_ROLE, "user_id") \
        .withColumnRenamed("roles", "user_roles")
    return users.join(groups, ["fqdn", "user_id"], "left").join(roles, ["fqdn", "user_id"], "left")


def ledger_device_dimension(t: FleetTables) -> DataFrame:
    """Device details for the ledger keyed by ``(fqdn, handset_id)`` with wrapped roles."""
    devices = t.handsets.select("fqdn", F.col("name").alias("handset_id"), F.col("id").alias("device_pk"),
                                "manufacturer", "model", "distributor", "location", "os", "os_version")
    roles = DIM.wrapped_roles_by_owner(t.memberships, t.roles, DIM.HANDSET_ROLE, "device_pk") \
        .withColumnRenamed("roles", "device_roles")
    return devices.join(roles, ["fqdn", "device_pk"], "left")


def token_ledger(t: FleetTables, start, end, email_like: str = "%", limit: int | None = None,
                 internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """Sessions, reservations and credits with user and device details.

    With ``limit``, only the newest rows of each tenant by start time, then
    device; they are chosen before details are attached.
    """
    rows = REL.append_all(token_sessions(t, start, end, email_like, internal_domain),
                          token_reservations(t, start, end, email_like, internal_domain),
                          token_credits(t, start, end, email_like, internal_domain))
    if limit is not None:
        order = [F.col("start_time").desc(), F.col("handset_id").asc_nulls_last(),
                 F.col("charging_or_reservation_id").asc_nulls_first(), F.col("entry_type").asc(),
                 F.col("username").asc_nulls_first(), F.col("initiation_time").asc_nulls_first(),
                 F.col("tokens_used").asc_nulls_first()]
        rows = REL.newest_per_group(materialize(rows), ["fqdn"], "start_time", order, limit).drop("_rank")
    # Token orders show who placed them, but no group or role.
    credit = F.col("entry_type") == "Credit"
    return (rows.join(ledger_user_dimension(t), ["fqdn", "username"], "left")
            .join(ledger_device_dimension(t), ["fqdn", "handset_id"], "left")
            .withColumns({c: F.when(~credit, F.col(c)) for c in ("user_groups", "user_roles")})
            .withColumn("tokens_wasted", C.tokens_wasted("tokens_charged", "tokens_used"))
            .withColumn("modified", C.modified_label("modified"))
            .select(*LEDGER_COLUMNS).distinct())


def _ledger_parts(t: FleetTables, start, end, email_like: str):
    return (token_sessions(t, start, end, email_like), token_reservations(t, start, end, email_like),
            token_credits(t, start, end, email_like))


def token_balance_by_user(t: FleetTables, start, end, email_like: str = "%") -> DataFrame:
    """Tokens bought versus tokens charged for sessions and reservations, per user."""
    sessions, reservations, credits = _ledger_parts(t, start, end, email_like)
    rows = REL.append_all(sessions, reservations, credits)
    kind = F.col("entry_type")
    zero = F.lit(0).cast("long")
    agg = rows.groupBy("fqdn", "username").agg(
        F.coalesce(-F.sum(F.when(kind == "Credit", F.col("tokens_charged"))), zero).alias("bought"),
        F.coalesce(F.sum(F.when(kind == "Session", F.col("tokens_charged"))), zero).alias("session_tokens"),
        F.coalesce(F.sum(F.when(kind == "Reservation", F.col("tokens_charged"))), zero).alias("reservation_tokens"),
        F.coalesce(F.sum(F.when(kind != "Credit", F.col("tokens_used"))), zero).alias("used_tokens"))
    return agg.withColumn("balance", F.col("bought") - F.col("session_tokens") - F.col("reservation_tokens"))


def wasted_tokens_by_company_month(t: FleetTables, start, end, email_like: str = "%") -> DataFrame:
    """Reserved-but-unused tokens per tenant, company and month of the booked start."""
    res = token_reservations(t, start, end, email_like)
    users = t.fleet_users.select("fqdn", F.col("name").alias("username"), "company_name")
    return (res.join(users, ["fqdn", "username"], "inner")
            .groupBy("fqdn", "company_name", F.year("start_time").alias("year"), F.month("start_time").alias("month"))
            .agg(F.countDistinct("charging_or_reservation_id").alias("reservations"),
                 F.sum("tokens_charged").alias("charged"), F.sum("tokens_used").alias("used"))
            .withColumn("wasted", F.col("charged") - F.col("used")))


def reservation_no_shows(t: FleetTables, start, end, email_like: str = "%") -> DataFrame:
    """Metered reservations whose booked user never used the device during the booking."""
    return (token_reservations(t, start, end, email_like).filter(F.col("tokens_used") == 0)
            .select("fqdn", F.col("charging_or_reservation_id").alias("reservation_id"), "username",
                    "initiated_by", "handset_id", "start_time", "end_time", "tokens_charged").distinct())


def account_entries(t: FleetTables, internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """Everything that billing accounts bought (``bought``) or were charged for (``session_tokens``, ``reservation_tokens``).

    One row per entry with its time ``at`` and its ``tokens``.  A user's tokens
    belong to the account of the customer user of that name (the lowest id, if
    several).
    """
    customers = _customers(t, "%", internal_domain).filter(F.col("account_id").isNotNull())
    account = customers.groupBy("fqdn", F.col("name").alias("username")).agg(F.min_by("account_id", "id").alias("account_id"))
    devices = t.handsets.select("fqdn", F.col("name").alias("handsets"))
    orders = t.credit_events.filter((F.col("event_type") == "ORDER_CREATE") & FL.is_success()).distinct()
    segments = FL.billable_segments(t.billing_events).distinct().join(devices, ["fqdn", "handsets"], "left_semi")
    booked = finished_reservations(t, "1900-01-01", "9999-12-31", internal_domain=internal_domain)
    entries = REL.append_all(*[
        rows.select("fqdn", F.col(user).alias("username"), F.lit(kind).alias("kind"), F.col(at).alias("at"),
                    tokens.cast("long").alias("tokens"), order.cast("string").alias("token_order_id"))
        for kind, rows, user, at, tokens, order in (
            ("bought", orders, "username", "event_time", F.col("num_of_tokens"), F.col("token_order_id")),
            ("session_tokens", segments, "username", "end_time", F.col("num_of_tokens"), F.lit(None)),
            ("reservation_tokens", booked, "reserved_to", "end_time",
             C.tokens_for_us(C.elapsed_us("start_time", "end_time")), F.lit(None)))])
    return entries.join(account, ["fqdn", "username"])


def account_statement_monthly(t: FleetTables, internal_domain: str = FL.INTERNAL_DOMAIN) -> DataFrame:
    """What each billing account bought and was charged per month, with the balance carried from month to month.

    Every month between an account's first and last entry has a row.  A
    balance may be negative.
    """
    kinds, keys = ("bought", "session_tokens", "reservation_tokens"), ["fqdn", "account_id"]
    monthly = account_entries(t, internal_domain).groupBy(*keys, F.trunc("at", "month").alias("month")).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("tokens")).otherwise(0)).alias(k) for k in kinds])
    months = monthly.groupBy(*keys).agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")))
                                        .alias("month"))
    filled = months.join(monthly, [*keys, "month"], "left").fillna(0, list(kinds))
    net = F.col("bought") - F.col("session_tokens") - F.col("reservation_tokens")
    closing = F.sum(net).over(Window.partitionBy(*keys).orderBy("month"))
    return filled.withColumn("closing", closing).select(*keys, "month", (F.col("closing") - net).alias("opening"), *kinds, "closing")


def token_order_depletion(t: FleetTables, internal_domain: str = FL.INTERNAL_DOMAIN, step: int = 10_000) -> DataFrame:
    """How far each token order is used up, and since when, if charges use up an account's orders one after the other.

    Orders and charges are laid along one line of tokens per account: an order
    ends at the sum of all orders up to it, a charge covers the stretch between
    the sums before and after it.  The charge that covers an order's end is the
    one that used it up.  Both sides are cut into stretches of ``step`` tokens,
    so this is an equi-join, however many orders and charges an account has.
    Charges made before an order count against it too; it is then used up from
    the start.
    """
    keys = ["fqdn", "account_id"]
    entries = materialize(account_entries(t, internal_domain).filter(F.col("tokens") > 0))
    orders = entries.filter(F.col("kind") == "bought").withColumn("_day", TMP.bucket_of("at", TMP.DAY_US)) \
        .withColumn("_one", F.lit(1))
    in_order = [F.col("at"), F.col("token_order_id").asc_nulls_first(), F.col("tokens"), F.col("username")]
    orders = IV.bucketed_running_sum(orders, keys, "_day", in_order, "_one", "seq")
    orders = IV.bucketed_running_sum(orders, keys, "_day", in_order, "tokens", "_through")

    charges = entries.filter(F.col("kind") != "bought").groupBy(*keys, "at").agg(F.sum("tokens").alias("_charged")) \
        .withColumn("_day", TMP.bucket_of("at", TMP.DAY_US))
    charges = materialize(IV.bucketed_running_sum(charges, keys, "_day", [F.col("at")], "_charged", "_sum"))
    totals = charges.groupBy(*keys).agg(F.max("_sum").alias("_total"))

    def stretch(c):
        return F.floor((c - 1) / step).cast("long")
    reached = charges.select(*keys, F.col("at").alias("_reached"), "_sum", (F.col("_sum") - F.col("_charged")).alias("_before"),
                             F.explode(F.sequence(stretch(F.col("_sum") - F.col("_charged") + 1), stretch(F.col("_sum"))))
                             .alias("_stretch"))
    ends = orders.withColumn("_stretch", stretch(F.col("_through"))).alias("o")
    same = [F.col(f"o.{k}") == F.col(f"c.{k}") for k in (*keys, "_stretch")]
    covers = (F.col("c._before") < F.col("o._through")) & (F.col("o._through") <= F.col("c._sum"))
    found = ends.join(reached.alias("c"), [*same, covers], "left").select("o.*", "c._reached").join(totals, keys, "left")
    earlier = F.col("_through") - F.col("tokens")
    used = F.greatest(F.lit(0), F.least(F.col("tokens"), F.coalesce("_total", F.lit(0)) - earlier)).cast("long")
    return found.select(*keys, "seq", "token_order_id", F.col("at").alias("ordered_at"), "tokens", used.alias("used"),
                        (F.col("tokens") - used).alias("remaining"),
                        F.when(F.col("_reached").isNotNull(), F.greatest("at", "_reached")).alias("used_up_at"))


def billing_reconciliation_monthly(t: FleetTables, internal_domain: str = FL.INTERNAL_DOMAIN,
                                   bucket_us: int = TMP.HOUR_US) -> DataFrame:
    """Per metered customer user and month: time used without a charge, and time charged without use.

    Used time counts as charged while a billing segment or a booking of the
    same user and device runs.  Overlapping times count once.
    """
    users = _customers(t, "%", internal_domain).join(DIM.metered_accounts(t.accounts), ["fqdn", "account_id"], "left_semi") \
        .select("fqdn", F.col("name").alias("username")).distinct()
    billed = FL.billable_segments(t.billing_events).filter(F.col("num_of_tokens") > 0)
    booked = finished_reservations(t, "1900-01-01", "9999-12-31", internal_domain=internal_domain)
    layers = ("used", "billed", "booked")
    times = REL.append_all(*[
        rows.select("fqdn", F.col(user).alias("username"), F.col(device).alias("handset_id"), "start_time",
                    F.col(end).alias("end_time"), F.lit(layer).alias("layer"))
        for layer, rows, user, device, end in (
            ("used", S.session_intervals(t), "username", "handset_id", "event_time"),
            ("billed", billed, "username", "handsets", "end_time"),
            ("booked", booked, "reserved_to", "handset_id", "end_time"))])
    times = times.filter(F.col("handset_id").isNotNull()).join(users, ["fqdn", "username"], "left_semi")
    open_ = IV.open_layers(times, ["fqdn", "username", "handset_id"], "start_time", "end_time", "layer", layers, bucket_us)
    used, billed, booked = (F.col(layer) > 0 for layer in layers)
    month = F.to_date(F.date_trunc("month", F.timestamp_micros(F.col("_b") * F.lit(bucket_us))))

    def minutes(when):
        return F.sum(F.when(when, F.col("length_us")).otherwise(0)).cast("double") / 60_000_000
    return open_.filter(used | billed).groupBy("fqdn", "username", month.alias("month")).agg(
        minutes(used).alias("used_minutes"), minutes(used & ~billed & ~booked).alias("uncharged_minutes"),
        minutes(billed).alias("billed_minutes"), minutes(billed & ~used).alias("unused_minutes"))
