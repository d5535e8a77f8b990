"""Row filters shared by the jobs.

Status rules differ on purpose between jobs: activity feeds keep anything that is
not ``Error`` (a NULL status drops, as a comparison with NULL is not true),
token jobs require ``Success``, and the monthly reports do not test status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import col, ts_lit

# Domain of the operator's own staff; their activity is not customer activity.
INTERNAL_DOMAIN = "fleetops.example"
# Domain of a former partner, also left out of the monthly reports.
FORMER_PARTNER_DOMAIN = "oldco.example"
# Operator company that owns internal clouds in the tenant registry.
OPERATOR_COMPANY = "Fleetops Inc"
# Roles every tenant has built in; per-role reports leave them out.
BUILTIN_ROLES = ("Automation", "Advanced_Automation", "Handset_Administrator", "QTP",
                 "Reservation_Administrator", "User_Administrator")
# Viewer roles allowed to see activity reports.
REPORT_VIEWER_ROLES = ("ADMINISTRATOR", "ACTIVITY_REPORT", "INTERNAL")
# Billing triggers that count as device activity.
BILLABLE_TRIGGERS = ("INTERACTIVE", "ALLOCATION_CONTINUE", "SCRIPT")


def not_error(status="status") -> Column:
    """``status <> 'Error'``; NULL status is not kept."""
    return col(status) != F.lit("Error")


def is_success(status="status") -> Column:
    return F.coalesce(col(status) == F.lit("Success"), F.lit(False))


def used_closes(events: DataFrame) -> DataFrame:
    """Closed sessions that count as use: not an error and of positive length."""
    return events.filter((F.col("event_type") == "HS_CLOSE") & not_error()
                         & (F.col("duration_in_millis") > 0))


def in_window(c, start, end, closed: bool = False) -> Column:
    """``start <= c < end``, or ``start <= c <= end`` when ``closed``."""
    c = col(c)
    lo, hi = ts_lit(start), ts_lit(end)
    return (c >= lo) & ((c <= hi) if closed else (c < hi))


def ends_with_domain(email, domain: str, folded: bool = True) -> Column:
    c = F.lower(col(email)) if folded else col(email)
    return c.endswith("@" + domain)


def customer_email(email="email", pattern: str = "%", internal_domain: str = INTERNAL_DOMAIN,
                   exact_domain: str | None = None) -> Column:
    """Customer users: e-mail set, not internal (case-folded), matching ``pattern``.

    ``exact_domain`` is a further, case-sensitive exclusion used by the
    monthly reports.  ``pattern`` is a case-sensitive SQL LIKE pattern.
    """
    c = col(email)
    cond = c.isNotNull() & ~ends_with_domain(c, internal_domain) & c.like(pattern)
    if exact_domain:
        cond = cond & ~ends_with_domain(c, exact_domain, folded=False)
    return F.coalesce(cond, F.lit(False))


def classify_activity(username="username", domain: str = INTERNAL_DOMAIN,
                   label: str = "Fleetops") -> Column:
    """``label`` for the operator's staff (by case-folded user name), else ``Customer``."""
    return F.when(F.coalesce(ends_with_domain(username, domain), F.lit(False)), F.lit(label)) \
        .otherwise(F.lit("Customer"))


def live_reservation() -> Column:
    """A successful change that is not a deletion logged before the booked start."""
    return is_success() & ~F.coalesce(
        (F.col("event_type") == "RESERVATION_DELETE") & (F.col("start_time") > F.col("event_time")),
        F.lit(False))


def billable_segments(billing: DataFrame) -> DataFrame:
    return billing.filter(is_success() & F.col("billing_trigger_type").isin(*BILLABLE_TRIGGERS))


def exclude_roles(df: DataFrame, names=BUILTIN_ROLES, column: str = "role") -> DataFrame:
    return df.filter(~F.col(column).isin(*names))


def viewer_allowed(viewer_roles, allowed=REPORT_VIEWER_ROLES) -> bool:
    """Whether a report viewer holding ``viewer_roles`` may see report rows."""
    return any(r in allowed for r in (viewer_roles or ()))


def gate_by_role(df: DataFrame, viewer_roles, allowed=REPORT_VIEWER_ROLES) -> DataFrame:
    """All rows for permitted viewers, none otherwise; a display rule, not access control."""
    return df if viewer_allowed(viewer_roles, allowed) else df.limit(0)
