"""Scalar column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
US_PER_MS = 1_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A timestamp literal from a date, datetime or ISO string (UTC)."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def date_lit(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def row_hash(columns):
    """A short key of a whole row: equal rows have equal keys, and NULL differs from empty text."""
    text = F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.sha2(text, 256)


def fold(c) -> Column:
    """Case-fold a name for case-insensitive matching."""
    return F.lower(col(c))


def os_and_version(os, version) -> Column:
    """``os`` and ``version`` joined by a space; NULL if either is NULL."""
    return F.concat(col(os), F.lit(" "), col(version))


def os_major_version(os, version) -> Column:
    """``os_and_version`` cut before the first dot: ``iOS 11.2`` gives ``iOS 11``."""
    return F.split_part(os_and_version(os, version), F.lit("."), F.lit(1))


def remove_commas(c) -> Column:
    """Report text with commas deleted."""
    return F.translate(col(c), ",", "")


def round_to_second(c) -> Column:
    """Round a timestamp to the nearest second, halves up."""
    return F.date_trunc("second", col(c) + F.expr("INTERVAL 500 MILLISECONDS"))


def to_local(c, tz) -> Column:
    """Wall-clock time of an instant in a zone; ``tz`` is a zone name or a column."""
    return F.from_utc_timestamp(col(c), tz if isinstance(tz, Column) else F.lit(tz))


def hour_of_day(local_ts) -> Column:
    """Two-digit hour of a wall-clock time, as a string."""
    return F.date_format(col(local_ts), "HH")


def day_name(local_ts) -> Column:
    """Full English weekday name of a wall-clock time."""
    return F.date_format(col(local_ts), "EEEE")


def elapsed_us(a, b) -> Column:
    """Microseconds from ``a`` to ``b`` (exact integer arithmetic)."""
    return F.unix_micros(col(b)) - F.unix_micros(col(a))


def to_hours(ms) -> Column:
    return col(ms).cast("double") / MS_PER_HOUR


def to_minutes(ms) -> Column:
    return col(ms).cast("double") / MS_PER_MINUTE


def whole_seconds(ms) -> Column:
    """Milliseconds to whole seconds, truncating toward zero."""
    c = col(ms)
    return ((c - c % 1000) / 1000).cast("long")


def rounded_hours(seconds_sum) -> Column:
    """Half-up rounding of a total of seconds to whole hours (exact decimals)."""
    return F.round(col(seconds_sum).cast("decimal(38,6)") / F.lit(3600), 0).cast("long")


def tokens_for_us(us) -> Column:
    """Whole tokens (minutes) for a span of microseconds, rounded up."""
    return F.ceil(col(us).cast("decimal(38,6)") / F.lit(60_000_000)).cast("long")


def credit_amount(n) -> Column:
    return -col(n)


def tokens_wasted(charged, used) -> Column:
    return col(charged) - col(used)


def modified_label(c) -> Column:
    """``Yes`` for a modified item, the empty string otherwise."""
    return F.when(col(c).isNull(), F.lit("")).otherwise(F.lit("Yes"))


def format_time(c) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss.SSS")


def run_date(now: _dt.datetime | None = None) -> _dt.date:
    """The UTC day that holds ``now``: where a daily export ends unless told otherwise."""
    return (now or _dt.datetime.now(_dt.timezone.utc)).astimezone(_dt.timezone.utc).date()


def epoch_millis(c) -> Column:
    return F.unix_seconds(col(c)) * 1000


def ack_result(body) -> Column:
    """True only when ``body`` is one JSON object whose top-level ``result`` is boolean true.

    The body is parsed inside an array and inside an object: text that is not
    one JSON value breaks at least one of the two.
    """
    items = F.try_parse_json(F.concat(F.lit("["), col(body), F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"b":'), col(body), F.lit("}")))
    result = F.try_variant_get(field, "$.b.result", "variant")
    single = items.isNotNull() & F.try_variant_get(items, "$[1]", "variant").isNull()
    return F.coalesce(single & (F.schema_of_variant(result) == "BOOLEAN")
                      & F.try_variant_get(result, "$", "boolean"), F.lit(False))
