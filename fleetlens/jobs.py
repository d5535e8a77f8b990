"""Ready-to-run jobs: each takes a session and a folder of landed tables.

Every job pins the session settings the plans rely on (UTC session time zone,
adaptive execution), loads the tables it needs from ``root``
(``<root>/<table>.parquet``) with their documented schemas and returns a lazy
DataFrame.  Jobs that write
files (chunks, manifests, cursor versions, streaming state) put them in a new
folder under the session's ``spark.checkpoint.dir``.  Reports and exports take
their dates and user pattern as optional arguments; the functions in
``fleetlens.plans`` take every parameter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.filters import FORMER_PARTNER_DOMAIN
from fleetlens.operators import dimensions as DIM
from fleetlens.plans import audits as A
from fleetlens.plans import churn as CH
from fleetlens.plans import corrections as CR
from fleetlens.plans import erasure as ER
from fleetlens.plans import export as E
from fleetlens.plans import facts as FA
from fleetlens.plans import reports as R
from fleetlens.plans import reservations as RS
from fleetlens.plans import sessions as S
from fleetlens.plans import tokens as TK
from fleetlens.plans import activity as U
from fleetlens.session import apply_settings, materialize, work_dir
from fleetlens.sources.csv import write_csv_files
from fleetlens.sources.tables import load_tables
from fleetlens.streaming import jobs as ST

REPORT_START = _dt.date(2024, 1, 1)
REPORT_END = _dt.date(2024, 7, 1)
LEDGER_END = _dt.date(2025, 1, 1)
EXPORT_END = _dt.date(2024, 7, 1)
REFERENCE_NOW = _dt.datetime(2024, 7, 1)
RELAY_NOW = _dt.datetime(2024, 4, 15, 12, 0)
CURSOR_RUN_DATE = _dt.date(2024, 3, 1)
FORECAST_START = _dt.date(2024, 6, 3)
REPLAY_FIRST = _dt.date(2024, 1, 2)
REPLAY_LAST = _dt.date(2024, 6, 30)


def _t(spark: SparkSession, root: str):
    apply_settings(spark)
    return load_tables(spark, root)


# Activity feed -----------------------------------------------------------------

def fleet_activity_export(spark: SparkSession, root: str, end: _dt.date = EXPORT_END) -> DataFrame:
    """The 19-column activity feed of every active tenant from its cursor to the export end."""
    return U.fleet_activity_export(_t(spark, root), end)


def _fleet_scope(t):
    return U.fleet_scope(t, EXPORT_END)


def used_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return U.used_sessions(t, _fleet_scope(t))


def unused_reservations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return U.unused_reservations(t, _fleet_scope(t))


def active_tenants(spark: SparkSession, root: str) -> DataFrame:
    return U.active_tenants(_t(spark, root).tenants)


def sync_windows(spark: SparkSession, root: str) -> DataFrame:
    return U.sync_windows(_t(spark, root).tenants, EXPORT_END)


# Reports --------------------------------------------------------------------

def session_report(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                   end: _dt.date = REPORT_END, email_like: str = "%") -> DataFrame:
    return R.session_report(_t(spark, root), start, end, email_like)


def session_report_files(spark: SparkSession, root: str, start: _dt.date = REPORT_START, end: _dt.date = REPORT_END,
                         email_like: str = "%", files: str | None = None) -> DataFrame:
    """Write the whole session report as one CSV file per tenant, to the new folder ``files`` if given; return its lines."""
    lines = materialize(R.numbered_session_report(_t(spark, root), start, end, email_like))
    write_csv_files(lines, files or work_dir(spark, "session-report"), "fqdn", "line_no")
    return lines


def viewer_gated_report(spark: SparkSession, root: str) -> DataFrame:
    return R.viewer_gated_report(_t(spark, root), ("ACTIVITY_REPORT",), REPORT_START, REPORT_END)


def last_activity_report(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                         end: _dt.date = REPORT_END, email_like: str = "%") -> DataFrame:
    return R.last_activity_report(_t(spark, root), start, end, email_like)


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    return R.inactive_users(_t(spark, root), REFERENCE_NOW, 30)


def monthly_activity(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                     end: _dt.date = REPORT_END) -> DataFrame:
    return R.monthly_activity(_t(spark, root), start, end)


def monthly_activity_by_role(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                             end: _dt.date = REPORT_END) -> DataFrame:
    return R.monthly_activity_by_role(_t(spark, root), start, end)


# Dimensions -----------------------------------------------------------------

def user_role_lists(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return DIM.user_role_lists(t.fleet_users, t.memberships, t.roles)


def handset_role_lists(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return DIM.device_role_lists(t.handsets, t.memberships, t.roles)


def user_group_lists(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return DIM.user_group_lists(t.fleet_users, t.memberships, t.group_defs)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return DIM.user_directory(t.fleet_users, t.memberships, t.roles, t.group_defs, t.accounts)


# Token ledger ---------------------------------------------------------------

def token_sessions(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                   end: _dt.date = LEDGER_END, email_like: str = "%") -> DataFrame:
    return TK.token_sessions(_t(spark, root), start, end, email_like)


def token_reservations(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                       end: _dt.date = LEDGER_END, email_like: str = "%") -> DataFrame:
    return TK.token_reservations(_t(spark, root), start, end, email_like)


def token_credits(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                  end: _dt.date = LEDGER_END, email_like: str = "%") -> DataFrame:
    return TK.token_credits(_t(spark, root), start, end, email_like)


def token_ledger(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                 end: _dt.date = LEDGER_END, email_like: str = "%") -> DataFrame:
    return TK.token_ledger(_t(spark, root), start, end, email_like)


def token_balance_by_user(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                          end: _dt.date = LEDGER_END, email_like: str = "%") -> DataFrame:
    return TK.token_balance_by_user(_t(spark, root), start, end, email_like)


def account_statement_monthly(spark: SparkSession, root: str) -> DataFrame:
    return TK.account_statement_monthly(_t(spark, root))


def token_order_depletion(spark: SparkSession, root: str) -> DataFrame:
    return TK.token_order_depletion(_t(spark, root))


def billing_reconciliation_monthly(spark: SparkSession, root: str) -> DataFrame:
    return TK.billing_reconciliation_monthly(_t(spark, root))


def wasted_tokens_by_company_month(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                                   end: _dt.date = LEDGER_END, email_like: str = "%") -> DataFrame:
    return TK.wasted_tokens_by_company_month(_t(spark, root), start, end, email_like)


def reservation_no_shows(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                         end: _dt.date = LEDGER_END, email_like: str = "%") -> DataFrame:
    return TK.reservation_no_shows(_t(spark, root), start, end, email_like)


# Session analytics ----------------------------------------------------------

def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_active_users(_t(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_monthly_active_users(_t(spark, root))


def top_users_by_hours(spark: SparkSession, root: str) -> DataFrame:
    return S.top_users_by_hours(_t(spark, root))


def top_devices_by_sessions(spark: SparkSession, root: str) -> DataFrame:
    return S.top_devices_by_sessions(_t(spark, root))


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return S.session_duration_histogram(_t(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_session_duration_quantiles(_t(spark, root))


def approx_distinct_handsets_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_handsets_daily(_t(spark, root))


def dormant_handsets(spark: SparkSession, root: str) -> DataFrame:
    return S.dormant_handsets(_t(spark, root), REFERENCE_NOW, 30)


def overlapping_sessions_audit(spark: SparkSession, root: str) -> DataFrame:
    return S.overlapping_sessions_audit(_t(spark, root))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return S.peak_concurrent_sessions(_t(spark, root))


def device_utilization_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.device_utilization_daily(_t(spark, root))


def weekly_activity_trend(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                          end: _dt.date = REPORT_END) -> DataFrame:
    return S.weekly_activity_trend(_t(spark, root), start, end)


def forecast_daily_sessions(spark: SparkSession, root: str, start: _dt.date = FORECAST_START) -> DataFrame:
    """Expected sessions per tenant for the four weeks from ``start`` on."""
    return S.forecast_daily_sessions(_t(spark, root), start)


def user_churn_risk(spark: SparkSession, root: str, start: _dt.date = FORECAST_START) -> DataFrame:
    """The risk that an active user has no session in the four weeks from ``start`` on."""
    return CH.user_churn_risk(_t(spark, root), start)


def unreserved_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return S.unreserved_sessions(t, RS.active_reservations(t))


# Reservations ---------------------------------------------------------------

def reservation_current_state(spark: SparkSession, root: str) -> DataFrame:
    return RS.reservation_current_state(_t(spark, root))


def reservation_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return RS.reservation_lifecycle(_t(spark, root))


def double_booked_reservations(spark: SparkSession, root: str) -> DataFrame:
    return RS.double_booked_reservations(_t(spark, root))


def free_device_slots(spark: SparkSession, root: str, start: _dt.date = REPORT_START,
                      end: _dt.date = REPORT_END) -> DataFrame:
    return RS.free_device_slots(_t(spark, root), start, end)


def idle_reserved_hours_monthly(spark: SparkSession, root: str) -> DataFrame:
    return RS.idle_reserved_hours_monthly(_t(spark, root))


# Audits ---------------------------------------------------------------------

def load_fleet_tables(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return A.load_fleet_tables(spark, root)


def duplicate_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_rows_audit(_t(spark, root))


def orphan_references_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.orphan_references_audit(_t(spark, root))


def user_last_activity_any(spark: SparkSession, root: str) -> DataFrame:
    return A.user_last_activity_any(_t(spark, root))


def handset_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.handset_inventory_summary(_t(spark, root))


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Used sessions that landed after the export cursor had passed their day."""
    t = _t(spark, root)
    return A.late_arrival_audit(t.session_landings, t.upload_receipts)


def late_session_resend(spark: SparkSession, root: str, end: _dt.date | None = None, state: str | None = None) -> DataFrame:
    """Hold the nightly correction runs up to ``end`` (default: until all late sessions are sent).

    With the folder ``state``, only sessions that no earlier run recorded there sent.
    """
    late = materialize(late_arrival_audit(spark, root))
    end = end or late.agg(F.date_add(F.to_date(F.max("landed_at")), 1)).first()[0] or REPLAY_FIRST
    return CR.resend_late_sessions(late, REPLAY_FIRST, end, state or work_dir(spark, "resend"))


def idle_hours_corrections(spark: SparkSession, root: str) -> DataFrame:
    return CR.idle_hours_corrections(_t(spark, root))


def erase_partner_users(spark: SparkSession, root: str, files: str | None = None) -> DataFrame:
    """Write all tables that name users without those of the former partner, to the new folder ``files`` if given."""
    return ER.erase_users(_t(spark, root), FORMER_PARTNER_DOMAIN, files or work_dir(spark, "erased"))


def session_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean session table and its quarantine; return the clean one."""
    t, path = _t(spark, root), work_dir(spark, "session-facts")
    FA.write_session_facts(t, path)
    return FA.session_facts(t, path)


def unpaired_session_events(spark: SparkSession, root: str) -> DataFrame:
    return FA.unpaired_session_events(_t(spark, root))


# Export ---------------------------------------------------------------------

def export_csv_lines(spark: SparkSession, root: str, end: _dt.date = EXPORT_END) -> DataFrame:
    return E.export_csv_lines(_t(spark, root), end)


def chunk_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    lines = E.export_csv_lines(_t(spark, root), EXPORT_END)
    return E.chunk_by_bytes(lines, E.HOSTED_MAX_BYTES).select("fqdn", "line_bytes", "chunk")


def chunk_by_rows(spark: SparkSession, root: str) -> DataFrame:
    lines = E.export_csv_lines(_t(spark, root), EXPORT_END)
    return E.chunk_by_rows(lines, E.SITE_MAX_BYTES, E.SITE_AVG_ROW_BYTES).select("fqdn", "line_bytes", "chunk")


def greedy_byte_chunks(spark: SparkSession, root: str) -> DataFrame:
    lines = E.export_csv_lines(_t(spark, root), EXPORT_END)
    return E.greedy_byte_chunks(lines, E.TRIAL_MAX_BYTES)


def chunk_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Chunk the feed, write one headed CSV file per chunk and the manifest beside them."""
    out = work_dir(spark, "chunk-manifest")
    lines = E.export_csv_lines(_t(spark, root), EXPORT_END)
    chunked = E.chunk_by_bytes(lines, E.HOSTED_MAX_BYTES)
    chunked.write.parquet(f"{out}/assigned")
    chunked = spark.read.parquet(f"{out}/assigned")
    E.write_chunks(chunked, f"{out}/chunks")
    E.chunk_manifest(chunked).write.parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def delivery_status(spark: SparkSession, root: str) -> DataFrame:
    return E.delivery_status(_t(spark, root).upload_receipts)


def advance_cursors(spark: SparkSession, root: str) -> DataFrame:
    """New cursors after the run of the cursor run date, written as a new cursor table version."""
    t = _t(spark, root)
    return E.advance_cursors(t.tenants, t.upload_receipts, CURSOR_RUN_DATE, work_dir(spark, "cursors"))


def incremental_export_run(spark: SparkSession, root: str, end: _dt.date = EXPORT_END,
                           state: str | None = None) -> DataFrame:
    """Export up to ``end``; with the folder ``state``, from the cursors that the last run before ``end`` left there."""
    t = _t(spark, root)
    state = state or work_dir(spark, "export")
    return E.incremental_export_run(t, end, state, cursors=E.saved_cursors(spark, state, before=end))


def export_backfill_replay(spark: SparkSession, root: str, start: _dt.date = REPLAY_FIRST, end: _dt.date = REPLAY_LAST,
                           state: str | None = None) -> DataFrame:
    """Replay the daily runs from ``start`` to ``end``; with the folder ``state``, going on where a stopped replay was."""
    return E.export_backfill_replay(_t(spark, root), start, end, state or work_dir(spark, "replay"))


def trailing_window(spark: SparkSession, root: str) -> DataFrame:
    return E.trailing_window(_t(spark, root).session_events, RELAY_NOW, 1)


# Streams --------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/out"


def stream_hourly_used_hours(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    checkpoint, out = _stream_dirs(spark, "hourly")
    return ST.hourly_used_hours(spark, f"{root}/session_events.parquet", checkpoint, out)


def stream_charge_totals(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    checkpoint, out = _stream_dirs(spark, "charges")
    return ST.charge_totals(spark, f"{root}/billing_events.parquet", checkpoint, out)


def stream_dedup_session_events(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    checkpoint, out = _stream_dirs(spark, "dedup")
    return ST.dedup_session_events(spark, f"{root}/session_events.parquet", checkpoint, out)


def stream_reservation_state(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    checkpoint, out = _stream_dirs(spark, "reservation-state")
    return ST.reservation_state(spark, f"{root}/reservation_events.parquet", checkpoint, out)


def stream_device_status(spark: SparkSession, root: str) -> DataFrame:
    """Which devices are in use, by whom and since when."""
    apply_settings(spark)
    checkpoint, out = _stream_dirs(spark, "device-status")
    return ST.device_status(spark, f"{root}/session_events.parquet", checkpoint, out)


def stream_used_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The used-session feed rows of every active listing, computed as a restartable stream."""
    checkpoint, out = _stream_dirs(spark, "used-sessions")
    t = _t(spark, root)
    return ST.used_sessions_stream(spark, f"{root}/session_events.parquet", t, _fleet_scope(t), checkpoint, out)
