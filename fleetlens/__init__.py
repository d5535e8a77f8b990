"""fleetlens: activity analytics for shared device fleets on Apache Spark.

Audit logs of device sessions, reservations, billing and token purchases are
turned into enriched activity feeds, reports, a token ledger and incremental,
size-bounded CSV exports for many tenants at once.  Every job is a DataFrame
plan: Catalyst prunes columns and pushes filters into the Parquet scans, and
adaptive execution picks broadcast or shuffle joins from measured sizes.
"""

from fleetlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
