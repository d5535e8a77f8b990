"""Incremental, size-bounded CSV export of the activity feed for many tenants.

A run exports, per active tenant, the feed rows of ``[cursor, end)`` as CSV
chunks that each stay under an upload byte limit with their own header line.
Uploads happen outside Spark; their replies land in a receipts table.  A
tenant's cursor moves to ``end`` only when every chunk of its run was
accepted (or it had nothing to send); otherwise the next run sends those days
again.  Delivery is therefore at least once.

Chunk assignment is deterministic (a function of the rows, never of task
order), so a task re-run after an executor loss puts every row in the same
chunk.  Every attempt of a run writes to a folder of its own and is published
when it is complete, so an uploader that asks :func:`published_run` sees exactly
one attempt of each run, however often it was started.
"""

from __future__ import annotations

import datetime as _dt
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.operators import intervals as IV
from fleetlens.operators.relational import join_null_safe
from fleetlens.plans import activity as U
from fleetlens.sources import csv as CSV
from fleetlens.sources import fs
from fleetlens.sources.published import Published
from fleetlens.session import materialize, work_dir
from fleetlens.sources.tables import FleetTables

HOSTED_MAX_BYTES = 79_999_500
SITE_MAX_BYTES = 79_000_000
SITE_AVG_ROW_BYTES = 725
TRIAL_MAX_BYTES = 1_000_000
HEADER = CSV.header_line(U.FEED_COLUMNS)
HEADER_BYTES = len(HEADER.encode("utf-8"))
# Running sums over one tenant's lines are split into hash buckets of about this many lines.
ROWS_PER_BUCKET = 1_000_000


def csv_lines(feed: DataFrame) -> DataFrame:
    """Each feed row as one CSV line of the export dialect, with its UTF-8 byte length."""
    return feed.select("fqdn", CSV.csv_line(U.FEED_COLUMNS).alias("line")) \
        .withColumn("line_bytes", F.octet_length("line").cast("long"))


def export_csv_lines(t: FleetTables, end) -> DataFrame:
    return csv_lines(U.fleet_activity_export(t, end))


def _spread(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """A deterministic hash bucket per line, so running sums split a tenant into many tasks.

    Each tenant gets about one bucket per ``rows_per_bucket`` lines, so the
    rows sorted in one task stay bounded however large the tenant.  Figures
    per tenant are sent to the lines; lines are never gathered by tenant.
    """
    sizes = df.groupBy("fqdn").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_bucket))).cast("long").alias("_nb"))
    return df.join(F.broadcast(sizes), "fqdn", "inner") \
        .withColumn("_hb", F.pmod(F.xxhash64("line"), F.col("_nb"))).drop("_nb")


def chunk_by_bytes(lines: DataFrame, max_bytes: int = HOSTED_MAX_BYTES,
                   header_bytes: int = HEADER_BYTES, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number every tenant's lines into chunks whose files, header included, fit ``max_bytes``.

    Lines are laid end to end in a fixed order; with ``L`` the longest line
    and ``w = max_bytes - header_bytes - L + 1``, a line whose last byte lies
    at offset ``o`` goes to chunk ``o div w``.  A chunk then holds at most
    ``w - 1 + L`` bytes of lines, which with the header is within the limit,
    and the chunk count is ``ceil(total / w)`` whenever every line is shorter
    than ``w``.  Chunk ids are renumbered densely per tenant.  Fails when one
    line plus the header exceeds the limit.
    """
    lines = materialize(lines.select("fqdn", "line", "line_bytes"))
    longest = lines.groupBy("fqdn").agg(F.max("line_bytes").alias("_longest"))
    width = F.lit(max_bytes - header_bytes) - F.col("_longest") + 1
    with_w = lines.join(F.broadcast(longest), "fqdn", "inner").withColumn(
        "_w", F.when(width >= 1, width).otherwise(
            F.raise_error(F.concat(F.lit("a line does not fit in one chunk for "), F.col("fqdn")))))
    ends = IV.bucketed_running_sum(_spread(with_w, rows_per_bucket), ["fqdn"], "_hb", [F.col("line")],
                                   "line_bytes", "_end")
    raw = ends.withColumn("_raw", F.floor((F.col("_end") - 1) / F.col("_w")))
    dense = raw.select("fqdn", "_raw").distinct() \
        .withColumn("chunk", (F.dense_rank().over(_by_tenant("_raw")) - 1).cast("long"))
    return raw.join(F.broadcast(dense), ["fqdn", "_raw"], "inner").drop("_raw", "_w", "_longest", "_end", "_hb")


def _by_tenant(order: str) -> Window:
    return Window.partitionBy("fqdn").orderBy(order)


def chunk_by_rows(lines: DataFrame, max_bytes: int = SITE_MAX_BYTES,
                  avg_row_bytes: int = SITE_AVG_ROW_BYTES, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Chunks of a fixed row count estimated from a mean row size (no byte bound)."""
    rows_per_chunk = max_bytes // avg_row_bytes
    lines = materialize(lines.select("fqdn", "line", "line_bytes"))
    numbered = IV.bucketed_running_sum(_spread(lines.withColumn("_one", F.lit(1)), rows_per_bucket), ["fqdn"], "_hb",
                                       [F.col("line")], "_one", "_pos", inclusive=False)
    return numbered.withColumn("chunk", F.floor(F.col("_pos") / F.lit(rows_per_chunk)).cast("long")) \
        .drop("_one", "_pos", "_hb")


def chunk_manifest(chunked: DataFrame, header_bytes: int = HEADER_BYTES) -> DataFrame:
    """Rows and bytes (header included) per written chunk; empty exports have no chunk."""
    return chunked.groupBy("fqdn", "chunk").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("line_bytes") + F.lit(header_bytes)).cast("long").alias("bytes"))


def write_chunks(chunked: DataFrame, path: str, header: str = HEADER) -> None:
    """Write one file per (tenant, chunk), header first, under ``path/tenant=<fqdn>/chunk=<n>/``.

    Each chunk is routed to one task, where its header sorts ahead of its
    lines; the text writer then emits the exact bytes counted by the
    manifest.  ``path`` must not exist yet.
    """
    body = chunked.select(F.col("fqdn").alias("tenant"), "chunk",
                          F.expr("substring(line, 1, length(line) - 1)").alias("value"),
                          F.lit(1).alias("_o"))
    heads = chunked.select(F.col("fqdn").alias("tenant"), "chunk").distinct() \
        .select("tenant", "chunk", F.lit(header[:-1]).alias("value"), F.lit(0).alias("_o"))
    (body.unionByName(heads).repartition("tenant", "chunk")
     .sortWithinPartitions("tenant", "chunk", "_o").drop("_o")
     .write.option("lineSep", "\n")
     .partitionBy("tenant", "chunk").text(path))


def delivery_status(receipts: DataFrame) -> DataFrame:
    """Per uploaded chunk: accepted if any reply is a JSON object with ``result`` true."""
    return receipts.groupBy("fqdn", "run_date", "chunk").agg(
        F.max(C.ack_result("body").cast("int")).cast("boolean").alias("accepted"),
        F.count(F.lit(1)).alias("receipts"),
        F.max("received_at").alias("last_received"))


def _all_accepted(status: DataFrame, chunks: DataFrame, run_date_col) -> DataFrame:
    """``(fqdn, chunks, ok)``: every chunk ``0..chunks-1`` of the run has an accepted delivery."""
    ok = status.filter(F.col("accepted")).select(F.col("fqdn").alias("_f"), F.col("run_date").alias("_rd"),
                                                 F.col("chunk").alias("_c"))
    want = chunks.select("fqdn", "chunks")
    joined = want.join(ok, (F.col("fqdn") == F.col("_f")) & (F.col("_rd") == run_date_col)
                       & (F.col("_c") >= 0) & (F.col("_c") < F.col("chunks")), "left")
    return joined.groupBy("fqdn", "chunks").agg(F.countDistinct("_c").alias("_accepted")) \
        .withColumn("ok", F.col("_accepted") == F.col("chunks")).drop("_accepted")


CURSOR_COLUMNS = ("fqdn", "ip", "tz", "registered", "last_sync")


def current_cursors(tenants: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """The cursor ``last_sync`` of every active registry listing, from ``saved`` where it has one.

    ``registered`` is the cursor in the registry itself.  A saved cursor belongs
    to a listing with the same one, so changing it in the registry restarts the
    listing from there.
    """
    listings = U.active_tenants(tenants).withColumnRenamed("last_sync", "registered")
    if saved is None:
        return listings.withColumn("last_sync", F.col("registered")).select(*CURSOR_COLUMNS)
    moved = saved.select(*CURSOR_COLUMNS).withColumnRenamed("last_sync", "_saved")
    return join_null_safe(listings, moved, CURSOR_COLUMNS[:-1], "left").withColumn(
        "last_sync", F.coalesce("_saved", "registered")).select(*CURSOR_COLUMNS)


def advance_cursors(tenants: DataFrame, receipts: DataFrame, run_date, state_dir: str | None = None) -> DataFrame:
    """New cursor per active tenant: the run date if all its chunks were accepted or it sent nothing.

    The chunk count of the run is taken from the receipts (highest chunk
    number + 1); a gap in the numbers is a failure.  With ``state_dir``, the new
    cursors are published there, where the next run finds them.
    """
    rd = C.date_lit(run_date)
    listings = current_cursors(tenants)
    sent = receipts.filter(F.col("run_date") == rd).groupBy("fqdn") \
        .agg((F.max("chunk") + 1).alias("chunks"))
    counts = listings.select("fqdn").distinct().join(sent, "fqdn", "left") \
        .withColumn("chunks", F.coalesce("chunks", F.lit(0)).cast("long"))
    ok = _all_accepted(delivery_status(receipts.filter(F.col("run_date") == rd)), counts, rd)
    result = listings.join(ok, "fqdn", "left").withColumn("old_sync", F.col("last_sync")).withColumn(
        "last_sync", F.when(F.col("ok"), rd).otherwise(F.col("old_sync")))
    if state_dir is not None:
        run = _run(tenants.sparkSession, state_dir, run_date)
        after, entry = run.newest()
        path = run.new_folder("cursors")
        result.write.parquet(path)
        run.publish(after, {**entry, "cursors": path})
        result = tenants.sparkSession.read.parquet(path)
    return result.select("fqdn", "old_sync", "chunks", F.col("last_sync").alias("new_sync"))


def _run(spark: SparkSession, out_dir: str, end) -> Published:
    return Published(spark, f"{out_dir.rstrip('/')}/run={_iso(end)}")


def published_run(spark: SparkSession, out_dir: str, end) -> dict[str, str]:
    """Where the files of the run up to ``end`` lie: ``chunks``, ``manifest``, ``result`` and ``cursors``.

    Only the latest complete attempt is named; empty if there is none.
    """
    return _run(spark, out_dir, end).newest()[1]


def published_runs(spark: SparkSession, out_dir: str) -> dict[_dt.date, dict[str, str]]:
    """The published attempt of every run, by run date in ascending order."""
    dates = [name.removeprefix("run=") for name in fs.child_names(spark, out_dir) if name.startswith("run=")]
    found = {_as_date(date): published_run(spark, out_dir, date) for date in dates}
    return {date: entry for date, entry in found.items() if entry}


def saved_cursors(spark: SparkSession, state_dir: str, before=None) -> DataFrame | None:
    """The cursors that the newest run (dated earlier than ``before``) left, or None if there is none."""
    names = [name for name in fs.child_names(spark, state_dir) if name.startswith("run=")]
    for name in reversed(names):
        if before is None or name < f"run={_iso(before)}":
            if path := published_run(spark, state_dir, name.removeprefix("run=")).get("cursors"):
                return spark.read.parquet(path).select(*CURSOR_COLUMNS)
    return None


def incremental_export_run(t: FleetTables, end, out_dir: str, max_bytes: int = HOSTED_MAX_BYTES,
                           cursors: DataFrame | None = None) -> DataFrame:
    """One daily run: windows from cursors, feed, chunk files with headers, manifest, cursor advance.

    ``cursors`` (see :func:`saved_cursors`) defaults to the registry's own.
    Everything is written to a new folder and published at the end; a rerun
    thereby replaces the files of the run for all who look them up with
    :func:`published_run`, and a run that stops midway shows nothing.  Returns
    one row per exported tenant: rows, chunks, old and new cursor.
    """
    spark = t.session_events.sparkSession
    end_date = C.date_lit(end)
    run = _run(spark, out_dir, end)
    after, _ = run.newest()
    attempt = run.new_folder("attempt")
    entry = {name: f"{attempt}/{name}" for name in ("chunks", "manifest", "result", "cursors")}
    # Each registry listing is exported on its own, as in the feed; a tenant's rows are then added up.
    start = F.coalesce("last_sync", C.date_lit(U.DEFAULT_FIRST_SYNC))
    listings = materialize(current_cursors(t.tenants, cursors).withColumn("window_start", start))
    due = listings.filter(F.col("window_start") < end_date)
    windows = due.groupBy("fqdn").agg(F.min("window_start").alias("window_start"))
    scope = due.select("fqdn", "tz", F.xxhash64("fqdn", "ip", "tz", "registered").alias("_listing"), "window_start",
                       end_date.alias("window_end"))
    chunked = chunk_by_bytes(csv_lines(U.activity_feed(t, U.windows_to_scope(scope))), max_bytes)
    chunked.write.parquet(f"{attempt}/assigned")
    chunked = spark.read.parquet(f"{attempt}/assigned")
    write_chunks(chunked, entry["chunks"])
    chunk_manifest(chunked).write.parquet(entry["manifest"])
    manifest = spark.read.parquet(entry["manifest"])
    per_tenant = manifest.groupBy("fqdn").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("chunks"))
    summary = windows.join(per_tenant, "fqdn", "left").select(
        "fqdn", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("chunks", F.lit(0)).cast("long").alias("chunks"),
        F.col("window_start").alias("old_sync"))
    ok = _all_accepted(delivery_status(t.upload_receipts), summary.select("fqdn", "chunks"), end_date)
    summary.join(ok.select("fqdn", "ok"), "fqdn", "left").select(
        "fqdn", "rows", "chunks", "old_sync",
        F.when(F.col("ok"), end_date).otherwise(F.col("old_sync")).alias("new_sync")).write.parquet(entry["result"])
    result = spark.read.parquet(entry["result"])
    accepted = result.filter(F.col("new_sync") == end_date).select("fqdn", F.lit(True).alias("_ok"))
    moved = F.col("_ok") & (F.col("window_start") < end_date)
    listings.join(accepted, "fqdn", "left").withColumn("last_sync", F.when(moved, end_date).otherwise(F.col("last_sync"))) \
        .select(*CURSOR_COLUMNS).write.parquet(entry["cursors"])
    run.publish(after, entry)
    return result


def _iso(value) -> str:
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.strftime("%Y-%m-%d")
    return str(value)


def daily_export_summary(t: FleetTables, end, cursors: DataFrame) -> DataFrame:
    """Per tenant, zone and UTC day of the feed: rows, bytes and longest CSV line, from the earliest cursor.

    A run's window is a whole number of days and feed rows of different days
    are never equal, so any window's rows, bytes and longest line follow from
    these daily figures.
    """
    start = F.coalesce("last_sync", C.date_lit(U.DEFAULT_FIRST_SYNC))
    scope = materialize(cursors.groupBy("fqdn", "tz").agg(F.min(start).cast("timestamp").alias("window_start"))
                        .withColumn("window_end", C.ts_lit(end)).withColumn("_listing", F.xxhash64("fqdn", "tz")))
    feed = U.listing_feed(t, scope)
    lines = feed.select("fqdn", "_listing", F.to_date("event_time").alias("day"), CSV.csv_line(U.FEED_COLUMNS).alias("line")) \
        .withColumn("line_bytes", F.octet_length("line").cast("long"))
    daily = lines.groupBy("fqdn", "_listing", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("line_bytes").alias("bytes"), F.max("line_bytes").alias("longest"))
    return daily.join(scope.select("fqdn", "_listing", "tz"), ["fqdn", "_listing"]).drop("_listing")


REPLAY_COLUMNS = ("fqdn", "run_date", "old_sync", "new_sync", "rows")
# One row per listing and run date: its cursor after the run and, if its tenant had a run that day, the run's figures.
_REPLAY_SCHEMA = ("fqdn string, ip string, tz string, registered date, last_sync date, run_date date, old_sync date, "
                  "new_sync date, rows long")
# Run dates that are worked out together; a replay that stops repeats at most these.
REPLAY_DAYS = 60


def _replay_tenant(first: _dt.date, last: _dt.date, max_bytes: int, header_bytes: int):
    """A tenant's daily runs over ``[first, last]``, from its daily figures."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        listings = pdf[pdf["kind"] == "listing"]
        cursors = [None if pd.isna(x) else x for x in listings["day"]]
        days = pdf[pdf["kind"] == "day"]
        accepted = set(zip(*(pdf.loc[pdf["kind"] == "ok", c] for c in ("day", "chunk"))))
        out = []
        for d in (first + _dt.timedelta(days=i) for i in range((last - first).days + 1)):
            starts = [c or U.DEFAULT_FIRST_SYNC for c in cursors]
            due = [start < d for start in starts]
            old = new = rows = None
            if any(due):
                sent = pd.concat([days[(days["tz"] == tz) & (days["day"] >= start) & (days["day"] < d)]
                                  for tz, start, x in zip(listings["tz"], starts, due) if x])
                rows, chunks = int(sent["rows"].sum()), 0
                if rows:
                    width = max_bytes - header_bytes - int(sent["longest"].max()) + 1
                    if width < 1:
                        raise ValueError(f"a line does not fit in one chunk for {pdf['fqdn'].iloc[0]}")
                    chunks = -(-int(sent["bytes"].sum()) // width)
                old = min(start for start, x in zip(starts, due) if x)
                new = d if all((d, c) in accepted for c in range(chunks)) else old
                if new == d:
                    cursors = [d if x else c for c, x in zip(cursors, due)]
            out += [(*listing, cursor, d, old, new, rows) for listing, cursor in
                    zip(listings[["fqdn", "ip", "tz", "registered"]].itertuples(index=False), cursors)]
        found = pd.DataFrame(out, columns=[*CURSOR_COLUMNS, *REPLAY_COLUMNS[1:]], dtype=object)
        return found.where(found.notna(), None)
    return run


def export_backfill_replay(t: FleetTables, first_run, last_run, state_dir: str, max_bytes: int = HOSTED_MAX_BYTES,
                           days_at_once: int = REPLAY_DAYS) -> DataFrame:
    """Replay daily runs ``first_run..last_run``, each from the cursors that the one before left.

    The feed is computed once over all history and reduced to daily rows,
    bytes and longest line; each tenant's runs then follow from these figures
    and its receipts (bounded by the calendar, not by data volume), all tenants
    in parallel.  Every run date is published with its result and its cursors
    under ``state_dir``, as :func:`incremental_export_run` does; a replay that
    was stopped goes on after the last published date.
    """
    spark = t.session_events.sparkSession
    first, last = _as_date(first_run), _as_date(last_run)
    done = [date for date in published_runs(spark, state_dir) if first <= date <= last]
    following = max(done) + _dt.timedelta(days=1) if done else first
    if following <= last:
        cursors = current_cursors(t.tenants, saved_cursors(spark, state_dir, before=following))
        daily = materialize(daily_export_summary(t, last, cursors))
        ok = delivery_status(t.upload_receipts).filter(F.col("accepted")).select(
            "fqdn", F.col("run_date").alias("day"), "chunk")
    while following <= last:
        until = min(last, following + _dt.timedelta(days=days_at_once - 1))
        cursors = current_cursors(t.tenants, saved_cursors(spark, state_dir, before=following))
        listings = cursors.withColumnRenamed("last_sync", "day").withColumn("kind", F.lit("listing"))
        inputs = listings
        for kind, rows in (("day", daily), ("ok", ok)):
            own = rows.join(cursors.select("fqdn").distinct(), "fqdn", "left_semi").withColumn("kind", F.lit(kind))
            inputs = inputs.unionByName(own, allowMissingColumns=True)
        runs = inputs.groupBy("fqdn").applyInPandas(_replay_tenant(following, until, max_bytes, HEADER_BYTES), _REPLAY_SCHEMA)
        path = f"{state_dir.rstrip('/')}/replay-{_iso(following)}-{uuid.uuid4().hex[:12]}"
        runs.withColumn("date", F.col("run_date").cast("string")).repartition("date").write.partitionBy("date").parquet(path)
        while following <= until:
            run, part = _run(spark, state_dir, following), f"{path}/date={_iso(following)}"
            run.publish(run.newest()[0], {"cursors": part, "result": part})
            following += _dt.timedelta(days=1)
    results = [entry["result"] for date, entry in published_runs(spark, state_dir).items() if first <= date <= last]
    return spark.read.schema(_REPLAY_SCHEMA).parquet(*results).filter("rows IS NOT NULL").select(*REPLAY_COLUMNS).distinct()


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def trailing_window(events: DataFrame, now, days: int = 1, ts_col: str = "event_time") -> DataFrame:
    """Rows with ``ts_col`` in ``[now - days, now)``, unchanged; repeats and NULL fields stay."""
    now_ts = C.ts_lit(now)
    return events.filter((F.col(ts_col) >= now_ts - F.make_interval(days=F.lit(days))) & (F.col(ts_col) < now_ts))


def relay_statistics(spark: SparkSession, csv_path: str, now, out_dir: str, ts_col: str | None = None,
                     days: int = 1, max_records_per_file: int = 0) -> DataFrame:
    """Relay the last day's rows of a landed headed CSV unchanged, with their count.

    Every column is read and written as the exact string in the file.  With
    ``ts_col``, only rows whose ``ts_col`` parses to an instant in
    ``[now - days, now)`` pass; rows where it is empty or unparseable drop.
    Writes one headed CSV file, in the order of the landed one, to
    ``out_dir/data`` (several with ``max_records_per_file``) and the row count
    to ``out_dir/count``; an empty result writes no file.
    """
    rows = CSV.read_csv(spark, csv_path, place="_place")
    if ts_col:
        ts = F.try_to_timestamp(F.col(ts_col))
        now_ts = C.ts_lit(now)
        rows = rows.filter(ts.isNotNull() & (ts >= now_ts - F.make_interval(days=F.lit(days))) & (ts < now_ts))
    rows = materialize(rows)
    if rows.isEmpty():
        return rows.drop("_place")
    rows = rows.orderBy("_place") if max_records_per_file else rows.repartition(1).sortWithinPartitions("_place")
    CSV.write_csv(rows.drop("_place"), f"{out_dir.rstrip('/')}/data", max_records_per_file)
    written = CSV.read_csv(spark, f"{out_dir.rstrip('/')}/data")
    written.groupBy().agg(F.count(F.lit(1)).alias("rows")).write.parquet(
        f"{out_dir.rstrip('/')}/count")
    return written


def _line_order_bucket(extra_chars: int = 26):
    """A bucket that sorts like ``line`` itself: a prefix of it.

    UTF-8 keeps code-point order, so comparing prefixes never contradicts
    comparing whole lines.  Lines of one tenant share the tenant name; the
    prefix reaches ``extra_chars`` past it, through the row kind into the
    minutes of the event time, so a bucket holds about one minute of a
    tenant's rows.
    """
    return F.expr(f"substring(line, 1, length(fqdn) + {int(extra_chars)})")


def greedy_byte_chunks(lines: DataFrame, max_bytes: int = TRIAL_MAX_BYTES,
                       work: str | None = None) -> DataFrame:
    """Line-bounded greedy splitting, exactly: fill a chunk with consecutive lines until the next would not fit.

    Lines of each tenant are taken in byte order.  If a chunk started at
    line ``i``, the next one would start at ``next(i)``, the first line whose
    end offset passes ``start offset of i + max_bytes`` (and at least
    ``i + 1``, so an oversized line gets a chunk of its own).  Every
    ``next(i)`` is found at once by an as-of lookup within byte-offset buckets
    of width ``max_bytes``.  The real chunk starts are the chain
    ``0, next(0), next(next(0)), ...``: it is found by pointer doubling,
    ``log2(chunks)`` rounds that each double the known part of the chain, so
    no tenant is ever walked line by line in one task.  Rounds are written to
    ``work`` (default: a folder under the checkpoint folder) to cut lineage.
    """
    spark = lines.sparkSession
    if work is None:
        work = work_dir(spark, "greedy")
    m = int(max_bytes)
    base = materialize(lines.select("fqdn", "line", "line_bytes")).select("fqdn", "line", "line_bytes").withColumn("_lb", _line_order_bucket()) \
        .withColumn("_one", F.lit(1))
    pos = IV.bucketed_running_sum(base, ["fqdn"], "_lb", [F.col("line")], "_one", "_pos", inclusive=False)
    off = IV.bucketed_running_sum(pos, ["fqdn"], "_lb", [F.col("line")], "line_bytes", "_end")
    rows = off.select("fqdn", "line", "line_bytes", "_pos", "_end",
                      (F.col("_end") - F.col("line_bytes")).alias("_start"))
    rows.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")

    # next(i): count of lines whose end offset is <= start(i) + max_bytes, at least i + 1.
    ends = rows.select("fqdn", F.col("_end").alias("_v"), F.lit(1).alias("_is_row"), F.lit(None).cast("long").alias("_pos"))
    probes = rows.select("fqdn", (F.col("_start") + F.lit(m)).alias("_v"), F.lit(0).alias("_is_row"), "_pos")
    both = ends.unionByName(probes).withColumn("_kb", F.floor(F.col("_v") / F.lit(m)))
    counted = IV.bucketed_running_sum(both, ["fqdn"], "_kb", [F.col("_v"), F.col("_is_row").desc()],
                                      "_is_row", "_c")
    nxt = counted.filter(F.col("_is_row") == 0) \
        .select("fqdn", "_pos", F.greatest(F.col("_pos") + 1, F.col("_c")).alias("_jump"))
    totals = rows.groupBy("fqdn").agg(F.count(F.lit(1)).alias("_n"), F.sum("line_bytes").alias("_bytes"))
    most = totals.agg(F.max(F.lit(2) * F.ceil(F.col("_bytes") / F.lit(m)) + 1)).first()[0] or 1
    rounds = max(1, int(most).bit_length())

    jump = nxt.join(F.broadcast(totals.select("fqdn", "_n")), "fqdn").filter(F.col("_jump") < F.col("_n")).drop("_n")  # later starts only
    starts = rows.filter(F.col("_pos") == 0).select("fqdn", "_pos")
    for k in range(rounds):
        jump.write.parquet(f"{work}/jump{k}")
        jump = spark.read.parquet(f"{work}/jump{k}")
        reached = starts.join(jump, ["fqdn", "_pos"], "inner").select("fqdn", F.col("_jump").alias("_pos"))
        starts = starts.unionByName(reached).join(F.broadcast(totals.select("fqdn", "_n")), "fqdn") \
            .filter(F.col("_pos") < F.col("_n")).select("fqdn", "_pos").distinct()
        starts.write.parquet(f"{work}/starts{k}")
        starts = spark.read.parquet(f"{work}/starts{k}")
        if k + 1 < rounds:
            second = jump.select(F.col("fqdn").alias("_f"), F.col("_pos").alias("_mid"),
                                 F.col("_jump").alias("_far"))
            jump = jump.join(second, (F.col("fqdn") == F.col("_f")) & (F.col("_jump") == F.col("_mid")), "inner") \
                .select("fqdn", "_pos", F.col("_far").alias("_jump"))

    flagged = rows.join(starts.withColumn("_s", F.lit(1)), ["fqdn", "_pos"], "left") \
        .withColumn("_s", F.coalesce("_s", F.lit(0))).withColumn("_pb", F.floor(F.col("_pos") / F.lit(65_536)))
    chunked = IV.bucketed_running_sum(flagged, ["fqdn"], "_pb", [F.col("_pos")], "_s", "_k")
    return chunked.select("fqdn", (F.col("_pos") + 1).alias("seq"), "line_bytes",
                          (F.col("_k") - 1).alias("chunk"))
