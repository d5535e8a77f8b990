"""Streaming versions of the log jobs, safe to stop and restart.

Each job reads a log as a file stream (files in arrival order), keeps its
progress in a checkpoint folder and writes results so that a micro-batch
replayed after a failure adds nothing twice:

* append-only results go to Spark's file sink, which commits each batch once;
* updated results are merged by key into a table that remembers the last batch
  it holds.

``available_now`` processes everything present and stops, so the same job
serves scheduled catch-up runs and continuous operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.functions import filters as FL
from fleetlens.plans import reservations as RS
from fleetlens.sources import fs
from fleetlens.sources.merged import MergedTable
from fleetlens.sources.tables import SCHEMAS

LATENESS = "14 days"


def read_log_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A log table read as a file stream with its documented schema.

    ``path`` is a folder that receives new files, or a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(fs.as_stream_path(spark, path))


def _without_repeats(events: DataFrame, lateness: str) -> DataFrame:
    """Drop rows landed twice within ``lateness``, and say in ``landed_at`` when a row's file landed.

    Time counts by landing, not by event: files are read in the order they
    landed, so no row ever comes too late to be looked at, however old its
    event.  The state keeps a hash of each row, not the row.
    """
    # Some stores date files to 1970, where a watermark begins: such rows would be behind it from the start.
    landed = F.greatest(F.col("_metadata.file_modification_time"), F.lit("1970-01-02").cast("timestamp"))
    return (events.select("*", landed.alias("landed_at"))
            .withWatermark("landed_at", lateness).withColumn("_row", C.row_hash(events.columns))
            .dropDuplicatesWithinWatermark(["_row"]).drop("_row"))


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def hourly_used_hours(spark: SparkSession, source: str, checkpoint: str, out: str,
                      lateness: str = LATENESS, files_per_trigger: int | None = None,
                      available_now: bool = True) -> DataFrame:
    """Hourly used sessions and hours per tenant from the session log stream.

    A one-hour window is written to ``out`` once, when the watermark (the newest
    event time less ``lateness``) has passed its end and nothing can change it
    any more; rows that land later are left out by design.  The returned table
    adds the windows that are still open, counted from the end of the log.
    """
    def windows(events: DataFrame) -> DataFrame:
        agg = events.groupBy("fqdn", F.window("event_time", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("sessions"), F.sum("duration_in_millis").alias("_ms"))
        return agg.select("fqdn", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "sessions", (F.col("_ms").cast("double") / 3_600_000).alias("hours"))

    used = FL.used_closes(read_log_stream(spark, source, "session_events", files_per_trigger))
    _run(windows(used.withWatermark("event_time", lateness)).writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint).option("path", out), available_now)
    final = spark.read.schema("fqdn string, window_start timestamp, window_end timestamp, sessions long, hours double") \
        .parquet(out)
    done = final.agg(F.max(F.unix_micros("window_end"))).first()[0]
    log = FL.used_closes(spark.read.schema(SCHEMAS["session_events"]).parquet(source))
    if done is not None:
        log = log.filter(F.col("event_time") >= F.timestamp_micros(F.lit(done)))
    return final.unionByName(windows(log))


def charge_totals(spark: SparkSession, source: str, checkpoint: str, out: str,
                  files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Running totals per billing charge from the billing log stream (successful rows)."""
    billing = read_log_stream(spark, source, "billing_events", files_per_trigger)
    ok = billing.filter(FL.is_success())
    first = F.min(F.struct("start_time", "username", "handsets")).alias("_first")
    agg = ok.groupBy("fqdn", "charging_id").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("num_of_tokens").alias("tokens"),
        F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"), first)
    rows = agg.select("fqdn", "charging_id", "segments", "tokens", "first_start", "last_end",
                      F.col("_first.username").alias("username"), F.col("_first.handsets").alias("handsets"))
    table = MergedTable(spark, out, ["fqdn", "charging_id"], "batch",
                        "fqdn string, charging_id string, segments long, tokens long, first_start timestamp, "
                        "last_end timestamp, username string, handsets string, batch long")

    def write(batch: DataFrame, number: int) -> None:
        table.merge(batch.withColumn("batch", F.lit(number).cast("long")), number)

    _run(rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), available_now)
    return table.current().drop("batch")


def dedup_session_events(spark: SparkSession, source: str, checkpoint: str, out: str,
                         lateness: str = LATENESS, files_per_trigger: int | None = None,
                         available_now: bool = True) -> DataFrame:
    """Append-only clean copy of the session log without rows landed twice.

    Two rows are the same when all columns are equal.  Keys are remembered
    for ``lateness`` after a row landed, which must exceed the time between its
    two landings; the file sink commits each batch once, so a restart emits
    nothing twice.
    """
    events = read_log_stream(spark, source, "session_events", files_per_trigger)
    clean = _without_repeats(events, lateness).drop("landed_at")
    _run(clean.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
         .option("path", out), available_now)
    return spark.read.schema(SCHEMAS["session_events"]).parquet(out)


def reservation_state(spark: SparkSession, source: str, checkpoint: str, state_path: str,
                      files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the current-reservation table up to date from the reservation log stream."""
    table = RS.ReservationStateTable(spark, state_path)
    log = read_log_stream(spark, source, "reservation_events", files_per_trigger)
    _run(log.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(table.merge), available_now)
    return table.current()


def _reversed_rank(name) -> Column:
    """Text that sorts the other way round than ``name`` does in byte order, with NULL (as NULL) at the low end."""
    return F.concat(F.translate(F.hex(name), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def device_status(spark: SparkSession, source: str, checkpoint: str, out: str,
                  files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """A board of all devices: in use or free, by whom and since when, kept up to date from the session log stream.

    The newest open or close that is not an error decides; at one instant a
    close wins, then the smallest user name.  ``last_seen`` counts rows of any
    kind.  Both are maxima, so the order in which rows arrive, repeated rows and
    replayed batches make no difference.
    """
    events = read_log_stream(spark, source, "session_events", files_per_trigger).filter(F.col("handset_id").isNotNull())
    closed = F.col("event_type") == "HS_CLOSE"
    decides = F.coalesce(F.col("event_type").isin("HS_OPEN", "HS_CLOSE") & FL.not_error(), F.lit(False))
    # A device has up to two rows: when it was last seen, and what decides its state.
    rows = events.withColumn("decides", F.explode(F.when(decides, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))) \
        .select("fqdn", "handset_id", "decides", F.when(F.col("decides"), F.col("username")).alias("username"),
                F.struct(F.col("event_time").alias("at"), (F.col("decides") & closed).alias("closed"),
                         F.when(F.col("decides"), _reversed_rank("username")).alias("rank")).alias("mark"))
    table = MergedTable(spark, out, ["fqdn", "handset_id", "decides"], "mark",
                        "fqdn string, handset_id string, decides boolean, username string, "
                        "mark struct<at: timestamp, closed: boolean, rank: string>")
    _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.merge), available_now)

    def of_state(c):
        return F.max(F.when(F.col("decides"), c))
    state = F.when(of_state(F.col("mark.closed")), "free").when(~of_state(F.col("mark.closed")), "in use").otherwise("unknown")
    return table.current().groupBy("fqdn", "handset_id").agg(
        state.alias("state"), of_state(F.col("mark.at")).alias("since"), of_state(F.col("username")).alias("username"),
        F.max("mark.at").alias("last_seen"))


def used_sessions_stream(spark: SparkSession, source: str, tables, scope: DataFrame, checkpoint: str, out: str,
                         lateness: str = LATENESS, files_per_trigger: int | None = None,
                         available_now: bool = True) -> DataFrame:
    """The used-session part of the activity feed as an append-only, restartable stream.

    Closes are read from the session log stream, rows landed twice within
    ``lateness`` are dropped, and the rows are enriched by stream-static joins
    with the registry scope and the user and device dimensions.  Sessions that
    landed more than ``lateness`` after they ended go to a part of their own,
    see :func:`late_used_sessions`.  Reservations stay batch-only: later log
    rows revise them.
    """
    from fleetlens.plans import activity as U

    events = read_log_stream(spark, source, "session_events", files_per_trigger)
    late = F.col("landed_at") > F.col("event_time") + F.expr(f"INTERVAL {lateness}")
    clean = _without_repeats(events, lateness).withColumn("late", late)
    rows = U.used_rows(clean, U.with_listing(scope), extra=("late",))
    feed = U.feed_select(U.enrich(rows, tables), "late")
    _run(feed.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
         .option("path", out).partitionBy("late"), available_now)
    return spark.read.parquet(out).select(*U.FEED_COLUMNS)


def late_used_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The feed rows under ``out`` whose sessions landed too late for the export of their day, to be sent again."""
    return spark.read.parquet(out).filter(F.col("late").cast("boolean")).drop("late")
