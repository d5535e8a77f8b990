"""Export: CSV lines, chunk laws, exact greedy splitting, chunk files, runs and replays."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlens.plans import export as E
from fleetlens.plans import activity as U
from fleetlens.sources.tables import load_tables
from tests.builders import land, ts

END = dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_tables(spark, sf0001)


@pytest.fixture(scope="module")
def lines(tables):
    return E.csv_lines(U.fleet_activity_export(tables, END)).cache()


def _text(v):
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S+00")
    return str(v)


def test_lines_parse_back_to_the_feed_values(tables):
    feed = U.fleet_activity_export(tables, END)
    rows = feed.select(*U.FEED_COLUMNS, E.CSV.csv_line(U.FEED_COLUMNS).alias("line")).collect()
    assert rows
    for r in rows:
        assert r.line.endswith("\n")
        (parsed,) = list(csv.reader(io.StringIO(r.line)))
        assert len(parsed) == len(U.FEED_COLUMNS)
        for name, text in zip(U.FEED_COLUMNS, parsed):
            value = r[name]
            if name == "duration_hours":
                assert float(text) == value
            else:
                assert text == _text(value), (name, text, value)


def test_empty_string_and_null_differ_in_a_line(spark):
    df = spark.createDataFrame([("", None, 'a "q", b\nc')], "a string, b string, c string")
    (row,) = df.select(E.CSV.csv_line(["a", "b", "c"]).alias("l")).collect()
    assert row.l == '"",,"a ""q"", b\nc"\n'


def _check_byte_chunks(chunked, max_bytes):
    pdf = chunked.toPandas()
    for fqdn, g in pdf.groupby("fqdn"):
        chunks = sorted(g["chunk"].unique())
        assert chunks == list(range(len(chunks)))
        per_chunk = g.groupby("chunk")["line_bytes"].sum() + E.HEADER_BYTES
        assert per_chunk.max() <= max_bytes
        width = max_bytes - E.HEADER_BYTES - g["line_bytes"].max()
        assert len(chunks) <= 2 * math.ceil(g["line_bytes"].sum() / width) + 1
    return pdf


@pytest.mark.parametrize("rows_per_bucket", [E.ROWS_PER_BUCKET, 13])
def test_chunk_by_bytes_keeps_every_row_and_the_bound(lines, rows_per_bucket):
    for max_bytes in (E.HOSTED_MAX_BYTES, 6_000, 2_500):
        pdf = _check_byte_chunks(E.chunk_by_bytes(lines, max_bytes, rows_per_bucket=rows_per_bucket), max_bytes)
        assert len(pdf) == lines.count()
        assert sorted(pdf["line_bytes"]) == sorted(r.line_bytes for r in lines.select("line_bytes").collect())


def test_chunk_by_bytes_fails_when_a_line_cannot_fit(lines):
    longest = lines.agg(F.max("line_bytes")).first()[0]
    with pytest.raises(Exception, match="does not fit"):
        E.chunk_by_bytes(lines, E.HEADER_BYTES + longest - 1).collect()


@pytest.mark.parametrize("rows_per_bucket", [E.ROWS_PER_BUCKET, 13])
def test_chunk_by_rows_counts(lines, rows_per_bucket):
    rows_per_chunk = 7
    pdf = E.chunk_by_rows(lines, max_bytes=725 * rows_per_chunk, avg_row_bytes=725,
                          rows_per_bucket=rows_per_bucket).toPandas()
    for fqdn, g in pdf.groupby("fqdn"):
        sizes = g.groupby("chunk").size().sort_index()
        assert list(sizes.index) == list(range(math.ceil(len(g) / rows_per_chunk)))
        assert all(sizes.iloc[:-1] == rows_per_chunk) and 1 <= sizes.iloc[-1] <= rows_per_chunk


def _greedy(sizes, limit):
    chunk, fill, out = 0, 0, []
    for i, b in enumerate(sizes):
        if i > 0 and fill + b > limit:
            chunk, fill = chunk + 1, 0
        fill += b
        out.append(chunk)
    return out


@pytest.mark.parametrize("limit", [1_000_000, 3_000, 400])
def test_greedy_chunks_match_a_line_by_line_walk(lines, scratch, limit):
    got = E.greedy_byte_chunks(lines, limit, work=scratch).toPandas()
    ref = lines.select("fqdn", "line", "line_bytes").toPandas()
    for fqdn, g in ref.groupby("fqdn"):
        g = g.assign(key=g["line"].map(lambda s: s.encode("utf-8"))).sort_values("key")
        mine = got[got.fqdn == fqdn].sort_values("seq")
        assert list(mine["seq"]) == list(range(1, len(g) + 1))
        assert list(mine["line_bytes"]) == list(g["line_bytes"])
        assert list(mine["chunk"]) == _greedy(list(g["line_bytes"]), limit)


def test_chunk_files_hold_header_and_lines(spark, lines, scratch):
    chunked = E.chunk_by_bytes(lines, 6_000)
    E.write_chunks(chunked, f"{scratch}/chunks")
    manifest = {(r.fqdn, r.chunk): r for r in E.chunk_manifest(chunked).collect()}
    files = glob.glob(f"{scratch}/chunks/tenant=*/chunk=*/*.txt")
    assert len(files) == len(manifest)
    seen = []
    for path in files:
        tenant = path.split("tenant=")[1].split("/")[0]
        chunk = int(path.split("chunk=")[1].split("/")[0])
        data = open(path, "rb").read()
        assert os.path.getsize(path) == manifest[(tenant, chunk)].bytes
        assert data.startswith(E.HEADER.encode())
        body = data[len(E.HEADER.encode()):].decode("utf-8")
        seen += list(csv.reader(io.StringIO(body)))
    assert len(seen) == lines.count()


def test_delivery_status_reads_only_a_top_level_boolean_true(spark, scratch):
    bodies = ['{"result":true}', '{"result":"true"}', '{"result":tru', "<html>", None,
              '{"result":false,"data":{"ok":true}}', '[{"result":true}]', "true"]
    rows = [("t.example", dt.date(2024, 3, 1), i, b, ts("2024-03-01 05:00")) for i, b in enumerate(bodies)]
    t = land(spark, scratch, upload_receipts=rows)
    got = {r.chunk: r.accepted for r in E.delivery_status(t.upload_receipts).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False}


def _export_tables(spark, root, receipts):
    user = "ann@client.example"
    return land(
        spark, root,
        tenants=[("A.example", "192.0.2.1", "UTC", dt.date(2024, 3, 1), "Y", "A Corp", "production"),
                 ("b.example", "192.0.2.2", "UTC", dt.date(2024, 3, 1), "Y", "B Corp", "production"),
                 ("c.example", "192.0.2.3", "UTC", dt.date(2024, 3, 1), "Y", "C Corp", "production")],
        fleet_users=[(f, 1, user, user, "Ann", "Lee", "Co", 1) for f in ("a.example", "b.example")],
        handsets=[(f, 1, "D1", "Lab", "M", "X", "iOS", "17.1", "D") for f in ("a.example", "b.example")],
        session_events=[(f, ts(f"2024-03-0{d} 10:00"), "HS_CLOSE", "Success", user, "D1", 600_000, None, "C")
                        for f in ("a.example", "b.example") for d in (2, 3, 4)],
        upload_receipts=receipts)


def test_incremental_run_advances_only_accepted_tenants_and_reruns_cleanly(spark, scratch):
    receipts = [("a.example", dt.date(2024, 3, 5), 0, '{"result":true}', ts("2024-03-05 01:00")),
                ("b.example", dt.date(2024, 3, 5), 0, '{"result":false}', ts("2024-03-05 01:00"))]
    t = _export_tables(spark, f"{scratch}/tables", receipts)
    first = {r.fqdn: r for r in E.incremental_export_run(t, dt.date(2024, 3, 5), f"{scratch}/out").collect()}
    assert first["a.example"].new_sync == dt.date(2024, 3, 5)
    assert first["b.example"].new_sync == dt.date(2024, 3, 1)
    assert first["c.example"].rows == 0 and first["c.example"].chunks == 0
    assert first["c.example"].new_sync == dt.date(2024, 3, 5)
    assert first["a.example"].rows == 3 and first["a.example"].chunks == 1
    def chunk_files():
        """The chunks that an uploader finds, by the place of their folder in the run."""
        path = E.published_run(spark, f"{scratch}/out", dt.date(2024, 3, 5))["chunks"]
        return path, sorted(os.path.dirname(p)[len(path):] for p in glob.glob(f"{path}/*/*/*.txt"))
    path, files = chunk_files()
    again = {r.fqdn: r for r in E.incremental_export_run(t, dt.date(2024, 3, 5), f"{scratch}/out").collect()}
    assert again == first
    new_path, new_files = chunk_files()
    assert new_path != path and new_files == files and len(files) == 2
    cursors = {r.fqdn: r.last_sync for r in E.saved_cursors(spark, f"{scratch}/out").collect()}
    assert cursors == {"a.example": dt.date(2024, 3, 5), "b.example": dt.date(2024, 3, 1),
                       "c.example": dt.date(2024, 3, 5)}


def test_a_run_that_stops_midway_shows_nothing_and_keeps_the_former_files(spark, scratch, monkeypatch):
    t, out, end = _export_tables(spark, f"{scratch}/tables", []), f"{scratch}/out", dt.date(2024, 3, 5)

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken:
        broken.setattr(E, "chunk_manifest", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            E.incremental_export_run(t, end, out)
    assert E.published_run(spark, out, end) == {} and E.saved_cursors(spark, out) is None
    E.incremental_export_run(t, end, out)
    before = E.published_run(spark, out, end)
    with monkeypatch.context() as broken:
        broken.setattr(E, "chunk_manifest", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            E.incremental_export_run(t, end, out)
    assert E.published_run(spark, out, end) == before
    assert len(E._run(spark, out, end).retired()) == 2


def test_next_run_starts_from_saved_cursors(spark, scratch):
    receipts = [("a.example", dt.date(2024, 3, 5), 0, '{"result":true}', ts("2024-03-05 01:00"))]
    t, out = _export_tables(spark, f"{scratch}/tables", receipts), f"{scratch}/out"
    assert E.saved_cursors(spark, out) is None
    E.incremental_export_run(t, dt.date(2024, 3, 5), out)
    assert E.saved_cursors(spark, out, before=dt.date(2024, 3, 5)) is None  # a rerun does not start from its own end
    cursors = E.saved_cursors(spark, out, before=dt.date(2024, 3, 6))
    second = {r.fqdn: r for r in E.incremental_export_run(t, dt.date(2024, 3, 6), out, cursors=cursors).collect()}
    assert second["a.example"].old_sync == dt.date(2024, 3, 5)
    assert second["b.example"].old_sync == dt.date(2024, 3, 1)  # not accepted, so sent again


def test_backfill_replay_resumes_where_it_stopped(spark, sf0001, scratch):
    t = load_tables(spark, sf0001)
    whole = sorted(tuple(r) for r in E.export_backfill_replay(t, "2024-01-02", "2024-06-30",
                                                              f"{scratch}/a").collect())
    E.export_backfill_replay(t, "2024-01-02", "2024-03-15", f"{scratch}/b")
    resumed = sorted(tuple(r) for r in E.export_backfill_replay(t, "2024-01-02", "2024-06-30",
                                                                f"{scratch}/b").collect())
    assert resumed == whole
    # A tenant's final cursor is its last accepted run date, else its starting cursor.
    starts = {r.fqdn: r.last_sync for r in U.active_tenants(t.tenants).collect()}
    last = {}
    for fqdn, run_date, old, new, rows in whole:
        if new == run_date:
            last[fqdn] = max(last.get(fqdn, run_date), run_date)
    final = {}
    for fqdn, run_date, old, new, rows in sorted(whole, key=lambda r: r[1]):
        final[fqdn] = new
    for fqdn, cursor in final.items():
        assert cursor == last.get(fqdn, starts[fqdn] or U.DEFAULT_FIRST_SYNC)


def test_replay_goes_on_after_a_stop_midway(spark, sf0001, scratch, monkeypatch):
    t = load_tables(spark, sf0001)
    dates = dt.date(2024, 4, 1), dt.date(2024, 4, 9)
    whole = sorted(map(tuple, E.export_backfill_replay(t, *dates, f"{scratch}/a").collect()))
    publish, calls = E.Published.publish, []

    def stop_at_the_fifth(self, *args):
        calls.append(1)
        if len(calls) == 5:
            raise RuntimeError("stopped")
        publish(self, *args)
    monkeypatch.setattr(E.Published, "publish", stop_at_the_fifth)
    with pytest.raises(RuntimeError, match="stopped"):
        E.export_backfill_replay(t, *dates, f"{scratch}/b", days_at_once=3)
    assert list(E.published_runs(spark, f"{scratch}/b")) == [dt.date(2024, 4, d) for d in range(1, 5)]
    assert sorted(map(tuple, E.export_backfill_replay(t, *dates, f"{scratch}/b", days_at_once=3).collect())) == whole
    assert all("cursors" in entry for entry in E.published_runs(spark, f"{scratch}/b").values())


def test_replay_equals_real_runs_one_after_the_other(spark, scratch):
    """With a cloud that is listed in two zones and from two cursors, and one whose upload fails on a day."""
    day = lambda d: dt.date(2024, 3, d)
    users = ["ann@client.example", "bob@client.example"]
    t = land(spark, f"{scratch}/tables",
             tenants=[("A.example", "192.0.2.1", "UTC", day(1), "Y", "A Corp", "production"),
                      ("a.example", "192.0.2.1", "Asia/Tokyo", day(3), "Y", "A Corp", "production"),
                      ("b.example", "192.0.2.2", "UTC", None, "Y", "B Corp", "production")],
             session_events=[(f, ts(f"2024-03-0{d} 10:00"), "HS_CLOSE", "Success", user, "D1", 600_000, None, "C")
                             for f in ("a.example", "b.example") for d in range(1, 7) for user in users[:1 + d % 2]],
             upload_receipts=[(f, day(d), 0, '{"result":true}', ts("2024-03-09 01:00"))
                              for f, dates in (("a.example", (2, 3, 5, 7)), ("b.example", (2, 4, 6))) for d in dates])
    real, out = [], f"{scratch}/real"
    for d in range(2, 8):
        runs = E.incremental_export_run(t, day(d), out, cursors=E.saved_cursors(spark, out, before=day(d)))
        real += [(r.fqdn, day(d), r.old_sync, r.new_sync, r.rows) for r in runs.collect()]
    replayed = E.export_backfill_replay(t, day(2), day(7), f"{scratch}/replay", days_at_once=4)
    assert sorted(map(tuple, replayed.collect())) == sorted(real)
    assert ("a.example", day(5), day(3), day(5), 6) in real  # both listings send the 3rd (2 rows) and the 4th (1 row)


def test_chunks_never_mix_with_those_of_an_earlier_attempt(spark, lines, scratch):
    path = f"{scratch}/chunks"
    E.write_chunks(E.chunk_by_bytes(lines, 3_000), path)
    many = glob.glob(f"{path}/tenant=*/chunk=*")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        E.write_chunks(E.chunk_by_bytes(lines, E.HOSTED_MAX_BYTES), path)
    assert glob.glob(f"{path}/tenant=*/chunk=*") == many
    E.write_chunks(E.chunk_by_bytes(lines, E.HOSTED_MAX_BYTES), f"{path}-2")
    few = glob.glob(f"{path}-2/tenant=*/chunk=*")
    assert len(few) < len(many)
    assert all(p.endswith("chunk=0") for p in few)
