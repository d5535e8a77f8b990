"""Merging batches into a keyed table: small writes, any order, safe stops."""

from __future__ import annotations

import os
import random

import pytest

from fleetlens.sources.merged import MergedTable
from fleetlens.sources.published import Published, PublishConflict

SCHEMA = "k string, part int, version long, value string"


def _table(spark, path):
    return MergedTable(spark, path, ["k", "part"], "version", SCHEMA)


def _rows(table):
    return {(r.k, r.part): (r.version, r.value) for r in table.current().collect()}


def test_equals_a_dictionary_whatever_the_batches(spark, scratch):
    rng, want, table = random.Random(4), {}, _table(spark, f"{scratch}/t")
    assert _rows(table) == {}
    for size in (40, 3, 0, 1, 60, 2):
        batch = [(rng.choice("abcdefgh"), rng.choice([None, 1, 2, 3]), rng.randint(0, 10**6)) for _ in range(size)]
        for k, part, version in batch:
            want[k, part] = max(want.get((k, part), (-1,)), (version, f"v{version}"))
        rows = spark.createDataFrame([(*row, f"v{row[2]}") for row in batch], SCHEMA)
        table.merge(rows)
        table.merge(rows)  # once more changes nothing
        assert _rows(table) == want


def test_a_small_batch_writes_little_and_folders_stay_few(spark, scratch):
    table, path = _table(spark, f"{scratch}/t"), f"{scratch}/t"
    table.merge(spark.range(5000).selectExpr("string(id) k", "1 part", "id version", "'x' value"))
    (base,) = (p["path"] for p in Published(spark, path).newest()[1]["parts"])
    for i in range(8):
        table.merge(spark.createDataFrame([(str(i), 1, 10_000 + i, "new")], SCHEMA))
        parts = Published(spark, path).newest()[1]["parts"]
        assert parts[0]["path"] == base and len(parts) <= 4
    assert table.current().where("value = 'new'").count() == 8 and table.current().count() == 5000


def test_a_stop_before_publishing_loses_nothing(spark, scratch, monkeypatch):
    table = _table(spark, f"{scratch}/t")
    table.merge(spark.createDataFrame([("a", 1, 1, "old"), ("b", 1, 1, "old")], SCHEMA), batch=0)
    batch = spark.createDataFrame([("a", 1, 2, "new")], SCHEMA)

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken:
        broken.setattr(Published, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(batch, batch=1)
    assert _rows(table) == {("a", 1): (1, "old"), ("b", 1): (1, "old")}
    table.merge(batch, batch=1)
    want = {("a", 1): (2, "new"), ("b", 1): (1, "old")}
    assert _rows(table) == want
    table.merge(spark.createDataFrame([("b", 1, 9, "replayed")], SCHEMA), batch=1)  # this number is done
    assert _rows(table) == want


def test_two_jobs_cannot_publish_on_the_same_state(spark, scratch):
    one, other = (Published(spark, f"{scratch}/p") for _ in range(2))
    one.publish(0, {"parts": ["é"]})
    with pytest.raises(PublishConflict):
        other.publish(0, {"parts": []})
    assert other.newest() == (1, {"parts": ["é"]})
    assert os.listdir(f"{scratch}/p/_log").count("000000000001.json") == 1
    assert not [name for name in os.listdir(f"{scratch}/p/_log") if name.endswith(".tmp")]
