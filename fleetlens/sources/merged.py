"""A keyed table that batches are merged into without rewriting it.

The table is a list of folders, oldest first.  A batch adds one folder with the
newest row of each of its keys.  While the folder before it is not much larger,
the two become one; so a small batch writes little, every row is rewritten only
about as often as the table doubles, and readers find few folders.  Which folders
count is published in one step: a batch that stops halfway changes nothing, and
its replay starts from the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.operators.temporal import latest_version
from fleetlens.sources.published import Published


class MergedTable:
    """Rows by ``keys``, of which the one with the highest ``order`` counts."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: str, schema: T.StructType | str):
        self.spark, self.keys, self.order = spark, keys, order
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._published = Published(spark, path)

    def _read(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(part["path"] for part in parts))

    def current(self) -> DataFrame:
        """The newest row of every key."""
        parts = self._published.newest()[1].get("parts", [])
        rows = self._read(parts)
        # Within one folder every key is unique already.
        return rows if len(parts) < 2 else latest_version(rows, self.keys, self.order).select(*self.schema.names)

    def merge(self, rows: DataFrame, batch: int | None = None) -> None:
        """Merge ``rows`` in.  A stream numbers its batches: one that is in the table already is passed over."""
        number, entry = self._published.newest()
        if batch is not None and batch <= entry.get("batch", -1):
            return
        path = self._published.new_folder("part")
        latest_version(rows.select(*self.schema.names), self.keys, self.order).select(*self.schema.names).write.parquet(path)
        part = {"path": path, "rows": self._read([{"path": path}]).count()}
        older = entry.get("parts", [])
        joined = [part] if part["rows"] else []
        while joined and older and older[-1]["rows"] <= 2 * sum(p["rows"] for p in joined):
            joined.insert(0, older[-1])
            older = older[:-1]
        if len(joined) > 1:
            path = self._published.new_folder("part")
            latest_version(self._read(joined), self.keys, self.order).select(*self.schema.names).write.parquet(path)
            joined = [{"path": path, "rows": self._read([{"path": path}]).count()}]
        done = {} if batch is None else {"batch": batch}
        self._published.publish(number, {**entry, **done, "parts": older + joined})
