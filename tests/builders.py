"""Landing small, made-up fleet tables as Parquet for tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.sources.tables import SCHEMAS, load_tables


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM[:SS[.ffffff]]``."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
    raise ValueError(text)


def land(spark, root: str, **rows):
    """Write every table (empty unless given as a list of tuples) and load them."""
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        df = spark.createDataFrame(data, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return load_tables(spark, root)


def most_in_one_task(df) -> float:
    """The largest share of the rows that one task returns."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    return max(sizes) / sum(sizes)
