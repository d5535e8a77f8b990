"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import materialize

# Rows of a few numbers each that may be sent to every executor (about 50 MB).
BROADCAST_ROWS = 500_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, marked for broadcast only if it has at most ``max_rows`` rows.

    For narrow tables (ids, counts) on the small side of a join; a larger one
    takes part in a shuffled join instead.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``docs`` whose id is not in the one-column table ``ids``."""
    return docs.join(sized(ids.distinct()), id_col, "left_anti").select(docs.columns)
