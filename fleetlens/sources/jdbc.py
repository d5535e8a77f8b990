"""Reading the fleet tables from a relational database over JDBC.

Large logs are read in parallel ranges of a numeric or time column
(``partition_column``, ``lower``, ``upper``, ``num_partitions``); every table
is cast to its documented schema so jobs see the same types as from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, name: str, source_table: str | None = None,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower=None, upper=None, num_partitions: int | None = None,
                    fqdn: str | None = None) -> DataFrame:
    """One table read over JDBC and cast to its documented schema.

    ``fqdn`` tags every row of a single-tenant database with its tenant; the
    registry (``tenants``) carries no tenant column.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    lowered = {c.lower(): c for c in df.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name == "fqdn" and fqdn is not None and "fqdn" not in lowered:
            cols.append(F.lit(fqdn).alias("fqdn"))
        else:
            cols.append(F.col(lowered[field.name]).cast(field.dataType).alias(field.name))
    return df.select(*cols)
