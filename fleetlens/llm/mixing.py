"""Interleaving sources in proportion to target weights.

Each source's documents are cut into blocks of about equal text volume.  As in
proportionate-fair scheduling, block j of a source with weight w may run from
slot floor(j / w) and must run before slot ceil((j + 1) / w); among the blocks
that may run, the one with the earliest deadline gets the slot.  At every slot
each source is then less than one block away from its share.

Every source has a turn of its own and blocks have the same size in every
collection.  The schedule is made from one number per source and holds two per
block, a tiny part of the text that the block stands for.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.session import materialize

# Documents of one source that a task orders together; a large source is spread over many such parts.
PART_ROWS = 5_000


def schedule(weights: list[float], blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The order in which all ``blocks`` of each source run: source and block number per slot.

    Once a source has run out, the others close up and keep their proportions.
    """
    scale = (1 << 50) / sum(weights) if weights else 0
    shares = [max(1, round(w * scale)) for w in weights]
    whole = sum(shares)  # whole numbers from here on: no rounding adds up

    def window(source: int, block: int) -> tuple[int, int, int, int]:
        return block * whole // shares[source], -(-(block + 1) * whole // shares[source]), source, block

    waiting = [window(source, 0) for source, n in enumerate(blocks) if n]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    sources, numbers, now = array("q"), array("q"), 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, source, block = heapq.heappop(ready)
        sources.append(source)
        numbers.append(block)
        now += 1
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, window(source, block + 1))
    return np.array(sources, np.int64), np.array(numbers, np.int64)


def _lookup(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table({name: pa.array(values) for name, values in columns.items()}))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", block_chars: int = 100_000,
                exponent: float = 0.5) -> DataFrame:
    """Give every document a place in a mixture that follows the target weights throughout.

    ``weights`` names the share of each source in the text volume; a source
    that it lacks gets the smallest share.  Without weights a source's share is
    its volume to the power ``exponent``, so small sources are met more often
    while they last.  Nothing is dropped or repeated.  A null source is a
    source of its own; null and empty texts count as one character.  Within a
    source the order is a fixed shuffle.

    Returns ``id_col``, ``source_col``, chars, block (number within the
    source), slot (place of the block in the mixture) and place (characters of
    the source's documents before it): order by slot and place to read the mixture.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
        F.greatest(F.coalesce(F.length(text_col), F.lit(0)), F.lit(1)).cast("long").alias("chars")))
    volumes = materialize(rows.groupBy("_source").agg(F.sum("chars").alias("volume"), F.count("*").alias("n")))
    turn = F.xxhash64("_source")
    if weights is None:
        weighted = volumes.withColumn("weight", F.pow("volume", F.lit(exponent)))
    else:
        kind = docs.schema[source_col].dataType.simpleString()
        named = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"_name {kind}, weight double")
        least = min((w for w in weights.values() if w > 0), default=1.0)
        weighted = volumes.join(named, F.col("_source").eqNullSafe(F.col("_name")), "left").withColumn(
            "weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(float(least))))
    turns = weighted.groupBy(turn.alias("turn")).agg(
        F.sum("weight").alias("weight"), F.sum("volume").alias("volume"), F.sum("n").alias("n")).orderBy("turn").toArrow()
    volume, names = turns["volume"].to_numpy(), turns["turn"].to_numpy()
    source, block = schedule(turns["weight"].to_pylist(), (-(-volume // block_chars)).tolist())
    slots = _lookup(spark, turn=names[source], block=block, slot=np.arange(len(block)))
    parts = _lookup(spark, turn=names, parts=1 + turns["n"].to_numpy() // PART_ROWS)

    # Running volume per source, in parts of bounded size: within a part by a window, between parts by their sums.
    # Parts are ranges of the shuffled order, which therefore does not depend on their number.
    spread = F.xxhash64(F.col("_id").cast("string"), F.lit("order"))
    rows = rows.withColumn("turn", turn).join(parts, "turn").withColumn("order", spread).withColumn(
        "part", F.shiftright((F.shiftright("order", 32) + F.lit(1 << 31)) * F.col("parts"), 32))
    begins = rows.groupBy("turn", "part").agg(F.sum("chars").alias("volume")).select("turn", "part", (
        F.sum("volume").over(W.partitionBy("turn").orderBy("part")) - F.col("volume")).alias("begin"))
    within = F.sum("chars").over(W.partitionBy("turn", "part").orderBy("order", "_id")
                                 .rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("chars")
    placed = rows.withColumn("within", within).join(begins, ["turn", "part"]).withColumn(
        "place", F.col("begin") + F.col("within")).withColumn("block", F.floor(F.col("place") / block_chars))
    return placed.join(slots, ["turn", "block"]).select(
        F.col("_id").alias(id_col), F.col("_source").alias(source_col), "chars", "block", "slot", "place")


def in_mixed_order(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """All rows of ``docs``, columns unchanged, spread over ordered partitions in the order of the mixture."""
    places = mix_sources(docs, id_col=id_col, **settings).groupBy(F.col(id_col).alias("id")).agg(
        F.min(F.struct("slot", "place")).alias("at"))
    rows = docs.select(F.col(id_col).alias("own"), F.struct(*docs.columns).alias("row"))
    return (rows.join(places, F.col("own").eqNullSafe(F.col("id")), "left")
            .repartitionByRange("at").sortWithinPartitions("at").select("row.*"))
