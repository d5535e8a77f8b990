"""Exact duplicates by deterministic block naming.

Every normalised text is cut into blocks of a fixed size.  Sorting the blocks
gives equal blocks equal integer names and different blocks different ones;
then adjacent pairs of names are named the same way, halving a document's
names each time, until one name is left.  Two documents get the same last name
exactly when their texts are equal: no step trusts a hash.

A name is a pair of integers: a 64-bit code of the content, and the content's
rank among the sorted contents that share the code.  Almost every code has one
content, so contents are compared once, in one shuffle of distinct blocks, and
all later steps move integers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.frames import without_ids
from fleetlens.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text_col: str) -> F.Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")


def _named(blocks: DataFrame, code_bits: int) -> DataFrame:
    """Replace the column ``block`` by its name (``code``, ``rank``), equal only for equal blocks."""
    mask = -1 if code_bits >= 64 else (1 << code_bits) - 1
    coded = blocks.withColumn("code", F.xxhash64("block").bitwiseAND(F.lit(mask).cast("long")))
    contents = coded.select("code", "block").distinct()
    shared = materialize(contents.groupBy("code").count().where("count > 1").select("code"))
    if shared.isEmpty():
        return coded.withColumn("rank", F.lit(0)).drop("block")
    ranks = contents.join(shared, "code", "left_semi").withColumn(
        "rank", F.row_number().over(W.partitionBy("code").orderBy("block")))
    return (coded.join(ranks, ["code", "block"], "left")
            .withColumn("rank", F.coalesce("rank", F.lit(0))).drop("block"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 1 << 16, code_bits: int = 64) -> DataFrame:
    """One row per document: the id that stays for its text, the group's size and whether this row stays.

    Texts are equal when identical after white space runs become one space;
    null counts as empty.  Of equal texts the smallest id stays (a null id
    last); of repeated rows with that id, exactly one.  Other columns of
    ``docs`` are ignored.  ``code_bits`` below 64 makes codes clash, which
    costs time but changes no result.

    Returns ``id_col``, keep_id, group_size, kept, text_sha256 (of the
    normalised UTF-8 text).
    """
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       normalized(text_col).cast("binary").alias("bytes"))
    count = F.greatest(F.lit(1), F.ceil(F.length("bytes") / F.lit(block_bytes))).cast("int")
    pieces = text.select(
        "row", "id", F.sha2("bytes", 256).alias("sha"), count.alias("n"),
        F.posexplode(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(
            "bytes", i * block_bytes + 1, F.lit(block_bytes)))).alias("pos", "block"))
    names = materialize(_named(pieces, code_bits))
    roots = names.where("n = 1")
    widest = names.agg(F.max("n")).first()[0] or 1
    if widest > 1:
        level = names.where("n > 1")
        while widest > 1:
            name = F.struct("code", "rank")
            pairs = level.groupBy("row", "id", "sha", "n", F.floor(F.col("pos") / 2).cast("int").alias("half")).agg(
                F.struct(F.min_by(name, "pos").alias("left"),
                         F.when(F.count("*") > 1, F.max_by(name, "pos")).alias("right")).alias("block"))
            level = materialize(_named(pairs.withColumnRenamed("half", "pos"), code_bits))
            widest = (widest + 1) // 2
        roots = roots.unionByName(level)
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    groups = roots.groupBy("n", "code", "rank").agg(first.alias("first"), F.count("*").alias("group_size"))
    return roots.join(groups, ["n", "code", "rank"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    found = materialize(exact_duplicates(docs, id_col, text_col))
    repeated = found.groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty() and found.where(F.col(id_col).isNull()).isEmpty():
        return without_ids(docs, found.where("not kept").select(id_col), id_col)
    # Ids that name several rows cannot tell them apart: match the text as well, then keep one row of each match.
    keep = found.where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"))
    marked = docs.withColumn("_sha256", F.sha2(normalized(text_col).cast("binary"), 256))
    return (marked.join(keep, marked[id_col].eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_sha")),
                        "left_semi").dropDuplicates([id_col, "_sha256"]).select(docs.columns))
