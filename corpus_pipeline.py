"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written before the next stage reads it, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.exact import drop_exact_duplicates
from fleetlens.llm.frames import table, without_ids
from fleetlens.llm.mixing import in_mixed_order
from fleetlens.llm.near import drop_near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.queries import tokenizer_file
from fleetlens.llm.toxicity import fit_toxicity, score_toxicity
from fleetlens.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic more likely than not, as learned from all labels."""
    scores = score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))
    return without_ids(docs, scores.where("score >= 0.5").select("doc_id"), "doc_id")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources in their target shares."""
    return in_mixed_order(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into full training sequences, numbered in the order of the mixture.

    Files do not keep an order between them, so the documents are put in order
    once more.  Small pools keep each training step close to the target shares.
    """
    return pack_documents(in_mixed_order(docs), tokenizer_file("word_bpe_49k.json"), pool_tokens=1 << 18)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs, out = table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
