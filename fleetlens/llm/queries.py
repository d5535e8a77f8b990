"""The text operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.exact import exact_duplicates
from fleetlens.llm.frames import table
from fleetlens.llm.grid import linked_vectors
from fleetlens.llm.html import fit_labeller, main_text
from fleetlens.llm.language import fit_languages, identify_languages
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near import near_duplicates
from fleetlens.llm.neighbours import nearest
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.spans import without_repeats
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.toxicity import fit_toxicity, score_toxicity
from fleetlens.session import work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which document stays for its text."""
    return exact_duplicates(table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_id")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    prototypes = fit_languages(docs.where(~_held_out(4, 2)))
    return identify_languages(docs, prototypes).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in a mixture that favours small sources."""
    return mix_sources(table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~_held_out(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched exactly."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text of 20 words or more, and a checksum of the rest."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, folder, "pages").withColumn("key", F.struct("page_id", "url"))
    return main_text(pages, fit_labeller(), id_col="key").select(
        "key.page_id", "key.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of its label that each vector belongs to."""
    return linked_vectors(table(spark, folder, "embeddings"))
