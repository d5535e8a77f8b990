"""Token ids in compact files.

Ids are stored as ranks by frequency, in blocks of whole documents.  A rank
takes one to four bytes; the widths of four ranks share a control byte, kept
apart from the data bytes, so that a block is decoded by a few table lookups
instead of a loop.  Each block carries its own rank table and stands alone:
writing takes one pass, and a reader can start at any block.

The blocks are rows of a Parquet table, which gives atomic commits, retries and
any storage that Spark can reach.  Columns: partition and block (file order),
n_tokens, doc_ids, doc_tokens, and for table and ranks a control and a data part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.frames import sized
from fleetlens.llm.tokenizer import encoder
from fleetlens.llm.words import slices

# Widths of the four values that each control byte describes.
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1
_KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def to_bytes(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    width = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros((len(values) + 3) // 4 * 4, np.uint8)
    codes[:len(values)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]].tobytes()


def from_bytes(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that :func:`to_bytes` wrote."""
    widths = _WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    four = np.ndarray((len(data) + 1,), "<u4", data + b"\0\0\0\0", strides=(1,))
    return four[np.cumsum(widths) - widths] & _KEEP[widths]


def _block(ids: np.ndarray) -> list[bytes]:
    distinct, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return [*to_bytes(distinct[order]), *to_bytes(rank[inverse])]


_FIELDS = {"partition": "int", "block": "int", "n_tokens": "long", "table_size": "long", "doc_tokens": "array<bigint>",
           "table_control": "binary", "table_data": "binary", "rank_control": "binary", "rank_data": "binary"}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, block_tokens: int = 500_000) -> None:
    """Tokenize all documents, each with ``end_id`` behind it, and write them to ``path`` in ascending id order.

    Null texts count as empty; repeated rows are written as often as they
    occur.  A block is closed once it holds ``block_tokens`` ids.
    """
    ordered = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
               .repartitionByRange("_id").sortWithinPartitions("_id", "_text"))
    schema = ", ".join([f"{n} {t}" for n, t in _FIELDS.items()]
                       + [f"doc_ids array<{docs.schema[id_col].dataType.simpleString()}>"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition, block = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), 0
        keys, counts, parts, waiting = [], [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            table_control, table_data, rank_control, rank_data = _block(ids)
            row = [partition, block, len(ids), len(np.unique(ids)), np.concatenate(counts),
                   table_control, table_data, rank_control, rank_data, pa.concat_arrays(keys)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     *[pa.binary()] * 4, pa.list_(keys[0].type)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)],
                                              names=[*_FIELDS, "doc_ids"])

        for batch in batches:
            for part in slices(batch, "_text", 2 << 20):
                ids, own = encode(part.column("_text"))
                parts.append(np.insert(ids, np.cumsum(own), np.uint32(end_id)))
                keys.append(part.column("_id"))
                counts.append(own + 1)
                waiting += len(parts[-1])
                if waiting >= block_tokens:
                    yield closed()
                    keys, counts, parts, waiting, block = [], [], [], 0, block + 1
        if parts:
            yield closed()

    ordered.mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of ``path``: id, start (ids of all documents before it), n_tokens and ids (uint32 bytes)."""
    blocks = spark.read.parquet(path)
    # One narrow row for each block of many documents.
    before = F.sum("n_tokens").over(W.orderBy("partition", "block")) - F.col("n_tokens")
    begins = blocks.select("partition", "block", before.alias("begin"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                part = {n: row[n].as_py() for n in row if n not in ("doc_ids", "doc_tokens")}
                table = from_bytes(part["table_control"], part["table_data"], part["table_size"])
                ids = table[from_bytes(part["rank_control"], part["rank_data"], part["n_tokens"])]
                counts = row["doc_tokens"].values.to_numpy()
                ends = np.cumsum(counts)
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(part["begin"] + ends - counts), pa.array(counts),
                     pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)])],
                    names=[id_col, "start", "n_tokens", "ids"])

    return blocks.join(sized(begins), ["partition", "block"]).mapInArrow(
        read, f"`{id_col}` {id_type}, start long, n_tokens long, ids binary")
