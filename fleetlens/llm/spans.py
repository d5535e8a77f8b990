"""Repeated passages by relative Lempel-Ziv parsing.

All documents together are the reference.  It is indexed in blocks: runs of
consecutive windows (of 20 words) that share their rarest-looking four words, so
that equal windows always fall into equally named blocks, wherever they stand.
Each document is then factored against every block that starts earlier: a
factor begins at a window that stood somewhere before, and grows for as long as
the next window continues that same passage.  The factors are the duplicate
spans.  All windows are looked up at once, by hash, instead of one factor after
the other; so the boundaries between factors need no second search.

A task first settles repeats among its own documents, so a passage that a third
of all documents hold crosses the network about once per task.  Blocks of very
frequent names are dealt out window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import GOLDEN, mixed, range_hashes, sequence_hashes, slices, words

# Words whose hash names a block; fewer make longer blocks, more make rarer names.
ANCHOR = 4

# A name is frequent if about so many documents hold it at least so often.  This only spreads the work.
COUNTED_DOCS, FREQUENT = 4_000, 20


def _block_names(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window the smallest hash among its runs of ANCHOR words."""
    runs = sequence_hashes(hashes, ANCHOR)
    width = window - ANCHOR + 1
    least, have = runs, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    return np.minimum(least[:len(runs) - width + 1], least[width - have:width - have + len(runs) - width + 1])


def _factors(found: dict[str, np.ndarray], sources: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Join the repeated windows ``at`` to factors: consecutive windows that continue one earlier passage."""
    doc, start = found["doc"][at], found["start"][at]
    source, place = found["doc"][sources[at]], found["start"][sources[at]]
    begins = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(start) != 1) | (np.diff(source) != 0)
                                      | (np.diff(place) != 1))[:len(at)])
    return {"doc": doc[begins], "start": start[begins], "windows": np.diff(begins, append=len(at)),
            "source": source[begins], "source_start": place[begins]}


def _repeats(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For windows in the order of the corpus: which repeat an earlier one, and the first of each kind."""
    codes, distinct = pd.factorize(found["mark"] ^ mixed(found["name"]))
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    first = first[codes]
    # A row that is stored twice does not repeat itself.
    again = (found["doc"][first] != found["doc"]) | (found["start"][first] != found["start"])
    return again, first


# Bytes of a window's mark that are sent: with the eight of its block's name they tell windows apart.
MARK = 6
_SIGN, _FACTOR, _HEAD = np.uint64(1 << 63), np.uint64(1 << 31), np.arange(16)


def _packed(doc: np.ndarray, start: np.ndarray, count: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> pa.Array:
    """One binary value per row: document, start and count, sorting in that order, then ``sizes`` bytes of ``data``."""
    ends = np.cumsum(sizes + 16)
    heads = (ends - sizes - 16)[:, None] + _HEAD
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    inner = np.ones(len(out), bool)
    inner[heads] = False
    out[heads] = np.stack([doc.astype(np.int64).view(np.uint64) ^ _SIGN, start.astype(np.uint64) << np.uint64(32)
                           | count.astype(np.uint64)], axis=1).byteswap().view(np.uint8)
    out[inner] = data
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(out)])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`_packed` was given."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    heads = (offsets[:-1] - offsets[0])[:, None] + _HEAD
    inner = np.ones(len(data), bool)
    inner[heads] = False
    first, second = np.ascontiguousarray(data[heads]).view(np.uint64).byteswap().T
    return ((first ^ _SIGN).view(np.int64), (second >> np.uint64(32)).astype(np.int64), second & np.uint64(0xFFFFFFFF),
            np.diff(offsets) - 16, data[inner])


def _windows(part: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """All windows of the texts of ``part``: their document, start, block name and mark."""
    data, starts, lengths, counts = words(part.column("text"))
    hashes, text = range_hashes(data, starts, lengths), np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(text[:max(0, len(text) - window + 1)] == text[window - 1:])  # windows within one text
    names, marks = (_block_names(hashes, window), sequence_hashes(hashes, window)) if len(at) else (hashes, hashes)
    return {"doc": part.column("id").to_numpy()[text[at]], "start": at - (np.cumsum(counts) - counts)[text[at]],
            "name": names[at], "mark": marks[at]}


def _frequent_names(texts: DataFrame, window: int) -> np.ndarray:
    """Names of so many blocks that one task should not get them all."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _windows(part, window)["name"]
                found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["name"])

    counted = texts.sample(min(1.0, COUNTED_DOCS / max(1, texts.count())), seed=1)
    found = counted.mapInArrow(names, "name long").groupBy("name").count().where(F.col("count") >= FREQUENT)
    return found.select("name").toArrow()["name"].to_numpy().view(np.uint64)


def _indexed(texts: DataFrame, window: int, frequent: np.ndarray) -> DataFrame:
    """Blocks of first windows with their marks, and factors that repeat text of the same task."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.take(pa.array(np.argsort(part.column("id").to_numpy(), kind="stable")))
                found = _windows(part, window)
                if not len(found["doc"]):
                    continue
                again, first = _repeats(found)
                factors = _factors(found, first, np.flatnonzero(again))
                # Factors only pass through; any name spreads them.
                spread = mixed(factors["doc"].astype(np.uint64) + factors["start"].astype(np.uint64) * GOLDEN)
                sources = np.stack([factors["source"], factors["source_start"]], axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(spread.view(np.int64)), _packed(
                    factors["doc"], factors["start"], factors["windows"].astype(np.uint64) | _FACTOR,
                    np.full(len(spread), 16), sources.ravel().view(np.uint8))], names=["name", "block"])

                kept = np.flatnonzero(~again)
                doc, start, name, mark = (found[n][kept] for n in ("doc", "start", "name", "mark"))
                name = np.where(np.isin(name, frequent), mixed(mark), name)
                begins = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(start) != 1)
                                                  | (name[1:] != name[:-1]))[:len(kept)])
                count = np.diff(begins, append=len(kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[begins].view(np.int64)), _packed(
                        doc[begins], start[begins], count, count * MARK,
                        mark.view(np.uint8).reshape(-1, 8)[:, :MARK].ravel())],
                    names=["name", "block"])

    return texts.mapInArrow(index, "name long, block binary")


def repeated_factors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """The factors of all documents: passages of at least ``window`` words that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns doc, start (first word), windows (the factor has ``window`` - 1
    more words), source and source_start.  A long passage may come in several
    factors that overlap.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Blocks of one name meet in a task, in the order of the corpus.
    blocks = _indexed(texts, window, _frequent_names(texts, window)).repartition("name").sortWithinPartitions("name", "block")
    names = ["doc", "start", "windows", "source", "source_start"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
            found = {n: np.concatenate([part[n] for part in parts]) for n in parts[0]}
            again, first = _repeats(found)
            factors = _factors(found, first, np.flatnonzero(again))
            return pa.RecordBatch.from_arrays([pa.array(factors[n]) for n in names], names=names)

        held: list[dict[str, np.ndarray]] = []  # windows whose name may go on in the next batch
        for batch in batches:
            doc, start, count, sizes, values = _unpacked(batch.column("block"))
            known = (count & _FACTOR) != 0
            inside = np.repeat(known, sizes)
            if known.any():
                sources = values[inside].view(np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc[known], start[known], (count[known] ^ _FACTOR).astype(np.int64),
                                           np.ascontiguousarray(sources[:, 0]), np.ascontiguousarray(sources[:, 1]))], names=names)
            if known.all():
                continue
            sizes = sizes[~known] // MARK
            marks = np.zeros((int(sizes.sum()), 8), np.uint8)
            marks[:, :MARK] = values[~inside].reshape(-1, MARK)
            block = np.repeat(np.flatnonzero(~known), sizes)
            own = np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = {"doc": doc[block], "start": start[block] + own, "mark": marks.view(np.uint64)[:, 0],
                     "name": batch.column("name").to_numpy().view(np.uint64)[block]}
            name = found["name"]
            cut = int(np.flatnonzero(name == name[-1])[0])
            if held and (cut or held[-1]["name"][-1] != name[-1]):
                yield parsed([*held, {n: x[:cut] for n, x in found.items()}])
                held = []
            elif cut:
                yield parsed([{n: x[:cut] for n, x in found.items()}])
            held.append({n: x[cut:] for n, x in found.items()})
        if held:
            yield parsed(held)

    return blocks.mapInArrow(parse, "doc long, start long, windows long, source long, source_start long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per document with all words outside its duplicate spans.

    Words are runs of anything but ASCII white space.  Null texts have none.
    Rows that share an id count as one document.  Returns ``id_col``, n_words,
    n_removed, kept (the words that stay, parted by one space) and spans (start
    and length in words, source document and its word number).
    """
    factors = repeated_factors(docs, id_col, text_col, window).groupBy("doc").agg(F.sort_array(F.collect_list(
        F.struct("start", "windows", "source", "source_start"))).alias("factors"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    span = pa.struct([(n, pa.int64()) for n in ("start", "length", "source", "source_start")])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                sizes, kept, spans = [], [], []
                for text, own in zip(part.column("_text"), part.column("factors").to_pylist(), strict=True):
                    found = (text.as_py() or "").encode().split()
                    stays, merged = np.ones(len(found), bool), []
                    for x in own or ():
                        stays[x["start"]:x["start"] + x["windows"] + window - 1] = False
                        last = merged[-1] if merged else None
                        shift = x["start"] - last["start"] if last else 0
                        if (last and last["source"] == x["source"] and last["source_start"] + shift == x["source_start"]
                                and shift == last["length"] - window + 1):
                            last["length"] += x["windows"]
                        else:
                            merged.append({"start": x["start"], "length": x["windows"] + window - 1,
                                           "source": x["source"], "source_start": x["source_start"]})
                    left = int(stays.sum())
                    sizes.append((len(found), len(found) - left))
                    kept.append(b" ".join(found if left == len(found) else [found[i] for i in np.flatnonzero(stays)]))
                    spans.append(merged)
                total, removed = zip(*sizes, strict=True) if sizes else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, pa.list_(span))],
                    names=[id_col, "n_words", "n_removed", "kept", "spans"])

    return rows.join(factors, F.col("_id") == F.col("doc"), "left").select("_id", "_text", "factors").mapInArrow(
        remove, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, kept string, "
        "spans array<struct<start: long, length: long, source: long, source_start: long>>")
