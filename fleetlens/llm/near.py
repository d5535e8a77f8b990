"""Near duplicates by order MinHash.

A text's runs of five words are labelled with their number of occurrence.  Each
sketch draws an own random order of these labelled runs, takes the smallest few
and keeps them in the order of the text; texts share a sketch with a chance that
grows with both their common runs and the order these stand in.  Texts that
share any sketch are candidates.  A banded alignment then finds the longest
chain of common runs in the same order: texts are near duplicates if the chain
makes up at least the asked share of all their runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.frames import sized, without_ids
from fleetlens.llm.words import GOLDEN, mixed, range_hashes, sequence_hashes, slices, words
from fleetlens.session import materialize

# Texts that share a sketch are all compared with each other up to this number.  Beyond it they are compared with one of
# them first, and then with all that have a rare run in common.
FEW = 8

# Groups of runs whose frequency is counted, and texts with one rare run that a task compares with others.
RARITIES = 1 << 18
PART_ROWS = 2_000


def labelled_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, made distinct by their number of occurrence; a shorter text is one run."""
    runs = sequence_hashes(hashes, size) if len(hashes) >= size else sequence_hashes(hashes, len(hashes))
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(runs) else order
    if len(first) == len(runs):
        return runs
    times = np.arange(len(runs)) - np.repeat(first, np.diff(first, append=len(runs)))
    runs[order] = np.where(times > 0, mixed(ordered + times.astype(np.uint64) * GOLDEN), ordered)
    return runs


def sketches(runs: np.ndarray, count: int, kept: int) -> np.ndarray:
    """``count`` hashes, each of the ``kept`` runs that are smallest in a random order, as they follow in the text."""
    out = np.empty(count, np.uint64)
    for i in range(count):
        drawn = (runs ^ mixed(np.array([i + 1], np.uint64))) * GOLDEN
        drawn ^= drawn >> np.uint64(32)
        at = np.sort(np.argpartition(drawn, kept - 1)[:kept]) if len(runs) > kept else np.arange(len(runs))
        out[i] = sequence_hashes(runs[at], len(at))[0] if len(at) else 0
    return out


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Length of the longest common chain of labelled runs, in a band, over the number of runs in either text.

    Texts that reach the share ``least`` differ by so few runs that no match
    lies farther from the diagonal than the band is wide.
    """
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    order = np.argsort(a)
    at = order[np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)]
    common = np.flatnonzero((a[at] == b) & (np.abs(at - np.arange(len(b))) <= band))
    if len(common) < least * max(len(a), len(b)):
        return 0.0
    places = at[common]
    if (np.diff(places) > 0).all():
        chain = len(places)
    else:
        ends: list[int] = []
        for place in places.tolist():
            i = bisect_left(ends, place)
            ends[i:i + 1] = [place]
        chain = len(ends)
    return chain / (len(a) + len(b) - chain)


def _by_text(column: pa.Array) -> list[np.ndarray]:
    data, starts, lengths, counts = words(column)
    return np.split(range_hashes(data, starts, lengths), np.cumsum(counts)[:-1])


def _sketched(texts: DataFrame, size: int, count: int, kept: int) -> DataFrame:
    """One row per text: id, the hash of its words, the number of its runs, and its sketches."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                whole, second, lengths, found = [], [], [], []
                for own in _by_text(part.column("text")):
                    runs = labelled_runs(own, size) if len(own) else own
                    whole.append(sequence_hashes(own, len(own))[0] if len(own) else 0)
                    second.append(sequence_hashes(own ^ GOLDEN, len(own))[0] if len(own) else 0)
                    lengths.append(len(runs))
                    found.append(sketches(runs, count, kept).view(np.int64) if len(own) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (whole, second)),
                     pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                    names=["id", "words", "words2", "runs", "sketches"])

    return texts.mapInArrow(sketch, "id long, words long, words2 long, runs long, sketches array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs (a, b) whose texts align well enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left", 1 << 20):
                good = [aligned_share(labelled_runs(x, size), labelled_runs(y, size), least) >= least
                        for x, y in zip(_by_text(part.column("left")), _by_text(part.column("right")), strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    needed = sized(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = texts.join(needed, "id", "left_semi").dropDuplicates(["id"])
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def _leader() -> F.Column:
    return F.max(F.struct("fame", (-F.col("id")).alias("turn"), "id", "runs"))


def _candidates(buckets: DataFrame, least: float) -> DataFrame:
    """Pairs of texts in one bucket (columns key, id, runs, fame): all pairs of a few, else each with the leader.

    The leader is the text whose sketches are shared most widely.  In a group
    of copies with changes of their own, that is the one closest to all others.
    """
    groups = buckets.groupBy("key").agg(F.count("*").alias("n"), _leader().alias("leader")).where("n > 1")
    members = buckets.join(groups, "key")
    few = (members.where(F.col("n") <= FEW).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("id", "runs"))).alias("all"))
           .select("all", F.explode("all").alias("x")).select("x", F.explode("all").alias("y")).where("x.id < y.id"))
    many = members.where((F.col("n") > FEW) & (F.col("id") != F.col("leader.id"))).select(
        F.struct("id", "runs").alias("x"), F.struct("leader.id", "leader.runs").alias("y"))
    alike = F.least("x.runs", "y.runs") >= F.lit(least) * F.greatest("x.runs", "y.runs")
    return few.union(many).where(alike).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _rare_runs(texts: DataFrame, size: int, least: float) -> DataFrame:
    """The rarest runs of each text (columns id, text, root), with their place in the order of all its runs by rarity.

    Any order common to all texts serves: two texts that have the share
    ``least`` in common also have one of these runs in common.  Rarity is
    counted for groups of runs, so that the counts have a bounded size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(RARITIES, np.int64)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                for own in _by_text(part.column("text")):
                    seen += np.bincount((labelled_runs(own, size) % RARITIES).astype(np.int64), minlength=RARITIES)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["at", "n"])

    counted = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.zeros(RARITIES, np.int64)
    rarity[counted["at"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                kept, lengths = [], []
                for own in _by_text(part.column("text")):
                    runs = labelled_runs(own, size)
                    order = np.lexsort((runs, shared.value[(runs % RARITIES).astype(np.int64)]))
                    kept.append(runs[order[:int(len(runs) * (1 - least) + 1e-6) + 1]])
                    lengths.append(len(runs))
                sizes = [len(x) for x in kept]
                rows = np.repeat(np.arange(len(kept)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(kept).view(np.int64)), part.column("id").take(pa.array(rows)),
                     part.column("root").take(pa.array(rows)), pa.array(np.array(lengths, np.int64)[rows]),
                     pa.array(np.concatenate([np.arange(n) for n in sizes]))], names=["key", "id", "root", "runs", "place"])

    return texts.select("id", "root", "text").mapInArrow(rarest, "key long, id long, root long, runs long, place long")


def _all_candidates(among: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """All pairs of texts of different classes (columns id, root) that may reach the share ``least``.

    If the first run that two texts have in common is the i-th of one and the
    j-th of the other, by rarity, they have no more in common than follows it in
    either.  In the shorter text it must therefore stand particularly early.
    """
    rare = _rare_runs(texts.join(sized(among), "id").dropDuplicates(["id"]), size, least)
    enough = least / (1 + least)
    early = F.col("runs") - F.col("place") >= 2 * enough * F.col("runs") - 1e-6
    rare = materialize(rare.withColumn("early", early))
    keys = rare.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
                                   F.max("early").alias("any")).where("low < high and any")
    rows = materialize(rare.join(keys.select("key", "n"), "key"))
    # Texts of the largest class of a run need not meet each other; the rows of a frequent run are dealt over many tasks.
    largest = rows.groupBy("key", "root").agg(F.count("*").alias("own")).groupBy("key").agg(
        F.max(F.struct("own", "root")).alias("top")).select("key", F.col("top.root").alias("top"))
    parts = F.floor(F.col("n") / PART_ROWS) + 1
    text = F.struct("id", "root", "runs", "place", "early")
    others = rows.join(largest, "key").where("root != top").select(
        "key", text.alias("x"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    rows = rows.select("key", text.alias("y"), F.pmod(F.xxhash64("id"), parts).alias("part"))
    close = (F.col("x.root") != F.col("y.root")) & (
        F.least(F.col("x.runs") - F.col("x.place"), F.col("y.runs") - F.col("y.place"))
        >= enough * (F.col("x.runs") + F.col("y.runs")) - 1e-6)
    met = [a.join(b, ["key", "part"]).where(close).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
           for a, b in ((others.where("x.early"), rows), (others.where("not x.early"), rows.where("y.early")))]
    return met[0].union(met[1]).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    least: float = 0.8, count: int = 14, kept: int = 2) -> DataFrame:
    """The class of near duplicates of every document: ``id_col``, class_id (its smallest id) and class_size.

    Documents are linked if an alignment of their runs of ``size`` words covers
    at least the share ``least`` of all runs, and form a class if links lead
    from one to the other.  Texts with the same words count as one text, so
    copies cost nothing further.  Null, empty and white texts are alone in
    their class, as are texts with a null id.  With 14 sketches of 2 runs, a
    pair at the limit of 0.8 is missed about once in a million.  Repeated ids
    count as one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id is not null")
    found = materialize(_sketched(known, size, count, kept))
    heads = (found.where("runs > 0").groupBy("words", "words2", "runs")
             .agg(F.min_by("sketches", "id").alias("sketches"), F.min("id").alias("id")))
    heads = materialize(heads)
    same = found.where("runs > 0").join(heads.select("words", "words2", "runs", F.col("id").alias("head")),
                                        ["words", "words2", "runs"]).select("id", "head")
    keyed = heads.select("id", "runs", F.posexplode("sketches").alias("at", "sketch")).select(
        F.xxhash64("at", "sketch").alias("key"), "id", "runs")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    fame = keyed.join(shared, "key").groupBy("id").agg(F.sum("n").alias("fame"))
    buckets = materialize(keyed.join(shared.select("key"), "key", "left_semi").join(fame, "id"))
    pairs = materialize(_candidates(buckets, least))
    links = materialize(_verified(pairs, known, size, least))
    classes = materialize(components(links))

    # In a large bucket, texts unlike its leader may still be like others of the bucket.
    root = F.coalesce("root", "id")
    rooted = buckets.join(classes, "id", "left").select("key", "id", root.alias("root"))
    unsettled = rooted.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where(
        (F.col("n") > FEW) & (F.col("low") < F.col("high")))
    among = materialize(rooted.join(unsettled.select("key"), "key", "left_semi").select("id", "root").distinct())
    if not among.isEmpty():
        more = materialize(_all_candidates(among, known, size, least).join(pairs, ["a", "b"], "left_anti"))
        links = materialize(links.union(_verified(more, known, size, least)))
        classes = materialize(components(links))

    member = same.join(classes.select(F.col("id").alias("head"), "root"), "head", "left").select(
        "id", F.coalesce("root", "head").alias("class_id")).groupBy("id").agg(F.min("class_id").alias("class_id"))
    member = member.union(found.where("runs = 0").select("id", F.col("id").alias("class_id")).distinct().join(member, "id", "left_anti"))
    totals = member.groupBy("class_id").agg(F.count("*").alias("class_size"))
    alone = rows.where("id is null").select("id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return member.join(totals, "class_id").select("id", "class_id", "class_size").union(alone).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with only the smallest id of each class; columns unchanged."""
    classes = near_duplicates(docs, id_col, text_col, **settings)
    return without_ids(docs, classes.where(F.col(id_col) != F.col("class_id")).select(id_col), id_col)
