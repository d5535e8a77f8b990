"""Spelling variants: frequent words that differ from a far more frequent one by a single letter.

All words that one inserted, deleted or replaced letter can make of a word are
its neighbourhood.  It is far too large to be joined with the vocabulary, so the
edits are first tested against Bloom filters of the vocabulary, one for each
word length, which every executor holds.  Only edits that pass become strings
and are looked up in the vocabulary itself, which removes the false ones.

An edit's hash follows from the word's by a few operations, since a word's hash
is a sum over its letters, each weighted by its position.  Of the two directions
of an edit only one is tried: deletions, and replacements by a smaller letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import GOLDEN, MIX_A, MIX_B, mixed, slices
from fleetlens.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"

# Filters: 64-bit blocks, of which each word sets HASHES bits in one; blocks for every 8 words; blocks held at a time.
HASHES, BLOCKS_FOR_8, HELD_BLOCKS = 5, 3, 1 << 22
# Letters of words whose edits are tested at once.
CELLS = 1 << 18


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, least_length: int = 6,
                least_count: int = 5) -> DataFrame:
    """The words of all texts with their numbers: columns ``word`` and ``n``.

    Words are the longest runs of ``letters``, with A to Z in lower case.  Only
    words of at least ``least_length`` letters that occur ``least_count`` times
    or more are returned.  Null texts have none.
    """
    pattern = re.compile(f"[{letters}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Counter()
                for text in part.column("text"):
                    found.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time, at most about CELLS letters: their places in the list and their code points."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        for part in np.array_split(at, 1 + len(at) * length // CELLS):
            codes = np.array([words[i] for i in part], f"<U{length}").view(np.uint32).reshape(-1, length)
            yield part, codes


def _weights(length: int) -> np.ndarray:
    """The weight of each position: powers of an odd number, which can be divided out again."""
    return np.cumprod(np.append(np.uint64(1), np.full(length, MIX_A)))


_DIVIDE = np.uint64(pow(int(MIX_A), -1, 1 << 64))


def _letter(codes: np.ndarray) -> np.ndarray:
    return mixed((codes.astype(np.uint64) + np.uint64(1)) * GOLDEN)


class _Filters:
    """Where words fall: the block of the filter for their length, and the bits that they set there."""

    def __init__(self, words_by_length: dict[int, int]):
        self.blocks = {length: 1 + n * BLOCKS_FOR_8 // 8 for length, n in sorted(words_by_length.items())}
        self.begins = dict(zip(self.blocks, np.cumsum([0, *self.blocks.values()]).tolist()))
        self.total = sum(self.blocks.values())

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        spread = mixed(hashes)
        block = (spread >> np.uint64(32)) * np.uint64(self.blocks[length]) >> np.uint64(32)
        picks, bits = mixed(hashes * MIX_B + GOLDEN), np.zeros(len(hashes), np.uint64)
        for i in range(HASHES):
            bits |= np.uint64(1) << (picks >> np.uint64(6 * i) & np.uint64(63))
        return block.astype(np.int64) + self.begins[length], bits


def _edits(codes: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Hashes of the words that deletions and replacements by a smaller letter make of words of one length.

    Yields the new length, the hashes, each one's word and position, and the new letter (0: deleted).
    """
    length, weights = codes.shape[1], _weights(codes.shape[1])
    terms = _letter(codes) * weights[:length]
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = before[:, -1:]
    # Deleting either of two equal neighbours gives the same word.
    word, at = np.nonzero(np.diff(codes.astype(np.int64), axis=1, prepend=-1))
    yield length - 1, ((before - terms) + (whole - before) * _DIVIDE)[word, at], word, at, 0
    for letter in alphabet:
        word, at = np.nonzero(codes > letter)
        yield length, ((whole - terms) + _letter(np.array([letter])) * weights[:length])[word, at], word, at, int(letter)


def near_words(vocabulary: DataFrame, held_blocks: int = HELD_BLOCKS) -> DataFrame:
    """All pairs of different words that differ by one inserted, deleted or replaced letter.

    ``vocabulary`` has each ``word`` once.  Each pair comes once, as the columns ``word`` and
    ``other``.  A filter of more than ``held_blocks`` blocks (8 bytes each) is built and tried in parts.
    """
    spark = vocabulary.sparkSession
    words = vocabulary.select("word")
    sizes = {row[0]: row[1] for row in words.groupBy(F.length("word")).count().collect() if row[0]}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter <> ''").collect()
    filters, alphabet = _Filters(sizes), np.array(sorted(ord(row[0]) for row in letters), np.uint32)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("word").to_pylist()):
                length = codes.shape[1]
                hashes = (_letter(codes) * _weights(length)[:length]).sum(axis=1, dtype=np.uint64)
                block, bits = filters.place(hashes, length)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], names=["block", "bits"])

    blocks = materialize(words.mapInArrow(members, "block long, bits long").groupBy("block").agg(
        F.bit_or("bits").alias("bits")))

    def tried(begin: int) -> DataFrame:
        own = blocks.where((F.col("block") >= begin) & (F.col("block") < begin + held_blocks)).toArrow()
        table = np.zeros(min(held_blocks, filters.total - begin), np.uint64)
        table[own["block"].to_numpy() - begin] = own["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(table)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            for batch in batches:
                names = batch.column("word").to_pylist()
                for part, codes in _by_length(names):
                    found = []
                    for length, hashes, word, at, letter in _edits(codes, alphabet):
                        if length not in filters.blocks:
                            continue
                        block, bits = filters.place(hashes, length)
                        held = (block >= begin) & (block < begin + len(table))
                        hit = np.flatnonzero(held)[table[block[held] - begin] & bits[held] == bits[held]]
                        for i, place in zip(part[word[hit]].tolist(), at[hit].tolist()):
                            name = names[i]
                            found.append((name, name[:place] + (chr(letter) if letter else "") + name[place + 1:]))
                    word, other = zip(*found) if found else ((), ())
                    yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(other, pa.string())],
                                                     names=["word", "other"])

        return words.mapInArrow(probe, "word string, other string")

    possible = tried(0)
    for begin in range(held_blocks, filters.total, held_blocks):
        possible = possible.union(tried(begin))
    return possible.join(words.withColumnRenamed("word", "other"), "other", "left_semi")


def spelling_variants(vocabulary: DataFrame, times: int = 5, held_blocks: int = HELD_BLOCKS) -> DataFrame:
    """For each word the form that it is probably a misspelling of.

    ``vocabulary`` has the columns ``word`` (each once) and ``n``, as
    :func:`count_words` gives them; a null or empty word is left out.  A word's form is the most frequent word one
    letter away (ties: the first in code-point order), if it occurs at least
    ``times`` (2 or more) times as often.  Its root follows from form to form to
    the last.

    Returns word, form (null: none), root (the word itself if it has no form),
    n, n_near (words one letter away) and form_n.
    """
    vocabulary = materialize(vocabulary.where("word <> ''").select("word", "n"))
    pairs = materialize(near_words(vocabulary, held_blocks))
    both = pairs.select("word", "other").union(pairs.select("other", "word"))
    near = both.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").groupBy(
        "word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best"))
    often = -F.col("best.minus") >= times * F.col("n")
    found = materialize(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, F.col("best.other")).alias("form"), F.when(often, -F.col("best.minus")).alias("form_n")))

    # Each form is at least ``times`` as frequent as the word before, which bounds the length of a chain.
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, times)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
