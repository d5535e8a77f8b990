"""Vectorised 64-bit hashes of byte ranges, words and word sequences, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well spread bits (the golden ratio, and two more of the usual 64-bit mixing constants).
GOLDEN, MIX_A, MIX_B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))

# Keeps the first 0 to 8 bytes of a little-endian 64-bit integer.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# ASCII white space: space and 0x09 to 0x0D.
_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; different inputs stay different."""
    h = (h ^ (h >> np.uint64(30))) * MIX_A
    h = (h ^ (h >> np.uint64(27))) * MIX_B
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each byte range of ``data`` (uint8), read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))
    out = mixed((eight[starts] & _KEEP[np.minimum(lengths, 8)]) + GOLDEN * lengths.astype(np.uint64))
    at, done = np.flatnonzero(lengths > 8), 8
    while len(at):
        out[at] = mixed(out[at] * GOLDEN + (eight[starts[at] + done] & _KEEP[np.minimum(lengths[at] - done, 8)]))
        done += 8
        at = at[lengths[at] > done]
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with one 0xFF before each, and the positions of those marks (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    begins = offsets[:-1] - offsets[0]
    return np.insert(data, begins, 0xFF), begins + np.arange(len(begins))


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """White-space separated words of all texts: the bytes, each word's start and length, and words per text."""
    data, marks = text_bytes(column)
    inside = ~_WHITE[data]
    inside[marks] = False
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    return data, starts, lengths, np.diff(np.searchsorted(starts, marks), append=len(starts))


def sequence_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values (uint64), by doubling."""
    total, have, power = None, 0, values
    width = 1
    while size:
        if size & 1:
            n = len(values) - have - width + 1
            if n <= 0:
                return np.zeros(0, np.uint64)
            total = power[:n] if total is None else mixed(total[:n] * GOLDEN + power[have:have + n])
            have += width
        size >>= 1
        if size:
            if len(power) <= width:
                return np.zeros(0, np.uint64)
            power = mixed(power[:-width] * MIX_B + power[width:])
            width *= 2
    return total


def slices(batch: pa.RecordBatch, text_col: str, most_bytes: int = 8 << 20):
    """Cut an Arrow batch into parts of at most ``most_bytes`` of text, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
