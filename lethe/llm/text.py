"""Vectorised work on the UTF-8 bytes of many texts at once.

Texts arrive as Arrow columns.  They are taken in chunks of half a megabyte
(a longer text is a chunk by itself), and words, lines and windows are hashed
with prefix sums over the chunk's bytes, so no Python loop runs per word.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_U = np.uint64

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (splitmix64)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base & _MASK, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


class Chunk(NamedTuple):
    first: int            # number of its first text in the batch
    data: np.ndarray      # bytes of its texts, one after the other
    offsets: np.ndarray   # where each text starts, and the end

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column in chunks of about ``size`` bytes; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(n, max(to, at + 1))
        yield Chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums over which :func:`range_hash` hashes any range of the bytes."""
    up, _ = powers(len(data) + 1)
    out = np.empty(len(data) + 1, np.uint64)
    out[0] = 0
    np.cumsum(_BYTE[data] * up[:len(data)], out=out[1:])
    return out


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal strings have equal hashes."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    starts: np.ndarray    # byte positions in the chunk
    ends: np.ndarray
    text: np.ndarray      # number of the text in the chunk
    first: np.ndarray     # per text, number of its first word, and the total


def words(chunk: Chunk) -> Words:
    """Runs of bytes other than space, tab and line ends, within single texts."""
    solid = ~SPACE[chunk.data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    edges = chunk.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(solid))]
    start[edges] = solid[edges]
    end[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    first = np.searchsorted(starts, chunk.offsets)
    return Words(starts, ends, np.repeat(np.arange(chunk.texts), np.diff(first)), first)


def window_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= _U(_BASE)
        out += hashes[i:i + n]
    return mix(out + _U(size))


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each range of ``offsets``."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[offsets])
