"""Hashes of words, word sequences and byte windows, computed for whole Arrow batches.

Texts stay in Arrow's buffers. A polynomial hash modulo 2**64 over prefix sums
gives the hash of any window of bytes or words in constant time, so a window
costs the same whatever its length. Words themselves can be long and regular,
for which such polynomials collide, so long words get a cryptographic hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
SHORT_PART = 64

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count - 1) modulo 2**64, kept between calls."""
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(max(count, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


class Ranges:
    """Hashes of ranges of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(pow(BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` values, also of runs that cross documents."""
        count = max(0, len(self.sums) - size)
        inverse = _power(pow(BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[size:] - self.sums[:count]) * inverse[:count] + np.uint64(size)) if count else self.sums[:0]


def hash_parts(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words or other parts of a text, which may be long and regular."""
    hashes = Ranges(values).hash(starts, ends)
    for i in np.flatnonzero(ends - starts > SHORT_PART).tolist():
        hashes[i] = int.from_bytes(blake2b(values[starts[i] : ends[i]].tobytes(), digest_size=8).digest())
    return hashes


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value that stands for each byte."""

    member: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` lower-cases A-Z."""
    member = np.ones(256, bool)
    member[list(separators)] = False
    codes = np.arange(256)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] += 32
    return Alphabet(member, mix(codes.astype(np.uint64) + np.uint64(1)))


WHITE_SPACE = b" \t\n\v\f\r"


class Chunk(NamedTuple):
    """Some consecutive texts: rows ``first`` to ``first + len(offsets) - 1`` of their column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self.offsets) - 1)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Chunk(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


class Words(NamedTuple):
    """The words of a chunk: hashes, byte ranges, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def inside(self, size: int) -> np.ndarray:
        """Positions at which ``size`` words of one text begin."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
        return np.flatnonzero(left >= size)


def words(chunk: Chunk, letters: Alphabet) -> Words:
    """Split every text of a chunk into words."""
    inside = letters.member[chunk.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[chunk.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(hash_parts(letters.value[chunk.data], starts, ends), starts, ends, np.searchsorted(starts, chunk.offsets))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the position of its first smallest value."""
    if len(values) < width:
        return np.arange(0)
    least, size = values, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[step:], least[:-step])
        size += step
    # Consecutive windows share a position until a smaller value enters or the smallest one leaves.
    entered = np.concatenate(([False], least[1:] < least[:-1]))
    leaves = values[: len(least)] == least
    starts = np.flatnonzero(np.concatenate(([True], entered[1:] | leaves[:-1])))
    ends = np.append(starts[1:], len(least))
    at = np.where(entered[starts], starts + width - 1, ends - 1)
    # Where neither tells the position, the window is searched; such runs start at least a width apart.
    inside = np.flatnonzero(~entered[starts] & ~leaves[ends - 1])
    at[inside] = starts[inside] + sliding_window_view(values, width)[starts[inside]].argmin(axis=1)
    return np.repeat(at, ends - starts)


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column from flat values and the length of each list."""
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), values if isinstance(values, pa.Array) else pa.array(values))
