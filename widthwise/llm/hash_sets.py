"""Sets of 64-bit hashes as bit arrays, small enough to send to every task.

A bit array tells which hashes may be in the set: it never misses one, and lets a few
others pass.  It has at least 16 bits for each hash, up to 32 MB in all; a larger set
only lets more others pass, so whoever uses one must still count or join exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS = 1 << 20
MOST_BITS = 1 << 28
_SLICE_BITS = 1 << 20


class HashSet:
    def __init__(self, words: np.ndarray):
        self.words = words

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of ``hashes`` (64-bit, signed or not) may be in the set."""
        at = hashes.view(np.uint64) & np.uint64(64 * len(self.words) - 1)
        return (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def joined(self, other: HashSet) -> HashSet:
        """The union of both sets, in the memory of the larger one."""
        small, large = sorted((self.words, other.words), key=len)
        rows = large.reshape(-1, len(small))
        rows |= small
        return HashSet(large)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slices (slice, bits) of the bit array that a task's places (slice, place) make up."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        numbers, places = (batch.column(k).to_numpy() for k in (0, 1))
        for k in np.unique(numbers).tolist():
            found.setdefault(k, np.zeros(_SLICE_BITS, bool))[places[numbers == k]] = True
    for k, bits in found.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def hash_set(hashes: DataFrame) -> HashSet:
    """The set of the values of ``hashes``'s one column, which is read twice; NULLs are left out.

    Tasks set the bits, so that the driver only puts finished slices together.
    """
    value = F.col(hashes.columns[0])
    size = LEAST_BITS
    while size < min(16 * hashes.count(), MOST_BITS):
        size *= 2
    at = value.bitwiseAND(F.lit(size - 1))
    places = hashes.filter(value.isNotNull()).select(
        F.shiftright(at, 20).cast("int").alias("slice"), at.bitwiseAND(F.lit(_SLICE_BITS - 1)).cast("int").alias("place")
    )
    words = np.zeros(size // 64, np.uint64)
    part = _SLICE_BITS // 64
    for k, bits in places.repartition("slice").mapInArrow(_slices, "slice int, bits binary").toLocalIterator():
        words[k * part : (k + 1) * part] = np.frombuffer(bits, np.uint64)
    return HashSet(words)
