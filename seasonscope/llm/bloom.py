"""Find hashes that occur more than once with two Bloom filters.

Only 8-byte hashes are dealt out, by their leading bits.  A task streams its
hashes through a filter of those seen before, which never leaves it; there are
more such filters, not larger ones, as the input grows.  Hashes found there are
stored, and a second filter is built of them alone.  That one names every
repeated hash and, rarely, another one.  Its size follows the number of
repeated hashes and has a fixed limit, so it may be broadcast: beyond some 50
million repeated hashes more are named than needed, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.store import stored
from seasonscope.llm.words import mix

#: The second filter has a part for each value of so many leading bits.
SEGMENT_BITS = 8
#: Limit of the second filter: 2**29 bits are 64 MB.
MAX_BITS = 1 << 29
BITS_PER_HASH = 16
#: Hashes, about, that one filter of seen hashes takes.
SEEN_HASHES = 1 << 20
PROBES = 4


def _places(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    first, step = mix(hashes), mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)) | np.uint64(1)
    for k in range(PROBES):
        yield ((first + np.uint64(k) * step) & np.uint64(bits - 1)).astype(np.int64)


def _holds(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), dtype=bool)
    for p in _places(hashes, len(filled) * 8):
        found &= (filled[p >> 3] >> (p & 7).astype(np.uint8)) & 1 == 1
    return found


def _add(filled: np.ndarray, hashes: np.ndarray) -> None:
    for p in _places(hashes, len(filled) * 8):
        np.bitwise_or.at(filled, p >> 3, np.left_shift(1, p & 7).astype(np.uint8))


def merge_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(hash, more)``: each hash once a batch, ``more`` if it came again."""
    for batch in batches:
        values, counts = np.unique(batch.column("hash").to_numpy(zero_copy_only=False), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts > 1)], ["hash", "more"])


class RepeatedHashes:
    """Answers whether a hash may occur more than once in the corpus."""

    def __init__(self, segments: dict[int, bytes], bits: int):
        self.filled = np.zeros((1 << SEGMENT_BITS, bits // 8), dtype=np.uint8)
        for k, data in segments.items():
            self.filled[k] = np.frombuffer(data, dtype=np.uint8)

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """A flag per signed or unsigned 64-bit hash."""
        hashes = hashes.view(np.uint64)
        bits = self.filled.shape[1] * 8
        segment = _leading(hashes, SEGMENT_BITS)
        found = np.ones(len(hashes), dtype=bool)
        for p in _places(hashes, bits):
            found &= (self.filled[segment, p >> 3] >> (p & 7).astype(np.uint8)) & 1 == 1
        return found


def _leading(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _bits_for(hashes: int) -> int:
    """A power of two with room for so many hashes."""
    return 1 << max(10, (BITS_PER_HASH * hashes).bit_length())


def find_repeats(hashes: DataFrame, expected: int) -> DataFrame:
    """Every hash that occurs again, as a stored table, from ``(hash, more)`` rows."""
    parts = max(SEGMENT_BITS, (expected // SEEN_HASHES).bit_length())
    bits = _bits_for(max(1, expected) >> parts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column("hash").to_numpy(zero_copy_only=False).view(np.uint64)
            more = batch.column("more").to_numpy(zero_copy_only=False)
            values, first, counts = np.unique(values, return_index=True, return_counts=True)
            again = more[first] | (counts > 1)
            part = _leading(values, parts)
            for k in np.unique(part).tolist():
                own = part == k
                filled = seen.setdefault(k, np.zeros(bits // 8, np.uint8))
                again[own] |= _holds(filled, values[own])
                _add(filled, values[own])
            yield pa.RecordBatch.from_arrays([pa.array(values[again].view(np.int64))], ["hash"])

    dealt = hashes.repartition(1 << parts, F.shiftrightunsigned("hash", 64 - parts))
    return stored(dealt.mapInArrow(find, "hash long"), "repeated-hashes")


def repeated_hashes(hashes: DataFrame, expected: int) -> RepeatedHashes:
    """Filter of the hashes that occur again, from ``(hash, more)`` rows.

    ``expected`` is about the number of hashes; it sets the number of filters
    of seen hashes.
    """
    found = find_repeats(hashes, expected)
    bits = min(_bits_for(found.count() >> SEGMENT_BITS), MAX_BITS >> SEGMENT_BITS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column("hash").to_numpy(zero_copy_only=False).view(np.uint64)
            segment = _leading(values, SEGMENT_BITS)
            for k in np.unique(segment).tolist():
                _add(segments.setdefault(k, np.zeros(bits // 8, np.uint8)), values[segment == k])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(segments), pa.int32()), pa.array([x.tobytes() for x in segments.values()], pa.binary())],
            ["segment", "data"],
        )

    # All parts together are small, so a task may build many.
    dealt = found.repartition(F.shiftrightunsigned("hash", 64 - SEGMENT_BITS))
    rows = dealt.mapInArrow(build, "segment int, data binary").collect()
    return RepeatedHashes({r.segment: bytes(r.data) for r in rows}, bits)
