"""Words of whole Arrow text columns, as flat numpy arrays.

A word is a run of bytes other than the space and the controls 0x09 to 0x0D.
All documents of a batch are handled together, so the cost per word is a few
vector operations and no Python object is made for a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Base of the byte polynomial (odd, so it has an inverse modulo 2**64).
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of a batch; those of document ``i`` are ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the texts' UTF-8 bytes, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # first word of each document, and the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's offset in them; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """Locate the words of every text; ``lower`` turns A-Z into a-z first.

    ``separators`` flags the bytes that are no part of a word.
    """
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[bounds] = False  # a word never spans two texts
    starts = np.flatnonzero(inside & ~before)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    after = ~inside | cut
    ends = np.flatnonzero(after[1:] & inside[:-1]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word that depends on its bytes alone."""
    n = len(words.data)
    if not n:
        return np.zeros(0, np.uint64)
    powers = np.full(n, BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    # Bytes count from 1, so that a zero byte still changes the hash.
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    inverse = np.full(n, BASE_INVERSE, np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mix((sums[words.ends] - sums[words.starts]) * inverse[words.starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` items, by first item; runs may span documents."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + hashes[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, most: int = 2 << 20):
    """Cut a batch into slices of about ``most`` bytes of text, so that the
    arrays made for one slice stay small; a longer text stands alone."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end
