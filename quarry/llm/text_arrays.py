"""Words and byte patterns of many texts at once, as numpy arrays.

Tasks get texts as Arrow columns. Their bytes already lie in one buffer, so
words are found and hashed for a few megabytes of text per numpy call instead
of one Python object per word. Words are runs of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of rows of about a megabyte.

    ``bounds`` has one more entry than the run has rows. A longer text is a run
    of its own; NULL counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, chars = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    chars = np.frombuffer(chars, np.uint8) if chars is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, chars[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


@dataclass
class Words:
    """Words of a run of texts: byte spans, hashes, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    _sums: np.ndarray

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of each word; of the whole word where it is shorter."""
        return mix(self._sums[np.minimum(self.start + length, self.end)] - self._sums[self.start])


def find_words(chars: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = _SPACE) -> Words:
    """Words of a run of texts; ``gaps`` says which of the 256 byte values lie between words."""
    inside = ~gaps[chars]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(chars))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    at = np.arange(len(chars), dtype=np.int64)
    place = at - np.maximum.accumulate(np.where(opens, at, 0)) if len(chars) else at
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[chars] * _PLACE_VALUES[place & 255], out=sums[1:])
    return Words(start, end, mix(sums[end] - sums[start]), np.searchsorted(start, bounds), sums)


def gram_counts(chars: np.ndarray, bounds: np.ndarray, size: int, width: int) -> np.ndarray:
    """Occurrences of hashed runs of ``width`` bytes per text, as a (texts, size) array; ``size`` is a power of two."""
    texts = len(bounds) - 1
    if len(chars) < width:
        return np.zeros((texts, size), np.float32)
    value = np.zeros(len(chars) - width + 1, np.uint32)
    for i in range(width):
        value = value * np.uint32(0x9E3779B1) + chars[i : len(chars) - width + 1 + i]
    value *= np.uint32(0x85EBCA6B)
    bucket = (value >> np.uint32(32 - size.bit_length() + 1)).astype(np.int64)
    text = np.repeat(np.arange(texts), np.diff(bounds))[: len(bucket)]
    whole = np.arange(len(bucket)) + width <= bounds[text + 1]
    counts = np.bincount(text[whole] * size + bucket[whole], minlength=texts * size)
    return counts.reshape(texts, size).astype(np.float32)
