"""Words and word windows of whole Arrow batches of texts, as numpy arrays.

Texts are handled as UTF-8 bytes laid end to end, so one array operation covers
hundreds of documents and no Python code runs per word. Work goes in chunks of
about ``CHUNK_BYTES``, which bounds the temporary arrays; a longer text is a
chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 14
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: tuple[np.ndarray, np.ndarray] | None = None

# What a byte becomes when A-Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes of words between ASCII white space (space and 0x09-0x0D).
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[32, *range(9, 14)]] = False
# Bytes of words of lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive rows, about CHUNK_BYTES at a time."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + CHUNK_ROWS, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a finalizer of xor-shifts and products)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < size:
        table = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            table.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (table[0], table[1])
    return _powers


@dataclass
class Words:
    """Words of a chunk: byte spans, 64-bit hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # n + 1 positions into the words, one for each text and the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Words at which ``size`` consecutive words of one text begin."""
        last = np.repeat(self.first[1:], self.counts) - size
        return np.flatnonzero(np.arange(len(self.starts)) <= last)

    def window_hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """64-bit hashes of the ``size`` words that begin at each position."""
        total = np.full(len(at), size, np.uint64)
        for k in range(size):
            total = total * _STEP + self.hashes[at + k]
        return mix(total)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans.

    A span's hash is its value as a polynomial modulo 2**64, taken from running
    sums over the chunk, and mixed.
    """
    powers, inverses = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Words of the bytes that ``is_word`` marks, never across two texts."""
    inside = np.zeros(len(data) + 1, bool)
    np.take(is_word, data, out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:]
    starts = np.flatnonzero(starts)
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge[1:])) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))
