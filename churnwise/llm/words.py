"""Word boundaries and word hashes of Arrow text columns, without a Python object per word.

Texts are read as one byte buffer. A span's hash is a polynomial over its bytes
modulo 2**64, taken from a running sum, so millions of words take a few NumPy
passes. Sums run over blocks that fit the processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

#: Every ASCII character but letters and digits: splits texts into bare words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty), and where each text starts (one more entry ends the last)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + _BLOCK, side="right"))
        if j == i:  # one span longer than a block
            out[i] = xxhash.xxh64_intdigest(data[first:ends[i]].tobytes())
            i += 1
            continue
        block = data[first:ends[j - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _UP[:len(block)], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[e] - sums[s]) * _DOWN[s])
        i = j
    return out


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes, by position of its first byte."""
    out = np.empty(max(len(data) - length + 1, 0), np.uint64)
    step = _BLOCK - length
    for i in range(0, len(out), step):
        block = data[i:i + _BLOCK]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _UP[:len(block)], out=sums[1:])
        n = min(step, len(out) - i)
        out[i:i + n] = mix((sums[length:length + n] - sums[:n]) * _DOWN[:n])
    return out


def bounded_batches(batches: Iterator[pa.RecordBatch], most_bytes: int, text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most so many bytes of text, unless one text is longer."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = max(int(np.searchsorted(total, before + most_bytes, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of several texts: byte spans, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def hash_words(texts: pa.Array, breaks: np.ndarray = WHITESPACE) -> Words:
    """Split texts at the bytes that ``breaks`` marks and hash each word."""
    data, bounds = text_bytes(texts)
    inside = ~breaks[data]
    # A word begins where a text or a break comes before it, and ends likewise.
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = bounds[:-1][np.diff(bounds) > 0]
    begins[full] = inside[full]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), span_hashes(data, starts, ends))


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by position of its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k:k + n]
    return mix(out)


def within_texts(first: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words of the concatenated texts, whether one text holds all of it."""
    n = int(first[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    ok = np.ones(n, bool)
    for k in range(1, length):
        cut = first[1:-1] - k
        ok[cut[(cut >= 0) & (cut < n)]] = False
    return ok
