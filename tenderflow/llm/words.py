"""Word hashes of whole Arrow string columns, computed on their bytes with numpy.

A word is a run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D). UTF-8 never uses their bytes inside another
character, so splitting bytes equals splitting text. Every word gets a 64-bit
hash; two texts give equal hashes exactly when their words are equal, up to
collisions with a chance of about n*n / 2**65 for n distinct words.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text that are hashed at once; bounds the working arrays, not the texts.
BLOCK_BYTES = 4_000_000
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so nothing collides here)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of string arrays; ``lower`` folds A-Z to a-z first."""

    def __init__(self, lower: bool = True):
        codes = np.arange(256)
        if lower:
            codes[65:91] += 32
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.values = mix(codes.astype(np.uint64) + np.uint64(1))
        self.values[self.space] = 0
        self.up = self.down = np.zeros(0, np.uint64)

    def spans(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end byte of every word of the texts between ``bounds``."""
        word = ~self.space[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        first = word.copy()
        first[1:] &= ~word[:-1] | cut[1:-1]
        last = word
        last[:-1] &= ~word[1:] | cut[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def hash_spans(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(data) > len(self.up):
            self.up = _powers(_ODD, len(data))
            self.down = _powers(pow(_ODD, -1, 2**64), len(data))
        sums = np.add.reduceat(self.values[data] * self.up[:len(data)], starts)
        return mix(sums * self.down[starts])

    def __call__(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one more at the end)."""
        hashes, counts = [], [np.zeros(1, np.int64)]
        for data, bounds in text_blocks(texts):
            starts, _ = self.spans(data, bounds)
            hashes.append(self.hash_spans(data, starts))
            counts.append(np.diff(np.searchsorted(starts, bounds)))
        return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.cumsum(np.concatenate(counts))


def text_blocks(texts, block_bytes: int = BLOCK_BYTES):
    """Yield (bytes, bounds) of consecutive whole texts; nulls count as empty."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
            yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on (``size - 1`` fewer than there are words)."""
    out = hashes[:max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_ODD) + hashes[k:k + len(out)])
    return out


def pack_planes(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as byte planes: the high planes hardly change, so codecs shrink them."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_planes(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class WordTable:
    """Remembers, within a task, what was computed for each distinct word.

    ``compute`` takes a list of words (bytes) and returns an array with a row for each.
    Forgets everything beyond ``limit`` words, so memory stays bounded.
    """

    def __init__(self, compute, limit: int = 600_000):
        self.compute, self.limit = compute, limit
        self.keys, self.rows = np.zeros(0, np.uint64), None

    def __call__(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Rows of the distinct words, sorted by hash, and which of them each word is."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.limit:
            self.keys, self.rows = np.zeros(0, np.uint64), None
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != distinct
        if new.any():
            raw = data.tobytes()
            found = self.compute([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            keys = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(keys, kind="stable")
            self.keys = keys[order]
            self.rows = (found if self.rows is None else np.concatenate([self.rows, found]))[order]
            at = np.searchsorted(self.keys, distinct)
        return self.rows[at], inverse
