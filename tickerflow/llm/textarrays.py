"""Whole texts as numpy arrays: byte buffers, word boundaries and hashes of words and substrings.

Operators that must look at every byte or word of a corpus run these helpers inside Arrow-batched
tasks. A batch's texts lie behind each other in one byte buffer, so one numpy call serves thousands
of short texts. Hashes depend on content alone and agree between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values: every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))
#: The same with A-Z valued as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
#: Bytes that part words: space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << n.bit_length()
        have = np.full(size, base, U64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=U64)
    return have[:n]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each piece holds about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and the n + 1 offsets of the texts in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class Hasher:
    """Hashes of any substrings of one byte buffer, from one running polynomial sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(values[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * _power(_BASE_INVERSE, len(self.sums))[starts]
        return mix(raw + (ends - starts).astype(U64))

    def every(self, length: int) -> np.ndarray:
        """The hash of the substring of this length at each position where one fits."""
        n = max(0, len(self.sums) - length)
        raw = (self.sums[length : length + n] - self.sums[:n]) * _power(_BASE_INVERSE, n)
        return mix(raw + U64(length))


#: Bytes as they are, but ASCII characters other than letters and digits as spaces.
WITHOUT_SIGNS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 offsets of the texts in the list of words."""
    inside = ~IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside & (np.concatenate(([True], ~inside[:-1])) | first[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word with A-Z lower-cased, and the texts' n + 1 offsets among the words."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    starts, ends, at = word_spans(data, offsets)
    return Hasher(data, FOLDED_VALUES)(starts, ends), at


def per_text(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty=0) -> np.ndarray:
    """``ufunc`` reduced over each text's values; ``empty`` where a text has none."""
    out = np.full((len(offsets) - 1, *values.shape[1:]), empty, values.dtype)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = ufunc.reduceat(values, offsets[:-1][full], axis=0)
    return out


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each value, the index of the text that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_long(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(x).view(np.int64)
