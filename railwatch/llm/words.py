"""Word hashing over whole Arrow text columns.

The text operators compare words by 64-bit hashes. Hashing every word in
Python one at a time would dominate their cost, so the bytes of many texts are
hashed in one pass of array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a single longer text is still taken whole.
CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _random_odd(first: int, count: int) -> np.ndarray:
    counter = np.arange(first, first + count, dtype=np.uint64)
    return mix(counter * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)


_BYTE = _random_odd(1 << 40, 256)
_BYTE[_SPACE] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _random_odd(0, 4096)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each text starts (one more entry at the end).

    Null texts count as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a run of texts: ``hashes``, byte range ``begin``..``end``, and the first word of each text in ``first``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        global _PLACE
        inside = ~_SPACE[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        at = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[at] = inside[at]
        self.begin = np.flatnonzero(opens)
        self.first = np.searchsorted(self.begin, offsets)
        if len(self.begin) == 0:
            self.end, self.hashes = self.begin, np.zeros(0, np.uint64)
            return
        lengths = np.diff(np.append(self.begin, len(data)))
        if lengths.max() > len(_PLACE):
            _PLACE = _random_odd(0, int(lengths.max()) * 2)
        place = np.arange(self.begin[0], len(data)) - np.repeat(self.begin, lengths)
        values = (_BYTE_LOWER if lower else _BYTE)[data[self.begin[0] :]] * _PLACE[place]
        self.hashes = mix(np.add.reduceat(values, self.begin - self.begin[0]))
        self.end = self.begin + np.add.reduceat(inside[self.begin[0] :].astype(np.int64), self.begin - self.begin[0])


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """Yield ``(start, stop, data, words)`` for runs of rows ``start``..``stop`` of about CHUNK_BYTES each.

    ``lower`` treats A-Z as a-z.
    """
    data, offsets = text_bytes(column)
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1)
        part = data[offsets[start] : offsets[stop]]
        yield start, stop, part, Words(part, offsets[start : stop + 1] - offsets[start], lower)
        start = stop


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the index of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, weight in enumerate(_random_odd(1 << 41, size)):
        total += words.hashes[k : k + n] * weight
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(total[at]), at


def to_planes(values: np.ndarray) -> bytes:
    """Bytes of ``values`` by significance; the upper ones of sorted values compress to nearly nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(planes: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(dtype)[:, 0] if planes else np.zeros(0, dtype)
