"""Elias-Fano coding of sorted integers with direct access."""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256


class EliasFano:
    """A non-decreasing list of integers of 0 or more, in about 2 + log2(max/n) bits each.

    The low bits of each value are packed side by side. The high bits are
    written in unary: value i sets bit ``high + i``. The place of every 256th
    set bit is kept, so that any one value is found near a known place.
    """

    HEAD = struct.Struct("<QBQQQ")

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.width, self.low, self.high, self.samples = n, width, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        v = np.asarray(values, np.uint64)
        top, n = (int(v[-1]) if len(v) else 0), len(v)
        width = max(0, (top // n).bit_length() - 1) if n else 0
        bits = (v[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (v >> np.uint64(width)).astype(np.int64) + np.arange(n)
        unary = np.zeros((top >> width) + n + 1, np.uint8)
        unary[ones] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(unary, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def _low(self, first: int, count: int) -> np.ndarray:
        begin = first * self.width
        bits = np.unpackbits(self.low[begin // 8:(begin + count * self.width + 7) // 8], bitorder="little")
        bits = bits[begin % 8:begin % 8 + count * self.width].reshape(count, self.width).astype(np.uint64)
        return (bits << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def values(self, first: int, count: int) -> np.ndarray:
        """``count`` values from value ``first`` on, read from between the nearest kept places."""
        if not count:
            return np.zeros(0, np.int64)
        before, beyond = first // SAMPLE, (first + count - 1) // SAMPLE + 1
        begin = int(self.samples[before])
        end = int(self.samples[beyond]) if beyond < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8:end // 8 + 1], bitorder="little")[begin % 8:]
        ones = begin + np.flatnonzero(bits)[first % SAMPLE:first % SAMPLE + count]
        high = (ones - np.arange(first, first + count)).astype(np.uint64)
        return ((high << np.uint64(self.width)) | self._low(first, count)).astype(np.int64)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        return int(self.values(i, 1)[0])

    def to_bytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        return self.HEAD.pack(self.n, self.width, *map(len, parts)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The list at the start of ``data``, and the number of bytes it takes."""
        n, width, *sizes = cls.HEAD.unpack_from(data)
        at, parts = cls.HEAD.size, []
        for size, kind in zip(sizes, ("u1", "u1", "<u4"), strict=True):
            parts.append(np.frombuffer(data[at:at + size], kind))
            at += size
        return cls(n, width, *parts), at
