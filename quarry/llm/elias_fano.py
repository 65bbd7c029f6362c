"""Elias-Fano coding of non-decreasing integers, with constant-size steps to any one of them.

Each value is split: its low bits are packed side by side, its high part is a
one in a bit string at ``high + index``.  That takes about ``2 + log2(range /
count)`` bits a value.  The position of every 256th one is kept, so a lookup
scans a few bytes of the bit string instead of keeping 64-bit offsets.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
# Count of values, low bits of each, bytes of the high part.
HEAD = struct.Struct("<QBQ")


def encode(values: np.ndarray) -> bytes:
    """``values``: non-negative and in ascending order, repeats allowed."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return HEAD.pack(0, 0, 0)
    width = max(0, (int(values[-1]) // n).bit_length() - 1)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    high = np.packbits(high, bitorder="little")
    low = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    samples = places[::SAMPLE].astype("<u4" if places[-1] < 1 << 32 else "<u8")
    return b"".join([HEAD.pack(n, width | (samples.itemsize == 8) << 7, len(high)), samples.tobytes(), high.tobytes(),
                     np.packbits(low.ravel(), bitorder="little").tobytes()])


class Sequence:
    """Coded values read in place from ``data``."""

    def __init__(self, data: bytes | memoryview):
        self.n, flags, size = HEAD.unpack_from(data)
        self.width = flags & 127
        kind = np.dtype("<u8" if flags >> 7 else "<u4")
        at = HEAD.size
        self.samples = np.frombuffer(data, kind, -(-self.n // SAMPLE), at)
        at += self.samples.nbytes
        self.high = np.frombuffer(data, np.uint8, size, at)
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.width // 8), at + size)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, index: int) -> int:
        """The value at ``index``, from the nearest kept position on."""
        if not 0 <= index < self.n:
            raise IndexError(index)
        start, left = int(self.samples[index // SAMPLE]), index % SAMPLE
        byte = start // 8
        window = 64
        while True:
            bits = np.unpackbits(self.high[byte:byte + window], bitorder="little")
            bits[: start - 8 * byte] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > left:
                break
            window *= 2
        high = 8 * byte + int(ones[left]) - index
        first = index * self.width
        raw = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        return high << self.width | (raw >> first % 8) & ((1 << self.width) - 1)

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width)
        low = (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.width)) | low
