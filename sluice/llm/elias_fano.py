"""Non-decreasing integers in near-minimal space (Elias-Fano).

Each value's low bits stand in one packed array. Its high part ``h`` is a one
at place ``h + i`` of a bitmap, ``i`` being its rank. The place of every
256th one is kept, so that a single value is found without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_EVERY = 256
_HEAD = struct.Struct("<QqQBQQ")


class EliasFano:
    """A sequence of 64-bit integers, each at least as large as the one before."""

    def __init__(self, count: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.count, self.base, self.low_bits = count, base, low_bits
        self.low, self.high, self.places = low, high, places

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        if not n:
            empty = np.zeros(0, np.uint8)
            return cls(0, 0, 0, empty, empty, np.zeros(0, np.uint64))
        base = int(values[0])
        gaps = values.astype(np.uint64) - np.uint64(base % (1 << 64))
        low_bits = max(0, (int(gaps[-1]) // n).bit_length() - 1)
        ones = (gaps >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        bitmap = np.zeros(int(ones[-1]) + 1, np.uint8)
        bitmap[ones] = 1
        low = np.empty((n, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
        return cls(
            n,
            base,
            low_bits,
            np.packbits(low.ravel(), bitorder="little"),
            np.packbits(bitmap, bitorder="little"),
            ones[::_EVERY].copy(),
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """Value ``i``, from the bitmap between two kept places and its own low bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place, left = int(self.places[i // _EVERY]), i % _EVERY
        byte = place // 8
        bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")[place % 8 :]
        while (found := int(bits.sum())) <= left:
            left -= found
            byte = byte + 64
            place = byte * 8
            bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        high = place + int(np.flatnonzero(bits)[left]) - i
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        low = (packed >> first % 8) & ((1 << self.low_bits) - 1)
        return self.base + (high << self.low_bits) + low

    def decode(self) -> np.ndarray:
        """All values."""
        if not self.count:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64)
        gaps = (ones - np.arange(self.count, dtype=np.uint64)) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        for bit, column in enumerate(bits.reshape(self.count, self.low_bits).T):
            gaps |= column.astype(np.uint64) << np.uint64(bit)
        return (gaps + np.uint64(self.base % (1 << 64))).astype(np.int64)

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.count, self.base, len(self.places), self.low_bits, len(self.low), len(self.high))
        return head + self.places.astype("<u8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, base, places, low_bits, low, high = _HEAD.unpack_from(data)
        at = _HEAD.size
        kept = np.frombuffer(data, "<u8", places, at)
        at += 8 * places
        return cls(
            count,
            base,
            low_bits,
            np.frombuffer(data, np.uint8, low, at),
            np.frombuffer(data, np.uint8, high, at + low),
            kept,
        )

    @property
    def size(self) -> int:
        """Bytes that :meth:`to_bytes` takes."""
        return _HEAD.size + 8 * len(self.places) + len(self.low) + len(self.high)
