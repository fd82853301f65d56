"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Each value is split in two. Its low ``log2(largest / count)`` bits are stored verbatim. The high
bits are stored in unary: value ``i`` sets bit ``high + i`` of a bit vector, costing two to three
bits per value. Decoding finds the ``i``-th set bit (a select query). The position of every 256th
set bit is indexed to keep the scan short (Vigna, "Quasi-succinct indices", WSDM 2013).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_STEP = 256
# Value count, bit width of the low parts, and number of 64-bit words in the high bit vector.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of up to a billion unsigned 64-bit values."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence. Duplicate values are allowed."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Values must not decrease")
        low_width = max(
            (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), 1, low_width, "little"
        )
        set_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            count
        )
        high_bits = np.zeros((set_positions.max(initial=0) // 64 + 1) * 64, bool)
        high_bits[set_positions] = True
        low, high = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            count,
            low_width,
            low,
            high.view("<u8"),
            set_positions[::_SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise one sequence written by :meth:`to_bytes`."""
        count, low_width, num_words = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = np.frombuffer(stream.read(-(-count * low_width // 8)), np.uint8)
        high = np.frombuffer(stream.read(8 * num_words), "<u8")
        samples = np.frombuffer(stream.read(4 * -(-count // _SAMPLE_STEP)), "<u4")
        return cls(count, low_width, low, high, samples)

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, high bits and select samples, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        values = (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_width
        )
        for bit in range(self.low_width):
            offsets = indices * self.low_width + bit
            values |= (self.low[offsets >> 3] >> (offsets & 7) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Find the position of the ``i``-th set bit for each index, scanning from its sample."""
        word_indices, bit_offsets = np.divmod(
            self.samples[indices // _SAMPLE_STEP].astype(int), 64
        )
        words = self.high[word_indices] & (
            ~np.uint64(0) << bit_offsets.astype(np.uint64)
        )
        remaining = indices % _SAMPLE_STEP
        active = np.arange(len(indices))
        while len(
            active := active[remaining[active] >= np.bitwise_count(words[active])]
        ):
            remaining[active] -= np.bitwise_count(words[active])
            word_indices[active] += 1
            words[active] = self.high[word_indices[active]]
        bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), 1, bitorder="little")
        return 64 * word_indices + (bits.cumsum(1, np.uint8) <= remaining[:, None]).sum(
            1
        )
