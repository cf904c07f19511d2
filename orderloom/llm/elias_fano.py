"""Elias-Fano encoding of sorted integers, with random access.

Encoding n values up to u takes about 2 + log2(u / n) bits per value. The low bits are stored
verbatim. The high bits h of the i-th value set bit h + i of a bit vector, so decoding is a select
query for the i-th set bit. Sampled bit positions speed up that query.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

SELECT_STEP = 128


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. `shape` is (count, low-bit width); see the module docs for the rest."""

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, non-decreasing array of unsigned integers."""
        values, count = values.astype(np.uint64), len(values)
        width = max((int(values[-1]) // count).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )
        positions = (values >> np.uint64(width)).view(np.int64) + np.arange(count)
        high = np.zeros(positions[-1] + 1, np.uint8)
        high[positions] = 1
        samples = positions[::SELECT_STEP].astype(np.min_scalar_type(positions[-1]))
        shape = np.array([count, width], np.uint64)
        return cls(
            shape, _pack_bits(bits[:, :width].ravel()), _pack_bits(high), samples
        )

    def arrays(self) -> list[np.ndarray]:
        return [self.shape, self.low, self.high, self.samples]

    def __len__(self) -> int:
        return int(self.shape[0])

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < len(self):
            raise IndexError(index)
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at `indices`."""
        width = self.shape[1]
        word, shift = np.divmod(indices.astype(np.uint64) * width, np.uint64(64))
        low = (
            self.low[word] >> shift
            | self.low[word + 1] << np.uint64(1) << np.uint64(63) - shift
        )
        high = (self._select(indices) - indices).astype(np.uint64)
        return high << width | low & (np.uint64(1) << width) - np.uint64(1)

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Locate the i-th set bit: scan words from a sample, then binary search within the word."""
        sample, to_skip = np.divmod(indices, SELECT_STEP)
        word, bit_offset = np.divmod(
            self.samples[sample].astype(np.uint64), np.uint64(64)
        )
        bits = self.high[word] >> bit_offset << bit_offset
        active = np.arange(len(indices))
        while len(active := active[np.bitwise_count(bits[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(bits[active])
            word[active] += 1
            bits[active] = self.high[word[active]]
        position = 64 * word.view(np.int64)
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip -= in_upper_half * lower_popcount
            position += in_upper_half * half_width
            bits[in_upper_half] >>= np.uint64(half_width)
        return position


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with trailing padding so that a read can span two words."""
    data = np.packbits(bits, bitorder="little").tobytes()
    return np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")
