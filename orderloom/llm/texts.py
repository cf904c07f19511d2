"""Text batches stored in one UTF-8 buffer to avoid creating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    mix_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts concatenated in `data`; text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> str:
        start = self.offsets[index]
        end = self.offsets[index + 1]
        return self.data[start:end].decode(errors="replace")

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_values`."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(bytearray(self.data.translate(lookup_table)), bool)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of runs of True in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask > continues_run[:-1]),
            np.flatnonzero(mask > continues_run[1:]) + 1,
        )

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte `positions` in each text. Positions must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def cut(self, boundaries: np.ndarray) -> pa.LargeBinaryArray:
        """Return zero-copy slices of the buffer between consecutive ascending `boundaries`."""
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

    def take(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Copy the byte ranges given by `starts` and `lengths` into a binary array."""
        spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return span_hashes(self.data, self.offsets[:-1], self.offsets[1:])


def sliding_uint64(data: bytes, extra: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end of `data`."""
    return np.ndarray(
        len(data) + extra + 1, "<u8", data + bytes(extra + 8), strides=(1,)
    )


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `data[start:end]`, computed over all of its bytes."""
    uint64_view = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix_hashes(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span = long_spans[lengths_to_run_ids(block_counts)]
    block = concat_ranges(1, block_counts)
    offsets = starts[span] + 8 * block
    tail_hashes = mix_hashes(
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span] - offsets, 8)]
    ) + block.view(np.uint64)
    hashes[long_spans] += np.add.reduceat(
        mix_hashes(tail_hashes), lengths_to_offsets(block_counts)[:-1]
    )
    return mix_hashes(hashes)


def hash_whitespace_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the token hashes and the token count per text.

    ASCII letters are lowercased before hashing.
    """
    texts = Texts.of(column)
    starts, ends = texts.runs(~texts.among(b" \t\n\v\f\r"))
    return span_hashes(texts.data.lower(), starts, ends), texts.count_per_text(starts)
