"""Read-only tables mapping 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

A table is sharded by hash range. Within a shard, the next bits of a hash index a directory of slots
with about eight entries each. Only the low bits of each hash are stored, sorted within the slot.
Most entries share the same few rows of counts, so rows are dictionary-encoded: each distinct row is
stored once and entries hold its code. An n-gram then takes about six bytes.

Each shard is small enough to build in memory, so a large table has thousands. Shards are assigned
round-robin to a bounded number of files, and a lookup searches all shards of a file at once.
"""

from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    combine_hashes,
    find_equal_runs,
    mix_hashes,
    lengths_to_offsets,
)
from orderloom.llm.files import mapped
from orderloom.llm.parcels import hash_to_bucket

_ENTRIES_PER_SLOT = 8
_LOW_BYTE_MASKS = (1 << 8 * np.arange(5)) - 1
# Each memory-mapped file holds a file descriptor, and the per-process limit is commonly 1,024.
_open_file = lru_cache(maxsize=768)(mapped)


class Shard(NamedTuple):
    """Shard metadata: entry count, dictionary code width and the byte offset of each array."""

    entries: int = 0
    code_bytes: int = 0
    directory: int = 0
    keys: int = 0
    codes: int = 0
    rows: int = 0


def write_shard(
    file: pa.NativeFile,
    hashes: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    key_bytes: int,
) -> Shard:
    """Append one shard's distinct `hashes` and their `counts`, shaped (columns, entries).

    With four-byte keys, the false positive rate for a missing hash is about 1 in 500 million.
    """
    num_slots = len(hashes) // _ENTRIES_PER_SLOT + 1
    slot = _hash_to_slot(hashes, num_shards, num_slots)
    keys = hashes.astype(f"u{key_bytes}")
    order = np.argsort(slot << 32 | keys if key_bytes == 4 else keys)
    rows = pa.array(
        combine_hashes([mix_hashes(column) for column in counts])
    ).dictionary_encode()
    codes = rows.indices.to_numpy()
    distinct_rows = np.zeros((len(rows.dictionary), len(counts)), np.uint64)
    distinct_rows[codes] = counts.T
    directory = lengths_to_offsets(np.bincount(slot, minlength=num_slots)).astype(
        np.uint32
    )
    codes = codes[order].astype(np.min_scalar_type(len(distinct_rows)))
    offsets = []
    for array in (directory, keys[order], codes, distinct_rows.ravel()):
        offsets.append(file.tell())
        file.write(np.ascontiguousarray(array, f"<u{array.itemsize}"))
        file.write(bytes(-array.nbytes % 8))
    return Shard(len(hashes), codes.itemsize, *offsets)


@dataclass(frozen=True)
class HashTable:
    """A sharded table. Shard n is in `files[n % len(files)]`, which is None for an empty file."""

    folder: str
    columns: int
    key_bytes: int
    files: tuple[str | None, ...]
    shards: tuple[Shard, ...]

    def __len__(self) -> int:
        return int(self._layout.entries.sum())

    @cached_property
    def _layout(self) -> Shard:
        """Shard metadata in columnar form, with one array per field."""
        return Shard(*np.array(self.shards).T.copy())

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's global entry index and counts, or -1 and zeros if it is missing."""
        entry_indices = np.full(len(hashes), -1)
        # NumPy copies a row faster when it is a single opaque item.
        rows = np.zeros(len(hashes), f"V{8 * self.columns}")
        shard_ids = hash_to_bucket(hashes, len(self.shards))
        shard_to_file = np.arange(len(self.shards)) % len(self.files)
        file_ids = shard_to_file.astype(np.min_scalar_type(len(self.files)))[shard_ids]
        order = np.argsort(file_ids, kind="stable")
        shard_offsets = lengths_to_offsets(self._layout.entries)
        for start, length in zip(*find_equal_runs(file_ids[order]), strict=True):
            query_indices = order[start : start + length]
            if name := self.files[file_ids[query_indices[0]]]:
                data = _open_file(self.folder, name)
                hits, shard, entry = self._search(data, hashes[query_indices])
                entry_indices[query_indices[hits]] = shard_offsets[shard] + entry
                rows.put(query_indices[hits], self._rows(data, shard, entry))
        return entry_indices, rows.view("<i8").reshape(-1, self.columns).T

    def _search(self, data: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Binary search all hashes' slots at once. Return each hit's index, shard and entry."""
        layout = self._layout
        shard = hash_to_bucket(hashes, len(self.shards))
        directory = data.view("<u4")
        keys = data.view(f"<u{self.key_bytes}")
        num_entries = layout.entries[shard]
        base = layout.keys[shard] // self.key_bytes
        slot = _hash_to_slot(
            hashes, len(self.shards), num_entries // _ENTRIES_PER_SLOT + 1
        )
        slot += layout.directory[shard] >> 2
        pos = base + directory.take(slot)
        last = base + directory.take(slot + 1) - 1
        is_nonempty = (pos <= last) & (num_entries > 0)
        query_keys = hashes.astype(keys.dtype)
        for bit in reversed(range(int((last - pos).max()).bit_length())):
            probe = np.minimum(pos + (1 << bit), last)
            pos += (probe - pos) * (keys.take(probe) <= query_keys)
        hits = np.flatnonzero(is_nonempty & (keys.take(pos) == query_keys))
        return hits, shard[hits], (pos - base)[hits]

    def _rows(
        self, data: np.ndarray, shard: np.ndarray, entry: np.ndarray
    ) -> np.ndarray:
        layout = self._layout
        code_bytes = self._layout.code_bytes[shard]
        uint32_view = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
        codes = (
            uint32_view[layout.codes[shard] + entry * code_bytes]
            & _LOW_BYTE_MASKS[code_bytes]
        )
        count = len(data) // 8 - self.columns + 1
        rows = np.ndarray(count, f"V{8 * self.columns}", data, strides=(8,))
        return rows[(layout.rows[shard] >> 3) + codes * self.columns]


def _hash_to_slot(
    hashes: np.ndarray, num_shards: int, num_slots: np.ndarray | int
) -> np.ndarray:
    position_in_shard = (hashes >> np.uint64(32)) * np.uint64(num_shards) << np.uint64(
        32
    )
    return hash_to_bucket(position_in_shard, num_slots)
