"""NumPy helpers for hashing and for ragged arrays stored as concatenated runs."""

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    bits = values.astype(np.uint64)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits


def combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    hashes = np.full(columns[0].shape, len(columns), np.uint64)
    for column in columns:
        hashes *= _ODD_MULTIPLIER
        hashes += column
    return mix_hashes(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    return combine_hashes(
        [padded[shift : shift + len(hashes)] for shift in range(width)]
    )


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return stable sort indices, about twice as fast as `argsort` for uniform hashes.

    Sorting values is faster than sorting indices, so each index is packed into its hash's low bits.
    The second sort only has to reorder the few pairs whose high bits collide.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))
