"""NumPy routines for suffix arrays, longest common prefix (LCP) arrays and merging sorted runs."""

import numpy as np

from orderloom.llm.arrays import changes
from orderloom.llm.texts import sliding_uint64

# A suffix's group id, lookahead group id and position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
MAX_TEXT_LENGTH = _POSITION_MASK

_INITIAL_DEPTH = 4
_LANE_LENGTH = 32


def build_suffix_array(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by at least the first `depth` bytes, and group ids by position.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes with
    the same first h bytes form a group, identified by its rank in the array. Sorting each group by
    the group id of the suffix h bytes ahead doubles h. Singleton groups are skipped in later
    rounds. Suffixes in the same final group are ordered by position.
    """
    length = len(text)
    if length > MAX_TEXT_LENGTH:
        raise ValueError(f"a shard of {length} bytes is longer than {MAX_TEXT_LENGTH}")
    symbols = np.zeros(length + _INITIAL_DEPTH, np.int64)
    symbols[:length] = np.frombuffer(text, np.uint8)
    symbols[:length] += 1
    keys = np.zeros(length, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys <<= 9
        keys |= symbols[shift : shift + length]

    order = np.empty(length, np.int64)
    group_ids = np.zeros(length + 1, np.int32)
    slots = positions = np.arange(length)
    sorted_depth = _INITIAL_DEPTH
    while len(slots):
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        positions = keys & _POSITION_MASK
        is_group_start = changes(keys >> _POSITION_BITS)
        ranks = np.maximum.accumulate(slots * is_group_start) + 1
        order[slots], group_ids[positions] = positions, ranks
        if sorted_depth >= depth:
            break
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        positions = positions[unsorted]
        keys = ranks[unsorted] << _POSITION_BITS | group_ids.take(
            positions + sorted_depth, mode="clip"
        )
        sorted_depth *= 2
    return order, group_ids[:length]


def build_lcp_array(
    text: bytes, order: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in `order` and its predecessor, capped at `depth` bytes.

    Follows Kasai et al., "Linear-Time Longest-Common-Prefix Computation" (2001): the LCP at text
    position i is at least the LCP at i - 1 minus one, so comparison resumes from there. The text is
    split into short lanes for vectorized processing. Suffixes in the same group are known to match
    up to `depth`; they are not ordered by content, so their LCP is not carried forward.
    """
    length = len(text)
    uint64_view = sliding_uint64(text, extra=8)
    predecessors = np.empty(length, np.int64)
    predecessors[order] = np.roll(order, 1)
    lcp = np.where(group_ids == group_ids[predecessors], depth, -1)
    lcp[order[:1]] = 0
    lower_bounds = np.zeros(length + 1, np.int64)
    for step in range(_LANE_LENGTH):
        current = step + _LANE_LENGTH * np.flatnonzero(lcp[step::_LANE_LENGTH] < 0)
        prev = predecessors[current]
        matched = lower_bounds[current]
        limit = np.minimum(depth, length - np.maximum(current, prev))
        active = np.arange(len(current))
        while len(active):
            diff = (
                uint64_view[current[active] + matched[active]]
                ^ uint64_view[prev[active] + matched[active]]
            )
            matched[active] += np.bitwise_count(~diff & (diff - np.uint64(1))) // 8
            active = active[(diff == 0) & (matched[active] < limit[active])]
        lcp[current] = np.minimum(matched, limit)
        lower_bounds[current + 1] = np.maximum(lcp[current] - 1, 0)
    return lcp[order]


type Run = tuple[np.ndarray, np.ndarray]


def merge_runs(runs: list[Run]) -> Run:
    """Merge sorted runs of distinct, labeled strings, keeping the smallest label for each string."""
    if len(runs) == 1:
        return runs[0]
    halves = merge_runs(runs[: len(runs) // 2]), merge_runs(runs[len(runs) // 2 :])
    (small, small_labels), (large, large_labels) = sorted(
        halves, key=lambda run: len(run[0])
    )
    indices = np.searchsorted(large, small)
    is_duplicate = large.take(indices, mode="clip") == small
    labels = large_labels.copy()
    np.minimum.at(labels, indices[is_duplicate], small_labels[is_duplicate])
    new = np.flatnonzero(~is_duplicate)
    return np.insert(large, indices[new], small[new]), np.insert(
        labels, indices[new], small_labels[new]
    )
