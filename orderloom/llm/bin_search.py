"""Bin packing with best-fit decreasing, followed by a local search to reduce the bin count.

The search increases the sum of squared bin loads, which makes some bins fuller and others lighter
until a bin is empty (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002).
Each move involves two underfull bins: a single-item transfer, a one-for-one swap, or a two-for-one
swap in either direction.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np

from orderloom.llm.arrays import lengths_to_run_ids

type Bin = list[int]


def assign_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index. Sizes must be between 1 and `capacity`."""
    bins = improve_packing(best_fit_decreasing(sizes, capacity), capacity)
    packed_sizes = np.array([size for items in bins for size in items])
    bin_ids = lengths_to_run_ids(np.array([len(items) for items in bins], np.int64))
    assignments = np.empty(len(sizes), np.int64)
    assignments[np.argsort(sizes, kind="stable")] = bin_ids[
        np.argsort(packed_sizes, kind="stable")
    ]
    return assignments


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough residual capacity."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residuals: list[int] = []
    for size in np.sort(sizes)[::-1].tolist():
        if (index := bisect_left(residuals, size)) == len(residuals):
            residual, items = capacity, []
            bins.append(items)
        else:
            residual = residuals[index]
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        items.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(items)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Try to empty underfull bins, lightest first, until a local optimum or the lower bound."""
    min_bins = lower_bound(
        np.array([size for items in bins for size in items], np.int64), capacity
    )
    while len(bins) > min_bins:
        underfull = sorted((items for items in bins if sum(items) < capacity), key=sum)
        search = _LocalSearch(underfull, capacity)
        num_exchanges = 0
        for donor in range(len(underfull)):
            while search.exchange(donor):
                num_exchanges += 1
        if not num_exchanges:
            break
        bins = [items for items in bins if items]
    return bins


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute Martello and Toth's L2 lower bound on the number of bins.

    Small items at or above each size threshold must fit beside the large items or use extra bins.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    is_small = 2 * size <= capacity
    large_item_residuals = np.where(2 * size < capacity, counts[::-1] * size, 0)
    excess = np.cumsum((counts * size * is_small - large_item_residuals)[::-1]).max()
    return int(counts[~is_small].sum() - (-excess // capacity))


class _LocalSearch:
    """Local search that exchanges items between underfull bins, modifying them in place.

    `_growth[k - 1, t, b]` is the maximum load increase for bin b when it receives k items of total
    size t and returns enough items to stay within capacity. This table lets a single vectorized
    operation find the best recipient among all bins.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._fills = np.zeros(len(bins), np.int64)
        self._growth = np.zeros(
            (2, capacity + 1, len(bins)), np.min_scalar_type(capacity)
        )
        self._offered = np.arange(capacity + 1)
        for index in range(len(bins)):
            self._update(index)

    def exchange(self, donor: int) -> bool:
        """Apply the move that reduces `donor`'s load and most increases the sum of squared loads.

        Return False if there is no improving move.
        """
        candidates = [
            *_singles_by_size(self._bins[donor]).values(),
            *_pairs_by_size(self._bins[donor]).values(),
        ]
        if not candidates:
            return False
        load_deltas = self._growth[
            [len(candidate) - 1 for candidate in candidates], [*map(sum, candidates)]
        ]
        gains = load_deltas * (self._fills - self._fills[donor] + load_deltas)
        gains[:, donor] = 0
        best_index, recipient = divmod(int(gains.argmax()), len(self._bins))
        if gains[best_index, recipient] <= 0:
            return False
        donor_items = candidates[best_index]
        recipient_items = self._returns(recipient, len(donor_items))[
            sum(donor_items) - int(load_deltas[best_index, recipient])
        ]
        for source, target, sizes in (
            (donor, recipient, donor_items),
            (recipient, donor, recipient_items),
        ):
            for size in sizes:
                self._bins[source].remove(size)
                self._bins[target].append(size)
        self._update(donor)
        self._update(recipient)
        return True

    def _returns(self, index: int, num_incoming: int) -> dict[int, tuple[int, ...]]:
        """Return the combinations a bin can swap for `num_incoming` items, keyed by total size."""
        items = self._bins[index]
        return (
            (_pairs_by_size(items) if num_incoming == 1 else {})
            | _singles_by_size(items)
            | {0: ()}
        )

    def _update(self, index: int) -> None:
        self._fills[index] = load = sum(self._bins[index])
        overflow = self._offered - (self._capacity - load)
        for num_incoming in (1, 2):
            outgoing_sizes = np.array(
                [*sorted(self._returns(index, num_incoming)), self._capacity]
            )
            min_outgoing = outgoing_sizes[outgoing_sizes.searchsorted(overflow)]
            self._growth[num_incoming - 1, :, index] = np.maximum(
                self._offered - min_outgoing, 0
            )


def _singles_by_size(items: Bin) -> dict[int, tuple[int]]:
    return {size: (size,) for size in items}


def _pairs_by_size(items: Bin) -> dict[int, tuple[int, int]]:
    counts = Counter(items)
    pairs = combinations_with_replacement(counts, 2)
    return {a + b: (a, b) for a, b in pairs if a != b or counts[a] > 1}
