"""Sets of word shingles and their min-max hash signatures.

Min-max hashing is from Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Two sets have the
same minimum under a random permutation with a probability equal to their Jaccard similarity, and
likewise the same maximum. Keeping both gives two unbiased samples for each permutation computed.
They are drawn from the union without replacement, so their mean has slightly lower variance than
that of two minima.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    changes,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from orderloom.llm.texts import hash_whitespace_tokens


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Shingle each text. Fewer than `width` words yield one shingle; zero words yield none."""
        words, counts = hash_whitespace_tokens(texts)
        padded_offsets = lengths_to_offsets(np.maximum(counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = words
        shingle_counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        hashes = window_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        offsets = lengths_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_new = changes(hashes)
        is_new[offsets[:-1][shingle_counts > 0]] = True
        return cls(hashes[is_new], lengths_to_offsets(is_new)[offsets])

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, which together identify equal sets."""
        prefix_sums = [
            lengths_to_offsets(hashes.view(np.int64))
            for hashes in (self.hashes, mix_hashes(self.hashes))
        ]
        return np.stack([np.diff(sums[self.offsets]) for sums in prefix_sums], axis=1)

    def signatures(self, permutations: int) -> np.ndarray:
        """Return each set's per-permutation minima, then its maxima. Empty sets get zeros."""
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        values = self.hashes.astype(np.uint32)
        seeds = (
            mix_hashes(np.arange(1, permutations + 1)).view(np.uint32).reshape(-1, 2)
        )
        min_max = np.empty((2, permutations, len(non_empty)), np.uint32)
        permuted = np.empty_like(values)
        for i, (mask, multiplier) in enumerate(seeds):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier | np.uint32(1)
            np.minimum.reduceat(permuted, starts, out=min_max[0, i])
            np.maximum.reduceat(permuted, starts, out=min_max[1, i])
        signatures = np.zeros((len(self.sizes), 2 * permutations), np.uint32)
        signatures[non_empty] = min_max.reshape(2 * permutations, len(non_empty)).T
        return signatures
