"""Shingling and MinHash LSH banding using one permutation hashing with optimal densification (Shrivastava 2017)."""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rotorlens.llm.hashing import chain, hash_windows, hash_words, mix64
from rotorlens.llm.ragged import (
    Texts,
    lengths_to_bounds,
    lengths_to_row_indices,
    concat_ranges,
    run_bounds,
)


def shingle_sets(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Texts of 1 to `shingle_size` words form one shingle."""
    texts = Texts.of(column).lowered()
    words = texts.words()
    padded_hashes = np.insert(
        hash_words(texts, words), np.repeat(words.bounds[1:], shingle_size - 1), 0
    )
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(
        lengths_to_bounds(words.counts + shingle_size - 1)[:-1], shingle_counts
    )
    hashes = mix64(hash_windows(padded_hashes, shingle_size)[starts])
    bounds = lengths_to_bounds(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    unique_indices = run_bounds(lengths_to_row_indices(shingle_counts), hashes)[:-1]
    return np.split(
        hashes[unique_indices], np.searchsorted(unique_indices, bounds[1:-1])
    )


class OnePermutationHasher:
    """Splits the range of a single hash function into `bands * rows` bins and keeps the minimum hash in each."""

    def __init__(self, bands: int, rows: int):
        self.bands = bands
        self.rows = rows
        n_bins = bands * rows
        self._floors = np.array(
            [(bin_index << 64) // n_bins for bin_index in range(n_bins)], np.uint64
        )
        # Each bin has its own random probe sequence. Entry [j, i] is the sort key of bin j in bin i's sequence.
        probe_ranks = (
            mix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .argsort(axis=0)
        )
        self._probes = (probe_ranks * n_bins + np.arange(n_bins)[:, None]).astype(
            np.min_scalar_type(n_bins**2)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin, filling each empty bin from the first non-empty bin it probes."""
        if not len(shingles):
            return np.zeros_like(self._floors)
        bin_starts = shingles.searchsorted(self._floors)
        is_nonempty = np.append(bin_starts[1:], len(shingles)) > bin_starts
        source_bins = self._probes[is_nonempty].min(axis=0) % len(bin_starts)
        return shingles[np.where(is_nonempty, bin_starts, bin_starts[source_bins])]

    def buckets(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket per set and band. Two sets collide in a band with probability about Jaccard ** rows."""
        signatures = np.array(
            [self.signature(shingles) for shingles in hash_sets]
        ).reshape(-1, self.rows, self.bands)
        return reduce(
            chain,
            signatures.swapaxes(0, 1),
            np.indices(signatures.shape[::2], np.uint64)[1],
        ).view(np.int64)
