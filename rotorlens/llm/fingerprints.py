"""Similarity digests from statistically improbable features (Roussev 2010).

Every 64-byte window is ranked by how rare its entropy is in the corpus. Each run of 64 consecutive
windows votes for its rarest, and windows with enough votes become the text's features. These are
hashed, in order, into a sequence of small Bloom filters. Digests are compared by how many bits their
filters share beyond chance, so a text also scores as similar to a longer text that contains it.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rotorlens.llm.hashing import chain, hash_ranges, sliding_argmin
from rotorlens.llm.kernels import iter_chunks
from rotorlens.llm.ragged import Texts, lengths_to_bounds, concat_ranges
from rotorlens.llm.saved_models import read_model, write_model
from rotorlens.operators.reduction import tree_reduce

# Parameters from the published algorithm.
FEATURE_BYTES = 64
ENTROPY_LEVELS = 1001
_POPULARITY_WINDOW = 64
_MIN_POPULARITY = 16
_FILTER_BITS = 2048
_BITS_PER_FEATURE = 5
_FEATURES_PER_FILTER = 160
_NOISE_MARGIN = 0.3

_SHORT_WINDOW_BYTES = 8

# n * log2(n) in fixed point, so that running sums are exact and a window's level depends only on its bytes.
_ENTROPY_TERMS = np.rint(
    [n * np.log2(max(n, 1)) * (1 << 16) for n in range(FEATURE_BYTES + 1)]
).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Return the entropy of each sliding window, scaled from 0 (all bytes equal) to 1000 (all distinct)."""
    equal_ahead, equal_behind = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, FEATURE_BYTES):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        equal_ahead[:-lag] += equal
        equal_behind[lag:] += equal
    steps = np.diff(_ENTROPY_TERMS)
    deltas = steps.take(equal_behind)
    deltas[FEATURE_BYTES:] -= steps.take(equal_ahead[:-FEATURE_BYTES])
    return (
        (_ENTROPY_TERMS[-1] - np.cumsum(deltas)[FEATURE_BYTES - 1 :])
        * (ENTROPY_LEVELS - 1)
        // _ENTROPY_TERMS[-1]
    )


def _window_starts(texts: Texts, n_bytes: int) -> np.ndarray:
    return concat_ranges(texts.bounds[:-1], np.maximum(texts.lengths - n_bytes + 1, 0))


def _count_entropy_levels(batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros(ENTROPY_LEVELS)
    for chunk in iter_chunks([batch]):
        texts = Texts.of(chunk["text"])
        counts += np.bincount(
            entropy_levels(texts.data)[_window_starts(texts, FEATURE_BYTES)],
            minlength=len(counts),
        )
    return counts


def _select_features(
    texts: Texts, precedence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and hash of each text's distinct features in order, using all short windows if it has none."""
    rarest = sliding_argmin(
        (precedence.astype(np.uint64) << 32).take(entropy_levels(texts.data)),
        _POPULARITY_WINDOW,
    )
    starts = np.flatnonzero(
        np.bincount(
            rarest[_window_starts(texts, FEATURE_BYTES + _POPULARITY_WINDOW - 1)]
        )
        >= _MIN_POPULARITY
    )
    feature_bounds = np.searchsorted(starts, texts.bounds)
    featureless = np.flatnonzero((np.diff(feature_bounds) == 0) & (texts.lengths > 0))
    widths = np.minimum(texts.lengths[featureless], _SHORT_WINDOW_BYTES)
    counts = texts.lengths[featureless] - widths + 1
    insert_at = np.repeat(feature_bounds[featureless], counts)
    short_starts = concat_ranges(texts.bounds[featureless], counts)
    ends = np.insert(
        starts + FEATURE_BYTES, insert_at, short_starts + np.repeat(widths, counts)
    )
    starts = np.insert(starts, insert_at, short_starts)
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    hashes = hash_ranges(texts.data, starts, ends)
    is_first_occurrence = ~pd.Index(chain(rows.view(np.uint64), hashes)).duplicated()
    return rows[is_first_occurrence], hashes[is_first_occurrence]


def _compute_digests(texts: Texts, precedence: np.ndarray) -> list[str]:
    rows, hashes = _select_features(texts, precedence)
    n_features = np.bincount(rows, minlength=len(texts.lengths))
    bounds = lengths_to_bounds(-(-n_features // _FEATURES_PER_FILTER))
    filter_indices = bounds[rows] + concat_ranges(0, n_features) // _FEATURES_PER_FILTER
    bits = np.zeros((bounds[-1], _FILTER_BITS), bool)
    for hash_index in range(_BITS_PER_FEATURE):
        bits[filter_indices, hashes // _FILTER_BITS**hash_index % _FILTER_BITS] = True
    return [
        base64.b64encode(filters).decode()
        for filters in np.split(np.packbits(bits, axis=1), bounds[1:-1])
    ]


def _decode_bloom_filters(digest: str | None) -> list[tuple[int, int]]:
    """Decode a digest into one (popcount, bits) pair per Bloom filter."""
    content = base64.b64decode(digest or "")
    size = _FILTER_BITS // 8
    filters = (
        int.from_bytes(content[start : start + size])
        for start in range(0, len(content), size)
    )
    return [(bits.bit_count(), bits) for bits in filters]


def _bloom_filter_similarity(first: tuple[int, int], second: tuple[int, int]) -> float:
    max_overlap = min(first[0], second[0])
    expected_overlap = first[0] * second[0] / _FILTER_BITS
    cutoff = expected_overlap + _NOISE_MARGIN * (max_overlap - expected_overlap)
    return max((first[1] & second[1]).bit_count() - cutoff, 0) / (max_overlap - cutoff)


def compare_digests(first: str | None, second: str | None) -> float:
    """Score each filter of the smaller digest against its best match and return the popcount-weighted average."""
    smaller, larger = sorted(
        map(_decode_bloom_filters, (first, second)),
        key=lambda filters: (sum(n for n, _ in filters), filters),
    )
    if not smaller:
        return float(not larger)
    # Weight each match by the smaller popcount, so a nearly empty last filter cannot fully match a full one.
    matched_bits = sum(
        max(
            min(query[0], other[0]) * _bloom_filter_similarity(query, other)
            for other in larger
        )
        for query in smaller
    )
    return matched_bits / sum(n_bits for n_bits, _ in smaller)


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Score two digest columns from 0 to 1. Equal digests score 1; otherwise an empty or null digest scores 0."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(compare_digests, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return arrow_udf(compare, "double")(first, second)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes similarity digests using `precedence`, the rank of each entropy level (rarest first).

    Save the fitted model: digests are only comparable when computed with the same precedence.
    """

    precedence: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Fingerprinter":
        """Rank entropy levels by rarity across all windows of `text`. Ties go to the higher level."""
        counts = tree_reduce(
            docs.select("text"), _count_entropy_levels, (ENTROPY_LEVELS,)
        )
        return cls(np.lexsort([-np.arange(ENTROPY_LEVELS), counts]).argsort())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the precedence table to `folder`."""
        write_model(spark, folder, type(self), precedence=self.precedence.tolist())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Fingerprinter":
        """Load a model written by `save`."""
        return cls(np.array(read_model(spark, folder, cls)["precedence"]))

    def digest(self, text: Column | str) -> Column:
        """Return the base64 digest of the full text, with one 256-byte filter per roughly 9,000 input bytes.

        Null or empty text has an empty digest. Texts too short or too uniform to have features are only
        comparable with each other.
        """
        precedence = self.precedence

        def fingerprint(texts: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts})
            chunk_digests = (
                _compute_digests(Texts.of(chunk["text"]), precedence)
                for chunk in iter_chunks([batch])
            )
            return pa.array(
                [digest for digests in chunk_digests for digest in digests], pa.string()
            )

        return arrow_udf(fingerprint, "string")(text)

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add the digest of `text` as `fingerprint`. Null text has an empty digest, and equal texts have equal digests.

        Texts are not truncated, output columns overwrite same-named input columns, and empty input gives empty output.
        """
        return docs.withColumn("fingerprint", self.digest("text"))
