"""Tests for similarity digests against a per-window reference implementation. All text is synthetic."""

import base64
import math
from collections import Counter

import numpy as np
import pytest

from rotorlens.llm.fingerprints import (
    Fingerprinter,
    compare_digests,
    entropy_levels,
    digest_similarity,
)
from rotorlens.llm.hashing import hash_ranges
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    encoded,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

CORPUS = [prose(300, seed) for seed in range(20)]


@pytest.fixture(scope="module")
def fingerprinter(spark):
    return Fingerprinter.fit(documents(spark, enumerate([*CORPUS, None, "short"])))


def compute_fingerprints(spark, fingerprinter, texts):
    return [
        row.fingerprint
        for row in sorted(
            fingerprinter.fingerprint(documents(spark, enumerate(texts))).collect()
        )
    ]


def as_bytes(text):
    return np.frombuffer(encoded(text), np.uint8)


def test_rolling_entropy_matches_per_window_entropy():
    content = b"a" * 80 + bytes(range(200)) + encoded(CORPUS[0])
    window_counts = (
        Counter(content[start : start + 64]).values()
        for start in range(len(content) - 63)
    )
    expected = np.array(
        [
            -sum(n / 64 * math.log2(n / 64) for n in counts) / 6 * 1000
            for counts in window_counts
        ]
    )
    assert entropy_levels(np.frombuffer(content, np.uint8)) + 0.5 == pytest.approx(
        expected, abs=0.501
    )


def test_entropy_levels_are_ranked_by_corpus_frequency(fingerprinter):
    counts = np.bincount(
        np.concatenate([entropy_levels(as_bytes(text)) for text in CORPUS]),
        minlength=1001,
    )
    assert (np.diff(counts[fingerprinter.precedence.argsort()]) >= 0).all()


def test_digest_concatenates_bloom_filters_of_most_voted_windows(spark, fingerprinter):
    data = as_bytes(text := prose(4000, "long") * 2)
    ranks = fingerprinter.precedence[entropy_levels(data)]
    votes = Counter(
        start + ranks[start : start + 64].argmin() for start in range(len(ranks) - 63)
    )
    starts = np.array(sorted(start for start, count in votes.items() if count >= 16))
    features = list(dict.fromkeys(hash_ranges(data, starts, starts + 64).tolist()))
    bits = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for i, feature in enumerate(features):
        bits[
            i // 160, [feature >> 11 * hash_index & 2047 for hash_index in range(5)]
        ] = True
    assert len(bits) > 2
    assert (
        base64.b64decode(compute_fingerprints(spark, fingerprinter, [text, *CORPUS])[0])
        == np.packbits(bits).tobytes()
    )


def test_similarity_decreases_with_more_edits(spark, fingerprinter):
    text = prose(900, "original")
    variants = [
        text,
        f"{prose(99, 1)} {text} {prose(99, 2)}",
        replace_random_words(text, 5, 3),
        replace_random_words(text, 40, 4),
        prose(900, 5),
    ]
    digests = compute_fingerprints(spark, fingerprinter, variants)
    same, embedded, few_edits, many_edits, unrelated = scores = [
        compare_digests(digests[0], other) for other in digests
    ]
    assert 1 == same >= embedded > few_edits > 0.8 > many_edits > unrelated == 0
    assert scores == [compare_digests(other, digests[0]) for other in digests]


def test_texts_too_short_for_features_are_similar_to_edited_versions(
    spark, fingerprinter
):
    original, edited, unrelated = compute_fingerprints(
        spark, fingerprinter, [prose(15, 1), f"{prose(12, 1)} end", prose(15, 2)]
    )
    assert (
        compare_digests(original, edited) > 0.5
        and compare_digests(original, unrelated) == 0
    )


def test_edge_case_rows(spark, fingerprinter):
    rows = [*edge_case_rows(), (8, "x" * 5000), (9, "y" * 5000), (10, "tiny")]
    result_df = fingerprinter.fingerprint(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    assert_conflicting_columns_preserved(result_df)
    results = result_df.withColumn(
        "same", digest_similarity("fingerprint", "fingerprint")
    ).collect()
    assert [row.same for row in results] == [1] * len(rows)
    for row in results:
        assert (row.fingerprint == "") == (not row.text)
        assert [other.fingerprint == row.fingerprint for other in results] == [
            encoded(other.text) == encoded(row.text) for other in results
        ]
        assert compare_digests(None, row.fingerprint) == (not row.text)


def test_empty_table(spark):
    assert (
        Fingerprinter.fit(documents(spark, []))
        .fingerprint(documents(spark, []))
        .isEmpty()
    )
