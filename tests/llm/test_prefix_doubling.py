"""Tests that byte-string ranking avoids redundant work. All text is synthetic."""

import numpy as np

from rotorlens.llm import prefix_doubling
from rotorlens.llm.passages import find_anchored_runs
from tests.llm.support import documents, prose
from tests.llm.test_repeats import assert_bytes_removed


def test_duplicate_passages_are_ranked_once_and_still_match_an_excerpt(
    spark, monkeypatch
):
    ranked_counts = []
    original_first_ranks = prefix_doubling._first_ranks

    def first_ranks_spy(passages, *args):
        ranked_counts.append(passages.count())
        return original_first_ranks(passages, *args)

    monkeypatch.setattr(prefix_doubling, "_first_ranks", first_ranks_spy)
    text = prose(200, 1)
    assert_bytes_removed(
        documents(spark, enumerate([*[text] * 20, f"<{text[100:400]}>"]))
    )
    assert ranked_counts == [2]


def test_long_text_anchors_are_independent_of_offset_in_chunk():
    text = np.random.default_rng(1).integers(97, 100, 100_001, np.uint8)
    runs = find_anchored_runs(np.tile(text, 2), np.arange(3) * len(text), 200)
    first, second = np.repeat(runs.anchors, runs.ends - runs.starts).reshape(
        2, len(text) - 199
    )
    assert first.tolist() == second.tolist()
