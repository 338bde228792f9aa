"""Tests for suffix tree candidate selection and common prefix lengths. All text is synthetic."""

import pyarrow as pa

from rotorlens.llm.suffix_trees import _common_prefix_lengths, _find_candidate_suffixes
from rotorlens.operators.sizing import create_small_dataframe
from tests.llm.support import prose


def test_phrase_below_min_repeat_length_yields_no_candidate_suffixes(spark):
    contents = [
        f"{prefix} {prose(20, 'phrase')} {prose(30, prefix)} ".encode()
        for prefix in ("A", "B")
    ]
    rows = [(passage_id, content, 1) for passage_id, content in enumerate(contents)]
    passages = create_small_dataframe(
        spark, rows, "passage bigint, content binary, count bigint"
    )
    assert (
        _find_candidate_suffixes(passages, 20).count(),
        _find_candidate_suffixes(passages, 35).count(),
    ) == (2, 0)


def test_common_prefixes_count_whole_words_only():
    left = [b"a b ", b"a bc ", b"a b c ", b"x "]
    right = [b"a b ", b"a bd ", b"a b ", b"y z "]
    assert _common_prefix_lengths(pa.array(left), pa.array(right)).tolist() == [
        2,
        1,
        2,
        0,
    ]
    assert (
        _common_prefix_lengths(pa.array(left)[:0], pa.array(right)[4:]).tolist() == []
    )
