"""Tests for ragged text arrays, hashing and kernel execution, including task retries. All text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotorlens.llm.hashing import hash_windows, hash_words
from rotorlens.llm.kernels import (
    iter_chunks,
    map_groups,
    columns_to_numpy,
    checkpoint_and_cleanup,
    with_kernel_columns,
)
from rotorlens.llm.near_duplicates import group_near_duplicates
from rotorlens.llm.passages import find_anchored_runs
from rotorlens.llm.prefix_doubling import remove_repeated_bytes
from rotorlens.llm.ragged import Texts
from rotorlens.llm.suffix_trees import remove_repeated_words
from tests.llm.support import documents, replace_random_words, prose
from tests.support import assert_rows, settings
from tests.test_plans import get_executed_plan
from tests.test_recovery import with_task_failures


@given(st.lists(st.none() | st.text("ab\0é \n", max_size=40), min_size=1))
def test_words_match_bytes_split_and_hash_without_collisions(values):
    texts = Texts.of(pa.array(["sliced off", *values])[1:])
    words = texts.words()
    expected = [(text or "").encode().split() for text in values]
    tokens = texts.excerpts(words.starts, words.ends).to_arrow().to_pylist()
    hashes = hash_words(texts, words)
    assert (tokens, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_window_hashes_avoid_polynomial_hash_collisions():
    thue_morse = np.bitwise_count(np.arange(1 << 14)) % 2
    distinct_windows = {
        thue_morse[start : start + 2048].tobytes()
        for start in range(len(thue_morse) - 2047)
    }
    assert len(set(hash_windows(thue_morse, 2048))) == len(distinct_windows)


@given(st.lists(st.text("ab", max_size=60), min_size=1), st.integers(1, 12))
def test_every_window_is_in_one_run_and_equal_windows_have_equal_anchors(
    values, window
):
    texts = Texts.of(pa.array(values))
    runs = find_anchored_runs(texts.data, texts.bounds, window)
    starts = []
    anchors = {}
    for row, start, end, anchor in zip(
        runs.rows, runs.starts, runs.ends, runs.anchors, strict=True
    ):
        for offset in range(start - texts.bounds[row], end - texts.bounds[row]):
            starts.append((row, offset))
            assert (
                anchors.setdefault(values[row][offset : offset + window], anchor)
                == anchor
            )
    assert starts == [
        (row, offset)
        for row, text in enumerate(values)
        for offset in range(len(text) - window + 1)
    ]


def test_chunk_size_is_bounded_excluding_last_row():
    texts = [
        "x" * length for length in np.random.default_rng(1).integers(3000, size=200)
    ]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 5000)
    ]
    assert sum(chunks, []) == texts
    assert max(sum(map(len, chunk[:-1])) for chunk in chunks) < 5000


def test_groups_stay_intact_across_arrow_batches(spark):
    def count_rows(chunk):
        return np.unique(*columns_to_numpy(chunk, "key"), return_counts=True)

    keys_df = spark.range(900).selectExpr("bigint(sqrt(id)) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = map_groups(keys_df, ["key"], count_rows, "key bigint, n bigint")
        assert_rows(counts_df, [(key, 2 * key + 1) for key in range(30)])


def test_filter_on_output_does_not_rerun_kernel(spark):
    def double_ids(chunk):
        return [2 * chunk["id"].to_numpy()]

    assert (
        get_executed_plan(
            with_kernel_columns(spark.range(9), double_ids, "twice bigint", "id").where(
                "twice > 3"
            )
        ).count("Python")
        == 1
    )


def test_checkpoint_and_cleanup_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert checkpoint_and_cleanup(spark.range(9).repartition(2)).table.count() == 9
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "operator", [remove_repeated_bytes, remove_repeated_words, group_near_duplicates]
)
def test_task_retries_do_not_produce_false_duplicates(spark, operator):
    docs_df = documents(
        spark,
        enumerate(
            [
                *(prose(120, seed) for seed in range(9)),
                replace_random_words(prose(120, 0), 1, 1),
            ]
        ),
    )
    assert_rows(operator(with_task_failures(docs_df)), operator(docs_df).collect())
