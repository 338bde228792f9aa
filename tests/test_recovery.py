"""Tests that mid-task failures, such as those caused by executor loss, do not change results."""

import numpy as np
import pytest

from rotorlens.models.logistic import Logistic
from rotorlens.models.training_set import TrainingSet
from rotorlens.operators import correlation, profile, recordings, splits
from rotorlens.operators.sizing import measure
from rotorlens.sources.tables import read_table
from tests.support import (
    assert_rows,
    signal_rows,
    separable_rows,
    with_task_failures,
    write_rows,
)


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    input_dir = write_rows(
        tmp_path_factory.mktemp("rows"), "feature_rows", separable_rows(100)
    )
    return read_table(spark, input_dir, "feature_rows")


def test_task_retries_do_not_double_count_rows(rows):
    assert measure(with_task_failures(rows)).n_rows == 400


@pytest.mark.parametrize(
    "step",
    [
        profile.summary,
        correlation.correlations,
        splits.grouped,
        lambda df: splits.stratified(df).rows,
    ],
    ids=["summary", "correlations", "grouped split", "stratified split"],
)
def test_step_result_is_unchanged_by_task_retries(rows, step):
    assert_rows(step(with_task_failures(rows)), step(rows).collect())


def test_long_recording_statistics_are_unchanged_by_task_retries(spark, tmp_path):
    input_dir = write_rows(
        tmp_path,
        "signals",
        signal_rows("long", np.random.default_rng(15).normal(size=999)),
    )
    samples_df = read_table(spark, input_dir, "signals")
    expected = recordings.compute_amplitude_statistics(samples_df).collect()
    assert_rows(
        recordings.compute_amplitude_statistics(with_task_failures(samples_df), 64),
        expected,
    )


def test_logistic_fit_recovers_from_cache_eviction(spark, rows, monkeypatch):
    training_set = TrainingSet.of(rows)
    expected = Logistic.fit(training_set).solution.weights
    original_solve = np.linalg.solve

    def clear_cache_and_solve(*args):
        spark.catalog.clearCache()
        return original_solve(*args)

    monkeypatch.setattr(np.linalg, "solve", clear_cache_and_solve)
    assert Logistic.fit(training_set).solution.weights == pytest.approx(expected)
