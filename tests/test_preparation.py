"""Tests for train/test splits, cross-validation folds and feature scaling."""

import json
from collections import Counter

import numpy as np
import pytest

from rotorlens.errors import MissingInputError, UnusableDataError
from rotorlens.models.scaler import Scaler
from rotorlens.operators import splits
from rotorlens.plans import preparation
from rotorlens.sources.tables import read_table
from rotorlens.vocabulary import FEATURES
from tests.support import (
    INF,
    NAN,
    assert_rows,
    feature_row,
    separable_rows,
    shuffled,
    write_rows,
)


def labelled(class_sizes):
    return [
        feature_row(3 * i, label)
        for i, label in enumerate(Counter(class_sizes).elements())
    ]


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        (
            {"Normal": 460, "Ball": 1380, "IR": 1380, "OR": 1380},
            {"Normal": 92, "Ball": 276, "IR": 276, "OR": 276},
        ),
        (
            {"b": 3, "a": 3, "c": 3, "d": 1, "": 1, None: 9},
            {"a": 1, "b": 1, "c": 1, "d": 0, "": 0},
        ),
        ({"b": 2, "a": 2, "B": 2}, {"B": 1, "a": 1, "b": 0}),
        ({"only": 1}, {"only": 1}),
        ({None: 2}, {}),
    ],
)
def test_stratified_split_allocates_quotas_by_largest_remainder(
    spark, tmp_path, sizes, quotas
):
    rows = preparation.stratified_split(
        spark, write_rows(tmp_path, "feature_rows", labelled(sizes))
    ).collect()
    assert {row.label: row.class_test_rows for row in rows} == quotas
    assert Counter(row.label for row in rows) == {
        label: sizes[label] for label in quotas
    }
    assert Counter(row.label for row in rows if row.split == "test") == Counter(quotas)


def test_stratified_split_matches_window_rank_reference(spark, tmp_path, either_join):
    input_dir = write_rows(
        tmp_path, "feature_rows", shuffled(labelled({"hot": 3000, "rare": 50}))
    )
    df = read_table(spark, input_dir, "feature_rows")
    ranked_df = df.selectExpr(
        "*",
        "rank() OVER (PARTITION BY label ORDER BY xxhash64(42L, sample_id)) AS rank",
    )
    expected = ranked_df.selectExpr(
        "sample_id", "if(rank <= if(label = 'hot', 600, 10), 'test', 'train')"
    ).collect()
    assert_rows(
        splits.stratified(df.repartition(5)).rows.select("sample_id", "split"), expected
    )


@pytest.mark.parametrize("hot_rows", [0, 500])
def test_grouped_split_does_not_leak_recordings_across_splits(
    spark, tmp_path, hot_rows, either_join
):
    files = (
        [f"{i % 100}.mat" for i in range(900)] + [None] * 100 + ["hot.mat"] * hot_rows
    )
    rows = [
        feature_row(i, "Ball", source_file=name) for i, name in enumerate(files)
    ] + [feature_row(-1, None)]
    actual = preparation.grouped_split(
        spark, write_rows(tmp_path / "a", "feature_rows", rows)
    ).collect()
    group_sizes = Counter(files)
    assert len(actual) == len(files)
    assert all(
        row.group_rows == (group_sizes[row.source_file] if row.source_file else 1)
        for row in actual
    )
    file_splits = {(row.source_file, row.split) for row in actual}
    assert len(file_splits) == len(group_sizes) + 1
    assert (
        abs(sum(row.split == "test" for row in actual) - len(files) / 5)
        <= max(hot_rows, 9) / 2
    )
    assert_rows(
        preparation.grouped_split(
            spark, write_rows(tmp_path / "b", "feature_rows", shuffled(rows))
        ),
        actual,
    )


def test_folds_are_balanced_overall_and_per_class(spark, tmp_path):
    sizes = {"a": 100, "b": 4, "c": 1, "d": 32}
    df = read_table(
        spark, write_rows(tmp_path, "feature_rows", labelled(sizes)), "feature_rows"
    )
    fold_assignments = splits.assign_stratified_folds(df, 3).collect()
    for labels in [*sizes, "abcd"]:
        assert (
            np.ptp(
                np.bincount(
                    [row.fold for row in fold_assignments if row.label in labels],
                    minlength=3,
                )
            )
            <= 1
        )


def test_scales_both_splits_with_training_statistics(spark, tmp_path):
    usable = [(row[0], 0.1, *row[2:]) for row in separable_rows(26)]
    unusable = [
        feature_row(-1, "Unknown"),
        feature_row(-2, None),
        feature_row(-3, "Ball", rms=INF),
    ]
    source = f"{write_rows(tmp_path, 'feature_rows', usable + unusable)}/feature_rows.parquet"
    actual = (
        preparation.split_and_scale_job(spark, source, str(tmp_path / "out"))
        .orderBy("sample_id")
        .collect()
    )

    unscaled = np.array([row[2:20] for row in usable])
    training = unscaled[[row.split == "train" for row in actual]]
    assert np.array([row[4:] for row in actual]) == pytest.approx(
        (unscaled - training.mean(0)) / training.std(0)
    )
    assert {row["mean"] for row in actual} == {0}
    assert Scaler.load(spark, str(tmp_path / "out")).spreads == pytest.approx(
        [1, *training.std(0)]
    )
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert (report["train_rows"], report["test_rows"], report["unusable_rows"]) == (
        83,
        21,
        3,
    )


def test_split_requires_at_least_two_usable_rows(spark, tmp_path):
    input_dir = write_rows(
        tmp_path, "feature_rows", [feature_row(1, "Ball"), feature_row(2, "Ball", NAN)]
    )
    with pytest.raises(UnusableDataError, match="at least two"):
        preparation.split_and_scale(spark, input_dir)


def test_saved_scaler_returns_null_for_missing_and_non_finite_values(spark, tmp_path):
    input_dir = write_rows(
        tmp_path,
        "feature_rows",
        [feature_row(1, None, 7.0, std=NAN, max=None, min=-INF)],
    )
    write_rows(
        input_dir,
        "scaler_params",
        [(name, index, 1.0, 2.0 + index) for index, name in enumerate(FEATURES)][::-1],
    )
    actual = preparation.apply_saved_scaler(spark, input_dir)
    assert_rows(
        actual.select("sample_id", *FEATURES[:5]), [(1, 3, None, None, None, 1)]
    )


def test_scaler_load_rejects_missing_or_invalid_params(spark, tmp_path):
    with pytest.raises(MissingInputError, match="scaler_params"):
        Scaler.load(spark, str(tmp_path))
    valid_params = [(name, index, 0.0, 1.0) for index, name in enumerate(FEATURES)]
    with pytest.raises(UnusableDataError, match="mean, std"):
        Scaler.load(
            spark,
            write_rows(
                tmp_path / "a",
                "scaler_params",
                [("std", 1, 0.0, 0.0), *valid_params[2:]],
            ),
        )
    with pytest.raises(UnusableDataError, match="more than once"):
        Scaler.load(
            spark,
            write_rows(
                tmp_path / "b", "scaler_params", valid_params + valid_params[:1]
            ),
        )
