"""Profiling tests on a feature table with missing, constant, tied and large-offset values."""

import numpy as np
import pytest

from rotorlens.errors import UnusableDataError
from rotorlens.operators.correlation import correlations
from rotorlens.plans import (
    conditions,
    conditions_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
)
from rotorlens.vocabulary import FEATURES
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    feature_row,
    write_rows,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    rng = np.random.default_rng(8)
    labels = ["Normal", "Normal", "Ball", "ball", "", None, "Ünknown", "😀", "\uffff"]
    rows = [
        feature_row(
            7 * i - 100,
            labels[i % len(labels)],
            rng.standard_t(2),
            mean=rng.choice([NAN, INF, -INF, 0.0, -0.0, 1.0, 2.0, 90.0]),
            std=0.1,
            max=None if i else 5.0,
            min=None,
            median=float(i % 2),
            rms=rng.normal() if i % 2 else None,
            kurtosis=1000 + rng.normal(),
            skewness=-float(i),
            p25=float(i**2),
        )
        for i in range(203)
    ]
    return write_rows(tmp_path_factory.mktemp("awkward"), "feature_rows", rows)


def test_all_report_tables_match_sql(spark, awkward, tmp_path):
    digest_df = profiling.profile_job(
        spark, f"{awkward}/feature_rows.parquet", str(tmp_path)
    )
    assert_matches_sql(digest_df, profiling_sql.FEATURE_PROFILE_DIGEST, awkward)
    sql_by_table = {
        "class_distribution": profiling_sql.CLASS_DISTRIBUTION,
        "class_imbalance": profiling_sql.CLASS_IMBALANCE,
        "statistics": profiling_sql.FEATURE_SUMMARY,
        "missing_values": profiling_sql.MISSING_VALUE_REPORT,
        "head_tail": profiling_sql.FEATURE_HEAD_TAIL,
        "histograms": profiling_sql.FEATURE_HISTOGRAMS,
        "box_statistics": profiling_sql.CLASS_BOX_STATISTICS,
        "correlations": profiling_sql.CORRELATION_MATRIX,
        "high_correlations": profiling_sql.HIGH_CORRELATION_PAIRS,
        "top_outliers": profiling_sql.TOP_OUTLIER_FEATURES,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, awkward)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (profiling.outlier_samples, profiling_sql.OUTLIER_SAMPLES),
        (profiling.melt_features, profiling_sql.MELTED_FEATURES),
        (conditions.class_means_pivot, conditions_sql.CLASS_MEANS_PIVOT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_on_edge_case_values(spark, awkward, query, sql):
    assert_matches_sql(query(spark, awkward), sql, awkward)


def test_per_class_results_are_independent_of_join_strategy(
    spark, awkward, either_join
):
    assert_matches_sql(
        profiling.class_box_stats(spark, awkward),
        profiling_sql.CLASS_BOX_STATISTICS,
        awkward,
    )
    assert_matches_sql(
        preparation.encode_labels(spark, awkward),
        preparation_sql.ENCODED_LABELS,
        awkward,
    )


def test_empty_table_still_returns_per_feature_rows(spark, tmp_path):
    input_dir = write_rows(tmp_path, "feature_rows", [])
    nulls = (None,) * 5
    assert_rows(
        profiling.feature_profile_report(spark, input_dir),
        [(f, 0, 0, *nulls, 0, 0, 0) for f in FEATURES],
    )
    assert_rows(
        profiling.correlation_matrix(spark, input_dir),
        [(a, b, 0, None) for a in FEATURES for b in FEATURES],
    )
    assert_rows(profiling.class_imbalance(spark, input_dir), [(0, None, *nulls)])
    assert_rows(
        conditions.class_means_pivot(spark, input_dir),
        [(f, i, *[None] * 4) for i, f in enumerate(FEATURES)],
    )
    assert_rows(
        preparation.fit_scaler(spark, input_dir),
        [(f, i, 0, None, None) for i, f in enumerate(FEATURES)],
    )
    assert_rows(
        profiling.approx_feature_outliers(spark, input_dir),
        [(f, 0, None, None, None, 0) for f in FEATURES],
    )
    ranked = [
        (rank, feature, None, None, 0, None)
        for rank, feature in enumerate(FEATURES[:10], 1)
    ]
    assert_rows(profiling.top_outlier_features(spark, input_dir), ranked)


def test_correlation_is_numerically_stable_across_partitions(spark):
    rng = np.random.default_rng(9)
    x, noise = rng.integers(-999, 999, (2, 2000)) / 1024
    rows = [
        (1e9 + a, a + b) for a, b in zip(x.tolist(), noise.tolist(), strict=True)
    ] + [(-1e15, None)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(40)
    result = correlations(df, ["a", "b"]).where("feature_a < feature_b").first()
    assert (result.n, result.r) == (
        2000,
        pytest.approx(np.corrcoef(x, x + noise)[0, 1], rel=1e-7),
    )


def test_approx_quartiles_have_small_rank_error_and_exact_outlier_counts(
    spark, tmp_path
):
    values = np.random.default_rng(10).standard_t(2, 30_000)
    rows = [feature_row(i, None, value) for i, value in enumerate([*values, NAN, INF])]
    for stats in profiling.approx_feature_outliers(
        spark, write_rows(tmp_path, "feature_rows", rows)
    ).collect():
        ranks = [
            np.mean(values <= estimate)
            for estimate in (stats.q1, stats.median, stats.q3)
        ]
        assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.001)
        margin = 1.5 * (stats.q3 - stats.q1)
        assert (stats.n, stats.outliers) == (
            30_000,
            np.sum((values < stats.q1 - margin) | (values > stats.q3 + margin)),
        )


def test_approx_cardinality_counts_empty_strings_but_not_nulls(spark, tmp_path):
    rows = [
        feature_row(i, "Ball", source_file=f"{i % 20_000}.mat", label_original="")
        for i in range(30_000)
    ]
    rows += [
        feature_row(-1, "Normal", source_file=None, label_original=None),
        feature_row(-2, None),
    ]
    result = profiling.approx_class_cardinality(
        spark, write_rows(tmp_path, "feature_rows", rows)
    )
    assert sorted(result.collect()) == [
        ("Ball", 30_000, pytest.approx(20_000, rel=0.03), 1),
        ("Normal", 1, 0, 0),
    ]


def test_class_ratio_at_threshold_is_balanced(spark, tmp_path):
    rows = [feature_row(i, label) for i, label in enumerate("bbbaaaddcc")]
    result = profiling.class_imbalance(
        spark, write_rows(tmp_path, "feature_rows", rows)
    )
    assert_rows(result, [(4, "a", 3, "c", 2, 1.5, False)])


def test_radar_series_requires_a_complete_row_for_both_classes(spark, tmp_path):
    input_dir = write_rows(
        tmp_path,
        "feature_rows",
        [feature_row(1, "Normal"), feature_row(2, "Ball", iqr=NAN)],
    )
    with pytest.raises(UnusableDataError, match="Ball"):
        conditions.radar_series(spark, input_dir)


def test_operating_points_are_compared_under_the_same_load(spark, tmp_path):
    recording_rows = [
        ("h0", 1, 0, 0),
        ("h7", 1, 0, 7),
        ("b0", 1, 0, 7),
        ("b1", 1, 1, 7),
        ("vague", 1, None, 7),
    ]
    write_rows(tmp_path, "recordings", recording_rows)
    samples = [
        ("Normal", 1, "h0"),
        ("Normal", 1, "h0"),
        ("Normal", 4, "h7"),
        ("Ball", 5, "b0"),
        ("Ball", 9, "b1"),
    ]
    samples += [
        ("Ball", NAN, "b0"),
        ("Ball", 3, "vague"),
        ("Ball", 3, None),
        (None, 3, "b0"),
    ]
    input_dir = write_rows(
        tmp_path,
        "feature_rows",
        [feature_row(i, *sample) for i, sample in enumerate(samples)],
    )
    assert_rows(
        conditions.operating_point_deviation(spark, input_dir).drop(
            "mean_kurtosis", "kurtosis_deviation"
        ),
        [
            ("Normal", 0, 0, 2, 1, 1, -1),
            ("Normal", 7, 0, 1, 1, 4, 2),
            ("Ball", 7, 0, 1, 1, 5, 3),
            ("Ball", 7, 1, 1, 1, 9, None),
        ],
    )
