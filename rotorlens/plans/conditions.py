"""Jobs and queries that compare bearing conditions with the healthy baseline."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.expressions import all_finite, evaluate_once
from rotorlens.operators import baseline
from rotorlens.operators.classes import compute_value_distribution
from rotorlens.sources.feature_table import ParsedRecords, read_records
from rotorlens.sources.storage import report, write_table
from rotorlens.sources.tables import read_table
from rotorlens.vocabulary import FEATURES, FREQUENCY_FEATURES, LABEL_COLUMNS
from rotorlens.workspace import run_concurrently


def _report_deviations(
    records: ParsedRecords, rows: DataFrame, output: str
) -> DataFrame:
    """Return the class mean deviations for `rows`, quarantining malformed lines and reporting their count."""
    class_means = baseline.compute_class_means(rows, records.features)
    steps = partial(baseline.deviations, class_means), partial(
        records.write_set_aside, output
    )
    differences, n_quarantined = run_concurrently(rows.sparkSession, *steps)
    report(rows.sparkSession, output, lines_set_aside=n_quarantined)
    return differences


def write_comparison(differences: DataFrame, path: str) -> DataFrame:
    """Write one row per label and feature, plus a pivoted `_by_feature` table with one row per feature."""
    written, _ = run_concurrently(
        differences.sparkSession,
        partial(
            write_table,
            differences.select("label", "feature", "n", "class_mean", "deviation"),
            path,
        ),
        partial(
            write_table,
            baseline.transpose_by_feature(differences),
            f"{path}_by_feature",
        ),
    )
    return written


def compare_conditions_job(
    spark: SparkSession,
    features: str,
    output: str,
    positional: bool = False,
    feature_columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare each condition's feature means with the healthy baseline, using only complete records."""
    records = read_records(spark, features, positional, feature_columns)
    complete_rows = records.rows.selectExpr(
        "*", f"{evaluate_once(all_finite(records.features))} AS _complete"
    ).where("_complete")
    comparison, _ = run_concurrently(
        spark,
        partial(_report_deviations, records, complete_rows, output),
        lambda: write_table(
            compute_value_distribution(records.rows, *LABEL_COLUMNS),
            f"{output}/label_shares",
        ),
    )
    written, _ = run_concurrently(
        spark,
        partial(write_comparison, comparison, f"{output}/comparison"),
        partial(
            write_table,
            baseline.build_radar_series(comparison, len(records.features)),
            f"{output}/radar",
        ),
    )
    return written


def average_deviation_job(
    spark: SparkSession,
    features: str,
    output: str,
    positional: bool = False,
    feature_columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare each condition's feature means with the healthy baseline, including incomplete records."""
    records = read_records(spark, features, positional, feature_columns)
    return write_comparison(
        _report_deviations(records, records.rows, output), f"{output}/deviations"
    )


def frequency_deviation_job(
    spark: SparkSession, features: str, output: str, positional: bool = False
) -> DataFrame:
    """Compute each condition's deviation from the healthy baseline for the five frequency-domain features."""
    records = read_records(spark, features, positional, FREQUENCY_FEATURES)
    pivot_columns = {name: name for name in FREQUENCY_FEATURES}
    by_label = baseline.pivot_values(
        _report_deviations(records, records.rows, output),
        ["label"],
        "feature",
        "deviation",
        pivot_columns,
    )
    return write_table(by_label, f"{output}/frequency_deviations")


def class_means_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean per class, with features as rows and classes as columns."""
    return baseline.pivot_class_means(read_table(spark, data_dir, "feature_rows"))


def radar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed radar chart series of the feature means for healthy and ball-fault samples."""
    return baseline.build_radar_comparison(read_table(spark, data_dir, "feature_rows"))


def operating_point_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RMS and kurtosis deviations from the healthy baseline by fault type, fault size and motor load."""
    rows = read_table(spark, data_dir, "feature_rows")
    recordings = read_table(spark, data_dir, "recordings")
    return baseline.compare_operating_points(rows, recordings)
