"""Exploratory profiling of the feature table before training."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.expressions import parse_exprs, percent
from rotorlens.operators import classes, correlation, outliers, profile
from rotorlens.operators.sizing import create_small_dataframe, spread
from rotorlens.sources.feature_table import (
    read_features,
    read_labelled_table,
    read_records,
    with_sample_id,
)
from rotorlens.sources.storage import report, write_table
from rotorlens.sources.tables import read_table, table_path
from rotorlens.vocabulary import FEATURES, LABEL_COLUMNS
from rotorlens.workspace import checkpoint, unique_run_path, run_concurrently

_DATA_COLUMNS = (*FEATURES, *LABEL_COLUMNS)
_OVERVIEW_FEATURES = FEATURES[:5]


def _unpivot_measures(
    table: DataFrame, section: str, item_expr: str, **measures: str
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', double({value})" for name, value in measures.items()
    )
    return table.selectExpr(
        f"'{section}' AS section",
        f"{item_expr} AS item",
        f"stack({len(measures)}, {stack_args}) AS (measure, value)",
    )


def overview_job(
    spark: SparkSession, features: str, output: str, positional: bool = False
) -> DataFrame:
    """Summarize a feature table: shape, class counts, statistics for the first features and missing values."""
    records = read_records(spark, features, positional)
    # Write to Parquet so the text is parsed once and each section reads only the columns it needs.
    rows = write_table(records.rows, f"{output}/records")
    n_rows = rows.count()
    shape_df = create_small_dataframe(
        spark, [(n_rows, len(_DATA_COLUMNS))], "n_rows bigint, n_columns int"
    )
    class_counts_df = classes.count_by_class(rows.where("label IS NOT NULL"))
    statistics = {
        name: name for name in ("mean", "std", "min", "q1", "median", "q3", "max")
    }
    missing_df = profile.missing_values(rows, _DATA_COLUMNS)
    sections = [
        _unpivot_measures(
            shape_df, "shape", "'table'", rows="n_rows", columns="n_columns"
        ),
        _unpivot_measures(
            class_counts_df, "class", "label", count="n", percent=percent("n", n_rows)
        ),
        _unpivot_measures(
            profile.summary(rows, _OVERVIEW_FEATURES),
            "stats",
            "feature",
            count="n",
            **statistics,
        ),
        _unpivot_measures(
            missing_df, "missing", "column_name", count="n_missing", percent="pct"
        ),
    ]
    written_df, preview_records, n_quarantined = run_concurrently(
        spark,
        partial(
            write_table, reduce(DataFrame.unionByName, sections), f"{output}/overview"
        ),
        lambda: [record.asDict() for record in records.leading.collect()],
        partial(records.write_set_aside, output),
    )
    report(
        spark,
        output,
        columns=_DATA_COLUMNS,
        label_column="label",
        first_records=preview_records,
        lines_set_aside=n_quarantined,
    )
    return written_df


def _make_report_step(
    output: str, name: str, build: Callable[..., DataFrame], *inputs: object
) -> Callable[[], DataFrame]:
    """Return a callable that builds and writes one report table."""
    return lambda: write_table(build(*inputs), f"{output}/{name}")


def _write_distributions(
    rows: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Write statistics, histograms and top outliers, reusing the same quartiles and ranges."""
    stats_df = checkpoint(profile.summary(rows, features))
    outlier_counts_df, histograms_df, _ = run_concurrently(
        rows.sparkSession,
        lambda: checkpoint(
            outliers.count_outliers(rows, outliers.collect_fences(stats_df, features))
        ),
        _make_report_step(
            output, "histograms", profile.histograms, rows, features, stats_df
        ),
        _make_report_step(output, "statistics", stats_df.drop, "feature_index"),
    )
    write_table(
        outliers.get_top_outlier_features(outlier_counts_df), f"{output}/top_outliers"
    )
    max_bin_counts_df = histograms_df.groupBy("feature").agg(
        *parse_exprs("max(n) AS tallest_bin")
    )
    return stats_df.join(
        outlier_counts_df.select("feature", "outliers"), "feature"
    ).join(max_bin_counts_df, "feature", "left")


def _write_correlations(
    rows: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Write the correlation matrix and highly correlated pairs; return the number of such pairs per feature."""
    matrix_df = write_table(
        correlation.correlations(rows, features), f"{output}/correlations"
    )
    write_table(
        correlation.find_high_correlation_pairs(matrix_df, features),
        f"{output}/high_correlations",
    )
    pairs_df = correlation.find_high_correlation_pairs(
        matrix_df, features, both_orders=True
    )
    return pairs_df.groupBy(*parse_exprs("feature_a AS feature")).agg(
        *parse_exprs("int(count(*)) AS strong_partners")
    )


def write_profile(
    rows: DataFrame, output: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Write the profile tables for rows with `sample_id`, `label` and `features`; return a summary per feature."""
    checked_columns = [
        *features,
        *(name for name in LABEL_COLUMNS if name in rows.columns),
    ]
    box_plot_features = features[: len(profile.LEADING_FEATURES)]
    stats_df, pair_counts_df, n_rows, *_ = run_concurrently(
        rows.sparkSession,
        partial(_write_distributions, rows, features, output),
        partial(_write_correlations, rows, features, output),
        rows.count,
        _make_report_step(
            output, "box_statistics", profile.box_statistics, rows, box_plot_features
        ),
        _make_report_step(output, "class_distribution", classes.distribution, rows),
        _make_report_step(output, "class_imbalance", classes.imbalance, rows),
        _make_report_step(
            output, "missing_values", profile.missing_values, rows, checked_columns
        ),
        _make_report_step(
            output, "head_tail", profile.head_and_tail, rows, features[:10]
        ),
    )
    column_types = dict(rows.dtypes)
    report(
        rows.sparkSession,
        output,
        rows=n_rows,
        column_types=column_types,
        columns_per_type=Counter(column_types.values()),
    )
    summary_df = stats_df.join(pair_counts_df, "feature", "left").selectExpr(
        *(
            "feature",
            "n",
            f"{n_rows} - n AS n_missing",
            "mean",
            "std",
            "q1",
            "median",
            "q3",
            "outliers",
        ),
        "coalesce(tallest_bin, 0) AS tallest_bin",
        "coalesce(strong_partners, 0) AS strong_partners",
    )
    return write_table(summary_df, f"{output}/digest")


def profile_job(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Write the full exploratory profile of the feature table as report tables."""
    return write_profile(read_features(spark, features), output)


def profile_csv_job(
    spark: SparkSession, csv_file: str, output: str, label_column: str | None = None
) -> DataFrame:
    """Write the exploratory profile of a CSV file with any schema, inferring its label and numeric columns."""
    table = read_labelled_table(spark, csv_file, label_column=label_column)
    rows = with_sample_id(table.whole(), table.keys).drop(
        "label_original", "source_file"
    )
    return write_profile(rows, output, table.features)


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def feature_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory profile and return one summary row per feature."""
    return profile_job(
        spark,
        table_path(data_dir, "feature_rows"),
        unique_run_path(spark, "feature_profile_report"),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classes by row count, with percentages and text bars."""
    return classes.distribution(_read_feature_rows(spark, data_dir))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the classes are too imbalanced for training."""
    return classes.imbalance(_read_feature_rows(spark, data_dir))


def approx_class_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recordings and raw labels per class."""
    return classes.estimate_cardinalities(_read_feature_rows(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each feature."""
    return profile.summary(_read_feature_rows(spark, data_dir)).drop("feature_index")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values for each column that has any."""
    return profile.missing_values(_read_feature_rows(spark, data_dir), _DATA_COLUMNS)


def feature_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five samples."""
    return profile.head_and_tail(_read_feature_rows(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each feature."""
    return profile.histograms(_read_feature_rows(spark, data_dir))


def melt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the first few features to long format for plotting tools."""
    return profile.melted(_read_feature_rows(spark, data_dir))


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for the first few features to assess class separability."""
    return profile.box_statistics(_read_feature_rows(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of features."""
    return correlation.correlations(_read_feature_rows(spark, data_dir))


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redundant feature pairs, whose absolute correlation exceeds 0.8."""
    return correlation.find_high_correlation_pairs(correlation_matrix(spark, data_dir))


def top_outlier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the most values outside their IQR fences."""
    rows = _read_feature_rows(spark, data_dir)
    return outliers.get_top_outlier_features(
        outliers.count_outliers(
            rows, outliers.collect_fences(profile.compute_quartiles(rows))
        )
    )


def outlier_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples with values outside the IQR fences, listing the outlier features of each."""
    rows = _read_feature_rows(spark, data_dir)
    return outliers.find_outlier_rows(
        rows, outliers.collect_fences(profile.compute_quartiles(rows))
    )


def approx_feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles in one pass, then take an exact count of values outside their IQR fences."""
    rows = _read_feature_rows(spark, data_dir)
    fences = outliers.collect_fences(
        outliers.estimate_quartiles(spread(rows.select(*FEATURES)))
    )
    return outliers.count_outliers(rows, fences).select(
        "feature", "n", "q1", "median", "q3", "outliers"
    )
