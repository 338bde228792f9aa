"""Per-class feature means and their deviations from the healthy baseline."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import (
    all_finite,
    double_array,
    parse_exprs,
    text_literal,
)
from rotorlens.operators.joins import merge_join
from rotorlens.operators.profile import aggregate_by_feature
from rotorlens.operators.sizing import measure, create_small_dataframe
from rotorlens.vocabulary import CLASSES, FEATURES, HEALTHY_CLASS
from rotorlens.workspace import checkpoint

RADAR_LABELS = (HEALTHY_CLASS, "Ball")


def filter_complete_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows in which every feature is non-null and finite."""
    return df.where(all_finite(features))


def compute_class_means(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the count `n` and `class_mean` of non-missing values per label and feature."""
    labelled_df = df.where("label IS NOT NULL")
    return aggregate_by_feature(
        labelled_df,
        features,
        ["label"],
        "count(value) AS n",
        "avg(value) AS class_mean",
    )


def get_healthy_means(
    means: DataFrame, healthy: str = HEALTHY_CLASS
) -> list[float | None]:
    """Collect the healthy class's means from the output of `compute_class_means`, in feature order."""
    baseline = sorted(
        means.where(means.label == healthy)
        .select("feature_index", "class_mean")
        .collect()
    )
    if not baseline:
        raise UnusableDataError(
            f"There is no usable row labelled {healthy} to serve as the baseline."
        )
    return [row.class_mean for row in baseline]


def deviations(means: DataFrame, healthy: str = HEALTHY_CLASS) -> DataFrame:
    """Add each class mean's `deviation` from the healthy class. Raise `UnusableDataError` if that class is missing."""
    means = checkpoint(means)
    baseline = double_array(get_healthy_means(means, healthy))
    return means.selectExpr("*", f"class_mean - {baseline}[feature_index] AS deviation")


def transpose_by_feature(deviations_df: DataFrame) -> DataFrame:
    """Transpose `deviations` to one row per feature. Labels are free text, so they become map keys, not column names."""
    map_template = (
        "map_from_entries(sort_array(collect_list(struct(label, {0})))) AS {0}"
    )
    map_exprs = parse_exprs(
        map_template.format("class_mean"), map_template.format("deviation")
    )
    return deviations_df.groupBy("feature_index", "feature").agg(*map_exprs)


def pivot_values(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    aliases: dict[str, str],
) -> DataFrame:
    """Pivot `value_col` on `pivot_col`, using `aliases` to map pivot values to output column names."""
    pivot_exprs = (
        f"max(if({pivot_col} = {text_literal(value)}, {value_col}, null)) AS {alias}"
        for value, alias in aliases.items()
    )
    return df.groupBy(*group_cols).agg(*parse_exprs(*pivot_exprs))


def pivot_class_means(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row per feature, with a mean column for each of the four classes."""
    all_features_df = create_small_dataframe(
        df.sparkSession, enumerate(features), "feature_index int, feature string"
    )
    means = compute_class_means(df.where(df.label.isin(*CLASSES)), features)
    padded_means = means.unionByName(all_features_df, allowMissingColumns=True)
    return pivot_values(
        padded_means,
        ["feature", "feature_index"],
        "label",
        "class_mean",
        {name: name.lower() for name in CLASSES},
    )


def build_radar_series(
    means: DataFrame, n_features: int, labels: Sequence[str] = RADAR_LABELS
) -> DataFrame:
    """Convert the class means of `labels` to radar chart points, repeating the first to close the polygon."""
    return means.where(means.label.isin(*labels)).selectExpr(
        "label",
        f"explode(if(feature_index = 0, array(0, {n_features}), array(feature_index))) AS point_no",
        "feature",
        f"{math.tau!r}D * feature_index / {n_features} AS angle",
        "class_mean AS value",
    )


def build_radar_comparison(
    df: DataFrame, labels: Sequence[str] = RADAR_LABELS
) -> DataFrame:
    """Build a radar series from each label's complete rows. Raise `UnusableDataError` if a label has none."""
    means = measure(
        compute_class_means(filter_complete_rows(df.where(df.label.isin(*labels)))),
        labels="collect_set(label)",
    )
    if missing_labels := [
        label for label in labels if label not in means.figures["labels"]
    ]:
        raise UnusableDataError(
            f"There is no complete row labelled {' or '.join(missing_labels)} to draw."
        )
    return build_radar_series(means.table, len(FEATURES), labels)


def compare_operating_points(df: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compare mean `rms` and `kurtosis` per fault type, fault size and motor load with that load's healthy baseline.

    Rows are pre-aggregated per recording before joining the catalogue, so long recordings do not skew the join.
    """
    indicators = ("rms", "kurtosis")
    recording_totals = (
        filter_complete_rows(df.where("label IS NOT NULL"), indicators)
        .groupBy("source_file", "label")
        .agg(
            *parse_exprs(
                "count(*) AS n", *(f"sum({name}) AS {name}" for name in indicators)
            )
        )
    )
    catalogue = recordings.where(
        "fault_size_mils IS NOT NULL AND motor_load_hp IS NOT NULL"
    )

    def healthy_sum_expr(column: str) -> str:
        return f"sum(if(label = '{HEALTHY_CLASS}', {column}, null)) OVER (PARTITION BY motor_load_hp)"

    return (
        merge_join(recording_totals, catalogue, ["source_file"])
        .groupBy("label", "fault_size_mils", "motor_load_hp")
        .agg(
            *parse_exprs(
                "sum(n) AS n",
                "count(*) AS n_recordings",
                *(f"sum({name}) AS {name}" for name in indicators),
            )
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(indicators)})",
            *(f"{name} / n AS mean_{name}" for name in indicators),
            *(
                f"{name} / n - {healthy_sum_expr(name)} / {healthy_sum_expr('n')} AS {name}_deviation"
                for name in indicators
            ),
        )
    )
