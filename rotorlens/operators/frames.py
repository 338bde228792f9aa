"""Features, quality checks and band profiles for DataFrames with one `spec` matrix per row."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame

from rotorlens.functions.amplitude import (
    compute_axis_profiles,
    compute_matrix_features,
    compute_shape_factors,
)
from rotorlens.functions.expressions import parse_exprs, is_finite, evaluate_once
from rotorlens.functions.labels import classify_by_keyword
from rotorlens.operators.framing import STRIP_LENGTH
from rotorlens.vocabulary import HEALTHY_CLASS

FRAME_SIDE = STRIP_LENGTH

# Checks are evaluated in order; the first match determines the frame's grade.
_QUALITY_CHECKS = {
    "empty": "coalesce(array_size(cells), 0) = 0",
    "ragged": "size(widths) > 1",
    "bad_cells": "size(finite_cells) < size(cells)",
    "constant": "min_cell = max_cell",
    "odd_size": f"size(spec) != {FRAME_SIDE} OR widths != array({FRAME_SIDE})",
    "good": "true",
}


def array_mean(arrays: Column, weight: Column | None = None) -> Column:
    """Compute the element-wise mean of equal-length arrays, using map-side partial aggregation."""
    return vector_to_array(Summarizer.mean(array_to_vector(arrays), weight))


def _with_measures(frames: DataFrame, measures: Column) -> DataFrame:
    measures_df = frames.withColumn("_measures", measures).selectExpr(
        "*", f"{evaluate_once('_measures')} AS _fields"
    )
    return measures_df.selectExpr("* EXCEPT (spec, _measures, _fields)", "_fields.*")


def with_features(frames: DataFrame) -> DataFrame:
    """Replace `spec` with its 19 features, without a shuffle."""
    return _with_measures(frames, compute_matrix_features("spec"))


def with_shape_factors(frames: DataFrame) -> DataFrame:
    """Replace `spec` with its peak-to-peak amplitude, variance, and crest, shape and impulse factors."""
    return _with_measures(frames, compute_shape_factors("spec"))


def _with_cells(frames: DataFrame) -> DataFrame:
    """Add the distinct row `widths`, the flattened `cells` and the `finite_cells`."""
    # `array_contains` returns null for null cells. Together with the min/max check, it lets valid frames skip the slow lambda.
    peak_expr = "greatest(array_max(cells), -array_min(cells))"
    all_finite_expr = (
        f"{is_finite(peak_expr)} AND NOT array_contains(cells, double('nan'))"
    )
    return frames.selectExpr(
        "*",
        "array_distinct(transform(spec, band -> array_size(band))) AS widths",
        f"{evaluate_once('flatten(array_compact(spec))')} AS cells",
    ).selectExpr(
        "*",
        f"if({all_finite_expr}, cells, filter(cells, cell -> {is_finite('cell')})) AS finite_cells",
    )


def summarize_quality_by_archive(frames: DataFrame) -> DataFrame:
    """Return frame counts by quality grade and the range of finite cell values per `archive_name`."""
    grade_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in _QUALITY_CHECKS.items()
    )
    return (
        _with_cells(frames)
        .selectExpr(
            "*",
            "array_min(finite_cells) AS min_cell",
            "array_max(finite_cells) AS max_cell",
        )
        .selectExpr(
            "archive_name", "min_cell", "max_cell", f"CASE {grade_cases} END AS grade"
        )
        .groupBy("archive_name")
        .agg(
            *parse_exprs(
                "count(*) AS n_frames",
                *(
                    f"count_if(grade = '{name}') AS n_{name}"
                    for name in _QUALITY_CHECKS
                ),
                "min(min_cell) AS min_cell",
                "max(max_cell) AS max_cell",
            )
        )
    )


def compute_band_profiles(frames: DataFrame) -> DataFrame:
    """Compute per-class mean level and power for each frequency band and time step, over all-finite 32x32 frames."""
    has_expected_shape = f"size(spec) = {FRAME_SIDE} AND forall(spec, band -> array_size(band) <=> {FRAME_SIDE})"
    profiles = (
        _with_cells(frames.where(has_expected_shape))
        .where(f"size(finite_cells) = {FRAME_SIDE * FRAME_SIDE}")
        .select(
            classify_by_keyword("label").alias("label"),
            compute_axis_profiles("spec", FRAME_SIDE).alias("profile"),
        )
    )
    healthy_power_expr = f"max(if(label = '{HEALTHY_CLASS}', power, null)) OVER (PARTITION BY axis, axis_index)"
    return (
        profiles.groupBy("label")
        .agg(
            *parse_exprs("count(*) AS n"), array_mean(profiles.profile).alias("profile")
        )
        .selectExpr("*", f"explode(sequence(0, {2 * FRAME_SIDE - 1})) AS place")
        .selectExpr(
            "label",
            f"if(place < {FRAME_SIDE}, 'band', 'step') AS axis",
            f"place % {FRAME_SIDE} AS axis_index",
            "n",
            "profile[place] AS level",
            f"profile[place + {2 * FRAME_SIDE}] AS power",
        )
        .selectExpr("*", f"power - {healthy_power_expr} AS power_deviation")
    )
