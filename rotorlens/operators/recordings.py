"""Amplitude statistics for raw recordings. Samples are deduplicated and non-finite values are ignored.

Statistics that need exact quartiles have two code paths. A recording that fits in one segment
is processed in a single pass. Longer recordings stay packed in strips: histogram refinement finds
the quartiles and aggregations compute the rest, without shuffling the samples again.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rotorlens.functions.amplitude import (
    MOMENTS,
    amplitude_kernel,
    moment_kernel,
    sorted_quantile,
)
from rotorlens.functions.arrays import (
    to_arrow_columns,
    flatten_to_numpy,
    build_double_schema,
    map_to_struct,
)
from rotorlens.functions.expressions import parse_exprs, is_finite, percent
from rotorlens.functions.labels import (
    classify_by_file_name,
    argmax_class,
    infer_signal_label,
)
from rotorlens.operators.framing import (
    FRAME_LENGTH,
    SEGMENT_LENGTH,
    STRIP_LENGTH,
    build_complete_frames,
    aggregate_samples,
    explode_strips,
    split_by_length,
    build_segments,
    pack_strips,
)
from rotorlens.operators.joins import skew_aware_join, merge_join
from rotorlens.operators.quantiles import (
    IQR_MULTIPLIER,
    FENCE_EXPRS,
    exact_quantiles,
    approx_quartiles_expr,
)
from rotorlens.vocabulary import AMPLITUDE_FEATURES, CLASSES
from rotorlens.workspace import checkpoint

_SHAPE_STATISTIC_EXPRS = (
    "try_divide(m4, m2 * m2) - 3 AS kurtosis",
    "try_divide(m3, m2 * sqrt(m2)) AS skewness",
)

_OUTLIER_FIELDS = pa.struct(
    {
        "low_fence": pa.float64(),
        "high_fence": pa.float64(),
        "n_low": pa.int64(),
        "n_high": pa.int64(),
        "worst_pos": pa.int64(),
        "worst_value": pa.float64(),
    }
)


def _samples_with_quartiles(signals: DataFrame) -> DataFrame:
    """Return deduplicated finite samples with their recording's `n`, quartiles, `min` and `max`."""
    strips = checkpoint(pack_strips(signals))
    extremes = strips.groupBy("source_file").agg(
        *parse_exprs("min(array_min(cells)) AS min", "max(array_max(cells)) AS max")
    )
    recording_stats = merge_join(
        exact_quantiles(explode_strips(strips), ["source_file"]),
        extremes,
        ["source_file"],
    )
    return explode_strips(skew_aware_join(strips, recording_stats, ["source_file"]))


def _measure_amplitudes(recordings: pa.Array) -> pa.Array:
    features = np.full((len(recordings), len(AMPLITUDE_FEATURES)), np.nan)
    for index, cells in enumerate(recordings):
        values = flatten_to_numpy(cells.values.drop_null())
        if len(values):
            features[index] = amplitude_kernel(values[None])
    return pa.StructArray.from_arrays(
        to_arrow_columns(features), list(AMPLITUDE_FEATURES)
    )


def _compute_long_amplitudes(signals: DataFrame) -> DataFrame:
    # The median is within one standard deviation of the mean, so moments about it convert to central moments
    # without catastrophic cancellation. Scaling by the value range keeps fourth powers representable as doubles.
    moment_exprs = [f"avg({' * '.join(['offset'] * k)}) AS a{k}" for k in (1, 2, 3, 4)]
    recording_stat_exprs = (
        f"max({name}) AS {name}" for name in ("n", "q1", "median", "q3", "min", "max")
    )
    return (
        _samples_with_quartiles(signals)
        .selectExpr("*", "if(max > min, (value - median) / (max - min), 0) AS offset")
        .groupBy("source_file")
        .agg(
            *parse_exprs(
                *recording_stat_exprs, "sum(value * value) AS energy", *moment_exprs
            )
        )
        .selectExpr(
            "*",
            "a2 - a1 * a1 AS m2",
            "a3 - 3 * a1 * a2 + 2 * pow(a1, 3) AS m3",
            "a4 - 4 * a1 * a3 + 6 * a1 * a1 * a2 - 3 * pow(a1, 4) AS m4",
        )
        .selectExpr(
            "*",
            "median + a1 * (max - min) AS mean",
            "sqrt(m2) * (max - min) AS std",
            "sqrt(energy / n) AS rms",
            *_SHAPE_STATISTIC_EXPRS,
            "q1 AS p25",
            "q3 AS p75",
            "q3 - q1 AS iqr",
            "energy / n AS power",
        )
    )


def compute_amplitude_statistics(
    signals: DataFrame, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Compute the value count `n` and the 13 amplitude features per recording. Features are null when `n` is 0."""
    by_length = split_by_length(signals, segment_length)
    amplitude_udf = arrow_udf(
        _measure_amplitudes, build_double_schema(AMPLITUDE_FEATURES)
    )
    short_stats = (
        build_segments(by_length.short, segment_length)
        .withColumn("measures", amplitude_udf("cells"))
        .select("source_file", "n", "measures.*")
    )
    if by_length.long is None:
        return short_stats
    long_stats = by_length.long_files.join(
        _compute_long_amplitudes(by_length.long), "source_file", "left"
    )
    return short_stats.unionByName(
        long_stats.selectExpr("source_file", "coalesce(n, 0) AS n", *AMPLITUDE_FEATURES)
    )


def _summarize_recording_outliers(strip_nos: np.ndarray, cells: np.ndarray) -> tuple:
    sorted_values = np.sort(cells[~np.isnan(cells)])
    q1 = sorted_quantile(sorted_values, 0.25)
    q3 = sorted_quantile(sorted_values, 0.75)
    low = q1 - IQR_MULTIPLIER * (q3 - q1)
    high = q3 + IQR_MULTIPLIER * (q3 - q1)
    n_low = np.count_nonzero(cells < low)
    n_high = np.count_nonzero(cells > high)
    if not n_low + n_high:
        return low, high, 0, 0, None, None
    worst_index = np.nanargmax(np.maximum(low - cells, cells - high))
    strip_index, offset = divmod(worst_index, STRIP_LENGTH)
    return (
        low,
        high,
        n_low,
        n_high,
        strip_nos[strip_index] * STRIP_LENGTH + offset,
        cells[worst_index],
    )


def _find_outliers(strip_nos: pa.Array, cells: pa.Array) -> pa.Array:
    recordings = zip(strip_nos, cells, strict=True)
    return pa.array(
        [
            _summarize_recording_outliers(
                flatten_to_numpy(strip_ids.values), flatten_to_numpy(samples.values)
            )
            for strip_ids, samples in recordings
        ],
        _OUTLIER_FIELDS,
    )


def _find_long_recording_outliers(signals: DataFrame) -> DataFrame:
    samples = _samples_with_quartiles(signals).selectExpr("*", *FENCE_EXPRS)
    fence_distance = "greatest(low_fence - value, value - high_fence)"
    counts = samples.groupBy("source_file").agg(
        *parse_exprs(
            *(f"max({name}) AS {name}" for name in ("n", "low_fence", "high_fence")),
            "count_if(value < low_fence) AS n_low",
            "count_if(value > high_fence) AS n_high",
        )
    )
    # `min` over structs uses sort-based aggregation, so filter to the outliers first.
    outliers = samples.where(f"{fence_distance} > 0")
    worst_structs = outliers.groupBy("source_file").agg(
        *parse_exprs(f"min(struct(-{fence_distance}, pos, value)) AS worst")
    )
    worst_outliers = worst_structs.selectExpr(
        "source_file", "worst.pos AS worst_pos", "worst.value AS worst_value"
    )
    return merge_join(counts, worst_outliers, ["source_file"], "left")


def find_iqr_outliers(
    signals: DataFrame, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return the IQR fences, low and high outlier counts and most extreme outlier per recording with finite values."""
    by_length = split_by_length(signals, segment_length)
    outlier_udf = arrow_udf(_find_outliers, from_arrow_type(_OUTLIER_FIELDS))
    short_outliers = (
        build_segments(by_length.short, segment_length)
        .where("n > 0")
        .withColumn("outliers", outlier_udf("strip_nos", "cells"))
        .select("source_file", "n", "outliers.*")
    )
    return (
        short_outliers
        if by_length.long is None
        else short_outliers.unionByName(_find_long_recording_outliers(by_length.long))
    )


def _get_labelled_samples(signals: DataFrame) -> DataFrame:
    return explode_strips(
        pack_strips(signals).withColumn("label", infer_signal_label())
    )


def summarize_by_label(signals: DataFrame) -> DataFrame:
    """Compute recording and value counts, percentage of all values, mean, std, min and max per fault type."""
    summary = (
        _get_labelled_samples(signals)
        .groupBy("label")
        .agg(
            *parse_exprs(
                "count(DISTINCT source_file) AS n_files",
                "count(*) AS n",
                "avg(value) AS mean",
                "stddev_pop(value) AS std",
                "min(value) AS min",
                "max(value) AS max",
            )
        )
    )
    # There are at most four labels, so it is safe to collect their rows into one array to compute the total.
    return (
        summary.agg(
            *parse_exprs("sum(n) AS total", "collect_list(struct(*)) AS labels")
        )
        .selectExpr("total", "inline(labels)")
        .selectExpr(
            "label",
            "n_files",
            "n",
            f"{percent('n', 'total')} AS pct",
            "mean",
            "std",
            "min",
            "max",
        )
    )


def estimate_quartiles_by_label(signals: DataFrame) -> DataFrame:
    """Count values and estimate their quartiles per fault type using a mergeable sketch."""
    return (
        _get_labelled_samples(signals)
        .groupBy("label")
        .agg(
            *parse_exprs(
                "count(*) AS n", f"{approx_quartiles_expr('value')} AS quartiles"
            )
        )
        .selectExpr(
            "label",
            "n",
            "quartiles[0] AS p25",
            "quartiles[1] AS median",
            "quartiles[2] AS p75",
        )
    )


def compute_plot_envelope(signals: DataFrame, n_buckets: int = 200) -> DataFrame:
    """Downsample each recording to at most `n_buckets` equal-width buckets, keeping the min and max of each."""
    bucket_widths = signals.groupBy("source_file").agg(
        *parse_exprs(f"max(pos) DIV {n_buckets} + 1 AS width")
    )
    bucketed = skew_aware_join(
        signals.where(is_finite("value")), bucket_widths, ["source_file"]
    ).selectExpr(
        "*",
        "int(pos DIV width) AS bucket_no",
        "pos DIV 64 AS word",
        "shiftleft(1L, int(pos % 64)) AS bit",
    )
    # Count distinct positions with a bitmap to avoid shuffling the samples for deduplication.
    bitmaps = aggregate_samples(
        bucketed,
        ["width", "bucket_no", "word"],
        "bit_or(bit) AS seen",
        "min(value) AS low",
        "max(value) AS high",
    )
    return bitmaps.groupBy(
        *parse_exprs("source_file", "bucket_no", "bucket_no * width AS start_pos")
    ).agg(
        *parse_exprs(
            "sum(bit_count(seen)) AS n",
            "min(low) AS min_value",
            "max(high) AS max_value",
        )
    )


def compute_window_indicators(
    signals: DataFrame, window_length: int = FRAME_LENGTH
) -> DataFrame:
    """Compute ten condition indicators over complete windows of `window_length` samples with 50% overlap.

    Moments are computed once per half-window and merged across adjacent halves (Pébay, 2008), so
    the overlap duplicates only a few statistics rather than the samples.
    """
    return (
        build_complete_frames(signals, window_length // 2)
        .select(
            "source_file",
            "frame_id",
            map_to_struct(moment_kernel, "spec", MOMENTS).alias("half"),
        )
        .selectExpr(
            "source_file",
            "half.*",
            "stack(2, frame_id, -1, frame_id - 1, 1) AS (window_id, side)",
        )
        .groupBy("source_file", "window_id")
        .agg(
            *parse_exprs(
                "count(*) AS halves",
                *(f"avg({name}) AS {name}" for name in ("mean", "level", "power")),
                *(f"avg(m{k}) AS within{k}" for k in (2, 3, 4)),
                *(
                    f"avg(side * {name}) AS {name}_step"
                    for name in ("mean", "m2", "m3")
                ),
                "max(high) - min(low) AS peak_to_peak",
                "greatest(max(high), -min(low)) AS peak",
            )
        )
        .where("halves = 2")
        .selectExpr(
            "*",
            "within2 + pow(mean_step, 2) AS m2",
            "within3 + 3 * mean_step * m2_step AS m3",
            "within4 + 4 * mean_step * m3_step + 6 * pow(mean_step, 2) * within2 + pow(mean_step, 4) AS m4",
            "sqrt(power) AS rms",
        )
        .selectExpr(
            "source_file",
            "window_id",
            "mean",
            "m2 AS variance",
            "sqrt(m2) AS std",
            "rms",
            "peak_to_peak",
            *_SHAPE_STATISTIC_EXPRS,
            "try_divide(peak, rms) AS crest_factor",
            "try_divide(rms, level) AS shape_factor",
            "try_divide(peak, level) AS impulse_factor",
        )
    )


def classify_by_majority_vote(scored_frames: DataFrame) -> DataFrame:
    """Classify each recording by majority vote of its scored frames and compare with the label from its file name."""
    vote_columns = {f"votes_{name}": name for name in CLASSES}
    return (
        scored_frames.where("prediction IS NOT NULL")
        .groupBy("source_file")
        .agg(
            *parse_exprs(
                "count(*) AS n_frames",
                "avg(confidence) AS mean_confidence",
                *(
                    f"count_if(prediction = '{name}') AS {column}"
                    for column, name in vote_columns.items()
                ),
            )
        )
        .selectExpr(
            "source_file",
            "n_frames",
            f"{argmax_class(list(vote_columns))} AS verdict",
            f"greatest({', '.join(vote_columns)}) / n_frames AS verdict_share",
            "mean_confidence",
        )
        .withColumn("label", classify_by_file_name())
        .selectExpr("*", "verdict = label AS agrees")
    )
