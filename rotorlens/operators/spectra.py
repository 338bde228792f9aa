"""Per-frame and averaged spectra, computed from the complete 1024-sample frames of recordings."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from rotorlens.functions.amplitude import SHAPE_FACTORS, amplitude_kernel, shape_kernel
from rotorlens.functions.arrays import map_to_array, map_to_struct
from rotorlens.functions.expressions import parse_exprs
from rotorlens.functions.fourier import (
    SPECTRUM_SHAPE,
    TIE_TOLERANCE,
    magnitude_kernel,
    power_kernel,
    spectrum_shape_kernel,
    find_top_peaks,
)
from rotorlens.functions.labels import classify_by_file_name, infer_signal_label
from rotorlens.operators.coverage import filter_valid_sample_rates
from rotorlens.operators.frames import array_mean
from rotorlens.operators.framing import FRAME_LENGTH, build_complete_frames
from rotorlens.operators.joins import skew_aware_join, merge_join
from rotorlens.vocabulary import AMPLITUDE_FEATURES, HEALTHY_CLASS

_BINS = FRAME_LENGTH // 2

# A recording's frames within a task are pre-aggregated to one spectrum before the shuffle. 16 frames hold 128 KiB of samples.
_FRAMES_PER_GROUP = 16


def _bin_to_hertz_expr(bin_expr: str) -> str:
    return f"double({bin_expr}) * sample_rate_hz / {FRAME_LENGTH}"


def _spectral_shape_exprs() -> list[str]:
    *frequency_columns, kurtosis_column = SPECTRUM_SHAPE
    return [
        *(f"{_bin_to_hertz_expr(name)} AS {name}" for name in frequency_columns),
        kurtosis_column,
    ]


def _with_sample_rate(frames: DataFrame, recordings: DataFrame) -> DataFrame:
    return skew_aware_join(
        frames, filter_valid_sample_rates(recordings), ["source_file"], "left"
    )


def _apply_frame_kernel(
    signals: DataFrame,
    kernel: Callable[[np.ndarray], np.ndarray],
    frames_per_group: int = 1,
) -> DataFrame:
    frames = build_complete_frames(signals, together=frames_per_group)
    return frames.select(
        "source_file", "frame_id", map_to_array(kernel, "spec").alias("spectrum")
    )


def _average_spectra(spectra: DataFrame, *keys: str) -> DataFrame:
    return spectra.groupBy(*keys).agg(
        *parse_exprs("count(*) AS n_frames"),
        array_mean(spectra.spectrum).alias("spectrum"),
    )


def compute_frame_spectra(signals: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute magnitude spectra, with one row per frame and frequency bin."""
    return (
        _with_sample_rate(_apply_frame_kernel(signals, magnitude_kernel), recordings)
        .selectExpr("*", "posexplode_outer(spectrum) AS (place, magnitude)")
        .selectExpr(
            "source_file",
            "frame_id",
            "place + 1 AS bin",
            f"{_bin_to_hertz_expr('bin')} AS frequency_hz",
            "magnitude",
        )
    )


def compute_frequency_features(signals: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute each frame's spectral shape features: frequency statistics in hertz and spectral kurtosis."""
    shape_struct = map_to_struct(spectrum_shape_kernel, "spec", SPECTRUM_SHAPE)
    features = (
        build_complete_frames(signals)
        .withColumn("shape", shape_struct)
        .select("source_file", "frame_id", "shape.*")
    )
    return _with_sample_rate(features, recordings).selectExpr(
        "source_file", "frame_id", *_spectral_shape_exprs()
    )


def _indicator_kernel(frames: np.ndarray) -> np.ndarray:
    return np.hstack(
        [amplitude_kernel(frames), shape_kernel(frames), spectrum_shape_kernel(frames)]
    )


def compute_condition_indicators(
    signals: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Compute each frame's label and its seven time-domain, five frequency-domain and three statistical indicators."""
    indicator_struct = map_to_struct(
        _indicator_kernel,
        "spec",
        (*AMPLITUDE_FEATURES, *SHAPE_FACTORS, *SPECTRUM_SHAPE),
    )
    frames = (
        build_complete_frames(signals)
        .withColumn("measures", indicator_struct)
        .select("source_file", "frame_id", "measures.*")
    )
    indicators = _with_sample_rate(frames, recordings).selectExpr(
        *("source_file", "frame_id"),
        *(
            "rms",
            "peak_to_peak",
            "kurtosis",
            "skewness",
            "crest_factor",
            "shape_factor",
            "impulse_factor",
        ),
        *_spectral_shape_exprs(),
        *("mean", "std", "variance"),
    )
    return indicators.withColumn("label", classify_by_file_name())


def compute_mean_spectrum_by_label(
    signals: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Compute the mean spectrum per fault type and sample rate, and its deviation from that rate's healthy baseline."""
    spectra = skew_aware_join(
        _apply_frame_kernel(signals, magnitude_kernel),
        filter_valid_sample_rates(recordings),
        ["source_file"],
    )
    baseline_expr = f"max(if(label = '{HEALTHY_CLASS.lower()}', mean_magnitude, null)) OVER (PARTITION BY sample_rate_hz, place)"
    return (
        _average_spectra(
            spectra.withColumn("label", infer_signal_label()), "label", "sample_rate_hz"
        )
        .selectExpr(
            "label",
            "sample_rate_hz",
            "n_frames",
            "posexplode_outer(spectrum) AS (place, mean_magnitude)",
        )
        .selectExpr(
            "label",
            "sample_rate_hz",
            "place + 1 AS bin",
            f"{_bin_to_hertz_expr('place + 1')} AS frequency_hz",
            "n_frames",
            "mean_magnitude",
            f"mean_magnitude - {baseline_expr} AS deviation",
        )
    )


def find_spectral_peaks(
    signals: DataFrame, recordings: DataFrame, n_peaks: int = 5
) -> DataFrame:
    """Return the `n_peaks` highest local maxima of each recording's mean spectrum."""

    def find_peak_bins(spectra: np.ndarray) -> np.ndarray:
        return find_top_peaks(spectra, n_peaks)

    peaks = (
        _average_spectra(
            _apply_frame_kernel(signals, magnitude_kernel, _FRAMES_PER_GROUP),
            "source_file",
        )
        .withColumn("bins", map_to_array(find_peak_bins, "spectrum"))
        .selectExpr(
            "*", "posexplode(CAST(array_compact(bins) AS array<int>)) AS (earlier, bin)"
        )
        .selectExpr(
            "source_file",
            "earlier + 1 AS place",
            "bin",
            "spectrum[bin - 1] AS mean_magnitude",
        )
    )
    peaks_with_rate = merge_join(
        peaks, filter_valid_sample_rates(recordings), ["source_file"], "left"
    )
    return peaks_with_rate.selectExpr(
        "* EXCEPT (sample_rate_hz)", f"{_bin_to_hertz_expr('bin')} AS frequency_hz"
    )


def compute_snr(signals: DataFrame) -> DataFrame:
    """Compute each recording's signal-to-noise ratio, using the median bin power as the noise floor."""
    return (
        _average_spectra(
            _apply_frame_kernel(signals, power_kernel, _FRAMES_PER_GROUP), "source_file"
        )
        .selectExpr("source_file", "n_frames", "sort_array(spectrum) AS powers")
        .selectExpr(
            "source_file",
            "n_frames",
            "aggregate(powers, 0D, (total, power) -> total + power) AS total_power",
            f"{_BINS} * (powers[{_BINS // 2 - 1}] + powers[{_BINS // 2}]) / 2 AS noise_power",
        )
        .selectExpr("*", "try_divide(total_power - noise_power, noise_power) AS ratio")
        # Apply a tolerance, since rounding error can give a flat spectrum a slightly positive ratio.
        .selectExpr(
            "* EXCEPT (ratio)",
            f"if(ratio > {_BINS * TIE_TOLERANCE}D, 10 * log10(ratio), null) AS snr_db",
        )
    )
