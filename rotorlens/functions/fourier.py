"""Frequency-domain kernels. Each takes one frame, or one spectrum, per row."""

import numpy as np

from rotorlens.functions.amplitude import subtract_mean

# Magnitudes closer than this fraction of the signal's range differ only by FFT rounding error and count as tied.
TIE_TOLERANCE = 1e-14

# The first four are measured in frequency bins.
SPECTRUM_SHAPE = (
    "mean_frequency",
    "frequency_center",
    "rms_frequency",
    "peak_frequency",
    "spectral_kurtosis",
)


def magnitude_kernel(frames: np.ndarray) -> np.ndarray:
    """Compute the unwindowed FFT magnitudes of bins 1 to n/2, divided by n; exactly zero for a constant frame."""
    return np.abs(np.fft.rfft(subtract_mean(frames), axis=1)[:, 1:]) / frames.shape[1]


def power_kernel(frames: np.ndarray) -> np.ndarray:
    """Compute the power spectrum (squared magnitudes) for bins 1 to n/2."""
    return np.square(magnitude_kernel(frames))


def spectrum_shape_kernel(frames: np.ndarray) -> np.ndarray:
    """Compute each frame's `SPECTRUM_SHAPE`. All are NaN for a constant frame; kurtosis is NaN for a flat spectrum."""
    with np.errstate(all="ignore"):
        magnitudes = magnitude_kernel(frames) / np.ptp(frames, axis=1, keepdims=True)
        bins = np.arange(1.0, magnitudes.shape[1] + 1)
        powers = np.square(magnitudes)
        total_magnitude = magnitudes.sum(axis=1)
        is_max = magnitudes >= magnitudes.max(axis=1, keepdims=True) - TIE_TOLERANCE
        squared_deviations = np.square(subtract_mean(magnitudes))
        kurtosis = (
            np.square(squared_deviations).mean(axis=1)
            / np.square(squared_deviations.mean(axis=1))
            - 3
        )
        return np.column_stack(
            [
                powers @ bins / powers.sum(axis=1),
                magnitudes @ bins / total_magnitude,
                np.sqrt(magnitudes @ np.square(bins) / total_magnitude),
                np.where(is_max.any(axis=1), bins[is_max.argmax(axis=1)], np.nan),
                np.where(is_max.all(axis=1), np.nan, kurtosis),
            ]
        )


def find_top_peaks(spectra: np.ndarray, n_peaks: int) -> np.ndarray:
    """Return the bins of the `n_peaks` highest local maxima of each spectrum, highest first, padded with NaN."""
    interior = spectra[:, 1:-1]
    tolerance = TIE_TOLERANCE * spectra.sum(axis=1, keepdims=True)
    is_peak = interior > np.maximum(spectra[:, :-2], spectra[:, 2:]) + tolerance
    heights = np.where(is_peak, interior, -np.inf)
    rows = np.arange(len(spectra))
    bins = np.full((len(spectra), n_peaks), np.nan)
    for rank in range(n_peaks):
        peak_indices = (
            heights >= heights.max(axis=1, keepdims=True) - tolerance
        ).argmax(axis=1)
        bins[:, rank] = np.where(
            np.isfinite(heights[rows, peak_indices]), peak_indices + 2, np.nan
        )
        heights[rows, peak_indices] = -np.inf
    return bins
