"""Time-domain frame statistics: the 19 features and the shape factors.

Quartiles require sorting each frame and moments require two passes over it. Spark
interprets such array lambdas element by element, so they run as NumPy kernels over Arrow
batches instead. Every kernel takes frames stacked along the first axis and returns NaN
for undefined results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rotorlens.functions.arrays import (
    to_arrow_columns,
    to_arrow_lists,
    flatten_to_numpy,
    build_double_schema,
    iter_chunk_slices,
)
from rotorlens.vocabulary import FEATURES

SHAPE_FACTORS = (
    "peak_to_peak",
    "variance",
    "crest_factor",
    "shape_factor",
    "impulse_factor",
)
MOMENTS = ("mean", "m2", "m3", "m4", "low", "high", "level", "power")


def sorted_quantile(sorted_values: np.ndarray, probability: float) -> np.ndarray:
    """Return the quantile by linear interpolation at position p(n-1) of the last axis, which must be sorted."""
    position = probability * (sorted_values.shape[-1] - 1)
    lower = sorted_values[..., int(position)]
    upper = sorted_values[..., int(np.ceil(position))]
    return lower + (upper - lower) * (position % 1)


def subtract_mean(values: np.ndarray) -> np.ndarray:
    """Subtract the mean along the last axis.

    Shifting by the first value beforehand avoids catastrophic cancellation under a large
    sensor bias, and gives exactly zero for constant input.
    """
    shifted = values - values[..., :1]
    return shifted - shifted.mean(axis=-1, keepdims=True)


def _mean_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right) / left.shape[1]


def _central_moments(
    deviations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    squares = deviations * deviations
    return (
        squares.mean(axis=1),
        _mean_product(squares, deviations),
        _mean_product(squares, squares),
    )


def _power_of_two_scale(magnitude: np.ndarray) -> np.ndarray:
    """Return a power of two near `magnitude`. Dividing by it is exact and keeps fourth powers within double range."""
    return np.ldexp(0.5, np.frexp(magnitude)[1])


def amplitude_kernel(values: np.ndarray) -> np.ndarray:
    """Compute the 13 amplitude features of each row."""
    with np.errstate(all="ignore"):
        sorted_values = np.sort(values, axis=1)
        minimum = sorted_values[:, 0]
        maximum = sorted_values[:, -1]
        p25, median, p75 = (
            sorted_quantile(sorted_values, probability)
            for probability in (0.25, 0.5, 0.75)
        )
        scale = _power_of_two_scale(maximum - minimum)
        m2, m3, m4 = _central_moments(subtract_mean(values) / scale[:, None])
        energy = np.square(values).sum(axis=1)
        power = energy / values.shape[1]
        return np.column_stack(
            [
                values.mean(axis=1),
                np.sqrt(m2) * scale,
                maximum,
                minimum,
                median,
                np.sqrt(power),
            ]
            + [m4 / m2**2 - 3, m3 / m2**1.5, p25, p75, p75 - p25, energy, power]
        )


def feature_kernel(frames: np.ndarray) -> np.ndarray:
    """Compute the 19 features of each matrix; all NaN if it is empty or contains a non-finite value."""
    if frames.size == 0:
        return np.full((len(frames), len(FEATURES)), np.nan)
    values = frames.reshape(len(frames), -1)
    columns = [amplitude_kernel(values)]
    with np.errstate(all="ignore"):
        shifted = frames - frames[:, :1, :1]
        for axis in (2, 1):
            profile = frames.mean(axis=axis)
            profile_std = np.sqrt(
                np.square(subtract_mean(shifted.mean(axis=axis))).mean(axis=1)
            )
            columns += [profile.mean(axis=1), profile_std, profile.max(axis=1)]
    return np.where(
        np.isfinite(values).all(axis=1, keepdims=True), np.column_stack(columns), np.nan
    )


def shape_kernel(frames: np.ndarray) -> np.ndarray:
    """Compute the `SHAPE_FACTORS` of each frame."""
    values = frames.reshape(len(frames), -1)
    with np.errstate(all="ignore"):
        normalized = np.abs(values)
        normalized /= normalized.max(axis=1, keepdims=True)
        rms = np.sqrt(_mean_product(normalized, normalized))
        mean_abs = normalized.mean(axis=1)
        variance = np.square(subtract_mean(values)).mean(axis=1)
        return np.column_stack(
            [np.ptp(values, axis=1), variance, 1 / rms, rms / mean_abs, 1 / mean_abs]
        )


def moment_kernel(values: np.ndarray) -> np.ndarray:
    """Compute the `MOMENTS` of each row as partial aggregates that can be merged across rows."""
    with np.errstate(all="ignore"):
        return np.column_stack(
            [
                values.mean(axis=1),
                *_central_moments(subtract_mean(values)),
                values.min(axis=1),
                values.max(axis=1),
            ]
            + [np.abs(values).mean(axis=1), _mean_product(values, values)]
        )


def _axis_profile_kernel(frames: np.ndarray) -> np.ndarray:
    squares = np.square(frames)
    return np.hstack(
        [
            frames.mean(axis=2),
            frames.mean(axis=1),
            squares.mean(axis=2),
            squares.mean(axis=1),
        ]
    )


def _iter_valid_frames(specs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (batch indices, stacked frames) for the non-empty, rectangular, finite specs, grouped by shape."""
    heights = specs.value_lengths().fill_null(0).to_numpy()
    nonempty_indices = np.flatnonzero(heights)
    if not len(nonempty_indices):
        return
    row_widths = specs.flatten().value_lengths().fill_null(0).to_numpy()
    row_offsets = (np.cumsum(heights) - heights)[nonempty_indices]
    value_offsets = (np.cumsum(row_widths) - row_widths)[row_offsets]
    widths = np.minimum.reduceat(row_widths, row_offsets)
    is_rectangular = (widths > 0) & (
        widths == np.maximum.reduceat(row_widths, row_offsets)
    )
    shapes = np.column_stack([heights[nonempty_indices], widths])
    values = flatten_to_numpy(specs)
    for shape in np.unique(shapes[is_rectangular], axis=0):
        group_indices = np.flatnonzero(is_rectangular & (shapes == shape).all(axis=1))
        windows = sliding_window_view(values, shape.prod())
        for chunk in iter_chunk_slices(len(group_indices), shape.prod()):
            flat_frames = windows[value_offsets[group_indices[chunk]]]
            is_finite = np.isfinite(flat_frames).all(axis=1)
            if is_finite.any():
                yield nonempty_indices[group_indices[chunk]][is_finite], flat_frames[
                    is_finite
                ].reshape(-1, *shape)


def _apply_kernel_to_specs(
    kernel: Callable[[np.ndarray], np.ndarray], specs: pa.Array, n_outputs: int
) -> np.ndarray:
    results = np.full((len(specs), n_outputs), np.nan)
    for indices, frames in _iter_valid_frames(specs):
        results[indices] = kernel(frames)
    return results


def _map_spec_to_struct(
    kernel: Callable[[np.ndarray], np.ndarray], spec: Column | str, names: Sequence[str]
) -> Column:
    def measure_frames(specs: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            to_arrow_columns(_apply_kernel_to_specs(kernel, specs, len(names))),
            list(names),
        )

    return arrow_udf(measure_frames, build_double_schema(names))(spec)


def compute_matrix_features(spec: Column | str) -> Column:
    """Return a matrix's 19 features as a struct; all null unless the matrix is non-empty, rectangular and finite."""
    return _map_spec_to_struct(feature_kernel, spec, FEATURES)


def compute_shape_factors(spec: Column | str) -> Column:
    """Return a matrix's `SHAPE_FACTORS` as a struct; all null unless the matrix is non-empty, rectangular and finite."""
    return _map_spec_to_struct(shape_kernel, spec, SHAPE_FACTORS)


def compute_axis_profiles(spec: Column | str, side_length: int) -> Column:
    """Concatenate the row means, column means, row mean squares and column mean squares of a square matrix."""

    def axis_profiles(specs: pa.Array) -> pa.Array:
        return to_arrow_lists(
            _apply_kernel_to_specs(_axis_profile_kernel, specs, 4 * side_length)
        )

    return arrow_udf(axis_profiles, "array<double>")(spec)
