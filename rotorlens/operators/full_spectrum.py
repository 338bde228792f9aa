"""Compute a full-length FFT of each recording and aggregate it into 64 frequency bands.

A recording that fits in one segment uses a single FFT. Longer recordings use the four-step
algorithm (Bailey, 1990): the N samples are arranged in a row-major matrix; column panels
are transformed and multiplied by twiddle factors; then each row is transformed. Each of
the two transposes is a shuffle, and per-task data is bounded by the segment length or
the square root of N, whichever is greater.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotorlens.functions.amplitude import subtract_mean
from rotorlens.functions.arrays import to_arrow_lists, flatten_to_numpy
from rotorlens.functions.expressions import parse_exprs, evaluate_once
from rotorlens.functions.fourier import TIE_TOLERANCE
from rotorlens.operators.framing import SEGMENT_LENGTH, split_by_length, build_segments
from rotorlens.operators.joins import skew_aware_join
from rotorlens.workspace import checkpoint

N_BANDS = 64

_BAND_SCHEMA = "source_file string, band int, padded_length bigint, peak_bin bigint, peak_magnitude double, band_power double"
# A chunk of contiguous values, shuffled to the panel or row with index `target` and written at `offset`.
_CHUNK_SCHEMA = "source_file string, n bigint, span double, target bigint, offset bigint, run array<double>"


class _FftLayout(NamedTuple):
    n_rows: int
    n_columns: int
    panel_width: int


def _padded_length(n: int) -> int:
    return 1 << (n - 1).bit_length()


def _plan_fft_layout(n: int, segment_length: int) -> _FftLayout:
    """Choose a matrix layout for `n` samples with `n_rows <= n_columns` and as many values per panel as per row."""
    n_fft = _padded_length(n)
    n_columns = min(
        n_fft, max(_padded_length(segment_length), 1 << (n_fft.bit_length() // 2))
    )
    n_rows = n_fft // n_columns
    return _FftLayout(n_rows, n_columns, n_columns // n_rows)


def _summarize_bands(
    bins: np.ndarray, magnitudes: np.ndarray, n_fft: int, signal_range: float
) -> dict[str, np.ndarray]:
    """Compute the peak and power of each band covered by `bins`, which must be sorted in ascending order."""
    band = 2 * N_BANDS * (bins - 1) // n_fft
    starts = np.flatnonzero(np.diff(band, prepend=-1))
    peaks = np.maximum.reduceat(magnitudes, starts)
    is_peak = (
        magnitudes
        >= np.repeat(peaks, np.diff(starts, append=len(bins)))
        - TIE_TOLERANCE * signal_range
    )
    return {
        "band": band[starts].astype(np.int32),
        "padded_length": np.full(len(starts), n_fft),
        "peak_bin": np.minimum.reduceat(np.where(is_peak, bins, n_fft), starts),
        "peak_magnitude": peaks,
        "band_power": np.add.reduceat(np.square(magnitudes), starts),
    }


def _fft_whole_recordings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        band_summaries = []
        for cells in batch["cells"]:
            values = flatten_to_numpy(cells.values.drop_null())
            n_fft = _padded_length(len(values))
            magnitudes = np.abs(np.fft.rfft(subtract_mean(values), n_fft)[1:]) / len(
                values
            )
            band_summaries.append(
                _summarize_bands(
                    np.arange(1, n_fft // 2 + 1), magnitudes, n_fft, np.ptp(values)
                )
            )
        recording_indices = np.repeat(
            np.arange(len(band_summaries)),
            [len(bands["band"]) for bands in band_summaries],
        )
        columns = {
            name: np.concatenate([bands[name] for bands in band_summaries])
            for name in band_summaries[0]
        }
        yield pa.record_batch(
            {"source_file": batch["source_file"].take(recording_indices), **columns}
        )


def _build_chunk_batch(
    metadata: dict, targets: np.ndarray, offsets: np.ndarray, chunks: pa.Array
) -> pa.RecordBatch:
    metadata_columns = {
        name: pa.repeat(metadata[name], len(targets))
        for name in ("source_file", "n", "span")
    }
    return pa.record_batch(
        {**metadata_columns, "target": targets, "offset": offsets, "run": chunks}
    )


def _assemble_chunks(chunks: pa.Table, length: int) -> np.ndarray:
    """Write the chunks of one panel or row into a zero-filled array at their offsets."""
    lists = chunks["run"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    values = flatten_to_numpy(lists)
    assembled = np.zeros(length)
    assembled[
        np.repeat(chunks["offset"].to_numpy() - (np.cumsum(sizes) - sizes), sizes)
        + np.arange(len(values))
    ] = values
    return assembled


def _origin(chunks: pa.Table) -> dict:
    return chunks.drop_columns("run").slice(0, 1).to_pylist()[0]


def _split_into_panel_chunks(
    segment: dict, values: np.ndarray, layout: _FftLayout
) -> pa.RecordBatch:
    """Split a segment by panel. Consecutive samples stay contiguous within a panel, so each needs only one chunk."""
    row, column = np.divmod(segment["start"] + np.arange(len(values)), layout.n_columns)
    panel, panel_column = np.divmod(column, layout.panel_width)
    order = np.argsort(panel, kind="stable")
    starts = np.flatnonzero(np.diff(panel[order], prepend=-1))
    chunks = pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values[order] - segment["mean"]
    )
    first = order[starts]
    return _build_chunk_batch(
        segment,
        panel[first],
        row[first] * layout.panel_width + panel_column[first],
        chunks,
    )


def _fft_panel(chunks: pa.Table, segment_length: int) -> pa.Table:
    """Compute the FFT of each panel column. The input is real, so the conjugate-symmetric rows are omitted."""
    metadata = _origin(chunks)
    n_rows, n_columns, width = _plan_fft_layout(metadata["n"], segment_length)
    panel = np.fft.rfft(
        _assemble_chunks(chunks, n_rows * width).reshape(n_rows, width), axis=0
    )
    rows = np.arange(len(panel))
    first_column = metadata["target"] * width
    panel *= np.exp(
        -2j
        * np.pi
        * np.outer(rows, first_column + np.arange(width))
        / (n_rows * n_columns)
    )
    interleaved = to_arrow_lists(np.ascontiguousarray(panel).view(np.float64))
    return pa.table(
        _build_chunk_batch(
            metadata, rows, np.full(len(rows), 2 * first_column), interleaved
        )
    )


def _fft_row(chunks: pa.Table, segment_length: int) -> pa.Table:
    """Compute the FFT of one row and aggregate it into bands.

    The upper half supplies the magnitudes of the omitted conjugate row, unless the row is its own conjugate.
    """
    metadata = _origin(chunks)
    n_rows, n_columns, _ = _plan_fft_layout(metadata["n"], segment_length)
    n_fft = n_rows * n_columns
    row = metadata["target"]
    magnitudes = (
        np.abs(np.fft.fft(_assemble_chunks(chunks, 2 * n_columns).view(np.complex128)))
        / metadata["n"]
    )
    bins = row + n_rows * np.arange(n_columns)
    if 2 * row % n_rows:
        bins = np.minimum(bins, n_fft - bins)
    indices = np.flatnonzero((bins > 0) & (bins <= n_fft // 2))
    indices = indices[np.argsort(bins[indices], kind="stable")]
    bands = _summarize_bands(
        bins[indices], magnitudes[indices], n_fft, metadata["span"]
    )
    metadata_columns = {
        name: pa.repeat(metadata[name], len(bands["band"]))
        for name in ("span", "source_file")
    }
    return pa.table({**metadata_columns, **bands})


def _build_segments_with_offsets(signals: DataFrame, segment_length: int) -> DataFrame:
    """Build segments with their `start` offset (excluding gaps) and the recording's `n`, `mean` and `span`."""
    segments = checkpoint(
        build_segments(signals, segment_length).where("n > 0").drop("strip_nos")
    )
    recording_window = "OVER (PARTITION BY source_file)"
    offsets = segments.selectExpr(
        "source_file",
        "stretch_no",
        "n AS size",
        "array_min(cells) AS low",
        "array_max(cells) AS high",
        "aggregate(cells, 0D, (total, cell) -> total + coalesce(cell - low, 0D)) AS above_low",
    ).selectExpr(
        "source_file",
        "stretch_no",
        "sum(size) OVER (PARTITION BY source_file ORDER BY stretch_no ROWS UNBOUNDED PRECEDING) - size AS start",
        f"sum(size) {recording_window} AS n",
        f"sum(size * low + above_low) {recording_window} / sum(size) {recording_window} AS mean",
        f"max(high) {recording_window} - min(low) {recording_window} AS span",
    )
    return skew_aware_join(
        segments.drop("n"), offsets.where("span > 0"), ["source_file", "stretch_no"]
    )


def _compute_long_band_peaks(signals: DataFrame, segment_length: int) -> DataFrame:
    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, cells in zip(
                batch.drop_columns("cells").to_pylist(), batch["cells"], strict=True
            ):
                yield _split_into_panel_chunks(
                    segment,
                    flatten_to_numpy(cells.values.drop_null()),
                    _plan_fft_layout(segment["n"], segment_length),
                )

    def transform_panel(chunks: pa.Table) -> pa.Table:
        return _fft_panel(chunks, segment_length)

    def transform_row(chunks: pa.Table) -> pa.Table:
        return _fft_row(chunks, segment_length)

    return (
        _build_segments_with_offsets(signals, segment_length)
        .mapInArrow(split_segments, _CHUNK_SCHEMA)
        .groupBy("source_file", "target")
        .applyInArrow(transform_panel, _CHUNK_SCHEMA)
        .groupBy("source_file", "target")
        .applyInArrow(transform_row, f"span double, {_BAND_SCHEMA}")
        .selectExpr(
            "*", "max(peak_magnitude) OVER (PARTITION BY source_file, band) AS highest"
        )
        .groupBy("source_file", "band", "padded_length")
        .agg(
            *parse_exprs(
                f"min(if(peak_magnitude >= highest - {TIE_TOLERANCE}D * span, peak_bin, null)) AS peak_bin",
                "max(peak_magnitude) AS peak_magnitude",
                "sum(band_power) AS band_power",
            )
        )
    )


def compute_band_peaks(
    signals: DataFrame, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Compute the spectral peak and power per band for each non-constant recording.

    Missing samples are dropped, the mean is subtracted, and the signal is zero-padded to a power-of-two length.
    """
    by_length = split_by_length(signals, segment_length)
    short_peaks = (
        build_segments(by_length.short, segment_length)
        .selectExpr("source_file", f"{evaluate_once('cells')} AS cells")
        .where("array_min(cells) < array_max(cells)")
        .mapInArrow(_fft_whole_recordings, _BAND_SCHEMA)
    )
    return (
        short_peaks
        if by_length.long is None
        else short_peaks.unionByName(
            _compute_long_band_peaks(by_length.long, segment_length)
        )
    )
