"""Readers for frame archives: `.npz` files with a `data` array of frames and a `labels` array of strings.

Object arrays are detected from their headers and never unpickled, because
unpickling untrusted data allows arbitrary code execution.
"""

import io
import math
import zipfile
from collections.abc import Iterator

import numpy as np
from numpy.lib import format as npy
from pyspark.sql import DataFrame

from rotorlens.functions.amplitude import subtract_mean, feature_kernel
from rotorlens.functions.arrays import (
    to_arrow_columns,
    to_arrow_lists,
    build_double_schema,
    iter_chunk_slices,
)
from rotorlens.functions.labels import classify_by_keyword
from rotorlens.sources.decoding import RejectedFileError, Rows, decode_files
from rotorlens.vocabulary import FEATURES

EXTENSION = ".npz"

# Numeric dtypes that get a preview, and the preview length by number of dimensions.
_PROFILED_TYPES = ("float32", "float64", "int32", "int64")
_PREVIEW_LENGTHS = {1: 5, 2: 10, 3: 5}


def _read_array(npy_bytes: bytes) -> np.ndarray | None:
    """Read the array from a `.npy` archive member, or return None if it is pickled."""
    stream = io.BytesIO(npy_bytes)
    read_header = (
        npy.read_array_header_1_0
        if npy.read_magic(stream) == (1, 0)
        else npy.read_array_header_2_0
    )
    shape, column_major, dtype = read_header(stream)
    if dtype.hasobject:
        return None
    return np.ndarray(
        shape,
        dtype,
        npy_bytes,
        offset=stream.tell(),
        order="F" if column_major else "C",
    )


def _read_arrays(content: bytes) -> dict[str, np.ndarray | None]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [member for member in archive.infolist() if not member.is_dir()]
            return {
                member.filename.removesuffix(".npy"): _read_array(archive.read(member))
                for member in members
            }
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt input raises many unrelated exception types from the zip, inflate and header readers.
        raise RejectedFileError("unreadable") from exc


def _decode_labels(labels: np.ndarray) -> list[str]:
    """Decode fixed-width labels, stripping padding and replacing invalid Unicode with U+FFFD."""
    encoding = "utf-32-le" if labels.dtype.kind == "U" else "utf-8"
    width = labels.itemsize
    raw_bytes = labels.astype(labels.dtype.newbyteorder("<")).tobytes()
    return [
        raw_bytes[i * width : (i + 1) * width].decode(encoding, "replace").rstrip("\0")
        for i in range(len(labels))
    ]


def _read_frames_and_labels(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    arrays = _read_arrays(content)
    if "data" not in arrays or "labels" not in arrays:
        raise RejectedFileError("missing_array")
    frames, labels = arrays["data"], arrays["labels"]
    if frames is None or labels is None:
        raise RejectedFileError("pickled")
    if (
        (frames.ndim, labels.ndim) != (3, 1)
        or frames.dtype.kind not in "iuf"
        or labels.dtype.kind not in "US"
    ):
        raise RejectedFileError("bad_shape")
    return frames, labels


def _iter_frame_batches(
    frames: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
    """Yield batches of indexes, labels and float64 frames, stopping at the end of the shorter array."""
    for chunk in iter_chunk_slices(
        min(len(frames), len(labels)), math.prod(frames.shape[1:])
    ):
        indexes = np.arange(chunk.start, chunk.stop, dtype=np.int32)
        yield indexes, _decode_labels(labels[chunk]), np.ascontiguousarray(
            frames[chunk], np.float64
        )


def _decode_frames(content: bytes) -> Iterator[Rows]:
    for indexes, labels, frames in _iter_frame_batches(
        *_read_frames_and_labels(content)
    ):
        yield {
            "frame_index": indexes,
            "label": labels,
            "spec": to_arrow_lists(np.where(np.isinf(frames), np.nan, frames)),
        }


def _decode_features(content: bytes) -> Iterator[Rows]:
    arrays = _read_frames_and_labels(content)
    yield {"frame_index": [None]}
    for indexes, labels, frames in _iter_frame_batches(*arrays):
        features = dict(
            zip(FEATURES, to_arrow_columns(feature_kernel(frames)), strict=True)
        )
        yield {"frame_index": indexes, "label_original": labels, **features}


def check(content: bytes) -> list[Rows]:
    """Validate an archive without emitting rows. Used as a decoder when only rejections are needed."""
    _read_frames_and_labels(content)
    return []


def _profile_array(name: str, array: np.ndarray) -> dict[str, object]:
    dtype = "text" if array.dtype.kind in "US" else array.dtype.name
    profile = {"array_name": name, "shape": list(array.shape), "dtype": dtype}
    if (
        dtype not in _PROFILED_TYPES
        or array.ndim not in _PREVIEW_LENGTHS
        or not array.size
    ):
        return profile
    first_row = array[(0,) * (array.ndim - 1)].astype(np.float64)
    profile["preview"] = [
        x if math.isfinite(x) else None
        for x in first_row[: _PREVIEW_LENGTHS[array.ndim]]
    ]
    if array.ndim == 1 and np.isfinite(first_row).all():
        std = np.sqrt(np.square(subtract_mean(first_row)).mean())
        profile.update(
            min=first_row.min(), max=first_row.max(), mean=first_row.mean(), std=std
        )
    return profile


def _decode_profiles(content: bytes) -> Iterator[Rows]:
    for name, array in _read_arrays(content).items():
        if array is not None:
            yield {
                column: [value] for column, value in _profile_array(name, array).items()
            }


def read_archive_frames(files_df: DataFrame) -> DataFrame:
    """Return one row per labelled frame in the valid archives, with `file_id`, `frame_index`, `label` and `spec`."""
    schema = "frame_index int, label string, spec array<array<double>>"
    decoded_df = decode_files(
        files_df.drop("delivered_at"), {EXTENSION: _decode_frames}, schema
    )
    return decoded_df.where("reason IS NULL").select(
        "file_id", "frame_index", "label", "spec"
    )


def extract_archive_features(files_df: DataFrame) -> DataFrame:
    """Extract each frame's features and labels during decoding to avoid transferring raw frame data.

    Each archive also yields one marker row with a null `frame_index`, which holds the `reason` if
    the archive was rejected. A valid archive with no frames yields only this row.
    """
    schema = f"frame_index int, {build_double_schema(FEATURES)}, label_original string"
    decoded_df = decode_files(files_df, {EXTENSION: _decode_features}, schema)
    return decoded_df.withColumn("label", classify_by_keyword("label_original"))


def profile_archive_arrays(files_df: DataFrame) -> DataFrame:
    """Return each array's shape, dtype, preview and summary statistics, or a `reason` for an unreadable archive."""
    base_schema = (
        "array_name string, shape array<bigint>, dtype string, preview array<double>, "
    )
    stats_schema = build_double_schema(["min", "max", "mean", "std"])
    return decode_files(
        files_df.drop("delivered_at"),
        {EXTENSION: _decode_profiles},
        base_schema + stats_schema,
    )
