"""Stateful assembly of frames from out-of-order samples, with classification of each completed frame.

State is keyed by sections of 64 frames, so a long recording is distributed across many keys and no
key holds more than 65,536 samples. Only a flag is retained for each completed frame, which
prevents redelivered samples from emitting it again.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rotorlens.functions.amplitude import feature_kernel
from rotorlens.functions.expressions import is_finite
from rotorlens.models.fault_model import FaultModel
from rotorlens.operators.framing import FRAME_LENGTH, STRIP_LENGTH
from rotorlens.streaming.running import await_queries, start_query, stream_table
from rotorlens.vocabulary import FEATURES

_FRAMES_PER_SECTION = 64
_SECTION_LENGTH = _FRAMES_PER_SECTION * FRAME_LENGTH
_OFFSET_DTYPE = np.uint16


def _to_binary_slices(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at the `starts` indices and return the raw bytes of each slice as an Arrow binary array."""
    byte_offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _pack_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the samples in each Arrow batch and pack them into one row per section.

    A streaming aggregation cannot be used for this because it would precede the stateful operator.
    """
    for batch in batches:
        encoded_names = batch["source_file"].dictionary_encode()
        file_indices = encoded_names.indices.to_numpy()
        positions = batch["pos"].to_numpy()
        order = np.lexsort((positions, file_indices))
        order = order[
            (np.diff(file_indices[order], prepend=-1) != 0)
            | (np.diff(positions[order], prepend=-1) != 0)
        ]
        file_indices = file_indices[order]
        values = batch["value"].to_numpy()[order]
        sections, offsets = np.divmod(positions[order], _SECTION_LENGTH)
        starts = np.flatnonzero(
            (np.diff(file_indices, prepend=-1) != 0)
            | (np.diff(sections, prepend=-1) != 0)
        )
        yield pa.record_batch(
            {
                "source_file": encoded_names.dictionary.take(file_indices[starts]),
                "section": sections[starts],
                "offsets": _to_binary_slices(offsets.astype(_OFFSET_DTYPE), starts),
                "samples": _to_binary_slices(values, starts),
            }
        )


def _assemble_frames(
    key: tuple[str, int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new samples into a section's state and yield the features of newly completed frames."""
    completion_flags, offsets, samples = (
        state.get if state.exists else (bytes(_FRAMES_PER_SECTION), b"", b"")
    )
    buffer = np.full(_SECTION_LENGTH, np.nan)
    buffer[np.frombuffer(offsets, _OFFSET_DTYPE)] = np.frombuffer(samples)
    for batch in arrivals:
        buffer[np.frombuffer(b"".join(batch["offsets"]), _OFFSET_DTYPE)] = (
            np.frombuffer(b"".join(batch["samples"]))
        )

    has_sample = ~np.isnan(buffer).reshape(_FRAMES_PER_SECTION, FRAME_LENGTH)
    was_complete = np.frombuffer(completion_flags, bool)
    is_complete = was_complete | has_sample.all(axis=1)
    pending_offsets = np.flatnonzero(has_sample & ~is_complete[:, None])
    state.update(
        (
            is_complete.tobytes(),
            pending_offsets.astype(_OFFSET_DTYPE).tobytes(),
            buffer[pending_offsets].tobytes(),
        )
    )

    newly_completed = np.flatnonzero(is_complete & ~was_complete)
    if len(newly_completed):
        features = feature_kernel(
            buffer.reshape(-1, STRIP_LENGTH, STRIP_LENGTH)[newly_completed]
        )
        yield pd.DataFrame(
            {
                "source_file": key[0],
                "frame_id": key[1] * _FRAMES_PER_SECTION + newly_completed,
                "features": features.tolist(),
            }
        )


def classify_frames(
    samples: DataFrame, model: FaultModel, output: str, every: str | None = None
) -> DataFrame:
    """Write each frame's RMS, kurtosis and predicted class exactly once, as soon as all its samples have arrived."""
    frames = (
        samples.where(is_finite("value"))
        .mapInArrow(
            _pack_sections,
            "source_file string, section bigint, offsets binary, samples binary",
        )
        .groupBy("source_file", "section")
        .applyInPandasWithState(
            _assemble_frames,
            "source_file string, frame_id bigint, features array<double>",
            "finished binary, offsets binary, samples binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "*",
            *(
                f"nanvl(features[{index}], null) AS {name}"
                for index, name in enumerate(FEATURES)
            ),
        )
    )
    results = model.score(frames).select(
        "source_file", "frame_id", "rms", "kurtosis", "prediction", "confidence"
    )
    await_queries(
        start_query(
            results.writeStream.format("parquet").option("path", f"{output}/frames"),
            output,
            "frames",
            every,
        )
    )
    return samples.sparkSession.read.schema(results.schema).parquet(f"{output}/frames")


def classify_frames_job(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Assemble frames from samples that arrive out of order, and classify each as soon as it is complete."""
    samples = stream_table(spark, inbox, "signals", max_files)
    return classify_frames(samples, FaultModel.load(spark, model), output, every)
