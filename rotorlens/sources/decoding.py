"""Apply file decoders to a DataFrame of raw files."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorlens.sources.landing import filter_by_extension

# Decoded rows as equal-length columns, keyed by column name. Omitted columns are filled with nulls.
Rows = dict[str, Any]
Decoder = Callable[[bytes], Iterable[Rows]]

_OUTPUT_BATCH_BYTES = 8 << 20


class RejectedFileError(Exception):
    """Raised by a decoder, before it yields any rows, to reject a file. The message is the rejection reason."""


def _decode_or_reject(
    decoder: Decoder, content: bytes, problem: str | None
) -> Iterator[Rows]:
    try:
        if problem or not content:
            raise RejectedFileError(problem or "empty")
        yield from decoder(content)
    except RejectedFileError as error:
        yield {"reason": [str(error)]}


def _to_record_batch(rows: Rows, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(rows.values())))
    return pa.record_batch(
        [
            rows[field.name] if field.name in rows else pa.nulls(n_rows, field.type)
            for field in schema
        ],
        schema=schema,
    )


def decode_files(
    files_df: DataFrame, decoders: Mapping[str, Decoder], fields_ddl: str = ""
) -> DataFrame:
    """Decode each file's `content` into rows, using the decoder for its file extension.

    Files with other extensions are skipped. The remaining columns of `files_df` are passed through to
    every decoded row. A file that is rejected, or already has a `problem`, produces one row with a
    `reason`, so a bad file never fails the job. `reason` is null on all other rows.
    """
    decoded_schema = StructType.fromDDL(
        ", ".join(filter(None, ["reason string", fields_ddl]))
    )
    arrow_schema = to_arrow_schema(decoded_schema)
    metadata_fields = [
        field for field in files_df.schema if field.name not in ("content", "problem")
    ]

    def concat_with_metadata(
        metadata: pa.RecordBatch, buffer: list[tuple[int, pa.RecordBatch]]
    ) -> pa.RecordBatch:
        file_indices, batches = zip(*buffer, strict=True)
        row_metadata = metadata.take(
            np.repeat(file_indices, [len(batch) for batch in batches])
        )
        rows = pa.concat_batches(batches)
        return pa.record_batch(
            row_metadata.columns + rows.columns,
            row_metadata.schema.names + rows.schema.names,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.select([field.name for field in metadata_fields])
            buffer = []
            buffered_bytes = 0
            problems = (
                batch["problem"].to_pylist()
                if "problem" in batch.column_names
                else [None] * len(batch)
            )
            for file_index, file_name in enumerate(batch["file_name"].to_pylist()):
                decoder = next(
                    decoder
                    for extension, decoder in decoders.items()
                    if file_name.endswith(extension)
                )
                for rows in _decode_or_reject(
                    decoder, batch["content"][file_index].as_py(), problems[file_index]
                ):
                    buffer.append((file_index, _to_record_batch(rows, arrow_schema)))
                    buffered_bytes += buffer[-1][1].get_total_buffer_size()
                    if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                        yield concat_with_metadata(metadata, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield concat_with_metadata(metadata, buffer)

    return filter_by_extension(files_df, *decoders).mapInArrow(
        decode_batches, StructType(metadata_fields + decoded_schema.fields)
    )


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected files in the output of `decode_files` as quarantine rows."""
    return decoded_df.where("reason IS NOT NULL").select(
        "file_id", "file_name", "reason"
    )
