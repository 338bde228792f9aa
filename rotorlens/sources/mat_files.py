"""A minimal Level 5 MAT file parser that extracts the signal from a recording.

The signal is the first variable whose name does not start with two underscores. The
binary layout follows the published MAT-File Format specification.
"""

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from rotorlens.functions.arrays import to_arrow_lists, iter_chunk_slices
from rotorlens.functions.labels import infer_signal_label
from rotorlens.sources.decoding import RejectedFileError, Rows, decode_files

ENDING = ".mat"

# The header ends with the version number and a byte-order mark.
_HEADER_BYTES = 128
_BYTE_ORDERS = {b"\x00\x01IM": "<", b"\x01\x00MI": ">"}

# Element type codes, array class codes and array flags defined by the format.
_NUMBER_TYPES = {
    1: "i1",
    2: "u1",
    3: "i2",
    4: "u2",
    5: "i4",
    6: "u4",
    7: "f4",
    9: "f8",
    12: "i8",
    13: "u8",
}
_MATRIX, _COMPRESSED = 14, 15
_NUMERIC_CLASSES = range(6, 16)
_COMPLEX_FLAG = 0x800


def _elements(buffer: memoryview, byte_order: str) -> Iterator[tuple[int, memoryview]]:
    """Yield the type code and payload of each tagged element in a buffer."""
    while len(buffer):
        type_code, length = struct.unpack_from(f"{byte_order}II", buffer)
        if type_code >> 16:
            type_code, length, start, end = type_code & 0xFFFF, type_code >> 16, 4, 8
        else:
            start = 8
            end = 8 + length + (0 if type_code == _COMPRESSED else -length % 8)
        if start + length > min(end, len(buffer)):
            raise ValueError("element is cut off")
        yield type_code, buffer[start : start + length]
        buffer = buffer[end:]


def _parse_variable(
    type_code: int, payload: memoryview, byte_order: str
) -> tuple[bytes, np.ndarray | None]:
    """Return a variable's name and its values in row-major order. The values are None unless real and numeric."""
    if type_code == _COMPRESSED:
        type_code, payload = next(
            _elements(memoryview(zlib.decompress(payload)), byte_order)
        )
    if type_code != _MATRIX:
        raise ValueError("element is not a variable")
    subelements = _elements(payload, byte_order)
    (flags,) = struct.unpack_from(f"{byte_order}I", next(subelements)[1])
    shape = np.frombuffer(next(subelements)[1], f"{byte_order}u4").tolist()
    name = bytes(next(subelements)[1])
    if flags & 0xFF not in _NUMERIC_CLASSES or flags & _COMPLEX_FLAG:
        return name, None
    number_type, raw_values = next(subelements)
    values = np.frombuffer(raw_values, byte_order + _NUMBER_TYPES[number_type])
    if len(values) != math.prod(shape):
        raise ValueError("values do not fill the matrix")
    return name, values.reshape(shape, order="F").ravel()


def _extract_signal(content: bytes) -> np.ndarray:
    try:
        byte_order = _BYTE_ORDERS[content[_HEADER_BYTES - 4 : _HEADER_BYTES]]
        for type_code, payload in _elements(
            memoryview(content)[_HEADER_BYTES:], byte_order
        ):
            name, values = _parse_variable(type_code, payload, byte_order)
            if name.startswith(b"__"):
                continue
            if values is None:
                raise RejectedFileError("not_numeric")
            return values
    except (KeyError, ValueError, StopIteration, struct.error, zlib.error) as error:
        raise RejectedFileError("unreadable") from error
    raise RejectedFileError("no_signal")


def _decode(content: bytes) -> Iterator[Rows]:
    signal = _extract_signal(content)
    for chunk in iter_chunk_slices(len(signal), 1):
        values = signal[None, chunk].astype(np.float64)
        yield {
            "first_pos": [chunk.start],
            "samples": to_arrow_lists(np.where(np.isinf(values), np.nan, values)),
        }


def check(content: bytes) -> list[Rows]:
    """Validate a recording without producing rows. Use as a decoder when only the rejected files are needed."""
    _extract_signal(content)
    return []


def decode_recordings(files_df: DataFrame) -> DataFrame:
    """Decode each recording into chunks of `samples` starting at `first_pos`, or one row with a rejection `reason`."""
    return decode_files(
        files_df.drop("delivered_at"),
        {ENDING: _decode},
        "first_pos bigint, samples array<double>",
    )


def explode_signals(decoded_df: DataFrame) -> DataFrame:
    """Explode the output of `decode_recordings` into one labelled row per sample.

    Samples leave Python as arrays and are exploded in the JVM, so the file name is serialized
    once per array rather than once per sample. Exploding costs far more than decoding, so the
    arrays are repartitioned first to spread long recordings across tasks.
    """
    return (
        decoded_df.repartition("file_id", "first_pos")
        .withColumn("label", infer_signal_label("file_name"))
        .selectExpr(
            "file_id",
            "file_name",
            "first_pos",
            "label",
            "posexplode(samples) AS (step, value)",
        )
        .selectExpr(
            "file_id",
            "file_name AS source_file",
            "first_pos + step AS pos",
            "value",
            "label",
        )
    )
