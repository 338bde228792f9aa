"""Shared assertion helpers and test data builders."""

import io
import json
import math
import struct
import zlib
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorlens.sources.tables import SCHEMAS
from rotorlens.vocabulary import CLASSES, FEATURES

NAN, INF = math.nan, math.inf


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def _sort_rows(rows, key_indices):
    return sorted(
        (tuple(row) for row in rows), key=lambda row: [str(row[i]) for i in key_indices]
    )


def assert_rows(df, expected):
    """Assert that `df` has the expected rows, ignoring order. Non-double columns must uniquely identify the rows."""
    key_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if "double" not in dtype]
    actual = _sort_rows(df.collect(), key_indices)
    expected = _sort_rows(expected, key_indices)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        cells = zip(df.columns, actual_row, expected_row, strict=True)
        differences = {
            name: (got, want) for name, got, want in cells if not _is_close(got, want)
        }
        assert (
            not differences
        ), f"{differences} in {[actual_row[i] for i in key_indices]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` matches the result of running `sql` in DuckDB on the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall())


def write_rows(data_dir, name, rows, file_name=None):
    """Write tuples to Parquet in multiple row groups using the schema of table `name`, and return the directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table,
        Path(data_dir, f"{file_name or name}.parquet"),
        row_group_size=max(1, len(table) // 3),
    )
    return str(data_dir)


def read_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def feature_row(
    sample_id,
    label,
    value=1.0,
    source_file="a.mat",
    label_original="typed",
    **overrides,
):
    """Build a `feature_rows` row with every feature set to `value` unless overridden by keyword."""
    return (
        sample_id,
        *(overrides.get(name, value) for name in FEATURES),
        label,
        label_original,
        source_file,
    )


def separable_rows(n_per_class, labels=CLASSES, seed=0):
    """Generate `feature_rows` rows in well-separated Gaussian clusters, one per class."""
    rng = np.random.default_rng(seed)
    centers = {
        label: 3
        * np.eye(len(FEATURES))[CLASSES.index(label) :: len(CLASSES)].sum(axis=0)
        for label in labels
    }
    return [
        (
            sample_id,
            *rng.normal(centers[label]),
            label,
            label,
            f"{label}_{sample_id % 7}.mat",
        )
        for sample_id, label in enumerate(labels * n_per_class)
    ]


def signal_rows(name, values, start=0):
    """Build `signals` rows at consecutive positions beginning at `start`."""
    return [
        (name, start + offset, None if value is None else float(value))
        for offset, value in enumerate(values)
    ]


def shuffled(rows, seed=0):
    return [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))]


def npz_bytes(compressed=False, **arrays):
    buffer = io.BytesIO()
    (np.savez_compressed if compressed else np.savez)(buffer, **arrays)
    return buffer.getvalue()


def mat_bytes(variables, compressed=False, order="<"):
    """Serialize matrices or strings as a Level 5 MAT file."""
    # Map each NumPy dtype to its MAT array class and element type code.
    type_codes = {
        "f8": (6, 9),
        "f4": (7, 7),
        "i2": (10, 3),
        "u1": (6, 2),
        "u2": (4, 4),
        "c16": (6 | 0x800, 9),
    }

    def pack_element(code, payload):
        if 0 < len(payload) <= 4:
            return struct.pack(f"{order}I", len(payload) << 16 | code) + payload.ljust(
                4, b"\0"
            )
        return (
            struct.pack(f"{order}II", code, len(payload))
            + payload
            + bytes(-len(payload) % 8)
        )

    content = b"MATLAB 5.0 MAT-file".ljust(124) + (
        b"\x00\x01IM" if order == "<" else b"\x01\x00MI"
    )
    for name, value in variables.items():
        matrix = (
            np.array([list(map(ord, value))], "u2")
            if isinstance(value, str)
            else np.atleast_2d(value)
        )
        array_class, element_type = type_codes[matrix.dtype.str[1:]]
        matrix_bytes = matrix.real.astype(
            matrix.real.dtype.newbyteorder(order)
        ).tobytes("F")
        variable = pack_element(
            14,
            pack_element(6, struct.pack(f"{order}II", array_class, 0))
            + pack_element(5, struct.pack(f"{order}ii", *matrix.shape))
            + pack_element(1, name.encode())
            + pack_element(element_type, matrix_bytes),
        )
        deflated = zlib.compress(variable)
        content += (
            struct.pack(f"{order}II", 15, len(deflated)) + deflated
            if compressed
            else variable
        )
    return content


def reference_features(frame):
    """Compute the 19 features of one frame directly from their definitions."""
    frame = np.asarray(frame, np.float64)
    if not frame.size or not np.isfinite(frame).all():
        return (None,) * len(FEATURES)
    z = (frame - frame.mean()) / frame.std() if np.ptp(frame) else None
    p25, median, p75 = np.percentile(frame, [25, 50, 75])
    power = np.mean(frame**2)
    return (
        *(frame.mean(), frame.std(), frame.max(), frame.min(), median, np.sqrt(power)),
        *((None, None) if z is None else (np.mean(z**4) - 3, np.mean(z**3))),
        *(p25, p75, p75 - p25, np.sum(frame**2), power),
        *(
            agg(frame.mean(axis=axis))
            for axis in (1, 0)
            for agg in (np.mean, np.std, np.max)
        ),
    )


def write_stump(model_dir):
    """Write a single-stump forest: Normal when `mean` <= 3, otherwise a tie between the two race fault classes."""
    write_rows(
        model_dir,
        "scaler_params",
        [(name, i, 1.0, 4.0) for i, name in enumerate(FEATURES)],
    )
    leaves = [
        (-1, 0.0, -1, -1, class_probs)
        for class_probs in ([0.0, 0.5, 0.0, 0.5], [0.0, 0.0, 1.0, 0.0])
    ]
    return write_rows(
        model_dir, "forest_trees", [(0, [(0, 0.5, 2, 1, [0.25] * 4), *leaves])]
    )


def request_body(value):
    return json.dumps({"features": [value] * len(FEATURES)})


def upload_body(*values):
    """Build a CSV upload with the expected header and one row per value, repeating the value in every column."""
    return "\n".join(
        [
            ",".join(FEATURES),
            *(",".join([str(value)] * len(FEATURES)) for value in values),
        ]
    )


def with_task_failures(df):
    """Return the same rows, but fail each reading task's first attempt after it yields one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)
