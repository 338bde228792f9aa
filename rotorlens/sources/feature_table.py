"""Read a labelled table from Parquet or from CSV with a header. Columns are always resolved by name.

This lets any job read another job's output or an externally produced `features.csv`. CSV is read and
written with the same RFC 4180 quoting; since a quoted field may span lines, each file is read by one task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, struct, xxhash64
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructType

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import decimal_or_null, quoted
from rotorlens.operators.ordering import with_row_index
from rotorlens.operators.sizing import (
    measure,
    create_small_dataframe,
    spread,
    observe_metrics,
)
from rotorlens.session import clone_session
from rotorlens.sources import feature_csv
from rotorlens.sources.csv_files import LABEL_CANDIDATES, NON_FEATURE_COLUMNS
from rotorlens.sources.storage import (
    CSV_DIALECT,
    iter_names_descending,
    require_path,
    write_table,
)
from rotorlens.vocabulary import FEATURES, LABEL_COLUMNS

# Column sets that can identify a row. Tables built from archives or recordings use one of the composite keys.
_CANDIDATE_KEYS = (
    ("sample_id",),
    ("file_id", "frame_index"),
    ("source_file", "frame_id"),
)
_ORIGIN = "_origin"
_QUARANTINE_SCHEMA = "line string, reason string"


class LabelledDataset(NamedTuple):
    """A table's `rows` with their `keys`, `label` and numeric `features`, plus any quarantined CSV lines (`set_aside`)."""

    rows: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    set_aside: DataFrame | None

    def whole(self) -> DataFrame:
        """Return the rows for a job that requires complete input. Raise if any line was quarantined."""
        if self.set_aside is not None:
            line, reason = self.set_aside.first()
            raise UnusableDataError(
                f"{self.set_aside.count()} CSV lines are no rows, such as ({reason}): {line[:200]}"
            )
        return self.rows.drop(_ORIGIN)


def _is_csv(spark: SparkSession, path: str) -> bool:
    return path.endswith(".csv") or any(iter_names_descending(spark, f"{path}/*.csv"))


def _read_csv(
    spark: SparkSession, path: str, infer_schema: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the valid CSV rows with their `_origin`, and any lines with an invalid id or the wrong field count."""
    # Disable column pruning: Spark validates field counts and headers only against the columns it parses.
    reader = clone_session(
        spark, {"spark.sql.csv.parser.columnPruning.enabled": "false"}
    ).read
    dialect = {name: value for name, value in CSV_DIALECT.items() if name != "lineSep"}
    reader = reader.options(
        **dialect,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="_line",
    )
    try:
        schema = reader.csv(path, inferSchema=infer_schema).schema
        has_valid_id = (
            "try_cast(sample_id AS bigint) IS NOT NULL"
            if "sample_id" in schema.names
            else "true"
        )
        scan_df = reader.schema(StructType(list(schema)).add("_line", "string")).csv(
            path
        )
        flagged_df = scan_df.selectExpr(
            "*",
            f"if(_line IS NOT NULL, 'wrong_field_count', if({has_valid_id}, null, 'bad_sample_id')) AS _reason",
            f"struct(_metadata.file_path, monotonically_increasing_id()) AS {_ORIGIN}",
        )
        measured = measure(flagged_df, n_aside="count(_reason)")
    except (Py4JJavaError, PySparkException) as error:
        if "CSV header" not in str(error):
            raise
        raise UnusableDataError(
            f"The CSV files in {path} have different headers; read them one by one."
        ) from error
    line_text = coalesce("_line", concat_ws(",", *map(quoted, schema.names)))
    quarantine_df = measured.table.where("_reason IS NOT NULL").select(
        line_text.alias("line"), col("_reason").alias("reason")
    )
    return measured.table.where("_reason IS NULL").drop("_line", "_reason"), (
        quarantine_df if measured.figures["n_aside"] else None
    )


def _ensure_row_keys(df: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the rows and their key columns. If there is no key, add a 0-based `sample_id` in CSV or row hash order."""
    if keys := next(
        (keys for keys in _CANDIDATE_KEYS if set(keys) <= set(df.columns)), None
    ):
        return (
            df.withColumns(
                {"sample_id": col("sample_id").cast("bigint")}
                if "sample_id" in keys
                else {}
            ),
            keys,
        )
    sort_key = (
        _ORIGIN
        if _ORIGIN in df.columns
        else xxhash64(struct(*map(quoted, df.columns)).cast("string"))
    )
    return with_row_index(df, [sort_key], "sample_id"), ("sample_id",)


def _cast_to_double_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"{decimal_or_null(column)} AS {column}"
    return (
        column if isinstance(data_type, DoubleType) else f"double({column}) AS {column}"
    )


def read_labelled_table(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
    label_column: str | None = None,
) -> LabelledDataset:
    """Read a Parquet or CSV file or folder with the given `features`, or infer them from its numeric columns.

    The result also includes the key columns, `extra_columns`, `label`, `label_original` and `source_file`.
    The last three are null if the table has no such column.
    """
    require_path(spark, path, "the feature CSV exports or table")
    df, quarantine_df = (
        _read_csv(spark, path, not features)
        if _is_csv(spark, path)
        else (spark.read.parquet(path), None)
    )
    df, keys = _ensure_row_keys(df)
    label = label_column or next(
        (name for name in LABEL_CANDIDATES if name in df.columns), None
    )
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    features = features or [
        name
        for name in numeric_columns
        if name not in (*keys, *extra_columns, label, *NON_FEATURE_COLUMNS)
    ]
    if not features:
        raise UnusableDataError(f"{path} has no numeric columns.")
    if missing_columns := [
        name
        for name in (*features, *extra_columns, label)
        if name and name not in df.columns
    ]:
        raise UnusableDataError(
            f"{path} lacks the columns: {', '.join(missing_columns)}."
        )
    optional_columns = {
        name: name if name in df.columns else None
        for name in ("label_original", "source_file")
    }
    string_columns = {"label": label, **optional_columns}
    select_exprs = (
        {
            name: quoted(name)
            for name in (*keys, *extra_columns, *{_ORIGIN} & set(df.columns))
        }
        | {
            name: _cast_to_double_expr(quoted(name), df.schema[name].dataType)
            for name in features
        }
        | {
            name: f"string({quoted(source) if source else 'null'}) AS {name}"
            for name, source in string_columns.items()
        }
    )
    return LabelledDataset(
        df.selectExpr(*select_exprs.values()), keys, tuple(features), quarantine_df
    )


def with_sample_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a surrogate `sample_id` by hashing the keys, unless it is already a key.

    The id is the same for CSV and Parquet input and fits the 18-digit limit of the export format.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({', '.join(f'string({key})' for key in keys)}), 5)"
    return (
        df if "sample_id" in keys else df.selectExpr(f"{hash_expr} AS sample_id", "*")
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with the `feature_rows` schema, failing on any malformed line."""
    dataset = read_labelled_table(spark, path, FEATURES)
    return with_sample_id(dataset.whole(), dataset.keys).select(
        "sample_id", *FEATURES, *LABEL_COLUMNS, "source_file"
    )


class ParsedRecords(NamedTuple):
    """Typed `rows` with their `features`, a five-row preview (`leading`) and the quarantined lines (`set_aside`)."""

    rows: DataFrame
    features: tuple[str, ...]
    leading: DataFrame
    set_aside: DataFrame

    def write_set_aside(self, output_path: str) -> int:
        """Write the quarantined lines with their rejection reasons and return the row count."""
        observed_df, observation = observe_metrics(self.set_aside, n="count(*)")
        write_table(observed_df, f"{output_path}/set_aside")
        return observation.get["n"]


def read_records(
    spark: SparkSession, path: str, positional: bool, features: Sequence[str] = FEATURES
) -> ParsedRecords:
    """Read records, resolving columns by name or, if `positional`, by the fixed field order of an export."""
    if positional:
        lines_df = feature_csv.read_lines(spark, path)
        preview_df = feature_csv.read_first_records(spark, path, 5)
        malformed_df = feature_csv.find_malformed_lines(lines_df)
        return ParsedRecords(
            feature_csv.records(spread(lines_df)),
            tuple(features or FEATURES),
            preview_df,
            malformed_df,
        )
    dataset = read_labelled_table(spark, path, features)
    df = with_sample_id(dataset.rows, dataset.keys)
    columns = ["sample_id", *map(quoted, dataset.features), *LABEL_COLUMNS]
    preview_df = (
        df.orderBy(_ORIGIN if _ORIGIN in df.columns else "sample_id")
        .limit(5)
        .select(columns)
    )
    quarantine_df = (
        create_small_dataframe(spark, [], _QUARANTINE_SCHEMA)
        if dataset.set_aside is None
        else dataset.set_aside
    )
    return ParsedRecords(
        df.select(columns), dataset.features, preview_df, quarantine_df
    )
