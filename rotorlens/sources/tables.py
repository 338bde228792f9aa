"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import UnusableDataError
from rotorlens.functions.arrays import build_double_schema
from rotorlens.sources.storage import require_path
from rotorlens.vocabulary import FEATURES

SCHEMAS = {
    "raw_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, content binary",
    "frames": "sample_id bigint, archive_name string, label string, spec array<array<double>>",
    "signals": "source_file string, pos bigint, value double",
    "recordings": "source_file string, sample_rate_hz int, motor_load_hp int, fault_size_mils int",
    "feature_rows": (
        f"sample_id bigint, {build_double_schema(FEATURES)}, label string, label_original string, source_file string"
    ),
    "feature_lines": "export_id bigint, line_no bigint, line string",
    "feature_csvs": "file_id bigint, file_name string, content binary",
    "past_predictions": "run_id bigint, model string, sample_id bigint, prediction string",
    "score_requests": (
        "request_id bigint, sensor_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz, body string"
    ),
    "score_uploads": "upload_id bigint, received_at timestamp_ntz, body string",
    "scaler_params": "feature string, feature_index bigint, center double, spread double",
    "forest_trees": (
        "tree_id bigint, nodes array<struct<"
        "feature_index: int, threshold: double, left_node: int, right_node: int, shares: array<double>>>"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def _read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        require_path(spark, path, f"the {table_name} table")
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return _read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet at `path` with the schema of `table_name`. Missing columns raise instead of reading as null."""
    table = _read_with_schema(spark, path, table_name)
    stored_columns = spark.read.parquet(path).columns
    if missing_columns := [
        column for column in table.columns if column not in stored_columns
    ]:
        raise UnusableDataError(
            f"{path} is no {table_name} table; it lacks the columns: {', '.join(missing_columns)}."
        )
    return table
