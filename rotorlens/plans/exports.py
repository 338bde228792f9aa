"""CSV import and export for the feature table, and upserts of exports into the stored table."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorlens.errors import StorageError
from rotorlens.functions.expressions import finite_columns
from rotorlens.operators.joins import merge_join
from rotorlens.operators.sizing import spread, observe_metrics
from rotorlens.sources.feature_csv import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    find_malformed_lines,
    get_latest_records,
    read_numbered_lines,
    records,
)
from rotorlens.sources.feature_table import read_features
from rotorlens.sources.keyed_table import KeyedTable
from rotorlens.sources.storage import report, write_csv, write_table
from rotorlens.sources.tables import SCHEMAS, read_table, table_path
from rotorlens.vocabulary import FEATURES, LABEL_COLUMNS
from rotorlens.workspace import unique_run_path, run_concurrently

LOADED_SCHEMA = f"export_id bigint, line_no bigint, {RECORD_SCHEMA}, n_missing int"

# Each row tracks its source export and line, so replaying an older export cannot overwrite newer data.
_MERGED_SCHEMA = f"{SCHEMAS['feature_rows']}, outcome string, origin struct<export_id: bigint, line_no: bigint>"


def load_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse numbered CSV lines, write the records to a typed table and quarantine malformed lines."""
    n_missing_expr = " + ".join(f"int({feature} IS NULL)" for feature in FEATURES)
    typed_df = (
        records(spread(lines))
        .selectExpr("*", f"{n_missing_expr} AS n_missing")
        .to(StructType.fromDDL(LOADED_SCHEMA))
    )
    written_df, _ = run_concurrently(
        lines.sparkSession,
        partial(write_table, typed_df, f"{output}/features"),
        partial(write_table, find_malformed_lines(lines), f"{output}/quarantine"),
    )
    return written_df


def load_exports_job(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Load a folder of feature CSV exports into a typed table, quarantining malformed lines."""
    return load_lines(read_numbered_lines(spark, exports), output)


def export_features_job(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Export the feature table as CSV files and read them back to verify the row count."""
    rows = spread(read_features(spark, features).select(*RECORD_COLUMNS))
    nan_to_null_exprs = (f"nanvl({feature}, null) AS {feature}" for feature in FEATURES)
    rows, metrics = observe_metrics(
        rows.selectExpr("sample_id", *nan_to_null_exprs, *LABEL_COLUMNS),
        rows="count(*)",
    )
    read_back_df = write_csv(rows, f"{output}/features_csv")
    n_written = metrics.get["rows"]
    n_read = read_back_df.count()
    if n_read != n_written:
        raise StorageError(
            f"{n_written} rows were exported to {output}, but {n_read} read back."
        )
    report(spark, output, rows=n_read)
    return read_back_df


def get_merge_target(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored feature table that exports are merged into."""
    return KeyedTable(spark, f"{folder}/features", _MERGED_SCHEMA, ["sample_id"])


def _compute_upserts(target_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest record per sample in `lines`, unless the target already has that record or a newer one."""
    existing_df = target_df.selectExpr(
        "sample_id", "source_file", "outcome AS last_outcome", "origin AS held"
    )
    return (
        merge_join(get_latest_records(lines), existing_df, ["sample_id"], "left")
        .where("held IS NULL OR origin > held")
        .selectExpr(
            "*",
            "if(last_outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
        )
        .drop("last_outcome", "held")
    )


def upsert_lines(
    initial_df: DataFrame, lines: DataFrame, folder: str, n_batches: int = 2
) -> DataFrame:
    """Upsert numbered export lines into the table in `folder`, creating it from `initial_df` if it does not exist.

    Exports are committed in `n_batches` ascending `export_id` ranges, so an interruption loses
    at most one batch. The merge is idempotent, so an interrupted run can safely be retried.
    """
    spark = initial_df.sparkSession
    target = get_merge_target(spark, folder)
    quarantine = KeyedTable(
        spark,
        f"{folder}/quarantine",
        f"{SCHEMAS['feature_lines']}, reason string",
        ["export_id", "line_no"],
    )

    def initialize_target() -> None:
        if target.version() < 0:
            columns = (
                "sample_id",
                *finite_columns(FEATURES),
                *LABEL_COLUMNS,
                "source_file",
                "'kept' AS outcome",
            )
            target.put(initial_df.selectExpr(*columns))

    export_range_df = lines.selectExpr("min(export_id)", "max(export_id)")
    (min_id, max_id), *_ = run_concurrently(
        spark,
        export_range_df.first,
        initialize_target,
        partial(quarantine.put, find_malformed_lines(lines)),
    )
    if min_id is not None:
        bounds = sorted(
            {
                min_id + (max_id + 1 - min_id) * batch // n_batches
                for batch in range(n_batches + 1)
            }
        )
        for low, high in pairwise(bounds):
            target.put(
                _compute_upserts(
                    target.read(),
                    lines.where(f"export_id BETWEEN {low} AND {high - 1}"),
                )
            )
    return target.read().drop("origin")


def merge_exports_job(
    spark: SparkSession, features: str, exports: str, output: str, n_batches: int = 2
) -> DataFrame:
    """Merge a folder of CSV exports with new and updated samples into the stored feature table."""
    return upsert_lines(
        read_features(spark, features),
        read_numbered_lines(spark, exports),
        output,
        n_batches,
    )


def load_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports as typed rows; invalid numbers become null and malformed lines are quarantined."""
    return load_lines(
        read_table(spark, data_dir, "feature_lines"),
        unique_run_path(spark, "load_feature_csv"),
    )


def export_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV and return the rows read back from the export."""
    return export_features_job(
        spark,
        table_path(data_dir, "feature_rows"),
        unique_run_path(spark, "export_feature_csv"),
    )


def upsert_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with all exports upserted and each row marked as kept, updated or inserted."""
    initial_df = read_table(spark, data_dir, "feature_rows")
    lines = read_table(spark, data_dir, "feature_lines")
    return upsert_lines(
        initial_df, lines, unique_run_path(spark, "upsert_feature_table")
    )
