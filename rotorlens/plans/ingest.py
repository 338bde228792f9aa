"""From delivered files to tables: inspecting a landing folder and decoding its archives and recordings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.expressions import parse_exprs
from rotorlens.operators.classes import compute_value_distribution
from rotorlens.operators.sizing import measure, observe_metrics
from rotorlens.sources import archives, csv_files, mat_files
from rotorlens.sources.decoding import decode_files, filter_rejected
from rotorlens.sources.landing import read_deliveries
from rotorlens.sources.storage import report, write_csv, write_table
from rotorlens.sources.tables import read_table
from rotorlens.vocabulary import FEATURES, LABEL_COLUMNS
from rotorlens.workspace import checkpoint, unique_run_path, run_concurrently


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the archives and recordings in `files` that fail validation, each with its rejection reason."""
    validators = {archives.EXTENSION: archives.check, mat_files.ENDING: mat_files.check}
    return filter_rejected(decode_files(files.drop("delivered_at"), validators))


def write_archive_features(files: DataFrame, output: str) -> DataFrame:
    """Write the labelled `features` table for all archives in `files`.

    Also write a CSV copy, the label and class distributions, the names of the valid `archives`, and a quarantine table.
    """
    spark = files.sparkSession
    decoded = measure(
        archives.extract_archive_features(files.drop("delivered_at")),
        frames="count(frame_index)",
        refused="count(reason)",
    )
    frames_df = decoded.table.where("frame_index IS NOT NULL")
    features_df = frames_df.select("file_id", "frame_index", *FEATURES, *LABEL_COLUMNS)
    valid_archives_df = decoded.table.where(
        "frame_index IS NULL AND reason IS NULL"
    ).select("file_id", "file_name")
    written_df, *_ = run_concurrently(
        spark,
        partial(write_table, features_df, f"{output}/features"),
        partial(write_csv, features_df, f"{output}/features_csv"),
        partial(write_table, filter_rejected(decoded.table), f"{output}/quarantine"),
        partial(write_table, valid_archives_df, f"{output}/archives"),
        lambda: write_table(
            compute_value_distribution(features_df, *LABEL_COLUMNS),
            f"{output}/label_shares",
        ),
    )
    report(spark, output, **decoded.figures, features=len(FEATURES))
    return written_df


def build_features_job(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Build the labelled table of 19 features from a folder of frame archives."""
    return write_archive_features(
        read_deliveries(spark, landing, f"*{archives.EXTENSION}"), output
    )


def decode_frames_job(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Decode a folder of frame archives and write a table of matrices with their raw labels.

    Rejected files are found in a second pass over the archives, which is cheaper than
    materializing an extra decoded copy of all frames to filter them from.
    """
    files = read_deliveries(spark, landing, f"*{archives.EXTENSION}")
    written_df, _ = run_concurrently(
        spark,
        partial(write_table, archives.read_archive_frames(files), f"{output}/frames"),
        partial(write_table, find_rejected_files(files), f"{output}/quarantine"),
    )
    return written_df


def ingest_signals_job(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Ingest a folder of MAT recordings into one labelled signal table in long format, with a CSV copy."""
    decoded_df = checkpoint(
        mat_files.decode_recordings(
            read_deliveries(spark, landing, f"*{mat_files.ENDING}")
        )
    )
    signals_df, signal_metrics = observe_metrics(
        mat_files.explode_signals(decoded_df), rows="count(*)"
    )
    rejected_df, rejected_metrics = observe_metrics(
        filter_rejected(decoded_df), skipped_files="count(*)"
    )
    written_df, _ = run_concurrently(
        spark,
        partial(write_table, signals_df, f"{output}/signals"),
        partial(write_table, rejected_df, f"{output}/quarantine"),
    )
    write_csv(written_df, f"{output}/signals_csv")
    report(
        spark,
        output,
        **signal_metrics.get,
        **rejected_metrics.get,
        columns=written_df.columns,
    )
    return written_df


def inspect_landing_job(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Profile every array of every archive in a landing folder and preview its CSV files."""
    files = read_deliveries(
        spark, landing, f"*{{{archives.EXTENSION},{csv_files.ENDING}}}"
    )
    extensions = {"archives": archives.EXTENSION, "csv_files": csv_files.ENDING}
    counts_df = files.selectExpr(
        *(
            f"count_if(endswith(file_name, '{ext}')) AS {file_type}"
            for file_type, ext in extensions.items()
        )
    )
    profiles, file_counts, _ = run_concurrently(
        spark,
        partial(
            measure,
            archives.profile_archive_arrays(files),
            unreadable_archives="count(reason)",
        ),
        counts_df.first,
        partial(write_table, csv_files.csv_previews(files), f"{output}/csv_previews"),
    )
    written_df, _ = run_concurrently(
        spark,
        partial(
            write_table,
            profiles.table.where("reason IS NULL").drop("file_name", "reason"),
            f"{output}/arrays",
        ),
        partial(write_table, filter_rejected(profiles.table), f"{output}/unreadable"),
    )
    report(spark, output, **file_counts.asDict(), **profiles.figures)
    return written_df


def raw_file_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw files and bytes per extension to show what ingestion will process and what it will skip."""
    return (
        read_table(spark, data_dir, "raw_files")
        .selectExpr("*", "bigint(octet_length(content)) AS size")
        .groupBy(
            *parse_exprs(
                "if(contains(file_name, '.'), substring_index(file_name, '.', -1), '') AS extension"
            )
        )
        .agg(
            *parse_exprs(
                "count(*) AS n_files",
                "count(DISTINCT file_name) AS n_names",
                "count_if(size = 0) AS n_empty",
                "sum(size) AS total_bytes",
                "max(size) AS max_bytes",
                "max(delivered_at) AS last_delivered_at",
            )
        )
    )


def raw_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected archives and recordings, with rejection reasons."""
    rejected_df = find_rejected_files(read_table(spark, data_dir, "raw_files"))
    return write_table(
        rejected_df, f"{unique_run_path(spark, 'raw_file_rejects')}/quarantine"
    )


def inspect_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the columns and first lines of each raw CSV file."""
    return csv_files.csv_previews(read_table(spark, data_dir, "raw_files"))


def discover_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each raw CSV file and identify its label and feature columns."""
    return csv_files.profile_csv_columns(read_table(spark, data_dir, "raw_files"))
