"""Incremental updates of the feature table as archives are delivered or redelivered."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.arrays import build_double_schema
from rotorlens.functions.expressions import parse_exprs
from rotorlens.operators.joins import skew_aware_join, merge_join
from rotorlens.sources import archives
from rotorlens.sources.decoding import filter_rejected
from rotorlens.sources.keyed_table import KeyedTable
from rotorlens.streaming.deliveries import WatchedFolder
from rotorlens.streaming.running import await_queries, start_query
from rotorlens.vocabulary import FEATURES, LABEL_COLUMNS
from rotorlens.workspace import checkpoint, run_concurrently

_STORED_SCHEMA = (
    "file_name string, frame_index int, file_id bigint, delivered_at timestamp_ntz, "
    f"{build_double_schema(FEATURES)}, label string, label_original string"
)
_PATTERN = f"*{archives.EXTENSION}"
_RECENCY = "struct(delivered_at, file_id)"


def _select_rows_to_upsert(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Return all rows of the latest valid delivery per file name, unless it or a newer one is already stored.

    The row with a null `frame_index` represents the archive itself. It is also stored, so that an
    archive without frames still replaces the previous version and takes precedence over older ones.
    """
    incoming_versions = (
        decoded.where("frame_index IS NULL AND reason IS NULL")
        .groupBy("file_name")
        .agg(*parse_exprs(f"max({_RECENCY}) AS offered"))
    )
    stored_versions = stored.where("frame_index IS NULL").selectExpr(
        "file_name", f"{_RECENCY} AS held"
    )
    newer_versions = merge_join(
        incoming_versions, stored_versions, ["file_name"], "left"
    ).where("held IS NULL OR offered > held")
    return (
        skew_aware_join(
            decoded, newer_versions.select("offered.file_id"), ["file_id"], "left_semi"
        )
        .drop("reason")
        .distinct()
    )


def quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of rejected deliveries, keyed by `file_id` so that replays do not create duplicates."""
    return KeyedTable(
        spark,
        f"{output}/quarantine",
        "file_id bigint, file_name string, reason string",
        ["file_id"],
    )


def _feature_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/features", _STORED_SCHEMA, ["file_name"])


def _upsert_batch(output: str, deliveries: DataFrame, _batch_id: int) -> None:
    spark = deliveries.sparkSession
    table = _feature_table(spark, output)
    decoded = checkpoint(archives.extract_archive_features(deliveries))
    run_concurrently(
        spark,
        lambda: table.put(_select_rows_to_upsert(decoded, table.read())),
        partial(
            quarantine_table(spark, output).put, filter_rejected(decoded).distinct()
        ),
    )


def _read_stored_frames(spark: SparkSession, output: str) -> DataFrame:
    frames = _feature_table(spark, output).read().where("frame_index IS NOT NULL")
    return frames.select(
        "file_name", "frame_index", "file_id", *FEATURES, *LABEL_COLUMNS
    )


def refresh_features(
    deliveries: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Decode each new delivery in a stream and upsert its frames, replacing those with the same file name."""
    await_queries(
        start_query(
            deliveries.writeStream.foreachBatch(partial(_upsert_batch, output)),
            output,
            "archives",
            every,
        )
    )
    return _read_stored_frames(deliveries.sparkSession, output)


def refresh_features_job(
    spark: SparkSession,
    landing: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Watch a landing folder and keep the feature table current; a redelivered archive replaces its frames."""
    WatchedFolder(spark, landing, _PATTERN, _PATTERN, output, max_files).process(
        partial(_upsert_batch, output), every
    )
    return _read_stored_frames(spark, output)
