"""Shared streaming utilities: sources, deduplication, triggers and idempotent micro-batch writes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorlens.functions.clock import ntz_to_timestamp
from rotorlens.operators.sizing import create_small_dataframe
from rotorlens.sources.storage import exists, is_complete, require_path, write_table
from rotorlens.sources.tables import SCHEMAS

HORIZON_SETTING = "spark.rotorlens.streamHorizon"


def file_stream_options(max_files: int | None) -> dict[str, str]:
    """Return options for a streaming file source that reads at most `max_files` files per micro-batch.

    By default Spark ignores a new file whose modification time is a week older than the newest file's,
    which would silently drop late deliveries that preserve their original modification time.
    """
    rate_limit = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return {"recursiveFileLookup": "true", "maxFileAge": "36500d", **rate_limit}


def stream_table(
    spark: SparkSession, inbox: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `inbox` using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **file_stream_options(max_files)
    )
    return reader.parquet(require_path(spark, inbox, f"the inbox of {table_name}"))


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def deduplicate_within_batch(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by an integer key within each Arrow batch.

    On a stream, `dropDuplicates` shuffles before dropping any rows, so a retry storm
    would be sent to a single task. This reduces the duplicates map-side, before the shuffle.
    """
    return stream.where(
        arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()(key)
    )


def with_event_time(stream: DataFrame, column: str, slack: str = "") -> DataFrame:
    """Add an `event_time` timestamp from a UTC `timestamp_ntz` column, with a watermark if a horizon is configured.

    `spark.rotorlens.streamHorizon`, such as `3 days`, declares how far out of order the input can be,
    which lets Spark evict older state. If it is unset, state is retained indefinitely.
    """
    timestamped = stream.selectExpr("*", f"{ntz_to_timestamp(column)} AS event_time")
    horizon = stream.sparkSession.conf.get(HORIZON_SETTING, None)
    return (
        timestamped.withWatermark("event_time", f"{horizon} {slack}")
        if horizon
        else timestamped
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate a request stream. Redelivered requests are exact copies, including `received_at`."""
    timestamped = with_event_time(
        deduplicate_within_batch(requests, "request_id"), "received_at"
    )
    return timestamped.dropDuplicates(["request_id", "event_time"]).drop("event_time")


def start_query(
    writer: DataStreamWriter, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a checkpointed query with `every`, such as `10 seconds`, as its trigger interval.

    Without an interval, process all available data and block until the query terminates.
    """
    writer = writer.option("checkpointLocation", f"{output}/_checkpoints/{name}")
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def await_queries(*queries: StreamingQuery) -> None:
    """Wait until any query terminates, stop the others, and raise if any failed."""
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()


def append_batch(
    rows: DataFrame,
    folder: str,
    batch_id: int,
    write: Callable[[DataFrame, str], object] = write_table,
) -> None:
    """Idempotently write a micro-batch to its own subdirectory, skipping it if a previous attempt completed."""
    path = f"{folder}/batch={batch_id}"
    if not is_complete(rows.sparkSession, path):
        write(rows, path)


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all Parquet batches that `append_batch` has written to `folder`."""
    if not exists(spark, folder):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")
