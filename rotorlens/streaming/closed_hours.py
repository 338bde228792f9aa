"""Final hourly class counts, published exactly once with bounded state.

An hourly window closes once measurements two hours past its end have been accepted. A single bad timestamp
could therefore close all future windows, so an ingestion query validates requests before the watermark is applied.
It writes each request to `accepted` or, with a reason, to `rejects`. A second query aggregates the accepted requests.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from rotorlens.functions.clock import ntz_to_timestamp
from rotorlens.models.fault_model import FaultModel
from rotorlens.operators.sizing import measure
from rotorlens.sources.requests import parse_requests
from rotorlens.sources.storage import (
    appearing,
    exists,
    make_folder,
    read_document,
    write_document,
)
from rotorlens.streaming.monitoring import ALLOWED_DELAY, compute_class_shares
from rotorlens.streaming.running import (
    append_batch,
    await_queries,
    start_query,
    stream_table,
    file_stream_options,
    deduplicate_within_batch,
)
from rotorlens.vocabulary import FEATURES

# A plausible receipt time is at most this far ahead of both the current time and the batch's third latest receipt time.
MAX_LEAD = "1 day"
_N_LATEST_RECEIPT_TIMES = 3

_ACCEPTED_SCHEMA = (
    "request_id bigint, measured timestamp, prediction string, confidence double"
)


def _timestamp_literal(micros: int | None) -> str:
    return f"timestamp_micros({'bigint(null)' if micros is None else f'{micros}L'})"


def _get_latest_receipt_times(batch: DataFrame, previous_times: list[int]) -> list[int]:
    """Return the batch's latest distinct receipt times, padded with `previous_times` if it has too few."""
    receipt_times = (
        batch.selectExpr(f"unix_micros({ntz_to_timestamp('received_at')}) AS micros")
        .dropna()
        .distinct()
    )
    latest_times = [
        row.micros
        for row in receipt_times.orderBy(desc("micros")).take(_N_LATEST_RECEIPT_TIMES)
    ]
    return list(dict.fromkeys([*latest_times, *previous_times]))[
        :_N_LATEST_RECEIPT_TIMES
    ]


def _reason(clock_state: dict[str, Any], max_lead: str) -> str:
    reference_time = f"least(current_timestamp(), {_timestamp_literal(min(clock_state['witnesses'], default=None))})"
    # Spark's watermark starts at the Unix epoch, so windows before 1970 are always closed.
    watermark = f"greatest({_timestamp_literal(0)}, {_timestamp_literal(clock_state['measured'])} - INTERVAL {ALLOWED_DELAY})"
    window_end = "timestamp_seconds((floor(unix_seconds(measured) / 3600) + 1) * 3600)"
    return f"""CASE WHEN status != 'success' THEN status
                    WHEN measured_at IS NULL OR received_at IS NULL THEN 'no_time'
                    WHEN measured_at > received_at THEN 'stamped_ahead'
                    WHEN {ntz_to_timestamp("received_at")} > {reference_time} + INTERVAL {max_lead} THEN 'implausible_time'
                    WHEN {window_end} <= {watermark} THEN 'late' END"""


def _process_batch(
    batch: DataFrame, batch_id: int, model: FaultModel, output: str, max_lead: str
) -> None:
    """Score, validate and write a batch, using the previous batch's clock state so that replays give the same result."""
    spark = batch.sparkSession
    clock_state = (
        read_document(spark, f"{output}/clock/{batch_id - 1}.json")
        if batch_id
        else {"measured": None}
    )
    clock_state["witnesses"] = _get_latest_receipt_times(
        batch, clock_state.get("witnesses", [])
    )
    requests = model.score(
        parse_requests(deduplicate_within_batch(batch, "request_id"))
    ).drop(*FEATURES)
    validated = measure(
        requests.selectExpr(
            "*",
            f"{ntz_to_timestamp('measured_at')} AS measured",
            f"{_reason(clock_state, max_lead)} AS reason",
        ),
        latest=f"unix_micros(greatest(max(if(reason IS NULL, measured, null)), {_timestamp_literal(clock_state['measured'])}))",
    )
    rejects = validated.table.where("reason IS NOT NULL").select(
        *batch.columns, "reason"
    )
    append_batch(rejects, f"{output}/rejects", batch_id)
    if not exists(spark, path := f"{output}/accepted/{batch_id}"):
        with appearing(spark, path) as staging_path:
            validated.table.where("reason IS NULL").to(
                StructType.fromDDL(_ACCEPTED_SCHEMA)
            ).write.parquet(staging_path)
    write_document(
        spark,
        f"{output}/clock/{batch_id}.json",
        clock_state | {"measured": validated.figures["latest"]},
    )


def closed_hours(
    requests: DataFrame,
    model: FaultModel,
    output: str,
    every: str | None = None,
    max_lead: str = MAX_LEAD,
) -> DataFrame:
    """Publish class counts for closed hourly windows. Requests for an already closed window are rejected as `late`."""
    spark = requests.sparkSession
    ingest_writer = requests.writeStream.foreachBatch(
        lambda batch, batch_id: _process_batch(batch, batch_id, model, output, max_lead)
    )
    ingest_query = start_query(ingest_writer, output, "intake", every)
    try:
        reader = spark.readStream.schema(_ACCEPTED_SCHEMA).options(
            **file_stream_options(None)
        )
        hourly_counts = compute_class_shares(
            reader.parquet(make_folder(spark, f"{output}/accepted"))
            .withWatermark("measured", ALLOWED_DELAY)
            # Use the window as the event time, so a request is only late once its entire window has closed.
            .selectExpr("* EXCEPT (measured)", "window(measured, '1 hour')")
            .dropDuplicates(["request_id", "window"])
        )
        counts_writer = hourly_counts.writeStream.format("parquet").option(
            "path", f"{output}/hours"
        )
        await_queries(ingest_query, start_query(counts_writer, output, "hours", every))
    finally:
        ingest_query.stop()
    return spark.read.schema(hourly_counts.schema).parquet(f"{output}/hours")


def closed_hours_job(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
    max_lead: str = MAX_LEAD,
) -> DataFrame:
    """Publish each hour's final class counts exactly once, rejecting requests for hours that have already closed."""
    requests = stream_table(spark, inbox, "score_requests", max_files)
    return closed_hours(
        requests, FaultModel.load(spark, model), output, every, max_lead
    )
