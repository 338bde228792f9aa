"""Streaming jobs that score requests and uploaded files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.arrays import build_double_schema
from rotorlens.functions.expressions import parse_exprs
from rotorlens.models.fault_model import SCORE_COLUMNS, FaultModel
from rotorlens.plans.scoring import build_upload_responses, score_uploads
from rotorlens.sources.requests import parse_requests
from rotorlens.sources.storage import write_json
from rotorlens.streaming.deliveries import WatchedFolder
from rotorlens.streaming.running import (
    append_batch,
    await_queries,
    deduplicate_requests,
    start_query,
    read_appended,
    stream_table,
)
from rotorlens.vocabulary import CLASSES, FEATURES
from rotorlens.workspace import checkpoint, run_concurrently

_RESPONSE_SCHEMA = f"request_id bigint, status string, prediction string, {build_double_schema(SCORE_COLUMNS[1:])}"
_RECEIPT_COUNTS = ("n_scored", *(f"n_{name.lower()}" for name in CLASSES))
_RECEIPT_SCHEMA = ", ".join(
    [
        "upload_id bigint",
        "status string",
        *(f"{name} bigint" for name in _RECEIPT_COUNTS),
        "mean_confidence double",
    ]
)


def answer_requests(
    requests: DataFrame, model: FaultModel, output: str, every: str | None = None
) -> DataFrame:
    """Score a request stream, write each result exactly once to `responses` or `rejects`, and return their union."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        results = checkpoint(batch)
        responses = results.where("status = 'success'").select(
            "request_id", "status", *SCORE_COLUMNS
        )
        rejects = results.where("status != 'success'").select(
            "request_id", "status", "n_features", "body"
        )
        run_concurrently(
            batch.sparkSession,
            partial(append_batch, responses, f"{output}/responses", batch_id),
            partial(append_batch, rejects, f"{output}/rejects", batch_id),
        )

    deduplicated = deduplicate_requests(
        requests.select("request_id", "received_at", "body")
    )
    scored = model.score(parse_requests(deduplicated)).drop(*FEATURES)
    await_queries(
        start_query(
            scored.writeStream.foreachBatch(write_batch), output, "answers", every
        )
    )
    spark = requests.sparkSession
    return read_appended(spark, f"{output}/responses", _RESPONSE_SCHEMA).unionByName(
        read_appended(spark, f"{output}/rejects", "request_id bigint, status string"),
        allowMissingColumns=True,
    )


def answer_requests_job(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score requests as they arrive, responding to each exactly once and routing invalid ones to a reject output."""
    requests = stream_table(spark, inbox, "score_requests", max_files)
    return answer_requests(requests, FaultModel.load(spark, model), output, every)


def _build_receipts(scores: DataFrame) -> DataFrame:
    """Build one summary receipt per upload, including the file name so senders can look up its ID and response."""
    class_count_exprs = (
        f"count_if(prediction = '{name}') AS n_{name.lower()}" for name in CLASSES
    )
    return scores.groupBy(
        *parse_exprs("upload_id", "file_name", "coalesce(problem, status) AS status")
    ).agg(
        *parse_exprs(
            "count(prediction) AS n_scored",
            *class_count_exprs,
            "avg(confidence) AS mean_confidence",
        )
    )


def watch_uploads_job(
    spark: SparkSession,
    landing: str,
    model: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Watch a landing folder, score each CSV file as it arrives, and keep a receipt for every file.

    A file that is overwritten is a new upload. One that cannot be read has the reason as its status.
    """
    fault_model = FaultModel.load(spark, model)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        uploads = batch.selectExpr(
            "file_id AS upload_id", "file_name", "problem", "string(content) AS body"
        )
        scores = checkpoint(score_uploads(uploads, fault_model))
        run_concurrently(
            batch.sparkSession,
            partial(
                append_batch,
                build_upload_responses(scores),
                f"{output}/responses",
                batch_id,
                write_json,
            ),
            partial(
                append_batch, _build_receipts(scores), f"{output}/receipts", batch_id
            ),
        )

    WatchedFolder(spark, landing, "*", "*.csv", output, max_files).process(
        score_batch, every
    )
    return read_appended(spark, f"{output}/receipts", _RECEIPT_SCHEMA)
