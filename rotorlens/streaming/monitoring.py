"""Windowed statistics of the request stream, using measurement time as the event time.

Each monitor runs two queries. The ingestion query parses each request once and writes it to
`requests/outcome=counted` or, with a rejection reason, to `requests/outcome=set_aside`. The second
query aggregates the accepted requests and upserts the changed windows into a keyed table.
Whether a request is on time depends only on its own two timestamps, so results are independent of
arrival order and micro-batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import UnusableDataError
from rotorlens.functions.clock import timestamp_to_ntz
from rotorlens.functions.expressions import double_array, parse_exprs, percent
from rotorlens.models.fault_model import FaultModel
from rotorlens.operators.baseline import compute_class_means, get_healthy_means
from rotorlens.operators.profile import SUMMARY_AGGREGATES, aggregate_by_feature
from rotorlens.sources.feature_table import read_features
from rotorlens.sources.keyed_table import KeyedTable
from rotorlens.sources.requests import parse_requests
from rotorlens.streaming.running import (
    await_queries,
    deduplicate_requests,
    start_query,
    stream_table,
    with_event_time,
)
from rotorlens.vocabulary import CLASSES, FEATURES

# Maximum delay between measurement and receipt before a request is rejected as late.
ALLOWED_DELAY = "2 hours"

_WINDOW_START = f"{timestamp_to_ntz('window.start')} AS window_start"
_REJECTION_REASON = f"""CASE WHEN status != 'success' THEN status
                   WHEN measured_at IS NULL THEN 'no_measurement_time'
                   WHEN measured_at > received_at THEN 'stamped_ahead'
                   WHEN measured_at < received_at - INTERVAL {ALLOWED_DELAY} THEN 'late' END"""


def _run_monitor(
    requests: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    output: str,
    every: str | None,
) -> DataFrame:
    spark = requests.sparkSession
    validated = (
        parse_requests(deduplicate_requests(requests))
        .selectExpr("*", f"{_REJECTION_REASON} AS reason")
        .selectExpr(
            "* EXCEPT (status, n_features)",
            "if(reason IS NULL, 'counted', 'set_aside') AS outcome",
        )
    )
    ingest_writer = (
        validated.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output}/requests")
    )
    ingest_query = start_query(ingest_writer, output, "intake", every)
    try:
        ingested = spark.readStream.schema(validated.schema).parquet(
            f"{output}/requests"
        )
        windows = aggregate(
            with_event_time(
                ingested.where("outcome = 'counted'"),
                "measured_at",
                slack=ALLOWED_DELAY,
            )
        )
        table = KeyedTable(
            spark, f"{output}/windows", windows.schema.toNullable().toDDL(), keys
        )
        upsert_writer = windows.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: table.put(batch)
        )
        await_queries(
            ingest_query, start_query(upsert_writer, output, "windows", every)
        )
    finally:
        ingest_query.stop()
    return table.read()


def compute_class_shares(scored: DataFrame) -> DataFrame:
    """Compute the count, percentage and mean confidence per `window` and predicted class.

    All classes are computed in a single aggregation, so the percentages need no second streaming aggregation.
    """
    class_structs = ", ".join(
        f"""struct('{name}' AS prediction, count_if(prediction = '{name}') AS n,
            avg(if(prediction = '{name}', confidence, null)) AS mean_confidence)"""
        for name in CLASSES
    )
    return (
        scored.groupBy("window")
        .agg(*parse_exprs("count(*) AS total", f"array({class_structs}) AS entries"))
        .selectExpr(_WINDOW_START, "total", "inline_outer(entries)")
        .where("n > 0")
        .selectExpr(
            "window_start",
            "prediction",
            "n",
            f"{percent('n', 'total')} AS pct",
            "mean_confidence",
        )
    )


def hourly_classes(
    requests: DataFrame, model: FaultModel, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the count, percentage and mean confidence of each predicted class per hour."""

    def aggregate(accepted: DataFrame) -> DataFrame:
        return compute_class_shares(
            model.score(accepted).selectExpr("*", "window(event_time, '1 hour')")
        )

    return _run_monitor(requests, aggregate, ["window_start"], output, every)


def daily_sensor_statistics(
    requests: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the count, mean, sample standard deviation, min and max of every feature per sensor and day."""

    def aggregate(accepted: DataFrame) -> DataFrame:
        windowed = accepted.where("sensor_id IS NOT NULL").selectExpr(
            "*", "window(event_time, '1 day')"
        )
        statistics = aggregate_by_feature(
            windowed, FEATURES, ["window", "sensor_id"], *SUMMARY_AGGREGATES
        )
        return statistics.selectExpr(_WINDOW_START, "* EXCEPT (window, feature_index)")

    return _run_monitor(
        requests, aggregate, ["window_start", "sensor_id"], output, every
    )


def baseline_drift(
    requests: DataFrame,
    labelled: DataFrame,
    model: FaultModel,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Track each predicted class's deviation from the healthy feature means over six-hour windows that slide hourly."""
    baseline = get_healthy_means(compute_class_means(labelled))
    if missing_features := [
        feature
        for feature, mean in zip(FEATURES, baseline, strict=True)
        if mean is None
    ]:
        raise UnusableDataError(
            f"The healthy baseline has no value for: {', '.join(missing_features)}."
        )

    def aggregate(accepted: DataFrame) -> DataFrame:
        windowed = model.score(accepted).selectExpr(
            "*", "window(event_time, '6 hours', '1 hour')"
        )
        means = aggregate_by_feature(
            windowed,
            FEATURES,
            ["window", "prediction"],
            "count(*) AS n",
            "avg(value) AS window_mean",
        )
        deviation_expr = (
            f"window_mean - {double_array(baseline)}[feature_index] AS deviation"
        )
        return means.selectExpr(
            _WINDOW_START, "* EXCEPT (window, feature_index)", deviation_expr
        )

    return _run_monitor(
        requests, aggregate, ["window_start", "prediction"], output, every
    )


def hourly_classes_job(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Count predicted fault classes per hour of measurement as requests arrive."""
    requests = stream_table(spark, inbox, "score_requests", max_files)
    return hourly_classes(requests, FaultModel.load(spark, model), output, every)


def sensor_statistics_job(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain daily statistics of every feature per sensor as requests arrive."""
    return daily_sensor_statistics(
        stream_table(spark, inbox, "score_requests", max_files), output, every
    )


def baseline_drift_job(
    spark: SparkSession,
    inbox: str,
    features: str,
    model: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Track how the features of each predicted class drift from the healthy baseline as requests arrive."""
    requests = stream_table(spark, inbox, "score_requests", max_files)
    labelled = read_features(spark, features)
    return baseline_drift(
        requests, labelled, FaultModel.load(spark, model), output, every
    )
