"""Evaluation of logged predictions from past training runs against the feature table's labels."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.arrays import build_double_schema
from rotorlens.operators import evaluation
from rotorlens.sources.feature_table import read_features
from rotorlens.sources.keyed_table import KeyedTable
from rotorlens.sources.storage import write_text
from rotorlens.sources.tables import read_as, table_path
from rotorlens.workspace import checkpoint, unique_run_path

_KEYS = ("run_id", "model")
_METRICS_SCHEMA = f"run_id bigint, model string, n bigint, {build_double_schema(['accuracy', 'precision', 'recall', 'f1'])}"


def _load_confusion_counts(
    spark: SparkSession, predictions: str, features: str
) -> DataFrame:
    prediction_rows = read_as(spark, predictions, "past_predictions")
    feature_rows = read_features(spark, features)
    return evaluation.compute_confusion_counts(
        evaluation.join_ground_truth(prediction_rows, feature_rows), _KEYS
    )


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "past_predictions"), table_path(
        data_dir, "feature_rows"
    )


def evaluate_job(
    spark: SparkSession, predictions: str, features: str, output: str
) -> DataFrame:
    """Upsert metrics for each run and model into the metrics table, and write a five-line text summary for each."""
    metrics_table = KeyedTable(spark, f"{output}/metrics", _METRICS_SCHEMA, _KEYS)
    metrics_table.put(
        evaluation.compute_weighted_metrics(
            _load_confusion_counts(spark, predictions, features), _KEYS
        )
    )
    metrics = metrics_table.read()
    # Model names are free text, so sanitise them for use as partition directory names.
    sanitised_model_expr = r"left(regexp_replace(model, '\\W', '_'), 100) AS model"
    summaries = evaluation.with_metrics_text(metrics).selectExpr(
        "run_id", sanitised_model_expr, "text"
    )
    write_text(
        summaries.repartition(spark.sparkContext.defaultParallelism, *_KEYS),
        f"{output}/texts",
        partition_by=_KEYS,
    )
    return metrics


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and weighted precision, recall and F1 for each training run and model."""
    return evaluate_job(
        spark, *_get_input_paths(data_dir), unique_run_path(spark, "evaluation_metrics")
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support to show which faults a model misses."""
    return evaluation.build_classification_report(
        checkpoint(_load_confusion_counts(spark, *_get_input_paths(data_dir))), _KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full confusion matrix for each training run and model."""
    return evaluation.build_confusion_matrix(
        checkpoint(_load_confusion_counts(spark, *_get_input_paths(data_dir))), _KEYS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each training run's models by accuracy and flag the best one for serving."""
    metrics = evaluation.compute_weighted_metrics(
        _load_confusion_counts(spark, *_get_input_paths(data_dir)), _KEYS
    )
    return evaluation.rank_models(
        metrics.select(*_KEYS, "accuracy", "f1"), within="run_id"
    )
