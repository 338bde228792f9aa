"""Classification metrics for any number of models at once.

All metrics derive from one small table of counts per true and predicted label, so the
predictions are scanned only once. `keys` lists the columns that identify a model; once
the counts are partitioned by them, downstream steps need no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import parse_exprs, string_array
from rotorlens.operators.joins import merge_join
from rotorlens.operators.sizing import create_small_dataframe
from rotorlens.vocabulary import CLASSES, MODEL_KINDS

_CLASS_METRICS = ("precision", "recall", "f1")

# Metrics listed after the model name in the text summary, one per line.
_METRICS_BY_DISPLAY_NAME = {
    "Accuracy": "accuracy",
    "Precision": "precision",
    "Recall": "recall",
    "F1-Score": "f1",
}


def join_ground_truth(predictions: DataFrame, samples: DataFrame) -> DataFrame:
    """Deduplicate non-null predictions and join each to its sample's `label`, dropping unlabelled samples."""
    ground_truth = samples.select("sample_id", "label").where("label IS NOT NULL")
    return merge_join(
        predictions.where("prediction IS NOT NULL").distinct(),
        ground_truth,
        ["sample_id"],
    )


def compute_confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count `n` of each observed (`label`, `prediction`) pair per model."""
    return predictions.groupBy(*keys, "label", "prediction").agg(
        *parse_exprs("count(*) AS n")
    )


def _compute_class_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    unpivot_expr = (
        "stack(2, label, n, 0L, if(label = prediction, n, 0L), prediction, 0L, n, 0L)"
    )
    return (
        counts.repartition(*keys)
        .selectExpr(*keys, f"{unpivot_expr} AS (label, support, predicted, correct)")
        .groupBy(*keys, "label")
        .agg(
            *parse_exprs(
                "sum(correct) / greatest(sum(predicted), 1) AS precision",
                "sum(correct) / greatest(sum(support), 1) AS recall",
                "2 * sum(correct) / sum(support + predicted) AS f1",
                "sum(support) AS support",
                "sum(correct) AS correct",
            )
        )
    )


def _weighted_avg_expr(metric: str) -> str:
    # support * recall is the number of correct predictions; summing it directly keeps weighted recall equal to accuracy.
    return f"sum({'correct' if metric == 'recall' else f'support * {metric}'}) / sum(support)"


def compute_weighted_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, accuracy, and support-weighted precision, recall and F1 per model."""
    return (
        _compute_class_metrics(counts, keys)
        .groupBy(*keys)
        .agg(
            *parse_exprs(
                "sum(support) AS n",
                f"{_weighted_avg_expr('recall')} AS accuracy",
                *(
                    f"{_weighted_avg_expr(metric)} AS {metric}"
                    for metric in _CLASS_METRICS
                ),
            )
        )
    )


def build_classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus macro and weighted averages."""
    class_metrics = _compute_class_metrics(counts, keys)
    macro_exprs, weighted_exprs = (
        ", ".join(map(avg_fn, _CLASS_METRICS))
        for avg_fn in ("avg({})".format, _weighted_avg_expr)
    )
    averages = class_metrics.groupBy(*keys).agg(
        *parse_exprs(
            "true AS is_average",
            f"stack(2, 'macro avg', {macro_exprs}, 'weighted avg', {weighted_exprs}) AS (label, {', '.join(_CLASS_METRICS)})",
            "sum(support) AS support",
        )
    )
    return class_metrics.selectExpr(
        *keys, "false AS is_average", "label", *_CLASS_METRICS, "support"
    ).unionByName(averages)


def build_confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per cell of each model's confusion matrix, covering all its true and predicted classes."""
    model_partition = f"PARTITION BY {', '.join(keys)}"
    classes = (
        counts.repartition(*keys)
        .selectExpr(*keys, "explode(array(label, prediction)) AS name")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER ({model_partition} ORDER BY name) - 1 AS place",
            f"count(*) OVER ({model_partition}) AS size",
        )
    )
    cells = classes.selectExpr(
        *keys,
        "name AS label",
        "place AS label_index",
        "explode(sequence(0, int(size) - 1)) AS prediction_index",
    )
    prediction_lookup = classes.selectExpr(
        *keys, "name AS prediction", "place AS prediction_index"
    )
    return (
        cells.join(prediction_lookup, [*keys, "prediction_index"])
        .join(counts, [*keys, "label", "prediction"], "left")
        .selectExpr(
            *keys,
            "label",
            "prediction",
            "label_index",
            "prediction_index",
            "coalesce(n, 0) AS n",
        )
    )


def pivot_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the four-class confusion matrix with one row per true label and one column per predicted class."""
    all_classes_df = create_small_dataframe(
        predictions.sparkSession,
        [(name, None) for name in CLASSES],
        "label string, prediction string",
    )
    count_exprs = (
        f"count_if(prediction = '{name}') AS pred_{name.lower()}" for name in CLASSES
    )
    return (
        predictions.select("label", "prediction")
        .unionByName(all_classes_df)
        .groupBy("label")
        .agg(*parse_exprs(*count_exprs, "count(prediction) AS support"))
    )


def rank_models(metrics: DataFrame, within: str) -> DataFrame:
    """Rank models by accuracy in each `within` partition, adding `place`, `is_best` and the `gap` to the best model."""
    training_order = (
        f"nullif(array_position({string_array(MODEL_KINDS)}, model), 0) NULLS LAST"
    )
    rank_window = (
        f"OVER (PARTITION BY {within} ORDER BY accuracy DESC, {training_order}, model)"
    )
    return metrics.selectExpr(
        "*",
        f"row_number() {rank_window} AS place",
        f"first(accuracy) {rank_window} - accuracy AS gap",
    ).selectExpr("* EXCEPT (gap)", "place = 1 AS is_best", "gap")


def with_metrics_text(metrics: DataFrame) -> DataFrame:
    """Add a five-line `text` column: the model name and its four metrics as percentages with two decimals."""
    line_exprs = (
        f"'{display_name}: ' || format_number(100 * {column}, 2) || '%'"
        for display_name, column in _METRICS_BY_DISPLAY_NAME.items()
    )
    return metrics.selectExpr(
        "*", rf"concat_ws('\n', 'Model: ' || model, {', '.join(line_exprs)}) AS text"
    )
