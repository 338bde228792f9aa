"""Score requests, uploaded files, labelled samples and raw recordings with a saved model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import parse_exprs, string_array
from rotorlens.models.fault_model import SCORE_COLUMNS, FaultModel, probability_map
from rotorlens.models.forest import Forest
from rotorlens.models.training_set import IS_USABLE
from rotorlens.operators.episodes import fault_episodes
from rotorlens.operators.evaluation import (
    pivot_confusion_matrix,
    compute_confusion_counts,
    build_classification_report,
)
from rotorlens.operators.frames import with_features
from rotorlens.operators.framing import build_complete_frames
from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.recordings import classify_by_majority_vote
from rotorlens.operators.sizing import create_small_dataframe, spread, observe_metrics
from rotorlens.sources.feature_table import read_features, read_labelled_table
from rotorlens.sources.requests import parse_requests
from rotorlens.sources.storage import report, write_document, write_json, write_table
from rotorlens.sources.tables import read_as, read_table, table_path
from rotorlens.sources.uploads import parse_upload_lines, upload_verdicts
from rotorlens.vocabulary import CLASSES, FEATURES
from rotorlens.workspace import checkpoint, unique_run_path, run_concurrently

PREDICTIONS_PER_RESPONSE = 50_000


def _write_by_outcome(rows: DataFrame, path: str) -> DataFrame:
    """Write the accepted and rejected `outcome` partitions in one pass. `status` holds the rejection reason."""
    outcome_expr = "if(status = 'success', 'accepted', 'rejected') AS outcome"
    return write_table(
        rows.selectExpr("*", outcome_expr), path, partition_by=["outcome"]
    )


def _parse_distinct_requests(spark: SparkSession, requests: str) -> DataFrame:
    """Read, deduplicate and parse the request log."""
    return parse_requests(
        read_as(spark, requests, "score_requests")
        .select("request_id", "body")
        .distinct()
    )


def validate_requests_job(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Validate logged requests, writing accepted ones with named features and rejected ones with body and reason."""
    written_df = _write_by_outcome(
        _parse_distinct_requests(spark, requests), f"{output}/requests"
    )
    return written_df.select("request_id", "n_features", "status")


def score_requests_job(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score valid logged requests, write a JSON response for each, and quarantine invalid requests."""
    scored_df = FaultModel.load(spark, model).score(
        _parse_distinct_requests(spark, requests)
    )
    accepted_df = _write_by_outcome(
        scored_df.drop(*FEATURES), f"{output}/requests"
    ).where("outcome = 'accepted'")
    responses_df = accepted_df.selectExpr(
        "request_id", "prediction", "confidence", probability_map(), "status"
    )
    write_json(responses_df, f"{output}/responses")
    return accepted_df.select("request_id", *SCORE_COLUMNS)


def score_one_job(spark: SparkSession, body: str, model: str) -> DataFrame:
    """Answer a single request, given as JSON such as {"features": [19 numbers]}."""
    request_df = parse_requests(create_small_dataframe(spark, [(body,)], "body string"))
    scored_df = FaultModel.load(spark, model).score(request_df)
    return scored_df.selectExpr("prediction", "confidence", probability_map(), "status")


def score_uploads(uploads: DataFrame, model: FaultModel) -> DataFrame:
    """Score every line of the accepted uploads. Each rejected upload yields one unscored row with its `status`."""
    return model.score(parse_upload_lines(uploads)).drop(*FEATURES)


def build_upload_responses(
    scores_df: DataFrame, page_size: int = PREDICTIONS_PER_RESPONSE
) -> DataFrame:
    """Build a response for each upload with its `count` and its predictions in line order.

    Responses with more than `page_size` predictions are paginated, with a zero-based `page` number.
    """
    prediction_expr = f"struct(line.row_index AS index, line.prediction, line.confidence, {probability_map('line.')})"
    lines_df = scores_df.where("status = 'success'").selectExpr(
        "*", f"row_index DIV {page_size} AS page"
    )
    multi_page_df = (
        lines_df.where("page > 0")
        .groupBy("upload_id")
        .agg(*parse_exprs("max(row_index) + 1 AS n_lines"))
    )
    pages_df = lines_df.groupBy("upload_id", "page").agg(
        *parse_exprs(
            f"sort_array(collect_list(struct(row_index, {', '.join(SCORE_COLUMNS)}))) AS lines"
        )
    )
    return skew_aware_join(pages_df, multi_page_df, ["upload_id"], "left").selectExpr(
        "upload_id",
        "'success' AS status",
        "coalesce(n_lines, size(lines)) AS count",
        "page",
        f"transform(lines, line -> {prediction_expr}) AS predictions",
    )


def score_uploads_job(
    spark: SparkSession, uploads: str, model: str, output: str
) -> DataFrame:
    """Score every line of uploaded CSV files, write a JSON response per file, and quarantine invalid files."""
    uploads_df = read_as(spark, uploads, "score_uploads").select("upload_id", "body")
    scored_df = score_uploads(uploads_df, FaultModel.load(spark, model))
    accepted_df = _write_by_outcome(scored_df, f"{output}/uploads").where(
        "outcome = 'accepted'"
    )
    write_json(build_upload_responses(accepted_df), f"{output}/responses")
    return accepted_df.select("upload_id", "row_index", *SCORE_COLUMNS)


def apply_model_job(
    spark: SparkSession, features: str, model: str, output: str
) -> DataFrame:
    """Run batch inference on a table using a saved model with any set of features and classes."""
    fault_model = FaultModel.load(spark, model)
    table = read_labelled_table(spark, features, fault_model.scaler.features)
    scored_df = fault_model.predict(table.whole()).select(
        *table.keys, "prediction", "confidence", "probabilities"
    )
    return write_table(scored_df, f"{output}/predictions")


def _score_labelled_rows(rows: DataFrame, model: FaultModel) -> DataFrame:
    return model.score(spread(rows.where(IS_USABLE).select("label", *FEATURES)))


def rescore_job(
    spark: SparkSession, features: str, model: str, output: str
) -> DataFrame:
    """Rescore the whole labelled table with a saved model and write its four-class confusion matrix."""
    features_df = read_features(spark, features)
    fault_model, n_rows = run_concurrently(
        spark, partial(FaultModel.load, spark, model), features_df.count
    )
    matrix_df, metrics = observe_metrics(
        pivot_confusion_matrix(_score_labelled_rows(features_df, fault_model)),
        usable_rows="sum(support)",
    )
    written_df = write_table(matrix_df, f"{output}/confusion_matrix")
    report(
        spark, output, **metrics.get, unusable_rows=n_rows - metrics.get["usable_rows"]
    )
    return written_df


def model_card_job(
    spark: SparkSession, features: str, model: str, output: str
) -> DataFrame:
    """Write a JSON model card with a saved model's metadata and its accuracy on the labelled table."""
    fault_model = FaultModel.load(spark, model)
    n_trees = (
        fault_model.classifier.n_trees
        if isinstance(fault_model.classifier, Forest)
        else "null"
    )
    scaler_rows = (
        read_table(spark, model, "scaler_params")
        .orderBy("feature_index")
        .take(len(FEATURES) + 1)
    )
    if len(scaler_rows) > len(FEATURES):
        raise UnusableDataError(
            f"The scaler at {model} lists more than the {len(FEATURES)} features."
        )
    card_df = checkpoint(
        _score_labelled_rows(read_features(spark, features), fault_model).selectExpr(
            f"'{fault_model.kind}' AS model_type",
            f"int({n_trees}) AS n_trees",
            f"{len(scaler_rows)} AS n_features",
            f"{string_array(row.feature for row in scaler_rows)} AS feature_names",
            f"{string_array(CLASSES)} AS classes",
            "count(*) AS evaluated_rows",
            "avg(int(prediction = label)) AS accuracy",
        )
    )
    document = {**card_df.first().asDict(), "training_rows": fault_model.training_rows}
    write_document(spark, f"{output}/model_card.json", document)
    return card_df


def diagnose_job(
    spark: SparkSession, signals: str, model: str, output: str
) -> DataFrame:
    """Classify each raw recording by majority vote over a saved model's frame predictions."""
    scored_df = FaultModel.load(spark, model).score(
        with_features(build_complete_frames(read_as(spark, signals, "signals")))
    )
    return write_table(classify_by_majority_vote(scored_df), f"{output}/verdicts")


def fault_episodes_job(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score a request log and write each sensor's fault episodes: start time, fault type and whether it cleared."""
    fault_model = FaultModel.load(spark, model)
    requests_df = parse_requests(
        read_as(spark, requests, "score_requests").drop("received_at").distinct()
    )
    status_expr = """CASE WHEN status != 'success' THEN status WHEN sensor_id IS NULL THEN 'no_sensor'
                     WHEN measured_at IS NULL THEN 'no_measurement_time' ELSE status END AS status"""
    scored_df = (
        fault_model.score(requests_df)
        .drop(*FEATURES)
        .selectExpr("* EXCEPT (status)", status_expr)
    )
    accepted_df = _write_by_outcome(scored_df, f"{output}/requests").where(
        "outcome = 'accepted'"
    )
    return write_table(fault_episodes(accepted_df), f"{output}/episodes")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation status: success (exactly 19 numbers), wrong count or malformed."""
    return validate_requests_job(
        spark,
        table_path(data_dir, "score_requests"),
        unique_run_path(spark, "validate_requests"),
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status and whether its header lists the features in the expected order."""
    uploads_df = read_table(spark, data_dir, "score_uploads").select(
        "upload_id", "body"
    )
    return upload_verdicts(uploads_df)


def score_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's prediction and probabilities for every valid logged request."""
    requests_path = table_path(data_dir, "score_requests")
    return score_requests_job(
        spark, requests_path, data_dir, unique_run_path(spark, "score_request_log")
    )


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's prediction and probabilities for every line of every valid upload."""
    uploads_path = table_path(data_dir, "score_uploads")
    return score_uploads_job(
        spark, uploads_path, data_dir, unique_run_path(spark, "score_uploaded_files")
    )


def rescore_labelled_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's confusion matrix over the whole labelled table."""
    return rescore_job(
        spark,
        table_path(data_dir, "feature_rows"),
        data_dir,
        unique_run_path(spark, "rescore_labelled_set"),
    )


def saved_model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's per-class precision, recall and F1 on the labelled table to identify missed faults."""
    model = FaultModel.load(spark, data_dir)
    scored_df = _score_labelled_rows(read_table(spark, data_dir, "feature_rows"), model)
    counts_df = compute_confusion_counts(
        scored_df.selectExpr("*", f"'{model.kind}' AS model"), ["model"]
    )
    return build_classification_report(checkpoint(counts_df), ["model"])


def saved_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the saved forest's metadata and measured accuracy."""
    return model_card_job(
        spark,
        table_path(data_dir, "feature_rows"),
        data_dir,
        unique_run_path(spark, "saved_model_card"),
    )


def diagnose_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's predicted class for each recording and the label inferred from its file name."""
    return diagnose_job(
        spark,
        table_path(data_dir, "signals"),
        data_dir,
        unique_run_path(spark, "diagnose_recordings"),
    )


def sensor_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's runs of consecutive requests that the saved forest classifies as faulty."""
    requests_path = table_path(data_dir, "score_requests")
    return fault_episodes_job(
        spark, requests_path, data_dir, unique_run_path(spark, "sensor_fault_episodes")
    )
