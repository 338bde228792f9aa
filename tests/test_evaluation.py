"""Tests for evaluation metrics against hand-computed values."""

import pytest

from rotorlens.plans import evaluation
from tests.support import assert_rows, feature_row, write_rows


@pytest.fixture(scope="module")
def logged(tmp_path_factory):
    folder = tmp_path_factory.mktemp("logged")
    write_rows(
        folder,
        "feature_rows",
        [feature_row(i, label) for i, label in enumerate(["a", "a", "b", "c", None])],
    )
    predictions = [
        (1, "svm", i, prediction) for i, prediction in enumerate("abbbaa")
    ] + [(1, "svm", 0, "a")] * 3
    predictions += [
        (2, model, 0, "a") for model in ("zeta", "Ålpha/1", "svm", "random_forest")
    ]
    predictions += [(2, "logistic_regression", 0, "new"), (2, "boosted_trees", 0, None)]
    return write_rows(folder, "past_predictions", predictions)


def test_class_report_scores_zero_for_unpredicted_class(spark, logged):
    assert_rows(
        evaluation.class_report(spark, logged)
        .where("run_id = 1")
        .drop("run_id", "model"),
        [
            (False, "a", 1, 1 / 2, 2 / 3, 2),
            (False, "b", 1 / 3, 1, 1 / 2, 1),
            (False, "c", 0, 0, 0, 1),
            (True, "macro avg", 4 / 9, 1 / 2, 7 / 18, 4),
            (True, "weighted avg", 7 / 12, 1 / 2, 11 / 24, 4),
        ],
    )


def test_confusion_matrix_is_square_over_true_and_predicted_classes(spark, logged):
    actual = (
        evaluation.confusion_matrix(spark, logged)
        .where("model = 'logistic_regression'")
        .drop("run_id", "model")
    )
    assert_rows(
        actual,
        [
            ("a", "a", 0, 0, 0),
            ("a", "new", 0, 1, 1),
            ("new", "a", 1, 0, 0),
            ("new", "new", 1, 1, 0),
        ],
    )


def test_leaderboard_breaks_ties_by_training_order_then_name(spark, logged):
    actual = (
        evaluation.model_leaderboard(spark, logged)
        .where("run_id = 2")
        .select("model", "place", "is_best", "gap")
    )
    order = ["random_forest", "svm", "zeta", "Ålpha/1", "logistic_regression"]
    assert_rows(
        actual,
        [
            (model, rank, rank == 1, int(rank == 5))
            for rank, model in enumerate(order, 1)
        ],
    )


def test_evaluate_job_appends_new_runs_and_is_idempotent(spark, logged, tmp_path):
    new_run_dir = write_rows(
        tmp_path / "later", "past_predictions", [(3, "svm", 2, "b")]
    )
    for log_dir in (logged, new_run_dir, logged):
        metrics = evaluation.evaluate_job(
            spark,
            f"{log_dir}/past_predictions.parquet",
            f"{logged}/feature_rows.parquet",
            str(tmp_path / "out"),
        )
    assert_rows(
        metrics.where("model = 'svm'").drop("model"),
        [(1, 4, 1 / 2, 7 / 12, 1 / 2, 11 / 24), (2, 1, 1, 1, 1, 1), (3, 1, 1, 1, 1, 1)],
    )
    (report_path,) = (tmp_path / "out/texts/run_id=1/model=svm").glob("*.txt")
    assert (
        report_path.read_text()
        == "Model: svm\nAccuracy: 50.00%\nPrecision: 58.33%\nRecall: 50.00%\nF1-Score: 45.83%\n"
    )
