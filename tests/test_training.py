"""Tests for classifier held-out accuracy, model persistence and training jobs."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from rotorlens.models import kernel_svm
from rotorlens.models.fault_model import FaultModel
from rotorlens.models.training_set import TrainingSet
from rotorlens.plans import end_to_end
from rotorlens.sources.tables import read_table
from rotorlens.vocabulary import CLASSES, MODEL_KINDS
from tests.support import (
    NAN,
    assert_rows,
    feature_row,
    npz_bytes,
    separable_rows,
    shuffled,
    read_rows,
    write_rows,
)
from tests.test_plans import count_shuffles

SMALL_ENSEMBLE_PARAMS = {
    "random_forest": {"n_trees": 10},
    "boosted_trees": {"n_iterations": 3},
}


def create_feature_table(spark, data_dir, rows):
    return read_table(spark, write_rows(data_dir, "feature_rows", rows), "feature_rows")


def usable_sample_rows(data_dir):
    rows = read_rows(data_dir, "feature_rows")
    return [
        row
        for row in rows
        if row[20] in CLASSES and np.isfinite(np.array(row[1:20], float)).all()
    ]


def assert_valid_probabilities(predictions, classes):
    for row in predictions:
        assert sorted(row.probabilities) == sorted(classes)
        assert min(row.probabilities.values()) >= 0 and sum(
            row.probabilities.values()
        ) == pytest.approx(1)
        assert (
            row.confidence
            == row.probabilities[row.prediction]
            == max(row.probabilities.values())
        )


@pytest.mark.parametrize(
    "labels",
    [("Inner_Race", "Outer_Race"), ("Normal",)],
    ids=["two classes", "one class"],
)
@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_reloaded_model_reproduces_scores_and_predicts_only_training_classes(
    spark, tmp_path, kind, labels
):
    training_set = TrainingSet.of(
        create_feature_table(spark, tmp_path / "a", separable_rows(150, labels))
    )
    model = FaultModel.fit(kind, training_set, **SMALL_ENSEMBLE_PARAMS.get(kind, {}))
    model.save(spark, str(tmp_path / "model"))
    test_df = create_feature_table(
        spark,
        tmp_path / "b",
        [*separable_rows(50, labels, seed=1), feature_row(-1, None, rms=NAN)],
    )

    incomplete_row, *scored_rows = model.score(test_df).orderBy("sample_id").collect()
    assert_rows(
        FaultModel.load(spark, str(tmp_path / "model")).score(
            test_df.where("sample_id >= 0")
        ),
        scored_rows,
    )
    assert incomplete_row[-6:] == (None,) * 6
    assert np.mean([row.prediction == row.label for row in scored_rows]) >= 0.9
    for row in scored_rows:
        probabilities = dict(zip(CLASSES, row[-4:], strict=True))
        assert (
            sum(probabilities.values())
            == pytest.approx(1)
            == sum(probabilities[label] for label in labels)
        )
        assert (
            row.confidence
            == probabilities[row.prediction]
            == max(probabilities.values())
        )


def test_forest_is_independent_of_row_order_and_partitioning(spark, tmp_path):
    rows = separable_rows(60)
    dfs = [
        create_feature_table(spark, tmp_path / "a", rows),
        create_feature_table(spark, tmp_path / "b", shuffled(rows)).repartition(5),
    ]
    first_model, second_model = (
        FaultModel.fit("random_forest", TrainingSet.of(df), n_trees=5) for df in dfs
    )
    assert first_model.scaler == second_model.scaler
    assert sorted(first_model.classifier.trees.collect()) == sorted(
        second_model.classifier.trees.collect()
    )


@pytest.fixture
def forest_fits(monkeypatch):
    """Record the params, per-class row counts and partition count of each RandomForestClassifier.fit call."""
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def record_and_fit(estimator, df):
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        fit_calls.append(
            (
                params,
                dict(df.groupBy("label").count().collect()),
                df.rdd.getNumPartitions(),
            )
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", record_and_fit)
    return fit_calls


def test_forest_keeps_params_fixed_and_scales_partitions_with_input_size(
    spark, tmp_path, forest_fits
):
    for rows_per_class in (10, 6000):
        training_set = TrainingSet.of(
            create_feature_table(
                spark, tmp_path / str(rows_per_class), separable_rows(rows_per_class)
            )
        )
        model = FaultModel.fit("random_forest", training_set, n_trees=3)
    (small_params, _, n_partitions_small), (large_params, _, n_partitions_large) = (
        forest_fits
    )
    assert small_params == large_params
    assert (
        small_params
        | {
            "seed": 42,
            "maxDepth": 20,
            "minInstancesPerNode": 2,
            "minWeightFractionPerNode": 0,
        }
        == small_params
    )
    assert (n_partitions_small, n_partitions_large) == (1, 3)
    assert (
        count_shuffles(
            model.score(create_feature_table(spark, tmp_path, separable_rows(1)))
        )
        == 0
    )


def test_forest_has_distinct_well_formed_trees(spark, tmp_path):
    training_set = TrainingSet.of(
        create_feature_table(spark, tmp_path, separable_rows(3100))
    )
    trees = FaultModel.fit(
        "random_forest", training_set, n_trees=7, max_depth=3
    ).classifier.trees.collect()
    assert sorted(tree.tree_id for tree in trees) == list(range(7))
    assert len({str(tree.nodes) for tree in trees}) == 7
    for _, nodes in trees:
        children = [
            child
            for node in nodes
            if node.feature_index >= 0
            for child in (node.left_node, node.right_node)
        ]
        assert sorted(children) == list(range(1, len(nodes)))
        assert [sum(node.shares) for node in nodes] == pytest.approx([1] * len(nodes))


def test_kernel_svm_learns_nonlinear_decision_boundary(spark, tmp_path):
    rng = np.random.default_rng(12)
    label_scales = [("Normal", 1), ("Ball", 3)] * 400
    rows = [
        (i, *rng.normal(0, scale, 19), label, None, None)
        for i, (label, scale) in enumerate(label_scales)
    ]
    model = FaultModel.fit(
        "svm", TrainingSet.of(create_feature_table(spark, tmp_path / "a", rows[:600]))
    )
    scored_df = model.score(create_feature_table(spark, tmp_path / "b", rows[600:]))
    assert scored_df.selectExpr("avg(int(label = prediction))").first()[0] >= 0.98
    assert model.classifier.gamma == pytest.approx(1 / 19)


def test_calibration_evaluates_kernel_once_per_row(spark, tmp_path, monkeypatch):
    n_evaluated_rows = spark.sparkContext.accumulator(0)
    original_decisions = kernel_svm._decisions

    def counting_decisions(x, *svm_params):
        n_evaluated_rows.add(len(x))
        return original_decisions(x, *svm_params)

    monkeypatch.setattr(kernel_svm, "_decisions", counting_decisions)
    FaultModel.fit(
        "svm",
        TrainingSet.of(create_feature_table(spark, tmp_path, separable_rows(20))),
        n_landmarks=16,
    )
    assert n_evaluated_rows.value == 80


def test_outer_product_sums_handle_overlapping_subsets():
    rng = np.random.default_rng(19)
    rows = rng.normal(size=(200, 5))
    subset_masks = rng.random((6, 200)) < np.linspace(0, 1, 6)[:, None]
    expected = np.stack([rows[mask].T @ rows[mask] for mask in subset_masks])
    assert kernel_svm._outer_product_sums(rows, subset_masks) == pytest.approx(expected)


def test_interrupted_pipeline_skips_completed_stages_on_resume(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(13)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_id, label in enumerate(["Normal_0", "IR_007_1", "Ball_007_2", "mystery"]):
        data = rng.normal(0, 1 + file_id, (20, 16, 16))
        (landing_dir / f"{file_id}~frames.npz").write_bytes(
            npz_bytes(data=data, labels=np.array([label] * 20))
        )
    uninterrupted_rows = end_to_end.archives_to_model_job(
        spark, str(landing_dir), str(tmp_path / "unbroken")
    ).collect()
    assert len(uninterrupted_rows) == 60
    assert [
        row.label == row.prediction for row in uninterrupted_rows if row.split == "test"
    ] == [True] * 12

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("rotorlens.models.forest.Forest.save", raise_interrupted)
        end_to_end.archives_to_model_job(
            spark, str(landing_dir), str(tmp_path / "resumed")
        )
    monkeypatch.setattr(end_to_end, "write_archive_features", raise_interrupted)
    monkeypatch.setattr(end_to_end, "split_usable", raise_interrupted)
    assert_rows(
        end_to_end.archives_to_model_job(
            spark, str(landing_dir), str(tmp_path / "resumed")
        ),
        uninterrupted_rows,
    )


def test_pipeline_on_sample_archives_is_accurate_on_held_out_frames(
    spark, larger_data_dir
):
    test_rows = (
        end_to_end.archives_to_model(spark, larger_data_dir)
        .where("split = 'test'")
        .collect()
    )
    assert (
        len(test_rows) >= 100
        and np.mean([row.label == row.prediction for row in test_rows]) >= 0.75
    )
