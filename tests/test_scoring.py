"""Tests for validating and scoring requests and uploads. The malformed bodies are synthetic test data."""

import json
import pickle
from datetime import datetime

import numpy as np
import pytest

from rotorlens.errors import MissingInputError, UnusableDataError
from rotorlens.models.fault_model import SCORE_COLUMNS, FaultModel
from rotorlens.models.forest import Forest
from rotorlens.operators.sizing import create_small_dataframe
from rotorlens.plans import scoring
from rotorlens.sources import requests
from rotorlens.sources.tables import read_table
from rotorlens.vocabulary import CLASSES, FEATURES
from tests.support import (
    assert_rows,
    feature_row,
    signal_rows,
    request_body,
    settings,
    shuffled,
    upload_body,
    write_rows,
    write_stump,
)

NOON = datetime(2025, 3, 3, 12)


def documents(json_dir):
    return [
        json.loads(line)
        for path in sorted(json_dir.glob("*.json"))
        for line in path.read_text().splitlines()
    ]


def test_request_must_be_a_single_json_object_with_finite_features(spark, tmp_path):
    well_formed = {
        request_body(0.5): 19,
        '\n{ "features" :\t[ -0, 1e-999,\r\n1E+2 ] }\n': 3,
        '{"features": []}': 0,
        '{"site": {"features": "[1]"}, "features": [1], "big": 1e999}': 1,
        '{"features": "first", "features": [1, 2]}': 2,
        '{"f\\u0065atures": [' + "9" * 300 + "]}": 1,
        '{"features": [' + ",".join(["1"] * 50_000) + "]}": 50_000,
        '{"a": "\\"features\\": [1]", "features": [1, 2], "b": [], "c": [null, "]"], "d": -1e3}': 2,
        '{"features": [1], "deep": '
        + '[{"a]": ' * 50_000
        + "0"
        + "}]" * 50_000
        + "}": 1,
    }
    malformed = [
        None,
        "",
        "null",
        "[1]",
        '[{"features": [1]}]',
        '{"Features": [1]}',
        "{'features': [1]}",
    ]
    malformed += [
        '{"features": [1]',
        '{"features": [1]} x',
        '{"features": [1]}{}',
        '{"features": [1], "features": 2}',
    ]
    malformed += [
        '{"features": null}',
        '{"features": "[1]"}',
        '{"features": [1], "other": NaN}',
        "[" * 100_000,
    ]
    malformed += [
        f'{{"features": [1], "a": {value}}}'
        for value in ('"\\x"', '"\n"', "01", "[1,]", "nul", "", "1,")
    ]
    malformed += [
        '{"features": [1], "deep": ' + "[" * 50_000 + "1 2" + "]" * 50_000 + "}"
    ]
    malformed += ['{"features": ' + "[" * 50_000 + "]" * 50_000 + "}"]
    invalid_elements = [
        "null",
        '"1"',
        "true",
        "NaN",
        "-Infinity",
        "1e999",
        "-1e999",
        "9" * 400,
        "[1]",
    ]
    invalid_elements += ["01", "1.", ".5", "+1", ""]
    malformed += [f'{{"features": [1, {element}]}}' for element in invalid_elements]
    bodies = [*well_formed, *malformed]
    input_dir = write_rows(
        tmp_path,
        "score_requests",
        [(i, 1, NOON, NOON, body) for i, body in enumerate(bodies)] * 2,
    )
    statuses = {19: "success", None: "malformed"}
    counts = map(well_formed.get, bodies)
    assert_rows(
        scoring.validate_requests(spark, input_dir),
        [(i, n, statuses.get(n, "wrong_count")) for i, n in enumerate(counts)],
    )


def test_flat_extra_fields_bypass_python_parser(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(requests, "_strict_features", lambda body: None)
    bodies = [
        '{"site": "Süd \\u00e9", "features": [1, 2], "firmware": 2.1, "tags": ["a"], "ok": true}'
    ]
    bodies += ['{"site": {}, "features": [1, 2]}']
    input_dir = write_rows(
        tmp_path,
        "score_requests",
        [(i, 1, NOON, NOON, body) for i, body in enumerate(bodies)],
    )
    assert_rows(
        scoring.validate_requests(spark, input_dir).drop("status"), [(0, 2), (1, None)]
    )


def test_episodes_group_consecutive_faults_in_event_time_order(
    spark, tmp_path, either_join
):
    def at(hour):
        return NOON.replace(hour=hour)

    events = [
        (1, 1, 9),
        (1, 2, 9),
        (1, 2, 0),
        (1, 2, 9),
        (1, 9, 9),
        (2, 0, 9),
        (2, 1, 0),
        (3, 0, 0),
        (None, 0, 9),
    ]
    rows = [
        (i, sensor, at(hour), NOON, request_body(value))
        for i, (sensor, hour, value) in enumerate(events)
    ]
    rows += [(20, 1, None, NOON, request_body(0)), (21, 1, at(5), NOON, "{")]
    log_path = f"{write_rows(tmp_path, 'score_requests', shuffled(rows * 2))}/score_requests.parquet"
    out_dir = tmp_path / "out"
    expected = [
        (1, 1, at(1), at(2), at(2), 2),
        (1, 2, at(2), at(9), None, 2),
        (2, 1, at(0), at(0), at(1), 1),
    ]
    result = scoring.fault_episodes_job(
        spark, log_path, write_stump(tmp_path), str(out_dir)
    )
    assert_rows(result, [(*episode, "Inner_Race", 0.5) for episode in expected])
    rejected_df = spark.read.parquet(str(out_dir / "requests/outcome=rejected")).select(
        "request_id", "status"
    )
    assert_rows(
        rejected_df, [(8, "no_sensor"), (20, "no_measurement_time"), (21, "malformed")]
    )


def test_empty_log_has_no_episodes(spark, tmp_path):
    assert scoring.sensor_fault_episodes(
        spark, write_rows(write_stump(tmp_path), "score_requests", [])
    ).isEmpty()


def test_requests_get_json_responses_and_threshold_value_takes_left_branch(
    spark, tmp_path
):
    bodies = [request_body(3), request_body(3.0000001), '{"features": [1]}']
    input_dir = write_rows(
        tmp_path,
        "score_requests",
        [(i, 1, NOON, NOON, body) for i, body in enumerate(bodies)],
    )
    out_dir = tmp_path / "out"
    result = scoring.score_requests_job(
        spark,
        f"{input_dir}/score_requests.parquet",
        write_stump(tmp_path),
        str(out_dir),
    )
    assert_rows(
        result, [(0, "Normal", 1, 0, 0, 1, 0), (1, "Inner_Race", 0.5, 0, 0.5, 0, 0.5)]
    )
    assert min(
        documents(out_dir / "responses"), key=lambda response: response["request_id"]
    ) == {
        "request_id": 0,
        "prediction": "Normal",
        "confidence": 1,
        "probabilities": {"Ball": 0, "Inner_Race": 0, "Normal": 1, "Outer_Race": 0},
        "status": "success",
    }
    rejected_df = spark.read.parquet(str(out_dir / "requests/outcome=rejected"))
    assert_rows(
        rejected_df.select("request_id", "n_features", "status", "body"),
        [(2, 1, "wrong_count", bodies[2])],
    )


def test_upload_validation_returns_first_matching_status(spark, tmp_path):
    cases = [
        (None, 0, 0, 0, False, "empty"),
        (upload_body(), 19, 0, 0, True, "empty"),
        ("a,b\n1,2", 2, 1, 1, False, "wrong_count"),
        (upload_body(1, "1e999", "", "1d", 2), 19, 5, 3, True, "bad_rows"),
        (upload_body(1) + "\n \n", 19, 2, 1, True, "bad_rows"),
        (
            "\n" + upload_body(" +.5 ", "1.").replace("\n", "\r\n\r\n"),
            19,
            2,
            0,
            True,
            "success",
        ),
        (upload_body(1).replace("mean,std", "std,mean"), 19, 1, 0, False, "success"),
    ]
    input_dir = write_rows(
        tmp_path, "score_uploads", [(i, NOON, case[0]) for i, case in enumerate(cases)]
    )
    assert_rows(
        scoring.validate_uploads(spark, input_dir),
        [(i, *case[1:]) for i, case in enumerate(cases)],
    )


def test_each_accepted_upload_gets_one_response_in_line_order(spark, tmp_path):
    values = [0, 0, 9] * 300
    input_dir = write_rows(
        tmp_path,
        "score_uploads",
        [(1, NOON, upload_body(*values)), (2, NOON, upload_body(1, "x"))],
    )
    out_dir = tmp_path / "out"
    scoring.score_uploads_job(
        spark, f"{input_dir}/score_uploads.parquet", write_stump(tmp_path), str(out_dir)
    )
    (response,) = documents(out_dir / "responses")
    assert (response["upload_id"], response["status"], response["count"]) == (
        1,
        "success",
        900,
    )
    expected = [
        (index, "Inner_Race" if value else "Normal")
        for index, value in enumerate(values)
    ]
    assert [
        (entry["index"], entry["prediction"]) for entry in response["predictions"]
    ] == expected
    rejected_df = spark.read.parquet(str(out_dir / "uploads/outcome=rejected"))
    assert_rows(rejected_df.select("upload_id", "status"), [(2, "bad_rows")])


def test_large_upload_is_parsed_in_parallel_and_response_is_paginated(spark, tmp_path):
    rows = [
        (1, NOON, upload_body(*range(5000))),
        (2, NOON, upload_body(*range(5000), "x")),
    ]
    uploads_df = read_table(
        spark, write_rows(write_stump(tmp_path), "score_uploads", rows), "score_uploads"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scores_df = scoring.score_uploads(
            uploads_df, FaultModel.load(spark, str(tmp_path))
        )
    assert (
        scores_df.where("upload_id = 1")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )
    assert_rows(scores_df.where("upload_id = 2").select("status"), [("bad_rows",)])
    pages_df = scoring.build_upload_responses(scores_df, 2000).select(
        "page", "count", "predictions.index"
    )
    assert_rows(
        pages_df,
        [(page, 5000, list(range(5000))[2000 * page :][:2000]) for page in range(3)],
    )


def test_rescoring_has_a_row_for_every_class_and_counts_unusable_rows(spark, tmp_path):
    samples = [("Ball", 9.0), ("Ball", 1.0), ("Unknown", 1.0), ("Ball", None)]
    rows = [feature_row(i, *sample) for i, sample in enumerate(samples)]
    input_path = f"{write_rows(tmp_path, 'feature_rows', rows)}/feature_rows.parquet"
    result = scoring.rescore_job(
        spark, input_path, write_stump(tmp_path), str(tmp_path / "out")
    )
    assert_rows(
        result,
        [("Ball", 0, 1, 1, 0, 2), *((name, 0, 0, 0, 0, 0) for name in CLASSES[1:])],
    )
    assert json.loads((tmp_path / "out/report.json").read_text()) == {
        "usable_rows": 2,
        "unusable_rows": 2,
    }


def test_saved_model_class_report_matches_hand_computed_metrics(spark, tmp_path):
    samples = [("Normal", 1.0)] * 3 + [
        ("Normal", 9.0),
        ("Inner_Race", 9.0),
        ("Ball", 1.0),
    ]
    write_rows(
        write_stump(tmp_path),
        "feature_rows",
        [feature_row(i, *sample) for i, sample in enumerate(samples)],
    )
    assert_rows(
        scoring.saved_model_class_report(spark, str(tmp_path)).drop(
            "model", "is_average"
        ),
        [
            ("Ball", 0, 0, 0, 1),
            ("Inner_Race", 1 / 2, 1, 2 / 3, 1),
            ("Normal", 3 / 4, 3 / 4, 3 / 4, 4),
            ("macro avg", 5 / 12, 7 / 12, 17 / 36, 6),
            ("weighted avg", 7 / 12, 2 / 3, 11 / 18, 6),
        ],
    )


def test_model_card_accuracy_is_null_without_usable_rows(spark, tmp_path):
    input_path = f"{write_rows(tmp_path, 'feature_rows', [])}/feature_rows.parquet"
    scoring.model_card_job(
        spark, input_path, write_stump(tmp_path), str(tmp_path / "out")
    )
    card = json.loads((tmp_path / "out/model_card.json").read_text())
    assert (card["n_trees"], card["feature_names"], card["accuracy"]) == (
        1,
        list(FEATURES),
        None,
    )


def test_model_card_rejects_scaler_with_extra_features(spark, tmp_path):
    scaler_rows = [
        (name, index, 0.0, 1.0) for index, name in enumerate([*FEATURES, "crest"])
    ]
    write_rows(
        write_rows(write_stump(tmp_path), "scaler_params", scaler_rows),
        "feature_rows",
        [],
    )
    with pytest.raises(UnusableDataError, match="more than the 19"):
        scoring.saved_model_card(spark, str(tmp_path))


def test_diagnosis_uses_majority_vote_and_breaks_ties_by_class_order(spark, tmp_path):
    low = [0.0, 1.0] * 512
    high = [8.0, 9.0] * 512
    stuck = [9.0] * 1024
    rows = (
        signal_rows("B007", low + high + low + stuck)
        + signal_rows("IR", low + high)
        + signal_rows("stuck", stuck)
    )
    result = scoring.diagnose_recordings(
        spark, write_rows(write_stump(tmp_path), "signals", rows)
    )
    assert_rows(
        result,
        [
            ("B007", 3, "Normal", 2 / 3, 5 / 6, "Ball", False),
            ("IR", 2, "Inner_Race", 0.5, 0.75, "Inner_Race", True),
        ],
    )


def test_forest_broadcast_is_compact_and_preserves_probabilities(spark):
    rng = np.random.default_rng(5)
    n_splits = 1023
    n_classes = 16
    split_nodes = [
        (0, i % 31 / 7, 2 * i + 1, 2 * i + 2, rng.dirichlet([1] * n_classes))
        for i in range(n_splits)
    ]
    nodes = split_nodes + [
        (-1, 0.0, -1, -1, probs)
        for probs in rng.choice(np.eye(n_classes), n_splits + 1)
    ]
    node_schema = "feature_index: int, threshold: double, left_node: int, right_node: int, shares: array<double>"
    forest = Forest.from_table(
        create_small_dataframe(
            spark, [(0, nodes)], f"tree_id bigint, nodes array<struct<{node_schema}>>"
        )
    )
    assert sum(len(pickle.dumps(group.value)) for group in forest.groups) < 20 * len(
        nodes
    )

    scaled_df = create_small_dataframe(
        spark, [([i / 10],) for i in range(45)], "_scaled array<double>"
    )
    for (value,), probs in forest.with_shares(scaled_df, n_classes).collect():
        node_index = 0
        while node_index < n_splits:
            node_index = 2 * node_index + 1 + (value > nodes[node_index][1])
        assert probs == nodes[node_index][4].tolist()


def test_forest_split_across_broadcasts_gives_same_scores(spark, data_dir, saved_model):
    chunked_forest = Forest.from_table(
        saved_model.classifier.trees, nodes_per_broadcast=7000
    )
    assert len(chunked_forest.groups) > 1
    features_df = read_table(spark, data_dir, "feature_rows")
    columns = ["sample_id", *SCORE_COLUMNS]
    result = FaultModel("random_forest", saved_model.scaler, chunked_forest).score(
        features_df
    )
    assert_rows(
        result.select(columns), saved_model.score(features_df).select(columns).collect()
    )


@pytest.mark.parametrize(
    "trees",
    [
        [],
        [(0, [(0, 0.5, 1, 2, [0.25] * 4)])],
        [(0, [(19, 0.5, 1, 2, [0.25] * 4), *[(-1, 0.0, -1, -1, [0.25] * 4)] * 2])],
    ],
    ids=["no trees", "dangling children", "unknown feature"],
)
def test_load_rejects_invalid_forest(spark, tmp_path, trees):
    with pytest.raises(UnusableDataError, match="forest"):
        FaultModel.load(spark, write_rows(write_stump(tmp_path), "forest_trees", trees))


def test_missing_forest_error_includes_table_name(spark, tmp_path):
    write_rows(
        tmp_path,
        "scaler_params",
        [(name, index, 0.0, 1.0) for index, name in enumerate(FEATURES)],
    )
    with pytest.raises(MissingInputError, match="forest_trees"):
        FaultModel.load(spark, str(tmp_path))
