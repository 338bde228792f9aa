"""Tests for the command-line interface."""

import inspect
import pkgutil
from importlib import import_module

import numpy as np
import pytest

import rotorlens
from rotorlens import cli
from rotorlens.models.options import DEFAULT_OPTIONS, TrainingOptions
from rotorlens.session import LARGE_STATE_SETTINGS
from tests.support import (
    assert_rows,
    mat_bytes,
    npz_bytes,
    request_body,
    settings,
    write_stump,
)


@pytest.fixture
def run(spark):
    with settings(spark, LARGE_STATE_SETTINGS):
        yield lambda *args: cli.main(list(map(str, args)))


def test_every_job_has_a_command():
    names = [
        module.name
        for module in pkgutil.walk_packages(rotorlens.__path__, "rotorlens.")
    ]
    modules = [import_module(name) for name in names if not name.endswith("__main__")]
    functions = [
        member
        for module in modules
        for _, member in inspect.getmembers(module, inspect.isfunction)
    ]
    assert {
        function for function in functions if function.__name__.endswith("_job")
    } == set(cli.JOBS.values())


def test_option_types_are_inferred_from_job_signature():
    args = cli.build_parser().parse_args(
        ["watch-uploads", "in", "m", "out", "--max-files", "5", "--every", "1 hour"]
    )
    assert (args.landing, args.max_files, args.every) == ("in", 5, "1 hour")
    assert "build-features" in cli.build_parser().format_help()


def test_training_options_are_passed_to_job(run, monkeypatch):
    def train_job(spark, features: str, options: TrainingOptions = DEFAULT_OPTIONS):
        """Stub job that asserts it receives the expected options."""
        assert options == TrainingOptions(["a", "b"], [], test_share=0.5, max_depth=4)
        return spark.range(1)

    monkeypatch.setitem(cli.JOBS, "train", train_job)
    assert (
        run(
            "train",
            "in",
            "--feature-columns",
            "a",
            "b",
            "--classes",
            "--test-share",
            0.5,
            "--max-depth",
            4,
        )
        == 0
    )


def test_job_prints_its_result(run, tmp_path, capsys):
    assert run("score-one", request_body(9), write_stump(tmp_path)) == 0
    assert "|Inner_Race|" in capsys.readouterr().out


def test_query_writes_result_to_output_dir(run, spark, data_dir, tmp_path):
    assert run("query", "class_imbalance", data_dir, "--output", tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "class_imbalance")).count() == 1


def test_missing_input_prints_error_and_exits_nonzero(run, tmp_path, capsys):
    assert run("overview", tmp_path / "absent", tmp_path) == 1
    assert "Cannot find the feature CSV exports" in capsys.readouterr().err


def test_input_missing_required_columns_is_rejected(run, data_dir, tmp_path, capsys):
    assert run("frame-signals", f"{data_dir}/recordings.parquet", tmp_path) == 1
    assert "lacks the columns: pos, value" in capsys.readouterr().err


def test_jobs_chain_end_to_end(run, spark, tmp_path):
    rng = np.random.default_rng(16)
    landing = tmp_path / "landing"
    landing.mkdir()
    for std, label in [(1, "Normal_0"), (3, "IR_007_1")]:
        frames = rng.normal(0, std, (30, 32, 32))
        (landing / f"{label}.npz").write_bytes(
            npz_bytes(data=frames[:20], labels=np.array([label] * 20))
        )
        (landing / f"{label}.mat").write_bytes(mat_bytes({"x": frames[20:].ravel()}))
    signals_dir = tmp_path / "recordings/signals"
    model_dir = tmp_path / "trained/model"

    assert run("build-features", landing, tmp_path / "archives") == 0
    assert (
        run(
            "train",
            tmp_path / "archives/features",
            tmp_path / "trained",
            "--kind",
            "logistic_regression",
        )
        == 0
    )
    for dataset in ("features", "features_csv"):
        assert (
            run(
                "compare-conditions",
                tmp_path / "archives" / dataset,
                tmp_path / "compared",
            )
            == 0
        )
        comparison = spark.read.parquet(str(tmp_path / "compared/comparison"))
        assert_rows(
            comparison.select("label", "n").distinct(),
            [("Normal", 20), ("Inner_Race", 20)],
        )
    assert run("ingest-signals", landing, tmp_path / "recordings") == 0
    assert run("diagnose", signals_dir, model_dir, tmp_path / "diagnosed") == 0
    assert run("signal-features", signals_dir, tmp_path / "framed") == 0
    assert (
        run("stratified-split", tmp_path / "framed/features", tmp_path / "split") == 0
    )

    verdicts = spark.read.parquet(str(tmp_path / "diagnosed/verdicts")).select(
        "verdict", "n_frames", "agrees"
    )
    assert_rows(verdicts, [("Normal", 10, True), ("Inner_Race", 10, True)])
    assert spark.read.parquet(str(tmp_path / "split/sets/split=test")).count() == 4
