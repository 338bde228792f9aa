"""Command-line interface: one subcommand per job, plus `query` to run named queries on a data directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import RotorlensError
from rotorlens.plans import (
    conditions,
    csv_profiles,
    end_to_end,
    evaluation,
    exports,
    frames,
    indicators,
    ingest,
    preparation,
    profiling,
    scoring,
    signals,
    spectra,
    training,
)
from rotorlens.session import LARGE_STATE_SETTINGS, build_session
from rotorlens.sources.storage import logger, write_table
from rotorlens.streaming import archives as archive_streams
from rotorlens.streaming import closed_hours, monitoring
from rotorlens.streaming import frames as frame_streams
from rotorlens.streaming import scoring as scoring_streams

JOBS = {
    "inspect-landing": ingest.inspect_landing_job,
    "decode-frames": ingest.decode_frames_job,
    "build-features": ingest.build_features_job,
    "ingest-signals": ingest.ingest_signals_job,
    "frame-signals": signals.frame_signals_job,
    "signal-features": signals.signal_features_job,
    "load-exports": exports.load_exports_job,
    "export-features": exports.export_features_job,
    "merge-exports": exports.merge_exports_job,
    "overview": profiling.overview_job,
    "profile": profiling.profile_job,
    "profile-csv": profiling.profile_csv_job,
    "profile-csv-files": csv_profiles.profile_csv_files_job,
    "compare-conditions": conditions.compare_conditions_job,
    "average-deviation": conditions.average_deviation_job,
    "frequency-deviation": conditions.frequency_deviation_job,
    "encode-labels": preparation.encode_labels_job,
    "stratified-split": preparation.stratified_split_job,
    "grouped-split": preparation.grouped_split_job,
    "split-and-scale": preparation.split_and_scale_job,
    "fit-scaler": preparation.fit_scaler_job,
    "train": training.train_job,
    "train-all": training.train_all_job,
    "train-by-group": indicators.train_by_group_job,
    "logistic-weights": training.logistic_weights_job,
    "tune-forest": training.tune_forest_job,
    "archives-to-model": end_to_end.archives_to_model_job,
    "evaluate": evaluation.evaluate_job,
    "validate-requests": scoring.validate_requests_job,
    "score-one": scoring.score_one_job,
    "score-requests": scoring.score_requests_job,
    "score-uploads": scoring.score_uploads_job,
    "apply-model": scoring.apply_model_job,
    "rescore": scoring.rescore_job,
    "model-card": scoring.model_card_job,
    "diagnose": scoring.diagnose_job,
    "fault-episodes": scoring.fault_episodes_job,
    "answer-requests": scoring_streams.answer_requests_job,
    "watch-uploads": scoring_streams.watch_uploads_job,
    "refresh-features": archive_streams.refresh_features_job,
    "classify-frames": frame_streams.classify_frames_job,
    "hourly-classes": monitoring.hourly_classes_job,
    "sensor-statistics": monitoring.sensor_statistics_job,
    "baseline-drift": monitoring.baseline_drift_job,
    "closed-hours": closed_hours.closed_hours_job,
}


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


QUERIES = {
    **_discover_queries(
        ingest, frames, signals, spectra, exports, profiling, csv_profiles, conditions
    ),
    **_discover_queries(
        preparation, training, indicators, end_to_end, evaluation, scoring
    ),
}

_ARGUMENT_HELP = {
    "landing": "folder of delivered files",
    "signals": "Parquet table of samples",
    "features": "the feature table, as Parquet or as CSV with a header",
    "exports": "folder of feature CSV exports",
    "csv_file": "a CSV file with a header",
    "predictions": "Parquet table of logged predictions",
    "requests": "Parquet log of scoring requests",
    "uploads": "Parquet table of uploaded CSV files",
    "body": "the request as JSON",
    "model": "folder of a saved model",
    "inbox": "folder in which Parquet files arrive",
    "output": "folder to write to",
    "kind": "logistic_regression, random_forest, boosted_trees or svm",
    "label_column": "the column that holds the classes, if it has none of the usual names",
    "positional": "read the input as exports: unquoted lines of id, 19 features and two labels, whatever their header",
    "feature_columns": "the columns to use; all numeric ones if the option is given without names",
    "classes": "the labels to learn; all that occur if the option is given without names",
    "group_column": "the column, such as the recording, whose rows stay on one side of the split",
    "baseline": "the class to compare the others with",
    "test_share": "share of the rows to hold out",
    "seed": "seed of the split and of the model",
    "max_depth": "depth of the trees",
    "max_training_rows": "most rows that trees are fitted on, drawn in the classes' proportions",
    "n_batches": "number of commits to merge in",
    "every": "keep running with this interval, such as '30 seconds', rather than catch up and stop",
    "max_files": "most files per micro-batch",
    "max_lead": "how far a time of receipt may be ahead of the rest of the log, such as '6 hours'",
}


def _get_docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    type_kwargs = (
        {"action": "store_true"}
        if annotation is bool
        else {"type": (get_args(annotation) or [annotation])[0]}
    )
    nargs_kwargs = {"nargs": "*"} if get_origin(annotation) is Sequence else {}
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=default,
        help=_ARGUMENT_HELP[name],
        **type_kwargs,
        **nargs_kwargs,
    )


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, arguments: dict[str, Any]
) -> DataFrame:
    for parameter in _get_job_parameters(job):
        if is_dataclass(options := parameter.default):
            overrides = {
                field.name: arguments.pop(field.name) for field in fields(options)
            }
            arguments[parameter.name] = replace(options, **overrides)
    return job(spark, **arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: required job parameters are positional; the rest, or their dataclass fields, are options."""
    parser = argparse.ArgumentParser(
        "rotorlens",
        description="Vibration analytics and fault classification on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, help=_ARGUMENT_HELP[parameter.name]
                )
            elif is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    query_parser = subparsers.add_parser(
        "query",
        help="Answer one question about the tables of a data folder.",
        epilog="\n".join(
            f"{name}: {_get_docstring_summary(function)}"
            for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data_dir", help="folder of <table>.parquet files")
    query_parser.add_argument(
        "--output",
        help="folder in which to store the whole result under the query's name",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(LARGE_STATE_SETTINGS)
    try:
        if (command := arguments.pop("command")) in JOBS:
            result = _run_job(JOBS[command], spark, arguments)
        else:
            result = QUERIES[arguments["name"]](spark, arguments["data_dir"])
            if arguments["output"]:
                result = write_table(
                    result, f"{arguments['output']}/{arguments['name']}"
                )
    except RotorlensError as error:
        print(f"rotorlens: {error}", file=sys.stderr)
        return 1
    result.show(truncate=60)
    return 0
