"""Resumable end-to-end pipeline from raw archives to an evaluated random forest."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rotorlens.models.fault_model import FaultModel
from rotorlens.models.training_set import TrainingSet
from rotorlens.plans.ingest import write_archive_features
from rotorlens.plans.preparation import split_usable
from rotorlens.plans.training import write_evaluation, write_predictions
from rotorlens.sources import archives
from rotorlens.sources.landing import read_deliveries
from rotorlens.sources.storage import (
    exists,
    logger,
    report,
    write_document,
    write_table,
)
from rotorlens.sources.tables import read_table
from rotorlens.workspace import unique_run_path

_KEYS = ("file_id", "frame_index")


def _run_stage(
    spark: SparkSession, folder: str, work: Callable[..., object], *inputs: object
) -> str:
    """Run a stage unless `folder` has a completion marker. The marker is written last, so partial output is recomputed."""
    marker_path = f"{folder}/_finished.json"
    if exists(spark, marker_path):
        logger.info("%s is finished already.", folder)
    else:
        work(*inputs, folder)
        write_document(
            spark, marker_path, {"application": spark.sparkContext.applicationId}
        )
    return folder


def _split(features: DataFrame, folder: str) -> None:
    split_result = split_usable(features, _KEYS)
    write_table(split_result.rows, f"{folder}/sets", partition_by=["split"])
    report(features.sparkSession, folder, **split_result.figures)


def _train(sets: DataFrame, folder: str) -> None:
    training_set = TrainingSet.of(sets.where("split = 'train'"), keys=_KEYS)
    FaultModel.fit("random_forest", training_set).save(
        sets.sparkSession, f"{folder}/model"
    )


def _predict(sets: DataFrame, model_folder: str, folder: str) -> None:
    model = FaultModel.load(sets.sparkSession, model_folder)
    write_evaluation(model.kind, write_predictions(model, sets, _KEYS, folder), folder)


def run_pipeline(files: DataFrame, output: str) -> DataFrame:
    """Extract features from the archives in `files`, split them, train and save a random forest, and run predictions.

    Rerunning with the same `output` resumes after the last completed stage. To include
    archives that have arrived since, use a new `output`.
    """
    spark = files.sparkSession
    ingest_dir = _run_stage(spark, f"{output}/ingest", write_archive_features, files)
    split_dir = _run_stage(
        spark, f"{output}/split", _split, spark.read.parquet(f"{ingest_dir}/features")
    )
    sets = spark.read.parquet(f"{split_dir}/sets")
    training_dir = _run_stage(spark, f"{output}/training", _train, sets)
    results_dir = _run_stage(
        spark, f"{output}/results", _predict, sets, f"{training_dir}/model"
    )
    return spark.read.parquet(f"{results_dir}/predictions").select(
        *_KEYS, "label", "split", "prediction", "confidence"
    )


def archives_to_model_job(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Build features, a saved random forest and predictions from a directory of archives, resuming an interrupted run."""
    return run_pipeline(
        read_deliveries(spark, landing, f"*{archives.EXTENSION}"), output
    )


def archives_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 80% of the usable ingested frames and return predictions for all of them."""
    return run_pipeline(
        read_table(spark, data_dir, "raw_files"),
        unique_run_path(spark, "archives_to_model"),
    )
