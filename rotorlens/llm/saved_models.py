"""Persist a fitted model to a folder, so later batches of a corpus are scored consistently with the first."""

from typing import Any

from pyspark.sql import SparkSession

from rotorlens.errors import UnusableDataError
from rotorlens.sources import storage

_MANIFEST = "model.json"


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a saved model."""
    return storage.exists(spark, f"{folder}/{_MANIFEST}")


def write_model(spark: SparkSession, folder: str, kind: type, **params: Any) -> None:
    """Save a model's parameters, overwriting any existing ones."""
    storage.write_document(
        spark, f"{folder}/{_MANIFEST}", {"kind": kind.__name__, **params}
    )


def read_model(spark: SparkSession, folder: str, kind: type) -> dict[str, Any]:
    """Load a model's parameters. Raise an error if the model is missing or is not of type `kind`."""
    params = storage.read_document(
        spark, storage.require_path(spark, f"{folder}/{_MANIFEST}", "a saved model")
    )
    if params.get("kind") != kind.__name__:
        raise UnusableDataError(f"The model in {folder} is no {kind.__name__}.")
    return params
