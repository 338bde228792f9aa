"""A classifier bundled with its fitted scaler, saved, loaded and used for scoring as one model."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import (
    all_finite,
    evaluate_once,
    quoted,
    string_array,
)
from rotorlens.models.boosting import BoostedTrees
from rotorlens.models.forest import Forest
from rotorlens.models.kernel_svm import KernelSvm
from rotorlens.models.logistic import Logistic
from rotorlens.models.options import DEFAULT_OPTIONS
from rotorlens.models.scaler import Scaler
from rotorlens.models.training_set import TrainingSet
from rotorlens.sources.storage import exists, read_document, replacing, write_document
from rotorlens.vocabulary import CLASSES, FEATURES, MODEL_KINDS
from rotorlens.workspace import run_concurrently

PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASSES)
SCORE_COLUMNS = ("prediction", "confidence", *PROBABILITY_COLUMNS)

_CLASSIFIERS = dict(
    zip(MODEL_KINDS, (Logistic, Forest, BoostedTrees, KernelSvm), strict=True)
)
_MANIFEST = "model.json"
_DEFAULT_FOREST_MANIFEST = {
    "kind": "random_forest",
    "features": FEATURES,
    "classes": CLASSES,
}


class Classifier(Protocol):
    """Interface shared by the four classifiers. Each also provides the class methods `fit` and `load`."""

    def with_shares(self, rows: DataFrame, n_classes: int) -> DataFrame:
        """Add the class probabilities as `_shares`, computed from the standardised feature array `_scaled`."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to `folder` in the format that its `load` method reads."""


def probability_map(prefix: str = "") -> str:
    """Build a SQL `probabilities` map keyed by class, from the probability columns or struct fields under `prefix`."""
    entries = (
        f"'{name}', {prefix}{column}"
        for name, column in zip(CLASSES, PROBABILITY_COLUMNS, strict=True)
    )
    return f"map({', '.join(entries)}) AS probabilities"


@dataclass(frozen=True)
class FaultModel:
    """Predicts a class from unscaled features. `training_rows` is None for an externally trained model."""

    kind: str
    scaler: Scaler
    classifier: Classifier
    training_rows: int | None = None
    classes: tuple[str, ...] = CLASSES

    @classmethod
    def fit(cls, kind: str, training_set: TrainingSet, **params: int) -> "FaultModel":
        """Train one of the `MODEL_KINDS`. `params` are passed to the classifier's `fit`."""
        if kind not in _CLASSIFIERS:
            raise ValueError(
                f"The kind of model must be one of {', '.join(MODEL_KINDS)}, not {kind}."
            )
        n_rows = min(
            training_set.n_rows,
            (DEFAULT_OPTIONS.settings_of(kind) | params).get(
                "max_training_rows", training_set.n_rows
            ),
        )
        return cls(
            kind,
            training_set.scaler,
            _CLASSIFIERS[kind].fit(training_set, **params),
            n_rows,
            training_set.classes,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FaultModel":
        """Load a saved model. A folder with only `scaler_params` and `forest_trees` tables loads as a random forest."""
        path = f"{folder}/{_MANIFEST}"
        manifest = (
            read_document(spark, path)
            if exists(spark, path)
            else _DEFAULT_FOREST_MANIFEST
        )
        if (kind := manifest["kind"]) not in _CLASSIFIERS:
            raise UnusableDataError(f"The model at {folder} is of an unknown kind.")
        load_scaler = partial(Scaler.load, spark, folder, manifest["features"])
        scaler, classifier = run_concurrently(
            spark, load_scaler, partial(_CLASSIFIERS[kind].load, spark, folder)
        )
        if isinstance(classifier, Forest) and classifier.n_inputs > len(
            scaler.features
        ):
            raise UnusableDataError(
                "The forest refers to a feature that does not exist."
            )
        return cls(
            kind,
            scaler,
            classifier,
            manifest.get("training_rows"),
            tuple(manifest["classes"]),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the entire folder, so that the saved scaler and classifier always come from the same run."""
        metadata = {"features": self.scaler.features, "classes": self.classes}
        manifest = {"kind": self.kind, "training_rows": self.training_rows, **metadata}
        with replacing(spark, folder) as output_folder:
            write_document(spark, f"{output_folder}/{_MANIFEST}", manifest)
            run_concurrently(
                spark,
                *(
                    partial(stage.save, spark, output_folder)
                    for stage in (self.scaler, self.classifier)
                ),
            )

    def _decided(self, df: DataFrame, probability_exprs: dict[str, str]) -> DataFrame:
        """Add `prediction`, `confidence` and the given expressions over the probability array `_known`."""
        if missing_features := [
            feature for feature in self.scaler.features if feature not in df.columns
        ]:
            raise UnusableDataError(
                f"The model needs features that the input lacks: {', '.join(missing_features)}."
            )
        passthrough_columns = [
            quoted(name)
            for name in df.columns
            if name not in ("prediction", "confidence", *probability_exprs)
        ]
        scaled_sql = ", ".join(
            f"coalesce({expr}, 0D)" for expr in self.scaler.expressions().values()
        )
        is_complete = all_finite(self.scaler.features)
        scaled_df = df.selectExpr(
            *passthrough_columns,
            f"{is_complete} AS _complete",
            f"array({scaled_sql}) AS _scaled",
        )
        return (
            self.classifier.with_shares(scaled_df, len(self.classes))
            .selectExpr(
                *passthrough_columns,
                f"{evaluate_once('if(_complete, _shares, null)')} AS _known",
            )
            .selectExpr(
                *passthrough_columns,
                f"get({string_array(self.classes)}, int(array_position(_known, array_max(_known))) - 1) AS prediction",
                "array_max(_known) AS confidence",
                *(f"{expr} AS {name}" for name, expr in probability_exprs.items()),
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, `confidence` and per-class `probabilities` to a batch or streaming DataFrame of features.

        All three are null where a feature value is missing. Ties are broken by class order.
        """
        return self._decided(
            df,
            {"probabilities": f"map_from_arrays({string_array(self.classes)}, _known)"},
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but add the `SCORE_COLUMNS`. Requires a model trained on the four bearing conditions."""
        if self.classes != CLASSES:
            raise UnusableDataError(
                f"This job needs a model of the classes {', '.join(CLASSES)}."
            )
        return self._decided(
            df,
            {
                name: f"_known[{index}]"
                for index, name in enumerate(PROBABILITY_COLUMNS)
            },
        )
