"""Multiclass gradient-boosted trees, trained one-vs-rest because MLlib's GBT classifier is binary only."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from rotorlens.models.options import MAX_TRAINING_ROWS
from rotorlens.models.training_set import TrainingSet, with_mllib_label
from rotorlens.sources.storage import iter_names_descending, replacing, require_path
from rotorlens.workspace import run_concurrently

# Number of trees per class, maximum tree depth, and learning rate.
N_ITERATIONS = 100
MAX_DEPTH = 6
LEARNING_RATE = 0.1

_FOLDER = "boosted_trees"
_MAX_CONCURRENT_FITS = 4
_ROWS_PER_PARTITION = 30_000


@dataclass(frozen=True)
class BoostedTrees:
    """One binary ensemble per class present in the training data, keyed by class index."""

    ensembles: dict[int, GBTClassificationModel]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        n_iterations: int = N_ITERATIONS,
        max_depth: int = MAX_DEPTH,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "BoostedTrees":
        """Fit on at most `max_training_rows` rows, a few classes concurrently since each fit runs many short stages."""
        sample = training.sample(max_training_rows, _ROWS_PER_PARTITION)

        def fit_one_vs_rest(
            vectors: DataFrame, index: int
        ) -> tuple[int, GBTClassificationModel]:
            estimator = GBTClassifier(
                maxIter=n_iterations,
                maxDepth=max_depth,
                stepSize=LEARNING_RATE,
                seed=sample.seed,
            )
            return index, estimator.fit(
                with_mllib_label(vectors, f"target = {index}", 2)
            )

        with sample.vectors() as vectors:
            fit_tasks = (
                partial(fit_one_vs_rest, vectors, index) for index in sample.present
            )
            return cls(
                dict(
                    run_concurrently(
                        vectors.sparkSession, *fit_tasks, at_most=_MAX_CONCURRENT_FITS
                    )
                )
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        path = require_path(spark, f"{folder}/{_FOLDER}", "the boosted trees")
        indices = sorted(map(int, iter_names_descending(spark, f"{path}/[0-9]*")))
        load_tasks = (
            partial(GBTClassificationModel.load, f"{path}/{index}") for index in indices
        )
        return cls(
            dict(
                zip(
                    indices,
                    run_concurrently(spark, *load_tasks, at_most=_MAX_CONCURRENT_FITS),
                    strict=True,
                )
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        with replacing(spark, f"{folder}/{_FOLDER}") as target:
            save_tasks = (
                partial(model.save, f"{target}/{index}")
                for index, model in self.ensembles.items()
            )
            run_concurrently(spark, *save_tasks, at_most=_MAX_CONCURRENT_FITS)

    def with_shares(self, df: DataFrame, n_classes: int) -> DataFrame:
        """Add `_shares`: each ensemble's probability for its own class, normalized to sum to one."""
        scored = df.withColumn("_vector", array_to_vector(df["_scaled"]))
        for index, model in self.ensembles.items():
            scorer = model.copy().setFeaturesCol("_vector").setProbabilityCol("_odds")
            scored = (
                scorer.setRawPredictionCol("").setPredictionCol("").transform(scored)
            )
            scored = scored.withColumn(
                f"_is_{index}", vector_to_array(scored["_odds"])[1]
            ).drop("_odds")
        prob_columns = [f"_is_{index}" for index in self.ensembles]
        total = " + ".join(prob_columns)
        prob_exprs = (
            f"_is_{index} / ({total})" if index in self.ensembles else "0D"
            for index in range(n_classes)
        )
        return scored.selectExpr(
            "*", f"array({', '.join(prob_exprs)}) AS _shares"
        ).drop("_vector", *prob_columns)
