"""Feature table preprocessing for training: label encoding, train/test splits and scaling."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import parse_exprs, quoted
from rotorlens.models.options import DEFAULT_OPTIONS, TrainingOptions
from rotorlens.models.scaler import Scaler, compute_scaler_statistics
from rotorlens.models.training_set import IS_USABLE
from rotorlens.operators import classes, splits
from rotorlens.operators.sizing import measure, observe_metrics
from rotorlens.sources.feature_table import read_features
from rotorlens.sources.storage import report, write_table
from rotorlens.sources.tables import read_table, table_path
from rotorlens.vocabulary import FEATURES, SEED
from rotorlens.workspace import unique_run_path, run_concurrently


class UsableSplit(NamedTuple):
    """The usable `rows` with a `split` column, training row counts per class, and job report metrics (`figures`)."""

    rows: DataFrame
    training_rows: dict[str, int]
    figures: dict[str, object]

    def side(self, name: str) -> DataFrame:
        """Return the rows in the `train` or `test` split."""
        return self.rows.where(f"split = '{name}'")


def _write_train_test_sets(rows: DataFrame, output: str, **facts: object) -> DataFrame:
    """Write the `sets/split=train` and `sets/split=test` partitions in one pass and report their row counts."""
    rows, metrics = observe_metrics(
        rows,
        train_rows="count_if(split = 'train')",
        test_rows="count_if(split = 'test')",
    )
    written_df = write_table(rows, f"{output}/sets", partition_by=["split"])
    report(rows.sparkSession, output, **metrics.get, **facts)
    return written_df


def split_usable(
    rows: DataFrame,
    keys: Sequence[str] = ("sample_id",),
    options: TrainingOptions = DEFAULT_OPTIONS,
    group_key: str | None = None,
) -> UsableSplit:
    """Split the usable rows into train and test sets, grouped by `group_key` if given, otherwise stratified by class.

    A stratified split raises `UnusableDataError` if there are fewer than two usable rows.
    """
    usable_df = rows.where(options.is_usable)
    features = list(map(quoted, options.feature_columns))
    split_args = keys, options.exact_test_share, options.seed
    if group_key:
        split_df = splits.grouped(usable_df, *split_args, group_key)
        counts_df = split_df.groupBy("label").agg(
            *parse_exprs("count(*)", "count_if(split = 'test')")
        )
    else:
        split_df, counts_df = splits.stratified(
            usable_df.select(*map(quoted, keys), "label", *features), *split_args
        )
    n_rows, class_stats = run_concurrently(
        rows.sparkSession, rows.count, partial(classes.few_classes, counts_df)
    )
    class_counts = {label: n for label, n, _ in class_stats}
    if sum(class_counts.values()) < 2 and not group_key:
        raise UnusableDataError(
            "A split needs at least two rows that have a class and only finite features."
        )
    return UsableSplit(
        split_df.select(*map(quoted, keys), "label", "split", *features),
        {label: n - n_test for label, n, n_test in class_stats},
        {
            "class_rows": class_counts,
            "unusable_rows": n_rows - sum(class_counts.values()),
        },
    )


def stratified_split_job(
    spark: SparkSession,
    features: str,
    output: str,
    test_share: float = DEFAULT_OPTIONS.test_share,
    seed: int = SEED,
) -> DataFrame:
    """Write a reproducible stratified train/test split of the labelled samples, 80/20 by default."""
    test_fraction = TrainingOptions(test_share=test_share).exact_test_share
    return _write_train_test_sets(
        splits.stratified(
            read_features(spark, features), test_share=test_fraction, seed=seed
        ).rows,
        output,
    )


def grouped_split_job(
    spark: SparkSession,
    features: str,
    output: str,
    test_share: float = DEFAULT_OPTIONS.test_share,
    seed: int = SEED,
) -> DataFrame:
    """Write a train/test split of the labelled samples, about 80/20 by default, with no recording in both sets."""
    test_fraction = TrainingOptions(test_share=test_share).exact_test_share
    return _write_train_test_sets(
        splits.grouped(
            read_features(spark, features), test_share=test_fraction, seed=seed
        ),
        output,
    )


def split_and_scale_job(
    spark: SparkSession,
    features: str,
    output: str,
    test_share: float = DEFAULT_OPTIONS.test_share,
    seed: int = SEED,
) -> DataFrame:
    """Create a stratified split of the usable samples, fit a scaler on the training set only, and scale both sets."""
    split = split_usable(
        read_features(spark, features),
        options=TrainingOptions(test_share=test_share, seed=seed),
    )
    scaler = Scaler.fit(split.side("train"))
    written_df, _ = run_concurrently(
        spark,
        partial(
            _write_train_test_sets,
            scaler.transform(split.rows),
            output,
            **split.figures,
        ),
        partial(scaler.save, spark, output),
    )
    return written_df


def fit_scaler_job(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Fit and save a scaler on all usable samples. If there are none, no scaler is saved."""
    usable_df = read_features(spark, features).where(IS_USABLE)
    statistics = measure(compute_scaler_statistics(usable_df), usable_rows="max(n)")
    if statistics.figures["usable_rows"]:
        Scaler.from_table(statistics.table).save(spark, output)
    report(spark, output, **statistics.figures)
    return statistics.table


def encode_labels_job(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Save the label vocabulary, encode each sample's label as an integer and decode it again."""
    rows = read_features(spark, features).select("sample_id", "label")
    vocabulary_df = write_table(classes.fit_vocabulary(rows), f"{output}/vocabulary")
    encoded_df = classes.encoded(rows, vocabulary_df).drop("label")
    return classes.decode_labels(encoded_df, vocabulary_df).select(
        "sample_id", "label_index", "decoded_label"
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's label index and the label decoded from it using the saved vocabulary."""
    return encode_labels_job(
        spark,
        table_path(data_dir, "feature_rows"),
        unique_run_path(spark, "encode_labels"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled sample to train or test in an 80/20 split stratified by class."""
    split_df = stratified_split_job(
        spark,
        table_path(data_dir, "feature_rows"),
        unique_run_path(spark, "stratified_split"),
    )
    return split_df.select("sample_id", "label", "class_test_rows", "split")


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled sample to train or test in a roughly 80/20 split grouped by recording."""
    split_df = grouped_split_job(
        spark,
        table_path(data_dir, "feature_rows"),
        unique_run_path(spark, "grouped_split"),
    )
    return split_df.select("sample_id", "label", "source_file", "group_rows", "split")


def split_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test sets, standardized using training set statistics."""
    return split_and_scale_job(
        spark,
        table_path(data_dir, "feature_rows"),
        unique_run_path(spark, "split_and_scale"),
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's center and scale over all usable samples, for a final model trained on all data."""
    return fit_scaler_job(
        spark,
        table_path(data_dir, "feature_rows"),
        unique_run_path(spark, "fit_scaler"),
    )


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the feature table with the saved scaler."""
    rows = read_table(spark, data_dir, "feature_rows").select(
        "sample_id", *FEATURES, "label"
    )
    return Scaler.load(spark, data_dir).transform(rows)
