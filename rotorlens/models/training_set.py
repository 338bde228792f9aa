"""Standardised training data for the classifiers."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from rotorlens.errors import UnusableDataError
from rotorlens.functions.arrays import flatten_to_numpy
from rotorlens.functions.expressions import quoted, string_array
from rotorlens.models.options import DEFAULT_OPTIONS, TrainingOptions
from rotorlens.models.scaler import Scaler
from rotorlens.operators import splits
from rotorlens.operators.classes import count_by_class, few_classes
from rotorlens.operators.sizing import measure, spread
from rotorlens.workspace import checkpoint

IS_USABLE = DEFAULT_OPTIONS.is_usable

_ROWS_PER_PARTITION = 100_000
_BLOCK_BYTES = 1 << 20


def _shuffle_rows(df: DataFrame, n_rows: int, rows_per_partition: int) -> DataFrame:
    return df.repartition(
        math.ceil(n_rows / rows_per_partition), "draw"
    ).sortWithinPartitions("draw")


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                name: [flatten_to_numpy(batch[name]).tobytes()]
                for name in ("x", "target")
            }
        )


def unpack_blocks(blocks: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature matrix and class indices of each block from `TrainingSet.blocks`."""
    for x, target in zip(blocks["x"], blocks["target"], strict=True):
        class_indices = np.frombuffer(target.as_py(), np.int32)
        yield np.frombuffer(x.as_py()).reshape(len(class_indices), -1), class_indices


@contextmanager
def derived_blocks(
    blocks: DataFrame, derive: Callable[[np.ndarray], np.ndarray]
) -> Iterator[DataFrame]:
    """Yield cached blocks with `derive` applied to each feature matrix and the targets unchanged."""

    def transform_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, target in unpack_blocks(batch):
                yield pa.record_batch(
                    {"x": [derive(x).tobytes()], "target": [target.tobytes()]}
                )

    derived_df = blocks.mapInArrow(transform_blocks, blocks.schema).persist()
    try:
        yield derived_df
    finally:
        derived_df.unpersist()


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with standardised features `x`, class index `target` and pseudo-random sort key `draw`.

    Partitioning and row order are derived deterministically from the keys. MLlib seeds its bootstrap
    per partition, so this makes the model independent of the input table's physical layout.
    """

    table: DataFrame
    scaler: Scaler
    classes: tuple[str, ...]
    n_rows: int
    present: tuple[int, ...]
    seed: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        class_counts: Mapping[str, int] | None = None,
        keys: Sequence[str] = ("sample_id",),
        options: TrainingOptions = DEFAULT_OPTIONS,
    ) -> "TrainingSet":
        """Shuffle, checkpoint and standardise usable rows for training. Pass `class_counts` to skip counting them."""
        class_counts = (
            dict(few_classes(count_by_class(df)))
            if class_counts is None
            else class_counts
        )
        classes = tuple(
            options.classes or sorted(name for name, n in class_counts.items() if n)
        )
        counts = [class_counts.get(name, 0) for name in classes]
        if not sum(counts):
            raise UnusableDataError("There are no usable rows to train on.")
        encoded_df = df.selectExpr(
            f"struct({', '.join(map(quoted, options.feature_columns))}) AS features",
            f"int(array_position({string_array(classes)}, label)) - 1 AS target",
            f"xxhash64('training', {options.seed}L, {', '.join(map(quoted, keys))}) AS draw",
        )
        shuffled_df = checkpoint(
            _shuffle_rows(encoded_df, sum(counts), _ROWS_PER_PARTITION)
        )
        scaler = Scaler.fit(shuffled_df.select("features.*"), options.feature_columns)
        scaled_sql = ", ".join(scaler.expressions("features.").values())
        scaled_df = shuffled_df.selectExpr(
            f"array({scaled_sql}) AS x", "target", "draw"
        )
        return cls(
            scaled_df,
            scaler,
            classes,
            sum(counts),
            tuple(np.flatnonzero(counts).tolist()),
            options.seed,
        )

    def sample(
        self, max_rows: int, rows_per_partition: int = _ROWS_PER_PARTITION
    ) -> "TrainingSet":
        """Return a seeded, stratified sample of exactly `max_rows` rows, or all rows if there are fewer."""
        df = self.table
        n_rows = min(self.n_rows, max_rows)
        if n_rows < self.n_rows:
            labelled_df = df.withColumn("label", df.target)
            split_df = splits.stratified(
                labelled_df, ["draw"], Fraction(n_rows, self.n_rows), self.seed
            ).rows
            df = split_df.where("split = 'test'").select(df.columns)
        measured = measure(
            _shuffle_rows(df, n_rows, rows_per_partition),
            present="sort_array(collect_set(target))",
        )
        return replace(
            self,
            table=measured.table,
            n_rows=n_rows,
            present=tuple(measured.figures["present"]),
        )

    @property
    def n_features(self) -> int:
        """The number of features in `x`."""
        return len(self.scaler.features)

    @property
    def n_bytes(self) -> int:
        """The size in bytes of the feature matrix, stored as doubles."""
        return 8 * self.n_features * self.n_rows

    @contextmanager
    def vectors(self) -> Iterator[DataFrame]:
        """Yield a cached DataFrame of MLlib `features` vectors and their `target`."""
        vectors_df = self.table.select(
            array_to_vector(self.table.x).alias("features"), "target"
        ).persist()
        try:
            yield vectors_df
        finally:
            vectors_df.unpersist()

    @contextmanager
    def blocks(self) -> Iterator[DataFrame]:
        """Yield the rows as cached binary blocks, which NumPy can read without a conversion on every pass."""
        packed_df = self.table.select("x", "target").mapInArrow(
            _pack_blocks, "x binary, target binary"
        )
        blocks = spread(packed_df, self.n_bytes, _BLOCK_BYTES).persist()
        try:
            yield blocks
        finally:
            blocks.unpersist()


def with_mllib_label(
    vectors_df: DataFrame, label_expr: str, n_classes: int
) -> DataFrame:
    """Select `features` and `label`. Setting the number of classes in the metadata saves MLlib a pass to count them."""
    labelled_df = vectors_df.selectExpr("features", f"double({label_expr}) AS label")
    return labelled_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    )
