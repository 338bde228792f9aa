"""Utilities for running NumPy kernels on DataFrames in bounded-size chunks and truncating lineage between steps."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorlens.llm.ragged import lengths_to_bounds, run_bounds
from rotorlens.operators.joins import merge_join
from rotorlens.operators.sizing import Measured, measure

Kernel = Callable[[pa.RecordBatch], Iterable[np.ndarray | pa.Array | Sequence]]

# Document join key that tolerates null or duplicate IDs: rows with the same key have the same text.
ROW_KEY = ("_row_id", "_row_text")

_CHUNK_SIZE = 1 << 18
_MIN_TASK_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += column.value_lengths().fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = _CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices of roughly `chunk_size` text bytes or list elements. Oversized rows are never split."""
    for batch in batches:
        for start, end in pairwise(
            run_bounds(lengths_to_bounds(_row_sizes(batch))[:-1] // chunk_size)
        ):
            yield batch.slice(start, end - start)


def _iter_task_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Release unused allocator memory before chunking, since reused Python workers retain it between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return iter_chunks(batches, chunk_size)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for chunk in _iter_task_chunks(batches, _CHUNK_SIZE):
        if last_group_start := run_bounds(*columns_to_numpy(chunk, *keys))[-2]:
            yield pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
            buffered = []
        buffered.append(chunk.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must be numeric and contain no nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _wrap_kernel(
    kernel: Kernel, output_schema: StructType
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(output_schema)

    def run_kernel(chunk: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(kernel(chunk), arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return run_kernel


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *input_cols: Column | str,
    chunk_size: int = _CHUNK_SIZE,
) -> DataFrame:
    """Add the columns a row-wise kernel computes from `input_cols`, replacing any with the same names.

    The other columns stay in the JVM, where Spark can still prune them.
    """
    output_schema = StructType.fromDDL(schema)
    run_kernel = _wrap_kernel(kernel, output_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_task_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_size
        ):
            yield run_kernel(chunk).to_struct_array()

    apply.__name__ = kernel.__name__
    # Wrap the UDF in explode so it is evaluated once; otherwise Spark would inline it into every downstream filter.
    result_df = df.withColumn(
        "_results", explode(array(arrow_udf(apply, output_schema)(struct(*input_cols))))
    )
    return result_df.withColumns(
        {name: col("_results")[name] for name in output_schema.names}
    ).drop("_results")


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_size: int = _CHUNK_SIZE
) -> DataFrame:
    """Apply a kernel to each chunk of a DataFrame. The kernel may return any number of rows."""
    run_kernel = _wrap_kernel(kernel, StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(run_kernel, _iter_task_chunks(batches, chunk_size))

    apply.__name__ = kernel.__name__
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition and sort by numeric `keys`, then apply a kernel to batches of complete groups.

    The caller must ensure that each group fits in a task's memory.
    """
    run_kernel = _wrap_kernel(kernel, StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(run_kernel, _iter_complete_groups(batches, keys))

    apply.__name__ = kernel.__name__
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply, schema)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at 4 MiB unless a limit is already set. This does not affect results.

    By default a batch holds 10,000 documents, and each task keeps several copies of it off-heap.
    """
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(4 << 20)))


def checkpoint_and_cleanup(df: DataFrame, **aggregates: str) -> Measured:
    """Checkpoint and measure a DataFrame, and have Spark delete its upstream shuffle files.

    The files are no longer needed after the checkpoint, but Spark would keep them until its next
    garbage collection, so a multi-step job would need disk space for every step at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        checkpointed = measure(df, **aggregates)
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    # Coalesce because data shrinks across iterations, and a nearly empty task has the same startup cost as a full one.
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        checkpointed.n_bytes // _MIN_TASK_BYTES,
    )
    return replace(checkpointed, table=checkpointed.table.coalesce(n_partitions))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on its grouping keys, which may be heavily skewed.

    Spark's skew join optimization requires both sides to come directly from a shuffle, so the aggregate is rebalanced.
    """
    return merge_join(df, agg_df.hint("rebalance"), keys, how)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the `ROW_KEY` columns to the documents."""
    key_cols = coalesce(col("doc_id").cast("bigint"), lit(-1)), xxhash64("text")
    return docs.withColumns(dict(zip(ROW_KEY, key_cols, strict=True)))


def join_on_row_key(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Left join `result_df`, which must be unique on `ROW_KEY`. Its columns are null for unmatched documents."""
    result_cols = [name for name in result_df.columns if name not in ROW_KEY]
    return merge_join(
        with_row_key(docs).drop(*result_cols), result_df, ROW_KEY, "left"
    ).drop(*ROW_KEY)


def sanitize_text(col_name: str = "text") -> Column:
    """Make a text column safe to decode in Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col_name, lit(""))).alias(col_name)
