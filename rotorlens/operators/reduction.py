"""Reduce a DataFrame to a single fixed-size array, such as a matrix of sums."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_FAN_IN = 32


def _fold_partitions(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = map(summarize, batches)
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                {"summary": [reduce(merge, summaries, first).tobytes()]}
            )

    return df.mapInArrow(fold_partition, "summary binary")


def tree_reduce(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Summarize each Arrow batch as a float64 array of the given shape and merge the results.

    Partitions are merged by tree reduction, so no process receives more than a few dozen summaries.
    Returns zeros if the input is empty.
    """

    def merge_serialized(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        summaries = (
            np.frombuffer(summary).reshape(shape)
            for summary in batch["summary"].to_pylist()
        )
        return reduce(merge, summaries, np.zeros(shape))

    n_partitions = df.rdd.getNumPartitions()
    summaries_df = _fold_partitions(df, summarize, merge)
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        summaries_df = _fold_partitions(
            summaries_df.repartition(n_partitions), merge_serialized, merge
        )
    return merge_serialized(summaries_df.toArrow())
