"""Pearson correlations between all features, using pairwise-complete observations.

MLlib's `Correlation` requires complete rows, and hundreds of `corr` aggregates exceed codegen
limits. Instead, each task aggregates its rows into four small moment matrices in one pass.
Over the rows where both features are present, their [a, b] entries hold the count, the mean
of a, the sum of a's squared deviations, and the sum of the products of both deviations.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorlens.functions.arrays import flatten_to_numpy, iter_chunk_slices
from rotorlens.functions.expressions import quoted, string_array
from rotorlens.operators.reduction import tree_reduce
from rotorlens.operators.sizing import create_small_dataframe
from rotorlens.vocabulary import FEATURES

# Features whose absolute correlation exceeds this are redundant.
HIGH_CORRELATION_THRESHOLD = 0.8


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which keeps a constant's deviations exactly zero."""
    n = left[0] + right[0]
    weight = right[0] / np.maximum(n, 1)
    delta = right[1] - left[1]
    scaled_delta = left[0] * weight * delta
    return np.stack(
        [
            n,
            left[1] + weight * delta,
            left[2] + right[2] + scaled_delta * delta,
            left[3] + right[3] + scaled_delta * delta.T,
        ]
    )


def _compute_complete_moments(values: np.ndarray) -> np.ndarray:
    shifted = values - values[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    means = values[0] + offset
    cross_products = shifted.T @ shifted
    return np.stack(
        np.broadcast_arrays(
            len(values),
            means[:, None],
            cross_products.diagonal()[:, None],
            cross_products,
        )
    )


def _compute_pairwise_moments(values: np.ndarray) -> np.ndarray:
    finite_mask = np.isfinite(values)
    pair_mask = finite_mask[:, :, None] & finite_mask[:, None, :]
    n = pair_mask.sum(axis=0)
    paired_values = np.where(pair_mask, values[:, :, None], 0.0)
    first_valid = np.take_along_axis(
        paired_values, pair_mask.argmax(axis=0)[None], axis=0
    )[0]
    shifted = (paired_values - first_valid) * pair_mask
    offset = shifted.sum(axis=0) / np.maximum(n, 1)
    deviations = (shifted - offset) * pair_mask
    sum_squares, cross_products = (
        np.einsum(f"iab,i{subscripts}->ab", deviations, deviations)
        for subscripts in ("ab", "ba")
    )
    return np.stack([n, first_valid + offset, sum_squares, cross_products])


def _compute_moments(values: np.ndarray) -> np.ndarray:
    n_features = values.shape[1]
    is_complete = np.isfinite(values).all(axis=1)
    moments = (
        _compute_complete_moments(values[is_complete])
        if is_complete.any()
        else np.zeros((4, n_features, n_features))
    )
    incomplete_rows = values[~is_complete]
    for chunk in iter_chunk_slices(len(incomplete_rows), n_features * n_features):
        moments = _merge_moments(
            moments, _compute_pairwise_moments(incomplete_rows[chunk])
        )
    return moments


def _compute_pearson_matrix(moments: np.ndarray) -> np.ndarray:
    """Return the symmetric correlation matrix, with NaN where either feature is constant."""
    _, _, sum_squares, cross_products = moments
    with np.errstate(all="ignore"):
        upper = np.triu(
            np.clip(
                cross_products / np.sqrt(sum_squares) / np.sqrt(sum_squares.T), -1, 1
            ),
            1,
        )
    return np.where(
        (sum_squares > 0) & (sum_squares.T > 0),
        upper + upper.T + np.eye(len(upper)),
        np.nan,
    )


def correlations(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the pairwise-complete row count `n` and correlation `r` for each ordered feature pair.

    `r` is null if either feature is constant over those rows.
    """

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        return _compute_moments(
            np.column_stack([flatten_to_numpy(column) for column in batch.columns])
        )

    features_df = rows.selectExpr(
        *(
            f"double({quoted(feature)}) AS x{index}"
            for index, feature in enumerate(features)
        )
    )
    moments = tree_reduce(
        features_df,
        compute_batch_moments,
        (4, len(features), len(features)),
        _merge_moments,
    )
    records = [
        (features[a], features[b], int(moments[0, a, b]), None if np.isnan(r) else r)
        for (a, b), r in np.ndenumerate(_compute_pearson_matrix(moments))
    ]
    return create_small_dataframe(
        rows.sparkSession,
        records,
        "feature_a string, feature_b string, n bigint, r double",
    )


def compute_correlations_by_table(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute correlations for many tables at once, returning each table's `keys`, `place_a`, `place_b`, `n` and `r`.

    `blocks` has any number of rows per table, each with a non-empty `matrix` holding a subset of that table's rows.
    Blocks are reduced map-side, so only their moments are shuffled.
    """

    def compute_block_moments(matrices: pa.Array) -> pa.Array:
        blocks = (
            flatten_to_numpy(matrix.values).reshape(len(matrix), -1)
            for matrix in matrices
        )
        return pa.array(
            [_compute_moments(block).ravel() for block in blocks],
            pa.list_(pa.float64()),
        )

    def compute_group_correlations(group: pa.Table) -> pa.Table:
        block_moments = flatten_to_numpy(group["summary"].combine_chunks()).reshape(
            len(group), 4, -1
        )
        n_features = math.isqrt(block_moments.shape[2])
        moments = reduce(
            _merge_moments, block_moments.reshape(-1, 4, n_features, n_features)
        )
        index_a, index_b = np.indices((n_features, n_features), np.int32).reshape(2, -1)
        stat_columns = moments[0].ravel().astype(np.int64), pa.array(
            _compute_pearson_matrix(moments).ravel(), from_pandas=True
        )
        repeated_keys = group.select(keys).take(np.zeros_like(index_a)).columns
        return pa.table(
            [*repeated_keys, index_a, index_b, *stat_columns], schema=arrow_schema
        )

    schema = StructType.fromDDL(
        f"{blocks.select(*keys).schema.toDDL()}, place_a int, place_b int, n bigint, r double"
    )
    arrow_schema = to_arrow_schema(schema)
    moments_df = blocks.select(
        *keys,
        arrow_udf(compute_block_moments, "array<double>")("matrix").alias("summary"),
    )
    return moments_df.groupBy(*keys).applyInArrow(compute_group_correlations, schema)


def find_high_correlation_pairs(
    correlations_df: DataFrame,
    features: Sequence[str] = FEATURES,
    both_orders: bool = False,
) -> DataFrame:
    """Return each highly correlated pair once, in feature order, or as both (a, b) and (b, a) if `both_orders` is set."""
    index_a, index_b = (
        f"array_position({string_array(features)}, {column})"
        for column in ("feature_a", "feature_b")
    )
    return correlations_df.where(
        f"abs(r) > {HIGH_CORRELATION_THRESHOLD}D AND {index_a} {'!=' if both_orders else '<'} {index_b}"
    )
