"""Join helpers that broadcast based on measured table size and handle key skew by salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from rotorlens.functions.expressions import quoted
from rotorlens.operators.sizing import Measured, measure

BROADCAST_THRESHOLD_KEY = "spark.rotorlens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
# Salted keys hash to arbitrary partitions, so several small buckets balance better than one large one.
_SALTS_PER_SHARE = 4


def _compute_salt_counts(hashed_df: DataFrame) -> Column:
    """Build an expression for the salt count per `_key`: 1 unless its row count exceeds the mean partition size.

    There are always fewer hot keys than partitions, regardless of table size, so they are inlined as literals.
    """
    key_counts = measure(
        hashed_df.groupBy("_key").count(), total="coalesce(sum(count), 1)"
    )
    rows_per_partition = math.ceil(
        key_counts.figures["total"]
        / int(hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salt_bits = ceil(log2(_SALTS_PER_SHARE * col("count") / rows_per_partition))
    n_salts = lit(1)
    for bits, keys in (
        key_counts.table.where(f"count > {rows_per_partition}")
        .groupBy(salt_bits)
        .agg(collect_list("_key"))
        .collect()
    ):
        n_salts = when(col("_key").isin(keys), 1 << bits).otherwise(n_salts)
    return n_salts


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Derive the salt from the row's contents so partitioning is deterministic across task retries.
    row_hash = xxhash64(
        *(
            quoted(field.name)
            for field in left.schema
            if isinstance(field.dataType, AtomicType)
        )
    )
    key_hash = xxhash64(
        *(col(quoted(name)).try_cast(left.schema[name].dataType) for name in keys)
    )
    left, right = left.withColumn("_key", key_hash), right.withColumn("_key", key_hash)
    n_salts = _compute_salt_counts(left)
    salted_left = left.withColumn("_salt", pmod(row_hash, n_salts).cast("int")).drop(
        "_key"
    )
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("_key")
    return merge_join(salted_left, replicated_right, [*keys, "_salt"], how).drop(
        "_salt"
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: bool = True,
) -> DataFrame:
    """Join `left` to `right` (inner, left, left_semi or left_anti) without sending a hot key to a single task.

    `right` is broadcast only if its measured size is within `spark.rotorlens.broadcastBytes`.
    Otherwise, each hot key is salted in proportion to its row count, and only its matching rows in
    `right` are replicated. Detecting hot keys takes an extra pass over `left`, so set
    `hot_keys=False` when the join keys cannot be skewed.
    """
    right = right if isinstance(right, Measured) else measure(right)
    if right.n_bytes <= int(
        left.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    ):
        return left.join(broadcast(right.table), list(keys), how)
    if not hot_keys:
        return merge_join(left, right.table, keys, how)
    return _salted_join(left, right.table, keys, how)


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input.

    Without the hint, Spark estimates size from compressed files and may broadcast many millions of rows.
    """
    return left.join(right.hint("merge"), list(keys), how)
