"""Assign global row indices without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame

from rotorlens.workspace import checkpoint

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33
_MAX_SINGLE_TASK_ROWS = 100_000


def with_row_index(
    df: DataFrame,
    order_by: list[Column | str],
    index_column: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add a zero-based row index in the given sort order.

    An unpartitioned window would sort all rows in one task. Instead, the rows are range
    partitioned, and each partition's local indices are offset by the row count of the preceding
    partitions. Checkpointing keeps the sampled range boundaries stable across retries. A single
    partition is used only when `max_rows`, a known upper bound on the row count, is small enough.
    """
    if max_rows is not None and max_rows <= _MAX_SINGLE_TASK_ROWS:
        single_partition_df = df.repartition(1).sortWithinPartitions(order_by)
        return single_partition_df.selectExpr(
            "*", f"monotonically_increasing_id() AS {index_column}"
        )
    sorted_df = checkpoint(
        df.orderBy(order_by).selectExpr("*", "monotonically_increasing_id() AS _slot")
    )
    partition_expr = f"int(shiftright(_slot, {_ROW_OFFSET_BITS}))"
    sizes = dict(
        sorted_df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return sorted_df.selectExpr(
        "*", f"{offset_expr} + _slot % {1 << _ROW_OFFSET_BITS} AS {index_column}"
    ).drop("_slot")
