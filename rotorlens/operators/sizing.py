"""Table size statistics for choosing an execution strategy."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rotorlens.functions.expressions import parse_exprs, quoted
from rotorlens.workspace import checkpoint

_SMALL_BYTES_PER_CORE = 16 << 20


def observe_metrics(
    table: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregates to be computed during the table's next action, avoiding a separate scan."""
    observation = Observation()
    return (
        table.observe(
            observation,
            *parse_exprs(*(f"{expr} AS {name}" for name, expr in aggregates.items())),
        ),
        observation,
    )


@dataclass(frozen=True)
class Measured:
    """A checkpointed table with upper bounds on its size and any other metrics observed during the write."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    def where(self, condition: str) -> "Measured":
        """Filter the rows, keeping the original sizes as upper bounds."""
        return replace(self, table=self.table.where(condition))


def _byte_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_expr(
                        f"{value_expr}.{quoted(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_expr}, 24L, (size, item) -> size + {_byte_size_expr('item', data_type.elementType)}), 8L)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value_expr}), 0)"
    return "8L"


def measure(table: DataFrame, **aggregates: str) -> Measured:
    """Checkpoint a table and, in the same pass, count its rows and bytes and compute the named aggregates."""
    row_bytes_expr = " + ".join(
        [
            "16L",
            *(
                _byte_size_expr(quoted(field.name), field.dataType)
                for field in table.schema
            ),
        ]
    )
    table, observation = observe_metrics(
        table,
        n_rows="count(*)",
        n_bytes=f"coalesce(sum({row_bytes_expr}), 0)",
        **aggregates,
    )
    checkpointed = checkpoint(table)
    metrics = observation.get
    return Measured(
        checkpointed, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a scan is based on file sizes."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(
    df: DataFrame, n_bytes: int | None = None, least_task_bytes: int = 128 << 10
) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work; leave a large one unchanged.

    Parquet splits only at row group boundaries, so an input with few row groups would use few cores.
    Unless `n_bytes` is given, `df` should be close to a plain scan so that Spark's size estimate is reliable.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(df) if n_bytes is None else n_bytes
    n_partitions = min(n_cores, n_bytes // least_task_bytes)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
