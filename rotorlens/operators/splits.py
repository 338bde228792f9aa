"""Reproducible train/test splits with exact sizes.

Rows are ordered by a seeded hash of their key, and the first rows form the test set.
Ranking all rows of a class would sort it in a single task, so only the cutoff is
computed: a histogram of the hashes locates the bucket that contains it, and only that
bucket is ranked. Each row is then compared with the cutoff, which avoids shuffling the table.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import parse_exprs, quoted
from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.ordering import with_row_index
from rotorlens.operators.sizing import estimate_size_bytes, measure
from rotorlens.vocabulary import SEED

TEST_FRACTION = Fraction(1, 5)

# These only affect bucket sizing; the split does not depend on the number of buckets.
_BYTES_PER_ROW = 64
_MAX_BUCKET_BITS = 18

# The unit (row or group) at the cutoff goes to the test set unless excluding it comes at least as close to the quota.
_CUTOFF_IMPROVES_QUOTA_FIT = "2 * (reached - quota) < weight"
_SPLIT_EXPR = (
    "if(ticket < cut OR (ticket = cut AND cut_is_test), 'test', 'train') AS split"
)


class StratifiedSplit(NamedTuple):
    """Split assignments in `rows`, and each label's (`stratum`) size `n` and test `quota` in `classes`."""

    rows: DataFrame
    classes: DataFrame


def _shuffle_key_expr(keys: Sequence[str], seed: int) -> str:
    """Build the pseudo-random sort key `ticket`. The key columns break ties on hash collisions."""
    tie_breakers = ", ".join(f"{key} AS key{index}" for index, key in enumerate(keys))
    return f"struct(xxhash64({seed}L, {', '.join(keys)}) AS draw, {tie_breakers}) AS ticket"


def _bucket_expr(expected_units: int) -> str:
    """Assign units to about sqrt(`expected_units`) hash buckets, limiting window partitions to about that size."""
    return f"shiftright(ticket.draw, {63 - min(expected_units.bit_length() // 2, _MAX_BUCKET_BITS)}) AS bucket"


def _sum_bucket_weights(units: DataFrame) -> DataFrame:
    return units.groupBy("stratum", "bucket").agg(*parse_exprs("sum(weight) AS weight"))


def _find_cutoffs(
    units: DataFrame,
    buckets: DataFrame,
    cutoff_is_test_expr: str = _CUTOFF_IMPROVES_QUOTA_FIT,
) -> DataFrame:
    """Find the sort key (`cut`) at which each stratum's cumulative `weight` reaches the `quota` given in `buckets`."""

    def filter_cutoff_rows(df: DataFrame, order_by: str, offset_expr: str) -> DataFrame:
        running_sum_expr = f"sum(weight) OVER (PARTITION BY stratum ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
        cumulative = df.selectExpr(
            "*", f"{offset_expr} + {running_sum_expr} AS reached"
        )
        return cumulative.where("reached - weight < quota AND quota <= reached")

    cutoff_buckets = filter_cutoff_rows(buckets, "bucket", "0").selectExpr(
        "stratum", "bucket", "quota", "reached - weight AS before"
    )
    return filter_cutoff_rows(
        skew_aware_join(units, cutoff_buckets, ["stratum", "bucket"]),
        "ticket",
        "before",
    ).selectExpr(
        "stratum", "quota", "ticket AS cut", f"{cutoff_is_test_expr} AS cut_is_test"
    )


def _allocate_class_quotas(buckets: DataFrame, n_rows: int, n_test: int) -> DataFrame:
    """Allocate `n_test` rows across classes by the largest remainder method, breaking ties by label order."""
    numerator_expr = f"CAST(sum(weight) AS DECIMAL(19, 0)) * {n_test}BD"
    allocations = measure(
        buckets.groupBy("stratum").agg(
            *parse_exprs(
                "sum(weight) AS n",
                f"{numerator_expr} DIV {n_rows} AS whole",
                f"{numerator_expr} % {n_rows} AS remainder",
            )
        ),
        given="coalesce(sum(whole), 0)",
    )
    return with_row_index(
        allocations.table,
        [allocations.table.remainder.desc(), "stratum"],
        "place",
        allocations.n_rows,
    ).selectExpr(
        "stratum",
        "n",
        f"whole + if(place < {n_test - allocations.figures['given']}, 1, 0) AS quota",
    )


def stratified(
    rows: DataFrame,
    keys: Sequence[str] = ("sample_id",),
    test_share: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> StratifiedSplit:
    """Add `split` and `class_test_rows` to the labelled rows, preserving class proportions. `keys` identify a row."""
    labelled = rows.where("label IS NOT NULL").selectExpr(
        "*", "label AS stratum", _shuffle_key_expr([*map(quoted, keys)], seed)
    )
    units = labelled.selectExpr(
        "stratum",
        "ticket",
        "1L AS weight",
        _bucket_expr(estimate_size_bytes(rows) // _BYTES_PER_ROW),
    )
    buckets = measure(_sum_bucket_weights(units), total="coalesce(sum(weight), 0)")
    n_rows = buckets.figures["total"]
    class_quotas = _allocate_class_quotas(
        buckets.table, n_rows, math.ceil(n_rows * test_share)
    )
    cutoffs = _find_cutoffs(units, buckets.table.join(class_quotas, "stratum"))
    columns = (
        *map(quoted, rows.columns),
        "coalesce(quota, 0) AS class_test_rows",
        _SPLIT_EXPR,
    )
    return StratifiedSplit(
        skew_aware_join(labelled, cutoffs, ["stratum"], "left").selectExpr(*columns),
        class_quotas,
    )


def grouped(
    rows: DataFrame,
    keys: Sequence[str] = ("sample_id",),
    test_share: Fraction = TEST_FRACTION,
    seed: int = SEED,
    group: str = "source_file",
) -> DataFrame:
    """Add `split` and `group_rows` to the labelled rows, keeping each `group`, such as a recording, in one split.

    Frames from the same recording are correlated, so having them in both splits leaks data
    and inflates test scores. A row with a null group is treated as its own group.
    With two or more groups, neither split is empty.
    """
    sort_key_expr = _shuffle_key_expr(
        [
            quoted(group),
            *(f"if({quoted(group)} IS NULL, {quoted(key)}, null)" for key in keys),
        ],
        seed,
    )
    labelled = rows.where("label IS NOT NULL").selectExpr("*", sort_key_expr)
    groups = measure(
        labelled.groupBy("ticket").agg(
            *parse_exprs("count(*) AS weight", "0 AS stratum")
        ),
        total="coalesce(sum(weight), 0)",
    )
    units = groups.table.selectExpr("*", _bucket_expr(groups.n_rows))
    n_rows = groups.figures["total"]
    buckets = _sum_bucket_weights(units).selectExpr(
        "*", f"{math.ceil(n_rows * test_share)}L AS quota"
    )
    cutoffs = _find_cutoffs(
        units,
        buckets,
        f"reached < {n_rows} AND (reached = weight OR {_CUTOFF_IMPROVES_QUOTA_FIT})",
    )
    with_cutoffs = skew_aware_join(units, cutoffs, ["stratum"], "left")
    return skew_aware_join(
        labelled,
        with_cutoffs.selectExpr("ticket", "weight AS group_rows", _SPLIT_EXPR),
        ["ticket"],
    ).drop("ticket")


def assign_stratified_folds(
    rows: DataFrame,
    n_folds: int,
    keys: Sequence[str] = ("sample_id",),
    seed: int = SEED,
) -> DataFrame:
    """Assign `fold` round-robin in class order, so fold sizes differ by at most one, overall and per class."""
    indexed = with_row_index(
        rows.selectExpr("*", _shuffle_key_expr([*map(quoted, keys)], seed)),
        ["label", "ticket"],
        "turn",
    )
    return indexed.selectExpr(
        *map(quoted, rows.columns), f"int(turn % {n_folds}) AS fold"
    )
