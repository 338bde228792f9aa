"""Exact quantiles per group, for groups of any size.

Spark's `percentile` keeps every distinct value of a group in one task. This operator uses
iterative histogram refinement instead. A histogram identifies the bins that contain the
target ranks (the brackets), and later passes subdivide only those, until they are small
enough to count by distinct value. Each pass is a scan with map-side aggregation, so the
raw values are never shuffled. Two passes handle tens of millions of values per group, and
each additional pass raises that limit by a factor of a few thousand.

A small group's histogram has nearly one bin per value, so it does not reduce the data. For
groups known to be small, prefer collecting each into an array and sorting it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import double_array, parse_exprs
from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.sizing import measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
FENCE_EXPRS = (
    f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS low_fence",
    f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS high_fence",
)

_BINS_PER_BRACKET = 4096

# Round to nine significant bits with Veltkamp splitting. This preserves order and does not
# depend on the value range, so the first histogram needs no preliminary min/max scan.
# Multiplying by pi repopulates the low bits to avoid collisions in Spark's hash table.
_CLAMPED = "greatest(least(value, 1e290D), -1e290D)"
_SCALED = f"{_CLAMPED} * {2**44 + 1}D"
_COARSE_BIN = f"({_SCALED} - ({_SCALED} - {_CLAMPED})) * pi()"


def approx_quartiles_expr(value_expr: str) -> str:
    """Return a single-pass SQL aggregate for an array of the three quartiles, with at most 0.025% rank error."""
    return f"approx_percentile({value_expr}, {double_array(QUARTILES.values())}, 4000)"


def _quantile_rank_expr(probability: float) -> str:
    return f"({probability!r}D * (n - 1))"


def _interpolation_exprs(
    quantiles: Mapping[str, float], value_template: str
) -> list[str]:
    """Build a linear interpolation expression for each quantile.

    `value_template` is a SQL template for the value at zero-based rank `{}`.
    """

    def interpolate(rank: str) -> str:
        lower, upper = (
            value_template.format(f"{round_fn}({rank})")
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank} % 1)"

    return [
        f"{interpolate(_quantile_rank_expr(p))} AS {name}"
        for name, p in quantiles.items()
    ]


def explode_with_quartiles(groups: DataFrame) -> DataFrame:
    """Explode each group's `values` array without a shuffle.

    Each `value` row includes its group's `n`, `min`, `max` and the same quartiles as `exact_quantiles`.
    """
    quartile_exprs = _interpolation_exprs(QUARTILES, "get(ordered, int({}))")
    return (
        groups.selectExpr(
            "*", "bigint(size(values)) AS n", "sort_array(values) AS ordered"
        )
        .selectExpr(
            "* EXCEPT (ordered)",
            "get(ordered, 0) AS min",
            "get(ordered, int(n - 1)) AS max",
            *quartile_exprs,
        )
        .selectExpr("* EXCEPT (values)", "explode(values) AS value")
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: str
) -> DataFrame:
    """Build a histogram per group with each bin's range, weight (`held`) and preceding cumulative weight (`earlier`)."""
    cumulative_weight = f"sum(held) OVER (PARTITION BY {', '.join(keys)} ORDER BY low ROWS UNBOUNDED PRECEDING)"
    return (
        values.selectExpr(*keys, f"{bin_expr} AS cell", "value", "weight")
        .groupBy(*keys, "cell")
        .agg(
            *parse_exprs(
                "min(value) AS low",
                "max(value) AS high",
                "sum(weight) AS held",
                "count(*) AS entries",
            )
        )
        .selectExpr("*", f"{cumulative_weight} - held AS earlier")
    )


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str = "1",
    sort_limit: int = 200_000,
) -> DataFrame:
    """Compute exact quantiles per group of the `value` column, which must be finite.

    Returns the grouping keys, the count `n` and one column per quantile. Quantile p is linearly
    interpolated at rank p(n-1). `weight` is a SQL expression for each row's frequency weight.
    No task sorts more than `sort_limit` values per bracket.
    """
    values = values.selectExpr(*keys, "value", f"bigint({weight}) AS weight")
    contains_target_rank = " OR ".join(
        f"below <= ceil({_quantile_rank_expr(p)}) AND floor({_quantile_rank_expr(p)}) < below + held"
        for p in quantiles.values()
    )
    bin_columns = (*keys, "low", "high", "held", "entries")
    refined_bin_expr = f"if(entries <= {sort_limit}, value, floor((value - low) / (high - low) * {_BINS_PER_BRACKET}))"

    brackets = (
        _build_histogram(values, keys, _COARSE_BIN)
        .selectExpr(
            *bin_columns,
            f"sum(held) OVER (PARTITION BY {', '.join(keys)}) AS n",
            "earlier AS below",
        )
        .where(contains_target_rank)
    )
    while True:
        measured = measure(
            brackets, widest="coalesce(max(if(low < high, entries, 0)), 0)"
        )
        brackets = measured.table.where("low = high")
        if measured.figures["widest"]:
            candidates = skew_aware_join(
                values, measured.where("low < high"), keys
            ).where("value >= low AND value <= high")
            bins = _build_histogram(candidates, [*keys, "n", "below"], refined_bin_expr)
            brackets = brackets.unionByName(
                bins.selectExpr(*bin_columns, "n", "below + earlier AS below").where(
                    contains_target_rank
                )
            )
        if measured.figures["widest"] <= sort_limit:
            break

    return brackets.groupBy(*keys, "n").agg(
        *parse_exprs(
            *_interpolation_exprs(quantiles, "max(if(below <= {}, low, null))")
        )
    )
