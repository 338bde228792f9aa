"""Per-feature statistics for a wide table. Null, NaN and infinite values are treated as missing.

The feature columns are configurable, so these functions work on any table with numeric columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from rotorlens.functions.expressions import (
    double_array,
    parse_exprs,
    finite_columns,
    finite_or_null,
    percent,
    quoted,
    string_array,
    text_literal,
)
from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.quantiles import (
    FENCE_EXPRS,
    exact_quantiles,
    explode_with_quartiles,
)
from rotorlens.operators.sizing import create_small_dataframe
from rotorlens.vocabulary import FEATURES

# Features compared across classes in box plots.
LEADING_FEATURES = FEATURES[:4]
HISTOGRAM_BINS = 30
HISTOGRAM_BOUNDS = (
    "min - if(min = max, 0.5D, 0D) AS low",
    "max + if(min = max, 0.5D, 0D) AS high",
)

SUMMARY_AGGREGATES = (
    "count(value) AS n",
    "avg(value) AS mean",
    "stddev_samp(value) AS std",
    "min(value) AS min",
    "max(value) AS max",
)


def feature_name_expr(features: Sequence[str]) -> str:
    """Return a SQL expression that maps `feature_index` to its `feature` name."""
    return f"{string_array(features)}[feature_index] AS feature"


def _unpivot_features(
    rows: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    value_exprs = ", ".join(f"double({quoted(feature)})" for feature in features)
    long_df = rows.selectExpr(
        *id_columns, f"posexplode(array({value_exprs})) AS (feature_index, value)"
    )
    return long_df.selectExpr(
        *id_columns, "feature_index", f"{finite_or_null('value')} AS value"
    )


def aggregate_by_feature(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate `value` (null where missing) per group and feature, adding `feature_index` and `feature`.

    Unpivoting keeps the generated code small; a hundred aggregates over the wide row would fall back to
    interpreted execution. Without grouping keys, every feature gets a row even if the input is empty.
    """
    if not keys:
        # Add an all-null row so every feature appears in the output; the aggregates ignore nulls.
        null_row = rows.sparkSession.range(1, numPartitions=1).selectExpr(
            *["double(null)"] * len(features)
        )
        rows = rows.selectExpr(*map(quoted, features)).union(null_row)
    values = _unpivot_features(rows, features, *keys)
    return values.groupBy(*keys, "feature_index").agg(
        *parse_exprs(feature_name_expr(features), *aggregates)
    )


def melted(rows: DataFrame, features: Sequence[str] = LEADING_FEATURES) -> DataFrame:
    """Unpivot to long format, with one row per sample and feature."""
    long_df = _unpivot_features(rows, features, "sample_id", "label")
    return long_df.selectExpr(
        "sample_id", "label", feature_name_expr(features), "value"
    )


def compute_quartiles(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the exact `q1`, `median` and `q3` for each `feature_index` with non-missing values."""
    return exact_quantiles(
        _unpivot_features(rows, features).where("value IS NOT NULL"), ["feature_index"]
    ).drop("n")


def summary(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    moments = aggregate_by_feature(rows, features, [], *SUMMARY_AGGREGATES)
    return moments.join(
        compute_quartiles(rows, features), "feature_index", "left"
    ).select(
        "feature_index",
        "feature",
        "n",
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, NaN and infinite counts and their combined percentage of all rows, for columns that have any."""
    numeric_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    }

    def missing_counts_expr(column: str) -> str:
        numeric_expr = quoted(column) if column in numeric_columns else "0D"
        return f"""struct({text_literal(column)} AS column_name, count_if({quoted(column)} IS NULL) AS n_null,
            count_if(isnan({numeric_expr})) AS n_nan, count_if(abs({numeric_expr}) = double('inf')) AS n_infinite)"""

    return (
        rows.selectExpr(
            "count(*) AS n_rows",
            f"array({', '.join(map(missing_counts_expr, columns))}) AS entries",
        )
        .selectExpr("n_rows", "inline_outer(entries)")
        .selectExpr("*", "n_null + n_nan + n_infinite AS n_missing")
        .where("n_missing > 0")
        .selectExpr("* EXCEPT (n_rows)", f"{percent('n_missing', 'n_rows')} AS pct")
    )


def head_and_tail(
    rows: DataFrame, features: Sequence[str] = FEATURES[:10], count: int = 5
) -> DataFrame:
    """Return the first and last `count` rows by `sample_id` without a full sort."""
    preview_df = rows.selectExpr("sample_id", *finite_columns(features), "label")

    def take_rows(side: str, ascending: bool) -> DataFrame:
        return (
            preview_df.orderBy("sample_id", ascending=ascending)
            .limit(count)
            .selectExpr("sort_array(collect_list(struct(*))) AS samples")
            .selectExpr("posexplode(samples) AS (earlier, sample)")
            .selectExpr(f"'{side}' AS side", "earlier + 1 AS place", "sample.*")
        )

    return take_rows("head", True).unionByName(take_rows("tail", False))


def bin_index_expr(
    low: str = "low", high: str = "high", n_bins: int = HISTOGRAM_BINS
) -> str:
    """Return a SQL expression for the `bin` index of `value`. The last bin includes its upper edge."""
    return f"int(least(floor(try_divide({n_bins} * (value - {low}), {high} - {low})), {n_bins - 1})) AS bin"


def bin_edge_exprs(
    low: str = "low", high: str = "high", n_bins: int = HISTOGRAM_BINS
) -> list[str]:
    """Return SQL expressions for the `bin_low` and `bin_high` edges of a `bin`."""
    edge_indices = {"bin_low": "bin", "bin_high": "(bin + 1)"}
    return [
        f"{low} + {index} * ({high} - {low}) / {n_bins} AS {name}"
        for name, index in edge_indices.items()
    ]


def histograms(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    extremes: DataFrame | None = None,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, for each feature with non-missing values.

    Pass precomputed `extremes`, such as the output of `summary`, to skip the scan for each feature's `min` and `max`.
    """
    if extremes is None:
        extremes = aggregate_by_feature(
            rows, features, [], "min(value) AS min", "max(value) AS max"
        )
    ranges = sorted(extremes.selectExpr("feature_index", *HISTOGRAM_BOUNDS).collect())
    low, high = (
        f"{double_array(row[bound] for row in ranges)}[feature_index]"
        for bound in ("low", "high")
    )
    counts = (
        _unpivot_features(rows, features)
        .where("value IS NOT NULL")
        .groupBy(*parse_exprs("feature_index", bin_index_expr(low, high, n_bins)))
        .agg(*parse_exprs("count(*) AS n"))
    )
    all_bins = [
        (row.feature_index, i)
        for row in ranges
        if row.low is not None
        for i in range(n_bins)
    ]
    return (
        create_small_dataframe(
            rows.sparkSession, all_bins, "feature_index int, bin int"
        )
        .join(counts, ["feature_index", "bin"], "left")
        .selectExpr(
            feature_name_expr(features),
            "bin",
            *bin_edge_exprs(low, high, n_bins),
            "coalesce(n, 0) AS n",
        )
    )


def compute_box_statistics(
    values: DataFrame, keys: Sequence[str], packed: DataFrame | None = None
) -> DataFrame:
    """Compute box plot statistics and the mean per group. The `value` column must be finite.

    Additional small groups can be passed in `packed`, as one row per group with its keys and a `values` array.
    """
    with_fences = skew_aware_join(
        values, exact_quantiles(values, keys).selectExpr("*", *FENCE_EXPRS), keys
    )
    if packed is not None:
        with_fences = with_fences.unionByName(
            explode_with_quartiles(packed).selectExpr("*", *FENCE_EXPRS),
            allowMissingColumns=True,
        )
    return (
        with_fences.groupBy(*keys, "n", "q1", "median", "q3")
        .agg(
            *parse_exprs(
                "avg(value) AS class_mean",
                "least(min(if(value >= low_fence, value, null)), q1) AS whisker_low",
                "greatest(max(if(value <= high_fence, value, null)), q3) AS whisker_high",
                "count_if(value < low_fence OR value > high_fence) AS n_fliers",
            )
        )
        .select(
            *keys,
            "n",
            "class_mean",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "n_fliers",
        )
    )


def box_statistics(
    rows: DataFrame, features: Sequence[str] = LEADING_FEATURES
) -> DataFrame:
    """Compute box plot statistics per feature and class using `compute_box_statistics`."""
    values = _unpivot_features(
        rows.where("label IS NOT NULL"), features, "label"
    ).where("value IS NOT NULL")
    return compute_box_statistics(values, ["feature_index", "label"]).selectExpr(
        feature_name_expr(features), "* EXCEPT (feature_index)"
    )
