"""Per-feature outlier detection using Tukey's IQR fences.

Each feature's two fences are inlined into the query plan as literals, so counting
outliers takes a single scan and no join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import (
    double_literal,
    is_finite,
    percent,
    quoted,
    text_literal,
)
from rotorlens.operators.profile import aggregate_by_feature
from rotorlens.operators.quantiles import FENCE_EXPRS, QUARTILES, approx_quartiles_expr
from rotorlens.vocabulary import FEATURES


class Fences(NamedTuple):
    """A feature's quartiles and IQR fences, which are None if the feature has no values."""

    feature: str
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    low_fence: float | None = None
    high_fence: float | None = None

    def crossed(self) -> str:
        """Return a SQL predicate that matches finite feature values outside the fences."""
        value = quoted(self.feature)
        low = double_literal(self.low_fence)
        high = double_literal(self.high_fence)
        return f"({value} < {low} OR {value} > {high}) AND {is_finite(value)}"


def collect_fences(
    quartiles: DataFrame, features: Sequence[str] = FEATURES
) -> list[Fences]:
    """Collect the fences for all features from a DataFrame with `q1`, `median` and `q3` per `feature_index`."""
    stats_by_index = {
        index: stats
        for index, *stats in quartiles.selectExpr(
            "feature_index", *QUARTILES, *FENCE_EXPRS
        ).collect()
    }
    return [
        Fences(feature, *stats_by_index.get(index, ()))
        for index, feature in enumerate(features)
    ]


def estimate_quartiles(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate quartiles per `feature_index` in a single pass using mergeable sketches."""
    sketches = aggregate_by_feature(
        rows, features, [], f"{approx_quartiles_expr('value')} AS quartiles"
    )
    return sketches.selectExpr(
        "feature_index",
        *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
    )


def count_outliers(rows: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Count outliers per feature.

    Returns the `Fences` fields, the finite value count `n`, the `outliers` count and its percentage of all rows (`pct`).
    """

    def feature_counts_expr(index: int, bounds: Fences) -> str:
        fence_fields = ", ".join(
            f"{double_literal(getattr(bounds, name))} AS {name}"
            for name in Fences._fields[1:]
        )
        return f"""struct({index} AS feature_index, {text_literal(bounds.feature)} AS feature, {fence_fields},
            count_if({is_finite(quoted(bounds.feature))}) AS n, count_if({bounds.crossed()}) AS outliers)"""

    entries = ", ".join(
        feature_counts_expr(index, bounds) for index, bounds in enumerate(fences)
    )
    return (
        rows.selectExpr("count(*) AS n_rows", f"array({entries}) AS entries")
        .selectExpr("n_rows", "inline_outer(entries)")
        .selectExpr("* EXCEPT (n_rows)", f"{percent('outliers', 'n_rows')} AS pct")
    )


def get_top_outlier_features(outlier_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` features by outlier count from `count_outliers` output, breaking ties by column order."""
    ranking_struct = "struct(-outliers, feature_index, struct(feature, low_fence, high_fence, outliers, pct) AS shown)"
    return (
        outlier_counts.selectExpr(
            f"sort_array(collect_list({ranking_struct})).shown AS ranking"
        )
        .selectExpr(f"posexplode(slice(ranking, 1, {top_n})) AS (earlier, shown)")
        .selectExpr("earlier + 1 AS place", "shown.*")
    )


def find_outlier_rows(rows: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Return samples with at least one outlier, along with the names of the affected features."""
    name_exprs = ", ".join(
        f"if({bounds.crossed()}, {text_literal(bounds.feature)}, null)"
        for bounds in fences
    )
    return (
        rows.where(" OR ".join(bounds.crossed() for bounds in fences))
        .selectExpr(
            "sample_id",
            "label",
            f"array_compact(array({name_exprs})) AS outlier_features",
        )
        .selectExpr(
            "sample_id",
            "label",
            "size(outlier_features) AS n_outliers",
            "outlier_features",
        )
    )
