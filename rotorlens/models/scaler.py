"""Feature standardisation.

MLlib's `StandardScaler` divides by the sample standard deviation and cannot propagate missing
values, so this scaler is fitted with two SQL aggregates and applied as a projection.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import double_literal, finite_or_null, quoted
from rotorlens.operators.profile import aggregate_by_feature
from rotorlens.operators.sizing import create_small_dataframe
from rotorlens.sources.storage import write_table
from rotorlens.sources.tables import SCHEMAS, read_table, table_path
from rotorlens.vocabulary import FEATURES

SCALER_TABLE = "scaler_params"


def compute_scaler_statistics(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's count (`n`), mean (`center`) and population stddev (`spread`, 1 if constant)."""
    center_expr = "if(min(value) = max(value), min(value), avg(value)) AS center"
    scale_expr = "if(min(value) = max(value), 1D, stddev_pop(value)) AS spread"
    stats_df = aggregate_by_feature(
        rows, features, [], "count(value) AS n", center_expr, scale_expr
    )
    return stats_df.select("feature", "feature_index", "n", "center", "spread")


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the mean (`centers`) and scale (`spreads`) of each feature."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def from_table(
        cls, params_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "Scaler":
        """Build a scaler from one row per feature. Raises an error that lists any missing or invalid features."""
        # Fetching one more row than expected is enough to detect a duplicate feature.
        selected_df = params_df.where(params_df.feature.isin(*features)).select(
            "feature", "center", "spread"
        )
        param_rows = selected_df.take(len(features) + 1)
        valid_params = {
            feature: (center, scale)
            for feature, center, scale in param_rows
            if center is not None
            and scale is not None
            and math.isfinite(center)
            and 0 < scale < math.inf
        }
        if len({row.feature for row in param_rows}) < len(param_rows):
            raise UnusableDataError("The scaler lists a feature more than once.")
        if missing_features := [
            feature for feature in features if feature not in valid_params
        ]:
            raise UnusableDataError(
                f"The scaler lacks a usable center and spread for: {', '.join(missing_features)}."
            )
        return cls(
            tuple(features),
            *zip(*(valid_params[feature] for feature in features), strict=True),
        )

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit a scaler using each feature's mean and population standard deviation."""
        return cls.from_table(compute_scaler_statistics(rows, features), features)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
    ) -> "Scaler":
        return cls.from_table(read_table(spark, folder, SCALER_TABLE), features)

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = zip(
            self.features,
            range(len(self.features)),
            self.centers,
            self.spreads,
            strict=True,
        )
        write_table(
            create_small_dataframe(spark, rows, SCHEMAS[SCALER_TABLE]),
            table_path(folder, SCALER_TABLE),
        )

    def expressions(self, prefix: str = "") -> dict[str, str]:
        """Return SQL to standardise each feature column or struct field under `prefix`. Missing values yield null."""
        return {
            name: f"({finite_or_null(prefix + quoted(name))} - {double_literal(center)}) / {double_literal(scale)}"
            for name, center, scale in zip(
                self.features, self.centers, self.spreads, strict=True
            )
        }

    def transform(self, rows: DataFrame) -> DataFrame:
        """Standardise the feature columns and leave the other columns unchanged."""
        scaled_exprs = self.expressions()
        return rows.selectExpr(
            *(
                f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in rows.columns
            )
        )
