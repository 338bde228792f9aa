"""DuckDB SQL for label encoding and scaling."""

from rotorlens.plans.shared_sql import (
    USABLE_ROWS,
    render_for_each,
    finite_or_null_sql,
    unpivot_features_sql,
)

ENCODED_LABELS = """
SELECT sample_id,
    CASE WHEN label IS NOT NULL THEN (dense_rank() OVER (ORDER BY label NULLS LAST) - 1)::INTEGER END AS label_index,
    label AS decoded_label
FROM feature_rows"""

FITTED_SCALER = f"""
WITH usable AS ({USABLE_ROWS})
SELECT feature, feature_index, count(*) AS n, avg(value) AS center,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS spread
FROM ({unpivot_features_sql("usable")}) GROUP BY ALL"""

_SCALED = f"""({finite_or_null_sql('"{name}"')} - (SELECT center FROM scaler_params WHERE feature = '{{name}}'))
    / (SELECT spread FROM scaler_params WHERE feature = '{{name}}') AS "{{name}}" """

SCALED_FEATURES = (
    f"SELECT sample_id, {render_for_each(_SCALED)}, label FROM feature_rows"
)
