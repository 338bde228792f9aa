"""DuckDB SQL for the exact profiling queries."""

from rotorlens.plans.shared_sql import (
    render_for_each,
    finite_or_null_sql,
    unpivot_features_sql,
)
from rotorlens.vocabulary import FEATURES, LABEL_COLUMNS

_VALUES = f"feature_values AS MATERIALIZED ({unpivot_features_sql('feature_rows', 'sample_id', 'label')})"
_TOTAL_ROW_COUNT = "(SELECT nullif(count(*), 0) FROM feature_rows)"
_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"
_FENCES = f"{_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence"
_IS_OUTLIER = "value < low_fence OR value > high_fence"
_VALUES_WITH_FENCES = f"feature_values JOIN (SELECT feature, {_FENCES} FROM feature_values GROUP BY feature) USING (feature)"
_CLASS_COUNTS = "SELECT label, count(*) AS n FROM feature_rows WHERE label IS NOT NULL GROUP BY label"

_SUMMARY = f"""
    SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
        {_QUARTILES}, max(value) AS max
    FROM feature_values GROUP BY feature"""

_HISTOGRAMS = """
    WITH ranges AS (
        SELECT feature, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS widening,
            min(value) - widening AS lo, max(value) + widening AS hi
        FROM feature_values WHERE value IS NOT NULL GROUP BY feature
    ), hits AS (
        SELECT feature, least(floor((30 * (value - lo)) / (hi - lo)), 29) AS bin, count(*) AS n
        FROM feature_values JOIN ranges USING (feature) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT feature, bin::INTEGER AS bin, lo + bin * (hi - lo) / 30 AS bin_low,
        lo + (bin + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT * FROM ranges, range(30) AS bins(bin)) LEFT JOIN hits USING (feature, bin)"""

_CORRELATIONS = """
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.feature_index < b.feature_index AS in_order,
        count(a.value + b.value) AS n, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
    FROM feature_values a JOIN feature_values b USING (sample_id) GROUP BY ALL"""

CLASS_DISTRIBUTION = f"""
SELECT label, n, 100 * n / {_TOTAL_ROW_COUNT} AS pct, (row_number() OVER (ORDER BY n DESC, label))::INTEGER AS place,
    rpad(repeat('█', 50 * n // {_TOTAL_ROW_COUNT}), 50, ' ') AS bar
FROM ({_CLASS_COUNTS})"""

CLASS_IMBALANCE = f"""
SELECT count(*) AS n_classes, first(label ORDER BY n DESC, label) AS largest_label, max(n) AS largest_n,
    first(label ORDER BY n, label) AS smallest_label, min(n) AS smallest_n, max(n) / min(n) AS ratio,
    ratio > 1.5 AS imbalanced
FROM ({_CLASS_COUNTS})"""

FEATURE_SUMMARY = f"WITH {_VALUES} {_SUMMARY}"

_MISSING_NUMBERS = """
    SELECT '{name}' AS column_name, count(*) - count("{name}") AS n_null, count(*) FILTER (isnan("{name}")) AS n_nan,
        count(*) FILTER (isinf("{name}")) AS n_infinite
    FROM feature_rows"""
_MISSING_TEXT = "SELECT '{name}', count(*) - count({name}), 0, 0 FROM feature_rows"

MISSING_VALUE_REPORT = f"""
SELECT *, n_null + n_nan + n_infinite AS n_missing, 100 * n_missing / {_TOTAL_ROW_COUNT} AS pct
FROM ({render_for_each(_MISSING_NUMBERS, between=" UNION ALL ")} UNION ALL {render_for_each(_MISSING_TEXT, LABEL_COLUMNS, " UNION ALL ")})
WHERE n_missing > 0"""

FEATURE_HEAD_TAIL = f"""
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY sample_id))::INTEGER AS place, sample_id,
    {render_for_each(finite_or_null_sql('"{name}"') + ' AS "{name}"', FEATURES[:10])}, label
FROM ((SELECT 'head' AS side, * FROM feature_rows ORDER BY sample_id LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM feature_rows ORDER BY sample_id DESC LIMIT 5))"""

FEATURE_HISTOGRAMS = f"WITH {_VALUES} SELECT * FROM ({_HISTOGRAMS})"

MELTED_FEATURES = f"WITH {_VALUES} SELECT sample_id, label, feature, value FROM feature_values WHERE feature_index < 4"

CLASS_BOX_STATISTICS = f"""
WITH {_VALUES}, shown AS (
    SELECT * FROM feature_values WHERE feature_index < 4 AND label IS NOT NULL AND value IS NOT NULL)
SELECT feature, label, count(*) AS n, avg(value) AS class_mean, q1, median, q3,
    least(q1, min(value) FILTER (value >= low_fence)) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= high_fence)) AS whisker_high, count(*) FILTER ({_IS_OUTLIER}) AS n_fliers
FROM shown JOIN (SELECT feature, label, {_FENCES} FROM shown GROUP BY feature, label) USING (feature, label)
GROUP BY feature, label, q1, median, q3"""

CORRELATION_MATRIX = (
    f"WITH {_VALUES} SELECT * EXCLUDE (in_order) FROM ({_CORRELATIONS})"
)

HIGH_CORRELATION_PAIRS = f"{CORRELATION_MATRIX} WHERE in_order AND abs(r) > 0.8"

TOP_OUTLIER_FEATURES = f"""
WITH {_VALUES}, counts AS (
    SELECT feature_index, feature, low_fence, high_fence, count(*) FILTER ({_IS_OUTLIER}) AS outliers
    FROM {_VALUES_WITH_FENCES} GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY outliers DESC, feature_index))::INTEGER AS place, * EXCLUDE (feature_index),
    100 * outliers / {_TOTAL_ROW_COUNT} AS pct
FROM counts ORDER BY place LIMIT 10"""

OUTLIER_SAMPLES = f"""
WITH {_VALUES}
SELECT sample_id, label, count(*)::INTEGER AS n_outliers, list(feature ORDER BY feature_index) AS outlier_features
FROM {_VALUES_WITH_FENCES} WHERE {_IS_OUTLIER} GROUP BY ALL"""

FEATURE_PROFILE_DIGEST = f"""
WITH {_VALUES}
SELECT feature, n, n_missing, mean, std, q1, median, q3, outliers, coalesce(tallest_bin, 0) AS tallest_bin,
    strong_partners
FROM ({_SUMMARY})
JOIN (SELECT feature, count(*) - count(value) AS n_missing, count(*) FILTER ({_IS_OUTLIER}) AS outliers
    FROM {_VALUES_WITH_FENCES} GROUP BY ALL) USING (feature)
JOIN (SELECT feature_a AS feature,
        (count(*) FILTER (abs(r) > 0.8 AND feature_a != feature_b))::INTEGER AS strong_partners
    FROM ({_CORRELATIONS}) GROUP BY ALL) USING (feature)
LEFT JOIN (SELECT feature, max(n) AS tallest_bin FROM ({_HISTOGRAMS}) GROUP BY ALL) USING (feature)"""
