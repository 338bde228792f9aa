"""DuckDB SQL for time-domain queries on recordings."""

from rotorlens.plans.shared_sql import (
    FILE_CLASS,
    FRAME_CELLS,
    VALID_SAMPLE_RATES,
    SAMPLES,
    amplitude_features_sql,
    render_for_each,
    matrix_features_sql,
)
from rotorlens.vocabulary import AMPLITUDE_FEATURES

SIGNAL_FRAMES = f"""
SELECT source_file, frame_id, lower({FILE_CLASS}) AS label, list(band ORDER BY r) AS spec
FROM (SELECT source_file, frame_id, r, list(x ORDER BY c) AS band FROM ({FRAME_CELLS}) GROUP BY ALL) GROUP BY ALL"""

SIGNAL_FEATURE_TABLE = f"""
WITH cells AS ({FRAME_CELLS})
SELECT *, {FILE_CLASS} AS label FROM ({matrix_features_sql("cells", "source_file, frame_id")})"""

SIGNAL_INVENTORY = f"""
SELECT source_file, lower({FILE_CLASS}) AS label, count(*) AS n_rows, count(DISTINCT pos) AS n_positions,
    count(DISTINCT pos) FILTER (isfinite(value)) AS n_finite, max(pos) + 1 AS n_expected, sample_rate_hz,
    n_expected / sample_rate_hz AS duration_s
FROM signals LEFT JOIN ({VALID_SAMPLE_RATES}) USING (source_file) GROUP BY source_file, sample_rate_hz"""

SIGNAL_GAPS = f"""
WITH ends AS (
    SELECT source_file, pos FROM ({SAMPLES}) UNION ALL SELECT source_file, max(pos) + 1 FROM signals GROUP BY ALL
), gaps AS (
    SELECT source_file, lag(pos, 1, -1) OVER (PARTITION BY source_file ORDER BY pos) + 1 AS first_pos,
        pos - 1 AS last_pos
    FROM ends QUALIFY first_pos <= last_pos)
SELECT gaps.source_file, first_pos, last_pos, last_pos - first_pos + 1 - count(DISTINCT pos) AS n_absent,
    count(DISTINCT pos) AS n_invalid
FROM gaps LEFT JOIN (SELECT * FROM signals WHERE isfinite(value) IS NOT TRUE) invalid
    ON gaps.source_file = invalid.source_file AND pos BETWEEN first_pos AND last_pos
GROUP BY gaps.source_file, first_pos, last_pos"""

SIGNAL_STATISTICS = f"""
WITH samples AS ({SAMPLES})
SELECT source_file, coalesce(n, 0) AS n, {render_for_each('"{name}"', AMPLITUDE_FEATURES)}
FROM (SELECT DISTINCT source_file FROM signals)
LEFT JOIN ({amplitude_features_sql("samples", "source_file")}) USING (source_file)"""

SIGNAL_OUTLIERS = f"""
WITH samples AS ({SAMPLES}), fences AS (
    SELECT source_file, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM samples GROUP BY source_file)
SELECT source_file, count(*) AS n, low_fence, high_fence,
    count(*) FILTER (x < low_fence) AS n_low, count(*) FILTER (x > high_fence) AS n_high,
    first(pos ORDER BY excess DESC, pos) FILTER (excess > 0) AS worst_pos,
    first(x ORDER BY excess DESC, pos) FILTER (excess > 0) AS worst_value
FROM (SELECT *, greatest(low_fence - x, x - high_fence) AS excess FROM samples JOIN fences USING (source_file))
GROUP BY ALL"""

SIGNAL_CLASS_SUMMARY = f"""
SELECT lower({FILE_CLASS}) AS label, count(DISTINCT source_file) AS n_files, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER () AS pct, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min, max(x) AS max
FROM ({SAMPLES}) GROUP BY label"""

SIGNAL_PLOT_ENVELOPE = f"""
SELECT source_file, (pos // width)::INTEGER AS bucket_no, pos // width * width AS start_pos, count(*) AS n,
    min(x) AS min_value, max(x) AS max_value
FROM ({SAMPLES}) JOIN (SELECT source_file, (max(pos) + 200) // 200 AS width FROM signals GROUP BY ALL)
    USING (source_file)
GROUP BY ALL"""

SIGNAL_WINDOW_FEATURES = f"""
WITH windows AS (
    SELECT source_file, pos // 512 - back AS window_id, x FROM ({SAMPLES}), (VALUES (0), (1)) AS steps(back)
    QUALIFY count(*) OVER (PARTITION BY source_file, window_id) = 1024)
SELECT source_file, window_id, mean, variance, std, rms, peak_to_peak, kurtosis, skewness,
    crest_factor, shape_factor, impulse_factor
FROM ({amplitude_features_sql("windows", "source_file, window_id")})"""
