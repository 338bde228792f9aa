"""DuckDB SQL for the frame queries."""

from rotorlens.plans.shared_sql import (
    FEATURE_COLUMNS,
    amplitude_features_sql,
    matrix_features_sql,
)

_NORMALIZED_LABEL = """CASE WHEN contains(upper(label), 'NORMAL') THEN 'Normal'
    WHEN regexp_matches(upper(label), 'IR|INNER') THEN 'Inner_Race'
    WHEN regexp_matches(upper(label), 'BALL|B_') THEN 'Ball'
    WHEN regexp_matches(upper(label), 'OR|OUTER') THEN 'Outer_Race' ELSE 'Unknown' END"""

_FRAME_QUALITY = """
    SELECT *, flatten(spec) AS all_cells, list_filter(all_cells, lambda x: isfinite(x)) AS finite_cells,
        CASE WHEN coalesce(len(all_cells), 0) = 0 THEN 'empty'
            WHEN len(list_filter(spec, lambda band: len(band) = len(spec[1]))) < len(spec) THEN 'ragged'
            WHEN len(finite_cells) < len(all_cells) THEN 'bad_cells'
            WHEN list_min(all_cells) = list_max(all_cells) THEN 'constant'
            WHEN len(spec) != 32 OR len(spec[1]) != 32 THEN 'odd_size' ELSE 'good' END AS grade
    FROM frames"""

_VALID_FRAME_CELLS = f"""
    SELECT * EXCLUDE (band), unnest(range(len(band))) AS c, unnest(band) AS x FROM (
        SELECT sample_id, {_NORMALIZED_LABEL} AS class, len(spec) = 32 AND len(spec[1]) = 32 AS is_square,
            unnest(range(len(spec))) AS r, unnest(spec) AS band
        FROM ({_FRAME_QUALITY}) WHERE grade IN ('constant', 'odd_size', 'good'))"""

FRAME_FEATURES = f"""
WITH cells AS ({_VALID_FRAME_CELLS})
SELECT sample_id, {FEATURE_COLUMNS} FROM frames LEFT JOIN ({matrix_features_sql("cells", "sample_id")}) USING (sample_id)"""

FRAME_SHAPE_FACTORS = f"""
WITH cells AS ({_VALID_FRAME_CELLS})
SELECT sample_id, peak_to_peak, variance, crest_factor, shape_factor, impulse_factor
FROM frames LEFT JOIN ({amplitude_features_sql("cells", "sample_id")}) USING (sample_id)"""

FRAME_QUALITY_REPORT = f"""
SELECT archive_name, count(*) AS n_frames,
    count(*) FILTER (grade = 'empty') AS n_empty, count(*) FILTER (grade = 'ragged') AS n_ragged,
    count(*) FILTER (grade = 'bad_cells') AS n_bad_cells, count(*) FILTER (grade = 'constant') AS n_constant,
    count(*) FILTER (grade = 'odd_size') AS n_odd_size, count(*) FILTER (grade = 'good') AS n_good,
    min(list_min(finite_cells)) AS min_cell, max(list_max(finite_cells)) AS max_cell
FROM ({_FRAME_QUALITY}) GROUP BY archive_name"""

CLASS_BAND_PROFILES = f"""
WITH cells AS (SELECT * FROM ({_VALID_FRAME_CELLS}) WHERE is_square), profiles AS (
    SELECT class AS label, axis, axis_index::INTEGER AS axis_index, count(DISTINCT sample_id) AS n,
        avg(x) AS level, avg(x * x) AS power
    FROM (SELECT *, 'band' AS axis, r AS axis_index FROM cells UNION ALL SELECT *, 'step', c FROM cells) GROUP BY ALL)
SELECT own.*, own.power - healthy.power AS power_deviation
FROM profiles own LEFT JOIN (SELECT * FROM profiles WHERE label = 'Normal') healthy USING (axis, axis_index)"""

NORMALIZED_FRAME_LABELS = f"""
SELECT sample_id, label AS label_original,
    CASE WHEN regexp_full_match(label, 'Normal_[0-3]') THEN 'Normal'
        WHEN regexp_full_match(label, 'IR_007_[0-3]') THEN 'Inner_Race'
        WHEN regexp_full_match(label, 'Ball_007_[0-3]') THEN 'Ball'
        WHEN regexp_full_match(label, 'OR_007_6_[0-3]') THEN 'Outer_Race' END AS dictionary_label,
    {_NORMALIZED_LABEL} AS label
FROM frames"""

RAW_LABEL_CENSUS = f"""
SELECT *, 100 * n / sum(n) OVER () AS pct, 100 * n / sum(n) OVER (PARTITION BY label) AS pct_of_class
FROM (SELECT label_original, label, count(*) AS n FROM ({NORMALIZED_FRAME_LABELS}) GROUP BY ALL)"""
