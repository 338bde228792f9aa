"""DuckDB reference queries for the condition comparisons."""

from rotorlens.plans.shared_sql import IS_COMPLETE, unpivot_features_sql

CLASS_MEANS_PIVOT = f"""
SELECT feature, feature_index, avg(value) FILTER (label = 'Ball') AS ball,
    avg(value) FILTER (label = 'Inner_Race') AS inner_race, avg(value) FILTER (label = 'Normal') AS normal,
    avg(value) FILTER (label = 'Outer_Race') AS outer_race
FROM ({unpivot_features_sql("feature_rows", "label")}) GROUP BY ALL"""

RADAR_SERIES = f"""
WITH complete AS (SELECT * FROM feature_rows WHERE {IS_COMPLETE} AND label IN ('Normal', 'Ball'))
SELECT label, point_no::INTEGER AS point_no, feature, 2 * pi() * feature_index / 19 AS angle, avg(value) AS value
FROM ({unpivot_features_sql("complete", "label")}) JOIN range(20) AS points(point_no) ON point_no % 19 = feature_index
GROUP BY ALL"""

OPERATING_POINT_DEVIATION = """
WITH counted AS (
    SELECT * FROM feature_rows JOIN recordings USING (source_file)
    WHERE label IS NOT NULL AND isfinite(rms) AND isfinite(kurtosis)
        AND fault_size_mils IS NOT NULL AND motor_load_hp IS NOT NULL
), healthy AS (
    SELECT motor_load_hp, avg(rms) AS healthy_rms, avg(kurtosis) AS healthy_kurtosis
    FROM counted WHERE label = 'Normal' GROUP BY ALL)
SELECT label, fault_size_mils, motor_load_hp, count(*) AS n, count(DISTINCT source_file) AS n_recordings,
    avg(rms) AS mean_rms, avg(kurtosis) AS mean_kurtosis, avg(rms) - max(healthy_rms) AS rms_deviation,
    avg(kurtosis) - max(healthy_kurtosis) AS kurtosis_deviation
FROM counted LEFT JOIN healthy USING (motor_load_hp) GROUP BY ALL"""
