"""DuckDB SQL for validation and scoring, using a recursive CTE to traverse the saved trees."""

from rotorlens.plans.evaluation_sql import class_report_sql
from rotorlens.plans.shared_sql import (
    CLASS_LIST,
    FEATURE_COLUMNS,
    USABLE_ROWS,
    parse_decimal_sql,
    render_for_each,
    split_lines_sql,
    score_vectors_sql,
)
from rotorlens.plans.signals_sql import SIGNAL_FEATURE_TABLE

PARSED_REQUESTS = """
    WITH members AS (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.features') END AS member
        FROM (SELECT DISTINCT * FROM score_requests)
    ), numbers AS (
        SELECT *, CASE WHEN json_type(member) = 'ARRAY' THEN list_transform(json_extract(member, '$[*]'), lambda item:
            CASE WHEN json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(item AS DOUBLE) END) END AS v
        FROM members)
    SELECT *, CASE WHEN len(list_filter(v, lambda x: isfinite(x))) = len(v) THEN len(v)::INTEGER END AS n_features,
        CASE WHEN n_features = 19 THEN 'success' WHEN n_features IS NULL THEN 'malformed' ELSE 'wrong_count' END
            AS status
    FROM numbers"""

_PARSED_UPLOADS = f"""
    WITH files AS (
        SELECT upload_id, lines[1] AS header, list_transform(
            lines[2:], lambda line: list_transform(string_split(line, ','), lambda cell: {parse_decimal_sql("cell")})) AS vectors
        FROM (SELECT upload_id, {split_lines_sql("body")} AS lines FROM score_uploads))
    SELECT upload_id, coalesce(len(string_split(header, ',')), 0)::INTEGER AS n_columns, len(vectors) AS n_rows,
        len(list_filter(vectors, lambda v: len(v) != 19 OR list_count(v) != 19)) AS n_bad_rows,
        header IS NOT DISTINCT FROM '{render_for_each("{name}", between=",")}' AS header_matches,
        CASE WHEN n_rows = 0 THEN 'empty' WHEN n_columns != 19 THEN 'wrong_count'
            WHEN n_bad_rows > 0 THEN 'bad_rows' ELSE 'success' END AS status,
        vectors
    FROM files"""

_SCORED_USABLE_ROWS = f"""
    WITH usable AS (SELECT sample_id AS id, label, [{FEATURE_COLUMNS}] AS v FROM ({USABLE_ROWS}))
    SELECT label, prediction FROM usable JOIN ({score_vectors_sql("usable")}) USING (id)"""

REQUEST_VERDICTS = f"SELECT request_id, n_features, status FROM ({PARSED_REQUESTS})"

UPLOAD_VERDICTS = f"SELECT * EXCLUDE (vectors) FROM ({_PARSED_UPLOADS})"

REQUEST_SCORES = f"""
WITH accepted AS (SELECT request_id AS id, v FROM ({PARSED_REQUESTS}) WHERE status = 'success')
SELECT id AS request_id, * EXCLUDE (id) FROM ({score_vectors_sql("accepted")})"""

UPLOAD_SCORES = f"""
WITH accepted AS (
    SELECT [upload_id, unnest(range(len(vectors)))] AS id, unnest(vectors) AS v
    FROM ({_PARSED_UPLOADS}) WHERE status = 'success')
SELECT id[1] AS upload_id, id[2] AS row_index, * EXCLUDE (id) FROM ({score_vectors_sql("accepted")})"""

RESCORED_CONFUSION_MATRIX = f"""
SELECT label, count(*) FILTER (prediction = 'Ball') AS pred_ball,
    count(*) FILTER (prediction = 'Inner_Race') AS pred_inner_race,
    count(*) FILTER (prediction = 'Normal') AS pred_normal,
    count(*) FILTER (prediction = 'Outer_Race') AS pred_outer_race, count(prediction) AS support
FROM (SELECT unnest({CLASS_LIST}) AS label) LEFT JOIN ({_SCORED_USABLE_ROWS}) USING (label) GROUP BY label"""

SAVED_MODEL_CLASS_REPORT = f"""
SELECT * EXCLUDE (run_id)
FROM ({class_report_sql(f"SELECT 0 AS run_id, 'random_forest' AS model, * FROM ({_SCORED_USABLE_ROWS})")})"""

MODEL_CARD = f"""
SELECT 'random_forest' AS model_type, (SELECT count(*)::INTEGER FROM forest_trees) AS n_trees,
    (SELECT count(*)::INTEGER FROM scaler_params) AS n_features,
    (SELECT list(feature ORDER BY feature_index) FROM scaler_params) AS feature_names, {CLASS_LIST} AS classes,
    count(*) AS evaluated_rows, avg((label = prediction)::INTEGER) AS accuracy
FROM ({_SCORED_USABLE_ROWS})"""

SCORED_SIGNAL_FRAMES = f"""
    WITH framed AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id, [{FEATURE_COLUMNS}] AS v FROM ({SIGNAL_FEATURE_TABLE})
    ), complete AS (SELECT id, v FROM framed WHERE list_count(v) = 19)
    SELECT * FROM framed LEFT JOIN ({score_vectors_sql("complete")}) USING (id)"""

RECORDING_DIAGNOSES = f"""
WITH votes AS (
    SELECT source_file, label, prediction, count(*) AS n, sum(confidence) AS confidence
    FROM ({SCORED_SIGNAL_FRAMES}) WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS n_frames, first(prediction ORDER BY n DESC, prediction) AS verdict,
    max(n) / sum(n) AS verdict_share, sum(confidence) / sum(n) AS mean_confidence, label, verdict = label AS agrees
FROM votes GROUP BY source_file, label"""

FAULT_EPISODES = f"""
WITH ordered AS (
    SELECT *, count(*) FILTER (prediction = 'Normal') OVER history AS run, lead(measured_at) OVER history AS next_at
    FROM (SELECT DISTINCT request_id, sensor_id, measured_at FROM score_requests)
    JOIN ({REQUEST_SCORES}) USING (request_id)
    WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
    WINDOW history AS (PARTITION BY sensor_id ORDER BY measured_at, request_id)
), faults AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_id, run, prediction) AS votes
    FROM ordered WHERE prediction != 'Normal')
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY run) AS episode_no, min(measured_at) AS first_at,
    max(measured_at) AS last_at, last(next_at ORDER BY measured_at, request_id) AS cleared_at, count(*) AS n,
    first(prediction ORDER BY votes DESC, prediction) AS fault, avg(confidence) AS mean_confidence
FROM faults GROUP BY sensor_id, run"""
