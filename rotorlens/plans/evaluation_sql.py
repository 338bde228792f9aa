"""DuckDB reference queries for evaluating past predictions."""

_LOGGED_PAIRS = """
    SELECT run_id, model, label, prediction FROM (SELECT DISTINCT * FROM past_predictions)
    JOIN feature_rows USING (sample_id) WHERE prediction IS NOT NULL AND label IS NOT NULL"""

_PER_CLASS = """
names AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id, model ORDER BY name) - 1)::INTEGER AS place
    FROM (SELECT run_id, model, label AS name FROM pairs UNION SELECT run_id, model, prediction FROM pairs)
), classes AS (
    SELECT run_id, model, name, count(*) FILTER (label = name AND prediction = name) AS correct,
        count(*) FILTER (label = name) AS support,
        coalesce(correct / nullif(count(*) FILTER (prediction = name), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM names JOIN pairs USING (run_id, model) GROUP BY run_id, model, name)"""

_CLASSES = f"WITH pairs AS ({_LOGGED_PAIRS}), {_PER_CLASS}"

EVALUATION_METRICS = f"""{_CLASSES}
SELECT run_id, model, sum(support)::BIGINT AS n, sum(correct) / sum(support) AS accuracy,
    weighted_avg(p, support) AS precision, weighted_avg(r, support) AS recall, weighted_avg(f, support) AS f1
FROM classes GROUP BY run_id, model"""


def class_report_sql(pairs_sql: str) -> str:
    """Build the classification report query for a relation with `run_id`, `model`, `label` and `prediction`."""
    return f"""
WITH pairs AS MATERIALIZED ({pairs_sql}), {_PER_CLASS}
SELECT run_id, model, false AS is_average, name AS label, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT run_id, model, true, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY run_id, model
UNION ALL
SELECT run_id, model, true, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, model"""


CLASS_REPORT = class_report_sql(_LOGGED_PAIRS)

CONFUSION_MATRIX = f"""{_CLASSES}
SELECT * EXCLUDE (n), coalesce(n, 0) AS n FROM (
    SELECT run_id, model, a.name AS label, b.name AS prediction, a.place AS label_index, b.place AS prediction_index
    FROM names a JOIN names b USING (run_id, model))
LEFT JOIN (SELECT *, count(*) AS n FROM pairs GROUP BY ALL) USING (run_id, model, label, prediction)"""

MODEL_LEADERBOARD = f"""
SELECT run_id, model, accuracy, f1,
    (row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC,
        list_position(['logistic_regression', 'random_forest', 'boosted_trees', 'svm'], model) NULLS LAST,
        model))::INTEGER AS place,
    place = 1 AS is_best, max(accuracy) OVER (PARTITION BY run_id) - accuracy AS gap
FROM ({EVALUATION_METRICS})"""
