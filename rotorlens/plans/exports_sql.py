"""DuckDB SQL for the CSV load, export and merge."""

from rotorlens.plans.shared_sql import (
    FEATURE_COLUMNS,
    parse_decimal_sql,
    render_for_each,
    finite_or_null_sql,
)

LOADED_RECORDS = f"""
SELECT *, {render_for_each('("{name}" IS NULL)::INTEGER', between=" + ")} AS n_missing FROM (
    SELECT export_id, line_no, TRY_CAST(fields[1] AS BIGINT) AS sample_id,
        {render_for_each(parse_decimal_sql("fields[{index} + 2]") + ' AS "{name}"')},
        nullif(fields[21], '') AS label, nullif(fields[22], '') AS label_original
    FROM (SELECT *, string_split(line, ',') AS fields FROM feature_lines)
    WHERE len(fields) = 22 AND regexp_full_match(fields[1], '[0-9]{{1,18}}'))"""

EXPORTED_FEATURES = f"""
SELECT sample_id, {render_for_each('CASE WHEN NOT isnan("{name}") THEN "{name}" END AS "{name}"')},
    nullif(label, '') AS label, nullif(label_original, '') AS label_original
FROM feature_rows"""

MERGED_FEATURE_TABLE = f"""
WITH winners AS (
    SELECT * FROM ({LOADED_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY export_id DESC, line_no DESC) = 1)
SELECT sample_id, {FEATURE_COLUMNS}, label, label_original, source_file, coalesce(outcome, 'inserted') AS outcome
FROM winners LEFT JOIN (SELECT sample_id, source_file, 'updated' AS outcome FROM feature_rows) USING (sample_id)
UNION ALL
SELECT sample_id, {render_for_each(finite_or_null_sql('"{name}"'))}, label, label_original, source_file, 'kept'
FROM feature_rows ANTI JOIN winners USING (sample_id)"""
