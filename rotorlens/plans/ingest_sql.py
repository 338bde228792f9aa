"""DuckDB versions of the raw file queries that can be expressed in SQL."""

from rotorlens.plans.shared_sql import parse_decimal_sql, split_lines_sql

_CSV_FILES = f"""
    SELECT file_id, {split_lines_sql("try(decode(content))")} AS lines, string_split(lines[1], ',') AS header
    FROM raw_files WHERE ends_with(file_name, '.csv')"""

RAW_FILE_CENSUS = r"""
SELECT regexp_extract(file_name, '\.([^.]*)$', 1) AS extension, count(*) AS n_files,
    count(DISTINCT file_name) AS n_names, count(*) FILTER (octet_length(content) = 0) AS n_empty,
    sum(octet_length(content))::BIGINT AS total_bytes, max(octet_length(content)) AS max_bytes,
    max(delivered_at) AS last_delivered_at
FROM raw_files GROUP BY ALL"""

CSV_PREVIEWS = f"""
SELECT file_id, len(lines) > 0 AS readable, len(header)::INTEGER AS n_columns, header[1:10] AS first_columns,
    CASE WHEN readable THEN least(len(lines) - 1, 5)::INTEGER END AS preview_rows,
    CASE WHEN readable THEN lines[2:4] END AS first_lines
FROM ({_CSV_FILES})"""

CSV_COLUMN_TYPES = f"""
WITH named AS (
    SELECT *, unnest(range(1, len(header) + 1))::INTEGER AS column_no, unnest(header) AS column_name FROM ({_CSV_FILES})
), filled AS (
    SELECT *, list_filter(
        list_transform(lines[2:], lambda line: string_split(line, ',')[column_no]), lambda cell: cell != '') AS cells
    FROM named)
SELECT file_id, column_no, column_name, len(lines) - 1 - len(cells) AS n_missing,
    CASE WHEN len(lines) = 1 OR len(list_filter(cells, lambda cell: {parse_decimal_sql("cell")} IS NULL)) > 0 THEN 'object'
        WHEN n_missing = 0 AND NOT regexp_matches(array_to_string(cells, ''), '[.eE]') THEN 'int64'
        ELSE 'float64' END AS dtype,
    column_name IS NOT DISTINCT FROM list_filter(
        ['label', 'Label', 'fault', 'Fault', 'class', 'Class'], lambda name: name IN header)[1] AS is_label,
    dtype != 'object' AND NOT is_label AND column_name NOT IN ('label', 'label_original', 'fault') AS is_feature
FROM filled"""
