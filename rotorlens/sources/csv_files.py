"""CSV files of unknown layout, as they turn up in a landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import (
    decimal_or_null,
    parse_exprs,
    evaluate_once,
    chunk_array,
    string_array,
    split_lines,
    text_literal,
)
from rotorlens.sources.landing import filter_by_extension

ENDING = ".csv"

# Candidate label column names in priority order, and columns that are never features.
LABEL_CANDIDATES = ("label", "Label", "fault", "Fault", "class", "Class")
NON_FEATURE_COLUMNS = ("label", "label_original", "fault")

# Candidate label column names used when profiling a file, in priority order.
PROFILE_LABEL_CANDIDATES = ("label", "Label", "class", "fault")

# RFC 4180: a quoted field runs to its closing quote, and embedded quotes are escaped by doubling.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_RECORDS_PER_CHUNK = 1024


def _first_matching_column_expr(candidates: Sequence[str], header_expr: str) -> str:
    return f"get(filter({string_array(candidates)}, name -> array_contains({header_expr}, name)), 0)"


def _split_file_lines(files_df: DataFrame) -> DataFrame:
    """Split each file into `lines` and `header` fields. Empty or invalid UTF-8 files have no lines and a null header."""
    return (
        filter_by_extension(files_df, ENDING)
        .selectExpr(
            "file_id", f"{split_lines('try_validate_utf8(string(content))')} AS lines"
        )
        .selectExpr("*", "split(get(lines, 0), ',') AS header")
    )


def csv_previews(files_df: DataFrame) -> DataFrame:
    """Return a preview of each CSV file: a readable flag, the first ten column names and the first three data lines."""
    return _split_file_lines(files_df).selectExpr(
        "file_id",
        "header IS NOT NULL AS readable",
        "array_size(header) AS n_columns",
        "slice(header, 1, 10) AS first_columns",
        "if(header IS NULL, null, least(size(lines) - 1, 5)) AS preview_rows",
        "if(header IS NULL, null, slice(lines, 2, 3)) AS first_lines",
    )


def profile_csv_columns(files_df: DataFrame) -> DataFrame:
    """Return the missing value count, inferred type and label/feature flags for each column of each CSV file."""
    label_name_expr = _first_matching_column_expr(LABEL_CANDIDATES, "header")
    has_value = "line_no > 0 AND cell != ''"
    return (
        _split_file_lines(files_df)
        .selectExpr(
            "*", f"{label_name_expr} AS label_name", "size(lines) - 1 AS n_rows"
        )
        .selectExpr("*", "posexplode_outer(lines) AS (line_no, line)")
        .selectExpr(
            "*",
            "posexplode(slice(split(line, ','), 1, array_size(header))) AS (place, cell)",
        )
        .selectExpr("*", "place + 1 AS column_no", "header[place] AS column_name")
        .groupBy("file_id", "column_no", "column_name", "label_name", "n_rows")
        .agg(
            *parse_exprs(
                f"n_rows - count_if({has_value}) AS n_missing",
                f"n_rows = 0 OR any({has_value} AND {decimal_or_null('cell')} IS NULL) AS is_text",
                f"any({has_value} AND cell RLIKE '[.eE]') AS has_fraction",
                "column_name <=> label_name AS is_label",
            )
        )
        .selectExpr(
            "file_id",
            "column_no",
            "column_name",
            "n_missing",
            "if(is_text, 'object', if(has_fraction OR n_missing > 0, 'float64', 'int64')) AS dtype",
            "is_label",
            f"NOT (is_text OR is_label OR array_contains({string_array(NON_FEATURE_COLUMNS)}, column_name)) AS is_feature",
        )
    )


def _fields(record_expr: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most records have no quotes and use a much faster plain split."""
    stripped_expr = (
        f"regexp_replace(field, {text_literal(f'^{_QUOTED_PATTERN}')}, '$1')"
    )
    unquoted_expr = (
        f"""if(startswith(field, '"'), replace({stripped_expr}, '""', '"'), field)"""
    )
    raw_fields_expr = f"regexp_extract_all(',' || {record_expr}, {text_literal(f',({_FIELD_PATTERN})')})"
    return f"""if(contains({record_expr}, '"'), transform({raw_fields_expr}, field -> {unquoted_expr}), split({record_expr}, ','))"""


def parse_csv_chunks(files_df: DataFrame) -> DataFrame:
    """Parse each file's `content` into a `header` and chunks of data `rows`, each starting at row offset `first`.

    Quoting is honoured and empty lines are skipped. Chunks are repartitioned to spread large files across tasks.
    Every file has a chunk with `first` 0; its header is null if the file is empty or not `is_text`.
    `label_no` is the 1-based position of the label column.
    """
    records_expr = f"array_remove(regexp_extract_all(coalesce(text, ''), {text_literal(_RECORD_PATTERN)}), '')"
    label_no_expr = f"int(array_position(header, {_first_matching_column_expr(PROFILE_LABEL_CANDIDATES, 'header')})) AS label_no"
    return (
        files_df.selectExpr(
            "* EXCEPT (content)", "try_validate_utf8(string(content)) AS text"
        )
        .selectExpr(
            "* EXCEPT (text)",
            "text IS NOT NULL AS is_text",
            f"{evaluate_once(records_expr)} AS records",
        )
        .selectExpr("*", f"{evaluate_once(_fields('get(records, 0)'))} AS header")
        .selectExpr(
            "* EXCEPT (records)",
            label_no_expr,
            f"{chunk_array('records', 1, _RECORDS_PER_CHUNK)} AS pieces",
        )
        .selectExpr("* EXCEPT (pieces)", "inline_outer(pieces)")
        .repartition("file_id", "first")
        .selectExpr(
            "* EXCEPT (piece)",
            f"transform(piece, record -> {_fields('record')}) AS rows",
        )
    )
