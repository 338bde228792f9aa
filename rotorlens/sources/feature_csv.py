"""Read CSV exports of the feature table.

An export has a header and unquoted lines of `sample_id`, the 19 features, `label` and
`label_original`. Exports are read as text and split here, because Spark's CSV reader cannot
distinguish a malformed line, which is quarantined, from an invalid number, which becomes null.
"""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.arrays import build_double_schema
from rotorlens.functions.expressions import (
    decimal_or_null,
    parse_exprs,
    matches,
    text_literal,
)
from rotorlens.operators.joins import skew_aware_join
from rotorlens.sources.storage import require_path
from rotorlens.vocabulary import FEATURES, LABEL_COLUMNS
from rotorlens.workspace import checkpoint

RECORD_COLUMNS = ("sample_id", *FEATURES, *LABEL_COLUMNS)
RECORD_SCHEMA = f"sample_id bigint, {build_double_schema(FEATURES)}, label string, label_original string"

_IS_RECORD = matches("line", f"[0-9]{{1,18}}+(?:,[^,]*+){{{len(RECORD_COLUMNS) - 1}}}")
_LINE = r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(
        require_path(spark, folder, "the feature CSV exports"), lineSep="\n"
    )


def _with_file_row_index(
    scan_df: DataFrame, columns: list[str], index_column: str
) -> DataFrame:
    """Select `columns` from a file scan and add each row's 0-based index within its file.

    To avoid shuffling the rows, they are numbered within each file split and then offset by the
    row counts of the preceding splits.
    """
    split_keys = ["_file", "_split"]
    split_exprs = (
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
    )
    rows_df = checkpoint(
        scan_df.selectExpr(
            *columns, *split_exprs, "monotonically_increasing_id() AS _slot"
        )
    )
    offsets_df = (
        rows_df.groupBy(split_keys)
        .agg(*parse_exprs("count(*) AS size", "max(_slot) AS last_slot"))
        .selectExpr(
            *split_keys,
            "sum(size) OVER (PARTITION BY _file ORDER BY _split) - 1 - last_slot AS _shift",
        )
    )
    return (
        skew_aware_join(rows_df, offsets_df, split_keys)
        .selectExpr("*", f"_slot + _shift AS {index_column}")
        .drop(*split_keys, "_slot", "_shift")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports in a folder as one row per `line`. Large files are split across tasks."""
    return _scan(spark, folder).selectExpr(_LINE)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of exports with the `feature_lines` schema. `export_id` is the last number in the file name."""
    export_id_expr = (
        "try_cast(regexp_extract(_metadata.file_name, '([0-9]+)[^0-9]*$') AS bigint)"
    )
    missing_id_error_expr = "raise_error('The name of an export must hold its number: ' || _metadata.file_name)"
    columns = [
        f"coalesce({export_id_expr}, {missing_id_error_expr}) AS export_id",
        _LINE,
    ]
    return _with_file_row_index(_scan(spark, folder), columns, "line_no").select(
        "export_id", "line_no", "line"
    )


def records(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into typed columns, dropping non-record lines. Invalid numbers and empty labels become null."""
    return (
        lines_df.where(_IS_RECORD)
        .selectExpr("*", "split(line, ',') AS fields")
        .selectExpr(
            "* EXCEPT (line, fields)",
            "bigint(fields[0]) AS sample_id",
            *(
                f"{decimal_or_null(f'fields[{index}]')} AS {name}"
                for index, name in enumerate(FEATURES, 1)
            ),
            *(
                f"nullif(fields[{RECORD_COLUMNS.index(name)}], '') AS {name}"
                for name in LABEL_COLUMNS
            ),
        )
    )


def get_latest_records(lines_df: DataFrame) -> DataFrame:
    """Return the latest record for each sample, with its `export_id` and `line_no` as `origin`.

    The numbered lines are deduplicated first, so only the latest ones are parsed.
    """
    latest_df = (
        lines_df.where(_IS_RECORD)
        .groupBy(*parse_exprs("bigint(substring_index(line, ',', 1))"))
        .agg(
            *parse_exprs(
                "max(struct(struct(export_id, line_no) AS origin, line)) AS last"
            )
        )
    )
    return records(latest_df.select("last.*"))


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that are neither valid records nor headers, each with a rejection `reason`."""
    return lines_df.where(
        f"NOT {_IS_RECORD} AND line != {text_literal(','.join(RECORD_COLUMNS))}"
    ).selectExpr(
        "*",
        f"""CASE WHEN trim(line) = '' THEN 'blank'
                 WHEN size(split(line, ',')) != {len(RECORD_COLUMNS)} THEN 'wrong_field_count'
                 ELSE 'bad_sample_id' END AS reason""",
    )


def read_first_records(spark: SparkSession, folder: str, limit: int) -> DataFrame:
    """Read the first `limit` records from a folder of exports, ordered by file path and line."""
    position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS place"
    head_df = (
        _scan(spark, folder)
        .selectExpr(_LINE, position_expr)
        .where(_IS_RECORD)
        .orderBy("place")
        .limit(limit)
    )
    return records(head_df.drop("place"))
