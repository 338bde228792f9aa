"""Parsing and validation of CSV files uploaded for scoring: a header, then one line of 19 numbers per frame."""

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import (
    DECIMAL_PATTERN,
    parse_exprs,
    matches,
    chunk_array,
    split_lines,
    text_literal,
)
from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.sizing import measure
from rotorlens.vocabulary import FEATURES
from rotorlens.workspace import checkpoint

_NUMERIC_LINE_PATTERN = (
    f"{DECIMAL_PATTERN}(?:,{DECIMAL_PATTERN}){{{len(FEATURES) - 1}}}"
)
_LINES_PER_CHUNK = 256


def _parse_chunks(uploads: DataFrame) -> DataFrame:
    """Parse data lines into chunks of `vectors` starting at line `first`, so large files are parsed in parallel."""
    vector_expr = f"if({matches('line', _NUMERIC_LINE_PATTERN)}, CAST(split(line, ',') AS array<double>), null)"
    chunks = uploads.selectExpr(
        "* EXCEPT (body)", f"{split_lines('body')} AS lines"
    ).selectExpr(
        "* EXCEPT (lines)",
        "coalesce(array_size(split(get(lines, 0), ',')), 0) AS n_columns",
        f"get(lines, 0) <=> {text_literal(','.join(FEATURES))} AS header_matches",
        f"{chunk_array('lines', 1, _LINES_PER_CHUNK)} AS pieces",
    )
    return (
        chunks.selectExpr("* EXCEPT (pieces)", "inline_outer(pieces)")
        .repartition("upload_id", "first")
        .selectExpr(
            "* EXCEPT (piece)", f"transform(piece, line -> {vector_expr}) AS vectors"
        )
    )


def _aggregate_upload_status(chunks: DataFrame) -> DataFrame:
    is_invalid = "vector IS NULL OR greatest(array_max(vector), -array_min(vector)) = double('inf')"
    count_exprs = (
        "sum(size(vectors)) AS n_rows",
        f"sum(size(filter(vectors, vector -> {is_invalid}))) AS n_bad_rows",
    )
    return (
        chunks.groupBy(
            *(name for name in chunks.columns if name not in ("first", "vectors"))
        )
        .agg(*parse_exprs(*count_exprs))
        .selectExpr(
            "* EXCEPT (header_matches)",
            "header_matches",
            f"""CASE WHEN n_rows = 0 THEN 'empty'
                     WHEN n_columns != {len(FEATURES)} THEN 'wrong_count'
                     WHEN n_bad_rows > 0 THEN 'bad_rows'
                     ELSE 'success' END AS status""",
        )
    )


def upload_verdicts(uploads: DataFrame) -> DataFrame:
    """Validate each upload, replacing its `body` with row and column counts and a `status`.

    A single invalid line rejects the whole file. Features are read by position, so a
    header mismatch is flagged but does not cause rejection.
    """
    return _aggregate_upload_status(_parse_chunks(uploads))


def parse_upload_lines(uploads: DataFrame) -> DataFrame:
    """Return one feature row per data line of each accepted upload, and a single `status` row per rejected upload."""
    chunks = checkpoint(_parse_chunks(uploads))
    passthrough_columns = [name for name in uploads.columns if name != "body"]
    rejected = measure(
        _aggregate_upload_status(chunks)
        .where("status != 'success'")
        .select(*passthrough_columns, "status")
    )
    accepted = (
        skew_aware_join(chunks, rejected, ["upload_id"], "left_anti")
        .selectExpr(
            *passthrough_columns, "first", "posexplode(vectors) AS (place, vector)"
        )
        .selectExpr(
            *passthrough_columns,
            "'success' AS status",
            "bigint(first + place) AS row_index",
            *(f"vector[{index}] AS {name}" for index, name in enumerate(FEATURES)),
        )
    )
    return accepted.unionByName(rejected.table, allowMissingColumns=True)
