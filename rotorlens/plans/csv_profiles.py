"""Exploratory data profiling for many CSV files at once, each with its own schema.

Files are exploded into cells keyed by file and column, so each report is one aggregation over all
files. This avoids looping over files or processing a large file in a single task. Quartiles are
computed by sorting each column as an array for short files, and from histograms for long files.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.expressions import (
    decimal_or_null,
    parse_exprs,
    percent,
    text_literal,
)
from rotorlens.operators import profile
from rotorlens.operators.classes import IMBALANCE_THRESHOLD
from rotorlens.operators.correlation import (
    HIGH_CORRELATION_THRESHOLD,
    compute_correlations_by_table,
)
from rotorlens.operators.joins import skew_aware_join, merge_join
from rotorlens.operators.quantiles import (
    FENCE_EXPRS,
    QUARTILES,
    exact_quantiles,
    explode_with_quartiles,
)
from rotorlens.sources.csv_files import ENDING, parse_csv_chunks
from rotorlens.sources.landing import read_deliveries, filter_by_extension
from rotorlens.sources.storage import report, write_table
from rotorlens.sources.tables import read_table
from rotorlens.workspace import checkpoint, unique_run_path, run_concurrently

_FILE_KEYS = ("source", "file_id")
_COLUMN_KEYS = (*_FILE_KEYS, "column_no")
_FILE_WINDOW = f"PARTITION BY {', '.join(_FILE_KEYS)}"
_PREVIEW_ROWS = 5
_MAX_OUTLIER_COLUMNS = 10
# Each column of a short file takes at most 128 KiB when collected into a single row.
_IS_SHORT = f"n_rows <= {1 << 14}"
_LABEL_TEMPLATE = "nullif(try_element_at({}, label_no), '')"
_DIGEST_COLUMNS = (
    *(
        *_COLUMN_KEYS,
        "column_name",
        "dtype",
        "n",
        "n_missing",
        "is_label",
        "n_classes",
        "imbalance",
    ),
    *(
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        "outliers",
        "tallest_bin",
        "strong_partners",
    ),
)


def _infer_column_types(pieces: DataFrame) -> DataFrame:
    """Infer each column's type and count its present and missing values. Absent trailing fields count as missing."""
    cells = pieces.selectExpr(
        *_FILE_KEYS, "size(header) AS width", "explode(rows) AS row"
    ).selectExpr(*_FILE_KEYS, "posexplode(slice(row, 1, width)) AS (place, cell)")
    non_empty_stats = (
        cells.where("cell != ''")
        .groupBy(*parse_exprs(*_FILE_KEYS, "place + 1 AS column_no"))
        .agg(
            *parse_exprs(
                "count(*) AS n",
                f"any({decimal_or_null('cell')} IS NULL) AS has_text",
                "any(cell RLIKE '[.eE]') AS has_fraction",
            )
        )
    )
    header_columns = (
        pieces.groupBy(*_FILE_KEYS, "header", "label_no")
        .agg(*parse_exprs("sum(size(rows)) AS n_rows"))
        .selectExpr("*", "posexplode(header) AS (place, column_name)")
        .selectExpr(
            *_FILE_KEYS,
            "place + 1 AS column_no",
            "column_name",
            "n_rows",
            "place + 1 <=> label_no AS is_label",
        )
    )
    return (
        merge_join(header_columns, non_empty_stats, _COLUMN_KEYS, "left")
        .fillna({"n": 0})
        .selectExpr(
            "* EXCEPT (has_text, has_fraction)",
            "if(has_text OR n_rows = 0, 'object', if(has_fraction OR n < n_rows, 'float64', 'int64')) AS dtype",
            "n_rows - n AS n_missing",
            f"{percent('(n_rows - n)', 'n_rows')} AS missing_pct",
        )
    )


def _build_numeric_blocks(pieces: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each chunk's `labels`, `matrix` of `numeric` columns, file-level `n_rows` and `is_whole_file` flag."""
    file_metadata = columns.groupBy(*_FILE_KEYS).agg(
        *parse_exprs(
            "sort_array(collect_list(column_no) FILTER (WHERE dtype != 'object')) AS numeric",
            # Files that share an id are profiled as one, even if their headers differ.
            "sum(n_rows) FILTER (WHERE column_no = 1) AS n_rows",
        )
    )
    numeric_row_expr = (
        "transform(numeric, number -> try_cast(try_element_at(row, number) AS double))"
    )
    return skew_aware_join(
        pieces, file_metadata.where("size(numeric) > 0"), _FILE_KEYS
    ).selectExpr(
        *(*_FILE_KEYS, "numeric", "n_rows"),
        "size(rows) = n_rows AS is_whole_file",
        f"transform(rows, row -> {_LABEL_TEMPLATE.format('row')}) AS labels",
        f"transform(rows, row -> {numeric_row_expr}) AS matrix",
    )


def _collect_column_values(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect a `values` array per column, or per column and class. Only multi-chunk files are shuffled."""
    values_expr = "array_compact(transform(matrix, row -> row[place]))"
    transpose_expr = f"transform(numeric, (column_no, place) -> struct(column_no, {values_expr} AS values))"
    chunk_values = blocks.selectExpr("*", f"inline({transpose_expr})")
    merged_values = (
        chunk_values.where("NOT is_whole_file")
        .groupBy(*keys)
        .agg(*parse_exprs("flatten(collect_list(values)) AS values"))
    )
    return (
        chunk_values.where("is_whole_file").select(*keys, "values").union(merged_values)
    )


def _write_file_summaries(pieces: DataFrame, output: str) -> None:
    """Write each file's shape and status, and a preview of its first and last rows."""
    status_expr = """CASE WHEN problem IS NOT NULL THEN problem
                     WHEN NOT is_text THEN 'unreadable'
                     WHEN header IS NULL THEN 'empty'
                     WHEN label_no IS NULL THEN 'unlabelled' ELSE 'labelled' END AS status"""
    chunks_by_file = pieces.groupBy(
        *parse_exprs(
            *_FILE_KEYS,
            "file_name",
            status_expr,
            "coalesce(array_size(header), 0) AS n_columns",
        )
    )
    files = write_table(
        chunks_by_file.agg(*parse_exprs("sum(size(rows)) AS n_rows")), f"{output}/files"
    )
    rows = skew_aware_join(
        pieces, files.select(*_FILE_KEYS, "n_rows"), _FILE_KEYS
    ).selectExpr("*", "posexplode(rows) AS (place, fields)")
    preview_rows = rows.where(
        f"first + place NOT BETWEEN {_PREVIEW_ROWS} AND n_rows - {_PREVIEW_ROWS + 1}"
    )
    write_table(
        preview_rows.selectExpr(*_FILE_KEYS, "first + place + 1 AS row_no", "fields"),
        f"{output}/head_tail",
    )
    report(
        pieces.sparkSession,
        output,
        files=dict(sorted(files.groupBy("status").count().collect())),
    )


def _write_class_distributions(
    pieces: DataFrame, columns: DataFrame, output: str
) -> DataFrame:
    """Write class counts and percentages, then write and return each label column's number of classes and imbalance ratio."""
    labels = pieces.selectExpr(
        *_FILE_KEYS,
        f"explode(transform(rows, row -> {_LABEL_TEMPLATE.format('row')})) AS label",
    )
    label_columns = columns.where("is_label").select(*_COLUMN_KEYS, "n_rows")
    class_counts = (
        labels.where("label IS NOT NULL")
        .groupBy(*_FILE_KEYS, "label")
        .agg(*parse_exprs("count(*) AS n"))
    )
    distribution = skew_aware_join(class_counts, label_columns, _FILE_KEYS).selectExpr(
        *class_counts.columns, f"{percent('n', 'n_rows')} AS pct"
    )
    classes_by_file = write_table(distribution, f"{output}/class_distribution").groupBy(
        *_FILE_KEYS
    )
    imbalance_ratios = classes_by_file.agg(
        *parse_exprs("count(*) AS n_classes", "max(n) / min(n) AS imbalance")
    )
    label_stats = merge_join(
        label_columns, imbalance_ratios, _FILE_KEYS, "left"
    ).fillna({"n_classes": 0})
    flagged = label_stats.selectExpr(
        "* EXCEPT (n_rows)", f"imbalance > {IMBALANCE_THRESHOLD}D AS imbalanced"
    )
    return write_table(flagged, f"{output}/class_imbalance")


def _write_distributions(
    long_values: DataFrame, short_blocks: DataFrame, columns: DataFrame, output: str
) -> DataFrame:
    """Write summary statistics, histograms and each file's top columns by outlier count. Return per-column statistics."""
    min_max = long_values.groupBy(*_COLUMN_KEYS).agg(
        *parse_exprs("min(value) AS min", "max(value) AS max")
    )
    quartiles = exact_quantiles(long_values, _COLUMN_KEYS).drop("n")
    long_with_quartiles = skew_aware_join(
        long_values.select(*_COLUMN_KEYS, "value"),
        merge_join(min_max, quartiles, _COLUMN_KEYS),
        _COLUMN_KEYS,
    )
    short_with_quartiles = explode_with_quartiles(
        _collect_column_values(short_blocks, _COLUMN_KEYS)
    ).drop("n")
    # One counter per bin lets each column shuffle as a single row and avoids a join to fill in empty bins.
    bin_counts_expr = ", ".join(
        f"count_if(bin = {bin_index})" for bin_index in range(profile.HISTOGRAM_BINS)
    )
    outlier_count_expr = "count_if(value < low_fence OR value > high_fence) AS outliers"
    column_stats = checkpoint(
        long_with_quartiles.unionByName(short_with_quartiles)
        .selectExpr("*", *profile.HISTOGRAM_BOUNDS, *FENCE_EXPRS)
        .selectExpr("*", profile.bin_index_expr())
        .groupBy(*_COLUMN_KEYS, *QUARTILES)
        .agg(
            *parse_exprs(
                *profile.SUMMARY_AGGREGATES,
                f"array({bin_counts_expr}) AS counts",
                outlier_count_expr,
            )
        )
    )
    write_table(
        column_stats.select(
            *_COLUMN_KEYS, "n", "mean", "std", "min", "max", *QUARTILES
        ),
        f"{output}/statistics",
    )
    bins = column_stats.selectExpr(
        *_COLUMN_KEYS, *profile.HISTOGRAM_BOUNDS, "posexplode(counts) AS (bin, n)"
    )
    write_table(
        bins.selectExpr(*_COLUMN_KEYS, "bin", *profile.bin_edge_exprs(), "n"),
        f"{output}/histograms",
    )
    column_summaries = column_stats.selectExpr(
        "* EXCEPT (n, counts)", "array_max(counts) AS tallest_bin"
    )
    ranked = merge_join(column_summaries, columns, _COLUMN_KEYS).selectExpr(
        *(*_COLUMN_KEYS, "column_name", "outliers"),
        f"{percent('outliers', 'n_rows')} AS pct",
        f"row_number() OVER ({_FILE_WINDOW} ORDER BY outliers DESC, column_no) AS place",
    )
    write_table(
        ranked.where(f"place <= {_MAX_OUTLIER_COLUMNS}"), f"{output}/top_outliers"
    )
    return column_summaries


def _write_box_statistics(
    long_values: DataFrame, short_blocks: DataFrame, output: str
) -> None:
    keys = [*_COLUMN_KEYS, "label"]
    n_leading = len(profile.LEADING_FEATURES)
    leading_values = long_values.where(f"place < {n_leading} AND label IS NOT NULL")
    class_block_expr = "struct(label, filter(matrix, (row, row_no) -> labels[row_no] = label) AS matrix)"
    class_blocks = short_blocks.selectExpr(
        "* EXCEPT (numeric, matrix)",
        f"slice(numeric, 1, {n_leading}) AS numeric",
        f"inline(transform(array_distinct(array_compact(labels)), label -> {class_block_expr}))",
    )
    write_table(
        profile.compute_box_statistics(
            leading_values, keys, _collect_column_values(class_blocks, keys)
        ),
        f"{output}/box_statistics",
    )


def _write_correlations(blocks: DataFrame, output: str) -> DataFrame:
    """Write each file's correlation matrix and highly correlated pairs. Return the number of such pairs per column."""
    matrix_entries = compute_correlations_by_table(blocks, [*_FILE_KEYS, "numeric"])
    correlations = matrix_entries.selectExpr(
        *_FILE_KEYS,
        "numeric[place_a] AS column_no",
        "numeric[place_b] AS partner_no",
        "n",
        "r",
    )
    high_correlations = write_table(correlations, f"{output}/correlations").where(
        f"abs(r) > {HIGH_CORRELATION_THRESHOLD}D"
    )
    write_table(
        high_correlations.where("column_no < partner_no"), f"{output}/high_correlations"
    )
    return (
        high_correlations.where("column_no != partner_no")
        .groupBy(*_COLUMN_KEYS)
        .agg(*parse_exprs("int(count(*)) AS strong_partners"))
    )


def write_csv_profiles(files: DataFrame, output: str) -> DataFrame:
    """Write the report tables for delivered files with a `source` column, and return a summary per file and column."""
    chunks = checkpoint(
        parse_csv_chunks(files.select(*_FILE_KEYS, "file_name", "problem", "content"))
    )
    columns = write_table(_infer_column_types(chunks), f"{output}/columns")
    blocks = checkpoint(_build_numeric_blocks(chunks, columns))
    short_blocks = blocks.where(_IS_SHORT)
    long_values = (
        blocks.where(f"NOT {_IS_SHORT}")
        .selectExpr(
            *_FILE_KEYS,
            "numeric",
            "inline(arrays_zip(labels, matrix)) AS (label, numbers)",
        )
        .selectExpr("*", "posexplode(numbers) AS (place, value)")
        .selectExpr(
            *_FILE_KEYS, "numeric[place] AS column_no", "place", "label", "value"
        )
        .where("value IS NOT NULL")
    )
    *column_reports, _, _ = run_concurrently(
        files.sparkSession,
        partial(_write_distributions, long_values, short_blocks, columns, output),
        partial(_write_correlations, blocks, output),
        partial(_write_class_distributions, chunks, columns, output),
        partial(_write_box_statistics, long_values, short_blocks, output),
        partial(_write_file_summaries, chunks, output),
    )
    joined = reduce(
        partial(merge_join, keys=_COLUMN_KEYS, how="left"), column_reports, columns
    )
    count_exprs = {
        name: f"if(dtype = 'object', null, coalesce({name}, 0)) AS {name}"
        for name in _DIGEST_COLUMNS[-3:]
    }
    return write_table(
        joined.selectExpr(*(count_exprs.get(name, name) for name in _DIGEST_COLUMNS)),
        f"{output}/digest",
    )


def profile_csv_files_job(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Profile a CSV file, or each CSV file in a directory, detecting the label column by name and numeric columns by type."""
    files = read_deliveries(spark, landing, f"*{ENDING}")
    return write_csv_profiles(
        files.selectExpr("*", f"{text_literal(landing)} AS source"), output
    )


def profile_csv_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delivered CSV file and every machine's feature file, returning one row per column."""
    tables = (
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS source", "file_id", "file_name", "content"
        )
        for name in ("raw_files", "feature_csvs")
    )
    files = filter_by_extension(
        reduce(DataFrame.unionByName, tables), ENDING
    ).selectExpr("*", "string(null) AS problem")
    return write_csv_profiles(files, unique_run_path(spark, "profile_csv_file"))
