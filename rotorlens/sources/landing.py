"""Read files delivered to a landing folder into the `raw_files` schema.

Files are discovered recursively, and each file's id is a hash of its path. To supply its own ids, or
deliver the same name more than once, a producer stores a file as `<id>~<name>` with the name
percent-encoded; a name too long for the file system continues after `/~`.

A file that cannot be ingested has empty content and a `problem`: `hidden_name` if its name starts
with a dot or an underscore, which Spark does not read; `id_clash` if another file has the same id;
`withdrawn` if it was modified or deleted between listing and reading. Subfolders with hidden
names are producers' staging areas and are not scanned.
"""

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rotorlens.functions.clock import timestamp_to_ntz
from rotorlens.functions.expressions import text_literal
from rotorlens.operators.joins import skew_aware_join, merge_join
from rotorlens.operators.sizing import Measured, measure, create_small_dataframe
from rotorlens.session import clone_session
from rotorlens.sources.storage import (
    exists,
    list_input_files,
    literal_path,
    glob_files,
    qualify_path,
    require_path,
)

LISTING_SCHEMA = "uri string, modified_at timestamp_ntz, length bigint"

_NUMBERED_NAME_PATTERN = "^(-?[0-9]+)~(.*)$"
_VERSION_COLUMNS = ("uri", "modified_at", "length")


def _url_decode_expr(encoded_expr: str) -> str:
    return (
        f"coalesce(try_url_decode(replace({encoded_expr}, '+', '%2B')), {encoded_expr})"
    )


def _canonical_uri_expr(uri_expr: str) -> str:
    """Build SQL that normalizes a URI, since Spark reports the same file as both `file:/a` and `file:///a`."""
    return f"regexp_replace({uri_expr}, '^([^/]*)///', '$1/') AS uri"


def _with_file_identity(files_df: DataFrame, hash_columns: str = "uri") -> DataFrame:
    """Add `file_name` and `file_id`. The id is a hash of `hash_columns` unless the producer supplied one."""
    stored_name_expr = _url_decode_expr(
        "substring_index(replace(uri, '/~', ''), '/', -1)"
    )
    original_name_expr = _url_decode_expr(
        f"regexp_extract(stored_as, '{_NUMBERED_NAME_PATTERN}', 2)"
    )
    return (
        files_df.selectExpr("*", f"{stored_name_expr} AS stored_as")
        .selectExpr(
            "*",
            f"try_cast(regexp_extract(stored_as, '{_NUMBERED_NAME_PATTERN}', 1) AS bigint) AS own_id",
        )
        .selectExpr(
            "* EXCEPT (stored_as, own_id)",
            f"coalesce(own_id, xxhash64({hash_columns})) AS file_id",
            f"if(own_id IS NULL, stored_as, {original_name_expr}) AS file_name",
        )
    )


def _create_file_reader(spark: SparkSession) -> DataFrameReader:
    """Create a recursive binary file reader tuned for many small files.

    By default Spark starts one read task per 32 files, however small, and one listing task per file.
    """
    spark_conf = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return (
        clone_session(spark, spark_conf)
        .read.format("binaryFile")
        .option("recursiveFileLookup", True)
    )


def _select_file_columns(scan_df: DataFrame) -> DataFrame:
    modified_at_expr = f"{timestamp_to_ntz('modificationTime')} AS modified_at"
    return scan_df.selectExpr(
        _canonical_uri_expr("_metadata.file_path"),
        modified_at_expr,
        "length",
        "content",
    )


def _read_hidden_files(
    spark: SparkSession, folder: str, pattern: str, max_depth: int
) -> DataFrame:
    """List hidden files down to one level below the deepest visible file. Only matching paths are fetched."""
    folder_globs = (
        literal_path(folder) + "/[!_.]*" * depth for depth in range(max_depth + 1)
    )
    uris = [
        (uri,)
        for folder_glob in folder_globs
        for uri in glob_files(spark, f"{folder_glob}/[_.]{pattern}")
    ]
    return create_small_dataframe(spark, uris, "uri string").selectExpr(
        _canonical_uri_expr("uri"), "'hidden_name' AS problem"
    )


def _list_files(
    scan_df: DataFrame, folder: str, hidden_pattern: str, hash_columns: str
) -> DataFrame:
    """List all files without their content.

    Spark lists zero-byte files but returns no rows for them, so their `modified_at` and `length` are null.
    """
    spark = scan_df.sparkSession
    uris_df = list_input_files(scan_df).selectExpr(_canonical_uri_expr("uri"))
    max_uri_depth = uris_df.selectExpr(
        "coalesce(max(regexp_count(uri, '/')), 0)"
    ).first()[0]
    max_depth = max(max_uri_depth - qualify_path(spark, folder).count("/"), 1)
    visible_df = merge_join(
        uris_df, _select_file_columns(scan_df).drop("content"), ["uri"], "left"
    )
    files_df = visible_df.unionByName(
        _read_hidden_files(spark, folder, hidden_pattern, max_depth),
        allowMissingColumns=True,
    )
    problem_expr = "coalesce(problem, if(count(*) OVER (PARTITION BY file_id) > 1, 'id_clash', null)) AS problem"
    return _with_file_identity(files_df, hash_columns).selectExpr(
        "* EXCEPT (problem)", problem_expr
    )


def _with_empty_content(listing_df: DataFrame) -> DataFrame:
    return listing_df.selectExpr(
        "file_id", "file_name", "delivered_at", "X'' AS content", "problem"
    )


def _scan_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return _create_file_reader(spark).load(
        require_path(spark, folder, "the landing folder"), pathGlobFilter=pattern
    )


def read_deliveries(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read every file in the folder whose name matches the glob `pattern`, including zero-byte files."""
    scan_df = _scan_folder(spark, folder, pattern)
    unreadable = measure(
        _list_files(scan_df, folder, pattern, "uri").where(
            "length IS NULL OR problem IS NOT NULL"
        )
    )
    valid_df = skew_aware_join(
        _with_file_identity(_select_file_columns(scan_df)),
        unreadable,
        ["uri"],
        "left_anti",
        hot_keys=False,
    )
    placeholders_df = _with_empty_content(
        unreadable.table.withColumnRenamed("modified_at", "delivered_at")
    )
    columns = (
        "file_id",
        "file_name",
        "modified_at AS delivered_at",
        "content",
        "string(null) AS problem",
    )
    return valid_df.selectExpr(*columns).unionByName(placeholders_df)


def list_versions(
    spark: SparkSession, folder: str, pattern: str, hidden_pattern: str
) -> DataFrame:
    """List the `LISTING_SCHEMA` columns, name, id and problem of each file.

    An overwritten file gets a new id unless its name specifies one.
    """
    return _list_files(
        _scan_folder(spark, folder, pattern),
        folder,
        hidden_pattern,
        ", ".join(_VERSION_COLUMNS),
    )


def _load(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_small_dataframe(spark, [], f"{LISTING_SCHEMA}, content binary")
    try:
        return _select_file_columns(
            _create_file_reader(spark).load(list(map(literal_path, paths)))
        )
    except AnalysisException:
        existing_paths = [path for path in paths if exists(spark, path)]
        if existing_paths == paths:
            raise
        return _load(spark, existing_paths)


def fetch_versions(versions: Measured) -> DataFrame:
    """Read only the files in `versions`, a bounded batch of `list_versions` rows with a `delivered_at` column."""
    listing_df = versions.table
    is_readable = "length IS NOT NULL AND problem IS NULL"
    paths = [
        unquote(row.uri)
        for row in listing_df.where(is_readable).select("uri").collect()
    ]
    files_df = _load(listing_df.sparkSession, paths)
    unchanged_df = skew_aware_join(files_df, versions, _VERSION_COLUMNS, hot_keys=False)
    valid_df = unchanged_df.select(
        "file_id", "file_name", "delivered_at", "content", "problem"
    )
    unmatched_df = merge_join(
        listing_df, files_df.select(*_VERSION_COLUMNS), _VERSION_COLUMNS, "left_anti"
    )
    flagged_df = unmatched_df.selectExpr(
        "* EXCEPT (problem)", f"if({is_readable}, 'withdrawn', problem) AS problem"
    )
    return valid_df.unionByName(_with_empty_content(flagged_df))


def filter_by_extension(files_df: DataFrame, *extensions: str) -> DataFrame:
    """Return the files whose name ends with one of the `extensions` (case-sensitive)."""
    return files_df.where(
        " OR ".join(
            f"endswith(file_name, {text_literal(extension)})"
            for extension in extensions
        )
    )
