"""Utilities for writing tables and reports to any file system that Spark supports.

This module never deletes data. An existing output stays readable until its replacement
is fully written and is then moved to a sibling `_replaced` directory, which Spark's
readers ignore and storage retention policies can clean up.
"""

import json
import logging
import posixpath
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rotorlens.errors import MissingInputError, StorageError

logger = logging.getLogger("rotorlens")

# RFC 4180 quoting without whitespace trimming, so that any string round-trips unchanged.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Some clusters disable the `_SUCCESS` marker, but it is needed to distinguish complete writes from interrupted ones.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_java_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` if it exists; otherwise raise a `MissingInputError` describing the expected input."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}.")
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names matching a glob pattern in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default scheme and working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs of the files matching a glob pattern, including those that Spark's readers skip."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toUri().toString()
        for status in fs.globStatus(hadoop_path) or []
        if status.isFile()
    ]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a DataFrame, reusing Spark's file listing without leaving the JVM."""
    spark = df.sparkSession
    uris = _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(df._jdf.inputFiles())
    listing = spark._jsparkSession.createDataset(
        uris, _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, destination = _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination):
        raise StorageError(f"Could not move {source} to {target}.")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a path to write to: `path` itself if it is unused, otherwise a staging path that replaces it on success."""
    if not exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    versioned_name = (
        f"{name}.{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}.{uuid.uuid4().hex[:8]}"
    )
    staging_path = posixpath.join(parent, "_incoming", versioned_name)
    yield staging_path
    _move(spark, path, posixpath.join(parent, "_replaced", versioned_name))
    _move(spark, staging_path, path)


@contextmanager
def appearing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, publish it to the new `path` with a single rename."""
    staging_path = posixpath.join(
        posixpath.dirname(path), "_incoming", uuid.uuid4().hex
    )
    yield staging_path
    _move(spark, staging_path, path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table as Parquet, replacing any existing output, and read it back."""
    spark = table.sparkSession
    with replacing(spark, path) as target:
        table.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            target, partitionBy=list(partition_by) or None
        )
    stored = spark.read.schema(table.schema).parquet(path)
    return stored.select(table.columns) if partition_by else stored


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV with a header, replacing any existing output, and read it back."""
    spark = table.sparkSession
    with replacing(spark, path) as target:
        table.write.options(**CSV_DIALECT).csv(target)
    return (
        spark.read.schema(table.schema)
        .options(**CSV_DIALECT, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def write_json(table: DataFrame, path: str) -> None:
    """Write a table as JSON Lines, replacing any existing output."""
    with replacing(table.sparkSession, path) as target:
        table.write.options(**_SUCCESS_MARKER_OPTIONS).json(
            target, ignoreNullFields=False
        )


def write_text(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table's single string column as text, replacing any existing output."""
    with replacing(table.sparkSession, path) as target:
        table.write.save(target, "text", partitionBy=list(partition_by) or None)


def write_files(contents: DataFrame, path: str, suffix: str, terminator: str) -> None:
    """Write each value of a single binary column, followed by `terminator`, to its own file with the given suffix.

    Uses Spark's text writer, which preserves bytes, supports every file system and commits each task exactly once.
    """
    spark = contents.sparkSession
    with replacing(spark, path) as target:
        writer = contents.select(contents[0].cast("string")).write.options(
            **_SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=1
        )
        writer.text(target, compression="none", lineSep=terminator)
        fs, pattern = _get_filesystem_and_path(spark, f"{target}/part-*.txt")
        for status in fs.globStatus(pattern):
            if status.getLen():
                source = status.getPath().toString()
                _move(spark, source, source.removesuffix(".txt") + suffix)


def write_document(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a single small JSON file, replacing any existing one."""
    with replacing(spark, path) as target:
        fs, hadoop_path = _get_filesystem_and_path(spark, target)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode() + b"\n")
        finally:
            stream.close()


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by `write_document`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def report(spark: SparkSession, output_dir: str, **metrics: Any) -> None:
    """Log a job's summary metrics and write them to `report.json` in its output directory."""
    logger.info("%s: %s", output_dir, json.dumps(metrics))
    write_document(spark, f"{output_dir}/report.json", metrics)
