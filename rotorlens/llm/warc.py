"""Write and read web pages as dictionary-compressed WARC archives with deduplicated payloads."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorlens.errors import UnusableDataError
from rotorlens.functions.expressions import parse_exprs
from rotorlens.llm import warc_format
from rotorlens.llm.kernels import iter_chunks, join_aggregate, checkpoint_and_cleanup
from rotorlens.llm.warc_format import Capture
from rotorlens.operators.joins import skew_aware_join
from rotorlens.sources import storage

ARCHIVE_SUFFIX = ".warc.zst"
_RECORD_FIELDS = "archive string, page_id bigint, url string, record_type string, record_id string, original_id string"
_BATCH_BYTES = 1 << 20


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their `payload` and, for duplicates, the `original` page that stores that payload."""
    payloads = pages.selectExpr(
        "bigint(page_id)",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "*", "unhex(sha2(payload, 256)) AS content", "struct(page_id, url) AS page"
    )
    duplicates = (
        payloads.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*parse_exprs("max(page) AS original", "count(*) AS n"))
        .where("n > 1")
    )
    joined = skew_aware_join(
        payloads, checkpoint_and_cleanup(duplicates.drop("n")), ["content"], "left"
    )
    return joined.selectExpr(
        "page_id", "url", "payload", "nullif(original, page) AS original"
    )


def _iter_warc_records(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[bytes]:
    for chunk in iter_chunks(batches):
        for page in chunk.to_pylist():
            digest = warc_format.payload_digest(page["payload"])
            original = page["original"]
            yield warc_format.build_page_record(
                Capture(page["page_id"], page["url"], date, digest),
                page["payload"],
                original
                and Capture(original["page_id"], original["url"], date, digest),
            )


def _batch_by_size[Item](
    sized_items: Iterable[tuple[Item, int]], size_limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches `size_limit`."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        if (batch_size := batch_size + size) >= size_limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.zst` files, overwriting existing archives.

    Among pages with identical payloads of at least `min_revisit_bytes`, the highest id gets the response record
    and the rest get revisit records. Ties are broken by url, nulls sort first, and a duplicate row produces the same
    record twice. Null html becomes an empty payload, a missing url becomes `about:blank`, and other columns are
    ignored. Archives roll over at `archive_bytes` of uncompressed records, never mid-record. Empty input produces
    no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def pack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _batch_by_size(
            ((record, len(record)) for record in _iter_warc_records(batches, date)),
            archive_bytes,
        ):
            yield pa.record_batch(
                {"content": [warc_format.pack_archive(records, date, level)]}
            )

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        pack_archives, "content binary"
    )
    # Every file must end with a terminator, so use a frame that all Zstandard readers skip.
    storage.write_files(
        archives,
        folder,
        ARCHIVE_SUFFIX,
        warc_format.EMPTY_SKIPPABLE_FRAME.decode("ascii"),
    )


def _iter_page_rows(path: str, content: bytes) -> Iterator[tuple[tuple, int]]:
    try:
        for headers, payload in warc_format.unpack_archive(content):
            if (record_type := headers.get("warc-type")) in ("response", "revisit"):
                page = (
                    int(headers["page-id"]) if "page-id" in headers else None
                ), headers.get("warc-target-uri")
                ids = headers.get("warc-record-id"), headers.get("warc-refers-to")
                yield (
                    path,
                    *page,
                    record_type,
                    *ids,
                    payload if record_type == "response" else None,
                ), len(path) + len(payload)
    except (UnusableDataError, ValueError, zstandard.ZstdError) as error:
        raise UnusableDataError(f"Cannot read {path}: {error}") from error


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of archives. A corrupt archive fails the job.

    Columns: `archive`, `page_id`, `url`, `record_type`, `record_id`, and either the `original_id` or a `payload`.
    """
    spark_schema = StructType.fromDDL(f"{_RECORD_FIELDS}, payload binary")
    arrow_schema = to_arrow_schema(spark_schema)

    def unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for file in chunk.to_pylist():
                for rows in _batch_by_size(
                    _iter_page_rows(file["path"], file["content"]), _BATCH_BYTES
                ):
                    yield pa.record_batch(
                        list(map(list, zip(*rows, strict=True))), arrow_schema
                    )

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{ARCHIVE_SUFFIX}"
    )
    files = reader.load(storage.require_path(spark, folder, "the archives"))
    return files.select("path", "content").mapInArrow(unpack_archives, spark_schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` (e.g. `payload`) from its response, and add that page's id as `refers_to`.

    These columns are null if the response is missing from `records`.
    """
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    resolved = join_aggregate(
        revisits, originals.dropDuplicates(["original_id"]), ["original_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
