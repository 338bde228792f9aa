"""Watching a landing folder through a stored manifest of its deliveries.

Spark's file source remembers paths, so it misses a file that is overwritten, and it yields nothing
for one of zero bytes. Here a survey compares the folder with the manifest and appends what is new
by path, time or length. The stream reads the manifest, and each batch opens just its own files.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.expressions import parse_exprs
from rotorlens.operators.joins import merge_join
from rotorlens.operators.sizing import measure
from rotorlens.sources.landing import LISTING_SCHEMA, fetch_versions, list_versions
from rotorlens.sources.storage import appearing, make_folder
from rotorlens.streaming.running import await_queries, start_query, file_stream_options

_MANIFEST_SCHEMA = f"{LISTING_SCHEMA}, file_id bigint, file_name string, problem string, revision int, delivered_at timestamp_ntz"
_DEFAULT_MAX_FILES = 10_000


@dataclass(frozen=True)
class WatchedFolder:
    """A `landing` directory watched for files matching `pattern` and hidden files matching `hidden_pattern`."""

    spark: SparkSession
    landing: str
    pattern: str
    hidden_pattern: str
    output: str
    max_files: int | None = None

    @property
    def _manifest(self) -> str:
        return make_folder(self.spark, f"{self.output}/manifest")

    def survey(self) -> None:
        """Append new and changed files to the manifest, with at most `max_files` entries per manifest file.

        A new version always gets a later `delivered_at` than the previous one, regardless of its modification time.
        """
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            self._manifest, recursiveFileLookup=True
        )
        latest_versions = manifest.groupBy("uri").agg(
            *parse_exprs(
                "max(struct(revision, modified_at, length)) AS last",
                "max(delivered_at) AS last_delivered_at",
            )
        )
        listing = list_versions(
            self.spark, self.landing, self.pattern, self.hidden_pattern
        )
        new_entries = measure(
            merge_join(listing, latest_versions, ["uri"], "left")
            .where(
                "last IS NULL OR NOT (last.modified_at <=> modified_at AND last.length <=> length)"
            )
            .selectExpr(
                *listing.columns,
                "coalesce(last.revision + 1, 0) AS revision",
                "greatest(modified_at, last_delivered_at + INTERVAL 1 MICROSECOND) AS delivered_at",
            )
        )
        if new_entries.n_rows:
            records_per_file = self.max_files or _DEFAULT_MAX_FILES
            repartitioned = new_entries.table.repartition(
                -(-new_entries.n_rows // max(records_per_file, _DEFAULT_MAX_FILES))
            )
            with appearing(
                self.spark, f"{self._manifest}/{uuid.uuid4().hex}"
            ) as staging_path:
                repartitioned.write.option(
                    "maxRecordsPerFile", records_per_file
                ).parquet(staging_path)

    def process(
        self, process_batch: Callable[[DataFrame, int], None], every: str | None
    ) -> None:
        """Call `process_batch` with each batch of new deliveries and its ID. If `every` is set, rescan at that interval."""
        self.survey()
        entries = (
            self.spark.readStream.schema(_MANIFEST_SCHEMA)
            .options(**file_stream_options(1))
            .parquet(self._manifest)
        )
        writer = entries.writeStream.foreachBatch(
            lambda batch, batch_id: process_batch(
                fetch_versions(measure(batch)), batch_id
            )
        )
        queries = [start_query(writer, self.output, "deliveries", every)]
        if every:
            ticks = (
                self.spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            scan_writer = ticks.writeStream.foreachBatch(
                lambda _batch, _batch_id: self.survey()
            )
            queries.append(start_query(scan_writer, self.output, "surveys", every))
        await_queries(*queries)
