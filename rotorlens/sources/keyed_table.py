"""A Parquet table that supports upserts by key, committed one batch at a time."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.sizing import measure, create_small_dataframe
from rotorlens.sources.storage import is_complete, iter_names_descending, write_table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as versioned change folders on top of the latest full snapshot.

    A batch writes only the rows that it changes, so its cost does not grow with the
    table. Readers skip any folder that Spark has not marked as complete, so an interrupted
    write leaves the last committed state readable. A key may have several rows,
    which are replaced together; keys must not be null. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 16

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and the committed change folders after it, oldest first."""
        active_folders = []
        for name in iter_names_descending(self.spark, f"{self.path}/[0-9]*"):
            if is_complete(self.spark, f"{self.path}/{name}"):
                active_folders.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return active_folders

    def _load(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def version(self) -> int:
        """Return the version of the last committed batch, or -1 if there is none."""
        active_folders = self._live_folders()
        return int(active_folders[-1].partition("-")[0]) if active_folders else -1

    def read(self) -> DataFrame:
        """Return the current rows for each key, taken from the latest batch that contains it."""
        active_folders = self._live_folders()
        if not active_folders:
            return create_small_dataframe(self.spark, [], self.schema)
        base_df = self._load(active_folders[0])
        keys = list(self.keys)
        if len(active_folders) == 1:
            return base_df
        batch_dfs = [
            self._load(name).selectExpr("*", f"{index} AS layer")
            for index, name in enumerate(active_folders[1:])
        ]
        changes_df = reduce(DataFrame.unionByName, batch_dfs)
        latest_per_key = measure(
            changes_df.groupBy(keys).max("layer").toDF(*keys, "last_layer")
        )
        upserts_df = (
            skew_aware_join(changes_df, latest_per_key, keys, hot_keys=False)
            .where("layer = last_layer")
            .select(base_df.columns)
        )
        return upserts_df.unionByName(
            skew_aware_join(base_df, latest_per_key, keys, "left_anti", hot_keys=False)
        )

    def put(self, rows: DataFrame) -> None:
        """Upsert `rows`, replacing existing rows with the same keys. The operation is idempotent."""
        write_table(rows, f"{self.path}/{self.version() + 1:012d}-changes")
        if len(self._live_folders()) > self.max_changes:
            self.compact()

    def compact(self) -> None:
        """Compact the changes into a new snapshot. Older folders are no longer read and can be deleted."""
        if len(self._live_folders()) > 1:
            write_table(self.read(), f"{self.path}/{self.version():012d}-snapshot")
