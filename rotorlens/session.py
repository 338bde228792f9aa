"""SparkSession helpers and the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and resource usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state retains every request ID and frame, so it outgrows the executor heap in long-running deployments.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint directory come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("rotorlens")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` overrides so that reader-specific config does not affect the caller's queries."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
