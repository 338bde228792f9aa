"""Time-domain queries and framing jobs for raw recordings."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.labels import classify_by_file_name, infer_signal_label
from rotorlens.operators import coverage, recordings
from rotorlens.operators.frames import with_features
from rotorlens.operators.framing import build_complete_frames, build_all_frames
from rotorlens.operators.sizing import observe_metrics
from rotorlens.sources.storage import report, write_table
from rotorlens.sources.tables import read_as, read_table, table_path
from rotorlens.workspace import unique_run_path


def frame_signals_job(spark: SparkSession, signals: str, output: str) -> DataFrame:
    """Split recordings into labelled 32x32 frames and write them to a table."""
    frames_df = build_complete_frames(read_as(spark, signals, "signals")).withColumn(
        "label", infer_signal_label()
    )
    return write_table(
        frames_df.select("source_file", "frame_id", "label", "spec"), f"{output}/frames"
    )


def signal_features_job(spark: SparkSession, signals: str, output: str) -> DataFrame:
    """Build a training table of the 19 features and class labels directly from recordings."""
    frames_df, metrics = observe_metrics(
        build_all_frames(read_as(spark, signals, "signals")),
        frames="count_if(complete)",
        incomplete_frames="count_if(NOT complete)",
    )
    features_df = with_features(
        frames_df.where("complete").drop("complete")
    ).withColumn("label", classify_by_file_name())
    written_df = write_table(features_df, f"{output}/features")
    report(spark, output, **metrics.get)
    return written_df


def signal_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete block of 1024 samples as a labelled 32x32 frame."""
    return frame_signals_job(
        spark, table_path(data_dir, "signals"), unique_run_path(spark, "signal_framing")
    )


def signal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 19 features and class label for each complete frame of every recording."""
    return signal_features_job(
        spark,
        table_path(data_dir, "signals"),
        unique_run_path(spark, "signal_feature_table"),
    )


def signal_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, completeness, sample rate and duration of each recording."""
    return coverage.summarize_coverage(
        read_table(spark, data_dir, "signals"),
        read_table(spark, data_dir, "recordings"),
    )


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing or invalid samples to help trace dropped packets and failing sensors."""
    return coverage.find_gaps(read_table(spark, data_dir, "signals"))


def signal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 amplitude features, with exact quartiles, over each full recording."""
    return recordings.compute_amplitude_statistics(
        read_table(spark, data_dir, "signals")
    )


def signal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples outside each recording's IQR fences and locate the most extreme outlier."""
    return recordings.find_iqr_outliers(read_table(spark, data_dir, "signals"))


def signal_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data volume and amplitude per fault type to check the raw data for class imbalance."""
    return recordings.summarize_by_label(read_table(spark, data_dir, "signals"))


def approx_signal_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amplitude quartiles over all samples of each fault type."""
    return recordings.estimate_quartiles_by_label(
        read_table(spark, data_dir, "signals")
    )


def signal_plot_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each recording to at most 200 min/max pairs, preserving peaks for time-domain plots."""
    return recordings.compute_plot_envelope(read_table(spark, data_dir, "signals"))


def signal_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten condition indicators over sliding windows with 50% overlap to track fault progression."""
    return recordings.compute_window_indicators(read_table(spark, data_dir, "signals"))
