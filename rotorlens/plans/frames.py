"""Queries on the table of decoded frames."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.operators.classes import summarize_raw_labels, normalize_labels
from rotorlens.operators.frames import (
    compute_band_profiles,
    summarize_quality_by_archive,
    with_features,
    with_shape_factors,
)
from rotorlens.sources.tables import read_table


def frame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 statistical, spectral and temporal features of each frame; invalid frames get nulls."""
    return with_features(
        read_table(spark, data_dir, "frames").select("sample_id", "spec")
    )


def frame_shape_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak-to-peak, variance, and the crest, shape and impulse factors, which rise with bearing impacts."""
    return with_shape_factors(
        read_table(spark, data_dir, "frames").select("sample_id", "spec")
    )


def frame_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defective frames per source archive to catch bad input before feature extraction."""
    return summarize_quality_by_archive(read_table(spark, data_dir, "frames"))


def class_band_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's power per frequency band and time step with that of healthy frames."""
    return compute_band_profiles(read_table(spark, data_dir, "frames"))


def normalize_frame_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frame's raw label to a class, both by standard label lookup and by keyword matching."""
    return normalize_labels(
        read_table(spark, data_dir, "frames").select("sample_id", "label")
    )


def raw_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw label with its class and frequency, for validating the mapping rules."""
    return summarize_raw_labels(read_table(spark, data_dir, "frames"))
