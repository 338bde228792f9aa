"""Frequency-domain queries on raw recordings."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.operators import spectra
from rotorlens.operators.full_spectrum import compute_band_peaks
from rotorlens.sources.tables import read_table


def _read_signals_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "signals"), read_table(
        spark, data_dir, "recordings"
    )


def signal_frame_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude spectrum for each frame of every recording."""
    return spectra.compute_frame_spectra(*_read_signals_and_catalogue(spark, data_dir))


def signal_frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean frequency, frequency centre, RMS frequency, peak frequency and spectral kurtosis per frame."""
    return spectra.compute_frequency_features(
        *_read_signals_and_catalogue(spark, data_dir)
    )


def signal_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled table of the 15 standard time- and frequency-domain condition indicators per frame."""
    return spectra.compute_condition_indicators(
        *_read_signals_and_catalogue(spark, data_dir)
    )


def class_mean_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fault type's mean spectrum and its deviation from the healthy baseline at the same sample rate."""
    return spectra.compute_mean_spectrum_by_label(
        *_read_signals_and_catalogue(spark, data_dir)
    )


def dominant_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five strongest peaks in each recording's mean spectrum."""
    return spectra.find_spectral_peaks(*_read_signals_and_catalogue(spark, data_dir))


def signal_to_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's signal-to-noise ratio relative to its spectral noise floor."""
    return spectra.compute_snr(read_table(spark, data_dir, "signals"))


def whole_recording_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak in each of 64 frequency bands, using the full-resolution spectrum of the whole recording."""
    return compute_band_peaks(read_table(spark, data_dir, "signals"))
