"""Compare every query expressible in SQL with its DuckDB reference on the sample tables."""

import pytest

from rotorlens.plans import (
    conditions,
    conditions_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    frames,
    frames_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    signals,
    signals_sql,
    spectra,
    spectra_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingest.raw_file_census: ingest_sql.RAW_FILE_CENSUS,
    ingest.inspect_csv_files: ingest_sql.CSV_PREVIEWS,
    ingest.discover_csv_schema: ingest_sql.CSV_COLUMN_TYPES,
    frames.frame_features: frames_sql.FRAME_FEATURES,
    frames.frame_shape_factors: frames_sql.FRAME_SHAPE_FACTORS,
    frames.frame_quality_report: frames_sql.FRAME_QUALITY_REPORT,
    frames.class_band_profiles: frames_sql.CLASS_BAND_PROFILES,
    frames.normalize_frame_labels: frames_sql.NORMALIZED_FRAME_LABELS,
    frames.raw_label_census: frames_sql.RAW_LABEL_CENSUS,
    signals.signal_framing: signals_sql.SIGNAL_FRAMES,
    signals.signal_feature_table: signals_sql.SIGNAL_FEATURE_TABLE,
    signals.signal_inventory: signals_sql.SIGNAL_INVENTORY,
    signals.signal_gaps: signals_sql.SIGNAL_GAPS,
    signals.signal_statistics: signals_sql.SIGNAL_STATISTICS,
    signals.signal_outliers: signals_sql.SIGNAL_OUTLIERS,
    signals.signal_class_summary: signals_sql.SIGNAL_CLASS_SUMMARY,
    signals.signal_plot_envelope: signals_sql.SIGNAL_PLOT_ENVELOPE,
    signals.signal_window_features: signals_sql.SIGNAL_WINDOW_FEATURES,
    spectra.signal_frame_spectra: spectra_sql.FRAME_SPECTRA,
    spectra.signal_frequency_features: spectra_sql.FREQUENCY_FEATURES,
    spectra.signal_indicator_table: spectra_sql.CONDITION_INDICATORS,
    spectra.class_mean_spectrum: spectra_sql.CLASS_MEAN_SPECTRUM,
    spectra.dominant_frequencies: spectra_sql.DOMINANT_FREQUENCIES,
    spectra.signal_to_noise: spectra_sql.SIGNAL_TO_NOISE,
    exports.load_feature_csv: exports_sql.LOADED_RECORDS,
    exports.export_feature_csv: exports_sql.EXPORTED_FEATURES,
    exports.upsert_feature_table: exports_sql.MERGED_FEATURE_TABLE,
    conditions.class_means_pivot: conditions_sql.CLASS_MEANS_PIVOT,
    conditions.radar_series: conditions_sql.RADAR_SERIES,
    conditions.operating_point_deviation: conditions_sql.OPERATING_POINT_DEVIATION,
    profiling.feature_profile_report: profiling_sql.FEATURE_PROFILE_DIGEST,
    profiling.class_distribution: profiling_sql.CLASS_DISTRIBUTION,
    profiling.class_imbalance: profiling_sql.CLASS_IMBALANCE,
    profiling.describe_features: profiling_sql.FEATURE_SUMMARY,
    profiling.missing_value_report: profiling_sql.MISSING_VALUE_REPORT,
    profiling.feature_head_tail: profiling_sql.FEATURE_HEAD_TAIL,
    profiling.feature_histograms: profiling_sql.FEATURE_HISTOGRAMS,
    profiling.melt_features: profiling_sql.MELTED_FEATURES,
    profiling.class_box_stats: profiling_sql.CLASS_BOX_STATISTICS,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.high_correlation_pairs: profiling_sql.HIGH_CORRELATION_PAIRS,
    profiling.top_outlier_features: profiling_sql.TOP_OUTLIER_FEATURES,
    profiling.outlier_samples: profiling_sql.OUTLIER_SAMPLES,
    preparation.encode_labels: preparation_sql.ENCODED_LABELS,
    preparation.fit_scaler: preparation_sql.FITTED_SCALER,
    preparation.apply_saved_scaler: preparation_sql.SCALED_FEATURES,
    evaluation.evaluation_metrics: evaluation_sql.EVALUATION_METRICS,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    scoring.validate_requests: scoring_sql.REQUEST_VERDICTS,
    scoring.validate_uploads: scoring_sql.UPLOAD_VERDICTS,
    scoring.score_request_log: scoring_sql.REQUEST_SCORES,
    scoring.score_uploaded_files: scoring_sql.UPLOAD_SCORES,
    scoring.rescore_labelled_set: scoring_sql.RESCORED_CONFUSION_MATRIX,
    scoring.saved_model_class_report: scoring_sql.SAVED_MODEL_CLASS_REPORT,
    scoring.saved_model_card: scoring_sql.MODEL_CARD,
    scoring.diagnose_recordings: scoring_sql.RECORDING_DIAGNOSES,
    scoring.sensor_fault_episodes: scoring_sql.FAULT_EPISODES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "change",
    ["SELECT * REPLACE (pct * 1.000001 AS pct) FROM ({})", "FROM ({}) WHERE place > 1"],
)
def test_sql_comparison_detects_changed_values_and_missing_rows(
    spark, data_dir, change
):
    result = profiling.class_distribution(spark, data_dir)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            result, change.format(profiling_sql.CLASS_DISTRIBUTION), data_dir
        )
