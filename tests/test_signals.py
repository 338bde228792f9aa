"""Tests for time-domain operators on recordings with missing, duplicate and invalid samples."""

import json

import numpy as np
import pyarrow as pa
import pytest

from rotorlens.operators import coverage, recordings
from rotorlens.operators.framing import SEGMENT_LENGTH, build_complete_frames
from rotorlens.plans import signals, signals_sql, spectra
from rotorlens.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    signal_rows,
    shuffled,
    reference_features,
    write_rows,
)


@pytest.fixture(scope="module")
def troubled(tmp_path_factory):
    rng = np.random.default_rng(2)
    heavy_tailed = rng.standard_t(3, 5000)
    rows_with_gaps = [
        row
        for row in signal_rows("patchy", rng.choice([1.0, 2.0, NAN, INF], 700))
        if rng.random() < 0.7
    ]
    rows = [
        *signal_rows("B007 long", heavy_tailed),
        *signal_rows("B007 long", heavy_tailed[100:300], 100),
        *signal_rows("B007 long", heavy_tailed[7:8], 7) * 4000,
        *signal_rows("IR late start", rng.normal(size=2100), 1000),
        *signal_rows("OR biased", 1e6 + rng.integers(-99, 99, 1600) / 64),
        *signal_rows("stuck", [0.1] * 1536),
        *signal_rows("silent", [0.0] * 1024),
        *signal_rows(
            "hole", [*rng.normal(size=1500), None, *rng.normal(size=1600), NAN, -INF]
        ),
        *signal_rows("no values", [None, NAN] * 200),
        *signal_rows("single", [-4.0]),
        *signal_rows("tied", [-50.0, *[0.0] * 300, 50.0, -50.0]),
        *signal_rows("far out", [1.0, 2.0, None], 10**15),
        *rows_with_gaps,
    ]
    return write_rows(tmp_path_factory.mktemp("troubled"), "signals", shuffled(rows))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (signals.signal_framing, signals_sql.SIGNAL_FRAMES),
        (signals.signal_feature_table, signals_sql.SIGNAL_FEATURE_TABLE),
        (signals.signal_gaps, signals_sql.SIGNAL_GAPS),
        (signals.signal_statistics, signals_sql.SIGNAL_STATISTICS),
        (signals.signal_outliers, signals_sql.SIGNAL_OUTLIERS),
        (signals.signal_class_summary, signals_sql.SIGNAL_CLASS_SUMMARY),
        (signals.signal_plot_envelope, signals_sql.SIGNAL_PLOT_ENVELOPE),
        (signals.signal_window_features, signals_sql.SIGNAL_WINDOW_FEATURES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_on_edge_case_recordings(spark, troubled, query, sql):
    assert_matches_sql(query(spark, troubled), sql, troubled)


def test_long_recording_statistics_and_outliers_match_sql(spark, troubled, either_join):
    samples_df = read_table(spark, troubled, "signals")
    assert_matches_sql(
        recordings.compute_amplitude_statistics(samples_df, 256),
        signals_sql.SIGNAL_STATISTICS,
        troubled,
    )
    assert_matches_sql(
        recordings.find_iqr_outliers(samples_df, 256),
        signals_sql.SIGNAL_OUTLIERS,
        troubled,
    )


def reference_outliers(values):
    q1, q3 = np.percentile(values, [25, 75])
    low = q1 - 1.5 * (q3 - q1)
    high = q3 + 1.5 * (q3 - q1)
    worst_pos = np.maximum(low - values, values - high).argmax()
    return (
        len(values),
        low,
        high,
        int((values < low).sum()),
        int((values > high).sum()),
        int(worst_pos),
        values[worst_pos],
    )


def test_recordings_above_and_below_default_segment_length_match_numpy(spark):
    rng = np.random.default_rng(5)
    series = {
        "long": 40 + rng.standard_t(5, SEGMENT_LENGTH + 70_001),
        "short": rng.standard_t(5, 3000),
    }
    tables = [
        pa.table({"source_file": [name] * len(x), "pos": range(len(x)), "value": x})
        for name, x in series.items()
    ]
    samples_df = (
        spark.createDataFrame(pa.concat_tables(tables)).repartition(4).checkpoint()
    )
    expected = [
        (name, len(x), *reference_features(x[None])[:13]) for name, x in series.items()
    ]
    assert_rows(recordings.compute_amplitude_statistics(samples_df), expected)
    assert_rows(
        recordings.find_iqr_outliers(samples_df),
        [(name, *reference_outliers(x)) for name, x in series.items()],
    )


def test_shape_statistics_are_scale_invariant_on_short_and_long_code_paths(
    spark, tmp_path
):
    values = np.random.default_rng(6).standard_t(5, 200)
    cases = [(scale, start) for scale in (1e80, 1e-90) for start in (0, SEGMENT_LENGTH)]
    rows = [
        row
        for scale, start in cases
        for row in signal_rows(f"{scale} from {start}", scale * values, start)
    ]
    result = signals.signal_statistics(spark, write_rows(tmp_path, "signals", rows))
    expected = (*reference_features(values[None])[6:8], values.std() / values.max())
    assert_rows(
        result.selectExpr("kurtosis", "skewness", "std / max"), [expected] * len(cases)
    )


def test_window_features_envelope_and_class_summary_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(7)
    x = rng.normal(1, 2, 2100)
    healthy = rng.normal(size=900)
    input_dir = write_rows(
        tmp_path, "signals", signal_rows("IR", x) * 2 + signal_rows("healthy", healthy)
    )

    def compute_indicators(w):
        rms = np.sqrt(np.mean(w**2))
        mean_abs = np.abs(w).mean()
        peak = np.abs(w).max()
        factors = peak / rms, rms / mean_abs, peak / mean_abs
        return (
            w.mean(),
            w.var(),
            w.std(),
            rms,
            np.ptp(w),
            *reference_features(w[None])[6:8],
            *factors,
        )

    windows = [("IR", i, *compute_indicators(x[512 * i :][:1024])) for i in range(3)]
    assert_rows(signals.signal_window_features(spark, input_dir), windows)
    spans = {start: x[start : start + 11] for start in range(0, len(x), 11)}
    envelope = [
        ("IR", start // 11, start, len(span), span.min(), span.max())
        for start, span in spans.items()
    ]
    assert_rows(
        signals.signal_plot_envelope(spark, input_dir).where("source_file = 'IR'"),
        envelope,
    )
    classes = [("inner_race", x), ("normal", healthy)]
    summary = [
        (label, 1, len(v), len(v) / 30, v.mean(), v.std(), v.min(), v.max())
        for label, v in classes
    ]
    assert_rows(signals.signal_class_summary(spark, input_dir), summary)


def test_indicator_table_matches_numpy(spark, tmp_path):
    x = np.random.default_rng(8).normal(1, 2, 1024)
    write_rows(tmp_path, "recordings", [("OR", 12000, 0, 7)])
    result = spectra.signal_indicator_table(
        spark, write_rows(tmp_path, "signals", signal_rows("OR", x))
    )
    rms = np.sqrt(np.mean(x**2))
    mean_abs = np.abs(x).mean()
    peak = np.abs(x).max()
    spectrum = np.abs(np.fft.rfft(x))[1:]
    freqs = np.arange(1, 513) * 12000 / 1024
    time_features = (
        rms,
        np.ptp(x),
        *reference_features(x[None])[6:8],
        peak / rms,
        rms / mean_abs,
        peak / mean_abs,
    )
    mean_square_freq = np.average(freqs**2, weights=spectrum)
    centroids = (
        np.average(freqs, weights=spectrum**2),
        np.average(freqs, weights=spectrum),
        np.sqrt(mean_square_freq),
    )
    freq_features = (
        *centroids,
        freqs[spectrum.argmax()],
        reference_features(spectrum[None])[6],
    )
    assert_rows(
        result,
        [
            (
                "OR",
                0,
                *time_features,
                *freq_features,
                x.mean(),
                x.std(),
                x.var(),
                "Outer_Race",
            )
        ],
    )


def test_many_long_recordings_match_sql_with_either_join_strategy(
    spark, tmp_path, either_join
):
    rng = np.random.default_rng(3)
    rows = [
        row
        for i in range(30)
        for row in signal_rows(f"r{i}", rng.normal(size=10 + 7 * i))
    ]
    input_dir = write_rows(tmp_path, "signals", rows)
    result = recordings.compute_amplitude_statistics(
        read_table(spark, input_dir, "signals"), 64
    )
    assert_matches_sql(result, signals_sql.SIGNAL_STATISTICS, input_dir)


@pytest.mark.parametrize("section_length", [64, 192])
def test_gaps_are_merged_across_section_boundaries(spark, troubled, section_length):
    result = coverage.find_gaps(read_table(spark, troubled, "signals"), section_length)
    assert_matches_sql(result, signals_sql.SIGNAL_GAPS, troubled)


def test_gap_includes_missing_and_invalid_samples(spark, tmp_path):
    rows = [
        ("a", 2, 1.0),
        ("a", 3, NAN),
        ("a", 3, NAN),
        ("a", 200, None),
        ("a", 201, 1.0),
        ("a", 202, INF),
    ]
    result = signals.signal_gaps(
        spark, write_rows(tmp_path, "signals", rows + signal_rows("whole", range(130)))
    )
    assert_rows(
        result, [("a", 0, 1, 2, 0), ("a", 3, 200, 196, 2), ("a", 202, 202, 0, 1)]
    )


def test_inventory_counts_duplicates_and_ignores_non_positive_sample_rates(
    spark, tmp_path
):
    write_rows(
        tmp_path,
        "recordings",
        [("IR", 12000, 0, 7), ("zero", 0, 0, 0), ("unheard", 48000, 0, 0)],
    )
    rows = [
        ("IR", 0, 1.0),
        ("IR", 0, 1.0),
        ("IR", 5999, NAN),
        ("zero", 63, 1.0),
        ("unlisted", 64, None),
    ]
    assert_rows(
        signals.signal_inventory(spark, write_rows(tmp_path, "signals", rows)),
        [
            ("IR", "inner_race", 3, 2, 1, 6000, 12000, 0.5),
            ("zero", "normal", 1, 1, 1, 64, None, None),
            ("unlisted", "normal", 1, 1, 0, 65, None, None),
        ],
    )


def test_feature_job_reports_incomplete_frames_and_overwrites_output(spark, tmp_path):
    rows = signal_rows("a", range(2500)) + signal_rows("b", [None] * 10)
    input_path = f"{write_rows(tmp_path, 'signals', rows)}/signals.parquet"
    for _ in range(2):
        result = signals.signal_features_job(spark, input_path, str(tmp_path / "out"))
    assert_rows(
        result.select("source_file", "frame_id", "min"), [("a", 0, 0), ("a", 1, 1024)]
    )
    assert json.loads((tmp_path / "out/report.json").read_text()) == {
        "frames": 2,
        "incomplete_frames": 2,
    }


def test_approx_quartiles_have_small_rank_error(spark, tmp_path):
    values = np.random.default_rng(4).lognormal(size=60_000)
    rows = (
        signal_rows("B007", values)
        + signal_rows("B007", values[:9000])
        + signal_rows("IR", [NAN])
    )
    (result,) = signals.approx_signal_quartiles(
        spark, write_rows(tmp_path, "signals", rows)
    ).collect()
    assert (result.label, result.n) == ("ball", len(values))
    ranks = [
        np.mean(values <= estimate)
        for estimate in (result.p25, result.median, result.p75)
    ]
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.001)


def test_frame_length_must_be_a_multiple_of_32(spark, troubled):
    with pytest.raises(ValueError, match="multiple of 32"):
        build_complete_frames(read_table(spark, troubled, "signals"), 1000)


@pytest.mark.parametrize("together", [2, 16])
def test_colocated_frames_match_individually_partitioned_frames(
    spark, troubled, tmp_path, together
):
    invalid_key_rows = [
        *signal_rows(None, range(2048)),
        ("stuck", None, 1.0),
        *signal_rows("early", range(2100), -40),
    ]
    invalid_key_df = read_table(
        spark, write_rows(tmp_path, "signals", invalid_key_rows), "signals"
    )
    samples_df = read_table(spark, troubled, "signals").union(invalid_key_df)
    assert_rows(
        build_complete_frames(samples_df, together=together),
        build_complete_frames(samples_df).collect(),
    )
    assert build_complete_frames(samples_df.limit(0), together=together).isEmpty()
