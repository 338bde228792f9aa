"""Tests for frame spectra of known tones, and for the whole-recording FFT against a NumPy reference."""

import numpy as np
import pytest

from rotorlens.operators.full_spectrum import compute_band_peaks
from rotorlens.plans import spectra, spectra_sql
from rotorlens.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    signal_rows,
    shuffled,
    read_rows,
    write_rows,
)


def tone(bin_index, amplitude=1.0, frames=1):
    return amplitude * np.sin(
        2 * np.pi * (bin_index * np.arange(1024 * frames) % 1024) / 1024
    )


MULTI_TONE_SIGNAL = (
    tone(10, 3)
    + tone(40, 5)
    + tone(200, 4)
    + np.random.default_rng(5).normal(0, 0.01, 1024)
)


@pytest.fixture(scope="module")
def tones(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("tones")
    sample_rates = {
        "normal": 12000,
        "B007": 12000,
        "IR fast": 48000,
        "stuck": 12000,
        "click": 12000,
        "chord": 0,
    }
    write_rows(
        input_dir,
        "recordings",
        [(name, rate, 0, 0) for name, rate in sample_rates.items() if name != "stuck"],
    )
    rows = [
        *signal_rows("B007", 100 + tone(64, 6, frames=2)),
        *signal_rows("IR fast", tone(64, 2)),
        *signal_rows("stuck", [0.1] * 1024),
        *signal_rows("click", np.eye(1, 1024, 333)[0]),
        *signal_rows("chord", MULTI_TONE_SIGNAL),
        *signal_rows("louder chord", 7 * MULTI_TONE_SIGNAL - 20),
        *signal_rows("too short", tone(3)[:1023]),
    ]
    return write_rows(input_dir, "signals", shuffled(rows + rows[:500]))


@pytest.fixture(scope="module")
def patchy(tmp_path_factory):
    """Write a 40-frame recording with increasing amplitude, a gap, invalid samples and duplicates."""
    input_dir = tmp_path_factory.mktemp("patchy")
    write_rows(input_dir, "recordings", [("patchy", 12000, 0, 0)])
    values = np.linspace(1, 9, 40 * 1024) * (
        tone(64, frames=40) + np.random.default_rng(7).normal(size=40 * 1024)
    )
    values[[16 * 1024, 32 * 1024 - 1]] = NAN, INF
    rows = [row for row in signal_rows("patchy", values) if not 2000 < row[1] < 9000]
    return write_rows(
        input_dir,
        "signals",
        shuffled(rows + rows[::3] + signal_rows("no values", [None] * 1024)),
    )


def collect_by_file(df):
    return {row.source_file: row for row in df.collect()}


def test_tone_bin_magnitude_is_half_amplitude_regardless_of_dc_offset(spark, tones):
    result = spectra.signal_frame_spectra(spark, tones)
    assert result.count() == 7 * 512
    nonzero_df = result.where(
        "source_file = 'B007' AND magnitude > 1e-9 OR source_file = 'stuck' AND magnitude != 0"
    )
    assert_rows(nonzero_df, [("B007", 0, 64, 750, 3), ("B007", 1, 64, 750, 3)])


def test_frequency_features_of_tone_impulse_and_constant_signals(spark, tones):
    result = collect_by_file(spectra.signal_frequency_features(spark, tones))
    assert result["IR fast"][2:6] == pytest.approx([3000] * 4)
    assert result["stuck"][2:] == (None,) * 5
    assert (result["click"].peak_frequency, result["click"].spectral_kurtosis) == (
        12000 / 1024,
        None,
    )
    assert result["chord"][2:6] == (None,) * 4
    assert result["chord"].spectral_kurtosis > 100


def test_class_spectra_are_compared_only_at_the_same_sample_rate(spark, tones):
    result = spectra.class_mean_spectrum(spark, tones).where("bin = 64")
    expected = [
        ("normal", 12000, 64, 750, 1, 1 / 1024, 0),
        ("ball", 12000, 64, 750, 2, 3, 3 - 1 / 1024),
        ("inner_race", 48000, 64, 3000, 1, 1, None),
    ]
    assert_rows(result, expected)


def test_peaks_are_ranked_by_magnitude_and_flat_spectra_have_no_peaks(spark, tones):
    result = spectra.dominant_frequencies(spark, tones).where(
        "source_file IN ('chord', 'click', 'stuck')"
    )
    peaks = result.orderBy("place").collect()
    assert [(peak.source_file, peak.place) for peak in peaks] == [
        ("chord", rank) for rank in range(1, 6)
    ]
    assert [peak.bin for peak in peaks[:3]] == [40, 200, 10]


def test_peaks_weight_complete_frames_equally(spark, patchy):
    assert_matches_sql(
        spectra.dominant_frequencies(spark, patchy),
        spectra_sql.DOMINANT_FREQUENCIES,
        patchy,
    )


def test_peaks_with_null_and_duplicate_join_keys(spark, tmp_path):
    write_rows(
        tmp_path,
        "recordings",
        [(None, 1024, 0, 0), ("twice", 1024, 0, 0), ("twice", 1024, 0, 0)],
    )
    input_dir = write_rows(
        tmp_path,
        "signals",
        signal_rows(None, tone(64, 2, 2)) + signal_rows("twice", tone(8, 4, 2)),
    )
    result = spectra.dominant_frequencies(spark, input_dir).where("place = 1")
    assert_rows(
        result, [(None, 1, 64, 1, None), ("twice", 1, 8, 2, 8), ("twice", 1, 8, 2, 8)]
    )


def test_snr_is_invariant_to_gain_and_dc_offset(spark, tones):
    result = collect_by_file(spectra.signal_to_noise(spark, tones))
    assert result["chord"].snr_db == pytest.approx(result["louder chord"].snr_db)
    assert result["chord"].snr_db > 50
    assert (
        result["stuck"].total_power,
        result["stuck"].snr_db,
        result["click"].snr_db,
    ) == (0, None, None)
    assert "too short" not in result


def test_snr_weights_complete_frames_equally(spark, patchy):
    assert_matches_sql(
        spectra.signal_to_noise(spark, patchy), spectra_sql.SIGNAL_TO_NOISE, patchy
    )


def reference_band_peaks(rows):
    samples_by_file = {}
    for name, pos, value in rows:
        if value is not None and np.isfinite(value):
            samples_by_file.setdefault(name, {})[pos] = value
    for name, samples in samples_by_file.items():
        values = np.array([samples[pos] for pos in sorted(samples)])
        if np.ptp(values):
            n_fft = 2 ** int(np.ceil(np.log2(len(values))))
            magnitudes = np.abs(np.fft.fft(values - values.mean(), n_fft)) / len(values)
            bins = np.arange(1, n_fft // 2 + 1)
            for band in np.unique(bands := 128 * (bins - 1) // n_fft):
                band_bins = bins[bands == band]
                peak_bin = band_bins[magnitudes[band_bins].argmax()]
                yield name, int(band), n_fft, int(peak_bin), magnitudes[
                    peak_bin
                ], np.sum(magnitudes[band_bins] ** 2)


@pytest.mark.parametrize("stretch_length", [32, 96, 1024, 1 << 19])
def test_distributed_fft_matches_numpy(spark, tmp_path, stretch_length):
    rng = np.random.default_rng(6)
    rows = [
        row
        for n in (2, 3, 64, 65, 300, 2048, 9001)
        for row in signal_rows(f"n={n}", 50 + rng.normal(size=n))
    ]
    rows += [
        row
        for row in signal_rows("holes", rng.normal(size=6000))
        if row[1] % 1000 < 600
    ]
    rows += (
        signal_rows("holes", [NAN, None, INF], 700)
        + signal_rows("stuck", [2.5] * 1500)
        + rows[:3000]
    )
    rows += signal_rows("sparse", [1.0, 4.0, 2.0], 10**12) + signal_rows(
        "no values", [None] * 1100
    )
    samples_df = read_table(
        spark, write_rows(tmp_path, "signals", shuffled(rows)), "signals"
    )
    assert_rows(
        compute_band_peaks(samples_df, stretch_length), reference_band_peaks(rows)
    )


@pytest.mark.parametrize("stretch_length", [64, 1 << 19])
def test_magnitude_ties_resolve_to_lowest_bin(spark, tmp_path, stretch_length):
    input_dir = write_rows(
        tmp_path, "signals", signal_rows("click", np.eye(1, 1024, 333)[0])
    )
    result = compute_band_peaks(read_table(spark, input_dir, "signals"), stretch_length)
    assert_rows(
        result.select("band", "peak_bin"), [(band, 8 * band + 1) for band in range(64)]
    )


def test_whole_recording_spectrum_matches_numpy_on_sample_data(spark, data_dir):
    expected = reference_band_peaks(read_rows(data_dir, "signals"))
    assert_rows(spectra.whole_recording_spectrum(spark, data_dir), expected)
