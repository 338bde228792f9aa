"""Tests for frame features, quality grades and label rules, using synthetic frames."""

import numpy as np
import pytest

from rotorlens.functions.labels import classify_by_file_name, infer_signal_label
from rotorlens.plans import frames, frames_sql
from rotorlens.vocabulary import FEATURES
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    reference_features,
    write_rows,
)

NOISE = np.random.default_rng(1).integers(-500, 500, (32, 32)) / 512
RAMP = np.arange(1024.0).reshape(32, 32)
SPIKE = np.eye(1, 1024, 700).reshape(32, 32)
VALID_FRAMES = [
    NOISE,
    RAMP,
    SPIKE,
    np.full((32, 32), 0.1),
    np.zeros((2, 2)),
    NOISE.reshape(16, 64),
    [[3.0]],
    [[1.0, 5.0]],
]
INVALID_FRAMES = [
    None,
    [],
    [[]],
    [None],
    [[1.0], None],
    [[1.0, 2.0], [3.0]],
    [[1.0, None]],
    [[NAN, 1.0]],
    [[-INF], [7.0]],
]


def write_frames(folder, specs, labels=("Normal_0",)):
    rows = [
        (
            i,
            "archive",
            labels[i % len(labels)],
            spec.tolist() if isinstance(spec, np.ndarray) else spec,
        )
        for i, spec in enumerate(specs)
    ]
    return write_rows(folder, "frames", rows)


def test_features_match_reference_and_are_null_for_invalid_frames(spark, tmp_path):
    specs = [*INVALID_FRAMES[:5], *VALID_FRAMES, *INVALID_FRAMES[5:]]
    null_features = [(None,) * len(FEATURES)]
    expected = (
        null_features * 5
        + [reference_features(spec) for spec in VALID_FRAMES]
        + null_features * 4
    )
    actual = frames.frame_features(spark, write_frames(tmp_path, specs))
    assert_rows(
        actual, [(sample_id, *features) for sample_id, features in enumerate(expected)]
    )


def test_ramp_features_match_closed_form_values(spark, tmp_path):
    ramp = frames.frame_features(spark, write_frames(tmp_path, [RAMP])).first()
    assert (ramp["mean"], ramp.median, ramp.p25, ramp.p75, ramp.skewness) == (
        511.5,
        511.5,
        255.75,
        767.25,
        0,
    )
    assert (ramp.spectral_max, ramp.temporal_max) == (1007.5, 527)


def test_kurtosis_and_skewness_are_shift_and_scale_invariant(spark, tmp_path):
    input_dir = write_frames(
        tmp_path, [NOISE, NOISE + 1e12, NOISE * 1e-120, NOISE * 1e120]
    )
    baseline, *transformed = (
        frames.frame_features(spark, input_dir).orderBy("sample_id").collect()
    )
    assert transformed[0].std == pytest.approx(baseline.std, rel=1e-12)
    for row in transformed:
        assert (row.kurtosis, row.skewness) == pytest.approx(
            (baseline.kurtosis, baseline.skewness), rel=1e-10
        )


def test_features_are_null_when_all_frames_are_invalid(spark, tmp_path):
    actual = frames.frame_features(spark, write_frames(tmp_path, [None, []]))
    assert_rows(actual.select("sample_id", "mean"), [(0, None), (1, None)])


def test_shape_factors_for_spike_zero_and_nan_frames(spark, tmp_path):
    actual = frames.frame_shape_factors(
        spark, write_frames(tmp_path, [-SPIKE, np.zeros((4, 4)), [[NAN]]])
    )
    assert_rows(
        actual,
        [
            (0, 1, 1023 / 1024**2, 32, 32, 1024),
            (1, 0, 0, None, None, None),
            (2, *[None] * 5),
        ],
    )


def test_quality_report_assigns_first_matching_grade(spark, tmp_path):
    actual = frames.frame_quality_report(
        spark, write_frames(tmp_path, VALID_FRAMES + INVALID_FRAMES)
    )
    assert_rows(actual, [("archive", 17, 4, 2, 3, 3, 2, 3, NOISE.min(), 1023)])


@pytest.mark.parametrize("labels", [("Normal_0", "IR_007_1", None), ("Ball_021_2",)])
def test_band_profiles_use_only_valid_square_frames(spark, tmp_path, labels):
    with_null = [[None, *NOISE[0, 1:]], *NOISE[1:].tolist()]
    input_dir = write_frames(
        tmp_path,
        [*VALID_FRAMES, *INVALID_FRAMES, np.where(SPIKE, NAN, NOISE), with_null],
        labels,
    )
    assert_matches_sql(
        frames.class_band_profiles(spark, input_dir),
        frames_sql.CLASS_BAND_PROFILES,
        input_dir,
    )


def test_normalizes_raw_labels_by_lookup_and_keywords(spark, tmp_path):
    expected = [
        ("Normal_3", "Normal", "Normal"),
        ("IR_007_0", "Inner_Race", "Inner_Race"),
        ("Ball_007_2", "Ball", "Ball"),
        ("OR_007_6_1", "Outer_Race", "Outer_Race"),
        ("Normal_4", None, "Normal"),
        (" IR_007_0", None, "Inner_Race"),
        ("abnormal inner", None, "Normal"),
        ("repaired", None, "Inner_Race"),
        ("ﬁre", None, "Inner_Race"),
        ("b_021", None, "Ball"),
        ("B021", None, "Unknown"),
        ("outer@6", None, "Outer_Race"),
        ("", None, "Unknown"),
        (None, None, "Unknown"),
    ]
    input_dir = write_frames(
        tmp_path, [None] * len(expected), [raw_label for raw_label, _, _ in expected]
    )
    assert_rows(
        frames.normalize_frame_labels(spark, input_dir).drop("sample_id"), expected
    )


def test_label_counts_distinguish_null_from_empty_string(spark, tmp_path):
    actual = frames.raw_label_census(
        spark, write_frames(tmp_path, [None] * 5, [None, "", "", "", "Normal_0"])
    )
    assert_rows(
        actual,
        [
            (None, "Unknown", 1, 20, 25),
            ("", "Unknown", 3, 60, 75),
            ("Normal_0", "Normal", 1, 20, 100),
        ],
    )


def test_infers_class_from_file_name(spark):
    expected = [
        ("B007_IR.mat", "Ball", "ball"),
        ("PAIR_OR.mat", "Inner_Race", "inner_race"),
        ("NORMAL.mat", "Outer_Race", "outer_race"),
        ("ir_or_b0.mat", "Normal", "normal"),
    ]
    names = spark.createDataFrame([row[:1] for row in expected], "source_file string")
    assert_rows(
        names.select("source_file", classify_by_file_name(), infer_signal_label()),
        expected,
    )
