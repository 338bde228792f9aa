"""Tests for streaming jobs under restarts, duplicate input and out-of-order data."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from rotorlens.errors import UnusableDataError
from rotorlens.session import LARGE_STATE_SETTINGS
from rotorlens.sources.keyed_table import KeyedTable
from rotorlens.streaming import archives, closed_hours, frames, monitoring, scoring
from rotorlens.streaming.deliveries import WatchedFolder
from rotorlens.streaming.running import HORIZON_SETTING, stream_table
from tests.support import (
    NAN,
    assert_rows,
    feature_row,
    npz_bytes,
    signal_rows,
    request_body,
    settings,
    shuffled,
    reference_features,
    upload_body,
    write_rows,
    write_stump,
)


def at(hours):
    """Return a timestamp offset from midnight on a DST transition day (02:00 to 03:00 in the session time zone)."""
    return datetime(2025, 3, 9) + timedelta(hours=hours)


def request_row(request_id, event_hour, value=0, delay=0, sensor=1):
    return (
        request_id,
        sensor,
        at(event_hour),
        at(event_hour + delay),
        request_body(value),
    )


def write_batches(input_dir, table_name, *batches):
    """Write each batch to a separate file in the input directory and return the directory path."""
    for rows in batches:
        write_rows(
            input_dir, table_name, rows, file_name=str(len(list(input_dir.glob("*"))))
        )
    return str(input_dir)


def fail_after_first_call(monkeypatch, target, name):
    """Patch a function to raise after its first call completes, simulating a crash just before the batch commit."""
    original = getattr(target, name)

    def call_then_raise(*args):
        monkeypatch.setattr(target, name, original)
        original(*args)
        raise InterruptedError

    monkeypatch.setattr(target, name, call_then_raise)


def test_requests_are_processed_exactly_once_after_crash_and_redelivery(
    spark, tmp_path, monkeypatch
):
    malformed = (3, None, None, at(0), "{")
    wrong_count = (4, 1, at(0), at(0), '{"features": []}')
    input_dir = write_batches(
        tmp_path / "inbox",
        "score_requests",
        [request_row(1, 0), request_row(1, 0), malformed],
    )
    job_args = (spark, input_dir, write_stump(tmp_path), str(tmp_path / "out"))
    fail_after_first_call(monkeypatch, scoring, "append_batch")
    with pytest.raises(StreamingQueryException):
        scoring.answer_requests_job(*job_args)
    write_batches(
        tmp_path / "inbox",
        "score_requests",
        [request_row(2, -900, 9), malformed],
        [request_row(1, 0), wrong_count],
    )
    assert_rows(
        scoring.answer_requests_job(*job_args, max_files=1).select(
            "request_id", "status", "prediction", "p_normal"
        ),
        [
            (1, "success", "Normal", 1),
            (2, "success", "Inner_Race", 0),
            (3, "malformed", None, None),
            (4, "wrong_count", None, None),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/rejects")).select("body"),
        [(malformed[4],), (wrong_count[4],)],
    )


def test_each_upload_gets_one_receipt_including_empty_files(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job_args = (spark, str(landing_dir), write_stump(tmp_path), str(tmp_path / "out"))
    (landing_dir / "1~a.csv").write_text(upload_body(0, 9, 0, 0))
    (landing_dir / "2~a.csv").write_text("")
    fail_after_first_call(monkeypatch, scoring, "append_batch")
    with pytest.raises(StreamingQueryException):
        scoring.watch_uploads_job(*job_args)
    (landing_dir / "3~a.csv").write_text(upload_body("x"))
    (landing_dir / "4~a.csv").write_text("")
    rejected = [
        (*id_and_status, 0, 0, 0, 0, 0, None)
        for id_and_status in [(2, "empty"), (3, "bad_rows"), (4, "empty")]
    ]
    assert_rows(
        scoring.watch_uploads_job(*job_args, max_files=1),
        [(1, "success", 4, 0, 1, 3, 0, 0.875), *rejected],
    )
    assert_rows(
        spark.read.json(str(tmp_path / "out/responses")).select("upload_id", "count"),
        [(1, 4)],
    )


def test_hourly_counts_update_across_batches_and_recover_from_crash(
    spark, tmp_path, monkeypatch
):
    input_dir = write_batches(
        tmp_path / "inbox",
        "score_requests",
        [request_row(1, 2), request_row(2, 3), request_row(3, 50)],
    )
    job_args = (spark, input_dir, write_stump(tmp_path), str(tmp_path / "out"))
    fail_after_first_call(monkeypatch, KeyedTable, "put")
    with pytest.raises(StreamingQueryException):
        monitoring.hourly_classes_job(*job_args)
    valid_rows = [
        request_row(1, 2),
        request_row(4, 2.999, 9, delay=2),
        request_row(5, 2.5),
        request_row(6, 2.5),
    ]
    invalid_rows = [
        request_row(7, 2, delay=2.001),
        request_row(8, 2, delay=-0.001),
        (9, 1, None, at(2), request_body(0)),
    ]
    write_batches(
        tmp_path / "inbox",
        "score_requests",
        valid_rows,
        [*invalid_rows, (10, 1, at(2), at(2), None)],
    )
    assert_rows(
        monitoring.hourly_classes_job(*job_args, max_files=1),
        [
            (at(2), "Normal", 3, 75, 1),
            (at(2), "Inner_Race", 1, 25, 0.5),
            (at(3), "Normal", 1, 100, 1),
            (at(50), "Normal", 1, 100, 1),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out/requests")).where(
        "outcome = 'set_aside'"
    )
    expected_reasons = [
        (7, "late"),
        (8, "stamped_ahead"),
        (9, "no_measurement_time"),
        (10, "malformed"),
    ]
    assert_rows(rejected_df.select("request_id", "reason"), expected_reasons)


def test_sensor_statistics_merge_across_restarts_with_state_on_disk(spark, tmp_path):
    first_batch = [
        request_row(1, 0, 1),
        request_row(2, 24, 7),
        request_row(3, 5, sensor=None),
    ]
    second_batch = [request_row(4, 23.9, 3), request_row(1, 0, 1)]
    with settings(spark, LARGE_STATE_SETTINGS):
        for batch in (first_batch, second_batch):
            input_dir = write_batches(tmp_path / "inbox", "score_requests", batch)
            result_df = monitoring.sensor_statistics_job(
                spark, input_dir, str(tmp_path / "out")
            )
    assert result_df.count() == 2 * 19
    expected = [
        (at(0), 1, "rms", 2, 2, 2**0.5, 1, 3),
        (at(24), 1, "rms", 1, 7, None, 7, 7),
    ]
    assert_rows(result_df.where("feature = 'rms'"), expected)


def test_watermark_drops_only_rows_older_than_horizon(spark, tmp_path):
    first_batch = [request_row(1, 0), request_row(2, 47, delay=2), request_row(3, 50)]
    second_batch = [
        request_row(1, 0),
        request_row(2, 47, delay=2),
        request_row(4, 1),
        request_row(5, 47.5, delay=2),
    ]
    with settings(spark, {HORIZON_SETTING: "1 hour"}):
        for batch in (first_batch, second_batch):
            input_dir = write_batches(tmp_path / "inbox", "score_requests", batch)
            result_df = monitoring.sensor_statistics_job(
                spark, input_dir, str(tmp_path / "out")
            )
    assert_rows(
        result_df.select("window_start", "n").distinct(),
        [(at(0), 1), (at(24), 2), (at(48), 1)],
    )


def test_monitor_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitoring.sensor_statistics_job,
            spark,
            str(tmp_path / "inbox"),
            str(tmp_path / "out"),
            "1 second",
        )
        deadline = time.monotonic() + 120
        while (
            len(spark.streams.active) < 2
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        write_rows(tmp_path, "score_requests", [request_row(1, 0, 5)])
        (tmp_path / "score_requests.parquet").rename(tmp_path / "inbox/0.parquet")
        success_marker = tmp_path / "out/windows/000000000000-changes/_SUCCESS"
        while (
            not success_marker.exists()
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        for query in spark.streams.active[:1]:
            query.stop()
        assert_rows(future.result().select("n", "mean").distinct(), [(1, 5)])
    assert not spark.streams.active


def test_drift_assigns_each_request_to_six_sliding_windows(spark, tmp_path):
    baseline_rows = [
        feature_row(1, "Normal", 1.0),
        feature_row(2, "Normal", 2.0, rms=NAN),
        feature_row(3, "Ball", 50.0),
    ]
    features_path = (
        f"{write_rows(tmp_path, 'feature_rows', baseline_rows)}/feature_rows.parquet"
    )
    input_dir = write_batches(
        tmp_path / "inbox",
        "score_requests",
        [request_row(1, 5.5, 2)],
        [request_row(2, 6, 3)],
    )
    result_df = monitoring.baseline_drift_job(
        spark, input_dir, features_path, write_stump(tmp_path), str(tmp_path / "out")
    )
    expected = [
        (at(0), 1, 2, 1),
        *((at(hour), 2, 2.5, 1.5) for hour in range(1, 6)),
        (at(6), 1, 3, 2),
    ]
    assert_rows(
        result_df.where("feature = 'rms'").drop("prediction", "feature"), expected
    )


@pytest.mark.parametrize(
    ("label", "message"), [("Ball", "labelled Normal"), ("Normal", "no value for: rms")]
)
def test_drift_requires_complete_baseline(spark, tmp_path, label, message):
    features_path = f"{write_rows(tmp_path, 'feature_rows', [feature_row(1, label, rms=None)])}/feature_rows.parquet"
    input_dir = write_batches(tmp_path / "inbox", "score_requests", [])
    with pytest.raises(UnusableDataError, match=message):
        monitoring.baseline_drift_job(
            spark,
            input_dir,
            features_path,
            write_stump(tmp_path),
            str(tmp_path / "out"),
        )


class TestClosedHours:
    @pytest.fixture
    def after(self, spark, tmp_path):
        def run_batch(*requests):
            input_dir = write_batches(tmp_path / "inbox", "score_requests", requests)
            hourly_df = closed_hours.closed_hours_job(
                spark, input_dir, write_stump(tmp_path), str(tmp_path / "out")
            )
            return hourly_df.select("window_start", "n")

        return run_batch

    def test_closed_windows_are_emitted_once_and_never_updated(
        self, spark, after, tmp_path
    ):
        future_dated = request_row(9, 99, delay=-95)
        pre_epoch = request_row(8, -500_000, delay=500_002)
        assert_rows(
            after(
                request_row(1, 1.5),
                request_row(2, 2.1),
                request_row(3, 4.9),
                future_dated,
                pre_epoch,
            ),
            [(at(1), 1)],
        )
        too_late = request_row(4, 1.6, delay=4)
        late_in_open_window = request_row(5, 2.2, delay=3)
        malformed = (7, 1, at(5), at(5), "{")
        assert_rows(
            after(
                too_late,
                late_in_open_window,
                malformed,
                request_row(2, 2.1),
                request_row(6, 5),
            ),
            [(at(1), 1), (at(2), 2)],
        )
        rejected_df = spark.read.parquet(str(tmp_path / "out/rejects")).select(
            "request_id", "reason"
        )
        assert_rows(
            rejected_df,
            [(9, "stamped_ahead"), (8, "late"), (4, "late"), (7, "malformed")],
        )

    def test_watermark_ignores_one_far_future_request_but_advances_on_several(
        self, spark, after, tmp_path, monkeypatch
    ):
        fail_after_first_call(monkeypatch, closed_hours, "write_document")
        with pytest.raises(StreamingQueryException):
            after(request_row(1, 1.5), request_row(2, 2.1), request_row(3, 5000))
        assert_rows(
            after(request_row(4, 2.5), request_row(5, 5)), [(at(1), 1), (at(2), 2)]
        )
        requests_after_gap = (
            request_row(request_id, 900 + request_id / 10) for request_id in (6, 7, 8)
        )
        assert_rows(after(*requests_after_gap), [(at(1), 1), (at(2), 2), (at(5), 1)])
        rejected_df = spark.read.parquet(str(tmp_path / "out/rejects")).select(
            "request_id", "reason"
        )
        assert_rows(rejected_df, [(3, "implausible_time")])


def test_frames_are_assembled_across_batches_and_restarts_and_emitted_once(
    spark, tmp_path
):
    values = np.random.default_rng(14).normal(size=3000) + np.repeat([0, 9, 0], 1000)
    samples = signal_rows("a", values, 63 * 1024) + signal_rows("stuck", [1.0] * 1024)
    samples = shuffled(samples + signal_rows("holed", [NAN, *range(1023)]))
    job_args = (
        spark,
        str(tmp_path / "inbox"),
        write_stump(tmp_path),
        str(tmp_path / "out"),
    )
    write_batches(tmp_path / "inbox", "signals", samples[:3000] * 2)
    assert frames.classify_frames_job(*job_args).isEmpty()
    write_batches(tmp_path / "inbox", "signals", samples[2000:], samples)
    rms_and_kurtosis = [
        reference_features(values[start : start + 1024].reshape(32, 32))[5:7]
        for start in (0, 1024)
    ]
    assert_rows(
        frames.classify_frames_job(*job_args, max_files=1),
        [
            ("a", 63, *rms_and_kurtosis[0], "Normal", 1),
            ("a", 64, *rms_and_kurtosis[1], "Inner_Race", 0.5),
            ("stuck", 0, 1, None, None, None),
        ],
    )


def archive(n_frames):
    return npz_bytes(data=np.ones((n_frames, 2, 2)), labels=np.array(["Normal_0"] * 3))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_keeps_latest_valid_archive_regardless_of_arrival_order(spark, tmp_path, order):
    batches = [
        [
            (1, "a.npz", at(1), archive(3)),
            (2, "b.npz", at(1), archive(2)),
            (7, "c.npz", at(1), archive(2)),
        ],
        [
            (3, "a.npz", at(2), archive(1)),
            (4, "b.npz", at(2), archive(0)),
            (8, "c.npz", at(1), archive(1)),
        ]
        * 2,
        [
            (5, "a.npz", at(3), b"broken"),
            (6, "a.npz", at(0), archive(2)),
            (3, "a.npz", at(2), archive(1)),
        ],
    ]
    for batch_index in order:
        raw_files_df = stream_table(
            spark,
            write_batches(tmp_path / "inbox", "raw_files", batches[batch_index]),
            "raw_files",
        )
        result_df = archives.refresh_features(raw_files_df, str(tmp_path / "out"))
    expected_values = (*reference_features(np.ones((2, 2))), "Normal", "Normal_0")
    assert_rows(
        result_df,
        [("a.npz", 0, 3, *expected_values), ("c.npz", 0, 8, *expected_values)],
    )


def test_ingests_archives_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_id, content in enumerate([archive(3), archive(2), b"", b"broken"]):
        (landing_dir / f"{file_id}~a.npz").write_bytes(content)
    result_df = archives.refresh_features_job(
        spark, str(landing_dir), str(tmp_path / "out"), max_files=2
    )
    assert_rows(
        result_df.select("file_name", "frame_index", "file_id"),
        [("a.npz", 0, 1), ("a.npz", 1, 1)],
    )
    quarantine_df = archives.quarantine_table(spark, str(tmp_path / "out")).read()
    assert_rows(quarantine_df, [(2, "a.npz", "empty"), (3, "a.npz", "unreadable")])

    backdated_path = landing_dir / "4~old.npz"
    backdated_path.write_bytes(archive(1))
    os.utime(backdated_path, (10**9, 10**9))
    assert (
        archives.refresh_features_job(
            spark, str(landing_dir), str(tmp_path / "out")
        ).count()
        == 3
    )


def test_overwritten_archive_replaces_its_frames_even_with_older_mtime(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    path = tmp_path / "landing/rig [1] 50% ü.npz"
    job_args = (spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    for n_frames, mtime in [(3, 10**9), (1, 10**9 + 5), (2, 10**8)]:
        path.write_bytes(archive(n_frames))
        os.utime(path, (mtime, mtime))
        assert_rows(
            archives.refresh_features_job(*job_args).select("file_name"),
            [(path.name,)] * n_frames,
        )
    archives.refresh_features_job(*job_args)
    assert len(list(tmp_path.glob("out/manifest/*/*.parquet"))) == 3


def test_overwritten_hidden_and_removed_uploads_get_separate_receipts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for file_name in ("a.csv", "_b.csv", "c.csv"):
        (landing_dir / file_name).write_text(upload_body(0))
    WatchedFolder(spark, str(landing_dir), "*", "*.csv", output_dir).survey()
    (landing_dir / "c.csv").rename(tmp_path / "c.csv")
    scoring.watch_uploads_job(
        spark, str(landing_dir), write_stump(tmp_path), output_dir
    )
    (landing_dir / "a.csv").write_text(upload_body(0, 9))
    receipts_df = scoring.watch_uploads_job(
        spark, str(landing_dir), str(tmp_path), output_dir
    )
    assert receipts_df.select("upload_id").distinct().count() == 4
    assert_rows(
        spark.read.parquet(f"{output_dir}/receipts").select(
            "file_name", "status", "n_scored"
        ),
        [
            ("a.csv", "success", 1),
            ("a.csv", "success", 2),
            ("_b.csv", "hidden_name", 0),
            ("c.csv", "withdrawn", 0),
        ],
    )


def test_watcher_with_trigger_interval_keeps_polling_for_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    watcher = WatchedFolder(
        spark, str(tmp_path / "landing"), "*", "*", str(tmp_path / "out")
    )
    processed_rows = []
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            watcher.process,
            lambda batch_df, _: processed_rows.extend(batch_df.collect()),
            "1 second",
        )
        deadline = time.monotonic() + 120
        while (
            len(spark.streams.active) < 2
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        (tmp_path / "a.csv").write_text("late")
        (tmp_path / "a.csv").rename(tmp_path / "landing/a.csv")
        while not processed_rows and not future.done() and time.monotonic() < deadline:
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert [(row.file_name, row.content) for row in processed_rows] == [
        ("a.csv", b"late")
    ]
