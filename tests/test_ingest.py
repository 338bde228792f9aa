"""Tests for landing folder ingestion and file decoding. The corrupt and malicious files are synthetic."""

import io
import json
import zipfile
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from rotorlens.errors import MissingInputError
from rotorlens.plans import ingest
from rotorlens.sources.landing import read_deliveries
from tests.support import (
    INF,
    NAN,
    assert_rows,
    mat_bytes,
    npz_bytes,
    reference_features,
    write_rows,
)

FRAMES = np.random.default_rng(7).integers(-300, 300, (3, 4, 5)).astype(np.float64)
LABELS = np.array(["Normal_0", " prüf IR ", ""])
MATRIX = np.array([[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]])
NOON = datetime(2025, 3, 3, 12)


class UnpickleDetector:
    """Pickle payload that creates a marker file when unpickled."""

    def __init__(self, path):
        self.path = path

    def __reduce__(self):
        return Path.touch, (self.path,)


def landing(folder, files):
    (folder / "landing").mkdir()
    for file_id, (name, content) in enumerate(files):
        (folder / "landing" / f"{file_id}~{name}").write_bytes(content)
    return str(folder / "landing")


def write_raw_files(folder, files):
    return write_rows(
        folder,
        "raw_files",
        [(i, name, NOON, content) for i, (name, content) in enumerate(files)],
    )


def zip_bytes(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(f"{name}.npy", content)
    return buffer.getvalue()


def test_reads_matching_landing_files_with_id_and_name(spark, tmp_path):
    (tmp_path / "line 4").mkdir()
    (tmp_path / "7~pr%C3%BCf%3A%20a+b%2525.npz").write_bytes(b"x")
    (tmp_path / "8~nothing%20here.npz").write_bytes(b"")
    (tmp_path / "line 4/50% + more.npz").write_bytes(b"y")
    (tmp_path / "other.NPZ").write_bytes(b"z")
    actual = read_deliveries(spark, str(tmp_path), "*.npz")
    expected = [
        (7, "prüf: a+b%25.npz", b"x"),
        (8, "nothing here.npz", b""),
        (None, "50% + more.npz", b"y"),
    ]
    assert_rows(
        actual.selectExpr(
            "if(file_id IN (7, 8), file_id, null)", "file_name", "content"
        ),
        expected,
    )


def test_quarantines_hidden_files_and_duplicate_ids(spark, tmp_path, either_join):
    folder = tmp_path / "landing"
    for name in (
        "a.npz",
        "_rig.npz",
        "7~b.npz",
        "line/7~c.npz",
        "line/deep/.d.npz",
        "_work/e.npz",
        "_SUCCESS",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(npz_bytes(data=FRAMES, labels=LABELS))
    assert ingest.build_features_job(
        spark, str(folder), str(tmp_path / "out")
    ).count() == len(FRAMES)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("file_id"),
        [
            ("_rig.npz", "hidden_name"),
            (".d.npz", "hidden_name"),
            ("b.npz", "id_clash"),
            ("c.npz", "id_clash"),
        ],
    )


def test_frames_round_trip_across_storage_layouts(spark, tmp_path):
    layouts = [
        FRAMES,
        FRAMES.astype(">f4"),
        FRAMES.astype("<i2"),
        np.asfortranarray(FRAMES),
    ]
    files = [
        ("a.npz", npz_bytes(i % 2, data=data, labels=LABELS.astype(">U12")))
        for i, data in enumerate(layouts)
    ]
    actual = ingest.decode_frames_job(
        spark, landing(tmp_path, files), str(tmp_path / "out")
    )
    assert_rows(
        actual,
        [(i, k, LABELS[k], FRAMES[k].tolist()) for i in range(4) for k in range(3)],
    )


def test_truncates_frames_and_labels_to_shorter_array(spark, tmp_path):
    files = [
        (
            "few labels.npz",
            npz_bytes(
                data=np.array([[[NAN, 1]], [[INF, 2]], [[3, 4]]]), labels=LABELS[:2]
            ),
        ),
        ("no frames.npz", npz_bytes(data=FRAMES[:0], labels=LABELS)),
        (
            "no cells.npz",
            npz_bytes(data=np.zeros((1, 2, 0)), labels=np.array([b"bytes"])),
        ),
    ]
    actual = ingest.decode_frames_job(
        spark, landing(tmp_path, files), str(tmp_path / "out")
    )
    assert_rows(
        actual,
        [
            (0, 0, LABELS[0], [[None, 1]]),
            (0, 1, LABELS[1], [[None, 2]]),
            (2, 0, "bytes", [[], []]),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).isEmpty()


def test_large_archive_is_decoded_in_several_batches(spark, tmp_path):
    data = np.arange(1500, dtype=np.int16)[:, None, None] * np.ones((32, 32), np.int16)
    files = [
        ("big.npz", npz_bytes(True, data=data, labels=np.arange(1500).astype(str)))
    ]
    actual = ingest.decode_frames_job(
        spark, landing(tmp_path, files), str(tmp_path / "out")
    )
    assert_rows(
        actual.selectExpr("frame_index", "label", "spec[31][31]"),
        [(k, str(k), k) for k in range(1500)],
    )


def test_feature_job_writes_all_outputs_and_is_idempotent(spark, tmp_path):
    data = np.concatenate([FRAMES[:2], FRAMES[2:] * INF])
    folder = landing(
        tmp_path,
        [
            ("a.npz", npz_bytes(data=data, labels=LABELS)),
            ("b.npz", b""),
            ("c.NPZ", b"?"),
        ],
    )
    out = tmp_path / "out"
    classes = ["Normal", "Inner_Race", "Unknown"]
    for _ in range(2):
        actual = ingest.build_features_job(spark, folder, str(out))
        assert_rows(
            actual,
            [
                (0, k, *reference_features(data[k]), classes[k], LABELS[k])
                for k in range(3)
            ],
        )
    csv_df = spark.read.csv(str(out / "features_csv"), header=True)
    assert (csv_df.columns, csv_df.count()) == (actual.columns, 3)
    assert_rows(spark.read.parquet(str(out / "quarantine")), [(1, "b.npz", "empty")])
    label_distribution = spark.read.parquet(str(out / "label_shares")).where(
        "column_name = 'label'"
    )
    assert_rows(label_distribution, [("label", name, 1, 100 / 3) for name in classes])


@pytest.mark.parametrize(
    "job",
    [
        ingest.build_features_job,
        ingest.decode_frames_job,
        ingest.ingest_signals_job,
        ingest.inspect_landing_job,
    ],
)
def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path, job):
    assert job(spark, landing(tmp_path, []), str(tmp_path / "out")).isEmpty()
    with pytest.raises(MissingInputError, match="landing folder"):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "out"))


def test_rejected_files_report_first_matching_reason(spark, tmp_path):
    payload = np.array([UnpickleDetector(tmp_path / "sprung")], dtype=object)
    archive = npz_bytes(data=FRAMES, labels=LABELS)
    recording = mat_bytes({"x": MATRIX})
    cases = [
        ("a.npz", b"", "empty"),
        ("a.npz", archive[:-30], "unreadable"),
        ("a.npz", archive[:300] + b"\xff" + archive[301:], "unreadable"),
        ("a.npz", zip_bytes(data=b"not an array"), "unreadable"),
        ("a.npz", npz_bytes(data=payload), "missing_array"),
        ("a.npz", npz_bytes(data=FRAMES[0], labels=payload), "pickled"),
        ("a.npz", npz_bytes(data=FRAMES[0], labels=LABELS), "bad_shape"),
        ("a.npz", npz_bytes(data=FRAMES, labels=np.arange(3)), "bad_shape"),
        ("a.npz", npz_bytes(data=FRAMES, labels=LABELS, extra=payload), None),
        ("a.mat", b"", "empty"),
        ("a.mat", recording[:100], "unreadable"),
        ("a.mat", recording[:132], "unreadable"),
        ("a.mat", recording[:-8], "unreadable"),
        ("a.mat", mat_bytes({"x": MATRIX}, compressed=True)[:-2] + b"??", "unreadable"),
        ("a.mat", mat_bytes({}), "no_signal"),
        ("a.mat", mat_bytes({"__meta": MATRIX}), "no_signal"),
        ("a.mat", mat_bytes({"note": "text", "x": MATRIX}), "not_numeric"),
        ("a.mat", mat_bytes({"x": MATRIX * 1j}), "not_numeric"),
        ("a.mat", recording + b"damage after the signal", None),
        ("a.txt", b"", None),
    ]
    actual = ingest.raw_file_rejects(
        spark, write_raw_files(tmp_path, [case[:2] for case in cases])
    )
    assert_rows(
        actual,
        [(i, name, reason) for i, (name, _, reason) in enumerate(cases) if reason],
    )
    assert not (tmp_path / "sprung").exists()


def test_decoders_do_not_crash_on_corrupt_files(spark, tmp_path):
    valid_files = [
        ("a.npz", npz_bytes(compressed, data=FRAMES[:1], labels=LABELS))
        for compressed in (False, True)
    ]
    valid_files += [
        ("a.mat", mat_bytes({"__a": "t", "x": MATRIX}, compressed))
        for compressed in (False, True)
    ]
    files = [
        (name, corrupted)
        for name, content in valid_files
        for i in range(len(content))
        for corrupted in (
            content[:i],
            *(content[:i] + bytes([byte]) + content[i + 1 :] for byte in (0, 15, 255)),
        )
    ]
    rejected_df = ingest.raw_file_rejects(spark, write_raw_files(tmp_path, files))
    assert len(files) / 4 < rejected_df.count() < len(files)


def test_signals_are_flattened_in_row_major_order_and_written_as_csv(spark, tmp_path):
    files = [
        ("B007.mat", mat_bytes({"__skip": MATRIX * 9, "x": MATRIX, "rpm": MATRIX * 7})),
        (
            "IR%2C%22a%22.mat",
            mat_bytes({"signal": MATRIX.astype("f4")}, compressed=True),
        ),
        ("OR.mat", mat_bytes({"x": MATRIX.astype("i2")}, order=">")),
        ("scalar.mat", mat_bytes({"x": np.uint8(200)})),
        ("bad values.mat", mat_bytes({"x": np.array([NAN, -INF])})),
        ("text.mat", mat_bytes({"x": "text"})),
    ]
    actual = ingest.ingest_signals_job(
        spark, landing(tmp_path, files), str(tmp_path / "out")
    )
    file_labels = [
        ("B007.mat", "ball"),
        ('IR,"a".mat', "inner_race"),
        ("OR.mat", "outer_race"),
    ]
    expected = [
        (i, name, pos, pos + 1, label)
        for i, (name, label) in enumerate(file_labels)
        for pos in range(6)
    ]
    expected += [
        (3, "scalar.mat", 0, 200, "normal"),
        *((4, "bad values.mat", pos, None, "normal") for pos in (0, 1)),
    ]
    assert_rows(actual, expected)
    assert_rows(
        spark.read.csv(
            str(tmp_path / "out/signals_csv"), actual.schema, header=True, escape='"'
        ),
        expected,
    )
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert report == {"rows": 21, "skipped_files": 1, "columns": actual.columns}


def test_long_recording_preserves_sample_positions(spark, tmp_path):
    folder = landing(
        tmp_path,
        [("long.mat", mat_bytes({"x": np.arange(150_000.0)}, compressed=True))],
    )
    actual = ingest.ingest_signals_job(spark, folder, str(tmp_path / "out"))
    assert actual.selectExpr(
        "count(DISTINCT pos)", "count_if(pos = value)"
    ).first() == (150_000, 150_000)


def test_inspection_profiles_arrays_and_tolerates_unreadable_files(spark, tmp_path):
    arrays = {
        "cube": np.arange(24.0).reshape(2, 2, 6),
        "table": np.arange(24, dtype=">i4").reshape(2, 12),
        "line": np.array([1.0, 3.0], "f4"),
        "holed": np.array([1.0, NAN]),
        "scalar": np.int64(5),
        "short_ints": np.array([1], "i2"),
        "nothing": np.zeros(0),
        "labels": LABELS,
        "objects": np.array([{}], dtype=object),
    }
    files = [
        ("a.npz", npz_bytes(**arrays)),
        ("cut.npz", b"PK"),
        ("a.csv", b"x,y\n1,2\n"),
        ("b.csv", b""),
    ]
    out, null_stats = tmp_path / "out", (None,) * 4
    assert_rows(
        ingest.inspect_landing_job(spark, landing(tmp_path, files), str(out)).drop(
            "file_id"
        ),
        [
            ("cube", [2, 2, 6], "float64", [0, 1, 2, 3, 4], *null_stats),
            ("table", [2, 12], "int32", list(range(10)), *null_stats),
            ("line", [2], "float32", [1, 3], 1, 3, 2, 1),
            ("holed", [2], "float64", [1, None], *null_stats),
            ("scalar", [], "int64", None, *null_stats),
            ("short_ints", [1], "int16", None, *null_stats),
            ("nothing", [0], "float64", None, *null_stats),
            ("labels", [3], "text", None, *null_stats),
        ],
    )
    assert json.loads((out / "report.json").read_text()) == {
        "archives": 2,
        "csv_files": 2,
        "unreadable_archives": 1,
    }
    assert_rows(
        spark.read.parquet(str(out / "csv_previews")).select("file_id", "readable"),
        [(2, True), (3, False)],
    )


def test_csv_previews_skip_empty_lines_and_reject_invalid_utf8(spark, tmp_path):
    files = [
        ("a.csv", b"\r\n a,b\r\n\n1\n2\r\n3\n4\n5\n6"),
        ("b.csv", b"a\n\xff"),
        ("c.csv", b"\n"),
        ("d.csv", b","),
    ]
    assert_rows(
        ingest.inspect_csv_files(spark, write_raw_files(tmp_path, files)),
        [
            (0, True, 2, [" a", "b"], 5, ["1", "2", "3"]),
            (1, False, None, None, None, None),
            (2, False, None, None, None, None),
            (3, True, 2, ["", ""], 0, []),
        ],
    )


def test_infers_csv_column_types_and_roles(spark, tmp_path):
    files = [
        (
            "a.csv",
            b"class,whole,part,huge,fault,gap\n1, -2 ,1e3,1e999,0,4,extra\n2,3,4,5,1",
        ),
        ("b.csv", b"Label"),
    ]
    assert_rows(
        ingest.discover_csv_schema(spark, write_raw_files(tmp_path, files)),
        [
            (0, 1, "class", 0, "int64", False, True),
            (0, 2, "whole", 0, "int64", False, True),
            (0, 3, "part", 0, "float64", False, True),
            (0, 4, "huge", 0, "object", False, False),
            (0, 5, "fault", 0, "int64", True, False),
            (0, 6, "gap", 1, "float64", False, True),
            (1, 1, "Label", 0, "object", True, False),
        ],
    )


def test_file_summary_groups_by_case_sensitive_extension(spark, tmp_path):
    files = [
        ("a.npz", b"12"),
        ("a.npz", b""),
        ("a.npz.NPZ", b"1"),
        ("bare", b"123"),
        ("dot.", b""),
    ]
    assert_rows(
        ingest.raw_file_census(spark, write_raw_files(tmp_path, files)),
        [
            ("npz", 2, 1, 1, 2, 2, NOON),
            ("NPZ", 1, 1, 0, 1, 1, NOON),
            ("", 2, 2, 1, 3, 3, NOON),
        ],
    )
