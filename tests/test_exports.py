"""Tests for feature CSV load, export, merge and condition comparison jobs. Malformed lines are synthetic."""

import json
from itertools import product

import pytest

from rotorlens.errors import MissingInputError, UnusableDataError
from rotorlens.plans import conditions, exports, profiling
from rotorlens.sources import keyed_table
from rotorlens.sources.feature_csv import RECORD_COLUMNS, read_numbered_lines
from rotorlens.sources.feature_table import read_features, read_records
from rotorlens.vocabulary import FEATURES
from tests.support import INF, NAN, assert_rows, feature_row, settings, write_rows

HEADER = ",".join(RECORD_COLUMNS)


def line(sample_id, label="Normal", value="1", **features):
    return ",".join(
        [
            str(sample_id),
            *(str(features.get(name, value)) for name in FEATURES),
            label,
            "typed",
        ]
    )


def write_exports(folder, *files):
    (folder / "exports").mkdir(exist_ok=True)
    for export_id, lines in enumerate(files, 1):
        (folder / f"exports/v2 export-{export_id:03d}.csv").write_bytes(
            "\r\n".join([HEADER, *lines]).encode()
        )
    return str(folder / "exports")


def test_parses_only_finite_decimal_numbers(spark, tmp_path):
    valid = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "7.": 7, "1E-2": 0.01, "1e-999": 0}
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "0.12g",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "1 2",
        "٣",
    ]
    cells = [*valid, *invalid]
    input_dir = write_rows(
        tmp_path,
        "feature_lines",
        [(1, i, line(i, mean=cell)) for i, cell in enumerate(cells)],
    )
    actual = exports.load_feature_csv(spark, input_dir).select(
        "sample_id", "mean", "n_missing"
    )
    assert_rows(
        actual,
        [(i, valid.get(cell), int(cell in invalid)) for i, cell in enumerate(cells)],
    )


def test_quarantines_malformed_lines_and_skips_headers(spark, tmp_path):
    lines = [
        line(1, ' "x '),
        "",
        HEADER,
        line(2) + ",",
        line(-3),
        line("9" * 19),
        line(" 4"),
        line("007", ""),
    ]
    actual = exports.load_exports_job(
        spark, write_exports(tmp_path, lines), str(tmp_path / "out")
    )
    assert_rows(
        actual.select("export_id", "line_no", "sample_id", "label"),
        [(1, 1, 1, ' "x '), (1, 8, 7, None)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select(
            "line_no", "reason"
        ),
        [
            (2, "blank"),
            (4, "wrong_field_count"),
            (5, "bad_sample_id"),
            (6, "bad_sample_id"),
            (7, "bad_sample_id"),
        ],
    )


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = [[line(1000 * export_id + i) for i in range(300)] for export_id in (1, 2)]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = read_numbered_lines(spark, write_exports(tmp_path, *files))
    assert_rows(
        actual,
        [
            (i, k, text)
            for i, lines in enumerate(files, 1)
            for k, text in enumerate([HEADER, *lines])
        ],
    )


def test_export_round_trips_doubles_and_strings(spark, tmp_path):
    labels = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(' ,"\\\n\r\t\0#\ufeffü', repeat=size)
    ]
    labels += ["null", "NaN", "label", "😀" * 5000]
    numbers = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 2e23, INF, -INF, None]
    rows = [
        feature_row(i, label, numbers[i % len(numbers)], label_original=label)
        for i, label in enumerate(labels)
    ]
    source = write_rows(
        tmp_path, "feature_rows", [*rows, feature_row(-1, "", NAN, label_original=None)]
    )
    for _ in range(2):
        actual = exports.export_features_job(
            spark, f"{source}/feature_rows.parquet", str(tmp_path / "out")
        )
    expected = [(-1, *[None] * 21), *(row[:-1] for row in rows)]
    assert [repr(tuple(row)) for row in actual.orderBy("sample_id").collect()] == list(
        map(repr, expected)
    )


class TestMerge:
    EXPECTED = (
        (1, None, "Ball", "a.mat", "kept"),
        (2, None, None, "b.mat", "updated"),
        (3, 8, "Normal", None, "inserted"),
        (4, 6, "Normal", None, "inserted"),
    )

    @pytest.fixture
    def merge(self, spark, tmp_path):
        initial_rows = [
            feature_row(1, "Ball", INF),
            feature_row(2, "Ball", source_file="b.mat"),
        ]
        source = (
            f"{write_rows(tmp_path, 'feature_rows', initial_rows)}/feature_rows.parquet"
        )
        first_export = [
            line(3, value=5),
            line(2),
            line(4, value=9),
            line(4, value=6),
            "broken",
        ]
        folder = write_exports(
            tmp_path, first_export, [line(3, value=8), line(2, "", "junk")]
        )

        def run_merge(path=folder, n_batches=2):
            return self.shown(
                exports.merge_exports_job(
                    spark, source, path, str(tmp_path / "out"), n_batches
                )
            )

        return run_merge

    @staticmethod
    def shown(df):
        return df.select("sample_id", "mean", "label", "source_file", "outcome")

    @pytest.mark.parametrize("n_batches", [1, 5])
    def test_upsert_keeps_latest_record_for_any_batch_count(self, merge, n_batches):
        assert_rows(merge(n_batches=n_batches), self.EXPECTED)

    def test_replaying_older_export_is_noop(self, merge, tmp_path):
        merge()
        assert_rows(merge(str(tmp_path / "exports/v2 export-001.csv")), self.EXPECTED)

    def test_interrupted_commit_preserves_previous_version(
        self, spark, merge, tmp_path, monkeypatch
    ):
        write_table = keyed_table.write_table

        def fail_on_second_batch(df, path):
            if path.endswith("2-changes"):
                write_rows(path, "feature_rows", [feature_row(99, "half written")])
                raise InterruptedError
            return write_table(df, path)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(keyed_table, "write_table", fail_on_second_batch)
            merge()
        committed_df = exports.get_merge_target(spark, str(tmp_path / "out")).read()
        assert_rows(
            committed_df.select("sample_id", "mean"),
            [(1, None), (2, 1), (3, 5), (4, 6)],
        )
        assert_rows(merge(), self.EXPECTED)


@pytest.mark.parametrize("positional", [False, True], ids=["by name", "by position"])
class TestConditions:
    @pytest.fixture
    def folder(self, tmp_path):
        healthy = [line(1, value=1), line(1, value=3), line(2, value=50, energy="")]
        faulty = [
            line(3, "Ball", 7),
            line(4, "ball ", 9, power="n/a"),
            line(5, "", 100),
            "broken",
        ]
        return write_exports(tmp_path, healthy, faulty)

    def test_comparison_uses_complete_records_only(
        self, spark, folder, tmp_path, positional
    ):
        actual = conditions.compare_conditions_job(
            spark, folder, str(tmp_path / "out"), positional
        )
        assert_rows(
            actual.where("feature = 'mean'"),
            [("Normal", "mean", 2, 2, 0), ("Ball", "mean", 1, 7, 5)],
        )
        radar = spark.read.parquet(str(tmp_path / "out/radar"))
        assert radar.count() == 40
        assert_rows(
            radar.where("point_no = 19"),
            [("Normal", 19, "mean", 0, 2), ("Ball", 19, "mean", 0, 7)],
        )

    def test_average_deviation_uses_all_non_null_values(
        self, spark, folder, tmp_path, positional
    ):
        actual = conditions.average_deviation_job(
            spark, folder, str(tmp_path / "out"), positional
        )
        expected = [("Normal", 3, 18, 0), ("Ball", 1, 7, -11), ("ball ", 0, None, None)]
        assert_rows(actual.where("feature = 'power'").drop("feature"), expected)
        transposed = (
            spark.read.parquet(str(tmp_path / "out/deviations_by_feature"))
            .orderBy("feature_index")
            .collect()
        )
        assert tuple(row.feature for row in transposed) == FEATURES
        assert transposed[FEATURES.index("power")].deviation == {
            "Normal": 0,
            "Ball": -11,
            "ball ": None,
        }
        assert json.loads((tmp_path / "out/report.json").read_text()) == {
            "lines_set_aside": 1
        }
        assert_rows(
            spark.read.parquet(str(tmp_path / "out/set_aside")),
            [("broken", "wrong_field_count")],
        )

    def test_frequency_deviation_has_one_row_per_label(
        self, spark, folder, tmp_path, positional
    ):
        actual = conditions.frequency_deviation_job(
            spark, folder, str(tmp_path / "out"), positional
        )
        assert_rows(
            actual,
            [
                ("Normal", 0, 0, 0, 0, 0),
                ("Ball", -11, -11, -11, 5, -11),
                ("ball ", -9, -9, -9, 7, None),
            ],
        )

    def test_overview_reports_shape_classes_statistics_and_missing_values(
        self, spark, folder, tmp_path, positional
    ):
        overview = profiling.overview_job(
            spark, folder, str(tmp_path / "out"), positional
        )
        actual = {row[:3]: row.value for row in overview.collect()}
        assert len(actual) == 2 + 2 * 3 + 8 * 5 + 2 * 3
        assert (
            actual["shape", "table", "rows"],
            actual["shape", "table", "columns"],
        ) == (6, 21)
        assert (
            actual["class", "Normal", "percent"],
            actual["missing", "label", "count"],
        ) == (50, 1)
        assert [
            actual["stats", "std", measure] for measure in ("q1", "median", "q3")
        ] == [4, 8, 39.75]
        report = json.loads((tmp_path / "out/report.json").read_text())
        assert (
            len(report["columns"]),
            report["label_column"],
            report["lines_set_aside"],
        ) == (21, "label", 1)
        assert [record["mean"] for record in report["first_records"]] == [
            1,
            3,
            50,
            7,
            9,
        ]

    @pytest.mark.parametrize(
        "job",
        [
            conditions.compare_conditions_job,
            conditions.average_deviation_job,
            conditions.frequency_deviation_job,
        ],
    )
    def test_jobs_raise_on_missing_baseline_or_input(
        self, spark, tmp_path, job, positional
    ):
        folder = write_exports(tmp_path, [line(1, "normal"), line(2, "Ball")])
        with pytest.raises(UnusableDataError, match="Normal"):
            job(spark, folder, str(tmp_path / "out"), positional)
        with pytest.raises(MissingInputError):
            job(spark, str(tmp_path / "absent"), str(tmp_path / "out"), positional)


class TestCsvWithIds:
    def test_extra_column_does_not_drop_rows(self, spark, data_dir, tmp_path):
        df = read_features(spark, f"{data_dir}/feature_rows.parquet")
        df.write.csv(str(tmp_path / "csv"), header=True, escape='"')
        overview = profiling.overview_job(
            spark, str(tmp_path / "csv"), str(tmp_path / "out")
        )
        assert overview.where("measure = 'rows'").first().value == df.count()

    def test_resolves_reordered_columns_by_name(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text(
            f"{HEADER.replace(',mean,std', ',std,mean')}\n{line(1, mean=2, std=3)}"
        )
        records = read_records(spark, str(tmp_path / "a.csv"), positional=False)
        assert_rows(records.rows.select("mean", "std"), [(3, 2)])

    def test_rejects_files_with_mismatched_headers(self, spark, tmp_path):
        for name, header in [
            ("a.csv", HEADER),
            ("b.csv", HEADER.replace(",mean,std", ",std,mean")),
        ]:
            (tmp_path / name).write_text(f"{header}\n{line(1, mean=2, std=3)}")
        with pytest.raises(UnusableDataError, match="different headers"):
            read_features(spark, str(tmp_path))

    def test_export_round_trips_labels_with_special_characters(self, spark, tmp_path):
        labels = ["ball, worn", "two\nlines", ' "a\\" ', "cr\r\nlf\r"]
        rows = [
            feature_row(sample_id, label) for sample_id, label in enumerate(labels, -1)
        ]
        source = f"{write_rows(tmp_path, 'feature_rows', rows)}/feature_rows.parquet"
        exports.export_features_job(spark, source, str(tmp_path))
        path = str(tmp_path / "features_csv")
        expected = [row[:-1] for row in rows]
        assert_rows(read_features(spark, path).drop("source_file"), expected)
        assert_rows(read_records(spark, path, positional=False).rows, expected)

    def test_read_features_raises_on_malformed_lines(self, spark, tmp_path):
        with pytest.raises(UnusableDataError, match="2 CSV lines are no rows"):
            read_features(
                spark,
                write_exports(tmp_path, [line(1), line("x"), line(2) + ",surplus"]),
            )


class TestSingleFile:
    def test_resolves_columns_by_name_and_generates_sample_ids(self, spark, tmp_path):
        path = tmp_path / "features.csv"
        lines = [
            ["fault", *reversed(FEATURES)],
            ["Normal", *range(19)],
            ['"Ball, worn"', *["junk"] * 18, 20],
        ]
        path.write_text("\n".join(",".join(map(str, fields)) for fields in lines))
        actual = read_features(spark, str(path)).select(
            "sample_id", "mean", "temporal_max", "label", "source_file"
        )
        assert_rows(
            actual, [(0, 18, 0, "Normal", None), (1, 20, None, "Ball, worn", None)]
        )
        deviations = conditions.average_deviation_job(
            spark, str(path), str(tmp_path / "out")
        )
        assert_rows(
            deviations.where("deviation > 0"), [("Ball, worn", "mean", 1, 20, 2)]
        )

    def test_error_lists_missing_feature_columns(self, spark, tmp_path):
        (tmp_path / "features.csv").write_text(",".join(["sample_id", *FEATURES[:-1]]))
        with pytest.raises(UnusableDataError, match="temporal_max"):
            read_features(spark, str(tmp_path / "features.csv"))

    @pytest.mark.parametrize(
        ("last_column", "n_classes"), [("Class", 2), ("remark", 0)]
    )
    def test_profiles_csv_with_arbitrary_schema(
        self, spark, tmp_path, last_column, n_classes
    ):
        path = tmp_path / "readings.csv"
        path.write_text(
            f"rpm (1/min),value,site.name,{last_column}\n1,2.5,a,x\n2,4.5,b,x\n3,,c,y\n4,8.5,d,y\n"
        )
        summary = profiling.profile_csv_job(spark, str(path), str(tmp_path / "out"))
        expected = [("rpm (1/min)", 0, 2.5, 1), ("value", 1, 4.5, 1)]
        assert_rows(
            summary.select("feature", "n_missing", "median", "strong_partners"),
            expected,
        )
        assert (
            spark.read.parquet(str(tmp_path / "out/class_distribution")).count()
            == n_classes
        )
