"""Tests for profiling CSV files of unknown schema, checked against `csv` and pandas. Malformed files are synthetic."""

import csv
import io
import json
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from rotorlens.operators.sizing import create_small_dataframe
from rotorlens.plans import csv_profiles
from tests.support import assert_rows, read_rows


def is_number(cell):
    return re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell
    ) and np.isfinite(float(cell))


def infer_column_type(cells):
    if not cells or not all(map(is_number, filter(None, cells))):
        return "object"
    return (
        "int64"
        if all(cell and not re.search("[.eE]", cell) for cell in cells)
        else "float64"
    )


def figures(values):
    if not len(values):
        return *[None] * 7, 0, 0
    low, q1, median, q3, high = np.percentile(values, [0, 25, 50, 75, 100])
    n_outliers = np.sum(
        (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))
    )
    bins = np.minimum(30 * (values - low) / (high - low or 1), 29).astype(int)
    std = values.std(ddof=1) if len(values) > 1 else None
    return (
        values.mean(),
        std,
        low,
        q1,
        median,
        q3,
        high,
        n_outliers,
        np.bincount(bins).max(),
    )


def reference_profile(content):
    try:
        header, *rows = filter(
            None, csv.reader(io.StringIO(content.decode(), newline=""))
        )
    except ValueError:
        return
    columns = [
        [row[i] if i < len(row) else "" for row in rows] for i in range(len(header))
    ]
    numeric_columns = {
        i: cells
        for i, cells in enumerate(columns)
        if infer_column_type(cells) != "object"
    }
    numeric_pdf = pd.DataFrame(
        {
            i: [float(cell or "nan") for cell in cells]
            for i, cells in numeric_columns.items()
        }
    )
    high_corr_mask = numeric_pdf.corr().abs() > 0.8
    label_index = next(
        (
            header.index(name)
            for name in ("label", "Label", "class", "fault")
            if name in header
        ),
        None,
    )
    for i, cells in enumerate(columns):
        freqs = Counter(filter(None, cells)).values()
        class_stats = (
            (len(freqs), max(freqs) / min(freqs) if freqs else None)
            if i == label_index
            else (None, None)
        )
        counts = sum(freqs), len(rows) - sum(freqs)
        numeric_stats = [None] * 10
        if i in numeric_columns:
            numeric_stats = (
                *figures(numeric_pdf[i].dropna().to_numpy()),
                high_corr_mask[i].drop(i).sum(),
            )
        yield i + 1, header[i], infer_column_type(
            cells
        ), *counts, i == label_index, *class_stats, *numeric_stats


def test_sample_file_profiles_match_reference(spark, data_dir):
    files = [
        (source, *row)
        for source in ("raw_files", "feature_csvs")
        for row in read_rows(data_dir, source)
    ]
    expected = [
        (*file[:2], *row)
        for file in files
        if file[2].endswith(".csv")
        for row in reference_profile(file[-1])
    ]
    assert_rows(csv_profiles.profile_csv_file(spark, data_dir), expected)


def test_job_writes_all_reports_for_edge_case_files(spark, tmp_path, either_join):
    noise = np.random.default_rng(19).standard_t(3, 2500)
    files = [
        b'fault,"a ""b"",\r\nc",class,,class\r\n1,"2.5","x,\n",,z\r\n\r\n2, 7 ,x\r\n3,"",x,,z,surplus\r\n""\r\n',
        "\n".join(
            ["label,x,twice", *(f"{i % 3},{x},{2 * x}" for i, x in enumerate(noise))]
        ).encode(),
        b"Label,x",
        b'label,same,inches\n,4,5" disc\n,4,1e999\n',
        b"x\n1",
        b"",
        b"\n",
        b"x\n\xff",
    ]
    (tmp_path / "in").mkdir()
    for file_id, content in enumerate(files):
        (tmp_path / f"in/{file_id}~a.csv").write_bytes(content)
    actual = csv_profiles.profile_csv_files_job(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).drop("source")
    assert_rows(
        actual,
        [
            (file_id, *row)
            for file_id, content in enumerate(files)
            for row in reference_profile(content)
        ],
    )

    def read_report(name):
        return spark.read.parquet(str(tmp_path / "out" / name)).where("file_id = 1")

    status_counts = {"empty": 2, "labelled": 4, "unlabelled": 1, "unreadable": 1}
    assert json.loads((tmp_path / "out/report.json").read_text()) == {
        "files": status_counts
    }
    assert sorted(row.row_no for row in read_report("head_tail").collect()) == [
        *range(1, 6),
        *range(2496, 2501),
    ]
    assert_rows(
        read_report("class_distribution").select("label", "pct"),
        [("0", 33.36), ("1", 33.32), ("2", 33.32)],
    )
    assert_rows(
        read_report("high_correlations").select("column_no", "partner_no", "n", "r"),
        [(2, 3, 2500, 1)],
    )
    assert_rows(
        read_report("top_outliers").select("place", "column_name"),
        [(1, "x"), (2, "twice"), (3, "label")],
    )
    histogram = read_report("histograms").where("column_no = 2").select("bin", "n")
    assert_rows(histogram, enumerate(np.histogram(noise, 30)[0]))
    medians = (
        read_report("box_statistics").where("column_no = 2").select("label", "median")
    )
    assert_rows(
        medians, [(str(label), np.median(noise[label::3])) for label in range(3)]
    )


@pytest.mark.parametrize(("path", "n_columns"), [("a.csv", 2), ("nothing", 0)])
def test_job_accepts_single_file_or_empty_dir(spark, tmp_path, path, n_columns):
    (tmp_path / "a.csv").write_text("label,x\na,1\n")
    (tmp_path / "nothing").mkdir()
    assert (
        csv_profiles.profile_csv_files_job(
            spark, str(tmp_path / path), str(tmp_path / "out")
        ).count()
        == n_columns
    )


def profile_files(spark, output_dir, files):
    """Profile `(file_id, text)` pairs and return a function that reads a report table by name."""
    rows = [
        ("made up", file_id, "a.csv", None, None if text is None else text.encode())
        for file_id, text in files
    ]
    schema = "source string, file_id bigint, file_name string, problem string, content binary"
    csv_profiles.write_csv_profiles(
        create_small_dataframe(spark, rows, schema), str(output_dir)
    )
    return lambda name: spark.read.parquet(str(output_dir / name)).drop("source")


def test_histograms_include_empty_bins_without_shuffling_bins(
    spark, tmp_path, monkeypatch
):
    write_table_spy = Mock(wraps=csv_profiles.write_table)
    monkeypatch.setattr(csv_profiles, "write_table", write_table_spy)
    files = [
        (1, "x,same,huge,blank\n1,4,1e17,\n2,4,1e17,\n,4\n7"),
        (2, "x\n1\n2"),
        (2, "x\n2\n8"),
    ]
    read_report = profile_files(
        spark, tmp_path, [*files, (None, "x\n1"), (3, None), (4, "x")]
    )
    columns = {(1, 1): [1, 2, 7], (1, 2): [4, 4, 4], (2, 1): [1, 2, 2, 8]}
    expected = [
        (1, 3, bin_index, 1e17, 1e17, 2 * (bin_index == 29)) for bin_index in range(30)
    ]
    for column_key, values in columns.items():
        counts, edges = np.histogram(values, 30)
        expected += [
            (*column_key, *row)
            for row in zip(range(30), edges[:-1], edges[1:], counts, strict=True)
        ]
    assert_rows(read_report("histograms"), expected)
    dfs_by_path = {path: df for (df, path), _ in write_table_spy.call_args_list}
    assert (
        "Exchange"
        not in dfs_by_path[f"{tmp_path}/histograms"]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_only_large_files_use_histogram_based_quartiles(
    spark, tmp_path, monkeypatch, either_join
):
    quantiles_spy = Mock(wraps=csv_profiles.exact_quantiles)
    for module in (csv_profiles, csv_profiles.profile):
        monkeypatch.setattr(module, "exact_quantiles", quantiles_spy)
    rng = np.random.default_rng(23)
    noise = {n: rng.standard_t(3, n) for n in (2, 1024, 1025, 16_384, 16_385)}
    files = [
        (n, "label,x\n" + "\n".join(f"c{i % 2},{x}" for i, x in enumerate(noise[n])))
        for n in noise
    ]
    read_report = profile_files(spark, tmp_path, files)
    summary = read_report("digest").where("column_name = 'x'")
    stat_columns = (
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        "outliers",
        "tallest_bin",
    )
    assert_rows(
        summary.select("file_id", *stat_columns),
        [(n, *figures(noise[n])) for n in noise],
    )
    quartiles = [
        (n, f"c{label}", *np.percentile(noise[n][label::2], [25, 50, 75]))
        for n in noise
        for label in range(2)
    ]
    assert_rows(
        read_report("box_statistics").select("file_id", "label", "q1", "median", "q3"),
        quartiles,
    )
    file_ids_per_call = [
        df.select("file_id").distinct().collect()
        for (df, _), _ in quantiles_spy.call_args_list
    ]
    assert file_ids_per_call == [[(16_385,)]] * 2


def test_files_with_same_id_are_merged_and_missing_values_skipped(spark, tmp_path):
    files = [
        *((1, text) for text in ("x,label\n1,a\n3,a", "x,label\n5,a\n7,b")),
        *((2, text) for text in ("label,x\na,1\na,2", "class\na,3\na,4")),
        (3, "x,label,blank\n1,a,\n,b,\n5,,\n9"),
        (4, None),
        (None, "x,label\n1,a"),
    ]
    read_report = profile_files(spark, tmp_path, files)
    statistics = read_report("statistics").select(
        "file_id", "column_no", "n", "min", "q1", "median", "q3", "max"
    )
    assert_rows(
        statistics,
        [
            (1, 1, 4, 1, 2.5, 4, 5.5, 7),
            (2, 2, 4, 1, 1.75, 2.5, 3.25, 4),
            (3, 1, 3, 1, 3, 5, 7, 9),
        ],
    )
    box_stats = read_report("box_statistics").select("file_id", "label", "n", "median")
    assert_rows(
        box_stats, [(1, "a", 3, 3), (1, "b", 1, 7), (2, "a", 4, 2.5), (3, "a", 1, 1)]
    )
