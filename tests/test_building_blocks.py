"""Tests for exact quantiles, row indexing, skew-aware joins, keyed tables and the shared directory."""

from types import SimpleNamespace

import numpy as np
import pytest

from rotorlens.errors import StorageError
from rotorlens.operators.joins import BROADCAST_THRESHOLD_KEY, skew_aware_join
from rotorlens.operators.ordering import with_row_index
from rotorlens.operators.quantiles import exact_quantiles
from rotorlens.operators.sizing import measure, create_small_dataframe
from rotorlens.sources.keyed_table import KeyedTable
from rotorlens.sources.storage import write_table
from rotorlens.workspace import (
    CHECKPOINT_SETTING,
    unique_run_path,
    get_shared_folder,
    run_concurrently,
)
from tests.support import assert_rows, settings


@pytest.mark.parametrize("sort_limit", [1, 200_000])
def test_quantiles_are_exact_for_any_distribution(spark, sort_limit):
    rng = np.random.default_rng(11)
    groups = {
        "normal": rng.normal(size=3001),
        "biased": 1e9 + rng.normal(0, 1e-3, 20_000),
        "decades": 10 ** rng.uniform(-300, 300, 1000) * rng.choice([-1, 1], 1000),
        "huge": rng.uniform(1e300, 1e305, 50),
        "tiny": rng.integers(-9, 9, 101) * 5e-324,
        "ties": rng.choice([0.0, -0.0, 1.0], 500),
        "clusters": np.concatenate(
            [1 + rng.uniform(0, 1e-12, 500), [1.0001, 1.0000001]]
        ),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([-7.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    df = create_small_dataframe(spark, rows, "name string, value double").repartition(4)
    actual = {
        name: stats
        for name, *stats in exact_quantiles(
            df, ["name"], quantiles, sort_limit=sort_limit
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))], 1e-12, 0
        )


def test_quantile_weights_act_as_frequencies(spark):
    df = create_small_dataframe(
        spark,
        [(1, 5.0, 3 * 10**12), (1, 6.0, 1), (1, 9.0, 3 * 10**12)],
        "k int, value double, w long",
    )
    assert_rows(exact_quantiles(df, ["k"], weight="w"), [(1, 6 * 10**12 + 1, 5, 6, 9)])


@pytest.mark.parametrize("at_most", [None, 5000])
def test_row_index_follows_sort_order_across_partitions(spark, at_most):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_row_index(df, [df.key.desc()], "place", at_most)
        assert_rows(actual, [(4999 - i, i) for i in range(5000)])


def test_measured_size_includes_strings_and_nested_values(spark):
    stats = measure(
        spark.range(10).selectExpr("struct(array(repeat('ü', 500), null)) AS nested"),
        one="max(1)",
    )
    assert (stats.n_rows, stats.figures) == (10, {"one": 1})
    assert 10_000 < stats.n_bytes < 12_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, either_join, how):
    df = spark.range(300).selectExpr("nullif(if(id < 100, 0, id % 9), 8) AS key", "id")
    lookup_df = spark.range(10).selectExpr("id % 5 AS key", "id AS detail")
    assert_rows(
        skew_aware_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_large_lookup_is_not_broadcast_and_hot_key_is_spread_across_partitions(spark):
    df = spark.range(4000).selectExpr("id DIV 4000 AS key", "id")
    lookup_df = spark.range(100).toDF("key")
    with settings(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        partition_sizes = (
            skew_aware_join(df, lookup_df, ["key"])
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in partition_sizes.collect()) < 1500
    assert (
        "Broadcast"
        not in partition_sizes._jdf.queryExecution().executedPlan().toString()
    )


def test_hot_key_parallelism_scales_with_shuffle_partitions(spark):
    df = spark.range(30_000).selectExpr("int(if(id % 3 = 0, 0, id)) AS key", "id")
    lookup_df = spark.range(30_000)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "100", **shuffle_conf}):
        joined = skew_aware_join(df, lookup_df.toDF("key"), ["key"]).selectExpr(
            "key", "spark_partition_id() AS task"
        )
        n_rows, n_tasks = joined.selectExpr(
            "count(*)", "size(collect_set(if(key = 0, task, null)))"
        ).first()
    assert n_rows == 30_000 and n_tasks > 50


def test_keyed_table_upserts_by_key_and_compacts(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes=3)
    assert table.read().isEmpty()
    expected = {}
    for batch in [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        *[{"a": [5, 6], "c": [7]}] * 2,
        {},
        {"b": [8]},
    ]:
        table.put(
            create_small_dataframe(
                spark, [(key, n) for key in batch for n in batch[key]], schema
            )
        )
        expected |= batch
        assert_rows(table.read(), [(key, n) for key in expected for n in expected[key]])
    assert [path.name for path in tmp_path.glob("*snapshot")] == [
        "000000000003-snapshot"
    ]


def test_commits_are_visible_when_success_markers_are_disabled(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.put(spark.range(3))
    assert table.read().count() == 3


def test_write_table_overwrites_only_on_success_and_keeps_a_backup(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert write_table(spark.range(5), path).count() == 5
    assert [
        spark.read.parquet(str(backup)).count()
        for backup in (tmp_path / "_replaced").iterdir()
    ] == [3]


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    assert unique_run_path(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    assert unique_run_path(spark, "trial") != unique_run_path(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises_storage_error(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_spark)


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
