"""Physical plan regression tests that guard query performance on large and skewed tables."""

import re

import pytest

from rotorlens.models.training_set import IS_USABLE
from rotorlens.operators import splits
from rotorlens.operators.frames import with_features
from rotorlens.operators.framing import build_complete_frames
from rotorlens.operators.spectra import compute_snr, find_spectral_peaks
from rotorlens.plans import evaluation, frames, profiling, signals, spectra
from rotorlens.sources.requests import parse_requests
from rotorlens.sources.tables import read_table
from rotorlens.streaming.running import deduplicate_within_batch
from rotorlens.vocabulary import FEATURES
from tests.support import settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_executed_plan(df)))


def count_partial_means(df):
    """Execute the query and count the mean spectra emitted by partial aggregation before the shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while "partial_aggregate_metrics" not in (node := nodes.pop(0)).simpleString(100):
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return node.metrics().apply("numOutputRows").value()


@pytest.fixture
def many_frames(spark):
    """Yield 40 recordings of 8 frames and one of 32 frames, with AQE partition coalescing disabled."""
    short_df = spark.range(40 * 8192).selectExpr(
        "string(id DIV 8192) AS source_file", "id % 8192 AS pos"
    )
    long_df = spark.range(32 * 1024).selectExpr("'endurance'", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield short_df.union(long_df).selectExpr("*", "sin(pos) AS value")


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (frames.frame_features, 0),
        (frames.frame_quality_report, 1),
        (profiling.outlier_samples, 0),
        (profiling.feature_head_tail, 0),
        (profiling.class_box_stats, 1),
        (signals.signal_inventory, 3),
        (signals.signal_statistics, 2),
        (spectra.signal_indicator_table, 2),
        (evaluation.model_leaderboard, 6),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_query_stays_within_shuffle_limit_and_avoids_nested_loop_joins(
    spark, data_dir, query, most_shuffles
):
    df = query(spark, data_dir)
    assert count_shuffles(df) <= most_shuffles
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(df))


def test_label_normalization_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(frames.normalize_frame_labels(spark, data_dir))
    assert "ReadSchema: struct<sample_id:bigint,label:string>" in plan


def test_stratified_split_does_not_shuffle_the_table(spark, data_dir):
    assert (
        count_shuffles(
            splits.stratified(read_table(spark, data_dir, "feature_rows")).rows
        )
        == 0
    )


def test_status_filter_does_not_reparse_requests(spark, data_dir):
    plan = get_executed_plan(
        parse_requests(read_table(spark, data_dir, "score_requests")).where(
            "status = 'success'"
        )
    )
    assert (plan.count("ArrowEvalPython"), plan.count("regexp_extract")) == (1, 1)


def test_feature_and_prediction_filters_do_not_reevaluate_udfs(
    spark, data_dir, saved_model
):
    features = with_features(read_table(spark, data_dir, "frames")).where(
        "kurtosis > 1"
    )
    plan = get_executed_plan(saved_model.score(features).where("prediction = 'Ball'"))
    assert plan.count("ArrowEvalPython") == 2


def test_feature_aliases_keep_constraint_propagation_bounded(spark, data_dir):
    usable_df = read_table(spark, data_dir, "feature_rows").where(IS_USABLE)
    aliased_df = usable_df.selectExpr(
        "*", *(f"{name} AS copy_of_{name}" for name in FEATURES[:10])
    )
    assert aliased_df._jdf.queryExecution().optimizedPlan().constraints().size() < 200


def test_highly_compressed_predictions_are_not_broadcast(spark, data_dir):
    assert "Broadcast" not in get_executed_plan(
        evaluation.model_leaderboard(spark, data_dir)
    )


def test_framing_distributes_long_recording_across_partitions(spark):
    samples = spark.range(400 * 1024).selectExpr(
        "'endurance' AS source_file", "id AS pos", "1D AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = (
            build_complete_frames(samples)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_sizes) == 400
    assert max(row["count"] for row in partition_sizes) < 80


def test_colocating_adjacent_frames_does_not_skew_partitions(spark):
    samples = spark.range(400 * 1024).selectExpr(
        "'endurance' AS source_file", "id AS pos", "1D AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = build_complete_frames(samples, 64, together=16).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            row["count"] for row in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 400 * 16
    assert max(partition_sizes) < 80 * 16


def test_snr_aggregates_adjacent_frames_before_shuffle(many_frames):
    assert 41 <= count_partial_means(compute_snr(many_frames)) <= 42


def test_peaks_aggregate_adjacent_frames_before_shuffle_and_do_not_broadcast_catalogue(
    spark, many_frames
):
    peaks = find_spectral_peaks(
        many_frames,
        spark.range(40).selectExpr("string(id) AS source_file", "1 AS sample_rate_hz"),
    )
    assert 41 <= count_partial_means(peaks) <= 42
    assert "Broadcast" not in get_executed_plan(peaks)


def test_batch_deduplication_reduces_hot_key_duplicates_without_shuffle(spark):
    deduped_df = deduplicate_within_batch(
        spark.range(90_000).selectExpr("if(id % 1000 = 0, id, -1) AS key"), "key"
    )
    assert count_shuffles(deduped_df) == 0
    assert deduped_df.distinct().count() == 91
    assert deduped_df.count() < 1000
