"""Random forest classifier, trained with MLlib and stored as a `forest_trees` table that is used for scoring.

The table has one row per tree, with its nodes in an array, root first. A feature vector goes to
`left_node` if its split feature is at most the threshold. Leaves have a feature index of -1. Every
node stores the class proportions of its training rows in `shares`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import zip_with

from rotorlens.errors import UnusableDataError
from rotorlens.functions.arrays import flatten_to_numpy, map_to_array, iter_chunk_slices
from rotorlens.functions.expressions import parse_exprs
from rotorlens.models.options import MAX_TRAINING_ROWS
from rotorlens.models.training_set import TrainingSet, with_mllib_label
from rotorlens.sources.storage import write_table
from rotorlens.sources.tables import read_table, table_path
from rotorlens.workspace import unique_run_path

TABLE = "forest_trees"

# Forest size and minimum number of rows per leaf.
N_TREES = 100
MAX_DEPTH = 20
MIN_ROWS_PER_LEAF = 2

# About 130 MB of node arrays, four times what the default training sample produces on real data.
# Larger forests are scored in groups of trees, one stage per group.
NODES_PER_BROADCAST = 2_000_000

_COMPACTION_INTERVAL = 3
_ROWS_PER_PARTITION = 8000


def _flatten_trees(trees: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Concatenate all nodes into flat arrays. Leaves point to themselves, so extra traversal steps are no-ops."""

    def concat_field(name: str) -> np.ndarray:
        return np.concatenate([flatten_to_numpy(nodes[name]) for nodes in trees])

    sizes = np.array([len(nodes) for nodes in trees])
    roots = np.cumsum(sizes) - sizes
    n_nodes = sizes.sum()
    features = concat_field("feature_index").astype(np.intp)
    children = np.column_stack([concat_field("left_node"), concat_field("right_node")])
    is_split = features >= 0
    next_nodes = np.where(
        is_split[:, None],
        children + np.repeat(roots, sizes)[:, None],
        np.arange(n_nodes)[:, None],
    )
    return {
        "roots": roots,
        "is_split": is_split,
        "features": np.maximum(features, 0),
        "thresholds": concat_field("threshold"),
        "children": next_nodes.ravel(),
        "shares": concat_field("shares").reshape(n_nodes, -1),
    }


def _pack_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each tree to a compressed Arrow stream. Only leaves vote, so split nodes' `shares` are zeroed."""
    for batch in batches:
        for tree_id, tree in zip(
            batch["tree_id"].to_pylist(), batch["nodes"], strict=True
        ):
            nodes = pa.RecordBatch.from_struct_array(tree.values)
            sink = pa.BufferOutputStream()
            is_split = flatten_to_numpy(nodes["feature_index"]) >= 0
            votes = np.where(
                is_split[:, None],
                0,
                flatten_to_numpy(nodes["shares"]).reshape(len(nodes), -1),
            )
            probabilities = pa.FixedSizeListArray.from_arrays(
                votes.ravel(), votes.shape[1]
            )
            nodes = nodes.drop_columns("shares").append_column("shares", probabilities)
            with pa.ipc.new_stream(
                sink, nodes.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(nodes)
            yield pa.record_batch(
                {"tree_id": [tree_id], "packed": [sink.getvalue().to_pybytes()]}
            )


@dataclass(frozen=True)
class _PackedTrees:
    """Serialised trees to collect and broadcast. They are deserialised lazily, once per worker that scores rows."""

    streams: list[bytes]

    @cached_property
    def nodes(self) -> dict[str, np.ndarray]:
        return _flatten_trees(
            [pa.ipc.open_stream(stream).read_next_batch() for stream in self.streams]
        )


def _take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `array[indices]` without the bounds check, a third of the runtime. Trees are validated on load."""
    return array.take(indices, axis=0, mode="clip")


def _sum_leaf_probabilities(nodes: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Sum leaf probabilities per row, traversing all trees level by level and periodically dropping finished paths."""
    current_nodes = final_nodes = np.repeat(nodes["roots"], len(x))
    path_ids = np.arange(len(final_nodes))
    row_offsets = np.tile(np.arange(len(x)) * x.shape[1], len(nodes["roots"]))
    for _ in range(0, len(nodes["features"]), _COMPACTION_INTERVAL):
        for _ in range(_COMPACTION_INTERVAL):
            goes_right = _take_unchecked(
                x.ravel(),
                row_offsets + _take_unchecked(nodes["features"], current_nodes),
            ) > _take_unchecked(nodes["thresholds"], current_nodes)
            current_nodes = _take_unchecked(
                nodes["children"], 2 * current_nodes + goes_right
            )
        final_nodes[path_ids] = current_nodes
        active_indices = np.flatnonzero(
            _take_unchecked(nodes["is_split"], current_nodes)
        )
        path_ids, current_nodes, row_offsets = (
            _take_unchecked(array, active_indices)
            for array in (path_ids, current_nodes, row_offsets)
        )
        if not len(path_ids):
            break
    return (
        _take_unchecked(nodes["shares"], final_nodes)
        .reshape(len(nodes["roots"]), len(x), -1)
        .sum(axis=0)
    )


def _votes(tree_group: Broadcast) -> Column:
    def forest_votes(x: np.ndarray) -> np.ndarray:
        nodes = tree_group.value.nodes
        return np.concatenate(
            [
                _sum_leaf_probabilities(nodes, x[chunk])
                for chunk in iter_chunk_slices(len(x), len(nodes["roots"]))
            ]
        )

    return map_to_array(forest_votes, "_scaled")


def _read_mllib_trees(spark: SparkSession, mllib_folder: str) -> DataFrame:
    """Read a saved MLlib forest's node table as one row per tree. Its node IDs are already array indices."""
    node_expr = """struct(
        if(leftChild < 0, -1, split.featureIndex) AS feature_index,
        if(leftChild < 0, 0D, split.leftCategoriesOrThreshold[0]) AS threshold,
        leftChild AS left_node,
        rightChild AS right_node,
        transform(impurityStats, count -> count / total) AS shares)"""
    return (
        spark.read.parquet(f"{mllib_folder}/data")
        .selectExpr("bigint(treeID) AS tree_id", "nodeData.*")
        .selectExpr(
            "*",
            "aggregate(impurityStats, 0D, (total, count) -> total + count) AS total",
        )
        # With very few rows a bootstrap sample can be empty, leaving a tree with no class probabilities.
        .where("total > 0")
        .groupBy("tree_id")
        .agg(
            *parse_exprs(
                f"sort_array(collect_list(struct(id, {node_expr} AS node))).node AS nodes"
            )
        )
    )


@dataclass(frozen=True)
class Forest:
    """A random forest backed by a table of trees that use the first `n_inputs` features."""

    trees: DataFrame
    n_trees: int
    n_inputs: int
    groups: tuple[Broadcast, ...]

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, nodes_per_broadcast: int = NODES_PER_BROADCAST
    ) -> "Forest":
        """Validate and serialise the trees, then broadcast them in groups sized by `nodes_per_broadcast`."""
        children_in_bounds = " AND ".join(
            f"node.{side}_node BETWEEN 1 AND size(nodes) - 1"
            for side in ("left", "right")
        )
        is_broken = f"exists(nodes, node -> node.feature_index >= 0 AND ({children_in_bounds}) IS NOT TRUE) AS is_broken"
        stats_exprs = (
            "size(nodes) AS n_nodes",
            "array_max(nodes.feature_index) AS top",
            is_broken,
        )
        tree_stats = sorted(trees_df.selectExpr("tree_id", *stats_exprs).collect())
        if not tree_stats:
            raise UnusableDataError("The forest has no trees.")
        if any(tree.is_broken for tree in tree_stats):
            raise UnusableDataError("The forest refers to a node that does not exist.")
        trees_per_group = max(
            1, nodes_per_broadcast // max(tree.n_nodes for tree in tree_stats)
        )
        groups = []
        for start in range(0, len(tree_stats), trees_per_group):
            group_stats = tree_stats[start : start + trees_per_group]
            group_df = trees_df.where(
                f"tree_id BETWEEN {group_stats[0].tree_id} AND {group_stats[-1].tree_id}"
            )
            packed_trees = sorted(
                group_df.mapInArrow(
                    _pack_trees, "tree_id bigint, packed binary"
                ).collect()
            )
            groups.append(
                trees_df.sparkSession.sparkContext.broadcast(
                    _PackedTrees([tree.packed for tree in packed_trees])
                )
            )
        return cls(
            trees_df,
            len(tree_stats),
            max(tree.top for tree in tree_stats) + 1,
            tuple(groups),
        )

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        n_trees: int = N_TREES,
        max_depth: int = MAX_DEPTH,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "Forest":
        """Train on at most `max_training_rows` rows, using the same hyperparameters regardless of row count."""
        spark = training_set.table.sparkSession
        folder = unique_run_path(spark, "forest")
        estimator = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=MIN_ROWS_PER_LEAF,
            featureSubsetStrategy="sqrt",
            seed=training_set.seed,
            # Without this, every task receives all partially built trees at every level.
            cacheNodeIds=True,
        )
        with training_set.sample(
            max_training_rows, _ROWS_PER_PARTITION
        ).vectors() as vectors_df:
            estimator.fit(
                with_mllib_label(vectors_df, "target", len(training_set.classes))
            ).save(f"{folder}/grown")
        return cls.from_table(
            write_table(
                _read_mllib_trees(spark, f"{folder}/grown"), table_path(folder, TABLE)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        return cls.from_table(read_table(spark, folder, TABLE))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_table(self.trees, table_path(folder, TABLE))

    def release(self) -> None:
        """Unpersist the broadcast trees on the executors. They are rebroadcast if the forest is used again."""
        for group in self.groups:
            group.unpersist()

    def with_shares(self, rows: DataFrame, n_classes: int) -> DataFrame:
        """Add `_shares`, each row's leaf class probabilities averaged over all trees."""
        first_group, *remaining_groups = self.groups
        rows = rows.withColumn("_votes", _votes(first_group))
        for group in remaining_groups:
            # The shuffle forces a stage boundary, so a task never needs more than one group of trees.
            rows = rows.repartition(
                int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            )
            rows = rows.withColumn(
                "_votes", zip_with("_votes", _votes(group), lambda a, b: a + b)
            )
        means_sql = ", ".join(
            f"_votes[{index}] / {self.n_trees}" for index in range(n_classes)
        )
        return rows.selectExpr("* EXCEPT (_votes)", f"array({means_sql}) AS _shares")
