"""Near-duplicate clustering: generate candidate edges with MinHash LSH, then verify them by exact Jaccard similarity.

Documents with identical shingle sets are collapsed into one node. Each bucket picks a hub node and compares
it with the other members, so a bucket of n near-duplicates costs n - 1 comparisons. This can miss edges
between members that are not similar to the hub. Members of buckets that still span multiple components are
therefore re-bucketed by their rarest shingles (exact prefix filtering), and new hubs are picked each round
until every bucket is resolved. No match within a bucket is missed, and connected nodes are never compared.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
)

from rotorlens.functions.expressions import quoted
from rotorlens.llm.components import connected_components
from rotorlens.llm.kernels import (
    ROW_KEY,
    join_on_row_key,
    join_aggregate,
    with_row_key,
    checkpoint_and_cleanup,
    with_kernel_columns,
)
from rotorlens.llm.minhash import OnePermutationHasher, shingle_sets
from rotorlens.llm.ragged import lengths_to_bounds, from_lists, to_list_array
from rotorlens.operators.joins import merge_join

_HUB_ORDER = ("standing", "n_shingles", "node")
_HUB_GROWTH = 100
# Spark applies window group limits of up to 1000 before the shuffle, so a skewed bucket never lands in a single task.
_MAX_HUBS_PER_ROUND = 1000


def _compute_sketches(
    docs: DataFrame, shingle_words: int, hasher: OnePermutationHasher
) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> list[list | pa.Array]:
        sets = shingle_sets(chunk["text"], shingle_words)
        buckets = to_list_array(
            hasher.buckets(sets).ravel(), np.arange(len(sets) + 1) * hasher.bands
        )
        return [
            list(map(len, sets)),
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            buckets,
        ]

    sketches = with_kernel_columns(
        docs,
        sketch_chunk,
        "n_shingles bigint, digest binary, buckets array<bigint>",
        "text",
    )
    return checkpoint_and_cleanup(sketches.drop("text")).table


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def extract_shingles(chunk: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(chunk["text"], shingle_words)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_bounds(np.array(list(map(len, sets)))),
            )
        ]

    texts = merge_join(
        docs, nodes.select("node", "first.*").drop("doc_id"), ROW_KEY
    ).dropDuplicates(list(ROW_KEY))
    return checkpoint_and_cleanup(
        with_kernel_columns(
            texts, extract_shingles, "shingles array<bigint>", "text"
        ).select("node", "shingles")
    ).table


def _bucket_by_bands(nodes: DataFrame) -> DataFrame:
    """Return members of non-singleton LSH buckets. Nodes in the largest buckets are most central, so rank first as hubs."""
    members = nodes.selectExpr("explode(buckets) AS bucket", "node", "n_shingles")
    return join_aggregate(
        members, members.groupBy("bucket").count().where("count > 1"), ["bucket"]
    ).selectExpr(
        "* EXCEPT (count)",
        "node AS root",
        "n_shingles AS n_shared",
        "-sum(count) OVER (PARTITION BY node) AS standing",
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one component."""
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(root) < max(root) AS contested"))
        .where("contested")
    )
    return join_aggregate(members, unresolved_buckets, ["bucket"], "left_semi")


def _jaccard_bound_predicate(max_overlap: str, size_sum: str, percent: int) -> str:
    return f"{100 + percent} * {max_overlap} >= {percent} * ({size_sum})"


def _select_hubs(members: DataFrame, hubs_per_bucket: int) -> DataFrame:
    hub_rank = row_number().over(Window.partitionBy("bucket").orderBy(*_HUB_ORDER))
    return members.withColumn("turn", hub_rank).where(col("turn") <= hubs_per_bucket)


def _build_candidate_edges(
    members: DataFrame, hubs: DataFrame, percent: int
) -> DataFrame:
    """Pair each hub with the bucket members that sort after it, are in another component and pass the size filter."""
    pairs = merge_join(
        members, hubs.selectExpr("bucket", "struct(*) AS hub"), ["bucket"]
    )
    is_after_hub = struct(*_HUB_ORDER) > struct(*(f"hub.{name}" for name in _HUB_ORDER))
    size_filter = _jaccard_bound_predicate(
        "least(n_shared, hub.n_shared)", "n_shingles + hub.n_shingles", percent
    )
    edges = pairs.where(is_after_hub).where(f"root != hub.root AND {size_filter}")
    return edges.selectExpr(
        "struct(node, root) AS a", "struct(hub.node, hub.root) AS b"
    ).distinct()


def _count_common(chunk: pa.RecordBatch) -> list[list[int]]:
    set_columns = [
        np.split(values.to_numpy().view(np.uint64), bounds[1:-1])
        for values, bounds in map(from_lists, chunk.columns)
    ]
    return [
        [
            np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
            for a, b in zip(*set_columns, strict=True)
        ]
    ]


def _verify_edges(
    edges: DataFrame, node_shingles: DataFrame, percent: int
) -> DataFrame:
    """Return the component roots of the candidate edges that meet the Jaccard threshold."""
    for endpoint in "ab":
        endpoint_shingles = node_shingles.withColumnRenamed(
            "shingles", f"set_{endpoint}"
        )
        edges = merge_join(
            edges.withColumn("node", col(f"{endpoint}.node")),
            endpoint_shingles,
            ["node"],
        )
    overlaps = with_kernel_columns(
        edges, _count_common, "common bigint", "set_a", "set_b"
    )
    return overlaps.where(
        _jaccard_bound_predicate("common", "size(set_a) + bigint(size(set_b))", percent)
    ).select("a.root", "b.root")


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    root_mapping = connected_components(edges).toDF("root", "new_root")
    return merge_join(components, root_mapping, ["root"], "left").selectExpr(
        "node", "coalesce(new_root, root) AS root"
    )


def _relabel_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Update each member's root and hub priority. Small components go first, as removing them often resolves a bucket."""
    component_sizes = components.groupBy("root").agg(count("*").alias("standing"))
    return merge_join(
        members.drop("root", "standing"),
        join_aggregate(components, component_sizes, ["root"]),
        ["node"],
    )


def _bucket_by_rare_shingles(
    members: DataFrame, node_shingles: DataFrame, percent: int
) -> DataFrame:
    """Re-bucket nodes by each of their rarest shingles (prefix filtering; Xiao et al. 2008).

    The overlap of two sets is bounded by `n_shared`, the shingle count in each from their rarest common shingle on.
    This keeps dissimilar documents that share only boilerplate out of its buckets, without false negatives.
    """
    nodes = merge_join(
        members.select("node", "root", "standing", "n_shingles").distinct(),
        node_shingles,
        ["node"],
    )
    shingles = nodes.withColumn("bucket", explode("shingles")).drop("shingles")
    shared_shingles = join_aggregate(
        shingles, shingles.groupBy("bucket").count().where("count > 1"), ["bucket"]
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    ranked = shared_shingles.withColumn("n_shared", frequency_rank.cast("bigint")).drop(
        "count"
    )
    prefix_shingles = checkpoint_and_cleanup(
        ranked.where(f"100 * n_shared >= {percent} * n_shingles")
    ).table
    with_min_size = join_aggregate(
        prefix_shingles,
        prefix_shingles.groupBy("bucket").agg(F.min("n_shingles").alias("smallest")),
        ["bucket"],
    )
    return with_min_size.where(
        _jaccard_bound_predicate("n_shared", "n_shingles + smallest", percent)
    ).drop("smallest")


def _find_components(
    docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the component `root` of every `node` that shares a bucket with another node."""
    members = checkpoint_and_cleanup(_bucket_by_bands(nodes))
    node_shingles = _compute_shingle_sets(
        docs,
        merge_join(nodes, members.table.select("node").distinct(), ["node"]),
        shingle_words,
    )
    components = node_shingles.selectExpr("node", "node AS root")
    n_hubs = 1
    while members.n_rows:
        hubs = checkpoint_and_cleanup(_select_hubs(members.table, n_hubs)).table
        verified_edges = _verify_edges(
            _build_candidate_edges(members.table, hubs, percent), node_shingles, percent
        )
        components = checkpoint_and_cleanup(
            _merge_components(components, verified_edges)
        ).table
        remaining = merge_join(members.table, hubs, ["bucket", "node"], "left_anti")
        members = checkpoint_and_cleanup(
            _filter_unresolved_buckets(
                checkpoint_and_cleanup(_relabel_members(remaining, components)).table
            )
        )
        if members.n_rows and n_hubs == 1:
            members = checkpoint_and_cleanup(
                _filter_unresolved_buckets(
                    checkpoint_and_cleanup(
                        _bucket_by_rare_shingles(members.table, node_shingles, percent)
                    ).table
                )
            )
        n_hubs = min(n_hubs * _HUB_GROWTH, _MAX_HUBS_PER_ROUND)
    return components


def _find_duplicate_groups(
    docs: DataFrame, percent: int, shingle_words: int, hasher: OnePermutationHasher
) -> DataFrame:
    """Return `n_shingles` and `first` (the canonical row's id and key; null for texts with no words) per `ROW_KEY`."""
    texts = with_row_key(docs.select("doc_id", "text"))
    sketches = _compute_sketches(texts, shingle_words, hasher)
    canonical_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    ).alias("first")
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "buckets")
        .agg(canonical_row)
    )
    # Checkpoint to keep the nondeterministic node ids stable. No result depends on their order.
    nodes = checkpoint_and_cleanup(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    ).table
    node_components = merge_join(
        nodes, _find_components(texts, nodes, shingle_words, percent), ["node"], "left"
    )
    digest_roots = node_components.selectExpr(
        "digest", "first", "coalesce(root, node) AS root"
    )
    canonical_by_digest = join_aggregate(
        digest_roots.drop("first"),
        digest_roots.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    row_digests = sketches.select(*ROW_KEY, "digest", "n_shingles").distinct()
    return merge_join(row_digests, canonical_by_digest, ["digest"], "left").select(
        *ROW_KEY, "n_shingles", "first"
    )


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    bands: int = 48,
    rows: int = 5,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. Adds `n_shingles`, `component_id` (the minimum
    `doc_id` in the connected component) and `kept` (whether the row has that id). Null or blank texts have no
    shingles and match nothing. A null id is the minimum only if all ids are null; duplicate rows get identical
    results. With the defaults, the LSH false negative rate for a pair at exactly 75% is about two in a million.
    Long texts are not truncated, outputs overwrite input columns of the same name, and empty input gives empty output.
    """
    groups = _find_duplicate_groups(
        docs, percent, shingle_words, OnePermutationHasher(bands, rows)
    )
    return (
        join_on_row_key(
            docs,
            groups.selectExpr(*ROW_KEY, "n_shingles", "first.doc_id AS component_id"),
        )
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    bands: int = 48,
    rows: int = 5,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, even if its minimum id is null or duplicated."""
    groups = _find_duplicate_groups(
        docs, percent, shingle_words, OnePermutationHasher(bands, rows)
    )
    is_canonical = " AND ".join(f"first.{name} = {name}" for name in ROW_KEY)
    canonical_docs = merge_join(
        with_row_key(docs),
        groups.where(f"first IS NULL OR {is_canonical}"),
        ROW_KEY,
        "left_semi",
    )
    return canonical_docs.dropDuplicates(list(ROW_KEY)).select(
        *map(quoted, docs.columns)
    )
