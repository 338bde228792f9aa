"""Tests for near-duplicate detection and connected components against brute-force references. All text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from rotorlens.llm.components import connected_components
from rotorlens.llm.minhash import OnePermutationHasher
from rotorlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    encoded,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


def shingles(text):
    tokens = encoded(text).lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def assert_groups_match_brute_force(spark, texts, **options):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, k) for (i, a), (k, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    grouped_df = group_near_duplicates(
        documents(spark, enumerate(texts)), **options
    ).drop("text")
    assert_rows(
        grouped_df,
        [(i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()],
    )
    return roots


def test_jaccard_threshold_case_folding_and_short_texts(spark):
    first, second = words(104, 1), words(104, 2)
    texts = [" ".join(tokens) for tokens in (first, first[:79], second, second[:78])]
    texts += [
        "One two",
        "one\n\tTWO ",
        "one two three",
        "É",
        "é",
        "",
        " ",
        None,
        "ha " * 9,
        "HA " * 40,
    ]
    roots = assert_groups_match_brute_force(spark, texts)
    assert list(roots.values()) == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11, 12, 12]


def test_edit_chains_variants_and_shared_boilerplate(spark):
    chain = [prose(120, "chain")]
    rng = random.Random(3)
    original = prose(150, 4)
    boilerplate = prose(70, 5)
    for step in range(40):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [
        replace_random_words(original, rng.randint(2, 7), seed) for seed in range(150)
    ]
    boilerplate_texts = [
        f"{prose(rng.randrange(8, 60), seed)} {boilerplate}" for seed in range(100)
    ]
    texts = [
        *chain,
        *variants,
        *boilerplate_texts,
        *(replace_random_words(text, 1, 6) for text in boilerplate_texts[::7]),
    ]
    rng.shuffle(texts)
    assert 50 < len(set(assert_groups_match_brute_force(spark, texts).values())) < 250


def test_finds_duplicate_pairs_dissimilar_to_bucket_representative(spark):
    prefix = prose(60, "common")
    texts = [
        f"{prefix} {prose(25, pair_id)} {suffix}"
        for pair_id in range(60)
        for suffix in ("yes", "no")
    ]
    assert (
        len(
            set(assert_groups_match_brute_force(spark, texts, bands=4, rows=1).values())
        )
        == 60
    )


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (8, replace_random_words(edge_case_rows()[-1][1], 900, 7)),
        (9, prose(60, "no id")),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "n_shingles", "node"
    )
    grouped_df = group_near_duplicates(docs_df)
    assert_conflicting_columns_preserved(grouped_df)
    assert grouped_df.count() == len(rows)
    assert_rows(
        grouped_df.where("NOT kept").select("doc_id", "component_id"),
        [(None, 9), (2**63 - 1, 8)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(i,) for i in (1, 2, 3, None, -1, 5, 5, 6, 7, 8, 9)],
    )


def test_empty_table(spark):
    assert assert_groups_match_brute_force(spark, []) == {}


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity_even_with_sparse_bins(size):
    hasher = OnePermutationHasher(48, 5)
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(300):
        hashes = rng.integers(0, 1 << 64, size, np.uint64)
        hash_sets = [np.sort(hashes), np.sort(hashes[: size * 3 // 4])]
        estimates.append(
            np.mean(hasher.signature(hash_sets[0]) == hasher.signature(hash_sets[1]))
        )
        assert np.equal(*hasher.buckets(hash_sets)).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 0.04


@pytest.mark.parametrize("links_per_task", [10**6, 150])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(8)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
        (-5, -5),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    components_df = connected_components(
        documents(spark, edges, "a bigint, b bigint"), links_per_task
    )
    assert_rows(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
