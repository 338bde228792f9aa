"""Tests for the log-bilinear language model and document scoring. All text is synthetic."""

import math
import shutil
import zlib
from collections import Counter

import numpy as np
import pytest

from rotorlens.llm import queries, queries_sql
from rotorlens.llm.language_model import LanguageModel
from rotorlens.llm.log_bilinear import CLASS_SIZE, LogBilinear
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    encoded,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql


def random_network(n_symbols=150):
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(rng.dirichlet(np.ones(n_symbols)), 0)
    return LogBilinear(
        network.priors, rng.normal(0, 0.4, network.weights.shape), network.energy
    )


def test_probabilities_sum_to_one_in_any_context():
    network = random_network()
    symbols = np.arange(150)
    for context in ([150, 150, 150], [3, 77, 149]):
        assert np.exp(
            network.log_probabilities(np.tile(context, (150, 1)), symbols)
        ).sum() == pytest.approx(1)


def test_untrained_network_predicts_priors_and_contexts_respect_document_boundaries():
    network = LogBilinear.untrained(random_network().priors, 0)
    symbols = np.array([5, 70, 149, 8])
    contexts = network.contexts(symbols, np.array([3, 1]))
    assert contexts.tolist() == [
        [150, 150, 150],
        [5, 150, 150],
        [70, 5, 150],
        [150, 150, 150],
    ]
    assert network.log_probabilities(contexts, symbols) == pytest.approx(
        np.log(network.priors[symbols]), rel=1e-5
    )


def test_noise_contrastive_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(2)
    contexts, symbols, noise = rng.integers(151, size=(16, 3)), *rng.integers(
        150, size=(2, 16)
    )

    def compute_log_likelihood(weights):
        matrices, classes, targets, inputs = np.split(weights, [48, 51, 201])
        predicted = np.column_stack(
            [(inputs[contexts].reshape(16, -1) @ matrices)[:, :-1], np.ones(16)]
        )
        total = 0
        for vectors, size in ((classes, CLASS_SIZE), (targets, 1)):
            true_odds = np.exp((predicted * vectors[symbols // size]).sum(axis=1)) / 16
            total += np.log(true_odds / (1 + true_odds)).sum()
            total -= np.log1p(np.exp(predicted @ vectors[noise // size].T) / 16).sum()
        return total

    delta = rng.normal(0, 1e-6, network.weights.shape)
    expected = (
        compute_log_likelihood(network.weights + delta)
        - compute_log_likelihood(network.weights - delta)
    ) / 2
    assert (network.gradient(contexts, symbols, noise) * delta).sum() == pytest.approx(
        expected, rel=1e-5
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    cycle = [f"w{i}" for i in range(100)]
    model = LanguageModel.fit(
        documents(
            spark, [(i, " ".join(cycle[i % 50 :] + cycle * 2)) for i in range(200)]
        )
    )
    held_out_df = documents(
        spark, [(0, " ".join(cycle)), (1, " ".join(reversed(cycle)))]
    )
    forward, backward = model.score(held_out_df).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        backward.score < forward.base_score < forward.base_score / 4 < forward.score < 0
    )


@pytest.mark.parametrize("max_broadcast_tokens", [0, 50, 10**6])
def test_edge_case_counts_are_exact_for_any_broadcast_limit(
    spark, max_broadcast_tokens
):
    def tokenize(text):
        return [*encoded(text).lower().split(), None]

    counts = Counter(token for _, text in edge_case_rows() for token in tokenize(text))
    model = LanguageModel.fit(
        documents(spark, edge_case_rows()), max_broadcast_tokens=max_broadcast_tokens
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    rows = [*edge_case_rows(), (8, f"KA ÄÖ {prose(9, 1, 'bb')}")]
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows), "score", "n_tokens", "token")
    )
    assert_conflicting_columns_preserved(scored_df)
    assert len(results := scored_df.collect()) == len(rows)
    for row in results:
        frequencies = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        smoothed_probs = [
            (n + 1) / (counts.total() + len(counts) + 1) for n in frequencies
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, smoothed_probs)))
        assert -math.inf < row.score < 0


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "a b")])).first() == (1, "a b", 3, 0, 0, 0)


def test_model_outperforms_unigram_baseline_on_sample_documents(
    spark, data_dir, tmp_path
):
    scored_df = queries.language_model_scores(spark, data_dir).checkpoint()
    ids = [row.doc_id for row in scored_df.collect()]
    corpus_dir = write_corpus(
        tmp_path,
        "folds",
        doc_id=ids,
        held_out=[zlib.crc32(b"%d" % i) % 7 == 2 for i in ids],
    )
    shutil.copy(f"{data_dir}/documents.parquet", corpus_dir)
    assert_matches_sql(scored_df.drop("score"), queries_sql.UNIGRAM_SCORES, corpus_dir)
    assert (
        scored_df.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.15
    )
