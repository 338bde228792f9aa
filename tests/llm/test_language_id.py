"""Tests for language identification with hyperdimensional profiles. All languages and text are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rotorlens.llm import queries
from rotorlens.llm.language_id import LanguageProfiles, trigram_vectors
from tests.llm.support import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_rows

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (prose(60, seed, lang), lang) for lang in SYLLABLES for seed in range(10)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(prose(99, 1), None), (None, "dd"), ("123", "ee")]
    return LanguageProfiles.fit(
        documents(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


def vector(trigram):
    return (
        1
        - 2.0
        * trigram_vectors(
            np.array([sum(ord(c) << 21 * (2 - i) for i, c in enumerate(trigram))]), 2048
        )[0]
    )


def profile(text):
    padded_words = (f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower()))
    counts = Counter(
        word[start : start + 3]
        for word in padded_words
        for start in range(len(word) - 2)
    )
    return sum(
        round(4 * math.sqrt(count)) * vector(trigram)
        for trigram, count in counts.items()
    )


def test_binding_is_order_sensitive_and_invertible():
    assert abs(vector("abc") @ vector("acb")) < 0.1 * 2048
    assert (vector("abc") * vector("abd") == vector("xyc") * vector("xyd")).all()


def test_score_is_cosine_similarity_of_bundled_trigrams(spark, profiles):
    assert profiles.languages == ("aa", "bb", "cc")
    prototype = profile(" ".join(text for text, lang in TRAINING_ROWS if lang == "bb"))
    text = "Ö VERUNG, 42 pf-pf pf!"
    assert (profiles.prototypes[1] == prototype).all()
    cosine = (
        profile(text)
        @ prototype
        / np.linalg.norm(profile(text))
        / np.linalg.norm(prototype)
    )
    assert_rows(
        profiles.identify(documents(spark, [(1, text)])), [(1, text, "bb", cosine)]
    )


def test_identifies_three_unseen_words_without_label_leakage(spark, profiles):
    rows = [
        (prose(3, seed, lang), "aa", lang)
        for lang in SYLLABLES
        for seed in range(100, 150)
    ]
    assert (
        profiles.identify(documents(spark, rows, f"{LABELLED_SCHEMA}, truth string"))
        .where("lang_pred != truth")
        .isEmpty()
    )


def test_prediction_uses_full_text(spark, profiles):
    text = f"{prose(2000, 1)} {prose(60_000, 2, 'cc')}"
    assert profiles.identify(documents(spark, [(1, text)])).first().lang_pred == "cc"


def test_edge_case_rows(spark, profiles):
    rows = [*edge_case_rows(), (8, "1² + Ⅷ = 😀 _"), (9, "字")]
    result_df = profiles.identify(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    )
    assert_conflicting_columns_preserved(result_df)
    assert result_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert_rows(
        result_df.where("lang_pred = 'und'").select("doc_id", "score"),
        [(i, 0) for i in (1, 2, 3, None, 8)],
    )


def test_ties_are_broken_alphabetically(spark):
    tied_profiles = LanguageProfiles.fit(
        documents(spark, [("same", "zz"), ("same", "yy")], LABELLED_SCHEMA)
    )
    assert_rows(
        tied_profiles.identify(documents(spark, [(1, "Same")])),
        [(1, "Same", "yy", 1.0)],
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_profiles = LanguageProfiles.fit(documents(spark, [], LABELLED_SCHEMA))
    assert empty_profiles.identify(documents(spark, [])).isEmpty()
    assert_rows(
        empty_profiles.identify(documents(spark, [(1, "text")])),
        [(1, "text", "und", 0)],
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    labels_by_id = {row[0]: row[2] for row in read_rows(data_dir, "documents")}
    held_out = queries.document_languages(spark, data_dir).where("held_out").collect()
    assert len(held_out) == pytest.approx(len(labels_by_id) / 4, rel=0.1)
    assert (
        np.mean([row.lang_pred == labels_by_id[row.doc_id] for row in held_out]) >= 0.99
    )
