"""Tests for the corpus pipeline and its stages. All documents and benchmark items are synthetic."""

import pytest

import corpus_pipeline
from rotorlens.llm.byte_bpe import ByteBpe
from rotorlens.llm.tables import SCHEMAS
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ITEM = prose(20, "item")
PASSAGE = prose(55, "passage")


@pytest.fixture
def folder(tmp_path):
    write_corpus(tmp_path, "benchmark", item_id=[1], text=[ITEM])
    return tmp_path


def test_pipeline_applies_stages_in_sequence(spark, folder):
    clean_text = f"  {prose(150, 1)}\n\n{prose(50, 2)}"
    other_lang_text = prose(80, 3, "bb")
    long_text = prose(500, 4)
    cases = [
        (clean_text, "aa", clean_text),
        (other_lang_text, "bb", other_lang_text),
        ("Kalo.", "aa", "Kalo."),
        ("1234 5678", "aa", None),
        (prose(80, 5, "cc"), None, None),
        (clean_text, "aa", None),
        (replace_random_words(clean_text, 2, 6), "aa", None),
        (f"{prose(90, 7)}.\n{PASSAGE}\nKa.", "aa", f"{prose(90, 7)}.\nKa."),
        (f"{PASSAGE} {prose(90, 8)}", "aa", prose(90, 8)),
        (PASSAGE, "aa", None),
        (f"{prose(100, 9)} {ITEM}", "aa", None),
        (f"{ITEM.upper()}! {long_text}", "aa", long_text),
    ]
    texts, langs, expected = zip(*cases, strict=True)
    columns = (
        range(len(cases)),
        texts,
        langs,
        ["web"] * len(cases),
        list(map(len, texts)),
    )
    tokens = corpus_pipeline.run(
        spark,
        write_corpus(folder, "documents", **dict(zip(COLUMNS, columns, strict=True))),
    )
    assert_rows(
        ByteBpe.from_ranks()
        .decode(tokens)
        .select("doc_id", "decoded_text", "n_chars", "lossless"),
        [
            (doc_id, text, len(text), True)
            for doc_id, text in enumerate(expected)
            if text
        ],
    )


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [
        ("language_id", 4),
        ("near_dedup", 1),
        ("substring_dedup", 2),
        ("decontamination", 0),
        ("byte_bpe", 0),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, n_dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in edge_case_rows()
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, SCHEMAS["documents"]),
        "score",
        "kept",
        "n_words",
        "contaminated",
        "ids",
    )
    result = stage(spark, docs, str(folder))
    assert result.count() == len(rows) - n_dropped
    assert name == "byte_bpe" or result.dtypes == docs.select(COLUMNS).dtypes
    assert stage(
        spark, documents(spark, [], SCHEMAS["documents"]), str(folder)
    ).isEmpty()


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    docs = documents(
        spark,
        [(1, "text", None, None, 4), (2, "42", None, None, 2)],
        SCHEMAS["documents"],
    )
    assert_rows(
        corpus_pipeline.keep_known_languages(spark, docs, str(folder)).select("doc_id"),
        [(1,)],
    )
