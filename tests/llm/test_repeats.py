"""Tests for repeated byte and word removal against brute-force window counts. All text is synthetic."""

import random

import pytest

from rotorlens.llm import queries
from rotorlens.llm.prefix_doubling import remove_repeated_bytes
from rotorlens.llm.suffix_trees import remove_repeated_words
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    encoded,
    edge_case_rows,
    prose,
    repeat_masks,
    mask_to_ranges,
    sha256,
    drop_masked,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, read_rows


def assert_bytes_removed(docs, window=200, **options):
    result = remove_repeated_bytes(docs, window, **options)
    rows = result.collect()
    assert len(rows) == docs.count()
    texts = [encoded(row.text) for row in rows]
    for row, text, mask in zip(rows, texts, repeat_masks(texts, window), strict=True):
        assert (row.n_bytes, row.n_removed, list(map(tuple, row.removed))) == (
            len(text),
            sum(mask),
            mask_to_ranges(mask),
        )
        assert row.kept == bytes(drop_masked(text, mask))
    return result, {row.doc_id: row for row in rows}


def assert_words_removed(docs, window=35, **options):
    result = remove_repeated_words(docs, window, **options)
    rows = result.collect()
    assert len(rows) == docs.count()
    texts = [tuple(encoded(row.text).split()) for row in rows]
    for row, text, mask in zip(rows, texts, repeat_masks(texts, window), strict=True):
        assert (row.n_words, row.n_removed, list(map(tuple, row.removed))) == (
            len(text),
            sum(mask),
            mask_to_ranges(mask),
        )
        assert encoded(row.kept_text).split() == drop_masked(text, mask)
        assert any(mask) or row.kept_text == (row.text or "")
    return result, {row.doc_id: row for row in rows}


def overlapping_texts():
    """Return near-duplicates, excerpts of a shared passage, and texts with internal repeats."""
    original = prose(400, "original")
    passage = words(150, "passage")
    rng = random.Random(1)
    excerpts = (
        " ".join(passage[start : start + rng.randint(25, 90)])
        for start in rng.choices(range(100), k=25)
    )
    return [
        *(
            replace_random_words(original, rng.randint(0, 9), seed)
            for seed in range(25)
        ),
        *(
            f"{prose(seed, seed)} {excerpt}\n{prose(30 - seed, -seed)}"
            for seed, excerpt in enumerate(excerpts)
        ),
        "x" * 900,
        "to " * 700,
        "a b c " * 11 + "a b c d",
        " ".join([prose(45, "twice"), prose(20, "between"), prose(45, "twice")]),
    ]


def test_byte_removal_respects_min_length_and_document_boundaries(spark):
    shorter, exact, split_text = (
        prose(99, seed)[:length] for seed, length in enumerate([199, 200, 300])
    )
    texts = [
        f"1{shorter}2",
        f"3{shorter}4",
        f"é{exact}é",
        f"©{exact}ê",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    _, rows_by_id = assert_bytes_removed(documents(spark, enumerate(texts)))
    assert [rows_by_id[doc_id].n_removed for doc_id in range(7)] == [
        0,
        0,
        202,
        202,
        0,
        0,
        0,
    ]
    assert rows_by_id[2].kept == b"\xc3\xa9"


def test_word_removal_respects_min_length_and_ignores_whitespace_differences(spark):
    shorter, exact = prose(34, 1), words(35, 2)
    spaced = " ".join(exact)
    texts = [
        f"A {shorter} B",
        f"C {shorter} D",
        f"E\n\n{spaced}  F\tG",
        "\r\n".join(exact),
        spaced.upper(),
    ]
    _, rows_by_id = assert_words_removed(documents(spark, enumerate(texts)))
    assert [rows_by_id[doc_id].n_removed for doc_id in range(5)] == [0, 0, 35, 35, 0]
    assert (rows_by_id[2].kept_text, rows_by_id[3].kept_text) == ("E\n\nF\tG", "")


@pytest.mark.parametrize(
    "options",
    [{}, {"first_depth": 23, "max_group_bytes": 150}],
    ids=["default", "crowded"],
)
def test_removes_overlapping_byte_repeats(spark, options):
    assert_bytes_removed(documents(spark, enumerate(overlapping_texts())), **options)


@pytest.mark.parametrize("options", [{}, {"max_leaves": 4}], ids=["default", "crowded"])
def test_removes_overlapping_word_repeats(spark, options):
    assert_words_removed(documents(spark, enumerate(overlapping_texts())), **options)


@pytest.mark.parametrize(
    ("check", "alphabet"),
    [(assert_bytes_removed, "ab"), (assert_words_removed, ["a ", "ab "])],
)
def test_removes_repeats_from_random_two_symbol_text(spark, check, alphabet):
    rng = random.Random(2)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(60)]
    _, rows_by_id = check(
        documents(spark, enumerate(texts)),
        18,
        **({"first_depth": 5} if alphabet == "ab" else {}),
    )
    assert sum(len(row.removed) for row in rows_by_id.values()) > 100


@pytest.mark.parametrize("check", [assert_bytes_removed, assert_words_removed])
def test_handles_edge_cases_and_very_long_near_duplicate(spark, check):
    rows = [
        *edge_case_rows(),
        (8, replace_random_words(edge_case_rows()[-1][1], 40, 3)),
    ]
    result, rows_by_id = check(
        with_conflicting_columns(documents(spark, rows), "removed", "n_removed")
    )
    assert_conflicting_columns_preserved(result)
    assert (rows_by_id[5].n_removed, len(rows_by_id[6].removed)) == (0, 1)


@pytest.mark.parametrize("check", [assert_bytes_removed, assert_words_removed])
def test_handles_empty_input(spark, check):
    assert check(documents(spark, []))[1] == {}


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError, match="length of a repeat"):
        remove_repeated_words(documents(spark, []), 0)


def test_byte_removal_query_matches_reference_on_sample_documents(spark, data_dir):
    texts = {row[0]: encoded(row[1]) for row in read_rows(data_dir, "documents")}
    texts_with_masks = zip(
        texts.items(), repeat_masks(texts.values(), 200), strict=True
    )
    assert_rows(
        queries.repeated_byte_removal(spark, data_dir),
        [
            (
                doc_id,
                len(text),
                sum(mask),
                len(mask_to_ranges(mask)),
                sha256(bytes(drop_masked(text, mask))),
            )
            for (doc_id, text), mask in texts_with_masks
        ],
    )
