"""Tests for benchmark decontamination against a brute-force n-gram lookup. All documents and items are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotorlens.llm.decontamination import decontaminate
from rotorlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    encoded,
    edge_case_rows,
    prose,
    mask_to_ranges,
    with_conflicting_columns,
    words,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=25).map(bytes)


@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_automaton_tracks_the_longest_match(items, stream):
    automaton = SuffixAutomaton(items)
    assert len(automaton.lengths) <= 2 * sum(map(len, items)) + 1
    for end, (_, length) in enumerate(automaton.matches(stream), 1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(stream[end - n : end] in item for item in items)
        ]
        assert length == max(match_lengths, default=0)


def normalize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", encoded(text).lower()))


def assert_hits(docs_df, items, window=13, **options):
    ngram_index = {}
    for item_id, tokens in (
        (item_id, normalize_words(text)) for item_id, text in items
    ):
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + window], set()).add(item_id)
    benchmark_df = documents(docs_df.sparkSession, items, "item_id bigint, text string")
    result_df = decontaminate(
        docs_df, with_conflicting_columns(benchmark_df, "doc_id"), window, **options
    )
    assert len(rows := result_df.collect()) == docs_df.count()
    for row in rows:
        tokens, matched_ids = normalize_words(row.text), set()
        mask = bytearray(len(tokens))
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    mask[start : start + size], matched_ids = (
                        b"\1" * size,
                        matched_ids | item_ids,
                    )
        assert (row.n_words, row.n_hit, list(map(tuple, row.hits))) == (
            len(tokens),
            sum(mask),
            mask_to_ranges(mask),
        )
        assert row.item_ids == sorted(map(str, matched_ids - {None}))
        assert row.contaminated == (any(mask) and 20 * sum(mask) >= len(mask))
        assert normalize_words(row.clean_text) == tuple(
            word for word, hit in zip(tokens, mask, strict=True) if not hit
        )
    return result_df, {row.doc_id: row for row in rows}


def test_match_length_and_coverage_thresholds(spark):
    item = words(30, "item", "bb")
    quote = ", ".join(item[5:18]).replace("sch", "SCH")
    too_short = " ".join(item[5:17])
    texts = [
        f"{prose(247, 1)} ({quote})",
        f"{prose(248, 1)} {quote}",
        too_short,
        f"Before: {quote}. After",
    ]
    _, rows_by_id = assert_hits(
        documents(spark, enumerate(texts)), [(1, " ".join(item))]
    )
    assert [rows_by_id[doc_id].contaminated for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]
    assert (rows_by_id[2].clean_text, rows_by_id[3].clean_text) == (
        too_short,
        "Before: After",
    )


@pytest.mark.parametrize(
    "max_index_bytes", [1 << 20, 150], ids=["one automaton", "several"]
)
def test_short_overlapping_and_duplicate_items(spark, max_index_bytes):
    rng = random.Random(4)
    items = [
        (i % 25, " ".join(rng.choices("abc", k=rng.randint(4, 12)))) for i in range(30)
    ]
    texts = [
        " ".join(rng.choices("aaabbbcccd", k=rng.randrange(90))) for _ in range(80)
    ]
    assert_hits(
        documents(spark, [*enumerate(texts), (0, texts[0])]),
        items,
        6,
        max_index_bytes=max_index_bytes,
    )


def test_edge_case_rows(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, prose(20, "repeated")),
        (10, "字字字"),
        (9, "字字字"),
        (9, "字字字"),
    ]
    items.append((4, prose(20_000, "very long")))
    result_df, rows_by_id = assert_hits(
        with_conflicting_columns(
            documents(spark, edge_case_rows()), "hits", "item_ids", "contaminated"
        ),
        items,
    )
    assert_conflicting_columns_preserved(result_df)
    assert (rows_by_id[6].n_hit, rows_by_id[6].item_ids, rows_by_id[7].item_ids) == (
        20,
        [],
        ["10", "9"],
    )


def test_empty_tables(spark):
    assert assert_hits(documents(spark, []), [(1, "a")])[1] == {}
    assert assert_hits(documents(spark, [(1, "a")]), [])[1][1].clean_text == "a"
