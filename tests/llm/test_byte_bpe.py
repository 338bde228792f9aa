"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips. All text is synthetic."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from rotorlens.errors import MissingInputError
from rotorlens.llm import byte_bpe, queries
from rotorlens.llm.byte_bpe import DEFAULT_RANKS, SPLIT_PATTERN, ByteBpe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    encoded,
    edge_case_rows,
    prose,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_rows


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_ranks()


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def edge_case_texts():
    parts = [
        *" \t\n\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b",
        "  ",
        "'",
        "s",
        "'ll",
        "'S",
        "a",
        "é",
        "e\u0301",
    ]
    parts += [
        "7",
        "½",
        "!",
        "=",
        "©",
        "’",
        "あ",
        "字",
        "😀",
        "\0",
        " the",
        "<|endoftext|>",
    ]
    rng = random.Random(5)
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)] + [
        "a" * 5000,
        " " * 999 + "a",
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, tiktoken_ids):
    rows = [*edge_case_rows(), *enumerate(edge_case_texts())]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "decoded_text")
    decoded_df = vocabulary.decode(vocabulary.encode(docs_df, offsets=False))
    assert_conflicting_columns_preserved(decoded_df)
    assert len(results := decoded_df.collect()) == len(rows)
    for row in results:
        text = row.text or ""
        assert (row.ids, row.decoded_bytes, row.decoded_text) == (
            tiktoken_ids(text),
            encoded(text),
            text,
        )


def test_tokenization_matches_tiktoken_across_unicode(spark, vocabulary, tiktoken_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    samples = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = [
        "".join(samples[start : start + 500]) for start in range(0, len(samples), 500)
    ]
    for row in vocabulary.encode(
        documents(spark, enumerate(texts)), offsets=False
    ).collect():
        assert row.ids == tiktoken_ids(row.text)


def test_offsets_match_tokenizer_including_split_characters(spark, vocabulary):
    for row in vocabulary.encode(
        documents(spark, enumerate([None, *edge_case_texts()[:300]]))
    ).collect():
        assert (
            list(map(tuple, row.offsets))
            == vocabulary.tokenizer.encode(row.text or "").offsets
        )


def test_cache_eviction_does_not_change_token_ids(
    spark, vocabulary, tiktoken_ids, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 5000)
    monkeypatch.setattr(byte_bpe, "_CHUNK_SIZE", 500)
    for row in vocabulary.encode(
        documents(spark, [(seed, prose(40, seed)) for seed in range(60)])
    ).collect():
        assert row.ids == tiktoken_ids(row.text)


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary, tiktoken_ids
):
    ids = tiktoken_ids("a😀")
    id_lists = [ids, ids[:-1], ids[-1:], [-1, None, 50256, 10**9], [], None]
    results = sorted(
        vocabulary.decode(
            documents(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
        ).collect()
    )
    assert [row.decoded_text for row in results] == [
        "a😀",
        "a\ufffd",
        "\ufffd",
        "\ufffd" * 4,
        "",
        "",
    ]
    assert results[1].decoded_bytes + results[2].decoded_bytes == "a😀".encode()


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert (
        vocabulary.encode(docs_df, round_trip=True).select("decoded_bytes").first()[0]
        == "a\ufffdb".encode()
    )


def test_empty_table_and_missing_ranks(spark, vocabulary, tmp_path):
    assert vocabulary.decode(vocabulary.encode(documents(spark, []))).isEmpty()
    with pytest.raises(MissingInputError, match="token ranks"):
        ByteBpe.from_ranks(str(tmp_path / "absent"))


def test_sample_documents_round_trip(spark, data_dir, tiktoken_ids):
    tokenized = (
        (row[0], row[1], tiktoken_ids(row[1]))
        for row in read_rows(data_dir, "documents")
    )
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in tokenized
    ]
    assert_rows(queries.token_round_trip(spark, data_dir), expected)
