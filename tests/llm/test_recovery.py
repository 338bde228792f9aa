"""Tests that mid-task failures, such as executor loss, do not affect results. All text is synthetic."""

import pytest

from rotorlens.llm import warc
from rotorlens.llm.language_model import LanguageModel
from rotorlens.llm.near_duplicates import group_near_duplicates
from rotorlens.llm.prefix_doubling import remove_repeated_bytes
from rotorlens.llm.suffix_trees import remove_repeated_words
from tests.llm.support import (
    documents,
    replace_random_words,
    encoded,
    prose,
    repeat_masks,
)
from tests.support import assert_rows, with_task_failures

ORIGINAL, PASSAGE = prose(300, 1), prose(60, 2)
TEXTS = [
    ORIGINAL,
    replace_random_words(ORIGINAL, 2, 3),
    ORIGINAL,
    f"{prose(90, 4)} {PASSAGE}",
    f"{PASSAGE} {prose(90, 5)}",
]


@pytest.fixture
def docs(spark):
    return with_task_failures(documents(spark, enumerate(TEXTS)))


@pytest.mark.parametrize(
    ("remove", "symbols", "window"),
    [
        (remove_repeated_bytes, encoded, 200),
        (remove_repeated_words, lambda text: tuple(text.split()), 35),
    ],
    ids=["bytes", "words"],
)
def test_task_retries_do_not_create_false_repeats(docs, remove, symbols, window):
    masks = repeat_masks(list(map(symbols, TEXTS)), window)
    assert_rows(
        remove(docs).select("doc_id", "n_removed"), list(enumerate(map(sum, masks)))
    )


def test_task_retries_do_not_change_near_duplicate_groups(docs):
    assert_rows(
        group_near_duplicates(docs).select("doc_id", "component_id"),
        list(enumerate([0, 0, 0, 3, 4])),
    )


def test_task_retries_do_not_double_count_tokens(docs):
    assert LanguageModel.fit(docs).n_tokens == sum(
        len(text.split()) + 1 for text in TEXTS
    )


def test_task_retries_do_not_duplicate_archived_pages(spark, docs, tmp_path):
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        docs.selectExpr("doc_id AS page_id", "string(null) AS url", "text AS html"),
        archive_dir,
    )
    actual = warc.read_records(spark, archive_dir).select("page_id", "record_type")
    assert_rows(actual, list(enumerate(["revisit", *["response"] * 4])))
