"""Tests for reading corpus tables. All text is synthetic."""

import random

import pytest

from rotorlens.llm.tables import read_corpus_table
from tests.llm.support import write_corpus
from tests.test_plans import count_shuffles


@pytest.mark.parametrize("file_per_core", [False, True])
def test_corpus_is_repartitioned_only_with_fewer_files_than_cores(
    spark, tmp_path, file_per_core
):
    n_cores = spark.sparkContext.defaultParallelism
    rng = random.Random(1)
    n_files = n_cores if file_per_core else 1
    for part in range(n_files):
        ids = list(range(part, 1000, n_files))
        metadata = {
            "lang": ["aa"] * len(ids),
            "source": ["web"] * len(ids),
            "n_chars": [4000] * len(ids),
        }
        texts = [rng.randbytes(2000).hex() for _ in ids]
        write_corpus(
            tmp_path / "documents.parquet",
            f"part-{part}",
            doc_id=ids,
            text=texts,
            **metadata,
        )
    docs = read_corpus_table(spark, str(tmp_path), "documents")
    assert count_shuffles(docs) == (n_files < n_cores)
    assert docs.count() == 1000
