"""Tests for the text operator CLI. All text is synthetic."""

import pytest

from rotorlens.llm.__main__ import main
from tests.llm.support import prose, write_corpus
from tests.support import assert_rows


def test_commands_chain_into_a_pipeline(spark, tmp_path):
    first = prose(60, 1)
    second = prose(60, 2)
    item = prose(15, 3)
    write_corpus(
        tmp_path, "documents", doc_id=[1, 2, 3], text=[first, first, f"{item} {second}"]
    )
    write_corpus(tmp_path, "benchmark", item_id=["q1"], text=[item])
    for command, *paths in [
        ("drop-near-copies", "documents.parquet", "distinct"),
        ("decontaminate", "distinct", "benchmark.parquet", "clean"),
        ("tokenize", "clean", "tokens"),
    ]:
        assert main([command, *(str(tmp_path / path) for path in paths)]) == 0
    result_df = spark.read.parquet(str(tmp_path / "tokens")).selectExpr(
        "doc_id", "text", "item_ids", "size(ids) > 60"
    )
    assert_rows(result_df, [(1, first, [], True), (3, second, ["q1"], True)])


@pytest.mark.usefixtures("spark")
def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["archive", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "Cannot find the pages table" in capsys.readouterr().err


def test_shared_model_gives_consistent_fingerprints_across_runs(spark, tmp_path):
    def run_fingerprint(lang, *options):
        input_path = str(tmp_path / lang / "documents.parquet")
        output_path = str(tmp_path / f"{lang}-{len(options)}")
        write_corpus(
            tmp_path / lang,
            "documents",
            doc_id=[1, 2],
            text=[prose(300, 1), prose(3000, 2, lang)],
        )
        assert main(["fingerprint", input_path, output_path, *options]) == 0
        return spark.read.parquet(output_path).where("doc_id = 1").first().fingerprint

    model_args = "--model", str(tmp_path / "model")
    assert (
        run_fingerprint("aa", *model_args)
        == run_fingerprint("bb", *model_args)
        != run_fingerprint("bb")
    )
