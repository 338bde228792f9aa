"""Tests that models produce the same output after a save/load round trip. All text is synthetic."""

import pytest

from rotorlens.errors import MissingInputError, UnusableDataError
from rotorlens.llm.fingerprints import Fingerprinter
from rotorlens.llm.language_id import LanguageProfiles
from rotorlens.llm.language_model import LanguageModel
from rotorlens.llm.main_text import BlockLabeller
from tests.llm.support import documents, prose


def corpus(spark, seeds):
    rows = [
        (seed, prose(80, seed, lang), lang) for seed in seeds for lang in ("aa", "bb")
    ]
    docs = documents(spark, rows, "doc_id bigint, text string, lang string")
    return docs.selectExpr("*", "'<nav>menu</nav><article><p>' || text AS html")


@pytest.mark.parametrize("n_seeds", [0, 10])
@pytest.mark.parametrize(
    ("kind", "options", "apply"),
    [
        (Fingerprinter, {}, Fingerprinter.fingerprint),
        (LanguageProfiles, {}, LanguageProfiles.identify),
        (
            LanguageModel,
            {"n_symbols": 16, "max_broadcast_tokens": 100},
            LanguageModel.score,
        ),
        (BlockLabeller, {"composed_pages": 40, "steps": 20}, BlockLabeller.extract),
    ],
)
def test_loaded_model_matches_fitted_model(
    spark, tmp_path, kind, options, apply, n_seeds
):
    fitted = kind.fit(corpus(spark, range(n_seeds)), **options)
    eval_docs = corpus(spark, range(8, 12))
    fitted.save(spark, str(tmp_path))
    actual, expected = (
        sorted(apply(model, eval_docs).collect())
        for model in (kind.load(spark, str(tmp_path)), fitted)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_load_raises_on_missing_model_or_wrong_model_type(spark, tmp_path):
    with pytest.raises(MissingInputError, match="saved model"):
        Fingerprinter.load(spark, str(tmp_path))
    Fingerprinter.fit(corpus(spark, [1])).save(spark, str(tmp_path))
    with pytest.raises(UnusableDataError, match="no LanguageProfiles"):
        LanguageProfiles.load(spark, str(tmp_path))
