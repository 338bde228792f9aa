"""Convert raw documents to training token ids: filter by language, deduplicate, decontaminate and tokenise.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return the `documents` schema; extra columns are dropped, and texts with nothing to remove are preserved
byte for byte. Long texts are not truncated, any column may be null, repeated rows count as duplicates,
and every stage accepts an empty table.

Run it as `python corpus_pipeline.py <data folder> <output folder>`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rotorlens.llm.byte_bpe import ByteBpe
from rotorlens.llm.decontamination import decontaminate
from rotorlens.llm.kernels import limit_arrow_batch_size
from rotorlens.llm.language_id import UNDETERMINED, LanguageProfiles
from rotorlens.llm.near_duplicates import drop_near_duplicates
from rotorlens.llm.suffix_trees import remove_repeated_words
from rotorlens.llm.tables import conform_to_schema, read_corpus_table
from rotorlens.session import build_session
from rotorlens.sources.storage import write_table
from rotorlens.workspace import unique_run_path

# Unrelated profiles reach a cosine similarity of 0.07 by chance. A sentence in a known language exceeds 0.2; a word may not.
MIN_LANGUAGE_SCORE = 0.1
MIN_LANGUAGE_ID_CHARACTERS = 50


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(spark)
    return conform_to_schema(docs, "documents")


def _apply_cleaned_text(
    docs: DataFrame, cleaned_col: str, n_removed_col: str
) -> DataFrame:
    """Use the cleaned text where words were removed, and drop documents that had all their words removed."""
    is_modified = col(n_removed_col) > 0
    updates = {
        "text": when(is_modified, col(cleaned_col)).otherwise(col("text")),
        "n_chars": when(is_modified, length(cleaned_col)).otherwise(col("n_chars")),
    }
    return conform_to_schema(
        docs.where(~is_modified | (col(n_removed_col) < col("n_words"))).withColumns(
            updates
        ),
        "documents",
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in `lang`.

    If no document has a `lang` label to train on, all texts containing a letter are kept.
    """
    docs = _prepare_stage_input(spark, docs)
    profiles = LanguageProfiles.fit(docs)
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    is_unknown_language = (col("score") < MIN_LANGUAGE_SCORE) & (
        length("text") >= MIN_LANGUAGE_ID_CHARACTERS
    )
    return conform_to_schema(
        profiles.identify(docs).where(
            (col("lang_pred") != UNDETERMINED) & ~is_unknown_language
        ),
        "documents",
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster. Texts without words are all kept."""
    return drop_near_duplicates(_prepare_stage_input(spark, docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cut every sequence of 35 words that occurs more than once; a document that consists of such goes."""
    return _apply_cleaned_text(
        remove_repeated_words(_prepare_stage_input(spark, docs)),
        "kept_text",
        "n_removed",
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the matching passages from the rest."""
    decontaminated_df = decontaminate(
        _prepare_stage_input(spark, docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _apply_cleaned_text(
        decontaminated_df.where("NOT contaminated"), "clean_text", "n_hit"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode losslessly. Null text yields no tokens."""
    tokenized_df = ByteBpe.from_ranks().encode(
        _prepare_stage_input(spark, docs), offsets=False, round_trip=True
    )
    check_exprs = (
        "bigint(size(ids)) AS n_tokens",
        "decoded_bytes = binary(coalesce(text, '')) AS lossless",
    )
    return tokenized_df.selectExpr(
        "doc_id", "lang", "source", "n_chars", "ids", *check_exprs
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("byte_bpe", tokenize),
]


def write_stages(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, writing each result under its stage name."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{output_dir}/{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline, writing stage outputs to the shared directory, and return the tokenised documents."""
    return write_stages(spark, sf_dir, unique_run_path(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to write to")
    arguments = parser.parse_args()
    write_stages(build_session(), arguments.data_dir, arguments.output)
