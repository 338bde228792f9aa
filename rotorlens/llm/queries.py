"""Queries that run each operator on a full table in a data directory, replacing long outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit, regexp_replace, sha1, sha2, trim

from rotorlens.llm import warc
from rotorlens.llm.byte_bpe import ByteBpe
from rotorlens.llm.decontamination import decontaminate
from rotorlens.llm.kernels import checkpoint_and_cleanup
from rotorlens.llm.language_id import LanguageProfiles
from rotorlens.llm.language_model import LanguageModel
from rotorlens.llm.main_text import BlockLabeller
from rotorlens.llm.near_duplicates import group_near_duplicates
from rotorlens.llm.prefix_doubling import remove_repeated_bytes
from rotorlens.llm.suffix_trees import remove_repeated_words
from rotorlens.llm.tables import read_corpus_table
from rotorlens.workspace import unique_run_path


def _read_documents_with_holdout(
    spark: SparkSession, data_dir: str, n_folds: int
) -> DataFrame:
    """Read all documents and flag one fold as `held_out` from training, to measure how well a model generalises."""
    held_out = expr(f"crc32(string(doc_id)) % {n_folds} <=> 2")
    return read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and log-bilinear models trained on six of seven folds."""
    docs = _read_documents_with_holdout(spark, data_dir, 7)
    model = LanguageModel.fit(docs.where("NOT held_out"))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    contamination = decontaminate(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared directory, read them back and summarise each page's record."""
    archive_dir = unique_run_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = checkpoint_and_cleanup(
        warc.read_records(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload", "archive", "url")
    ).table
    return warc.resolve_revisits(records, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to strings of 200 bytes that occur more than once."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the default vocabulary and decode it again."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        ByteBpe.from_ranks()
        .encode(docs, offsets=False, round_trip=True)
        .selectExpr(
            "doc_id",
            "bigint(size(ids)) AS n_tokens",
            "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
            "sha2(decoded_bytes, 256) AS decoded_sha256",
        )
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to sequences of 35 words that occur more than once."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    )
    # Match any whitespace run except a single space. The regex is fastest when it starts with one character class.
    normalised_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds."""
    docs = _read_documents_with_holdout(spark, data_dir, 4)
    predictions = LanguageProfiles.fit(docs.where("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's canonical document."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
