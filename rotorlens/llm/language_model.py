"""Document scoring with a log-bilinear language model trained on the full corpus.

Spark computes exact token counts, and the most frequent tokens form the network's vocabulary. All other
tokens, plus one slot for unseen tokens, share a single ID whose probability is split in proportion to their
add-one counts. The model and its unigram baseline are therefore normalized distributions over the same tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
    zeroifnull,
)

from rotorlens.functions.expressions import parse_exprs
from rotorlens.llm.hashing import hash_ranges, hash_words
from rotorlens.llm.kernels import (
    ROW_KEY,
    join_on_row_key,
    iter_chunks,
    with_row_key,
    map_chunks,
    columns_to_numpy,
    checkpoint_and_cleanup,
    with_kernel_columns,
)
from rotorlens.llm.log_bilinear import LogBilinear, iter_batch_sizes
from rotorlens.llm.ragged import Spans, Texts, lengths_to_row_indices, row_sums
from rotorlens.llm.saved_models import read_model, write_model
from rotorlens.operators.joins import merge_join
from rotorlens.operators.reduction import tree_reduce
from rotorlens.sources.storage import require_path, write_table

_CHUNK_SIZE = 1 << 20
_MODELS_PER_MERGE = 16
# Documents are hashed into three training rounds, with model averaging after each. The first round is small
# so that tasks get a shared starting point early.
_SHARE_BOUNDS = (0, 1, 5, 16)


def _tokenize(column: pa.Array) -> tuple[Texts, Spans]:
    """Split each text into lowercase words and append an empty end-of-text token."""
    texts = Texts.of(column).lowered()
    words = texts.words()
    starts, ends = (
        np.insert(offsets, words.bounds[1:], texts.bounds[1:])
        for offsets in (words.starts, words.ends)
    )
    return texts, Spans(starts, ends, words.bounds + np.arange(len(words.bounds)))


def _count_tokens(chunk: pa.RecordBatch) -> list[pa.Array]:
    texts, tokens = _tokenize(chunk["text"])
    return (
        texts.excerpts(tokens.starts, tokens.ends).to_arrow().value_counts().flatten()
    )


@dataclass(frozen=True)
class _Frequent:
    """Frequent-token lookup sent to every task, sorted by descending count. Other tokens get rank 0 and count 0."""

    hashes: pd.Index
    counts: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, max_tokens: int) -> "_Frequent":
        count_bucket = floor(8 * log2("count")).alias("level")
        histogram = sorted(
            counts_df.groupBy(count_bucket).count().collect(), reverse=True
        )
        cutoff_index = np.searchsorted(
            np.cumsum([size for _, size in histogram]), max_tokens, "right"
        )
        table = counts_df.where(
            count_bucket
            > (histogram[cutoff_index].level if cutoff_index < len(histogram) else -1)
        ).toArrow()
        table = table.sort_by([("count", "descending"), ("token", "ascending")])
        tokens = Texts.of(table["token"].combine_chunks())
        hashes = hash_ranges(tokens.data, tokens.bounds[:-1], tokens.bounds[1:])
        return cls(pd.Index(hashes), np.append(0, table["count"].to_numpy()))

    def ranks(self, texts: Texts, tokens: Spans) -> np.ndarray:
        return self.hashes.get_indexer(hash_words(texts, tokens)) + 1


def _ranks_to_token_ids(ranks: np.ndarray, network: LogBilinear) -> np.ndarray:
    return np.where(ranks < len(network.priors), ranks, 0)


def _train_and_average(
    network: LogBilinear, frequent_tokens: _Frequent, docs: DataFrame, seed: int
) -> LogBilinear:
    """Train one model replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_state(network.state)
        batch_sizes = iter_batch_sizes()
        n_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for chunk in iter_chunks(batches, _CHUNK_SIZE):
            texts, tokens = _tokenize(chunk["text"])
            token_ids = _ranks_to_token_ids(
                frequent_tokens.ranks(texts, tokens), replica
            )
            replica.train(
                replica.contexts(token_ids, tokens.counts), token_ids, batch_sizes, rng
            )
            n_tokens += len(token_ids)
        if n_tokens:
            yield pa.record_batch(
                {"n_tokens": [n_tokens], "state": [replica.state.tobytes()]}
            )

    def weighted_sum(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch.to_pylist()
        return sum(
            row["n_tokens"] * np.append(np.frombuffer(row["state"], np.float32), 1)
            for row in rows
        )

    replicas = checkpoint_and_cleanup(
        docs.mapInArrow(train_partition, "n_tokens bigint, state binary")
    )
    if not replicas.n_rows:
        return network
    replicas_df = replicas.table.repartition(
        math.ceil(replicas.n_rows / _MODELS_PER_MERGE)
    )
    total = tree_reduce(replicas_df, weighted_sum, (network.state.size + 1,))
    return network.with_state(total[:-1].reshape(network.state.shape) / total[-1])


@dataclass(frozen=True)
class LanguageModel:
    """A trained `network` with exact corpus token `counts`, covering `n_tokens` total and `n_types` distinct tokens.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end-of-text token per text.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    network: LogBilinear
    _frequent: _Frequent

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_symbols: int = 8192,
        max_broadcast_tokens: int = 500_000,
        seed: int = 42,
    ) -> "LanguageModel":
        """Count all tokens in `text` and train on them for one epoch. Rows are not deduplicated.

        At most `max_broadcast_tokens` token counts are sent to tasks; the rest are looked up with a join.
        A model fitted on empty input has only the unseen token and assigns probability 1 to every text.
        """
        docs = docs.select("text")
        partial_counts_df = map_chunks(
            docs, _count_tokens, "token binary, count bigint", _CHUNK_SIZE
        )
        counts = checkpoint_and_cleanup(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
            total="sum(count)",
        )
        n_tokens = counts.figures["total"] or 0
        frequent_tokens = _Frequent.of(counts.table, max_broadcast_tokens)
        smoothed_counts = frequent_tokens.counts[:n_symbols] + 1
        smoothed_counts[0] = n_tokens + counts.n_rows + 1 - smoothed_counts[1:].sum()
        network = LogBilinear.untrained(smoothed_counts / smoothed_counts.sum(), seed)
        hash_bucket = pmod(xxhash64("text"), lit(_SHARE_BOUNDS[-1]))
        for round_index, (start, end) in enumerate(pairwise(_SHARE_BOUNDS)):
            network = _train_and_average(
                network,
                frequent_tokens,
                docs.where(hash_bucket.between(start, end - 1)),
                seed + round_index,
            )
        return cls(counts.table, n_tokens, counts.n_rows, network, frequent_tokens)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the token counts table and then the network to `model_dir`."""
        write_table(self.counts, f"{model_dir}/counts")
        token_stats = {
            "n_tokens": self.n_tokens,
            "n_types": self.n_types,
            "n_frequent": len(self._frequent.hashes),
        }
        network_params = {
            "priors": self.network.priors.tolist(),
            "state": self.network.state.tolist(),
        }
        write_model(spark, model_dir, type(self), **token_stats, **network_params)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load a model written by `save`. Token counts are read lazily, so `model_dir` must remain available."""
        model_data = read_model(spark, model_dir, cls)
        counts_df = spark.read.parquet(
            require_path(spark, f"{model_dir}/counts", "the token counts")
        )
        network = LogBilinear.untrained(
            np.array(model_data["priors"]), seed=0
        ).with_state(np.array(model_data["state"]))
        return cls(
            counts_df,
            model_data["n_tokens"],
            model_data["n_types"],
            network,
            _Frequent.of(counts_df, model_data["n_frequent"]),
        )

    def _rare_token_means(self, docs: DataFrame) -> DataFrame:
        """Compute per-document means over non-broadcast tokens. Unlike sums, means are unaffected by duplicate rows."""
        frequent_tokens = self._frequent

        def list_rare_tokens(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
            texts, tokens = _tokenize(chunk["text"])
            rare_indices = np.flatnonzero(frequent_tokens.ranks(texts, tokens) == 0)
            row_indices = lengths_to_row_indices(tokens.counts)[rare_indices]
            rare_tokens = texts.excerpts(
                tokens.starts[rare_indices], tokens.ends[rare_indices]
            )
            return [
                *(key[row_indices] for key in columns_to_numpy(chunk, *ROW_KEY)),
                rare_tokens.to_arrow(),
            ]

        schema = "_row_id bigint, _row_text bigint, token binary"
        rare_tokens_df = map_chunks(
            with_row_key(docs.select("doc_id", "text")), list_rare_tokens, schema
        )
        agg_exprs = (
            "avg(int(count IS NOT NULL)) AS _rare_known",
            "avg(log10(coalesce(count, 0) + 1)) AS _rare_log",
        )
        return checkpoint_and_cleanup(
            merge_join(rare_tokens_df, self.counts, ["token"], "left")
            .groupBy(*ROW_KEY)
            .agg(*parse_exprs(*agg_exprs))
        ).table

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known`, and the add-one unigram (`base_score`) and model (`score`) log10 probabilities.

        Null or blank text has only the end-of-text token. IDs may be null or duplicated.
        Texts are not truncated, existing output columns are overwritten, and empty input produces empty output.
        """
        frequent_tokens = self._frequent
        network = self.network
        log_counts = np.log10(frequent_tokens.counts + 1)
        log_priors = np.log(network.priors)

        def score_tokens(chunk: pa.RecordBatch) -> list[np.ndarray]:
            texts, tokens = _tokenize(chunk["text"])
            ranks = frequent_tokens.ranks(texts, tokens)
            token_ids = _ranks_to_token_ids(ranks, network)
            log_ratios = (
                network.log_probabilities(
                    network.contexts(token_ids, tokens.counts), token_ids
                )
                - log_priors[token_ids]
            )
            token_metrics = ranks > 0, log_counts[ranks], log_ratios / np.log(10)
            return [
                tokens.counts,
                *(row_sums(values, tokens.bounds) for values in token_metrics),
            ]

        schema = "n_tokens bigint, _n_frequent bigint, _log double, _gain double"
        partial_scores_df = join_on_row_key(
            with_kernel_columns(docs, score_tokens, schema, "text"),
            self._rare_token_means(docs),
        )
        n_rare = expr("n_tokens - _n_frequent")
        log_total = math.log10(self.n_tokens + self.n_types + 1)
        base_score = (
            col("_log") + n_rare * zeroifnull("_rare_log") - col("n_tokens") * log_total
        )
        n_known = col("_n_frequent") + F.round(n_rare * zeroifnull("_rare_known")).cast(
            "bigint"
        )
        scored_df = partial_scores_df.withColumns(
            {
                "n_known": n_known,
                "base_score": base_score,
                "score": base_score + col("_gain"),
            }
        )
        return scored_df.drop(
            "_n_frequent", "_log", "_gain", "_rare_known", "_rare_log"
        )
