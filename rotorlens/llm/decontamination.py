"""Detect and remove benchmark passages by streaming documents through a suffix automaton of the benchmark items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from rotorlens.llm.hashing import hash_words
from rotorlens.llm.kernels import (
    ROW_KEY,
    join_on_row_key,
    with_row_key,
    checkpoint_and_cleanup,
    with_kernel_columns,
)
from rotorlens.llm.ragged import (
    SPAN_LIST_TYPE,
    Spans,
    Texts,
    lengths_to_row_indices,
    run_bounds,
)
from rotorlens.llm.suffix_automaton import SuffixAutomaton

# Split words on every non-alphanumeric ASCII character so that punctuation differences cannot prevent a match.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _hash_normalized_words(texts: Texts) -> tuple[Spans, np.ndarray]:
    words = texts.words(_SEPARATORS)
    return words, hash_words(texts.lowered(), words)


class _WindowIndex:
    """Suffix automaton index of benchmark items. Windows are keyed by state, as a state has one string per length."""

    def __init__(self, items: Sequence[Row], window: int):
        words, hashes = _hash_normalized_words(
            Texts.of(pa.array([item.text for item in items], pa.large_binary()))
        )
        symbols, vocabulary = pd.factorize(hashes)
        sequences = [
            symbols[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            [window, *(len(sequence) for sequence in sequences if sequence)]
        )
        links = self._automaton.links
        lengths = self._automaton.lengths
        states_by_length = sorted(range(1, len(lengths)), key=lengths.__getitem__)

        window_states = list(range(len(lengths)))
        for state in states_by_length:
            if lengths[links[state]] >= window:
                window_states[state] = window_states[links[state]]
        self._items: dict[int, set[str | None]] = defaultdict(set)
        for item, sequence in zip(items, sequences, strict=True):
            for state, length in self._automaton.matches(sequence):
                if length >= min(window, len(sequence)):
                    self._items[window_states[state]].add(item.item_id)

        self._endings: list[tuple[tuple[int, int], ...]] = [()] * len(lengths)
        for state in states_by_length:
            direct_endings = (
                ((state, min(lengths[state], window)),) if state in self._items else ()
            )
            self._endings[state] = direct_endings + self._endings[links[state]]

    def search(
        self, words: Spans, hashes: np.ndarray
    ) -> tuple[np.ndarray, dict[int, set[str | None]]]:
        """Return the word range of every window match and the matching item ids for each row."""
        symbols = self._vocabulary.get_indexer(hashes)
        rows = lengths_to_row_indices(words.counts)
        # An out-of-vocabulary word resets the automaton, so only long enough runs of known words can match.
        runs = run_bounds(symbols >= 0, rows)
        candidate_runs = np.flatnonzero(
            (symbols[runs[:-1]] >= 0) & (np.diff(runs) >= self._shortest)
        )
        occurrences, windows_by_row = [], defaultdict(set)
        for start, end in zip(
            runs[candidate_runs].tolist(),
            runs[candidate_runs + 1].tolist(),
            strict=True,
        ):
            for pos, (state, n_matched) in enumerate(
                self._automaton.matches(symbols[start:end].tolist()), start + 1
            ):
                for window_state, length in self._endings[state]:
                    if length <= n_matched:
                        occurrences.append((pos - length, pos))
                        windows_by_row[rows[start]].add(window_state)
        items_by_row = {
            row: set().union(*map(self._items.get, windows))
            for row, windows in windows_by_row.items()
        }
        return np.array(occurrences, np.int64).reshape(-1, 2), items_by_row


def _iter_benchmark_shards(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield items in size-bounded shards. There is always at least one shard, and an oversized item gets its own."""
    shard, n_bytes = [], 0
    for item in (
        benchmark.where("text != ''")
        .selectExpr("string(item_id)", "binary(text)")
        .toLocalIterator()
    ):
        if shard and n_bytes + len(item.text) > max_bytes:
            yield shard
            shard, n_bytes = [], 0
        shard.append(item)
        n_bytes += len(item.text) + len(item.item_id or "")
    yield shard


def _find_and_merge_matches(
    docs: DataFrame, prior_matches: DataFrame | None, index: _WindowIndex
) -> DataFrame:
    """Match the documents against `index` and merge the results with `prior_matches` from earlier shards."""

    def find_hits(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array | list]:
        texts = Texts.of(chunk["text"])
        words, hashes = _hash_normalized_words(texts)
        prior_hits, (occurrences, items_by_row) = Spans.of(
            chunk["hits"], words.bounds
        ), index.search(words, hashes)
        hits = Spans.covering(
            *np.hstack([[prior_hits.starts, prior_hits.ends], occurrences.T]),
            words.bounds,
        )
        prior_item_ids = enumerate(chunk["item_ids"].to_pylist())
        item_ids = [
            sorted({*(ids or ()), *items_by_row.get(row, ())} - {None})
            for row, ids in prior_item_ids
        ]
        clean_text = texts.without_words(words, hits).to_arrow()
        return [
            words.counts,
            hits.covered,
            hits.to_arrow(words.bounds),
            item_ids,
            clean_text,
        ]

    null_columns = {
        "hits": lit(None).cast(SPAN_LIST_TYPE),
        "item_ids": lit(None).cast("array<string>"),
    }
    annotated_docs = (
        docs.withColumns(null_columns)
        if prior_matches is None
        else join_on_row_key(docs, prior_matches)
    )
    schema = f"n_words bigint, n_hit bigint, hits {SPAN_LIST_TYPE}, item_ids array<string>, clean_text binary"
    return with_kernel_columns(
        annotated_docs, find_hits, schema, "text", "hits", "item_ids"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    max_index_bytes: int = 4 << 20,
) -> DataFrame:
    """Find passages that match a `window`-word n-gram of a benchmark item, or all of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds `n_words`,
    `n_hit`, `hits` (maximal runs, as word offsets), `item_ids` (sorted distinct strings), `clean_text` (the
    text with hits removed) and `contaminated` (at least one word and at least `percent`% of all words match).

    A null or empty text or item has no words. Items with a null `item_id` produce hits but are not listed, and
    duplicate ids are listed once. Each document row, including duplicates, is evaluated on its text alone.
    Texts are not truncated, output columns overwrite same-named input columns, and empty input gives empty output.

    Each task holds an automaton for at most `max_index_bytes` of items, using about 80 times that in memory.
    Larger benchmarks are sharded, and each additional shard costs another pass over the documents.
    """
    shards = _iter_benchmark_shards(benchmark, max_index_bytes)
    prior_matches = None
    shard = next(shards)
    for next_shard in shards:
        searched = _find_and_merge_matches(
            docs.select("doc_id", "text"), prior_matches, _WindowIndex(shard, window)
        )
        matches = (
            with_row_key(searched)
            .where("n_hit > 0")
            .select(*ROW_KEY, "hits", "item_ids")
            .distinct()
        )
        shard = next_shard
        prior_matches = checkpoint_and_cleanup(matches).table
    return _find_and_merge_matches(
        docs, prior_matches, _WindowIndex(shard, window)
    ).withColumns(
        {
            "clean_text": col("clean_text").cast("string"),
            "contaminated": expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words"),
        }
    )
