"""Filter out provably unique text before building a suffix index on the remainder.

A window's anchor is the substring whose prefix has the minimum hash (a minimiser; Schleimer et al. 2003).
Duplicate windows have the same anchor at different positions, so a window whose anchor occurs only once in
the corpus is unique. Adjacent windows usually share an anchor, which keeps the check cheap, and
hash collisions only cause false positives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, shiftright, sort_array

from rotorlens.llm.hashing import (
    chain,
    hash_windows,
    hash_words,
    minimisers,
    sliding_uint64,
)
from rotorlens.llm.kernels import (
    ROW_KEY,
    join_on_row_key,
    with_row_key,
    map_chunks,
    map_groups,
    columns_to_numpy,
    checkpoint_and_cleanup,
)
from rotorlens.llm.ragged import (
    Spans,
    Texts,
    from_lists,
    lengths_to_row_indices,
    concat_ranges,
    run_bounds,
)
from rotorlens.operators.joins import merge_join

# A position packs the passage id into the high bits and the offset within the passage into this many low bits.
OFFSET_BITS = 16
MAX_WINDOW = 1 << OFFSET_BITS - 1


@dataclass(frozen=True)
class WindowUnit:
    """Unit of window length: defines how to split texts into symbols and encode each symbol as an integer."""

    split: Callable[[Texts], Spans]
    symbols: Callable[[Texts, Spans], np.ndarray]


def _byte_spans(texts: Texts) -> Spans:
    offsets = np.arange(len(texts.data) + 1)
    return Spans(offsets[:-1], offsets[1:], texts.bounds)


BYTES = WindowUnit(_byte_spans, lambda texts, _: texts.data)
WORDS = WindowUnit(Texts.words, hash_words)


@dataclass(frozen=True)
class AnchoredRuns:
    """Maximal runs of window start positions that share an anchor, with the anchor's occurrence count per run."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    n_places: np.ndarray


def _encode_prefixes(symbols: np.ndarray, width: int) -> tuple[np.ndarray, int]:
    """Encode the prefix of each `width`-symbol substring as an integer. Return the codes and the prefix length."""
    if symbols.dtype == np.uint8 and width >= 8:
        return sliding_uint64(symbols), 8
    return hash_windows(symbols, width), width


def find_anchored_runs(
    symbols: np.ndarray, bounds: np.ndarray, window_size: int
) -> AnchoredRuns:
    """Group each row's sliding windows into runs that share an anchor. Anchors are a third of the window size."""
    anchor_width = max(window_size // 3, 1)
    prefixes, prefix_width = _encode_prefixes(symbols, anchor_width)
    window_starts, anchor_positions = minimisers(
        prefixes, window_size - anchor_width + 1
    )
    start_limits = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    split_points = np.sort(
        np.concatenate([window_starts, bounds, start_limits]), kind="stable"
    )
    split_points = split_points[run_bounds(split_points)[:-1]]
    rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
    within_row = split_points[:-1] < start_limits[rows]
    rows = rows[within_row]
    starts = split_points[:-1][within_row]
    ends = split_points[1:][within_row]
    anchor_positions = anchor_positions[
        np.searchsorted(window_starts, starts, "right") - 1
    ]
    anchor_parts = (
        prefixes[anchor_positions + min(offset, anchor_width - prefix_width)]
        for offset in range(0, anchor_width, prefix_width)
    )
    anchors = reduce(chain, anchor_parts).view(np.int64)
    runs = run_bounds(rows, anchors)
    return AnchoredRuns(
        rows[runs[:-1]],
        starts[runs[:-1]],
        ends[runs[1:] - 1],
        anchors[runs[:-1]],
        np.diff(runs),
    )


def _find_unique_runs(docs: DataFrame, unit: WindowUnit, window_size: int) -> DataFrame:
    """Return each document's sorted runs of windows with a globally unique anchor, packed as `start << 32 | end`."""

    def extract_anchors(chunk: pa.RecordBatch) -> list[np.ndarray]:
        texts = Texts.of(chunk["text"])
        spans = unit.split(texts)
        runs = find_anchored_runs(unit.symbols(texts, spans), spans.bounds, window_size)
        row_offsets = spans.bounds[runs.rows]
        keys = [key[runs.rows] for key in columns_to_numpy(chunk, *ROW_KEY)]
        return [
            runs.anchors,
            runs.n_places,
            *keys,
            (runs.starts - row_offsets) << 32 | (runs.ends - row_offsets),
        ]

    schema = (
        "anchor bigint, n_places bigint, _row_id bigint, _row_text bigint, run bigint"
    )
    # A unique anchor has a single row, which min() preserves. This avoids a join on frequent anchors.
    return (
        map_chunks(with_row_key(docs), extract_anchors, schema)
        .groupBy("anchor")
        .agg(
            F.sum("n_places").alias("n_places"),
            *(F.min(name).alias(name) for name in (*ROW_KEY, "run")),
        )
        .where("n_places = 1")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("run")).alias("unique_runs"))
    )


def assign_passage_ids(passages: DataFrame) -> DataFrame:
    """Add a unique `passage` id and checkpoint. Ids use 21 partition bits and 26 row bits, leaving room for offsets."""
    id_expr = "shiftleft(bigint(spark_partition_id()), 26) + monotonically_increasing_id() % shiftleft(1L, 33)"
    return checkpoint_and_cleanup(
        passages.selectExpr("*", f"{id_expr} AS passage")
    ).table


def find_candidate_passages(
    docs: DataFrame, unit: WindowUnit, window_size: int, windows_per_passage: int
) -> DataFrame:
    """Return passages that together contain each occurrence of every potentially repeated window exactly once.

    Columns: `ROW_KEY`, `first` (the offset in the document, in symbols), `content` and a unique `passage` id.
    """
    if not 1 <= window_size <= MAX_WINDOW:
        raise ValueError(
            f"The length of a repeat must be between 1 and {MAX_WINDOW}, not {window_size}."
        )

    def extract_passages(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        texts = Texts.of(chunk["text"])
        spans = unit.split(texts)
        unique_runs, bounds = from_lists(chunk["unique_runs"])
        unique_starts, unique_ends = np.divmod(unique_runs.to_numpy(), 1 << 32)
        gap_starts = np.insert(unique_ends, bounds[:-1], 0)
        gap_ends = np.insert(
            unique_starts, bounds[1:], np.maximum(spans.counts - window_size + 1, 0)
        )
        n_passages = -((gap_starts - gap_ends) // windows_per_passage)
        gap_indices = lengths_to_row_indices(n_passages)
        rows = lengths_to_row_indices(np.diff(bounds) + 1)[gap_indices]
        first_offsets = gap_starts[gap_indices] + windows_per_passage * concat_ranges(
            0, n_passages
        )
        last_offsets = (
            np.minimum(first_offsets + windows_per_passage, gap_ends[gap_indices])
            + window_size
            - 2
        )
        contents = texts.excerpts(
            spans.starts[spans.bounds[rows] + first_offsets],
            spans.ends[spans.bounds[rows] + last_offsets],
        )
        return [
            *(key[rows] for key in columns_to_numpy(chunk, *ROW_KEY)),
            first_offsets,
            contents.to_arrow(),
        ]

    docs = docs.select("doc_id", "text")
    docs_with_runs = with_row_key(
        join_on_row_key(
            docs,
            checkpoint_and_cleanup(_find_unique_runs(docs, unit, window_size)).table,
        )
    )
    passages = map_chunks(
        docs_with_runs,
        extract_passages,
        "_row_id bigint, _row_text bigint, first bigint, content binary",
    )
    return assign_passage_ids(passages)


def merge_repeat_spans(repeats: DataFrame) -> DataFrame:
    """Merge `repeats` (`position`, `length`) into maximal (`start`, `end`) spans within each `passage`."""

    def merge_repeats(chunk: pa.RecordBatch) -> list[np.ndarray]:
        positions, lengths = columns_to_numpy(chunk, "position", "length")
        spans = Spans.covering(positions, positions + lengths, np.zeros(1, np.int64))
        passage_ids, starts = np.divmod(spans.starts, 1 << OFFSET_BITS)
        return [passage_ids, starts, starts + spans.ends - spans.starts]

    by_passage = repeats.select(
        shiftright("position", OFFSET_BITS).alias("passage"), "position", "length"
    )
    return map_groups(
        by_passage,
        ["passage"],
        merge_repeats,
        "passage bigint, start bigint, end bigint",
    )


def with_repeat_spans(
    docs: DataFrame, passages: DataFrame, repeats: DataFrame
) -> DataFrame:
    """Add a `removed` column with the spans of `repeats` in each document. Spans are unordered and may overlap."""
    passage_spans = merge_join(
        merge_repeat_spans(repeats), passages.drop("content"), ["passage"]
    )
    spans_expr = expr(
        "collect_set(struct(first + start AS start, first + end AS end)) AS removed"
    )
    return join_on_row_key(
        docs,
        checkpoint_and_cleanup(passage_spans.groupBy(*ROW_KEY).agg(spans_expr)).table,
    )
