"""Remove repeated byte strings by ranking suffixes with distributed prefix doubling (Manber and Myers 1993).

Two positions have the same rank at depth d if their suffixes share a d-byte prefix. Each iteration pairs a
position's rank with the rank up to d bytes ahead, sorts the pairs in Spark, and assigns equal pairs the
same new rank. Positions with a unique rank are pruned; those that remain when the depth
reaches the threshold are the start of a repeat.

One row per byte would be many times the size of the corpus, so ranks are run-length encoded. A rank is the
minimum position in its equivalence class, so ranks increase by one along duplicated text, and a single
row (`position`, `length`, `rank`) represents a whole run of positions.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from rotorlens.functions.expressions import parse_exprs
from rotorlens.llm.kernels import (
    join_aggregate,
    map_chunks,
    map_groups,
    columns_to_numpy,
    checkpoint_and_cleanup,
    with_kernel_columns,
)
from rotorlens.llm.passages import (
    BYTES,
    MAX_WINDOW,
    OFFSET_BITS,
    find_anchored_runs,
    find_candidate_passages,
    with_repeat_spans,
)
from rotorlens.llm.ragged import (
    SPAN_LIST_TYPE,
    Spans,
    Texts,
    lengths_to_bounds,
    lengths_to_row_indices,
    concat_ranges,
    run_bounds,
)
from rotorlens.operators.joins import skew_aware_join, merge_join

# Runs are split where their rank crosses a multiple of this, so at most 256 * 257 / 2 distinct runs can overlap.
_RANK_BLOCK_SIZE = 256
_SEGMENT_KEY = ("anchor", "digest")
_PAIR_KEY = ("rank", "next_rank", "length")
_NEW_RUNS_SCHEMA = "skip bigint, new_length bigint, new_rank bigint"


def _min_position_per_class(classes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    min_positions = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, classes, positions)
    return min_positions


def _build_ranked_runs(
    starts: np.ndarray, counts: np.ndarray, lengths: np.ndarray, classes: np.ndarray
) -> list[np.ndarray]:
    """Rank each equivalence class by its minimum position, drop singletons, and re-encode the rest as runs.

    `classes` has one entry per position of each row; each row represents `counts` identical runs.
    Returns the source row index of each new run, followed by the `_NEW_RUNS_SCHEMA` columns.
    """
    rows = lengths_to_row_indices(lengths)
    positions = concat_ranges(starts, lengths)
    ranks = _min_position_per_class(classes, positions)[classes]
    is_repeated = (np.bincount(classes, counts[rows]) > 1)[classes]
    bounds = run_bounds(rows, ranks - positions, is_repeated)
    keep_mask = is_repeated[bounds[:-1]]
    run_starts = bounds[:-1][keep_mask]
    return [
        rows[run_starts],
        positions[run_starts] - starts[rows[run_starts]],
        np.diff(bounds)[keep_mask],
        ranks[run_starts],
    ]


def _deduplicate_runs(runs: DataFrame, *key: str) -> DataFrame:
    """Deduplicate and count runs by `key`, so that even a very frequent passage is ranked as a single row."""
    return runs.groupBy(*key).agg(
        *parse_exprs("min(position) AS position", "count(*) AS copies")
    )


def _join_new_ranks(
    runs: DataFrame, new_runs: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    joined = merge_join(runs.select(*key, "position"), new_runs, key)
    return joined.selectExpr(
        "position + skip AS position", "new_length AS length", "new_rank AS rank"
    )


def _split_duplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct passages, which suffice for ranking, and every duplicated passage as a full-length repeat."""
    distinct = checkpoint_and_cleanup(
        passages.groupBy("content").agg(
            *parse_exprs("min(passage) AS passage", "count(*) AS copies")
        )
    ).table
    span_exprs = (
        f"shiftleft(passage, {OFFSET_BITS}) AS position",
        "bigint(length(content)) AS length",
    )
    passage_spans = passages.selectExpr("passage", *span_exprs)
    return distinct, merge_join(
        passage_spans, distinct.where("copies = 1"), ["passage"], "left_anti"
    ).drop("passage")


def _build_segments(passages: DataFrame, depth: int) -> DataFrame:
    """Split passages into runs with the bytes needed to rank them. Equal `depth`-byte strings share an `anchor`."""

    def extract_segments(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        texts = Texts.of(chunk["content"])
        runs = find_anchored_runs(texts.data, texts.bounds, depth)
        starts, ends = runs.starts, runs.ends + depth - 1
        positions = ((chunk["passage"].to_numpy() << OFFSET_BITS) - texts.bounds[:-1])[
            runs.rows
        ] + starts
        return [runs.anchors, positions, texts.excerpts(starts, ends).to_arrow()]

    schema = "anchor bigint, position bigint, content binary"
    return map_chunks(passages.select("passage", "content"), extract_segments, schema)


def _rank_by_anchor(segments: DataFrame, depth: int) -> DataFrame:
    """Compute rank runs, given all segments of each anchor. Duplicate segments are compared only once."""

    def rank_prefixes(chunk: pa.RecordBatch) -> list[np.ndarray]:
        encoded = chunk["content"].dictionary_encode()
        positions = chunk["position"].to_numpy()
        texts = Texts.of(encoded.dictionary)
        segment_ids = encoded.indices.to_numpy().astype(np.int64)
        lengths = texts.lengths - depth + 1
        prefixes = sliding_window_view(texts.data, depth)[
            concat_ranges(texts.bounds[:-1], lengths)
        ]
        prefix_array = pa.Array.from_buffers(
            pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes)]
        )
        classes = prefix_array.dictionary_encode().indices.to_numpy().astype(np.int64)
        rows, offsets, new_lengths, ranks = _build_ranked_runs(
            _min_position_per_class(segment_ids, positions),
            np.bincount(segment_ids),
            lengths,
            classes,
        )
        n_runs = np.bincount(rows, minlength=len(lengths))
        run_indices = concat_ranges(
            lengths_to_bounds(n_runs)[segment_ids], n_runs[segment_ids]
        )
        return [
            np.repeat(positions, n_runs[segment_ids]) + offsets[run_indices],
            new_lengths[run_indices],
            ranks[run_indices],
        ]

    return map_groups(
        segments,
        ["anchor"],
        rank_prefixes,
        "position bigint, length bigint, rank bigint",
    )


def _rank_by_position(segments: DataFrame, depth: int) -> DataFrame:
    """Like `_rank_by_anchor`, but explode distinct segments by position, for skewed anchors too large for one task."""

    def encode_runs(chunk: pa.RecordBatch) -> list[np.ndarray]:
        anchors, digests, offsets, ranks = columns_to_numpy(
            chunk, *_SEGMENT_KEY, "skip", "new_rank"
        )
        bounds = run_bounds(
            anchors, digests, offsets - np.arange(len(offsets)), ranks - offsets
        )
        run_starts = bounds[:-1]
        return [
            anchors[run_starts],
            digests[run_starts],
            offsets[run_starts],
            np.diff(bounds),
            ranks[run_starts],
        ]

    segments = segments.selectExpr("*", "xxhash64(content) AS digest")
    distinct = checkpoint_and_cleanup(
        _deduplicate_runs(segments, *_SEGMENT_KEY, "content")
    ).table
    prefixes = distinct.selectExpr(
        "*", f"explode(sequence(0L, length(content) - {depth})) AS skip"
    ).selectExpr(
        *_SEGMENT_KEY,
        "skip",
        "copies",
        "position",
        f"substring(content, int(skip) + 1, {depth}) AS string",
    )
    ranks = prefixes.groupBy("string").agg(
        *parse_exprs("min(position + skip) AS new_rank", "sum(copies) AS size")
    )
    repeated = join_aggregate(prefixes, ranks.where("size > 1"), ["string"]).select(
        *_SEGMENT_KEY, "skip", "new_rank"
    )
    new_runs = map_groups(
        repeated,
        _SEGMENT_KEY,
        encode_runs,
        f"anchor bigint, digest bigint, {_NEW_RUNS_SCHEMA}",
        ["skip"],
    )
    return _join_new_ranks(
        segments, checkpoint_and_cleanup(new_runs).table, _SEGMENT_KEY
    )


def _first_ranks(passages: DataFrame, depth: int, max_group_bytes: int) -> DataFrame:
    """Rank all positions by comparing their first `depth` bytes."""
    segments = _build_segments(passages, depth)
    group_sizes = segments.groupBy("anchor").agg(
        *parse_exprs("sum(length(content)) AS size")
    )
    skewed_anchors = checkpoint_and_cleanup(
        group_sizes.where(f"size > {max_group_bytes}").select("anchor")
    )
    if not skewed_anchors.n_rows:
        return _rank_by_anchor(segments, depth)
    ranks = _rank_by_anchor(
        skew_aware_join(segments, skewed_anchors, ["anchor"], "left_anti"), depth
    )
    return ranks.union(
        _rank_by_position(
            skew_aware_join(segments, skewed_anchors, ["anchor"], "left_semi"), depth
        )
    )


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each `rank` with `next_rank`, `offset` bytes ahead, as runs. If that one was pruned, this one is unique too."""

    def pair_ranks(chunk: pa.RecordBatch) -> list[np.ndarray]:
        sorted_chunk = chunk.take(np.argsort(chunk["position"].to_numpy()))
        starts, lengths, start_ranks = columns_to_numpy(
            sorted_chunk, "position", "length", "rank"
        )
        ends = starts + lengths
        rank_deltas = start_ranks - starts
        merged_bounds = run_bounds(rank_deltas, np.cumsum(starts != np.roll(ends, 1)))
        starts = starts[merged_bounds[:-1]]
        ends = ends[merged_bounds[1:] - 1]
        rank_deltas = rank_deltas[merged_bounds[:-1]]

        first_overlaps = np.searchsorted(ends, starts + offset, "right")
        n_overlaps = np.searchsorted(starts, ends + offset) - first_overlaps
        left_runs = lengths_to_row_indices(n_overlaps)
        right_runs = concat_ranges(first_overlaps, n_overlaps)
        lower_ranks = (
            np.maximum(starts[left_runs], starts[right_runs] - offset)
            + rank_deltas[left_runs]
        )
        upper_ranks = (
            np.minimum(ends[left_runs], ends[right_runs] - offset)
            + rank_deltas[left_runs]
        )

        n_blocks = (
            (upper_ranks - 1) // _RANK_BLOCK_SIZE - lower_ranks // _RANK_BLOCK_SIZE + 1
        )
        pair_indices = lengths_to_row_indices(n_blocks)
        block_starts = (
            concat_ranges(lower_ranks // _RANK_BLOCK_SIZE, n_blocks) * _RANK_BLOCK_SIZE
        )
        lower_ranks = np.maximum(lower_ranks[pair_indices], block_starts)
        upper_ranks = np.minimum(
            upper_ranks[pair_indices], block_starts + _RANK_BLOCK_SIZE
        )
        positions = lower_ranks - rank_deltas[left_runs[pair_indices]]
        return [
            positions,
            upper_ranks - lower_ranks,
            lower_ranks,
            positions + offset + rank_deltas[right_runs[pair_indices]],
        ]

    by_passage = ranks.selectExpr(
        "*", f"shiftright(position, {OFFSET_BITS}) AS passage"
    )
    schema = "position bigint, length bigint, rank bigint, next_rank bigint"
    # Spark sorts on one numeric key much faster than on two, so the kernel sorts the runs within each passage.
    return map_groups(by_passage, ["passage"], pair_ranks, schema)


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Assign new ranks, grouping by rank block and rank difference to co-locate runs that may contain equal pairs."""

    def rank_pairs(chunk: pa.RecordBatch) -> list[np.ndarray]:
        blocks, gaps, ranks, lengths = columns_to_numpy(
            chunk, "block", "gap", "rank", "length"
        )
        group_ids = lengths_to_row_indices(np.diff(run_bounds(blocks, gaps)))
        classes = concat_ranges(
            group_ids * _RANK_BLOCK_SIZE + ranks % _RANK_BLOCK_SIZE, lengths
        )
        rows, *new_runs = _build_ranked_runs(
            *columns_to_numpy(chunk, "position", "copies"), lengths, classes
        )
        return [*(key[rows] for key in columns_to_numpy(chunk, *_PAIR_KEY)), *new_runs]

    distinct = _deduplicate_runs(pairs, *_PAIR_KEY).selectExpr(
        "*", f"rank DIV {_RANK_BLOCK_SIZE} AS block", "next_rank - rank AS gap"
    )
    schema = f"rank bigint, next_rank bigint, length bigint, {_NEW_RUNS_SCHEMA}"
    return _join_new_ranks(
        pairs, map_groups(distinct, ["block", "gap"], rank_pairs, schema), _PAIR_KEY
    )


def _cut_bytes(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
    texts = Texts.of(chunk["text"])
    spans = Spans.of(chunk["removed"], texts.bounds)
    merged_spans = Spans.covering(spans.starts, spans.ends, texts.bounds)
    return [
        texts.lengths,
        merged_spans.covered,
        merged_spans.to_arrow(texts.bounds),
        texts.without(merged_spans).to_arrow(),
    ]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    first_depth: int = 50,
    max_group_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every occurrence of any substring of `min_bytes` UTF-8 bytes that appears more than once.

    Adds `n_bytes`, `n_removed`, `removed` (maximal spans, as byte offsets) and `kept`, which is binary
    because a span may end mid-character. Occurrences may overlap or be in the same document, but never cross
    document boundaries. Nothing is removed from null, empty or shorter texts; duplicate rows count as repeats
    and have all their text removed.
    Long texts are not truncated, outputs overwrite input columns of the same name, and empty input gives empty output.

    The first `first_depth` bytes are compared directly before doubling starts, in groups of up to
    `max_group_bytes`. Neither parameter affects the result.
    """
    passages = find_candidate_passages(docs, BYTES, min_bytes, MAX_WINDOW)
    depth = min(first_depth, min_bytes)
    distinct_passages, duplicate_spans = _split_duplicate_passages(passages)
    ranks = _first_ranks(distinct_passages, depth, max_group_bytes)
    while depth < min_bytes:
        offset = min(depth, min_bytes - depth)
        pairs = checkpoint_and_cleanup(_pair_ranks(ranks, offset))
        ranks = _rerank_pairs(pairs.table)
        depth = depth + offset
        if not pairs.n_rows:
            break
    repeats = ranks.selectExpr("position", f"length + {min_bytes - 1} AS length")
    docs_with_spans = with_repeat_spans(docs, passages, repeats.union(duplicate_spans))
    schema = f"n_bytes bigint, n_removed bigint, removed {SPAN_LIST_TYPE}, kept binary"
    return with_kernel_columns(docs_with_spans, _cut_bytes, schema, "text", "removed")
