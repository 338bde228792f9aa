"""Remove repeated word sequences using a suffix tree built as many independent subtrees.

Suffixes are grouped by a prefix that is extended until its group fits in memory (vertical partitioning;
Mansour et al. 2011), and a task builds the compact tree of each group. An internal node is a maximal
repeat if it is left-diverse, i.e. its suffixes are not all preceded by the same word (Gusfield 1997).
Every repeated window lies within a maximal repeat that is at least as long. If all suffixes that start
with a given window are preceded by the same word, as happens inside duplicated text, their branch has
no such node and is never built.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    max_by,
    shiftright,
    struct,
    xxhash64,
)

from rotorlens.functions.expressions import parse_exprs
from rotorlens.llm.hashing import chain, hash_windows, hash_words, mix64
from rotorlens.llm.kernels import (
    join_aggregate,
    map_chunks,
    map_groups,
    columns_to_numpy,
    checkpoint_and_cleanup,
    with_kernel_columns,
)
from rotorlens.llm.passages import (
    OFFSET_BITS,
    WORDS,
    find_candidate_passages,
    merge_repeat_spans,
    assign_passage_ids,
    with_repeat_spans,
)
from rotorlens.llm.ragged import (
    SPAN_LIST_TYPE,
    Spans,
    Texts,
    from_lists,
    lengths_to_row_indices,
    concat_ranges,
    run_bounds,
)
from rotorlens.operators.joins import skew_aware_join, merge_join

_MIN_PREFIX_WORDS = 12
# A suffix is shuffled with its full text, so the tree indexes overlapping strings of about this many windows each.
# Boundaries are content-defined, so near-duplicates share most of their strings. Every window is preserved.
_WINDOWS_PER_STRING = 24
_WINDOWS_PER_PASSAGE = 256
_CHUNK_SIZE = 1 << 15
_SPACE = np.uint8(ord(" "))
_LEAF_KEY = ("stem", "digest")
# These differ if and only if the grouped suffixes are left-diverse.
_PRECEDING_RANGE = (
    "min(preceding) AS least",
    "max(preceding + int(copied)) AS greatest",
)


def _hash_prefixes(
    word_hashes: np.ndarray, start_indices: np.ndarray, n_words: int
) -> np.ndarray:
    """Hash the `n_words` words starting at each of `start_indices`."""
    return mix64(hash_windows(word_hashes, n_words)[start_indices]).view(np.int64)


def _hash_shortest_prefixes(
    word_hashes: np.ndarray, start_indices: np.ndarray, min_words: int
) -> np.ndarray:
    """Hash the minimum-length prefix of each suffix."""
    return _hash_prefixes(word_hashes, start_indices, min(_MIN_PREFIX_WORDS, min_words))


def _split_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Split passages into the strings to index, normalizing `content` to a single space after every word."""

    def split_into_strings(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        texts = Texts.of(chunk["content"])
        words = texts.words()
        window_counts = words.counts - min_words + 1
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        positions = concat_ranges(
            chunk["passage"].to_numpy() << OFFSET_BITS, window_counts
        )
        prefix_hashes = _hash_shortest_prefixes(
            hash_words(texts, words), window_starts, min_words
        )
        string_bounds = run_bounds(
            lengths_to_row_indices(window_counts),
            np.cumsum(prefix_hashes % _WINDOWS_PER_STRING == 0),
        )
        first_windows = string_bounds[:-1]
        string_ends = window_starts[string_bounds[1:] - 1] + min_words

        normalized = Texts(np.append(texts.data, _SPACE), texts.bounds).excerpts(
            words.starts, words.ends + 1
        )
        normalized = Texts(normalized.data.copy(), normalized.bounds)
        normalized.data[normalized.bounds[1:] - 1] = _SPACE
        contents = normalized.excerpts(
            normalized.bounds[window_starts[first_windows]],
            normalized.bounds[string_ends],
        )
        return [
            prefix_hashes[first_windows],
            positions[first_windows],
            contents.to_arrow(),
        ]

    strings = map_chunks(
        passages.select("passage", "content"),
        split_into_strings,
        "stem bigint, position bigint, content binary",
    )
    return strings.withColumn("digest", xxhash64("content"))


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes of a batch of strings, as byte ranges. `copied` flags suffixes that span an entire duplicated string."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    word_hashes: np.ndarray
    word_bounds: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    preceding: np.ndarray
    copied: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch, min_words: int) -> "_Suffixes":
        """Extract all suffixes of at least `min_words` words, or only those in the `picks` column if present."""
        texts = Texts.of(chunk["content"])
        words = texts.words()
        if "picks" in chunk.column_names:
            selected, bounds = from_lists(chunk["picks"])
            rows = lengths_to_row_indices(np.diff(bounds))
            offsets = selected.field("position").to_numpy() % (1 << OFFSET_BITS)
        else:
            rows = lengths_to_row_indices(words.counts - min_words + 1)
            offsets = concat_ranges(0, words.counts - min_words + 1)
        hashes = hash_words(texts, words)
        start_indices = words.bounds[rows] + offsets
        positions = (chunk["passage"].to_numpy() << OFFSET_BITS)[rows] + offsets
        # The start of a string is preceded by a sentinel that differs from every word and every other sentinel.
        preceding = np.where(
            offsets > 0, hashes.view(np.int64)[start_indices - 1], positions
        )
        is_duplicate = (offsets == 0) & (chunk["count"].to_numpy() > 1)[rows]
        spans = words.starts[start_indices], texts.bounds[rows + 1]
        return cls(
            texts,
            *spans,
            hashes,
            words.bounds,
            rows,
            start_indices,
            preceding,
            is_duplicate,
            positions,
        )

    def digests(self) -> np.ndarray:
        """Hash each suffix. Words are indexed from the end, so all suffixes of a string share one cumulative sum."""
        words_left = np.repeat(
            self.word_bounds[1:], np.diff(self.word_bounds)
        ) - np.arange(len(self.word_hashes))
        totals = np.cumulative_sum(
            mix64(chain(words_left.view(np.uint64), self.word_hashes)),
            include_initial=True,
        )
        return (totals[self.word_bounds[self.rows + 1]] - totals[self.firsts]).view(
            np.int64
        )


def _join_suffixes(strings: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Inner join each string to its rows in `suffixes`, collected into the `picks` column."""
    keyed_suffixes = suffixes.select(
        shiftright("position", OFFSET_BITS).alias("passage"), struct("*").alias("pick")
    )
    suffix_lists = (
        keyed_suffixes.repartition("passage")
        .groupBy("passage")
        .agg(collect_list("pick").alias("picks"))
    )
    return merge_join(
        strings.select("passage", "content", "count"), suffix_lists, ["passage"]
    )


def _find_candidate_suffixes(strings: DataFrame, min_words: int) -> DataFrame:
    """Return the suffixes of all branches that may contain a long maximal repeat, each with a `digest` of its words."""

    def extract_windows(chunk: pa.RecordBatch) -> list[np.ndarray]:
        suffixes = _Suffixes.of(chunk, min_words)
        window_hashes = _hash_prefixes(suffixes.word_hashes, suffixes.firsts, min_words)
        return [window_hashes, suffixes.preceding, suffixes.copied, suffixes.positions]

    def hash_suffixes(chunk: pa.RecordBatch) -> list[np.ndarray]:
        suffixes = _Suffixes.of(chunk, min_words)
        prefix_hashes = _hash_shortest_prefixes(
            suffixes.word_hashes, suffixes.firsts, min_words
        )
        return [
            prefix_hashes,
            suffixes.preceding,
            suffixes.copied,
            suffixes.positions,
            suffixes.digests(),
        ]

    context_fields = "preceding bigint, copied boolean, position bigint"
    windows = map_chunks(strings, extract_windows, f"window bigint, {context_fields}")
    left_diverse = (
        windows.groupBy("window")
        .agg(*parse_exprs(*_PRECEDING_RANGE))
        .where("least < greatest")
        .select("window")
    )
    starts = checkpoint_and_cleanup(
        join_aggregate(windows, left_diverse, ["window"], "left_semi").select(
            "position"
        )
    ).table
    schema = f"stem bigint, {context_fields}, digest bigint"
    return checkpoint_and_cleanup(
        map_chunks(_join_suffixes(strings, starts), hash_suffixes, schema)
    ).table


def _build_leaves(strings: DataFrame, suffixes: DataFrame, min_words: int) -> DataFrame:
    """Build one row per distinct suffix, with its text and the min and max hash of its preceding words."""

    def extract_suffix_text(chunk: pa.RecordBatch) -> list[pa.Array]:
        selected = _Suffixes.of(chunk, min_words)
        return [
            *chunk["picks"].flatten().flatten(),
            selected.texts.excerpts(selected.starts, selected.ends).to_arrow(),
        ]

    aggregates = parse_exprs(
        *_PRECEDING_RANGE, "count(*) AS copies", "min(position) AS position"
    )
    distinct = suffixes.groupBy(*_LEAF_KEY).agg(*aggregates)
    schema = f"{distinct.schema.toNullable().toDDL()}, suffix binary"
    return checkpoint_and_cleanup(
        map_chunks(
            _join_suffixes(strings, distinct), extract_suffix_text, schema, _CHUNK_SIZE
        ).drop("position")
    ).table


def _count_words_before(suffix_texts: Texts, ends: np.ndarray) -> np.ndarray:
    """Count the complete words in each suffix before its byte offset in `ends`."""
    spaces = np.flatnonzero(suffix_texts.data == _SPACE)
    return np.searchsorted(spaces, ends) - np.searchsorted(
        spaces, suffix_texts.bounds[:-1]
    )


def _common_prefix_lengths(
    left_suffixes: pa.Array, right_suffixes: pa.Array
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each pair of suffixes."""
    pair = Texts.of(left_suffixes), Texts.of(right_suffixes)
    min_lengths = np.minimum(*(texts.lengths for texts in pair))
    left, right = (
        texts.excerpts(texts.bounds[:-1], texts.bounds[:-1] + min_lengths)
        for texts in pair
    )
    mismatches = np.append(np.flatnonzero(left.data != right.data), len(left.data))
    return _count_words_before(
        left,
        np.minimum(
            mismatches[np.searchsorted(mismatches, left.bounds[:-1])], left.bounds[1:]
        ),
    )


def _meet_pivots(chunk: pa.RecordBatch) -> list[np.ndarray]:
    return [_common_prefix_lengths(chunk["suffix"], chunk["pivot"])]


def _partition_leaves(
    leaves: DataFrame, max_leaves: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each leaf a `subtree` partition key: a prefix hash shared by at most `max_leaves` leaves.

    In an oversized group, each leaf's prefix is extended to the first word where it differs from a pivot. The first
    pivot is the most frequent leaf, which splits up its near-duplicates in one pass; later pivots are random, as in
    quicksort. A pivot's path lies above the subtrees, so the repeats on it are returned separately.
    """
    pending = leaves.withColumn("subtree", col("stem"))
    assigned = []
    pivot_repeats = []
    while True:
        pivot_digest = F.min("digest") if assigned else max_by("digest", "copies")
        groups = pending.groupBy("subtree").agg(
            count("*").alias("size"), pivot_digest.alias("digest")
        )
        oversized = checkpoint_and_cleanup(
            groups.where(col("size") > max_leaves).drop("size")
        )
        assigned.append(skew_aware_join(pending, oversized, ["subtree"], "left_anti"))
        if not oversized.n_rows:
            return reduce(DataFrame.unionByName, assigned), pivot_repeats
        pivot_leaves = skew_aware_join(
            pending, oversized, ["subtree", "digest"], hot_keys=False
        )
        pivots = pivot_leaves.selectExpr("subtree", "suffix AS pivot", "digest AS met")
        compared = with_kernel_columns(
            skew_aware_join(pending, pivots, ["subtree"]),
            _meet_pivots,
            "length bigint",
            "suffix",
            "pivot",
        )
        longer_prefix = expr(
            "xxhash64(substring_index(string(suffix), ' ', int(length) + 1))"
        )
        split = checkpoint_and_cleanup(
            compared.withColumn("subtree", longer_prefix).drop("pivot")
        ).table
        non_pivots = split.where("digest != met")
        pivot_lengths = non_pivots.groupBy("stem", col("met").alias("digest")).agg(
            F.max("length").alias("length")
        )
        pivot_repeats += [non_pivots.select(*_LEAF_KEY, "length"), pivot_lengths]
        pending = split.drop("met", "length")


@dataclass(slots=True)
class _Node:
    """A suffix tree node, with its `depth` in words and the min and max preceding-word hash of its suffixes."""

    depth: int
    least: int
    greatest: int
    parent: "_Node | None" = None
    repeat_length: int = 0


def _build_tree(leaves: Sequence[_Node], lcp_lengths: Sequence[int]) -> list[_Node]:
    """Build a compact tree from sorted leaves and the LCP lengths, in words, of adjacent leaves.

    Returns all nodes in post-order (children before parents).
    """
    stack, postorder = [], []
    for node, depth in zip(leaves, [*lcp_lengths, 0], strict=True):
        while True:
            if not stack or stack[-1].depth < depth:
                stack.append(_Node(depth, node.least, node.greatest))
            node.parent = parent = stack[-1]
            parent.least, parent.greatest = min(parent.least, node.least), max(
                parent.greatest, node.greatest
            )
            postorder.append(node)
            if parent.depth == depth:
                break
            node = stack.pop()
    return postorder


def _search_subtrees(chunk: pa.RecordBatch) -> list[np.ndarray | list[int]]:
    """Return the depth of the deepest maximal repeat on each leaf's path."""
    chunk = chunk.sort_by([("subtree", "ascending"), ("suffix", "ascending")])
    suffixes = chunk["suffix"]
    suffix_texts = Texts.of(chunk["suffix"])
    columns = _count_words_before(
        suffix_texts, suffix_texts.bounds[1:]
    ), *columns_to_numpy(chunk, "least", "greatest")
    leaves = list(map(_Node, *(column.tolist() for column in columns)))
    lcp_lengths = _common_prefix_lengths(suffixes[:-1], suffixes[1:]).tolist()
    for start, end in pairwise(run_bounds(chunk["subtree"].to_numpy()).tolist()):
        for node in reversed(
            _build_tree(leaves[start:end], lcp_lengths[start : end - 1])
        ):
            node.repeat_length = (
                node.depth if node.least < node.greatest else node.parent.repeat_length
            )
    return [
        *columns_to_numpy(chunk, *_LEAF_KEY),
        [leaf.repeat_length for leaf in leaves],
    ]


def _find_maximal_repeats(
    strings: DataFrame, min_words: int, max_leaves: int
) -> DataFrame:
    """Return the `position` and `length` of repeats that cover every repeated window in the distinct strings."""
    suffixes = _find_candidate_suffixes(strings, min_words)
    leaves, pivot_repeats = _partition_leaves(
        _build_leaves(strings, suffixes, min_words), max_leaves
    )
    subtree_repeats = map_groups(
        leaves,
        ["subtree"],
        _search_subtrees,
        "stem bigint, digest bigint, length bigint",
    )
    long_repeats = reduce(DataFrame.unionByName, pivot_repeats, subtree_repeats).where(
        col("length") >= min_words
    )
    return merge_join(
        suffixes.select(*_LEAF_KEY, "position"),
        checkpoint_and_cleanup(long_repeats).table,
        _LEAF_KEY,
    )


def _cut_words(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
    texts = Texts.of(chunk["text"])
    words = texts.words()
    repeat_spans = Spans.of(chunk["removed"], words.bounds)
    merged = Spans.covering(repeat_spans.starts, repeat_spans.ends, words.bounds)
    return [
        words.counts,
        merged.covered,
        merged.to_arrow(words.bounds),
        texts.without_words(words, merged).to_arrow(),
    ]


def remove_repeated_words(
    docs: DataFrame, min_words: int = 35, max_leaves: int = 2000
) -> DataFrame:
    """Remove every occurrence of each sequence of `min_words` words that appears more than once.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed`, `removed`
    (the merged spans, as word offsets) and `kept_text`, which preserves all other whitespace.
    Occurrences may overlap or be in the same document, but never span documents. Null, empty and shorter
    texts have nothing removed; duplicate rows count as repeats and have all their words removed.
    Long texts are not truncated, output columns overwrite input columns of the same name, and empty input
    produces empty output.

    A subtree has at most `max_leaves` distinct suffixes, which bounds memory and does not change the result.
    """
    passages = find_candidate_passages(docs, WORDS, min_words, _WINDOWS_PER_PASSAGE)
    occurrences = _split_passages(passages, min_words)
    strings = assign_passage_ids(occurrences.groupBy(*_LEAF_KEY, "content").count())
    spans = merge_join(
        merge_repeat_spans(_find_maximal_repeats(strings, min_words, max_leaves)),
        strings,
        ["passage"],
    )
    occurrence_spans = merge_join(
        occurrences,
        checkpoint_and_cleanup(spans.select(*_LEAF_KEY, "start", "end")).table,
        _LEAF_KEY,
    )
    repeats = occurrence_spans.selectExpr(
        "position + start AS position", "end - start AS length"
    )
    schema = (
        f"n_words bigint, n_removed bigint, removed {SPAN_LIST_TYPE}, kept_text binary"
    )
    deduplicated = with_kernel_columns(
        with_repeat_spans(docs, passages, repeats),
        _cut_words,
        schema,
        "text",
        "removed",
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))
