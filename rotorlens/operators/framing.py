"""Aggregate per-sample rows into strips, frames and segments.

A strip packs 32 consecutive positions of a recording into one row. Strips are built by a plain
hash aggregate with one slot per position: samples are deduplicated before the shuffle, the
file name is shuffled once per strip, and the key distributes even a single recording evenly.
Frames and segments are assembled from strips, so no group can exceed its nominal length.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import parse_exprs, is_finite
from rotorlens.operators.joins import skew_aware_join
from rotorlens.operators.sizing import measure

STRIP_LENGTH = 32
FRAME_LENGTH = STRIP_LENGTH * STRIP_LENGTH

# Maximum number of a recording's positions stored in one row: 4 MiB, or eleven seconds at 48 kHz.
SEGMENT_LENGTH = 1 << 19

_MAX_NAMES_IN_FILTER = 10


def aggregate_samples(
    samples: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate samples by `source_file` and `keys`, optimized for a large number of small groups.

    The file name is cast to binary for grouping. With a string key, Spark would first probe its small
    fast hash map, which fills immediately here and then only adds a second hash of every name.
    """
    aggregated_df = samples.groupBy(
        *parse_exprs("binary(source_file) AS name"), *keys
    ).agg(*parse_exprs(*agg_exprs))
    return aggregated_df.selectExpr("string(name) AS source_file", "* EXCEPT (name)")


def pack_strips(signals: DataFrame) -> DataFrame:
    """Pack samples into one row per `source_file` and `strip_no`.

    `cells` holds null at positions with no finite sample, and `filled` counts the non-null cells.
    """
    slotted_df = signals.selectExpr(
        "source_file",
        f"pos DIV {STRIP_LENGTH} AS strip_no",
        f"if({is_finite('value')}, int(pos % {STRIP_LENGTH}), -1) AS slot",
        "value",
    )
    return aggregate_samples(
        slotted_df,
        ["strip_no"],
        f"array({', '.join(f'max(value) FILTER (WHERE slot = {slot})' for slot in range(STRIP_LENGTH))}) AS cells",
        "bit_count(bit_or(if(slot < 0, 0L, shiftleft(1L, slot)))) AS filled",
    )


def explode_strips(strips: DataFrame) -> DataFrame:
    """Explode strips into one (`pos`, `value`) row per finite sample, preserving any extra columns."""
    return (
        strips.selectExpr("*", "posexplode_outer(cells) AS (slot, value)")
        .where("value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (strip_no, cells, filled, slot)",
            f"strip_no * {STRIP_LENGTH} + slot AS pos",
        )
    )


def _split_strip_groups(groups: DataFrame, n_strips: int, id_col: str) -> DataFrame:
    """Split each group's sorted `parts` into chunks spanning `n_strips`, each with its own `parts` and `n`."""
    chunk_id_expr = f"part.strip_no DIV {n_strips}"
    chunk_parts_expr = f"filter(slice(parts, int(array_position(runs, run)), {n_strips}), part -> {chunk_id_expr} = run)"
    chunks_expr = f"transform(array_distinct(runs), run -> struct(run AS {id_col}, {chunk_parts_expr} AS parts))"
    # `array_contains` returns null if any cell is null, so chunks without nulls skip the slow lambda in `array_compact`.
    finite_cells_expr = (
        "if(array_contains(cells, double('nan')) IS NULL, array_compact(cells), cells)"
    )
    return (
        groups.selectExpr("*", f"transform(parts, part -> {chunk_id_expr}) AS runs")
        .selectExpr("source_file", f"inline({chunks_expr})")
        .selectExpr("*", "flatten(parts.cells) AS cells")
        .selectExpr("* EXCEPT (cells)", f"size({finite_cells_expr}) AS n")
    )


def _group_strips(
    strips: DataFrame, length: int, id_col: str, together: int = 1
) -> DataFrame:
    """Group strips into chunks of `length` positions, with their sorted `parts` and finite sample count `n`.

    To co-locate `together` consecutive chunks, they are aggregated as one group and then split. Repartitioning the
    strips instead would run the partial and final aggregates in one task, which would hold its strips twice.
    """
    if length <= 0 or length % STRIP_LENGTH:
        raise ValueError(
            f"The length must be a positive multiple of {STRIP_LENGTH}, not {length}."
        )
    n_strips = length // STRIP_LENGTH
    groups = strips.groupBy(
        *parse_exprs("source_file", f"strip_no DIV {n_strips * together} AS {id_col}")
    ).agg(
        *parse_exprs(
            "sort_array(collect_list(struct(strip_no, cells))) AS parts",
            "sum(filled) AS n",
        )
    )
    return groups if together == 1 else _split_strip_groups(groups, n_strips, id_col)


def build_all_frames(
    signals: DataFrame, length: int = FRAME_LENGTH, together: int = 1
) -> DataFrame:
    """Return `source_file`, `frame_id`, a `complete` flag and `spec` for every frame with a row in `signals`."""
    frames = _group_strips(pack_strips(signals), length, "frame_id", together)
    return frames.selectExpr(
        "source_file", "frame_id", f"n = {length} AS complete", "parts.cells AS spec"
    )


def build_complete_frames(
    signals: DataFrame, length: int = FRAME_LENGTH, together: int = 1
) -> DataFrame:
    """Return the frames with a finite value at every position, as matrices with 32 consecutive samples per row.

    `together` is the number of consecutive frames of a recording to co-locate in one task.
    """
    return (
        build_all_frames(signals, length, together).where("complete").drop("complete")
    )


def build_segments(signals: DataFrame, length: int = SEGMENT_LENGTH) -> DataFrame:
    """Return one segment per `source_file` and `stretch_no`, with its `strip_nos`, flattened `cells` and finite count `n`."""
    return _group_strips(pack_strips(signals), length, "stretch_no").selectExpr(
        "source_file",
        "stretch_no",
        "n",
        "parts.strip_no AS strip_nos",
        "flatten(parts.cells) AS cells",
    )


class LengthSplit(NamedTuple):
    """Samples of short recordings, samples of long recordings (None if there are none), and the long recordings' file names."""

    short: DataFrame
    long: DataFrame | None
    long_files: DataFrame


def split_by_length(signals: DataFrame, length: int = SEGMENT_LENGTH) -> LengthSplit:
    """Separate recordings that fit in one segment, and can therefore be processed whole, from longer ones.

    Finding long recordings is cheap because Parquet predicate pushdown skips data whose positions are all below the limit.
    """
    long_files = measure(
        signals.where(f"pos >= {length}").select("source_file").distinct()
    )
    if not long_files.n_rows:
        return LengthSplit(signals, None, long_files.table)
    if long_files.n_rows <= _MAX_NAMES_IN_FILTER:
        # The file name filter is pushed down to the scan, so each side skips the other's row groups.
        is_long = signals.source_file.isin(
            [row.source_file for row in long_files.table.collect()]
        )
        return LengthSplit(
            signals.where(~is_long), signals.where(is_long), long_files.table
        )
    short_df, long_df = (
        skew_aware_join(signals, long_files, ["source_file"], how)
        for how in ("left_anti", "left_semi")
    )
    return LengthSplit(short_df, long_df, long_files.table)
