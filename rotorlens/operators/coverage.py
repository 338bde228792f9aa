"""Coverage and gap detection: which positions of a recording were received, and which have valid values.

Both operators first aggregate every 64 positions into a pair of bitmasks. This deduplicates
positions and drops the sample values before the shuffle.
"""

from pyspark.sql import DataFrame

from rotorlens.functions.expressions import parse_exprs, is_finite
from rotorlens.functions.labels import infer_signal_label
from rotorlens.operators.framing import aggregate_samples
from rotorlens.operators.joins import merge_join

_WORD_BITS = 64


def _build_position_bitmasks(signals: DataFrame) -> DataFrame:
    bits_df = signals.selectExpr(
        "*",
        f"pos - pos % {_WORD_BITS} AS base",
        f"shiftleft(1L, int(pos % {_WORD_BITS})) AS bit",
    )
    valid_mask_expr = f"bit_or(if({is_finite('value')}, bit, 0L)) AS good"
    return aggregate_samples(
        bits_df,
        ["base"],
        "count(*) AS n_rows",
        "bit_or(bit) AS present",
        valid_mask_expr,
    )


def _last_set_position_expr(mask: str) -> str:
    """Return a SQL expression for the highest position set in `mask`, or null if none is set."""
    return f"if({mask} = 0, null, base + (length(bin({mask})) - 1))"


def filter_valid_sample_rates(recordings: DataFrame) -> DataFrame:
    """Return the catalogue recordings that have a positive `sample_rate_hz`."""
    return recordings.where("sample_rate_hz > 0").select(
        "source_file", "sample_rate_hz"
    )


def summarize_coverage(signals: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return each recording's row, distinct position and finite value counts, expected length, sample rate and duration."""
    count_exprs = {
        "n_rows": "sum(n_rows)",
        "n_positions": "sum(bit_count(present))",
        "n_finite": "sum(bit_count(good))",
        "n_expected": f"max({_last_set_position_expr('present')}) + 1",
    }
    totals = (
        _build_position_bitmasks(signals)
        .groupBy("source_file")
        .agg(*parse_exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
    )
    return (
        merge_join(
            totals, filter_valid_sample_rates(recordings), ["source_file"], "left"
        )
        .withColumn("label", infer_signal_label())
        .selectExpr(
            "source_file",
            "label",
            *count_exprs,
            "sample_rate_hz",
            "n_expected / sample_rate_hz AS duration_s",
        )
    )


def find_gaps(signals: DataFrame, section_length: int = 1 << 20) -> DataFrame:
    """Find every maximal run of missing or invalid positions, from 0 to a recording's last position.

    A gap is keyed by the last valid position before it. Window functions find that position
    within sections of `section_length` positions; a second window, over one row per section,
    forward-fills it for gaps that cross a section boundary. Missing positions are never
    enumerated, so the cost is independent of gap length.
    """
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    section_partition = "PARTITION BY source_file, section"
    prev_valid_expr = _last_set_position_expr("(good & ~shiftleft(-1L, place))")
    partial_gaps = (
        _build_position_bitmasks(signals)
        .selectExpr(
            "*",
            f"base DIV {section_length} AS section",
            f"{_last_set_position_expr('good')} AS last_good",
        )
        .selectExpr(
            "*",
            f"max(last_good) OVER ({section_partition} ORDER BY base {preceding_rows}) AS carried",
            f"max(last_good) OVER ({section_partition}) AS section_last_good",
        )
        .where("NOT (good = -1 AND carried <=> base - 1)")
        .selectExpr("*", f"explode(sequence(0, {_WORD_BITS - 1})) AS place")
        # Only an invalid position or the first position of a valid run can end a gap.
        .where("getbit(present & ~(good & shiftleft(good, 1)), place) = 1")
        .selectExpr(
            "*",
            f"coalesce({prev_valid_expr}, carried) AS after",
            "getbit(good, place) AS is_good",
        )
        .groupBy("source_file", "section", "section_last_good", "after")
        .agg(
            *parse_exprs(
                "max(base + place - is_good) AS last_pos",
                "count_if(is_good = 0) AS n_invalid",
            )
        )
    )
    # Partial gaps with a known start are partitioned by section; only the rest share one window partition per recording.
    forward_fill_expr = f"""max(section_last_good) OVER (
        PARTITION BY source_file, if(after IS NULL, -1, section) ORDER BY section {preceding_rows})"""
    return (
        partial_gaps.selectExpr(
            "source_file",
            f"coalesce(after, {forward_fill_expr}, -1) + 1 AS first_pos",
            "last_pos",
            "n_invalid",
        )
        .where("first_pos <= last_pos")
        .groupBy("source_file", "first_pos")
        .agg(
            *parse_exprs(
                "max(last_pos) AS last_pos",
                "max(last_pos) - first_pos + 1 - sum(n_invalid) AS n_absent",
                "sum(n_invalid) AS n_invalid",
            )
        )
    )
