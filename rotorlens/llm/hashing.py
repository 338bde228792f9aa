"""Vectorised 64-bit hashing of words and sliding windows, deterministic across processes and runs."""

from collections.abc import Callable

import numpy as np

from rotorlens.llm.ragged import Spans, Texts, concat_ranges, run_bounds

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LOW_32_MASK = _BYTE_MASKS[4]
_POSITIONS = np.arange(1 << 16, dtype=np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of uint64 values."""
    hashes = first * _GOLDEN_GAMMA
    hashes ^= hashes >> 29
    hashes += second
    hashes *= _MULTIPLIERS[0]
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including `len(data)`, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length byte ranges, eight bytes at a time."""
    packed = sliding_uint64(data)
    lengths = ends - starts

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            chain(
                bytes_left.view(np.uint64) + 1,
                packed[offsets] & _BYTE_MASKS.take(bytes_left, mode="clip"),
            )
        )

    hashes = hash_blocks(starts, lengths)
    multi_block_rows = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multi_block_rows] - 1) >> 3
    rows = np.repeat(multi_block_rows, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        rows,
        hash_blocks(starts[rows] + block_offsets, lengths[rows] - block_offsets),
    )
    return hashes


def hash_words(texts: Texts, words: Spans) -> np.ndarray:
    """Return one hash per word."""
    return hash_ranges(texts.data, words.starts, words.ends)


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` symbols."""
    return _reduce_windows(symbols.astype(np.uint64, copy=False), width, chain)


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's minimum, comparing only the upper 32 bits. Ties go to the leftmost."""
    packed = values & ~_LOW_32_MASK | np.arange(len(values), dtype=np.uint64)
    return (_reduce_windows(packed, width, np.minimum) & _LOW_32_MASK).view(np.int64)


def minimisers(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Select each window's minimiser from its values alone: the leftmost position with the smallest 16-bit hash.

    Returns the first window that selects each minimiser, and the minimiser positions. Hash and position are
    packed into 32 bits, so the input is processed in chunks, which also fit in the CPU cache.
    """
    first_windows = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    for start in range(0, len(values) - width + 1, len(_POSITIONS) - width + 1):
        high_bits = (values[start : start + len(_POSITIONS)] * _GOLDEN_GAMMA).view(
            "<u4"
        )[1::2]
        minima = _reduce_windows(
            high_bits & ~_POSITIONS[-1] | _POSITIONS[: len(high_bits)],
            width,
            np.minimum,
        )
        run_starts = run_bounds(minima)[:-1]
        first_windows.append(start + run_starts)
        positions.append(start + (minima[run_starts] & _POSITIONS[-1]).astype(np.int64))
    first_windows = np.concatenate(first_windows)
    positions = np.concatenate(positions)
    run_starts = run_bounds(positions)[:-1]
    return first_windows[run_starts], positions[run_starts]
