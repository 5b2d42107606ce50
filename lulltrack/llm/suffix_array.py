"""Suffix arrays and longest previous factor (LPF) arrays for a single block of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_COMPARISON_BATCH_SIZE = 512


def sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the suffixes at ``starts``.

    The suffix array holds indices into ``starts``, stably sorted by the first ``depth`` bytes. The
    LCP array holds each suffix's common prefix length with its predecessor, capped at ``depth``.
    """
    prefixes = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes[starts])]
    )
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.int64)
    lcp = np.zeros(len(suffix_array), np.int64)
    for batch_start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        positions = starts[
            suffix_array[batch_start - 1 : batch_start + _COMPARISON_BATCH_SIZE]
        ]
        prefix_bytes = prefixes[positions].view(np.uint8).reshape(-1, depth)
        mismatches = prefix_bytes[1:] != prefix_bytes[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[batch_start : batch_start + len(first_mismatch)] = np.where(
            mismatches[:, 0] | (first_mismatch > 0), first_mismatch, depth
        )
    return suffix_array, lcp


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each position's longest match length with an earlier one, or 0 if below ``min_length``.

    The best earlier match is the previous or next smaller value in the suffix array.
    """
    previous_lengths = _match_with_previous_smaller(suffix_array, lcp, min_length)
    next_lengths = _match_with_previous_smaller(
        suffix_array[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    lpf = np.empty_like(lcp)
    lpf[suffix_array] = np.maximum(previous_lengths, next_lengths[::-1])
    return lpf


def longest_next_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return match lengths like ``longest_previous_factors``, but against later positions."""
    return longest_previous_factors(
        len(suffix_array) - 1 - suffix_array, lcp, min_length
    )[::-1]


def _match_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    # Pointer jumping: each rank points to an earlier rank, with only larger positions in between.
    # While the target's position is also larger, the rank jumps to the target's own pointer.
    pointers = np.arange(len(suffix_array)) - 1
    match_lengths = np.where(lcp >= min_length, lcp, 0)
    ranks = np.flatnonzero(match_lengths)
    while len(
        ranks := ranks[
            (match_lengths[ranks] > 0)
            & (suffix_array[pointers[ranks]] > suffix_array[ranks])
        ]
    ):
        targets = pointers[ranks]
        match_lengths[ranks] = np.minimum(match_lengths[ranks], match_lengths[targets])
        pointers[ranks] = pointers[targets]
    return match_lengths
