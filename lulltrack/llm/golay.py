"""Locality-sensitive hashing (LSH) of 64-bit fingerprints using the perfect binary Golay code.

A fingerprint is split into three segments, each padded to a 23-bit word. Every such word is
within 3 bits of exactly one of the 4,096 codewords, its *nearest* codeword, and within 4 bits of
one or six, its *nearby* codewords. Therefore:

- if two words differ in one bit, the nearest codeword of each is a nearby codeword of the other;
- if they differ in two bits, the nearest codeword of a word between them is nearby for both.

For any distribution of 4 bit errors over the three segments, either one segment has none and
another at most two, or all three have at most two. Each *hash table* builds keys from the raw bits
of its exact segments and the codewords of its decoded ones, and together the tables cover every
error distribution. Keys have at least 33 bits, so unrelated fingerprints rarely collide.

When two segments have one error each, both fingerprints produce the key that combines the first
fingerprint's nearest codeword in one segment with the second fingerprint's in the other. So only
those combinations of three codewords that include a nearest codeword are needed.
"""

from __future__ import annotations

from itertools import combinations, product
from typing import NamedTuple

import numpy as np

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_DISTANCE = 5

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the (23, 12) code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11
_MAX_NEARBY_CODEWORDS = 6
# (bit offset, length) of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


class HashTableSpec(NamedTuple):
    """Key layout of one LSH table.

    ``parts`` holds a ``(segment index, is decoded)`` pair for each segment in the key. ``used`` is
    a mask of the nearby codeword combinations that are emitted as keys.
    """

    parts: tuple[tuple[int, bool], ...]
    used: np.ndarray


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, sorted by weight, padded with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    pattern_counts = [0] * len(table)
    for error, syndrome in zip(errors, _compute_syndromes(np.array(errors)).tolist()):
        table[syndrome, pattern_counts[syndrome]] = error
        pattern_counts[syndrome] += 1
    return table


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of each word's nearby codewords, nearest first, padded with -1."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def select_hash_tables(max_distance: int) -> list[HashTableSpec]:
    """Return tables such that any two fingerprints within ``max_distance`` bits share a key."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    masks: dict[tuple[tuple[int, bool], ...], np.ndarray] = {}
    for errors in product(range(max_distance + 1), repeat=len(_SEGMENTS)):
        # Keys that tolerate some errors also tolerate fewer, so only the maximum distance matters.
        if sum(errors) != max_distance:
            continue
        usable = sorted(
            (s for s in range(len(errors)) if errors[s] <= 2), key=errors.__getitem__
        )
        # An exact segment plus one other segment gives a wide enough key.
        selected = sorted(usable[:2] if min(errors) == 0 else usable)
        parts = tuple((segment, errors[segment] > 0) for segment in selected)
        shape = [_MAX_NEARBY_CODEWORDS if is_decoded else 1 for _, is_decoded in parts]
        mask = masks.setdefault(parts, np.zeros(shape, bool))
        single_error_axes = [
            axis for axis, segment in enumerate(selected) if errors[segment] == 1
        ]
        if len(single_error_axes) < 2:
            mask[...] = True
        else:
            for axis in single_error_axes[:2]:
                np.moveaxis(mask, axis, 0)[0] = True
    return [HashTableSpec(parts, mask.ravel()) for parts, mask in masks.items()]


def compute_lsh_keys(
    fingerprints: np.ndarray, tables: list[HashTableSpec]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LSH keys and each key's fingerprint index. Similar fingerprints share a key."""
    words = [
        (fingerprints >> offset) & ((1 << length) - 1) for offset, length in _SEGMENTS
    ]
    nearby_codewords = [find_nearby_codewords(word) for word in words]
    all_keys, row_indices = [], []
    for table_index, table in enumerate(tables):
        keys = np.zeros((len(fingerprints), 1), np.int64)
        for segment, is_decoded in table.parts:
            candidates = (
                nearby_codewords[segment] if is_decoded else words[segment][:, None]
            )
            width = _WORD_BITS - _CHECK_BITS if is_decoded else _WORD_BITS
            # The -1 padding has all bits set, so any key that includes it is negative.
            keys = ((keys[:, :, None] << width) | candidates[:, None, :]).reshape(
                len(keys), -1
            )
        is_valid = (keys >= 0) & table.used
        all_keys.append(keys[is_valid] * len(tables) + table_index)
        row_indices.append(np.nonzero(is_valid)[0])
    return np.concatenate(all_keys), np.concatenate(row_indices)
