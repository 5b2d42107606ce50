"""A Bloom filter of 64-bit hashes, filled by an aggregation and asked about whole arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A hash sets three bits of one word. Six of its bits name each, and those above name the word.
_BIT_INDEX_SHIFTS = (0, 6, 12)
_WORD_INDEX_SHIFT = 18


class BloomFilter(NamedTuple):
    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, size_bytes: int) -> BloomFilter:
        """The filter of a ``value`` column. It has this size however many rows there are."""
        words = np.zeros(max(1, size_bytes // 8), np.int64)
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(value, {n}) & 63))"
            for n in _BIT_INDEX_SHIFTS
        )
        place = (F.shiftrightunsigned("value", _WORD_INDEX_SHIFT) % len(words)).alias(
            "place"
        )
        filled = (
            hashes.groupBy(place).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
        )
        words[filled["place"].to_numpy()] = filled["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Of some unsigned hashes, all that the filter was filled with and few of the others."""
        words = self.words[(hashes >> _WORD_INDEX_SHIFT) % len(self.words)]
        found = [words >> ((hashes >> field) & 63) & 1 for field in _BIT_INDEX_SHIFTS]
        return hashes[np.all(found, axis=0)]
