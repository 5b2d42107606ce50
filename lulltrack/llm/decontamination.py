"""Detect benchmark contamination with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item inside a long document.
Items are therefore partitioned by shingle count, and for each partition the documents are split
into windows of its upper size bound ``u``. If a document contains a fraction ``t`` of an item's
``q`` shingles, at any position, then under one hash function the item's MinHash equals that of some
window with probability at least ``t q / (q + u)``. This bound determines the number of single-row
LSH bands per partition. Every candidate is verified against all shingles of the full document.

A small benchmark is sent to the executors as an in-memory index. For a large benchmark, item
signatures are instead joined to window signatures, which are prefiltered with a Bloom filter.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import broadcast_by_value, register_pickle_by_value
from lulltrack.llm.bloom import BloomFilter
from lulltrack.llm.documents import (
    join_results,
    document_keys,
    alias_columns,
    apply_arrow_udf,
    repartition_if_small,
    text_bytes,
)
from lulltrack.llm.steps import ragged_range, materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-6
# Broadcast size limit for the items and their signatures or, if those exceed it, the Bloom filter.
MAX_BROADCAST_BYTES = 32 * 2**20

_SIGNATURE_BYTES = 512
_SHINGLE_BATCH_SIZE = 4_096
_FILTER_BITS = 22
_EMPTY_HASHES = np.empty(0, np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ASCII, Latin-1, general and CJK punctuation is treated as whitespace when tokenizing.
_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = re.compile(
    r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003\uff01-\uff0f\uff1a-\uff1f]"
)
# Each character counts as a word in scripts without spaces: Thai, Lao, Myanmar, Khmer, kana, Han.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)

_MATCHES_TYPE = "ARRAY<STRUCT<item_id: BIGINT, containment: DOUBLE>>"


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in order, ignoring case, whitespace and punctuation."""
    if not text.isascii():
        normalized = _OTHER_PUNCTUATION.sub(" ", text.decode(errors="replace").lower())
        text = _UNSPACED_SCRIPTS.sub(r" \g<0> ", normalized).encode()
    words = text.lower().translate(_ASCII_PUNCTUATION).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-word shingle in order. The result is empty if there are too few words."""
    hashes = word_hashes
    for offset in range(1, width):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return hashes ^ (hashes >> np.uint64(32))


class _ShingledItem(NamedTuple):
    """The distinct shingle hashes of a benchmark item.

    An item shorter than the shingle width becomes a single shingle spanning all of its words.
    """

    width: int
    shingles: np.ndarray

    @classmethod
    def of(cls, text: bytes, shingle_words: int) -> _ShingledItem:
        word_hashes = hash_words(text)
        width = min(shingle_words, len(word_hashes))
        return cls(width, np.unique(hash_shingles(word_hashes, width)))

    @property
    def partition(self) -> tuple[int, int]:
        """The shingle width and window size (the shingle count rounded up to a power of two)."""
        return self.width, 1 << (len(self.shingles) - 1).bit_length()


class _ShingledDocument:
    """A document's word hashes, with distinct shingles computed lazily and cached per width."""

    def __init__(self, text: bytes) -> None:
        self.words = hash_words(text)
        self._present: dict[int, np.ndarray] = {}

    def containment(self, item: _ShingledItem) -> float:
        if item.width > len(self.words):
            return 0.0
        if item.width not in self._present:
            self._present[item.width] = np.unique(hash_shingles(self.words, item.width))
        doc_shingles = self._present[item.width]
        is_match = (
            doc_shingles.take(np.searchsorted(doc_shingles, item.shingles), mode="clip")
            == item.shingles
        )
        return int(is_match.sum()) / len(is_match)


@dataclass(frozen=True)
class _MinHasher:
    """Computes MinHash signatures of items and document windows, with per-partition band counts."""

    bands: dict[tuple[int, int], int]
    multipliers: np.ndarray

    @classmethod
    def of(
        cls,
        min_sizes: dict[tuple[int, int], int],
        threshold: float,
        false_negative_rate: float,
    ) -> _MinHasher:
        """Build a hasher from ``min_sizes``, the minimum item shingle count in each partition."""
        bands = {}
        for (width, window), size in sorted(min_sizes.items()):
            required_bands = math.log(false_negative_rate) / math.log1p(
                -threshold * size / (size + window)
            )
            # A single-shingle window has the same minimum shingle under every hash function.
            bands[width, window] = math.ceil(required_bands) if window > 1 else 1
        random_ints = np.random.default_rng(0).integers(
            2**63, size=max(bands.values(), default=0)
        )
        return cls(bands, 2 * random_ints.astype(np.uint64) + np.uint64(1))

    def of_item(self, item: _ShingledItem) -> np.ndarray:
        return (
            item.shingles[:, None] * self.multipliers[: self.bands[item.partition]]
        ).min(axis=0)

    def of_windows(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        for width, partitions in groupby(self.bands, lambda partition: partition[0]):
            bands = {window: self.bands[width, window] for _, window in partitions}
            hashes = hash_shingles(word_hashes, width)
            batch_size = max(_SHINGLE_BATCH_SIZE, *bands)
            for start in range(0, len(hashes), batch_size):
                minima = (
                    hashes[start : start + batch_size, None]
                    * self.multipliers[: max(bands.values())]
                )
                prev_window = 1
                for window, num_bands in bands.items():
                    minima = _merge_minima(minima, window // prev_window)
                    prev_window = window
                    yield minima[:, :num_bands].ravel()


@dataclass(frozen=True)
class ContainmentIndex:
    """In-memory index of benchmark items by sorted signature value. Build it with ``of``."""

    items: list[tuple[int | None, _ShingledItem]]
    sketcher: _MinHasher
    values: np.ndarray
    owners: np.ndarray
    # Bitmap indexed by the low bits of the signature values. It avoids most binary searches.
    occupied: np.ndarray
    threshold: float

    @classmethod
    def of(
        cls,
        item_texts: list[tuple[int | None, bytes]],
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = MIN_CONTAINMENT,
        false_negative_rate: float = FALSE_NEGATIVE_RATE,
    ) -> ContainmentIndex:
        items = [
            (item_id, _ShingledItem.of(text, shingle_words))
            for item_id, text in item_texts
        ]
        items = [(item_id, item) for item_id, item in items if item.width]
        sizes = sorted(
            ((item.partition, len(item.shingles)) for _, item in items), reverse=True
        )
        hasher = _MinHasher.of(dict(sizes), threshold, false_negative_rate)

        signatures = [hasher.of_item(item) for _, item in items]
        values = np.concatenate([_EMPTY_HASHES, *signatures])
        item_indices = np.repeat(
            np.arange(len(items)), [len(signature) for signature in signatures]
        )
        order = np.argsort(values)
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[_low_bits(values)] = True
        return cls(items, hasher, values[order], item_indices[order], bitmap, threshold)

    def matches(self, text: bytes) -> list[dict]:
        """Return the items contained in a text, each with its exact containment score."""
        doc, candidates = _ShingledDocument(text), set()
        for values in self.sketcher.of_windows(doc.words):
            values = np.unique(values[self.occupied.take(_low_bits(values))])
            starts = np.searchsorted(self.values, values, "left")
            counts = np.searchsorted(self.values, values, "right") - starts
            if counts.any():
                candidates.update(self.owners[ragged_range(starts, counts)].tolist())
        return [
            {"item_id": item_id, "containment": score}
            for item_id, item in map(self.items.__getitem__, candidates)
            if (score := doc.containment(item)) >= self.threshold
        ]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of (``item_id``, ``containment``).

    ``items`` must have an integer ``item_id`` and a ``text`` column. A document matches an item if
    it contains at least a ``threshold`` fraction of the item's distinct shingles. A true match is
    missed with probability below ``false_negative_rate``, and there are no false positives. An item
    shorter than ``shingle_words`` matches wherever its words appear consecutively, and an item with
    no words never matches. Duplicate items count once, and a null ``item_id`` is reported as null.

    If the items fit in ``broadcast_bytes``, the documents are scanned once and never shuffled.
    Otherwise they are scanned three times, regardless of the number of items, with the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = repartition_if_small(docs)
    items = items.select(F.col("item_id").cast("bigint"), text_bytes().alias("item"))
    if (
        items.agg(F.sum(F.length("item") + _SIGNATURE_BYTES)).first()[0] or 0
    ) <= broadcast_bytes:
        texts = [(row.item_id, bytes(row.item)) for row in items.collect()]
        index = ContainmentIndex.of(
            texts, shingle_words, threshold, false_negative_rate
        )
        docs = docs.withColumn(
            "matches", apply_arrow_udf(index.matches, _MATCHES_TYPE, text_bytes())
        )
    else:
        join_keys = document_keys()
        texts = docs.select(*alias_columns(join_keys), text_bytes().alias("bytes"))
        items, hasher = _compute_item_signatures(
            items, shingle_words, threshold, false_negative_rate
        )
        candidates_df = _find_candidate_pairs(texts, items, hasher, broadcast_bytes)
        verified_df = _compute_containment(candidates_df, shingle_words).filter(
            F.col("containment") >= threshold
        )
        matches_agg = F.collect_set(F.struct("item_id", "containment")).alias("matches")
        joined_df, result_col = join_results(
            docs,
            join_keys,
            materialize(verified_df.groupBy(*join_keys).agg(matches_agg), "matches"),
        )
        docs = joined_df.withColumn(
            "matches", F.coalesce(F.col(result_col).matches, F.array())
        ).drop(result_col)
    distinct_matches = F.array_sort(F.array_distinct("matches"))
    return docs.withColumns(
        {"matches": distinct_matches, "contaminated": F.size("matches") > 0}
    )


def _compute_item_signatures(
    items: DataFrame, shingle_words: int, threshold: float, false_negative_rate: float
) -> tuple[DataFrame, _MinHasher]:
    """Deduplicate the items, drop those with no words and compute their MinHash signatures.

    Return the items, with a surrogate key ``number`` and signature ``values``, and the hasher used.
    """

    def compute_shape(text: bytes) -> dict:
        item = _ShingledItem.of(text, shingle_words)
        return {"partition": item.partition, "size": len(item.shingles)}

    def compute_signature(text: bytes) -> np.ndarray:
        return hasher.of_item(_ShingledItem.of(text, shingle_words)).view(np.int64)

    shape = apply_arrow_udf(
        compute_shape, "STRUCT<partition: ARRAY<INT>, size: INT>", F.col("item")
    )
    items = items.distinct().withColumn("shape", shape).filter("shape.size > 0")
    items = materialize(
        items.withColumn("number", F.monotonically_increasing_id()), "items"
    )
    min_sizes = items.groupBy("shape.partition").agg(F.min("shape.size")).collect()
    hasher = _MinHasher.of(
        {tuple(partition): size for partition, size in min_sizes},
        threshold,
        false_negative_rate,
    )
    signature = apply_arrow_udf(compute_signature, "ARRAY<BIGINT>", F.col("item"))
    return materialize(items.withColumn("values", signature), "signatures"), hasher


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, hasher: _MinHasher, filter_bytes: int
) -> DataFrame:
    """Return the (document, item) pairs where any window shares a signature value with the item."""
    item_hashes_df = items.select("number", F.explode("values").alias("value"))
    bloom_filter = broadcast_by_value(
        texts.sparkSession, BloomFilter.of(item_hashes_df, filter_bytes)
    )

    def filter_window_hashes(text: bytes) -> np.ndarray:
        filtered_hashes = map(
            bloom_filter.value.passing, hasher.of_windows(hash_words(text))
        )
        return np.unique(np.concatenate([_EMPTY_HASHES, *filtered_hashes])).view(
            np.int64
        )

    window_hashes = apply_arrow_udf(
        filter_window_hashes, "ARRAY<BIGINT>", F.col("bytes")
    ).alias("values")
    doc_hashes_df = texts.select("doc", "tag", window_hashes).withColumn(
        "value", F.explode("values")
    )
    pairs_df = (
        doc_hashes_df.join(item_hashes_df, "value")
        .select("doc", "tag", "number")
        .distinct()
    )
    with_items_df = materialize(pairs_df, "candidates").join(items, "number")
    return with_items_df.join(texts, ["doc", "tag"]).select(
        "doc", "tag", "item_id", "item", "bytes"
    )


def _compute_containment(pairs_df: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the exact ``containment`` of each pair.

    Consecutive pairs with the same document text reuse its shingles.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_text = doc = None
        for batch in batches:
            scores = np.empty(len(batch))
            for i, (item_text, doc_text) in enumerate(
                zip(batch["item"], batch["bytes"])
            ):
                if prev_text is None or not doc_text.equals(prev_text):
                    prev_text = doc_text
                    doc = _ShingledDocument(doc_text.as_py())
                scores[i] = doc.containment(
                    _ShingledItem.of(item_text.as_py(), shingle_words)
                )
            yield batch.select(["doc", "tag", "item_id"]).append_column(
                "containment", scores
            )

    return pairs_df.mapInArrow(
        score_batches, "doc BIGINT, tag BIGINT, item_id BIGINT, containment DOUBLE"
    )


def _merge_minima(minima: np.ndarray, group_size: int) -> np.ndarray:
    """Take column minima over each ``group_size`` consecutive rows and any final partial group."""
    aligned_len = len(minima) - len(minima) % group_size
    merged = minima[:aligned_len].reshape(-1, group_size, minima.shape[1]).min(axis=1)
    return (
        merged
        if aligned_len == len(minima)
        else np.vstack([merged, minima[aligned_len:].min(axis=0)])
    )


def _low_bits(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) & ((1 << _FILTER_BITS) - 1)
