"""Near-duplicate detection using SimHash fingerprints joined on Golay-code LSH keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm import golay
from lulltrack.llm.components import find_component_roots
from lulltrack.llm.documents import (
    join_results,
    document_keys,
    alias_columns,
    restore_doc_id,
    apply_arrow_udf,
    repartition_if_small,
    text_bytes,
)
from lulltrack.llm.golay import compute_lsh_keys
from lulltrack.llm.repeats import join_with_duplicate_index
from lulltrack.llm.steps import ragged_range, rebatch_by_group, materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# LSH buckets with more fingerprints than this are split into blocks of this size. A tile is a pair
# of blocks.
TILE_ROWS = 2_048

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_FINGERPRINTS_PER_TASK = 100_000
_FINGERPRINT_BATCH_SIZE = 2_000
_ROW_BATCH_SIZE = 100_000
_COMPARISON_BATCH_SIZE = 1_000_000
_SAMPLES_PER_TILE = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` words forms one shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id``, the minimum ID in the row's group.

    Groups are the connected components of the graph linking documents whose fingerprints are within
    Hamming distance ``max_distance``. No such pair is missed. Texts with no words are matched like
    any other. ``component_id`` is null only if every ID in the group is null.
    """
    members_df = _group_near_duplicates(docs, shingle_words, max_distance, tile_rows)
    joined_df, result_col = join_results(docs, document_keys(), members_df.drop("rows"))
    return joined_df.withColumns(
        {
            "fingerprint": F.lower(
                F.lpad(F.hex(F.col(result_col)["fingerprint"]), 16, "0")
            ),
            "component_id": restore_doc_id(f"{result_col}.first.doc"),
        }
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, keeping the minimum ID.

    Ties on ID are broken by text hash. Among exact duplicates, an arbitrary row is kept.
    """
    members_df = _group_near_duplicates(docs, shingle_words, max_distance, TILE_ROWS)
    canonical_df = members_df.filter(F.struct("doc", "tag") == F.col("first"))
    joined_df, result_col = join_with_duplicate_index(
        docs, document_keys(), canonical_df.select("doc", "tag", "rows")
    )
    return joined_df.filter(F.col(result_col)["repeat"] == 0).drop(result_col)


def link_similar_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct fingerprints within ``max_distance``.

    Fingerprints sharing an LSH key are shuffled to one bucket (``cell``), where their Hamming
    distance is verified. Each task emits only a spanning forest of the verified pairs, which
    preserves the connected components without emitting every pair of near duplicates.
    """
    explode_keys = partial(
        _explode_lsh_keys, tables=golay.select_hash_tables(max_distance)
    )
    schema = "cell BIGINT, fingerprint BIGINT"
    fingerprints_df = fingerprints_df.select("fingerprint")

    # Detect hot keys from a sample. Estimation errors affect performance but not correctness.
    sample_interval = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample_df = fingerprints_df.filter(
        F.pmod(F.hash("fingerprint"), F.lit(sample_interval)) == 0
    )
    estimated_blocks = F.ceil(F.count("*") * sample_interval / tile_rows).alias(
        "blocks"
    )
    hot_keys_df = (
        sample_df.mapInArrow(explode_keys, schema).groupBy("cell").agg(estimated_blocks)
    )
    hot_keys_df = materialize(hot_keys_df.filter(F.col("blocks") > 1), "crowded-keys")

    # Each pair of blocks forms one tile, which also compares the pairs within each block.
    num_blocks = F.col("blocks")
    block_offset = F.col("step")
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block_id = (block_id + block_offset) % num_blocks
    tile_id = F.xxhash64(
        "cell", F.least(block_id, other_block_id), F.greatest(block_id, other_block_id)
    )
    # Each fingerprint explodes to about 100 keys, so size partitions by row count, not input bytes.
    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    buckets_df = (
        fingerprints_df.repartition(
            max(parallelism, fingerprints_df.count() // _FINGERPRINTS_PER_TASK)
        )
        .mapInArrow(explode_keys, schema)
        .join(hot_keys_df, "cell", "left")
        .withColumn("step", F.explode_outer(F.sequence(F.lit(1), num_blocks - 1)))
        .select(
            F.when(block_offset.isNull(), F.col("cell"))
            .otherwise(tile_id)
            .alias("cell"),
            "fingerprint",
        )
    )
    verify_candidates = partial(_verify_candidate_links, max_distance=max_distance)
    sorted_df = buckets_df.repartition("cell").sortWithinPartitions("cell")
    return sorted_df.mapInArrow(verify_candidates, "a BIGINT, b BIGINT").distinct()


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return distinct documents with ``rows``, ``fingerprint`` and the group's minimum key, ``first``."""
    simhash = apply_arrow_udf(
        partial(fingerprint, shingle_words=shingle_words), "BIGINT", text_bytes()
    )
    fingerprinted_df = repartition_if_small(docs).select(
        *alias_columns(document_keys()), simhash.alias("fingerprint")
    )
    fingerprinted_df = materialize(fingerprinted_df, "fingerprints")
    min_doc_key = F.min(F.struct("doc", "tag")).alias("first")
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(min_doc_key),
        "distinct-fingerprints",
    )

    edges_df = materialize(
        link_similar_fingerprints(distinct_df, max_distance, tile_rows), "links"
    )
    roots_df = find_component_roots(edges_df).withColumnRenamed("node", "fingerprint")
    canonical_df = (
        distinct_df.join(roots_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("least"))
    )
    components_df = roots_df.join(materialize(canonical_df, "group-firsts"), "root")
    groups_df = distinct_df.join(components_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("first")
    )
    row_counts_df = fingerprinted_df.groupBy(*fingerprinted_df.columns).agg(
        F.count("*").alias("rows")
    )
    return row_counts_df.join(materialize(groups_df, "groups"), "fingerprint")


def _explode_lsh_keys(
    batches: Iterator[pa.RecordBatch], tables: list[golay.HashTableSpec]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
            )
            keys, row_indices = compute_lsh_keys(fingerprints, tables)
            yield pa.record_batch(
                {"cell": keys, "fingerprint": fingerprints[row_indices]}
            )


def _verify_candidate_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, "cell", _ROW_BATCH_SIZE):
        buckets, fingerprints = (column.to_numpy() for column in table.columns)
        # Skip singleton buckets, which account for most fingerprints.
        same_as_previous = buckets[1:] == buckets[:-1]
        has_candidates = np.append(same_as_previous, False) | np.append(
            False, same_as_previous
        )
        buckets = buckets[has_candidates]
        fingerprints = fingerprints[has_candidates].view(np.uint64)
        unique_fingerprints, node_ids = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        parent = np.arange(len(unique_fingerprints))
        row_indices = np.arange(len(buckets))
        pair_counts = np.searchsorted(buckets, buckets, "right") - row_indices - 1
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // _COMPARISON_BATCH_SIZE))
            + 1
        )
        for chunk in np.split(row_indices, split_points):
            left = np.repeat(chunk, pair_counts[chunk])
            right = ragged_range(chunk + 1, pair_counts[chunk])
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            _union_pairs(parent, node_ids[left[is_match]], node_ids[right[is_match]])
        has_parent = parent != np.arange(len(unique_fingerprints))
        yield pa.record_batch(
            {
                "a": unique_fingerprints[parent[has_parent]],
                "b": unique_fingerprints[has_parent],
            }
        )


def _union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place in a union-find forest where every node points to its root."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent
