"""Exact substring deduplication of long passages, using longest-previous-factor arrays.

A *window* is a substring of ``length`` bytes in a document. A suffix array of the whole corpus
would shuffle a row per byte, so it is built in independent buckets, and only where duplicates are
possible:

1. A window's *anchor* is its minimizer: the minimum hash of its byte n-grams. Equal windows have
   equal anchors, and consecutive windows usually share one; such a run is an *anchor range*.
2. A range whose anchor occurs once contains no duplicates. The others are *candidates*. Only their
   bytes are shuffled, deduplicated into *variants* that record the first position and the count.
3. Variants are bucketed by anchor, and each bucket gets a suffix array. Its longest-previous-factor
   array identifies the windows that have an earlier match; the rest are *retained*.
4. An oversized bucket, such as one around a passage that many documents share, goes through these
   steps again with anchors from longer n-grams, and finally from the whole window.

Hashes only decide where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.documents import (
    join_results,
    document_keys,
    alias_columns,
    apply_arrow_udf,
    repartition_if_small,
    text_bytes,
)
from lulltrack.llm.steps import (
    materialize_with_cleanup,
    ragged_range,
    rebatch_by_group,
    materialize,
)
from lulltrack.llm.suffix_array import (
    longest_next_factors,
    longest_previous_factors,
    sort_suffixes,
)

register_pickle_by_value(__name__)

PASSAGE_BYTES = 400
# Maximum number of variants sorted as one bucket.
VARIANTS_PER_BUCKET = 64

# Anchor n-gram length for each pass, as a fraction of the window length.
_ANCHOR_LENGTH_RATIOS = (0.16, 0.92, 1.0)
_WINDOW_BATCH_SIZE = 2**18
_VARIANT_BATCH_SIZE = 64
_SYMBOL_DTYPE = np.dtype("<u4")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PIECE_KEY_COLUMNS = ["doc", "tag", "origin"]
_RANGE_SCHEMA = "doc BIGINT, tag BIGINT, start BIGINT, windows BIGINT"
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame,
    length: int = PASSAGE_BYTES,
    keep_first: bool = True,
    bucket_variants: int = VARIANTS_PER_BUCKET,
    report_words: int | None = None,
) -> DataFrame:
    """Remove each byte covered by a window of ``length`` UTF-8 bytes that also occurs earlier.

    Earlier means in a smaller ``doc_id`` or at a smaller offset in the same text; overlapping
    matches count, and windows never cross documents. If ``keep_first`` is false, later occurrences
    count too, so every copy is removed. Windows are matched against the original input, and texts
    shorter than a window are left intact.

    Adds ``removed_spans``, the maximal removed runs as byte offsets ``start`` and ``stop``, and
    ``kept_bytes``. ``text`` is replaced by those bytes, with U+FFFD for a character split by a
    removal; a null text stays null. Duplicate rows all count as the first occurrence, and also as
    copies of each other.

    Byte windows miss passages of many short words. If ``report_words`` is set, the same search also
    runs over the words, each as a 32-bit hash, and ``n_repeated_words`` counts those covered by a
    repeated window of that many words. This only reports a count and removes nothing.
    """
    keys = document_keys()
    find_spans = partial(
        _find_repeated_spans, keep_first=keep_first, bucket_variants=bucket_variants
    )
    texts = repartition_if_small(docs).select(
        *alias_columns(keys), text_bytes().alias("bytes")
    )
    results = materialize_with_cleanup(lambda: find_spans(texts, length), "spans")
    if report_words:
        word_symbols = texts.withColumn(
            "bytes", apply_arrow_udf(_encode_word_symbols, "BINARY", F.col("bytes"))
        )
        window_bytes = report_words * _SYMBOL_DTYPE.itemsize
        word_spans = materialize_with_cleanup(
            lambda: find_spans(materialize(word_symbols, "words"), window_bytes),
            "word-spans",
        )
        repeated_words = F.aggregate(
            "spans", F.expr("0L"), lambda acc, span: acc + _count_whole_words(span)
        )
        word_counts = word_spans.select(*keys, repeated_words.alias("words"))
        results = materialize(
            results.join(word_counts, list(keys), "full_outer"), "findings"
        )

    joined, result_col = join_results(docs, keys, results)
    spans = F.coalesce(F.col(result_col)["spans"], F.array())
    joined = joined.withColumns(
        {"kept_bytes": _remove_spans(spans), "removed_spans": spans}
    )
    if report_words:
        joined = joined.withColumn(
            "n_repeated_words", F.zeroifnull(F.col(result_col)["words"])
        )
    deduplicated_text = F.when(
        F.isnotnull("text"), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return joined.withColumn("text", deduplicated_text).drop(result_col)


def _find_repeated_spans(
    texts: DataFrame, length: int, keep_first: bool, bucket_variants: int
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows, for texts that have candidates."""
    pieces = texts.withColumns({"origin": F.expr("0L"), "copies": F.expr("1L")})
    gram_sizes = sorted(
        {max(1, round(ratio * length)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    marks = reduce(
        DataFrame.union,
        _mark_duplicate_windows(
            pieces, length, gram_sizes, keep_first, bucket_variants
        ),
    )
    marks_agg = F.collect_list(F.array("start", "windows", "sign")).alias("marks")
    spans = apply_arrow_udf(
        partial(_marks_to_spans, length=length), _SPANS_TYPE, F.col("marks")
    ).alias("spans")
    return marks.groupBy("doc", "tag").agg(marks_agg).select("doc", "tag", spans)


def _mark_duplicate_windows(
    pieces: DataFrame,
    length: int,
    gram_sizes: list[int],
    keep_first: bool,
    bucket_variants: int,
) -> Iterator[DataFrame]:
    """Yield signed window ranges whose signs sum to 1 for a window to remove and 0 otherwise."""

    def with_sign(ranges: DataFrame, sign: int) -> DataFrame:
        return ranges.select(
            "doc", "tag", "start", "windows", F.lit(sign).alias("sign")
        )

    for gram in gram_sizes:
        candidates = _find_candidate_ranges(pieces, length, gram)
        yield with_sign(candidates.select("doc", "tag", F.inline("stretches")), 1)

        variants = _collect_variants(pieces, candidates, length)
        bucket_sizes = variants.groupBy("anchor").count()
        # With whole-window anchors, a bucket only has a second variant on a hash collision.
        is_oversized = (F.col("count") > bucket_variants) & F.lit(gram < length)
        oversized_buckets = materialize(
            bucket_sizes.filter(is_oversized), "crowded-anchors"
        )
        buckets = variants.join(oversized_buckets, "anchor", "left_anti").repartition(
            "anchor"
        )
        retained = buckets.sortWithinPartitions(
            "anchor", *_PIECE_KEY_COLUMNS
        ).mapInArrow(
            partial(_find_retained_windows, length=length, keep_first=keep_first),
            _RANGE_SCHEMA,
        )
        yield with_sign(retained, -1)
        if oversized_buckets.isEmpty():
            return

        # Unmark the first occurrences of these variants; the next pass re-marks their duplicates.
        pieces = materialize(
            variants.join(oversized_buckets, "anchor", "left_semi").drop("anchor"),
            "crowded",
        )
        full_range = {
            "start": F.col("origin"),
            "windows": F.length("bytes") - length + 1,
        }
        yield with_sign(pieces.withColumns(full_range), -1)


def _find_candidate_ranges(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Collect each piece's ranges whose anchor occurs more than once into ``stretches``."""
    anchor_ranges = pieces.mapInArrow(
        partial(_extract_anchor_ranges, length=length, gram=gram),
        "doc BIGINT, tag BIGINT, origin BIGINT, copies BIGINT, start BIGINT, windows BIGINT, "
        "anchor BIGINT, periodic BOOLEAN",
    )
    anchor_ranges = materialize(anchor_ranges, "stretches")
    occurrences = F.sum(F.col("copies") + F.col("periodic").cast("int")).alias(
        "occurrences"
    )
    shared_anchors = (
        anchor_ranges.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
    )
    candidates = anchor_ranges.join(
        materialize(shared_anchors, "shared-anchors"), "anchor", "left_semi"
    )
    ranges_agg = F.collect_set(F.struct("start", "windows", "anchor")).alias(
        "stretches"
    )
    return materialize(
        candidates.groupBy(*_PIECE_KEY_COLUMNS).agg(ranges_agg), "suspects"
    )


def _collect_variants(
    pieces: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Deduplicate candidate ranges by content, keeping the first position and total ``copies``."""
    candidate_bytes = pieces.join(candidates, _PIECE_KEY_COLUMNS).mapInArrow(
        partial(_extract_candidate_bytes, length=length),
        "doc BIGINT, tag BIGINT, origin BIGINT, copies BIGINT, anchor BIGINT, bytes BINARY",
    )
    variants = candidate_bytes.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*_PIECE_KEY_COLUMNS)).alias("first"),
        F.sum("copies").alias("copies"),
    )
    return materialize(
        variants.select("first.*", "copies", "anchor", "bytes"), "variants"
    )


def compute_window_anchors(
    data: bytes, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash over n-grams of ``gram`` bytes, and whether it recurs.

    An anchor recurs if it is the hash of the window's first n-gram and is also the next window's
    anchor. This always happens somewhere between two equal windows in the same anchor range.
    """
    if gram >= 8:
        covered_bytes = 8
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    else:
        covered_bytes = 1
        hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    while covered_bytes < gram:
        step = min(covered_bytes, gram - covered_bytes)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        covered_bytes += step
    min_hashes = hashes = _mix_hashes(hashes)
    while covered_bytes < length:
        step = min(covered_bytes - gram + 1, length - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes += step
    is_recurring = np.append(
        (min_hashes[:-1] == hashes[: len(min_hashes) - 1])
        & (min_hashes[:-1] == min_hashes[1:]),
        False,
    )
    return min_hashes.view(np.int64), is_recurring


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER


def _extract_anchor_ranges(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    max_range_size = length - gram + 1
    for batch in batches:
        ranges = []
        for row, (origin, text) in enumerate(
            zip(batch["origin"].to_pylist(), batch["bytes"])
        ):
            data = text.as_py()
            for chunk_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
                anchors, is_recurring = compute_window_anchors(
                    data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + length - 1],
                    length,
                    gram,
                )
                starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                # Periodic text keeps the same anchor indefinitely, so split ranges that are too long.
                split_counts = -(
                    -np.diff(starts, append=len(anchors)) // max_range_size
                )
                if split_counts.max() > 1:
                    starts = np.repeat(
                        starts, split_counts
                    ) + max_range_size * ragged_range(0 * split_counts, split_counts)
                window_counts = np.diff(starts, append=len(anchors))
                row_indices = np.full(len(starts), row)
                is_periodic = np.logical_or.reduceat(is_recurring, starts)
                ranges.append(
                    (
                        row_indices,
                        origin + chunk_start + starts,
                        window_counts,
                        anchors[starts],
                        is_periodic,
                    )
                )
        if ranges:
            rows, *columns = map(np.concatenate, zip(*ranges))
            pieces = batch.select([*_PIECE_KEY_COLUMNS, "copies"]).take(rows)
            names = [*pieces.schema.names, "start", "windows", "anchor", "periodic"]
            yield pa.record_batch([*pieces.columns, *columns], names)


def _extract_candidate_bytes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_start in range(0, len(batch), _VARIANT_BATCH_SIZE):
            chunk = batch.slice(chunk_start, _VARIANT_BATCH_SIZE)
            rows = np.repeat(np.arange(len(chunk)), chunk["stretches"].value_lengths())
            starts, window_counts, anchors = chunk["stretches"].flatten().flatten()
            texts = chunk["bytes"].to_pylist()
            offsets = starts.to_numpy() - chunk["origin"].take(rows).to_numpy()
            substrings = [
                texts[row][offset : offset + count + length - 1]
                for row, offset, count in zip(
                    rows.tolist(), offsets.tolist(), window_counts.to_pylist()
                )
            ]
            doc, tag, copies = chunk.select(["doc", "tag", "copies"]).take(rows).columns
            yield pa.record_batch(
                [doc, tag, starts, copies, anchors, pa.array(substrings, pa.binary())],
                [*_PIECE_KEY_COLUMNS, "copies", "anchor", "bytes"],
            )


def _find_retained_windows(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows to retain in each variant's first occurrence.

    A bucket's variants arrive in corpus order and contain all copies of their windows, so equal
    windows have the same order in the batch as in the corpus.
    """
    for batch in rebatch_by_group(batches, "anchor", _VARIANT_BATCH_SIZE):
        texts = batch["bytes"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        window_counts = sizes - length + 1
        rows = np.repeat(np.arange(len(texts)), window_counts)
        offsets = np.cumsum(sizes) - sizes
        starts = ragged_range(offsets, window_counts)

        suffix_order, lcp = sort_suffixes(b"".join(texts), starts, length)
        is_duplicate = longest_previous_factors(suffix_order, lcp, length) == length
        if not keep_first:
            is_duplicate |= longest_next_factors(suffix_order, lcp, length) == length
            is_duplicate |= batch["copies"].to_numpy()[rows] > 1

        rows, starts = rows[~is_duplicate], starts[~is_duplicate]
        run_starts = np.flatnonzero(
            (np.diff(starts, prepend=-2) != 1) | (np.diff(rows, prepend=-1) != 0)
        )
        doc, tag, origin = (
            batch[name].to_numpy()[rows[run_starts]] for name in _PIECE_KEY_COLUMNS
        )
        yield pa.record_batch(
            {
                "doc": doc,
                "tag": tag,
                "start": origin + starts[run_starts] - offsets[rows[run_starts]],
                "windows": np.diff(run_starts, append=len(starts)),
            }
        )


def _marks_to_spans(marks: list[list[int]], length: int) -> list[dict[str, int]]:
    events = sorted(
        event
        for start, count, sign in marks
        for event in ((start, sign), (start + count, -sign))
    )
    spans: list[dict[str, int]] = []
    coverage = 0
    for (position, delta), (next_position, _) in zip(events, events[1:]):
        coverage += delta
        if coverage > 0 and next_position > position:
            if not spans or position > spans[-1]["stop"]:
                spans.append({"start": position})
            spans[-1]["stop"] = next_position + length - 1
    return spans


def _encode_word_symbols(text: bytes) -> bytes:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, text.split()), _SYMBOL_DTYPE
    ).tobytes()


def _count_whole_words(span: Column) -> Column:
    """Count the word symbols fully inside a span, which may by chance overlap adjacent symbols."""
    return F.floor(span["stop"] / _SYMBOL_DTYPE.itemsize) - F.ceil(
        span["start"] / _SYMBOL_DTYPE.itemsize
    )


def _remove_spans(spans: Column) -> Column:
    """Return the bytes of the text that lie outside the sorted ``spans``."""

    def concat_retained_bytes(data: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.length(data))
        parts = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start),
        )
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    # Binding the text as a lambda argument converts it to bytes once instead of once per span.
    return F.transform(F.array(text_bytes()), concat_retained_bytes)[0]
