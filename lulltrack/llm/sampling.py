"""Size-limited stratified sampling for classifier training."""

from __future__ import annotations

from collections import Counter
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

_HASH_RANGE = 2**62
# Each pass samples this multiple of the number of rows it is expected to need.
_OVERSAMPLING_FACTOR = 1.5


class LabelledSample(NamedTuple):
    """Deterministically shuffled texts and labels, plus the source table's row count per label."""

    texts: list[str]
    labels: list[Any]
    counts: dict[Any, int]


def sample_by_label(
    docs: DataFrame, label_col: str, max_rows: int, max_chars: int
) -> LabelledSample:
    """Return a stratified sample of at most ``max_rows`` texts, with an equal quota per label.

    Each label contributes its distinct texts with the lowest hashes, so the sample is independent
    of IDs and partitioning, duplicates count once, and every label is represented. The number of
    labels must not exceed ``max_rows``. Texts longer than ``max_chars`` are cropped to that length
    at a pseudorandom offset. Rows with a null label are excluded.
    """
    labelled_df = docs.select(
        F.coalesce("text", F.lit("")).alias("text"), F.col(label_col).alias("label")
    )
    labelled_df = labelled_df.filter(F.col("label").isNotNull())
    label_counts = dict(
        labelled_df.groupBy("label").count().limit(max_rows + 1).collect()
    )
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more different values than a sample of {max_rows} can hold"
        )

    # Only low-hash texts are considered. Retry heavily duplicated labels with a larger fraction.
    quota = max_rows // max(1, len(label_counts))
    fractions = {
        label: _OVERSAMPLING_FACTOR * quota / count
        for label, count in label_counts.items()
    }
    sampled_rows = []
    while fractions:
        candidates = _collect_lowest_hash_texts(
            labelled_df, fractions, quota, max_chars
        )
        candidate_counts = Counter(row.label for row in candidates)
        fractions = {
            label: 2
            * _OVERSAMPLING_FACTOR
            * fraction
            * quota
            / max(1, candidate_counts[label])
            for label, fraction in fractions.items()
            if candidate_counts[label] < quota and fraction < 1
        }
        sampled_rows += [row for row in candidates if row.label not in fractions]
    sampled_rows.sort()
    return LabelledSample(
        [row.text for row in sampled_rows],
        [row.label for row in sampled_rows],
        label_counts,
    )


def _collect_lowest_hash_texts(
    df: DataFrame, fractions: dict[Any, float], quota: int, max_chars: int
) -> list[Row]:
    """Collect up to ``quota`` distinct texts per label from the low end of the hash range."""
    thresholds = {
        label: int(_HASH_RANGE * min(1, fraction))
        for label, fraction in fractions.items()
    }
    label_threshold = F.create_map(*map(F.lit, chain(*thresholds.items())))[
        F.col("label")
    ]
    text_hash = F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE))
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - max_chars + 1, F.lit(1)))
        + 1
    )
    # The first predicate is label-independent, so it is pushed below any join that adds the labels.
    return (
        df.filter(
            (text_hash < max(thresholds.values())) & (text_hash < label_threshold)
        )
        .select(
            text_hash.alias("draw"),
            F.substring("text", start, max_chars).alias("text"),
            "label",
        )
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
        .collect()
    )
