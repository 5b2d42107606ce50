"""Cross-document line deduplication for boilerplate such as menus and licence notices. JVM only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.llm.documents import (
    join_results,
    document_keys,
    alias_columns,
    unique_column_name,
)
from lulltrack.llm.steps import materialize

_WHITESPACE = " \t\n\v\f\r"


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 2, min_length: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove lines shared across documents from ``text``, and add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds; null or empty text counts as one empty line. Lines are normalized
    by trimming ASCII whitespace and lowercasing A-Z, then compared by a 128-bit hash. A line is
    shared if it has at least ``min_length`` code points after normalization and occurs under at
    least ``min_docs`` distinct ids. With ``keep_first``, the smallest id keeps all its occurrences.

    Duplicates within a document, or across rows with the same id, do not make a line shared. If no
    lines are dropped, the text is unchanged, even if null; if all are dropped, it becomes empty.
    """
    keys = document_keys()
    line_hashes = materialize(_hash_lines(docs, keys, min_length), "lines")
    shared_lines = (
        line_hashes.groupBy("low", "high")
        .agg(F.count_distinct("doc").alias("holders"), F.min("doc").alias("first"))
        .filter(F.col("holders") >= min_docs)
    )
    # Materialize so the size is known: Spark broadcasts this side if small, else splits skewed keys.
    dropped_lines = line_hashes.join(
        materialize(shared_lines, "shared-lines"), ["low", "high"]
    )
    if keep_first:
        dropped_lines = dropped_lines.filter(F.col("doc") != F.col("first"))
    dropped_by_doc = dropped_lines.groupBy(*keys).agg(
        F.collect_set("place").alias("places")
    )

    joined, result_col = join_results(docs, keys, dropped_by_doc)
    lines_col = unique_column_name(joined, "_lines")
    dropped_indices = F.col(result_col)["places"]
    num_lines = F.size(lines_col)
    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), num_lines - 1), dropped_indices),
        lambda i: F.col(lines_col)[i],
    )
    return (
        joined.withColumn(lines_col, _lines())
        .withColumns(
            {
                "text": F.when(dropped_indices.isNull(), F.col("text")).otherwise(
                    F.array_join(kept_lines, "\n")
                ),
                "n_lines": num_lines.cast("bigint"),
                "n_dropped": F.zeroifnull(F.array_size(dropped_indices)).cast("bigint"),
            }
        )
        .drop(result_col, lines_col)
    )


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame, keys: dict[str, Column], min_length: int) -> DataFrame:
    lines = docs.select(*alias_columns(keys), "text").select(
        *keys, F.posexplode(_lines()).alias("place", "line")
    )
    line = F.col("line")
    # For ASCII-only lines, ``lower`` is equivalent to ``translate`` and many times faster.
    lowercased = F.when(
        F.octet_length(line) == F.length(line), F.lower(line)
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return (
        lines.withColumn("line", F.btrim(line, F.lit(_WHITESPACE)))
        .filter(F.length(line) >= min_length)
        .withColumn("line", lowercased)
        .select(
            *keys,
            "place",
            F.xxhash64(line).alias("low"),
            F.xxhash64(F.lit(1), line).alias("high"),
        )
    )
