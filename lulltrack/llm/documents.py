"""Helpers for keying and measuring documents, and for joining computed results back to them."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Replaces a null ``doc_id`` in intermediate tables.
NULL_ID_SENTINEL = 2**63 - 1

_SMALL_INPUT_BYTES_PER_CORE = 4 * 2**20


def document_keys(*extra_cols: Column | str) -> dict[str, Column]:
    """Return two non-null numeric key columns that identify a document and its duplicates.

    ``doc`` orders documents by id. ``tag`` hashes the id, the text and any ``extra_cols`` to
    distinguish rows with the same id, and also serves as a deterministic random value.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return {"doc": doc_key, "tag": F.xxhash64(doc_key, "text", *extra_cols)}


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def restore_doc_id(key_col: str = "doc") -> Column:
    """Convert the ``doc`` key from ``document_keys`` back to the nullable ``doc_id``."""
    return F.nullif(F.col(key_col), F.lit(NULL_ID_SENTINEL))


def text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_results(
    docs: DataFrame,
    keys: dict[str, Column],
    results: DataFrame,
    number_repeats: bool = False,
) -> tuple[DataFrame, str]:
    """Left-join ``results`` to ``docs`` as one struct column; return the DataFrame and its name.

    ``keys`` maps each join key of ``results`` to the expression that computes it from a document.
    Added column names never collide with those of ``docs``. With ``number_repeats``, a ``repeat``
    field numbers the rows of each key from 0. All rows of a key go to a single task, so use
    ``repeats.join_with_duplicate_index`` if the number of rows per key is unbounded.
    """
    key_aliases = {key: unique_column_name(docs, f"_{key}") for key in keys}
    result_col = unique_column_name(docs, "_found")
    nested_results = results.select(
        *[F.col(key).alias(name) for key, name in key_aliases.items()],
        F.struct(*[name for name in results.columns if name not in keys]).alias(
            result_col
        ),
    )
    join_keys = list(key_aliases.values())
    joined = docs.withColumns({key_aliases[key]: keys[key] for key in keys}).join(
        nested_results, join_keys, "left"
    )
    if number_repeats:
        duplicate_index = (
            F.row_number()
            .over(Window.partitionBy(*join_keys).orderBy(join_keys[0]))
            .cast("bigint")
            - 1
        )
        joined = joined.withColumn(
            result_col, F.col(result_col).withField("repeat", duplicate_index)
        )
    return joined.drop(*join_keys), result_col


def expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    struct_col = unique_column_name(docs, "_fields")
    docs = docs.withColumn(struct_col, struct)
    fields = docs.schema[struct_col].dataType.names
    return docs.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def apply_arrow_udf(
    func: Callable[..., Any], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` row by row, transferring the values to Python in Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [func(*[value.as_py() for value in row]) for row in zip(*arrays)]
        return pa.array(results, arrow_type)

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for every filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small batch input, which may be a single split, across all cores."""
    if docs.isStreaming:
        return docs
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        docs.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else docs
    )
