"""Map-side pre-aggregation for stateful operators that Spark does not pre-aggregate.

Spark shuffles every input row of a custom stateful function or a streaming deduplication to the
task that owns its key, and does not allow an aggregation upstream of them. Combining rows within
each input partition first reduces a hot key to at most one row per few megabytes of input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Grouping distinct rows needs several times their size in memory, in each Python worker of an
# executor.
_CHUNK_BYTES = 2 * 2**20


def combine_within_partitions(
    rows: DataFrame, by: Sequence[str], **how: str
) -> DataFrame:
    """Pre-aggregate each partition on ``by``; ``how`` maps columns to 'sum', 'min' or 'max'."""
    rows = rows.select(*by, *how)
    combine = partial(combine_batches, by=list(by), how=how)
    return rows.mapInArrow(combine, rows.schema.toNullable())


def combine_batches(
    batches: Iterator[pa.RecordBatch], by: list[str], how: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate one partition's batches in bounded memory; see ``combine_within_partitions``.

    Aggregated rows stay buffered while they are small, so a partition with few keys emits each key
    only once.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(pa.Table.from_batches([batch]))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            buffer = [combine_tables(buffer, by, how)]
            buffered_bytes = buffer[0].nbytes
            if buffered_bytes > _CHUNK_BYTES // 2:
                yield from buffer.pop().to_batches()
                buffered_bytes = 0
    if buffer:
        yield from combine_tables(buffer, by, how).to_batches()


def combine_tables(
    tables: list[pa.Table], by: list[str], how: dict[str, str]
) -> pa.Table:
    """Concatenate the tables and aggregate them to one row per ``by`` key."""
    rows = pa.concat_tables(tables, promote_options="default")
    combined = rows.group_by(by, use_threads=False).aggregate(list(how.items()))
    column_names = [*by, *[f"{name}_{function}" for name, function in how.items()]]
    return combined.select(column_names).rename_columns([*by, *how])
