"""Convert records and text lines to events.

An event has a key (``id``), an event time (``event_ms``) and, where needed, an arrival time
(``arrived_ms``). These functions only project and filter, so they work on both streaming and
batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lulltrack.functions import text
from lulltrack.functions.clock import as_column, epoch_ms


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise ``ValueError`` listing every ``schema`` column that is missing or mistyped in ``df``."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(schema):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise ValueError("; ".join(errors))


def to_keyed_events(
    records: DataFrame,
    key: Column | str,
    event_time: Column | str,
    arrival_time: Column | str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one event per record with a non-null key and timestamps. The key is cast to string."""
    time_columns = (
        {"event_ms": event_time}
        if arrival_time is None
        else {"event_ms": event_time, "arrived_ms": arrival_time}
    )
    for required_column in (key, *time_columns.values()):
        records = records.filter(as_column(required_column).isNotNull())
    return records.select(
        as_column(key).cast("string").alias("id"),
        *[
            epoch_ms(records, column).alias(name)
            for name, column in time_columns.items()
        ],
        *keep,
    )


def to_events_or_placeholders(
    records: DataFrame,
    key: Column | str,
    event_time: Column | str,
    arrival_time: Column | str,
) -> DataFrame:
    """Like ``to_keyed_events``, but keep invalid records with only their arrival time."""
    is_event = F.isnotnull(key) & F.isnotnull(event_time) & F.isnotnull(arrival_time)
    return records.select(
        F.when(is_event, as_column(key).cast("string")).alias("id"),
        F.when(is_event, epoch_ms(records, event_time)).alias("event_ms"),
        epoch_ms(records, arrival_time).alias("arrived_ms"),
    )


def to_word_events(
    lines: DataFrame, keep: Sequence[str] = (), *, keep_wordless: bool = False
) -> DataFrame:
    """Explode each ``line`` into one event per word at ``arrived_at``; ``word_no`` is 1-based.

    Lines with null text or arrival time are dropped. With ``keep_wordless``, a blank line produces
    one placeholder row with a null id, which advances the job's clock without counting as an event.
    """
    explode = F.posexplode_outer if keep_wordless else F.posexplode
    valid_lines = lines.filter(
        F.col("line").isNotNull() & F.col("arrived_at").isNotNull()
    )
    return valid_lines.select(
        explode(text.words("line")).alias("position", "id"),
        epoch_ms(lines, "arrived_at").alias("arrived_ms"),
        *keep,
    ).select(
        "id",
        F.col("arrived_ms").alias("event_ms"),
        "arrived_ms",
        (F.col("position") + 1).alias("word_no"),
        *keep,
    )


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode each block's ``payload`` into one row per line; ``line_no`` is 1-based per block."""
    return blocks.select(
        "block_id",
        F.posexplode(text.lines("payload")).alias("position", "line"),
        epoch_ms(blocks, "arrived_at").alias("arrived_ms"),
    ).select("block_id", (F.col("position") + 1).alias("line_no"), "line", "arrived_ms")


def line_status() -> Column:
    """Return a line's validation status: 'null_line', 'null_time', 'blank' or 'ok'."""
    return (
        F.when(F.col("line").isNull(), "null_line")
        .when(F.col("arrived_at").isNull(), "null_time")
        .when(text.is_blank("line"), "blank")
        .otherwise("ok")
    )


def is_on_time(lateness_ms: int) -> Column:
    """Return whether an event's arrival delay is between 0 and ``lateness_ms``, inclusive."""
    return (F.col("arrived_ms") - F.col("event_ms")).between(0, lateness_ms)
