"""Arithmetic on epoch milliseconds. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType, TimestampType

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_ms(rows: DataFrame, time: Column | str) -> Column:
    """A time of ``rows`` in epoch milliseconds, rounded down.

    A timestamp without a zone is read as UTC, and a bigint is taken to be milliseconds already.
    """
    time = as_column(time)
    kind = rows.select(time).schema[0].dataType
    if isinstance(kind, TimestampType):
        return F.unix_millis(time)
    if isinstance(kind, TimestampNTZType):
        since_epoch = time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return F.floor(since_epoch.cast("decimal(20, 6)") * SECOND_MS).cast("bigint")
    if isinstance(kind, LongType):
        return time
    raise TypeError(
        f"a time must be a timestamp or a bigint, not {kind.simpleString()}"
    )


def period_index(time_ms: Column | str, width_ms: int) -> Column:
    """The number of the period of ``width_ms`` that holds a time; negative before 1970."""
    return F.floor(as_column(time_ms) / width_ms)


def period_start(time_ms: Column | str, width_ms: int) -> Column:
    """The first millisecond of the period of ``width_ms`` that holds a time."""
    return period_index(time_ms, width_ms) * width_ms


def utc_date(time_ms: Column | str) -> Column:
    return F.date_from_unix_date(period_index(time_ms, DAY_MS).cast("int"))


def to_epoch_ms(moment: datetime | date) -> int:
    """A Python moment in epoch milliseconds. A date means its midnight, and no zone means UTC."""
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return (moment - EPOCH) // timedelta(milliseconds=1)


def epoch_day_to_date(number: int) -> date:
    """The UTC date of a ``period`` of a day's width."""
    return EPOCH.date() + timedelta(days=number)


def interval(length_ms: int) -> str:
    """A length of time in the form that triggers, windows and watermarks take."""
    return f"{length_ms} milliseconds"
