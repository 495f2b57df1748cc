"""Time conversions and calendar parts, all in UTC (see ``tesserae.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_second(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to the second (floor of ms / 1000)."""
    ms = _col(c)
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def event_date(c: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(F.timestamp_millis(_col(c)))


def parse_yyyymmdd(c: Column | str, strict: bool = False) -> Column:
    """A compact ``yyyyMMdd`` number or text read as midnight UTC.

    Values that are not eight digits naming a real calendar date give NULL; with
    ``strict`` they raise instead, as a hard parse would.
    """
    text = _col(c).cast("string")
    well_formed = text.rlike("^[0-9]{8}$")
    if strict:
        return F.when(text.isNotNull(), F.to_timestamp(text, "yyyyMMdd"))
    return F.when(well_formed, F.try_to_timestamp(text, F.lit("yyyyMMdd")))


def weekday_sunday0(c: Column | str) -> Column:
    """Weekday numbered 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def weekday_monday0(c: Column | str) -> Column:
    """Weekday numbered 0 for Monday through 6 for Sunday."""
    return F.weekday(_col(c)).cast("int")


def calendar_parts(c: Column | str, hour: bool = True) -> list[Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp.

    The ISO week is paired with the calendar year, so 2018-12-31 is week 1 of 2018.
    """
    ts = _col(c)
    parts = []
    if hour:
        parts.append(F.hour(ts).cast("int").alias("hour"))
    parts += [
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
    ]
    return parts
