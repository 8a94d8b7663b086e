"""Event-time parsing, calendar parts, wire date rendering and calendar buckets.

All parts are UTC; the jobs run with the session time zone set to UTC
(see `cardflow.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire date text: year-month-day, a space or 'T', hour:minute:second, optional fraction.
# Every field but the year may be unpadded; hours are taken as written, with no AM/PM.
WIRE_DATE_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?$"
)


def parse_event_time(text: Column) -> Column:
    """Parse wire date text into a UTC timestamp; anything not a real date and time gives null.

    One pattern match validates the text, one split takes its fields apart.
    """
    trimmed = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    fields = F.split(trimmed, r"[-T :.]")

    def part(i: int) -> Column:
        return F.get(fields, i).try_cast("int")

    year, month, day, hour, minute, second = (part(i) for i in range(6))
    fraction = F.coalesce(F.get(fields, 6), F.lit(""))
    micros = F.rpad(fraction, 6, "0").try_cast("long")
    minute_start = F.try_make_timestamp(
        year, month, day, hour, minute, F.lit(0).cast("decimal(8,6)"), F.lit("UTC")
    )
    in_range = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        trimmed.rlike(WIRE_DATE_PATTERN) & in_range,
        F.timestamp_micros(F.unix_micros(minute_start) + second * F.lit(1_000_000) + micros),
    )


def event_time_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day of month, hour (0-23) and minute of a timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
    }


def clock_parts_12h(ts: Column) -> dict[str, Column]:
    """The legacy stamp: calendar parts with a 12-hour clock hour (0-11) and whole seconds."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts) % 12,
        "minute": F.minute(ts),
        "second": F.second(ts),
    }


def format_wire_date_12h(ts: Column) -> Column:
    """Legacy wire text: padded date, unpadded 12-hour clock with no AM/PM ('2026-03-05 3:4:5')."""
    return F.date_format(ts, "yyyy-MM-dd h:m:s")


def format_wire_date_24h(ts: Column) -> Column:
    """Fully padded 24-hour wire text ('2026-03-05 15:04:05')."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


# Calendar bucket grain codes and the unit each one names.
BUCKET_GRAINS = {"m": "minute", "H": "hour", "D": "day", "M": "month", "Y": "year"}


def bucket_start(ts: Column, grain: str) -> Column:
    """Start of the calendar bucket holding ts at the given grain code (case-sensitive)."""
    return F.date_trunc(BUCKET_GRAINS[grain], ts)


def bucket_end(start: Column, grain: str) -> Column:
    """Exclusive end of a bucket: its start plus one calendar unit."""
    return F.timestamp_add(BUCKET_GRAINS[grain].upper(), F.lit(1), start)


def bucket_column(ts: Column, grain: str) -> Column:
    """Struct (grain, bucket_start, bucket_end) for one grain code."""
    start = bucket_start(ts, grain)
    return F.struct(
        F.lit(grain).alias("grain"),
        start.alias("bucket_start"),
        bucket_end(start, grain).alias("bucket_end"),
    )
