"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
GRAINS = ("hour", "day", "week", "month")


def slot(ts: Column, interval_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing `ts`, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / interval_seconds)


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(ts, DAY).cast("int"))


def format_iso_date(date: Column) -> Column:
    """Format a date as ISO 8601. Null becomes an empty string so it can still be listed."""
    return F.coalesce(date.cast("string"), F.lit(""))


def utc_week(ts: Column) -> Column:
    """Return the start date (Monday) of the UTC week containing `ts`."""
    return F.trunc(utc_date(ts), "week")


def period_start(ts: Column, grain: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day, week or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if grain == "hour":
        return F.timestamp_seconds(slot(ts, HOUR) * HOUR)
    start_date = utc_date(ts) if grain == "day" else F.trunc(utc_date(ts), grain)
    return F.timestamp_seconds(F.unix_date(start_date).cast("long") * DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def format_iso(ts: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with no offset. Microseconds are omitted if zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    second_of_day = F.pmod(F.unix_seconds(ts), F.lit(DAY))
    time_parts = [
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit("T"),
        F.concat_ws(":", *[_zero_pad(part, 2) for part in time_parts]),
        F.when(micros == 0, "").otherwise(F.concat(F.lit("."), _zero_pad(micros, 6))),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp (UTC by default), or null if invalid.

    The format is validated first because a plain cast also accepts strings like "2026" or "12:30".
    """
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"T\d\d:\d\d:\d\d(\.\d+)?"
    text = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-]|\z)", "$1:00")
    with_offset = (
        F.when(
            text.rlike(rf"^{date_pattern}{time_pattern}(Z|[+-]\d\d(:?\d\d)?)\z"), text
        )
        .when(
            text.rlike(rf"^{date_pattern}{time_pattern}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"^{date_pattern}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
