"""Timestamp parsing and arithmetic. Always uses UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SECONDS = r"\A\d{1,10}(\.\d{1,6})?\z"
DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(\.\d{1,6})?\z"

# JSON and CSV options that preserve microsecond precision.
TEXT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC rather than local time."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def hours_before(dt: datetime, hours: float) -> Column:
    """Return a timestamp literal for the given number of hours before `dt`."""
    return timestamp_literal(dt - timedelta(hours=hours))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a date and time as UTC. Return null for other formats or invalid timestamps."""
    return F.when(
        text.rlike(DATE_AND_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def node_time(text: Column) -> Column:
    """Parse a timestamp in any format that nodes write: epoch seconds or a UTC date and time.

    Date-only values, non-UTC offsets and padded values return null rather than a guess.
    """
    micros = (text.try_cast("decimal(16, 6)") * 1_000_000).cast("bigint")
    without_tz = F.replace(F.replace(text, F.lit("Z")), F.lit("+00:00"))
    from_epoch = F.when(text.rlike(EPOCH_SECONDS), F.timestamp_micros(micros))
    return F.when(text.contains(":"), parse_utc_timestamp(without_tz)).otherwise(
        from_epoch
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def clock_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries crossed between two timestamps."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    epoch_seconds = F.unix_seconds(time)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(time), F.lit(86_400)) / 3600).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def hour_label(time: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:00' in UTC."""
    hour = F.lpad(hour_of_day(time).cast("string"), 2, "0")
    return F.concat(utc_date(time).cast("string"), F.lit(" "), hour, F.lit(":00"))
