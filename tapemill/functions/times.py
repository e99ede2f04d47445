"""Date and timestamp helpers. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_TEXT = r"(?!0000)\d{4}-\d\d-\d\d"
BAR_TIME_TEXT = rf"\A{_DATE_TEXT} \d\d:\d\d:\d\d\z"


def parse_bar_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``, returning null if invalid."""
    return F.when(text.rlike(BAR_TIME_TEXT), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_TEXT}\z"), text.try_cast("date"))


def time_slot(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_slot(instant, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, rounded down to whole seconds."""
    return F.floor(micros_between(start, end) / MICROS_PER_SECOND)


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def minute_of_day(timestamp_ntz: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp_ntz) * 60 + F.minute(timestamp_ntz)


def at_minute(date: Column, minute: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date and a minute offset from midnight."""
    return F.timestamp_add("MINUTE", minute, date.cast("timestamp_ntz"))


def floor_to_minutes(timestamp_ntz: Column, bucket_minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` to the start of its bucket, with buckets aligned to midnight."""
    minute = minute_of_day(timestamp_ntz)
    return at_minute(timestamp_ntz.cast("date"), minute - minute % bucket_minutes)


def period_start(date: Column, period: str) -> Column:
    """Truncate a date to the start of its day, week (Monday), month or year."""
    return date if period == "day" else F.trunc(date, period)


def format_wall_clock(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = timestamp_ntz.cast("string")
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with offset +00:00, omitting microseconds if zero."""
    utc_timestamp = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    text = F.replace(
        F.translate(format_wall_clock(utc_timestamp), " ", "T"), F.lit(".000000")
    )
    return F.concat(text, F.lit("+00:00"))
