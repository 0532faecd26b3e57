"""Timestamp parsing and conversion, independent of the session time zone."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpress.functions.expressions import bind_once, nested_literal

_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_MIN_SEC_PATTERN = r"[0-5]\d"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = f"{_HOUR_PATTERN}:{_MIN_SEC_PATTERN}:{_MIN_SEC_PATTERN}"
_OFFSET_PATTERN = f"[+-]{_HOUR_PATTERN}:{_MIN_SEC_PATTERN}"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")

# Month and time zone abbreviations accepted in feed publication dates.
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_FEED_ZONE_OFFSETS = {
    "GMT": "+0000",
    "UTC": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "PST": "-0800",
    "PDT": "-0700",
}
_FEED_TIME_PATTERN = (
    rf"^(?:[A-Z][a-z][a-z], )?(\d\d? (?:{'|'.join(_MONTHS)}) {_YEAR_PATTERN} {_HOUR_PATTERN}:{_MIN_SEC_PATTERN}(?::{_MIN_SEC_PATTERN})? "
    rf"(?:[+-]{_HOUR_PATTERN}{_MIN_SEC_PATTERN}|{'|'.join(_FEED_ZONE_OFFSETS)}))\z"
)


def parse_day(day: dt.date | str) -> dt.date:
    """Parse a job's date argument, raising `ValueError` unless it is a valid `yyyy-MM-dd` date."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", str(day)):
        raise ValueError(f"Expected a day as yyyy-MM-dd, got {day!r}")
    return dt.date.fromisoformat(str(day))


def timestamp_ntz_literal(value: dt.datetime | str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return `end - start` in microseconds."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, rounded toward negative infinity."""
    return floor_divide(micros_between(start, end), 1_000_000)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform floor division using exact integer arithmetic."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def to_micros(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // dt.timedelta(microseconds=1)


def time_slot(timestamp: Column, width: dt.timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains `timestamp`."""
    return floor_divide(epoch_micros(timestamp), to_micros(width))


def to_instant(timestamp: Column) -> Column:
    """Interpret a `timestamp_ntz` as a UTC instant. Streaming watermarks require an instant."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal("1970-01-01") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(instant)


def parse_offset_minutes(offset: Column) -> Column:
    """Parse a `+hh`, `+hhmm` or `+hh:mm` offset into minutes east of UTC; 0 for an empty string."""
    hhmm = F.rpad(F.replace(offset, F.lit(":")), 5, "0").try_cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def to_utc(local_time: Column, offset: Column) -> Column:
    """Convert a local timestamp to UTC, given its UTC offset string."""
    return local_time - F.expr("INTERVAL 1 MINUTE") * parse_offset_minutes(offset)


def clock_time(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp; null if invalid."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def quoted_wall_clock(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss+hh:mm` as local time, dropping the offset; null if invalid."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        text.substr(1, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )


def message_time(text: Column) -> Column:
    """Parse a timestamp with optional `T` separator, fractional seconds and offset, normalizing offsets to UTC."""
    is_valid_format = text.rlike(
        rf"^{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]{_HOUR_PATTERN}(?::?{_MIN_SEC_PATTERN})?)?\z"
    )
    has_no_suffix = F.octet_length(text) == _TIMESTAMP_LENGTH
    return F.when(
        is_valid_format,
        F.when(has_no_suffix, text.try_cast("timestamp_ntz")).otherwise(
            _iso_to_utc(text)
        ),
    )


def publication_time(pub_date: Column) -> Column:
    """Parse a feed's RFC 822 or ISO 8601 publication date to UTC; null for other formats or invalid dates."""
    text = F.trim(pub_date)
    rfc822_time = bind_once(
        F.split(F.regexp_extract(text, _FEED_TIME_PATTERN, 1), " "), _feed_parts_to_utc
    )
    is_iso = text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})\z")
    return F.coalesce(rfc822_time, F.when(is_iso, _iso_to_utc(text)))


def _feed_parts_to_utc(parts: Column) -> Column:
    day, month, year, time, zone = (F.get(parts, position) for position in range(5))
    month_number = F.array_position(nested_literal(_MONTHS, "array<string>"), month)
    local_time = F.concat(
        year, F.lit("-"), month_number, F.lit("-"), day, F.lit(" "), time
    ).try_cast("timestamp_ntz")
    return to_utc(
        local_time,
        F.coalesce(
            F.try_element_at(
                nested_literal(_FEED_ZONE_OFFSETS, "map<string,string>"), zone
            ),
            zone,
        ),
    )


def _iso_to_utc(text: Column) -> Column:
    pattern = rf"^(.{{{_TIMESTAMP_LENGTH}}}[.\d]*)Z?(.*)"
    return to_utc(
        F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz"),
        F.regexp_extract(text, pattern, 2),
    )
