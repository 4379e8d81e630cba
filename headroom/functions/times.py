"""Parsing, formatting and truncation of timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``to_timestamp`` use the session time zone and shift timestamps
that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_dt_interval,
    overlay,
    pmod,
    replace,
    substring,
    substring_index,
    to_date,
    trunc,
    when,
)

from headroom.functions.reuse import built_once
from headroom.functions.text import ColumnOrName, as_column, matches, strip_text
from headroom.market import UTC_OFFSET

# The cast rejects all invalid timestamps, but slowly, so these patterns filter out most of them first.
_YEAR = r"(?!0000)\d{4}"
_ONE_TO_TWELVE = "(?:0?[1-9]|1[0-2])"
_MINUTES_OR_SECONDS = r":[0-5]\d"
_ISO_DATE = rf"{_YEAR}-(?:0[1-9]|1[0-2])-[0-3]\d"
_ISO_TIME = rf"(?:[01]\d|2[0-3]){_MINUTES_OR_SECONDS}{_MINUTES_OR_SECONDS}"
_ISO = rf"{_ISO_DATE}(?:[ T]{_ISO_TIME}(?:\.\d+)?)?"
_TIME_12H = f"{_ONE_TO_TWELVE}{_MINUTES_OR_SECONDS}{_MINUTES_OR_SECONDS} [AP]M"
_TIME_24H = rf"(?:[01]?\d|2[0-3]){_MINUTES_OR_SECONDS}"
_MONTH_FIRST = rf"{_ONE_TO_TWELVE}/[0-3]?\d/{_YEAR}(?: {_TIME_12H}| {_TIME_24H})?"
_FORMATTED_LENGTH = len("yyyy-MM-dd HH:mm:ss")


@built_once
def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. A timezone-aware ``timestamp`` is converted to UTC first."""
    naive = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp and timestamp.tzinfo
        else timestamp
    )
    return lit(naive and naive.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    """Create a date literal. Unlike ``lit``, this supports any year and types ``None`` as a date."""
    return lit(day and day.isoformat()).cast("date")


def interval_literal(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


@built_once
def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp with second precision; return null for unsupported formats or invalid values.

    Each value may be ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` after a space or ``T``, or
    ``M/d/yyyy`` with an optional ``H:mm`` or ``h:mm:ss AM``. Surrounding whitespace is ignored.
    """
    text = strip_text(text)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_and_time = substring_index(substring_index(text, "/", -1), " ", 2)
    year_first = overlay(year_and_time, concat(lit("-"), month_and_day), 5, 0)
    is_month_first = text.contains("/") & matches(text, _MONTH_FIRST)
    iso = when(is_month_first, year_first).when(
        matches(text, _ISO), substring(text, 1, _FORMATTED_LENGTH)
    )
    is_hour_twelve = text.endswith("M") & text.contains(" 12:")
    half_day_offset = text.endswith("PM").cast("int") - is_hour_twelve.cast("int")
    return (
        iso.try_cast("timestamp_ntz")
        + interval_literal(timedelta(hours=12)) * half_day_offset
    )


def extract_date_text(text: ColumnOrName) -> Column:
    """Extract the date substring. For any input ``parse_timestamp`` accepts, it parses to the same date."""
    return substring_index(substring(strip_text(text), 1, len("yyyy-MM-dd")), " ", 1)


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def parse_formatted_timestamp(text: ColumnOrName) -> Column:
    """Parse the output of ``format_timestamp``; return null for any other format."""
    return when(
        matches(text, f"{_ISO_DATE} {_ISO_TIME}"),
        as_column(text).try_cast("timestamp_ntz"),
    )


def to_market_time(utc_time: ColumnOrName, offset: timedelta = UTC_OFFSET) -> Column:
    """Convert a UTC timestamp to market local time."""
    return as_column(utc_time) + interval_literal(offset)


def elapsed_seconds(time: ColumnOrName, since: datetime = datetime.min) -> Column:
    """Return the number of whole seconds from ``since`` to a timestamp."""
    return (as_column(time) - timestamp_literal(since)).cast("long")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(time) - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(19,6)"
    )
    return (seconds * 1_000_000).cast("long")


@built_once
def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``, which must be a whole number of seconds."""
    seconds = elapsed_seconds(time)
    floored_seconds = seconds - pmod(seconds, lit(int(step.total_seconds())))
    return timestamp_literal(datetime.min) + floored_seconds.cast("interval second")


def truncate_to_seconds(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the second."""
    return floor_time(time, timedelta(seconds=1))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_time(time, timedelta(hours=1))


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp's date."""
    return trunc(to_date(time), "week")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_date(time), "month")
