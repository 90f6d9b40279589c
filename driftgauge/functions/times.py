"""Timestamp parsing and time zone conversion for data logger output.

Each timestamp has a *written day* (the date as it appears in the text), an *instant* (with its UTC
offset applied, defaulting to UTC) and a *local day* (the instant's date in a given time zone). All
expressions are independent of the session time zone.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftgauge.config import TimeFormats

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted formats: ISO 8601 with an optional offset, or a slash-separated date followed by `_TIME_OF_DAY_PATTERN`.
_YEAR_PATTERN = r"(?:19[7-9]\d|20\d\d)"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_ISO_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?{_OFFSET_PATTERN}?)?\z"
_TIME_OF_DAY_PATTERN = r"(?: \d\d?:\d\d(?::\d\d)?)?"


def _has_offset(text: Column) -> Column:
    return F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, 14, 1) == ":")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _parse_with_format(text: Column, pattern: str) -> Column:
    timestamp_utc = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp_utc), _epoch_ntz()
    )
    return F.when(F.year(timestamp_ntz).between(1970, 2099), timestamp_ntz)


def parse_timestamp_ntz(text: Column, formats: TimeFormats = TimeFormats()) -> Column:
    """Parse a trimmed string as a `timestamp_ntz`, ignoring any UTC offset; return null if invalid."""
    without_offset = F.when(
        _has_offset(text), F.left(text, F.length(text) - 6)
    ).otherwise(F.rtrim(text, F.lit("Z")))
    year_formats = {_YEAR_PATTERN: "$3"} | (
        {r"\d\d": "20$3"} if formats.short_years else {}
    )
    date_orders = ({r"1[3-9]|[23]\d": "$2-$1"} if formats.day_first_over_12 else {}) | {
        r"\d\d?": "$1-$2"
    }
    iso_text = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), without_offset)
    for (year_pattern, iso_year), (first_field_pattern, iso_month_day) in product(
        year_formats.items(), date_orders.items()
    ):
        pattern = rf"^({first_field_pattern})/(\d\d?)/({year_pattern})({_TIME_OF_DAY_PATTERN})\z"
        iso_text = iso_text.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, f"{iso_year}-{iso_month_day}$4"),
        )
    fallbacks = (_parse_with_format(text, pattern) for pattern in formats.patterns)
    return F.coalesce(iso_text.try_cast("timestamp_ntz"), *fallbacks)


def written_day(text: Column, formats: TimeFormats = TimeFormats()) -> Column:
    """Parse the date from a trimmed timestamp string without time zone conversion; return null if invalid."""
    return parse_timestamp_ntz(text, formats).cast("date")


def _ntz_to_utc(timestamp_ntz: Column) -> Column:
    return F.timestamp_seconds((timestamp_ntz - _epoch_ntz()).cast("decimal(18, 6)"))


def to_instant(text: Column, timestamp_ntz: Column) -> Column:
    """Convert a `parse_timestamp_ntz` result to an instant by applying the UTC offset in its source text."""
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = F.substring(text, -5, 2).cast("long") * 60 + F.substring(
        text, -2, 2
    ).cast("long")
    offset_seconds = F.when(
        timestamp_ntz.isNotNull() & _has_offset(text), sign * offset_minutes * 60
    ).otherwise(0)
    return F.timestamp_micros(
        F.unix_micros(_ntz_to_utc(timestamp_ntz)) - offset_seconds * MICROS_PER_SECOND
    )


def _to_local_micros(instant: Column, zone: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(instant, zone))


def local_day(instant: Column, zone: str) -> Column:
    """Return the date of an instant in the given time zone, accounting for daylight saving time."""
    return F.date_from_unix_date(
        F.floor(_to_local_micros(instant, zone) / MICROS_PER_DAY).cast("int")
    )


def local_second_of_day(instant: Column, zone: str) -> Column:
    """Return the wall-clock time of an instant in the given time zone, in whole seconds since midnight."""
    return F.floor(
        F.pmod(_to_local_micros(instant, zone), MICROS_PER_DAY) / MICROS_PER_SECOND
    )


def format_time_of_day(second_of_day: Column) -> Column:
    """Format seconds since midnight as `HH:mm:ss`."""
    hours = F.floor(second_of_day / 3_600)
    minutes = F.floor(second_of_day / 60) % 60
    return F.format_string("%02d:%02d:%02d", hours, minutes, second_of_day % 60)


def hours_in_day(day: Column, zone: str) -> Column:
    """Return the length of a local day in hours: 24, or 23 or 25 on daylight saving transitions."""

    def to_midnight_micros(date: Column) -> Column:
        return F.unix_micros(
            F.to_utc_timestamp(_ntz_to_utc(date.cast("timestamp_ntz")), zone)
        )

    return F.round(
        (to_midnight_micros(F.date_add(day, 1)) - to_midnight_micros(day))
        / MICROS_PER_HOUR
    ).cast("int")
