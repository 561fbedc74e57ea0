"""Parse partial, free-form publication dates and convert ingestion timestamps to calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    raise_error,
    regexp_substr,
    try_element_at,
    try_make_timestamp_ntz,
    when,
)

from citelake.functions.text import ascii_lower, digits_to_int, is_digits

SECONDS_PER_DAY = 86_400

# Sentinel for records with no publication year.
UNKNOWN_YEAR = 1900

# English month names; three-letter abbreviations are also accepted.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def year_text(year: Column, medline_date: Column) -> Column:
    """Return ``year``, falling back to the first four consecutive digits of the free-text date."""
    return coalesce(year, regexp_substr(medline_date, lit("[0-9]{4}")))


def parse_month_name(month: Column) -> Column:
    """Map a full or three-letter month name (case-insensitive) to its number, or null if unrecognized."""
    entries = (
        f"'{key}', {n}"
        for n, name in enumerate(MONTH_NAMES, 1)
        for key in sorted({name, name[:3]})
    )
    return try_element_at(expr(f"map({', '.join(entries)})"), ascii_lower(month))


def month_number(month: Column) -> Column:
    """Parse a numeric or named month, defaulting to January."""
    return when(is_digits(month), month.try_cast("int")).otherwise(
        coalesce(parse_month_name(month), lit(1))
    )


def day_number(day: Column) -> Column:
    """Parse a numeric day, defaulting to the first of the month."""
    return when(is_digits(day), day.try_cast("int")).otherwise(1)


def publication_date(
    year: Column, month: Column, day: Column, strict: bool = False
) -> Column:
    """Build a date from three string columns, defaulting missing or unparseable months and days to 1.

    A missing year defaults to ``UNKNOWN_YEAR``. The result is null if the year is not a number from 1 to 9999
    or the date does not exist; with ``strict``, the job fails instead.
    """
    year_number = digits_to_int(coalesce(year, lit(str(UNKNOWN_YEAR))))
    zero = lit(0)
    timestamp = try_make_timestamp_ntz(
        year_number, month_number(month), day_number(day), zero, zero, zero
    )
    date = when(year_number.between(1, 9999), timestamp.cast("date"))
    if not strict:
        return date
    message = format_string(
        "Impossible publication date: year %s, month %s, day %s", year, month, day
    )
    return coalesce(date, raise_error(message))


def date_precision(year: Column, month: Column, day: Column) -> Column:
    """Classify a publication date's precision as invalid, unknown, year, month or day."""
    has_month = is_digits(month) | parse_month_name(month).isNotNull()
    return (
        when(publication_date(year, month, day).isNull(), "invalid")
        .when(year.isNull(), "unknown")
        .when(has_month & is_digits(day), "day")
        .when(has_month, "month")
        .otherwise("year")
    )


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01 UTC."""
    return floor(floor(epoch_seconds) / SECONDS_PER_DAY)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(utc_day(epoch_seconds).cast("int"))
