"""Parsing and validation of dates stored as strings.

A *readable* date starts with three 32-bit integers separated by ``-``. It need not be a valid
calendar date: ``2024-2-5``, ``2024-13-45`` and ``2024-01-05-b`` are all readable.

A *real* date is a valid Gregorian date in the years 1 to 9999, in strict ``yyyy-MM-dd`` format.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    get,
    lit,
    octet_length,
    pmod,
    split,
    substring_index,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

_PARSEABLE_DATE_PATTERN = r"\A\+?[0-9]+-\+?[0-9]+-\+?[0-9]+(?:-|\z)"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MIN_OVERFLOW_LENGTH = len("2147483648-1-1")
_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def year_text(text: Column) -> Column:
    """Extract the raw year substring from a readable date."""
    return substring_index(text, "-", 1)


def year_month(text: Column) -> Column:
    """Extract the raw year-month prefix of a readable date; ``2024-2`` differs from ``2024-02``."""
    return substring_index(text, "-", 2)


def year_number(text: Column) -> Column:
    """Extract the year of a readable date as an integer."""
    return year_text(text).try_cast("int")


def date_parts(text: Column) -> tuple[Column, Column, Column]:
    """Split a readable date into integer year, month and day columns."""
    parts = split(text, "-")
    return tuple(get(parts, position).try_cast("int") for position in range(3))


def is_readable_date(text: Column) -> Column:
    """Check whether the string starts with three 32-bit integers separated by ``-``."""
    year, month, day = date_parts(text)
    too_short_to_overflow = octet_length(text) < _MIN_OVERFLOW_LENGTH
    parts_fit_int32 = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return text.rlike(_PARSEABLE_DATE_PATTERN) & (
        too_short_to_overflow | parts_fit_int32
    )


def year_prefixes(year: int) -> tuple[str, ...]:
    """Return the possible prefixes of readable dates in ``year``, for Parquet row group pruning."""
    return f"{year:d}-", "0", "+"


def is_in_year(text: Column, year: int) -> Column:
    """Check whether the string is a readable date whose year numerically equals ``year``."""
    has_year_prefix = reduce(or_, map(text.startswith, year_prefixes(year)))
    return has_year_prefix & is_readable_date(text) & (year_number(text) == year)


def is_real_date(text: Column) -> Column:
    """Check whether the string is a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def calendar_day(text: Column) -> Column:
    """Parse any readable date into a date value, or null if it is not a valid calendar date."""
    year, month, day = date_parts(text)
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")).when(
        is_readable_date(text) & year.between(1, 9999), midnight.cast("date")
    )


def format_year_month(date_col: Column) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return year_month(date_col.cast("string"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
