"""Parsing and validation of integers stored as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

_DIGITS_PATTERN = r"\A[0-9]+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_digits(text: Column) -> Column:
    """Check whether the string is non-empty and contains only ASCII digits."""
    return text.rlike(_DIGITS_PATTERN)


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer, or null on invalid input or overflow.

    A plain cast is too lenient because it accepts surrounding whitespace.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
