"""Parse delimited text in the ``line`` column into a ``fields`` array, then into typed columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, isnotnull, lit, size, split
from pyspark.sql.types import IntegralType, StructType

from carequorum.functions.numbers import is_digits, to_integer
from carequorum.operators.rows import OnError, validate_rows, with_columns_once


def field(position: int) -> Column:
    """Return the field at a zero-based position, or null if it is out of range."""
    return get("fields", position)


def split_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Split each line on ``sep``, preserving empty fields, whitespace and quotes."""
    pattern = "".join(char if char.isalnum() else f"\\{char}" for char in sep)
    return with_columns_once(lines, {"fields": split("line", pattern, -1)})


def filter_field_count(df: DataFrame, num_fields: int) -> DataFrame:
    """Keep the rows that have exactly ``num_fields`` fields."""
    return df.filter(size("fields") == num_fields)


def filter_numeric_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep the rows whose key contains only ASCII digits."""
    return df.filter(is_digits(key))


def apply_schema(
    df: DataFrame, schema: StructType, on_error: OnError = "fail"
) -> DataFrame:
    """Replace ``fields`` with one named, typed column per field of ``schema``.

    Extra fields are ignored. Rows with a missing field or a failed cast are invalid and are
    handled according to ``on_error``.
    """
    typed_cols = {
        column.name: (
            to_integer(field(position), column.dataType)
            if isinstance(column.dataType, IntegralType)
            else field(position).try_cast(column.dataType)
        )
        for position, column in enumerate(schema)
    }
    is_valid = reduce(and_, (isnotnull(name) for name in typed_cols))
    message = concat(
        lit(f"Fields do not fit {schema.simpleString()}: "),
        col("fields").cast("string"),
    )
    return validate_rows(
        with_columns_once(df, typed_cols), is_valid, on_error, message
    ).drop("fields")
