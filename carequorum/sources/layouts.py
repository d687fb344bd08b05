"""Layouts and line validation rules for the three raw files.

Files have no header. Lines are split on every comma, with no quote handling or trimming.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, size, substring_index, when
from pyspark.sql.types import IntegralType, StructType

from carequorum.functions.dates import is_readable_date
from carequorum.functions.numbers import is_digits, to_integer
from carequorum.operators.fields import (
    apply_schema,
    field,
    filter_field_count,
    filter_numeric_key,
    split_fields,
)
from carequorum.operators.periods import filter_year, with_date_parts
from carequorum.operators.rows import OnError, validate_rows, with_columns_once
from carequorum.sources import tables


@dataclass(frozen=True)
class FileLayout:
    """Schema and parsing rules for a raw file.

    ``is_cleaned`` enables a pre-filter for files known to contain malformed lines: those with the
    wrong field count, or with anything but digits in the first field, are dropped even with
    ``on_error="fail"``.
    """

    name: str
    schema: StructType
    date_column: str | None = None
    date_prefix: str | None = None
    is_cleaned: bool = False

    def parse(self, lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
        """Return the well-formed lines, with their typed fields added to the input columns."""
        df = split_fields(lines)
        if self.is_cleaned:
            df = filter_numeric_key(filter_field_count(df, len(self.schema)), field(0))
        df = apply_schema(df, self.schema, on_error)
        if self.date_column is None:
            return df
        message = concat(lit(f"Unreadable {self.date_column} in line: "), "line")
        return validate_rows(
            df, is_readable_date(col(self.date_column)), on_error, message
        )

    def as_written(self, column: str) -> Column:
        """Extract a field's raw string value, before casting, from a well-formed ``line``."""
        position = self.schema.names.index(column)
        return substring_index(substring_index("line", ",", position + 1), ",", -1)

    @property
    def year_column(self) -> str:
        return f"{self.date_prefix}_year"

    def with_date_parts(self, df: DataFrame) -> DataFrame:
        """Add year, month and day columns if the layout has a date column."""
        if self.date_column is None:
            return df
        return with_date_parts(df, self.date_column, self.date_prefix)

    def of_year(self, df: DataFrame, year: int) -> DataFrame:
        """Filter to records in ``year``, pruning partitions if the table is partitioned by year."""
        if self.year_column in df.columns:
            return df.filter(col(self.year_column) == year)
        return filter_year(df, self.date_column, year)

    def load(self, lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
        """Return a typed table with one row per well-formed line, including its date parts."""
        return self.with_date_parts(
            self.parse(lines, on_error).select(*self.schema.names)
        )

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``field_count``, rejection ``reason`` and ``is_stray`` flag.

        ``reason`` is null for well-formed lines. ``is_stray`` marks lines the pre-filter drops.
        """
        field_count = size("fields")
        parsed_ids = (
            to_integer(field(position))
            for position, column in enumerate(self.schema)
            if isinstance(column.dataType, IntegralType)
        )
        has_bad_id = reduce(or_, (parsed_id.isNull() for parsed_id in parsed_ids))
        if self.is_cleaned:
            has_bad_count = field_count != len(self.schema)
            fails_prefilter = has_bad_count | ~is_digits(field(0))
        else:
            has_bad_count = field_count < len(self.schema)
            fails_prefilter = lit(False)

        reason = (
            when(col("line") == "", "blank")
            .when(has_bad_count, "field_count")
            .when(fails_prefilter | has_bad_id, "bad_id")
        )
        if self.date_column is not None:
            date = field(self.schema.names.index(self.date_column))
            reason = reason.when(~is_readable_date(date), "bad_date")
        validation_columns = {
            "field_count": field_count,
            "reason": reason,
            "is_stray": fails_prefilter,
        }
        return with_columns_once(split_fields(lines), validation_columns).drop("fields")


PATIENT_FILE = FileLayout(
    "patients", tables.PATIENTS_SCHEMA, "date_of_birth", "birth", is_cleaned=True
)
PRESCRIPTION_FILE = FileLayout("prescriptions", tables.PRESCRIPTIONS_SCHEMA)
DIAGNOSIS_FILE = FileLayout("diagnoses", tables.DIAGNOSES_SCHEMA, "diag_date", "diag")

FILE_LAYOUTS = (PATIENT_FILE, PRESCRIPTION_FILE, DIAGNOSIS_FILE)
