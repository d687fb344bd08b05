"""Date part extraction and date filters for string, date and timestamp columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lit, make_date, month, when
from pyspark.sql.types import StringType

from carequorum.functions import dates


def _is_string_column(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, StringType)


def with_date_parts(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_year``, ``_month`` and ``_day``, which are null for unparseable strings.

    Existing date part columns are preserved, so filters on them are still pushed down to the scan.
    """
    date = F.col(col)
    if _is_string_column(df, col):
        is_parseable = dates.is_readable_date(date)
        parts = [when(is_parseable, part) for part in dates.date_parts(date)]
    else:
        parts = [F.year(date), month(date), dayofmonth(date)]
    named_parts = zip((f"{prefix}_year", f"{prefix}_month", f"{prefix}_day"), parts)
    return df.select(
        "*", *(part.alias(name) for name, part in named_parts if name not in df.columns)
    )


def with_year_month(df: DataFrame, col: str, drop_undated: bool = False) -> DataFrame:
    """Add ``year_month``. Rows with no parseable date get null, or are dropped if requested."""
    date = F.col(col)
    if _is_string_column(df, col):
        has_date = dates.is_readable_date(date)
        year_month = dates.year_month(date)
    else:
        has_date = date.isNotNull()
        year_month = dates.format_year_month(date)
    if drop_undated:
        return df.filter(has_date).withColumn("year_month", year_month)
    return df.withColumn("year_month", when(has_date, year_month))


def filter_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Keep the rows dated in ``year``, using a filter that supports predicate pushdown."""
    date = F.col(col)
    if _is_string_column(df, col):
        return df.filter(dates.is_in_year(date, year))
    start, end = (make_date(lit(y), lit(1), lit(1)) for y in (year, year + 1))
    return df.filter((date >= start) & (date < end))


def filter_valid_dates(df: DataFrame, col: str, day_col: str = "day") -> DataFrame:
    """Keep the rows where ``col`` is a valid date string and add the parsed date as ``day_col``."""
    date = F.col(col)
    return df.filter(dates.is_real_date(date)).withColumn(
        day_col, date.try_cast("date")
    )
