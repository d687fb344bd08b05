import pytest
from pyspark.sql.functions import col

from carequorum.operators.periods import filter_year, with_date_parts, with_year_month
from carequorum.sources.storage import materialize
from tests.support import create_df, get_physical_plan, properties, to_sorted_rows

DAYS = [("2023-12-31",), ("2024-01-01",), ("2024-12-31",), ("2025-01-01",), (None,)]


@pytest.fixture(params=["string", "date", "timestamp", "timestamp_ntz"])
def days(request, spark):
    return create_df(spark, "on string", DAYS).withColumn(
        "on", col("on").cast(request.param)
    )


def test_periods_are_consistent_across_date_types(days):
    periods_df = with_year_month(
        with_date_parts(filter_year(days, "on", 2024), "on", "at"), "on"
    )
    assert to_sorted_rows(periods_df.drop("on")) == [
        (2024, 1, 1, "2024-01"),
        (2024, 12, 31, "2024-12"),
    ]


def test_null_dates_are_kept_unless_drop_undated_is_set(days):
    assert with_year_month(days, "on").count() == 5
    assert with_year_month(days, "on", drop_undated=True).count() == 4


def test_year_filter_is_pushed_down_to_scan(spark, days):
    with properties(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pushed_filters = get_physical_plan(
            filter_year(materialize(days), "on", 2024)
        ).split("PushedFilters")[1]
    assert (
        "StringStartsWith(on,2024-)" in pushed_filters
        or "GreaterThanOrEqual(on," in pushed_filters
    )
