"""Daily diagnosis volume forecasts per doctor."""

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    datediff,
    explode,
    get,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    zeroifnull,
)

from carequorum.operators.counting import count_by
from carequorum.operators.periods import filter_valid_dates
from carequorum.sources.storage import materialize

FIRST_DAY = datetime.date(2025, 1, 1)
LAST_DAY = datetime.date(2025, 3, 31)

# Exponential decay of the daily weights in a doctor's level, with a six-month half-life.
_DAILY_DECAY = math.pow(0.5, 1 / 182)
# The network-wide weekday distribution is a prior worth this many of a doctor's own diagnoses.
_WEEKDAY_PRIOR_ROWS = 500
# Shrinkage factor for seasonal deviations, as the history has few samples of each calendar month.
_SEASONALITY_WEIGHT = 0.7


def doctor_volume_forecast(
    diagnoses: DataFrame,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Return predicted and actual daily counts for doctors active in the preceding 12 months.

    The forecast is the product of the doctor's recent level, their day-of-week factor and the
    network-wide seasonal factor. All three are estimated from the rows before ``first_day``.
    """
    dated_rows = filter_valid_dates(
        diagnoses.filter(isnotnull("doctor_id")), "diag_date"
    )
    daily_counts = materialize(count_by(dated_rows, ["doctor_id", "day"]))
    history = daily_counts.filter(col("day") < first_day)
    weekday_share, seasonal_factor = _network_patterns(history)

    observed_count = zeroifnull(get("rows_by_weekday", F.weekday("day")))
    smoothed_count = observed_count + _WEEKDAY_PRIOR_ROWS * weekday_share
    weekday_factor = 7 * smoothed_count / (col("rows") + _WEEKDAY_PRIOR_ROWS)
    return (
        _doctor_patterns(history, seasonal_factor, first_day)
        .filter(col("last_seen") >= add_months(lit(first_day), -12))
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .select(
            "doctor_id",
            "day",
            (col("level") * weekday_factor * seasonal_factor).alias("predicted_count"),
        )
        .join(
            daily_counts.filter(col("day").between(first_day, last_day)),
            ["doctor_id", "day"],
            "left",
        )
        .select(
            "doctor_id",
            col("day").alias("forecast_date"),
            zeroifnull("n").alias("actual_count"),
            "predicted_count",
        )
    )


def _doctor_patterns(
    history: DataFrame, seasonal_factor: Column, as_of_date: datetime.date
) -> DataFrame:
    """Compute each doctor's weekday counts and deseasonalised, recency-weighted daily ``level``."""
    age_days = datediff(lit(as_of_date), "day")
    weighted_count = F.sum(
        F.pow(_DAILY_DECAY, age_days - 1) * col("n") / seasonal_factor
    )
    # Include every day since the doctor's first record, even days with no rows.
    total_weight = (1 - F.pow(_DAILY_DECAY, F.max(age_days))) / (1 - _DAILY_DECAY)
    weekday_counts = (
        F.sum(when(F.weekday("day") == weekday, col("n"))) for weekday in range(7)
    )
    return history.groupBy("doctor_id").agg(
        F.max("day").alias("last_seen"),
        F.sum("n").alias("rows"),
        array(*weekday_counts).alias("rows_by_weekday"),
        (weighted_count / total_weight).alias("level"),
    )


def _network_patterns(history: DataFrame) -> tuple[Column, Column]:
    """Return the network's weekday share and monthly seasonal factor as expressions on ``day``."""
    daily_totals = history.groupBy("day").agg(F.sum("n").alias("n"))
    # Cap at the 99th percentile so an outlier, such as a placeholder date, cannot bias the factors.
    capped_count = least("n", daily_totals.agg(percentile_approx("n", 0.99)).scalar())
    buckets = (
        daily_totals.withColumn("n", capped_count)
        .groupBy(F.month("day").alias("month"), F.weekday("day").alias("weekday"))
        .agg(F.sum("n").alias("rows"), count("*").alias("days"))
        .collect()
    )

    def compute_daily_mean(subset: list) -> float:
        return sum(bucket.rows for bucket in subset) / sum(
            bucket.days for bucket in subset
        )

    total_rows = sum(bucket.rows for bucket in buckets)
    weekday_shares = [
        (sum(b.rows for b in buckets if b.weekday == w) + 1) / (total_rows + 7)
        for w in range(7)
    ]
    seasonal_factors = []
    for month in range(1, 13):
        month_buckets = [bucket for bucket in buckets if bucket.month == month]
        deviation = (
            compute_daily_mean(month_buckets) / compute_daily_mean(buckets) - 1
            if month_buckets
            else 0.0
        )
        seasonal_factors.append(1 + _SEASONALITY_WEIGHT * deviation)
    return get(lit(weekday_shares), F.weekday("day")), get(
        lit(seasonal_factors), F.month("day") - 1
    )
