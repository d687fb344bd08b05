"""Diagnosis aggregations by day, month and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    substr,
    when,
    zeroifnull,
)

from carequorum.functions.dates import (
    is_readable_date,
    year_month,
    year_number,
    year_text,
)
from carequorum.operators.counting import count_by, with_group_total
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.sources.storage import write_table

# Each HLL sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_dated_cases(diagnoses: DataFrame) -> DataFrame:
    """Keep rows with a non-null diagnosis and a valid date, adding the parsed date as ``day``."""
    return filter_valid_dates(diagnoses.filter(isnotnull("diagnosis")), "diag_date")


def daily_counts(diagnoses: DataFrame) -> DataFrame:
    """Count diagnoses per raw date string, skipping unreadable dates. Supports streaming input."""
    date = col("diag_date")
    counts = count_by(
        diagnoses.filter(is_readable_date(date)), ["diag_date"], "diagnosis_count"
    )
    return counts.select(date, year_number(date).alias("diag_year"), "diagnosis_count")


def daily_diagnosis_ranking(diagnoses: DataFrame) -> DataFrame:
    """Return each date's count, and its share and rank within the year.

    Ties are broken by date string in ascending order.
    """
    counts = with_group_total(daily_counts(diagnoses), ["diag_year"], "diagnosis_count")
    rank_window = Window.partitionBy("diag_year").orderBy(
        desc("diagnosis_count"), "diag_date"
    )
    return counts.withColumns(
        {
            "year_share": col("diagnosis_count") / col("total"),
            "rank_in_year": row_number().over(rank_window),
        }
    ).drop("total")


def diagnosis_calendar_rollup(diagnoses: DataFrame) -> DataFrame:
    """Roll up case and distinct patient counts per diagnosis by month, year and ``all`` time.

    Monthly and yearly rows also include the case count for the same period of the prior year.
    """
    cases = filter_dated_cases(diagnoses).withColumn(
        "month", year_month(col("diag_date"))
    )
    patient_months = apply_per_key(
        cases, find_hot_keys(diagnoses, ["patient_id"]), _with_previous_month
    )

    # Count each patient only in their first month of a period, so distinct counts are additive.
    month = col("month")
    previous_month = col("previous_month")
    first_in_period_flags = [
        (month, lit(True)),
        (year_text(month), ~equal_null(year_text(month), year_text(previous_month))),
        (lit("all"), previous_month.isNull()),
    ]
    periods = (
        struct(period.alias("period"), count_if(is_first).alias("patients"))
        for period, is_first in first_in_period_flags
    )
    totals = (
        patient_months.groupBy("diagnosis", "month")
        .agg(F.sum("n").alias("n"), array(*periods).alias("periods"))
        .select("diagnosis", "n", inline("periods"))
        .groupBy("diagnosis", "period")
        .agg(
            F.sum("n").alias("diagnosis_count"),
            F.sum("patients").alias("patient_count"),
        )
    )
    is_calendar_period = col("period") != "all"
    year = substr("period", lit(1), lit(4))
    month_suffix = substr("period", lit(5))
    prior_year_window = (
        Window.partitionBy("diagnosis", month_suffix)
        .orderBy(when(is_calendar_period, year.cast("int")))
        .rangeBetween(-1, -1)
    )
    prior_year_count = zeroifnull(F.sum("diagnosis_count").over(prior_year_window))
    return totals.withColumn(
        "prior_year_count", when(is_calendar_period, prior_year_count)
    )


def _with_previous_month(cases: DataFrame) -> DataFrame:
    """Count rows as ``n`` per patient, diagnosis and month, adding the previous month with rows."""
    partition_keys = ["patient_id", "diagnosis"]
    previous_month = lag("month").over(
        Window.partitionBy(*partition_keys).orderBy("month")
    )
    return count_by(cases, [*partition_keys, "month"]).withColumn(
        "previous_month", previous_month
    )


def build_monthly_patient_sketches(diagnoses: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of patient IDs per diagnosis and month."""
    monthly_groups = filter_dated_cases(diagnoses).groupBy(
        "diagnosis", year_month(col("diag_date")).alias("year_month")
    )
    return monthly_groups.agg(
        count("*").alias("diagnosis_count"),
        hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("patients"),
    )


def estimate_distinct_patients(summaries: DataFrame) -> DataFrame:
    """Estimate the distinct patient count per diagnosis, by month and by year."""
    month = col("year_month")
    return (
        summaries.withColumn("period", explode(array(month, year_text(month))))
        .groupBy("diagnosis", "period")
        .agg(
            F.sum("diagnosis_count").alias("diagnosis_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
        )
    )


def approx_patient_reach(diagnoses: DataFrame, output_dir: str) -> DataFrame:
    """Write the monthly sketches and estimate distinct patients per period from them alone."""
    return estimate_distinct_patients(
        write_table(build_monthly_patient_sketches(diagnoses), output_dir)
    )
