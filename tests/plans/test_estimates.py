"""Test that approximate jobs stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array_repeat, col, explode, floor, lit, sqrt, when

from carequorum.catalog import JOBS, get_reference_sql
from carequorum.plans.diagnoses.over_time import (
    build_monthly_patient_sketches,
    estimate_distinct_patients,
)
from carequorum.plans.epidemics.poll import approx_epidemic_poll
from carequorum.plans.medicines.frequent import approx_frequent_medicines
from tests.support import (
    read_diagnoses_with_valid_dates,
    parse_strict_date,
    to_sorted_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_patient_reach(spark, data_dir):
    patients = defaultdict(list)
    for patient, _, day, diagnosis, _ in read_diagnoses_with_valid_dates(data_dir):
        if diagnosis is not None:
            for prefix_length in (4, 7):
                patients[diagnosis, day.isoformat()[:prefix_length]].append(patient)
    assert to_sorted_rows(JOBS["approx_patient_reach"](spark, data_dir)) == [
        (*key, len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for key, ids in sorted(patients.items())
    ]


def test_sketches_have_bounded_size_and_deduplicate_patients(spark):
    diagnoses_df = spark.range(600_000).select(
        (col("id") % 400_000).alias("patient_id"),
        when(col("id") < 300_000, "2024-01-01")
        .otherwise("2024-02-01")
        .alias("diag_date"),
        lit("Flu").alias("diagnosis"),
    )
    sketches_df = build_monthly_patient_sketches(diagnoses_df)
    assert all(len(row.patients) < 17_000 for row in sketches_df.collect())
    estimates = dict(
        to_sorted_rows(
            estimate_distinct_patients(sketches_df).select("period", "patient_estimate")
        )
    )
    assert estimates == pytest.approx(
        {"2024": 4e5, "2024-01": 3e5, "2024-02": 3e5}, rel=0.03
    )


def assert_frequent_medicines(actual, exact_counts):
    total = exact_counts.total()
    frequent = {medicine for medicine, n in exact_counts.items() if n >= 0.005 * total}
    assert frequent <= {row[0] for row in actual}
    for medicine, estimate, total_rows in actual:
        assert exact_counts[medicine] >= 0.004 * total
        assert abs(estimate - exact_counts[medicine]) <= 0.0005 * total
        assert total_rows == total


def test_frequent_medicines(spark, data_dir):
    exact_counts = Counter(
        row[1]
        for row in read_table_rows(data_dir, "prescriptions")
        if row[1] is not None
    )
    assert_frequent_medicines(
        to_sorted_rows(JOBS["approx_frequent_medicines"](spark, data_dir)), exact_counts
    )


def test_frequent_medicines_when_cardinality_exceeds_sketch_capacity(spark):
    medicine = when(col("id") % 2 == 0, -floor(sqrt("id") / 4)).otherwise(col("id"))
    prescriptions_df = spark.range(400_000).select(medicine.alias("medicine_id"))
    exact_counts = Counter(prescriptions_df.toArrow().column(0).to_pylist())
    actual = to_sorted_rows(approx_frequent_medicines(prescriptions_df))
    assert len(actual) > 20
    assert_frequent_medicines(actual, exact_counts)


def test_age_quantiles(spark, data_dir):
    birth_dates, ages = {}, defaultdict(list)
    for patient, _, _, raw_birth_date in read_table_rows(data_dir, "patients"):
        if birth_date := parse_strict_date(raw_birth_date):
            birth_dates[patient] = min(birth_date, birth_dates.get(patient, birth_date))
    for patient, _, day, diagnosis, _ in read_diagnoses_with_valid_dates(data_dir):
        if (
            diagnosis is not None
            and patient in birth_dates
            and day >= birth_dates[patient]
        ):
            ages[diagnosis].append((day - birth_dates[patient]).days)

    actual = to_sorted_rows(JOBS["approx_age_at_diagnosis"](spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(days)) for name, days in ages.items()
    )
    for diagnosis, count, *estimates in actual:
        sorted_ages = sorted(ages[diagnosis])
        for quantile, age in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert age in sorted_ages
            assert bisect_left(sorted_ages, age) <= (quantile + 0.01) * count
            assert bisect_right(sorted_ages, age) >= (quantile - 0.01) * count


def test_poll_is_exact_when_all_doctors_are_sampled(spark, data_dir):
    winners = run_sql(data_dir, get_reference_sql(JOBS["plurality_winner"]))
    assert to_sorted_rows(JOBS["approx_epidemic_poll"](spark, data_dir)) == [
        (month, voters, voters, diagnosis, votes / voters)
        for month, diagnosis, votes, voters in to_sorted_rows(winners)
    ]


def test_poll_sample_is_not_biased_by_visit_count_or_doctor_id(spark):
    is_high_volume = col("id") < 1500
    diagnoses_df = spark.range(5000).select(
        col("id").alias("doctor_id"),
        explode(array_repeat(lit("2024-01-01"), when(is_high_volume, 20).otherwise(1))),
        when(is_high_volume, "Cold").otherwise("Flu"),
    )
    diagnoses_df = diagnoses_df.toDF("doctor_id", "diag_date", "diagnosis")
    poll = to_sorted_rows(approx_epidemic_poll(diagnoses_df))
    assert poll == [("2024-01", 5000, 200, "Flu", pytest.approx(0.7, abs=0.1))]
    assert to_sorted_rows(approx_epidemic_poll(diagnoses_df.repartition(7))) == poll
