"""Task count must scale with table size so that rows per task stay bounded."""

import datetime
import random

import pytest

from carequorum.catalog import JOBS, get_reference_sql
from carequorum.settings import HOT_KEY_ROWS
from tests.support import (
    assert_same_table,
    before_each_write,
    properties,
    get_max_rows_per_task,
    run_sql,
    write_data_dir,
)

NUM_VISITS = 8000
TASK_ROWS = 1500
SMALL_TASKS_CONF = {
    "spark.carequorum.taskRows": TASK_ROWS,
    HOT_KEY_ROWS.key: 300,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
JOB_NAMES = [
    "epidemic_rolling_windows",
    "medicine_side_effect_signals",
    "treatment_consensus",
    "epidemic_medicine_demand",
    "prescription_day_medicine_counts",
    "patient_care_episodes",
    "largest_prescriptions_per_month",
    "polypharmacy_patients",
    "epidemic_months_cleaned",
    "missing_diagnosis_suggestions",
    "diagnosis_from_medicines",
    "epidemic_months_by_town",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # These records are synthetic. Doctor 0 and prescription 0 are hot keys.
    rng = random.Random(0)
    diagnoses = [
        (
            rng.randrange(2000),
            rng.randrange(1000) if n % 10 else 0,
            str(datetime.date(2024, 11, 20) + datetime.timedelta(rng.randrange(70))),
            rng.choice(["Flu"] * 7 + ["Gout", "Mumps", "Asthma", ""]),
            n if n % 13 else 0,
        )
        for n in range(NUM_VISITS)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("visits"),
        diagnoses=diagnoses,
        prescriptions=[
            (n, rng.randrange(40), None) for n in range(NUM_VISITS) for _ in range(3)
        ],
        patients=[(n, None, f"1 Elm St Town{n % 7}", None) for n in range(2000)],
    )


@pytest.mark.parametrize("name", JOB_NAMES)
def test_rows_per_task_are_bounded_and_results_unchanged(spark, data_dir, name):
    job, max_task_rows = JOBS[name], []

    def collect_and_record_task_size(df):
        arrow_table = df.toArrow()
        max_task_rows.append(get_max_rows_per_task(df))
        return arrow_table

    with properties(spark, SMALL_TASKS_CONF), before_each_write(
        collect_and_record_task_size
    ):
        result = collect_and_record_task_size(job(spark, data_dir))
    sql = get_reference_sql(job)
    expected = run_sql(data_dir, sql) if sql else job(spark, data_dir).toArrow()
    assert expected.num_rows > 0
    assert_same_table(result, expected)
    assert 0 < max(max_task_rows) < 1.5 * TASK_ROWS
