"""Tests for the shuffle size of the histogram exports. All records are synthetic."""

import pytest

from carequorum.catalog import JOBS, get_reference_sql
from carequorum.settings import HOT_KEY_ROWS, TASK_ROWS
from tests.support import (
    assert_same_table,
    before_each_write,
    properties,
    get_max_rows_per_task,
    run_sql,
    count_shuffled_rows,
    write_data_dir,
)

JOB_NAMES = ["month_nested_histograms", "doctor_month_histograms"]
VISITS = [
    (1, doctor, f"2024-0{month}-01", f"Diagnosis {number}", None)
    for doctor in range(300)
    for month in (1, 2)
    for number in range(5)
]
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    HOT_KEY_ROWS.key: 100,
}


@pytest.mark.parametrize("name", JOB_NAMES)
@pytest.mark.parametrize("repeats", [0, 5000])
def test_shuffles_rows_once_and_preaggregates_hot_keys(spark, tmp_path, name, repeats):
    job = JOBS[name]
    data_dir = write_data_dir(tmp_path, diagnoses=VISITS + VISITS[:1] * repeats)
    with properties(spark, NO_COALESCE_CONF):
        assert_same_table(
            job(spark, data_dir), run_sql(data_dir, get_reference_sql(job))
        )
        assert count_shuffled_rows(lambda: job(spark, data_dir)) < 1.1 * len(VISITS)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_task_count_scales_with_row_count(spark, tmp_path, name):
    max_task_rows = []

    def record_max_task_rows(df):
        df.toArrow()
        max_task_rows.append(get_max_rows_per_task(df))

    with properties(spark, {TASK_ROWS.key: 200}), before_each_write(
        record_max_task_rows
    ):
        JOBS[name](spark, write_data_dir(tmp_path, diagnoses=VISITS))
    assert 0 < max(max_task_rows) < 1.5 * 200
