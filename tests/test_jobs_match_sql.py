"""Compare each job's output row by row with its reference SQL, where one exists.

The edge-case ("awkward") dataset uses the plans intended for large, skewed tables; the others use
the default plans. The physical plans of each job's result and all of its writes are also checked.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from carequorum.catalog import JOBS, get_reference_sql
from carequorum.sources.storage import materialize
from tests.support import (
    LOW_THRESHOLDS_CONF,
    assert_same_table,
    before_each_write,
    properties,
    run_sql,
    find_unscalable_operators,
)

# Streaming queries inherit their session's config, so this key maps any write to its test case.
TEST_CASE_KEY = "spark.carequorum.test.case"

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def folders(small_data, awkward_data, empty_data):
    return {"ordinary": small_data, "awkward": awkward_data, "empty": empty_data}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a mapping from each test case to a future of its result and plan violations.

    Jobs run concurrently because small jobs spend most of their time waiting.
    """
    violations = defaultdict(list)
    sampled_inputs = set()
    original_sample = type(spark.range(0)).sample

    def check_plan(df):
        violations[
            df.sparkSession.conf.get(TEST_CASE_KEY, None)
        ] += find_unscalable_operators(df)

    def track_sample(df, *args, **kwargs):
        """Flag jobs that sample the same table twice for hot keys, except under low thresholds."""
        case = df.sparkSession.conf.get(TEST_CASE_KEY)
        files = tuple(df.inputFiles())
        if (
            (case, files) in sampled_inputs
            and case.endswith("ordinary")
            and "/part-" not in str(files)
        ):
            violations[case].append(f"second probe of {files}")
        sampled_inputs.add((case, files))
        return original_sample(df, *args, **kwargs)

    def run_job(name, records):
        session = spark.newSession()
        case = f"{name} {records}"
        with properties(
            session,
            {
                TEST_CASE_KEY: case,
                **(LOW_THRESHOLDS_CONF if records == "awkward" else {}),
            },
        ):
            result_df = JOBS[name](session, folders[records])
            check_plan(result_df)
            return result_df.toArrow(), violations[case]

    cases = [item for item in request.session.items if "runs" in item.fixturenames]
    # Run streaming jobs serially because PySpark's streaming callback setup is not thread-safe.
    batch_pool = ThreadPoolExecutor(4)
    streaming_pool = ThreadPoolExecutor(1)
    futures = {}
    with before_each_write(check_plan), mock.patch.object(
        type(spark.range(0)), "sample", track_sample
    ):
        for case in (item.callspec.params for item in cases):
            pool = streaming_pool if case["name"].startswith("stream_") else batch_pool
            futures[case["name"], case["records"]] = pool.submit(run_job, **case)
        yield futures
        for pool in (batch_pool, streaming_pool):
            pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("records", ["ordinary", "awkward", "empty"])
def test_job_output_matches_reference_sql(runs, folders, name, records):
    expected = run_sql(folders[records], get_reference_sql(JOBS[name]))
    assert expected.num_rows > 0 or records == "empty"
    actual, violations = runs[name, records].result()
    assert_same_table(actual, expected)
    assert not violations


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("records", ["empty"])
def test_approximate_and_ml_jobs_return_no_rows_for_empty_input(runs, name, records):
    actual, _ = runs[name, records].result()
    assert actual.num_rows == 0


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("records", ["awkward"])
def test_approximate_and_ml_jobs_have_scalable_plans(runs, name, records):
    _, violations = runs[name, records].result()
    assert not violations


def test_detects_cross_join_in_materialized_table(spark):
    violations = []
    with before_each_write(lambda df: violations.extend(find_unscalable_operators(df))):
        result_df = materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert violations and not find_unscalable_operators(result_df)
