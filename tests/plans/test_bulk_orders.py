"""Test that frequently used prescriptions with many medicines do not cause a join explosion."""

import random

import pytest

from carequorum.catalog import JOBS, get_reference_sql
from carequorum.plans.medicines.lists import find_bulk_orders, count_medicine_rows
from carequorum.sources.tables import read_tables
from tests.support import (
    assert_same_table,
    to_sorted_rows,
    run_sql,
    count_shuffled_rows,
    write_data_dir,
)

BULK_ORDERS = {
    0: (0, 1, 2, 3, 3, 4, 5, 5, 6),
    -1: (4, 4, 5, 6, 7, 8),
    -2: (2, 2, 6, 6, 8, 9, 20),
}
PARAMETRIZE_JOBS = pytest.mark.parametrize(
    "name", ["treatment_consensus", "polypharmacy_patients"]
)


@pytest.fixture(
    scope="module", params=[[0], [0, -1, -2]], ids=["one", "three overlapping"]
)
def orders(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, orders):
    rng = random.Random(0)
    bulk_rows = [
        (order_id, medicine, None)
        for order_id in orders
        for medicine in BULK_ORDERS[order_id]
    ]
    regular_rows = [
        (order_id, rng.randrange(14), None)
        for order_id in range(1, 200)
        for _ in range(3)
    ]
    diagnoses = [
        (
            rng.randrange(60),
            rng.randrange(3),
            f"2024-0{rng.randint(1, 4)}-{rng.randint(10, 28)}",
            f"Fever {rng.randrange(70)}",
            rng.choice([rng.choice(orders), rng.randrange(200), rng.randrange(200)]),
        )
        for _ in range(600)
    ]
    directory = tmp_path_factory.mktemp("bulk")
    return write_data_dir(
        directory, diagnoses=diagnoses, prescriptions=bulk_rows + regular_rows
    )


@PARAMETRIZE_JOBS
def test_bulk_order_handling_matches_reference_sql(
    spark, data_dir, orders, large_scale_plans, name
):
    diagnoses_df, prescriptions_df = read_tables(
        spark, data_dir, "diagnoses", "prescriptions"
    )
    bulk_orders = find_bulk_orders(
        diagnoses_df, prescriptions_df, count_medicine_rows(prescriptions_df)
    )
    medicine_counts = dict(
        to_sorted_rows(bulk_orders.medicines.groupBy("prescription_id").count())
    )
    assert medicine_counts == {
        order_id: len(set(BULK_ORDERS[order_id])) for order_id in orders
    }
    expected = run_sql(data_dir, get_reference_sql(JOBS[name]))
    assert expected.num_rows > 20
    assert_same_table(JOBS[name](spark, data_dir), expected)


@PARAMETRIZE_JOBS
def test_shuffle_size_does_not_scale_with_join_fanout(spark, tmp_path, name):
    num_diagnoses, num_medicines = 3000, 300
    diagnoses = [
        (n // 2, n // 2, "2024-01-01", "Flu", n % 3) for n in range(num_diagnoses)
    ]
    prescriptions = [
        (order_id, 100 * order_id + n, None)
        for order_id in range(3)
        for n in range(num_medicines)
    ]
    input_dir = write_data_dir(
        tmp_path, diagnoses=diagnoses, prescriptions=prescriptions
    )
    assert (
        num_diagnoses
        < count_shuffled_rows(lambda: JOBS[name](spark, input_dir))
        < num_diagnoses * num_medicines / 20
    )
