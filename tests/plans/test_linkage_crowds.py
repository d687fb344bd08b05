"""Test that record linkage distinguishes same-name patients without shuffling all pairs."""

import datetime
import random

from carequorum.plans.patients.linkage import probabilistic_patient_linkage
from carequorum.settings import HOT_KEY_ROWS
from carequorum.sources.tables import PATIENTS_SCHEMA
from tests.support import (
    assert_same_table,
    create_delivery_df,
    create_df,
    properties,
    count_shuffled_rows,
)

NUM_PATIENTS = 800


def create_same_name_patients(spark):
    # Synthetic data: each full name is shared by 40 patients.
    rng = random.Random(0)
    given_names = ["Ada", "Humphrey", "Isolde", "Casimir"]
    family_names = [
        "Quillfeather",
        "Marshbanks",
        "Thornquist",
        "Oakhollow",
        "Vintergale",
    ]
    patients = [
        (
            n,
            f"{given_names[n % 4]} {family_names[n % 5]}",
            f"{n} Elm St Town{rng.randrange(3)}",
            str(datetime.date(1960, 1, 1) + datetime.timedelta(rng.randrange(2000))),
        )
        for n in range(NUM_PATIENTS)
    ]
    lines = (
        f"{n},{name},{address if n % 3 else 'Flat ' + address},{birth_date}"
        for n, name, address, birth_date in patients
    )
    return create_delivery_df(spark, "2024-01-01", 1, *lines), create_df(
        spark, PATIENTS_SCHEMA, patients
    )


def test_shuffle_size_does_not_scale_with_same_name_pairs(spark):
    tables = create_same_name_patients(spark)
    assert (
        NUM_PATIENTS
        < count_shuffled_rows(lambda: probabilistic_patient_linkage(*tables))
        < 40 * NUM_PATIENTS
    )


def test_linkage_is_unchanged_by_hot_key_threshold_and_task_size(spark):
    tables = create_same_name_patients(spark)
    expected = probabilistic_patient_linkage(*tables).toArrow()
    assert expected.num_rows >= NUM_PATIENTS
    with properties(spark, {HOT_KEY_ROWS.key: 30, "spark.carequorum.taskRows": 1000}):
        assert_same_table(probabilistic_patient_linkage(*tables), expected)
