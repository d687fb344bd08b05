"""Evaluate the models on held-out rows and check for leakage of future data."""

import datetime
import math
import random
import string
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat_ws, greatest, lit, substring, when

from carequorum.plans.doctors.case_mix import doctor_case_mix_clusters
from carequorum.plans.doctors.forecast import doctor_volume_forecast
from carequorum.plans.epidemics.early_warning import epidemic_early_warning
from carequorum.plans.medicines.indications import (
    SHARE_UNITS,
    diagnosis_from_medicines,
    missing_diagnosis_suggestions,
)
from carequorum.plans.patients.linkage import probabilistic_patient_linkage
from carequorum.plans.patients.return_risk import return_visit_risk
from carequorum.sources.layouts import PATIENT_FILE
from carequorum.sources.tables import PATIENTS_SCHEMA, read_table, read_tables
from tests.support import (
    read_diagnoses_with_valid_dates,
    create_delivery_df,
    create_diagnoses_df,
    create_df,
    to_sorted_rows,
    read_table_rows,
)

NEW_YEAR = datetime.date(2025, 1, 1)


@pytest.fixture(params=["ordinary", "awkward"])
def records(request):
    """Return a data directory and whether it has enough signal to evaluate model accuracy."""
    if request.param == "ordinary":
        return request.getfixturevalue("medium_data"), True
    request.getfixturevalue("large_scale_plans")
    return request.getfixturevalue("awkward_data"), False


def test_diagnosis_from_medicines(spark, records):
    data_dir, has_signal = records
    ids_with_medicines = {
        row[0]
        for row in read_table_rows(data_dir, "prescriptions")
        if row[1] is not None
    }
    examples = {}
    for _, _, day, diagnosis, rx_id in read_diagnoses_with_valid_dates(data_dir):
        if diagnosis is not None and rx_id in ids_with_medicines:
            examples[rx_id] = min(
                (day, diagnosis), examples.get(rx_id, (day, diagnosis))
            )
    train_label_counts = Counter(
        label for day, label in examples.values() if day < NEW_YEAR
    )

    diagnoses, prescriptions = read_tables(
        spark, data_dir, "diagnoses", "prescriptions"
    )
    predictions = to_sorted_rows(diagnosis_from_medicines(diagnoses, prescriptions))
    test_labels = sorted(
        (rx_id, label) for rx_id, (day, label) in examples.items() if day >= NEW_YEAR
    )
    assert [row[:2] for row in predictions] == test_labels
    assert all(predicted in train_label_counts for _, _, predicted in predictions)
    if has_signal:
        assert (
            np.mean([actual == predicted for _, actual, predicted in predictions]) > 0.6
        )
        masked_label = when(col("diag_date") >= "2025", substring("diagnosis", 1, 0))
        masked_df = diagnoses.withColumn(
            "diagnosis", masked_label.otherwise(col("diagnosis"))
        )
        masked_predictions = to_sorted_rows(
            diagnosis_from_medicines(masked_df, prescriptions)
        )
        assert [row[2] for row in masked_predictions] == [row[2] for row in predictions]


def test_unseen_medicines_fall_back_to_most_frequent_diagnosis_or_null(spark):
    train_rows = [
        (1, 1, "2024-01-01", label, rx_id)
        for rx_id, label in enumerate(["Flu", "Flu", "Cold"])
    ]
    test_rows = [(1, 1, "2025-01-01", "Gout", 3), (1, 1, "2025-01-01", "Gout", 4)]
    prescriptions = create_df(
        spark, "prescription_id long, medicine_id long", enumerate([7, 7, 8, 8, 9])
    )
    predictions = to_sorted_rows(
        diagnosis_from_medicines(
            create_diagnoses_df(spark, *train_rows, *test_rows), prescriptions
        )
    )
    assert predictions == [(3, "Gout", "Cold"), (4, "Gout", "Flu")]
    untrained_predictions = to_sorted_rows(
        diagnosis_from_medicines(create_diagnoses_df(spark, *test_rows), prescriptions)
    )
    assert untrained_predictions == [(3, "Gout", None), (4, "Gout", None)]


def test_diagnosis_votes_match_brute_force(spark, either_plan):
    # Medicine 0 is uniformly distributed over 200 diagnoses. The others are each skewed towards a few.
    rng = random.Random(0)
    train_examples = [
        (f"D{n % 200}", {0, n % 200 // 7 + 1, rng.randint(1, 40)}) for n in range(2000)
    ]
    test_examples = [
        ("?", set(rng.sample(range(45), rng.randint(1, 6)))) for _ in range(300)
    ]
    test_examples.append(("?", {0}))
    counts_by_medicine = defaultdict(Counter)
    for label, medicines in train_examples:
        for medicine in medicines:
            counts_by_medicine[medicine][label] += 1
    expected = {}
    for rx_id, (_, medicines) in enumerate(test_examples, len(train_examples)):
        votes = Counter()
        for counts in (counts_by_medicine[medicine] for medicine in medicines):
            for label, n in counts.items():
                votes[label] += math.ceil(n / counts.total() * SHARE_UNITS)
        if votes:
            top_label = min(votes, key=lambda label: (-votes[label], label))
            expected[rx_id] = top_label, votes[top_label] / len(medicines) / SHARE_UNITS

    indexed_examples = list(enumerate(train_examples + test_examples))
    diagnosis_rows = [
        (1, 1, f"{2024 + (label == '?')}-01-01", label, n)
        for n, (label, _) in indexed_examples
    ]
    diagnoses = create_diagnoses_df(spark, *diagnosis_rows)
    prescription_rows = [
        (n, medicine)
        for n, (_, medicines) in indexed_examples
        for medicine in medicines
    ]
    prescriptions = create_df(
        spark, "prescription_id long, medicine_id long", prescription_rows
    )
    predictions = to_sorted_rows(diagnosis_from_medicines(diagnoses, prescriptions))
    assert all(
        label == expected.get(rx_id, ["D0"])[0] for rx_id, _, label in predictions
    )
    suggestions = to_sorted_rows(
        missing_diagnosis_suggestions(diagnoses.replace("?", ""), prescriptions)
    )
    assert {rx_id: (label, share) for rx_id, _, label, share in suggestions} == expected


def test_suggestions_recover_masked_diagnoses(spark, medium_data):
    diagnoses, prescriptions = read_tables(
        spark, medium_data, "diagnoses", "prescriptions"
    )
    masked_label = when(~col("diag_date").endswith("-15"), col("diagnosis"))
    suggestions_df = missing_diagnosis_suggestions(
        diagnoses.withColumn("diagnosis", masked_label), prescriptions
    )
    ground_truth = {
        (row[4], row[3]) for row in read_table_rows(medium_data, "diagnoses")
    }
    outcomes = [
        (share, (rx_id, label) in ground_truth)
        for rx_id, _, label, share in to_sorted_rows(suggestions_df)
    ]
    correct = [is_correct for _, is_correct in sorted(outcomes)]
    assert len(correct) > 500
    assert np.mean(correct[len(correct) // 2 :]) > np.mean(correct) > 0.5


def test_suggestions_cover_only_missing_diagnoses_with_known_medicines(
    spark, either_plan
):
    labelled = [("Flu", 1), ("Flu", 2), ("Cold", 3), (None, 3)]
    unlabelled = [(None, 4), (" ", 4), ("", 5), (None, 6), (None, None)]
    diagnoses = create_diagnoses_df(
        spark, *((1, 1, "2024-01-01", *example) for example in labelled + unlabelled)
    )
    prescription_rows = [
        (1, 7),
        (2, 8),
        (3, 8),
        (4, 7),
        (4, 7),
        (4, 8),
        (4, 9),
        (4, None),
        (5, 9),
    ]
    prescriptions = create_df(
        spark, "prescription_id long, medicine_id long", prescription_rows
    )
    assert to_sorted_rows(missing_diagnosis_suggestions(diagnoses, prescriptions)) == [
        (4, 2, "Flu", 0.5)
    ]


def test_case_mix_clusters(spark, records):
    data_dir, has_signal = records
    diagnoses = read_table(spark, data_dir, "diagnoses")
    diagnoses_pdf = diagnoses.select("doctor_id", "diagnosis").dropna().toPandas()
    counts = pd.crosstab(diagnoses_pdf.doctor_id, diagnoses_pdf.diagnosis)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    assignments = to_sorted_rows(doctor_case_mix_clusters(diagnoses))
    doctors, case_counts, clusters, distances = map(list, zip(*assignments))
    assert (doctors, case_counts) == (list(counts.index), list(counts.sum(axis=1)))
    assert set(clusters) <= set(range(8))
    centroid_offsets = profiles - profiles.groupby(np.array(clusters)).transform("mean")
    assert distances == pytest.approx(
        np.linalg.norm(centroid_offsets, axis=1), abs=1e-9
    )
    if has_signal:
        assert (
            np.square(distances).sum()
            < 0.5 * np.square(profiles - profiles.mean()).values.sum()
        )
        assert (
            to_sorted_rows(doctor_case_mix_clusters(diagnoses.repartition(3)))
            == assignments
        )


def test_volume_forecast(spark, records):
    data_dir, has_signal = records
    daily_counts = Counter(
        row[1:3]
        for row in read_diagnoses_with_valid_dates(data_dir)
        if row[1] is not None
    )
    prior_year_counts = Counter(
        doctor for doctor, day in daily_counts.elements() if day.year == 2024
    )
    forecast_dates = [
        NEW_YEAR + datetime.timedelta(days=offset) for offset in range(90)
    ]

    diagnoses = read_table(spark, data_dir, "diagnoses")
    predictions = to_sorted_rows(doctor_volume_forecast(diagnoses))
    expected = [
        (*key, daily_counts[key])
        for key in product(sorted(prior_year_counts), forecast_dates)
    ]
    assert [row[:3] for row in predictions] == expected
    assert all(0 <= row[3] < math.inf for row in predictions)
    if has_signal:
        squared_error = sum((n - predicted) ** 2 for _, _, n, predicted in predictions)
        assert squared_error < 0.9 * sum(
            (n - prior_year_counts[doctor] / 366) ** 2
            for doctor, _, n, _ in predictions
        )
        cutoff_predictions = to_sorted_rows(
            doctor_volume_forecast(diagnoses.where("diag_date < '2025'"))
        )
        assert [row[3] for row in cutoff_predictions] == pytest.approx(
            [row[3] for row in predictions]
        )


def test_return_risk(spark, records):
    data_dir, has_signal = records
    visits = {
        (patient, day)
        for patient, _, day, _, _ in read_diagnoses_with_valid_dates(data_dir)
    }
    return_window = [datetime.timedelta(days=offset) for offset in range(1, 31)]
    expected = sorted(
        (patient, day, any((patient, day + gap) in visits for gap in return_window))
        for patient, day in visits
        if NEW_YEAR <= day <= datetime.date(2025, 5, 31)
    )

    diagnoses, patients = read_tables(spark, data_dir, "diagnoses", "patients")
    predictions = to_sorted_rows(return_visit_risk(diagnoses, patients))
    assert [row[:3] for row in predictions] == expected
    assert all(0 <= row[3] <= 1 for row in predictions)
    if has_signal:
        positive_scores, negative_scores = (
            [row[3] for row in predictions if row[2] is label]
            for label in (True, False)
        )
        assert np.greater.outer(positive_scores, negative_scores).mean() > 0.65
        cutoff_predictions = to_sorted_rows(
            return_visit_risk(diagnoses.where("diag_date <= '2025-01-06'"), patients)
        )
        expected_scores = [
            row[3] for row in predictions if row[1] <= datetime.date(2025, 1, 6)
        ]
        assert [row[3] for row in cutoff_predictions] == pytest.approx(expected_scores)


def test_early_warning(spark, records):
    data_dir, has_signal = records
    diagnoses = read_table(spark, data_dir, "diagnoses")
    predictions = epidemic_early_warning(diagnoses).orderBy("year_month").collect()
    assert [row.year_month for row in predictions] == sorted(
        {
            day.isoformat()[:7]
            for _, doctor, day, diagnosis, _ in read_diagnoses_with_valid_dates(
                data_dir
            )
            if day.year >= 2024 and day.day <= 10 and None not in (doctor, diagnosis)
        }
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    if has_signal:
        predicted_labels = [
            row.diagnosis if row.warning else None for row in predictions
        ]
        num_correct = sum(
            label == row.actual_diagnosis
            for label, row in zip(predicted_labels, predictions)
        )
        assert num_correct > max(
            0.75 * len(predictions),
            sum(row.actual_diagnosis is None for row in predictions),
        )
        cutoff_predictions_df = epidemic_early_warning(
            diagnoses.where("diag_date <= '2024-10-10'")
        )
        assert to_sorted_rows(
            cutoff_predictions_df.select("year_month", "diagnosis", "probability")
        ) == [
            (row.year_month, row.diagnosis, pytest.approx(row.probability))
            for row in predictions[:10]
        ]


def test_linkage_matches_patients_without_comparing_ids(spark, records):
    data_dir, has_signal = records
    lines_df, patients = read_tables(spark, data_dir, "patient_lines", "patients")
    links = probabilistic_patient_linkage(lines_df, patients).collect()
    assert len({row[:2] for row in links}) == len(links)
    assert all(0.1 <= row.match_probability <= 1 for row in links)
    if has_signal:
        delivered_ids = {
            row.patient_id for row in PATIENT_FILE.parse(lines_df).collect()
        }
        known_ids = delivered_ids & {
            row[0] for row in read_table_rows(data_dir, "patients")
        }
        likely_matches = [row[:2] for row in links if row.match_probability > 0.5]
        same_id_count = sum(a == b for a, b in likely_matches)
        assert same_id_count > 0.93 * len(known_ids)
        # The remaining matches include patients who really do have multiple IDs.
        assert same_id_count > 0.8 * len(likely_matches)


def test_linkage_tolerates_one_changed_field_but_rejects_birth_date_only_match(
    spark, medium_data
):
    # These patients are synthetic.
    stored_df = create_df(
        spark,
        PATIENTS_SCHEMA,
        [(1, "Ada Quillfeather", "1 Elm St Northwick", "1961-03-14")],
    )
    delivery_df = create_delivery_df(
        spark,
        "2024-01-01",
        -9,
        "2,ADA QUILLFEATHER,9 Oak St Southby,1961-3-14",
        "3,Ada Marshbanks,1 Elm St Northwick,1961-03-14",
        "4,Ada Quillfeather,1 Elm St Northwick,1961-03-15",
        "5,Ada Thornquist,7 Fir St Westholm,1988-11-02",
        "6,Humphrey Marshbanks,7 Fir St Westholm,1961-03-14",
    )
    lines_df, patients = read_tables(spark, medium_data, "patient_lines", "patients")
    links = probabilistic_patient_linkage(
        lines_df.union(delivery_df), patients.union(stored_df)
    )
    likely_matches = links.where("stored_patient_id = 1 AND match_probability > 0.5")
    assert to_sorted_rows(likely_matches.select("delivered_patient_id")) == [
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("holders", [101, 10_000])
def test_linkage_finds_match_when_many_patients_share_first_name_and_birth_date(
    spark, medium_data, holders
):
    # These patients are synthetic.
    rng, birth_date = random.Random(0), "1961-03-14"
    surnames = (
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(holders)
    )
    non_matching_rows = [
        (-n, f"Ada {surname}", f"{n} Ash St Northwick", birth_date)
        for n, surname in enumerate(surnames)
    ]
    stored_df = create_df(
        spark,
        PATIENTS_SCHEMA,
        [(1, "Ada Quillfeather", "1 Elm St Northwick", birth_date), *non_matching_rows],
    )
    delivery_df = create_delivery_df(
        spark, "2024-01-01", -9, f"2,Ada Quillfether,9 Oak St Northwick,{birth_date}"
    )
    lines_df, patients = read_tables(spark, medium_data, "patient_lines", "patients")
    links = probabilistic_patient_linkage(
        lines_df.union(delivery_df), patients.union(stored_df)
    )
    (link,) = links.where("delivered_patient_id = 2").collect()
    assert link.stored_patient_id == 1 and link.match_probability > 0.9


def test_linkage_deduplicates_records_and_ignores_placeholder_values(spark, small_data):
    # These records are synthetic.
    duplicated_id = 10**15
    range_df = spark.range(duplicated_id - 30_000, duplicated_id + 30_000)
    patient_ids_df = range_df.select(
        greatest("id", lit(duplicated_id)).alias("patient_id")
    )
    name_col = when(col("patient_id") == duplicated_id, "Ada Quillfeather").otherwise(
        "Not Known"
    )
    stored_df = patient_ids_df.select(
        "patient_id", name_col, lit("No Abode"), lit("1900-01-01")
    )
    stored_df = stored_df.toDF(*PATIENTS_SCHEMA.names)
    delivery_df = stored_df.select(concat_ws(",", *PATIENTS_SCHEMA.names))

    lines_df, patients = read_tables(spark, small_data, "patient_lines", "patients")
    lines_df = lines_df.select("line").union(delivery_df)
    patients = patients.union(stored_df)
    links = probabilistic_patient_linkage(lines_df, patients).where(
        col("stored_patient_id") >= duplicated_id
    )
    assert [row[:2] for row in links.collect()] == [(duplicated_id, duplicated_id)]
