"""Compare outbreak clustering and referral ranking with brute-force pairwise implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from carequorum.plans.diagnoses.jobs import outbreak_case_clusters
from carequorum.plans.doctors.jobs import doctor_referral_rank
from tests import brute_force
from tests.support import (
    read_diagnoses_with_valid_dates,
    to_sorted_rows,
    write_data_dir,
)


def expected_clusters(data_dir):
    cases_by_diagnosis = defaultdict(set)
    for patient, doctor, day, diagnosis, _ in read_diagnoses_with_valid_dates(data_dir):
        if doctor is not None and diagnosis is not None:
            cases_by_diagnosis[diagnosis].add((day, doctor, patient))
    clusters = []
    for diagnosis, cases in cases_by_diagnosis.items():
        edges = [
            (a, b)
            for a, b in combinations(cases, 2)
            if abs((a[0] - b[0]).days) <= 7 and (a[1] == b[1] or a[2] == b[2])
        ]
        for cluster in brute_force.components(cases, edges):
            days, doctors, patients = map(set, zip(*cluster))
            counts = (len(cluster), len(patients), len(doctors))
            if len(patients) >= 3:
                clusters.append((diagnosis, *min(cluster)[:2], max(days), *counts))
    assert clusters
    return sorted(clusters)


def expected_referrals(data_dir):
    visits = defaultdict(lambda: defaultdict(set))
    for patient, doctor, day, _, _ in read_diagnoses_with_valid_dates(data_dir):
        if doctor is not None:
            visits[patient][day].add(doctor)
    edge_weights = Counter(
        (src, dst)
        for doctors_by_day in visits.values()
        for prev_day, next_day in pairwise(sorted(doctors_by_day))
        if (next_day - prev_day).days <= 30
        for src, dst in product(doctors_by_day[prev_day], doctors_by_day[next_day])
        if src != dst
    )
    doctors = {
        doctor
        for doctors_by_day in visits.values()
        for doctor_ids in doctors_by_day.values()
        for doctor in doctor_ids
    }
    return [
        (
            doctor,
            sum(weight for (src, _), weight in edge_weights.items() if src == doctor),
            sum(weight for (_, dst), weight in edge_weights.items() if dst == doctor),
            pytest.approx(score, abs=1e-8),
        )
        for doctor, score in sorted(
            brute_force.page_rank(doctors, edge_weights).items()
        )
    ]


def test_clusters_match_brute_force(spark, small_data):
    assert to_sorted_rows(
        outbreak_case_clusters(spark, small_data)
    ) == expected_clusters(small_data)


def test_clusters_match_brute_force_on_edge_cases(
    spark, awkward_data, large_scale_plans
):
    assert to_sorted_rows(
        outbreak_case_clusters(spark, awkward_data)
    ) == expected_clusters(awkward_data)


def test_referrals_match_brute_force(spark, small_data):
    assert to_sorted_rows(
        doctor_referral_rank(spark, small_data)
    ) == expected_referrals(small_data)


def test_referrals_match_brute_force_on_edge_cases(
    spark, awkward_data, large_scale_plans
):
    assert to_sorted_rows(
        doctor_referral_rank(spark, awkward_data)
    ) == expected_referrals(awkward_data)


def test_referrals_handle_placeholder_patient_with_many_doctors_per_day(
    spark, tmp_path
):
    doctors_by_day = {
        1: range(0, 30),
        2: range(20, 45),
        3: range(25, 70),
        4: [3],
        5: range(60, 80),
    }
    rows = [
        (0, doctor, f"2024-01-0{day}", None, None)
        for day, doctors in doctors_by_day.items()
        for doctor in doctors
    ]
    data_dir = write_data_dir(
        tmp_path, diagnoses=[*rows, (1, 99, "2024-01-01", None, None)]
    )
    assert to_sorted_rows(doctor_referral_rank(spark, data_dir)) == expected_referrals(
        data_dir
    )
