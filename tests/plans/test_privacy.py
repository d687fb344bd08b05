"""Test pseudonymization, small-group suppression and atomic purges. All secrets are dummy values."""

import hmac
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col

from carequorum.plans.privacy import jobs, retention
from carequorum.plans.privacy.research import pseudonym, research_release
from carequorum.sources.tables import PATIENTS_SCHEMA, STORED_TABLES
from tests.support import (
    Stopped,
    create_diagnoses_df,
    create_df,
    to_sorted_rows,
    read_table_rows,
)


def expected_pseudonym(patient_id, secret):
    return hmac.new(secret.encode(), str(patient_id).encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", ["k", "schlüssel" * 20])
def test_pseudonym_is_hmac_of_id(spark, secret):
    result_df = spark.range(-1, 2).select("id", pseudonym(col("id"), secret))
    assert to_sorted_rows(result_df) == [
        (n, expected_pseudonym(n, secret)) for n in (-1, 0, 1)
    ]


def test_release_suppresses_town_or_drops_rows_for_small_groups(spark, either_plan):
    demographics = (
        [("1 Elm St Ash", "1985-01-01", (1980, "ash"))] * 5
        + [(" Birch ", "1989-1-1", (1980, None))] * 4
        + [(None, "1980-13-45", (1980, None))]
        + [("Ash", "1990-01-01", None)] * 4
        + [(" ", "unknown", (None, None))] * 4
    )
    patient_rows = [
        (n, "", address, birth_date)
        for n, (address, birth_date, _) in enumerate(demographics)
    ]
    # Patient 0 is duplicated, 18 is unregistered, and 19 would bring its group to five but has no valid diagnosis row.
    patient_rows += [(0, "", "Zed", "1999-01-01"), (19, "", "Ash", "1990-01-01")]
    expected_groups = [group for *_, group in demographics] + [(None, None)]
    cases = [(n, "Flu") for n in range(19)] + [(n, "Gout") for n in (0, 0, 1, 2, 3, 10)]
    diagnosis_rows = [(n, 1, "2024-02-03", diagnosis, None) for n, diagnosis in cases]
    diagnosis_rows += [
        (19, 1, "2024-2-3", "Flu", None),
        (19, 1, "2024-02-03", None, None),
    ]

    release_df = research_release(
        create_df(spark, PATIENTS_SCHEMA, patient_rows),
        create_diagnoses_df(spark, *diagnosis_rows),
        "k",
    )
    assert Counter(to_sorted_rows(release_df)) == Counter(
        (
            expected_pseudonym(n, "k"),
            *expected_groups[n],
            "2024-02",
            diagnosis if diagnosis == "Flu" else None,
        )
        for n, diagnosis in cases
        if expected_groups[n]
    )


def test_releases_without_secret_cannot_be_linked(spark, small_data):
    first_df, second_df = (
        jobs.research_release(spark, small_data).select("pseudonym") for _ in "12"
    )
    assert first_df.count() == second_df.count() > 0
    assert first_df.intersect(second_df).isEmpty()


def test_purge_publishes_atomically_and_row_counts_reconcile(
    spark, small_data, tmp_path
):
    output_dir = str(tmp_path)
    with mock.patch.object(
        retention, "create_marker", side_effect=Stopped
    ), pytest.raises(Stopped):
        jobs.retention_purge(spark, small_data, output_dir)
    assert retention.published_folder(spark, output_dir) is None

    deleted_counts = defaultdict(dict)
    for table, record_id, row_count in to_sorted_rows(
        jobs.retention_purge(spark, small_data, output_dir)
    ):
        deleted_counts[table][record_id] = row_count
    published_dir = retention.published_folder(spark, output_dir)
    for table in STORED_TABLES:
        source_rows = read_table_rows(small_data, table)
        assert read_table_rows(published_dir, table) == [
            row for row in source_rows if row[0] not in deleted_counts[table]
        ]
        assert (
            Counter(row[0] for row in source_rows if row[0] in deleted_counts[table])
            == deleted_counts[table]
            != {}
        )
    assert jobs.retention_purge(spark, published_dir).isEmpty()
    with pytest.raises(FileExistsError):
        jobs.retention_purge(spark, small_data, output_dir)
