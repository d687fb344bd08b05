"""Jobs that run the patient analyses on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.patients import (
    cohorts,
    duplicates,
    linkage,
    return_risk,
    timelines,
)
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import read_table, read_tables


def birth_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, care utilization and most frequent diagnosis of each birth cohort."""
    return cohorts.birth_cohort_profile(
        *read_tables(spark, data_dir, "patients", "diagnoses")
    )


def approx_age_at_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of ages at which each diagnosis is made."""
    return cohorts.approx_age_at_diagnosis(
        *read_tables(spark, data_dir, "diagnoses", "patients")
    )


def patient_history_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each patient's diagnoses as one ordered string, in files sorted by patient."""
    diagnoses = read_table(spark, data_dir, "diagnoses")
    return timelines.patient_history_lines(diagnoses, output_dir or scratch_path(spark))


def patient_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visits into episodes of care to distinguish new cases from return visits."""
    return timelines.patient_care_episodes(read_table(spark, data_dir, "diagnoses"))


def patient_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicate registrations: the same birth date and a fuzzy name match."""
    return duplicates.patient_name_near_matches(read_table(spark, data_dir, "patients"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids that belong to the same person."""
    return duplicates.patient_identity_clusters(read_table(spark, data_dir, "patients"))


def birth_cohort_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, distinct ids and distinct people in each birth cohort."""
    return duplicates.birth_cohort_people(read_table(spark, data_dir, "patients"))


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a delivered patient and a stored one are the same person."""
    tables = read_tables(spark, data_dir, "patient_lines", "patients")
    return linkage.probabilistic_patient_linkage(*tables)


def return_visit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a patient returns within 30 days of a visit."""
    return return_risk.return_visit_risk(
        *read_tables(spark, data_dir, "diagnoses", "patients")
    )
