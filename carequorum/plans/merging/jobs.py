"""Jobs that build the merged tables from a data folder, replaying its deliveries in batches."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.merging.diagnosis_store import DiagnosisStore, monthly_growth
from carequorum.plans.merging.patient_register import PatientRegister
from carequorum.plans.merging.prescription_store import PrescriptionStore
from carequorum.plans.merging.registration_history import (
    registration_versions,
    versions_at_arrival,
)
from carequorum.sources.replay import split_into_batches
from carequorum.sources.storage import scratch_path, write_table
from carequorum.sources.tables import read_table, read_tables


def patient_register_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert delivered patient lines into a register with one current row per patient."""
    patients, lines = read_tables(spark, data_dir, "patients", "patient_lines")
    register = PatientRegister(spark, output_dir or scratch_path(spark))
    register.create(patients)
    for batch in split_into_batches(lines, runs):
        register.apply(batch)
    register.compact()
    return register.read()


def prescription_reissue_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Merge delivered prescriptions into the stored ones; a reissue replaces all earlier rows."""
    prescriptions, lines = read_tables(
        spark, data_dir, "prescriptions", "prescription_lines"
    )
    store = PrescriptionStore(spark, output_dir or scratch_path(spark))
    store.create(prescriptions)
    for batch in split_into_batches(lines, runs):
        store.apply(batch)
    store.compact()
    return store.read()


def diagnosis_incremental_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Append new diagnoses to a store partitioned by month, and report each month's growth."""
    diagnoses, lines = read_tables(spark, data_dir, "diagnoses", "diagnosis_lines")
    store = DiagnosisStore(spark, output_dir or scratch_path(spark))
    store.create(diagnoses)
    for batch in split_into_batches(lines, runs):
        store.apply(batch)
    return monthly_growth(diagnoses, lines, store.read())


def registration_history_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registration history and join each diagnosis line to its version as of arrival."""
    versions = registration_versions(
        *read_tables(spark, data_dir, "patients", "patient_lines")
    )
    stored_versions = write_table(versions, output_dir or scratch_path(spark))
    return versions_at_arrival(
        read_table(spark, data_dir, "diagnosis_lines"), stored_versions
    )
