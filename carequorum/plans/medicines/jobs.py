"""Job entry points for running the medicine analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.medicines import (
    consensus,
    frequent,
    indications,
    polypharmacy,
    prescribing,
    side_effects,
)
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import read_table, read_tables

_JOINED = ("diagnoses", "prescriptions")


def diagnosis_medicine_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the detail table that joins each diagnosis to its medicines."""
    tables = read_tables(spark, data_dir, *_JOINED)
    return prescribing.diagnosis_medicine_join(
        *tables, output_dir or scratch_path(spark)
    )


def largest_prescriptions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten prescriptions by distinct medicine count."""
    return prescribing.largest_prescriptions_per_month(
        *read_tables(spark, data_dir, *_JOINED)
    )


def medicine_dose_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prescribed dose in milligrams per medicine and year."""
    return prescribing.medicine_dose_totals(*read_tables(spark, data_dir, *_JOINED))


def treatment_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine for each diagnosis whether a majority of doctors prefer the same medicine."""
    return consensus.treatment_consensus(*read_tables(spark, data_dir, *_JOINED))


def polypharmacy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients prescribed ten or more distinct medicines within 30 days."""
    return polypharmacy.polypharmacy_patients(*read_tables(spark, data_dir, *_JOINED))


def medicine_side_effect_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for diagnoses that first appear more often after a medicine is started than before."""
    return side_effects.medicine_side_effect_signals(
        *read_tables(spark, data_dir, *_JOINED)
    )


def diagnosis_from_medicines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict diagnoses from medicines and apply it to later prescriptions."""
    return indications.diagnosis_from_medicines(*read_tables(spark, data_dir, *_JOINED))


def missing_diagnosis_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a diagnosis for prescriptions issued without one, based on their medicines."""
    return indications.missing_diagnosis_suggestions(
        *read_tables(spark, data_dir, *_JOINED)
    )


def approx_frequent_medicines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently prescribed medicines using a fixed-size sketch."""
    return frequent.approx_frequent_medicines(
        read_table(spark, data_dir, "prescriptions")
    )


def frequent_medicine_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all combinations of medicines that are often prescribed together."""
    return frequent.frequent_medicine_sets(read_table(spark, data_dir, "prescriptions"))
