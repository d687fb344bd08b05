"""Job entry points that run the epidemic analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.epidemics import early_warning, impact, poll, variants, votes
from carequorum.plans.epidemics.ledger import EpidemicLedger, verdict_changes
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import read_table, read_tables


def epidemic_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a majority of active doctors have the same most frequent diagnosis."""
    return votes.epidemic_months(read_table(spark, data_dir, "diagnoses"))


def monthly_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doctor votes per diagnosis and month."""
    return votes.monthly_vote_tally(read_table(spark, data_dir, "diagnoses"))


def monthly_plurality_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most voted diagnosis and its runner-up."""
    return votes.monthly_plurality_diagnosis(read_table(spark, data_dir, "diagnoses"))


def epidemic_tie_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which verdicts depend on how the doctors' ties are broken."""
    return votes.epidemic_tie_sensitivity(read_table(spark, data_dir, "diagnoses"))


def epidemic_rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect epidemics in four-week windows ending each Sunday, to catch those spanning months."""
    return variants.epidemic_rolling_windows(read_table(spark, data_dir, "diagnoses"))


def epidemic_months_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local epidemics by computing the majority vote per town."""
    return variants.epidemic_months_by_town(
        *read_tables(spark, data_dir, "diagnoses", "patients")
    )


def epidemic_months_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find epidemic months after normalising dates and spellings and deduplicating records."""
    return variants.epidemic_months_cleaned(read_table(spark, data_dir, "diagnoses"))


def epidemic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine consecutive epidemic months into outbreaks with their peak and size."""
    return variants.epidemic_runs(read_table(spark, data_dir, "diagnoses"))


def doctor_epidemic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each doctor's diagnoses track the epidemics."""
    return impact.doctor_epidemic_agreement(read_table(spark, data_dir, "diagnoses"))


def epidemic_medicine_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the medicines most in demand in each epidemic month, for stock planning."""
    tables = read_tables(spark, data_dir, "diagnoses", "prescriptions")
    return impact.epidemic_medicine_demand(*tables)


def epidemic_cohort_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack rate per birth decade for each epidemic month."""
    tables = read_tables(spark, data_dir, "diagnoses", "patients")
    return impact.epidemic_cohort_attack_rates(*tables)


def approx_epidemic_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's leading diagnosis from a sample of doctors."""
    return poll.approx_epidemic_poll(read_table(spark, data_dir, "diagnoses"))


def epidemic_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a month's first days whether it will be epidemic, and with which diagnosis."""
    return early_warning.epidemic_early_warning(
        read_table(spark, data_dir, "diagnoses")
    )


def epidemic_months_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Save the verdicts, update them incrementally from new batches, and flag changed months."""
    diagnoses, lines = read_tables(spark, data_dir, "diagnoses", "diagnosis_lines")
    ledger = EpidemicLedger(spark, output_dir or scratch_path(spark))
    ledger.add(diagnoses, "stored")
    ledger.add_archive(lines, runs)
    return verdict_changes(ledger.verdicts(after="stored"), ledger.verdicts())
