"""Job entry points that run the diagnosis analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.diagnoses import comorbidity, outbreaks, over_time
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import read_table


def daily_diagnosis_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dates in each year by diagnosis count."""
    return over_time.daily_diagnosis_ranking(read_table(spark, data_dir, "diagnoses"))


def diagnosis_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report case and patient counts per diagnosis and period, with a prior-year comparison."""
    return over_time.diagnosis_calendar_rollup(read_table(spark, data_dir, "diagnoses"))


def approx_patient_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per diagnosis and period from persisted monthly sketches."""
    diagnoses = read_table(spark, data_dir, "diagnoses")
    return over_time.approx_patient_reach(diagnoses, output_dir or scratch_path(spark))


def outbreak_day_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a diagnosis spikes above its baseline from the preceding weeks."""
    return outbreaks.outbreak_day_alerts(read_table(spark, data_dir, "diagnoses"))


def outbreak_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local outbreaks by clustering cases that share a doctor or patient within a week."""
    return outbreaks.outbreak_case_clusters(read_table(spark, data_dir, "diagnoses"))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of diagnoses that co-occur in patients and compute their lift."""
    return comorbidity.comorbidity_pairs(read_table(spark, data_dir, "diagnoses"))
