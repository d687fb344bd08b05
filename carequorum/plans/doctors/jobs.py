"""Job entry points that run the doctor analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.doctors import activity, case_mix, forecast, referrals
from carequorum.sources.storage import scratch_path
from carequorum.sources.tables import read_table


def active_doctors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's active doctors and the patients they saw."""
    return activity.active_doctors_per_month(read_table(spark, data_dir, "diagnoses"))


def doctor_leading_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each doctor's most frequent diagnosis in each month."""
    return activity.doctor_leading_diagnosis(read_table(spark, data_dir, "diagnoses"))


def doctor_month_histograms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each doctor's monthly diagnosis histogram."""
    diagnoses = read_table(spark, data_dir, "diagnoses")
    return activity.doctor_month_histograms(
        diagnoses, output_dir or scratch_path(spark)
    )


def month_nested_histograms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the histograms nested by month and doctor, and summarise the export."""
    diagnoses = read_table(spark, data_dir, "diagnoses")
    return activity.month_nested_histograms(
        diagnoses, output_dir or scratch_path(spark)
    )


def doctor_workload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each doctor's yearly workload, including median and peak daily volume."""
    return activity.doctor_workload_profile(read_table(spark, data_dir, "diagnoses"))


def doctor_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each doctor's centrality in the referral graph."""
    return referrals.doctor_referral_rank(read_table(spark, data_dir, "diagnoses"))


def doctor_case_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster doctors by case mix to distinguish general practices from specialists."""
    return case_mix.doctor_case_mix_clusters(read_table(spark, data_dir, "diagnoses"))


def doctor_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each doctor's daily diagnosis count for a quarter, alongside the actual counts."""
    return forecast.doctor_volume_forecast(read_table(spark, data_dir, "diagnoses"))
