"""Impact of epidemic months on doctors, medicine demand and birth cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    every,
    inline,
    lit,
    pmod,
    struct,
)

from carequorum.operators.counting import count_by, count_distinct_by
from carequorum.operators.joins import lookup_join, salted_join
from carequorum.operators.partitions import repartition_by_size
from carequorum.operators.ranking import top_k_per_group, value_with_max_count
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.plans.epidemics.votes import (
    MONTH,
    monthly_histograms,
    verdicts,
    voting_rows,
)
from carequorum.plans.medicines.lists import join_medicines
from carequorum.plans.patients.cohorts import birth_years
from carequorum.sources.storage import materialize

TOP_MEDICINES = 5

_EPIDEMIC_KEY = ["year_month", "diagnosis"]


def _materialize_epidemics(histograms: DataFrame) -> DataFrame:
    return materialize(verdicts(histograms).select(*_EPIDEMIC_KEY))


def doctor_epidemic_agreement(diagnoses: DataFrame) -> DataFrame:
    """Count the epidemic months each doctor was active in, voted with the majority in, or missed.

    An epidemic is missed when an active doctor never records its diagnosis during the month.
    """
    histograms = materialize(monthly_histograms(diagnoses))
    epidemics = _materialize_epidemics(histograms).withColumnRenamed(
        "diagnosis", "epidemic"
    )
    doctor_months = (
        lookup_join(histograms, epidemics, MONTH)
        .groupBy("doctor_id", "year_month", "epidemic")
        .agg(
            value_with_max_count("diagnosis", "n").alias("vote"),
            every(col("diagnosis") != col("epidemic")).alias("missed"),
        )
    )
    doctor_totals = doctor_months.groupBy("doctor_id").agg(
        count("*").alias("months_active"),
        count_if(col("vote") == col("epidemic")).alias("months_agreed"),
        count_if("missed").alias("months_missed"),
    )
    return doctor_totals.withColumn(
        "agreement_rate", col("months_agreed") / col("months_active")
    )


def epidemic_medicine_demand(
    diagnoses: DataFrame, prescriptions: DataFrame, top_k: int = TOP_MEDICINES
) -> DataFrame:
    """Return the ``top_k`` most prescribed medicines for each month's epidemic diagnosis."""
    hot_keys = find_hot_keys(diagnoses, ["doctor_id"])
    epidemics = _materialize_epidemics(
        apply_per_key(diagnoses, hot_keys, monthly_histograms)
    )
    epidemic_rows = lookup_join(voting_rows(diagnoses), epidemics, _EPIDEMIC_KEY)
    cases = materialize(
        epidemic_rows.select(*_EPIDEMIC_KEY, "prescription_id", "patient_id").dropna()
    )

    # Rank medicines by count first, so patients are joined only to the top-k medicines.
    prescribed = materialize(join_medicines(cases.drop("patient_id"), prescriptions))
    demand = prescribed.groupBy(*_EPIDEMIC_KEY, "medicine_id").agg(
        F.sum("n").alias("medicine_rows")
    )
    top_medicines = materialize(
        top_k_per_group(
            demand, MONTH, "medicine_rows", ["medicine_id"], top_k, "demand_rank"
        )
    )

    medicine_month_key = ["year_month", "medicine_id"]
    top_prescriptions = lookup_join(
        prescribed.select(*medicine_month_key, "prescription_id"),
        top_medicines,
        medicine_month_key,
        "semi",
    )
    max_join_rows = top_k * cases.count()
    treated_cases = salted_join(
        cases, top_prescriptions, ["year_month", "prescription_id"], rows=max_join_rows
    )
    treated_cases = repartition_by_size(
        treated_cases, [*medicine_month_key, "patient_id"], max_join_rows
    )
    patient_counts = count_distinct_by(
        treated_cases, medicine_month_key, "patient_id", "patient_count"
    )
    return top_medicines.join(patient_counts, medicine_month_key).select(
        "year_month",
        "demand_rank",
        "diagnosis",
        "medicine_id",
        "medicine_rows",
        "patient_count",
    )


def epidemic_cohort_attack_rates(
    diagnoses: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute the share of each birth decade with the epidemic diagnosis, per epidemic month."""
    decade = col("birth_year") - pmod("birth_year", lit(10))
    patient_decades = birth_years(patients).select(
        "patient_id", decade.alias("birth_decade")
    )
    epidemics = _materialize_epidemics(monthly_histograms(diagnoses))

    epidemic_rows = lookup_join(
        voting_rows(diagnoses), epidemics, _EPIDEMIC_KEY, "semi"
    )
    case_patients = (
        epidemic_rows.select("year_month", "patient_id")
        .distinct()
        .join(patient_decades, "patient_id")
    )
    case_counts = count_by(
        case_patients, ["year_month", "birth_decade"], "case_patients"
    )

    # Include every cohort in every epidemic month, even cohorts with no cases.
    cohort_sizes = count_by(patient_decades, ["birth_decade"], "cohort_patients")
    all_cohorts = cohort_sizes.agg(collect_list(struct(*cohort_sizes.columns))).scalar()
    return (
        epidemics.withColumn("cohorts", all_cohorts)
        .select(*_EPIDEMIC_KEY, inline("cohorts"))
        .join(case_counts, ["year_month", "birth_decade"], "left")
        .fillna({"case_patients": 0})
        .withColumn("attack_rate", col("case_patients") / col("cohort_patients"))
    )
