"""Reports on diagnoses joined to medicines: detail table, largest prescriptions and dose totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, when

from carequorum.functions.dates import is_readable_date, year_number
from carequorum.functions.text import milligrams
from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join, many_to_many_join, salted_join
from carequorum.operators.periods import with_date_parts, with_year_month
from carequorum.operators.ranking import top_k_per_group
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.plans.medicines.lists import prescription_sizes, drop_null_medicines
from carequorum.sources.storage import materialize, write_table

TOP_PRESCRIPTIONS = 10


def join_prescriptions(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Inner join each diagnosis to every row of its prescription, dropping unmatched rows."""
    return many_to_many_join(diagnoses, prescriptions, ["prescription_id"])


def diagnosis_medicine_join(
    diagnoses: DataFrame, prescriptions: DataFrame, output_dir: str
) -> DataFrame:
    """Write the joined rows partitioned by ``diag_year``, which is null for unparseable dates."""
    joined = join_prescriptions(
        with_date_parts(diagnoses, "diag_date", "diag"), prescriptions
    )
    detail = joined.select(
        "prescription_id",
        "patient_id",
        "doctor_id",
        "diag_date",
        "diag_year",
        "diagnosis",
        "medicine_id",
        "dosage",
    )
    return write_table(detail, output_dir, ["diag_year"])


def largest_prescriptions_per_month(
    diagnoses: DataFrame, prescriptions: DataFrame, top_k: int = TOP_PRESCRIPTIONS
) -> DataFrame:
    """Return each month's ``top_k`` prescriptions by distinct medicine count."""
    dated_diagnoses = with_year_month(diagnoses, "diag_date", drop_undated=True)
    key_cols = ["year_month", "prescription_id"]
    sizes = prescription_sizes(drop_null_medicines(prescriptions)).drop("medicine_rows")
    hot_keys = find_hot_keys(diagnoses, ["prescription_id"])
    usages = apply_per_key(
        dated_diagnoses.select(*key_cols).dropna(), hot_keys, lambda df: df.distinct()
    )
    candidates = usages.join(sizes, "prescription_id")
    largest = top_k_per_group(
        candidates,
        ["year_month"],
        "distinct_medicines",
        ["prescription_id"],
        top_k,
        "size_rank",
    )
    # Aggregate dates and patient counts only for the few top-ranked prescriptions.
    return (
        lookup_join(dated_diagnoses, materialize(largest), key_cols)
        .groupBy("year_month", "size_rank", "prescription_id", "distinct_medicines")
        .agg(
            F.min("diag_date").alias("first_date"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )


def medicine_dose_totals(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per medicine and year, count all rows and rows dosed by mass, and sum the doses in mg.

    A prescription is counted once per visit, regardless of how many diagnoses the visit had.
    """
    diag_date = col("diag_date")
    visits = diagnoses.filter(is_readable_date(diag_date)).select(
        "patient_id", diag_date, "prescription_id"
    )
    usage_counts = count_by(
        visits.distinct().withColumn("diag_year", year_number(diag_date)),
        ["prescription_id", "diag_year"],
        "uses",
    )
    doses = drop_null_medicines(prescriptions).select(
        "prescription_id", "medicine_id", milligrams(col("dosage")).alias("mg")
    )
    return (
        salted_join(doses, usage_counts, ["prescription_id"])
        .groupBy("medicine_id", "diag_year")
        .agg(
            F.sum("uses").alias("medicine_rows"),
            F.sum(when(isnotnull("mg"), col("uses")).otherwise(0)).alias(
                "measured_rows"
            ),
            F.sum(col("uses") * col("mg")).alias("total_mg"),
        )
    )
