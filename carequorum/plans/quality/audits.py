"""Audits for duplicate records, orphan keys, invalid dates and spelling variants."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, zeroifnull

from carequorum.functions.dates import calendar_day, is_readable_date, is_real_date
from carequorum.functions.text import normal_form
from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join
from carequorum.operators.ranking import value_with_max_count
from carequorum.operators.rows import union_all
from carequorum.sources.storage import materialize, write_table

NATURAL_KEYS = {
    "patients": ["patient_id"],
    "prescriptions": ["prescription_id", "medicine_id"],
    "diagnoses": ["patient_id", "doctor_id", "diag_date", "diagnosis"],
}


def repeated_record_audit(
    tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each deduplicated table to ``<output_dir>/<name>`` and return duplicate metrics.

    A key is *conflicting* if it has two or more distinct rows. Comparisons are null-safe.
    """
    return union_all(
        _deduplicate_and_audit(name, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )


def _deduplicate_and_audit(name: str, df: DataFrame, path: str) -> DataFrame:
    # Collect duplicate metrics during the write to avoid aggregating the table a second time.
    observation = Observation()
    row_counts = count_by(df, df.columns, "copies").observe(
        observation, F.sum("copies").alias("rows"), F.max("copies").alias("most")
    )
    deduplicated = write_table(row_counts.drop("copies"), path)
    return count_by(deduplicated, NATURAL_KEYS[name], "versions").agg(
        lit(name).alias("table_name"),
        lit(observation.get.get("rows") or 0).cast("long").alias("row_count"),
        zeroifnull(F.sum("versions")).alias("distinct_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("versions") > 1).alias("conflicting_keys"),
        lit(observation.get.get("most") or 0).cast("long").alias("max_copies"),
    )


def orphan_reference_audit(
    patients: DataFrame, prescriptions: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Find join keys present on only one side, which an inner join would silently drop."""
    return union_all(
        [
            _find_orphan_keys(
                diagnoses, patients, "patient_id", "unknown_patient", "unseen_patient"
            ),
            _find_orphan_keys(
                diagnoses,
                prescriptions,
                "prescription_id",
                "unknown_prescription",
                "unused_prescription",
            ),
        ]
    )


def _find_orphan_keys(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_only_label: str,
    right_only_label: str,
) -> DataFrame:
    ids = union_all(
        df.select(col(join_key).alias("record_id"), lit(df is left).alias("is_left"))
        for df in (left, right)
    )
    return (
        ids.filter(isnotnull("record_id"))
        .groupBy("record_id")
        .agg(count("*").alias("row_count"), count_if("is_left").alias("left_rows"))
        .filter(col("left_rows").isin(0, col("row_count")))
        .withColumn(
            "problem",
            when(col("left_rows") > 0, left_only_label).otherwise(right_only_label),
        )
        .select("problem", "record_id", "row_count")
    )


def date_quality_audit(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count valid birth and diagnosis dates, and invalid ones by failure reason."""
    date_counts = union_all(
        count_by(df, [column]).toDF("text", "n").withColumn("column_name", lit(column))
        for df, column in ((patients, "date_of_birth"), (diagnoses, "diag_date"))
    )
    raw_date = col("text")
    status = (
        when(raw_date.isNull() | (raw_date == ""), "missing")
        .when(~is_readable_date(raw_date), "unreadable")
        .when(calendar_day(raw_date).isNull(), "impossible")
        .when(~is_real_date(raw_date), "misformatted")
        .otherwise("real")
    )
    return date_counts.groupBy("column_name", status.alias("verdict")).agg(
        F.sum("n").alias("row_count"),
        count(raw_date).alias("distinct_values"),
        F.min(raw_date).alias("smallest_value"),
        F.max(raw_date).alias("largest_value"),
    )


def diagnosis_spelling_variants(diagnoses: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, whitespace or Unicode form to the most common one."""
    spellings = materialize(
        count_by(diagnoses, ["diagnosis"], "row_count")
        .withColumn("normal_form", normal_form(col("diagnosis")))
        .filter(col("normal_form") != "")
    )
    preferred = (
        spellings.groupBy("normal_form")
        .agg(
            value_with_max_count("diagnosis", "row_count").alias("preferred_spelling"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return lookup_join(spellings, materialize(preferred), ["normal_form"]).select(
        "diagnosis", "normal_form", "row_count", "preferred_spelling"
    )
