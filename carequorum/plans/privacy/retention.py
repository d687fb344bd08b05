"""Data retention: purge patients last seen before a cutoff date from all three tables."""

import datetime
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, every, lit

from carequorum.functions.dates import is_real_date
from carequorum.operators.counting import count_by
from carequorum.operators.joins import split_by_lookup
from carequorum.operators.rows import union_all
from carequorum.sources.filesystem import (
    create_marker,
    list_names,
    require_empty_folder,
)
from carequorum.sources.storage import materialize, write_table

CUTOFF = datetime.date(2023, 1, 1)

_PUBLISHED_MARKER = "_published"


class PurgeResult(NamedTuple):
    """Retained rows per table, and the erasure log ``(table_name, record_id, erased_rows)``."""

    patients: DataFrame
    diagnoses: DataFrame
    prescriptions: DataFrame
    erasure_log: DataFrame


def purge(
    patients: DataFrame,
    diagnoses: DataFrame,
    prescriptions: DataFrame,
    cutoff: datetime.date = CUTOFF,
) -> PurgeResult:
    """Erase each patient whose diagnoses all have a valid date before ``cutoff``.

    Patients with no diagnoses, or with any missing or invalid diagnosis date, are retained. A
    prescription is erased if it is referenced only by erased diagnoses. All other rows are left
    unchanged, so the purge is idempotent.
    """
    date = col("diag_date")
    is_expired = coalesce(is_real_date(date) & (date < cutoff.isoformat()), lit(False))
    patient_status = diagnoses.groupBy("patient_id").agg(
        every(is_expired).alias("goes"), count("*")
    )
    expired = materialize(
        patient_status.filter("goes").drop("goes").toDF("patient_id", "n")
    )
    erased_patients, retained_patients = split_by_lookup(
        patients, expired, ["patient_id"]
    )
    erased_diagnoses, retained_diagnoses = split_by_lookup(
        diagnoses, expired, ["patient_id"]
    )

    references = union_all(
        df.select("prescription_id", lit(is_erased).alias("goes"))
        for df, is_erased in ((erased_diagnoses, True), (retained_diagnoses, False))
    )
    prescription_status = references.groupBy("prescription_id").agg(
        every("goes").alias("goes")
    )
    orphaned = materialize(prescription_status.filter("goes"))
    erased_prescriptions, retained_prescriptions = split_by_lookup(
        prescriptions, orphaned, ["prescription_id"]
    )

    erased_counts = {
        "patients": count_by(erased_patients, ["patient_id"]),
        "diagnoses": expired,
        "prescriptions": count_by(erased_prescriptions, ["prescription_id"]),
    }
    erasure_log = union_all(
        counts.select(lit(name), "*").toDF("table_name", "record_id", "erased_rows")
        for name, counts in erased_counts.items()
    )
    return PurgeResult(
        retained_patients, retained_diagnoses, retained_prescriptions, erasure_log
    )


def publish(purged: PurgeResult, output_dir: str) -> PurgeResult:
    """Write the four tables to a new data directory, then commit it with a marker file.

    An interrupted run publishes nothing and can be retried with the same ``output_dir``.
    """
    spark = purged.erasure_log.sparkSession
    require_empty_folder(spark, f"{output_dir}/{_PUBLISHED_MARKER}")
    attempt_id = uuid.uuid4().hex
    written_tables = [
        write_table(table, f"{output_dir}/{attempt_id}/{name}.parquet")
        for name, table in purged._asdict().items()
    ]
    create_marker(spark, f"{output_dir}/{_PUBLISHED_MARKER}/{attempt_id}")
    return PurgeResult(*written_tables)


def published_folder(spark: SparkSession, output_dir: str) -> str | None:
    """Return the published data directory, or None if no purge was committed to ``output_dir``."""
    attempt_ids = list_names(spark, f"{output_dir}/{_PUBLISHED_MARKER}")
    return f"{output_dir}/{attempt_ids[0]}" if attempt_ids else None
