"""A register with one current row per patient."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from carequorum.operators.upserts import upsert
from carequorum.sources.layouts import PATIENT_FILE
from carequorum.sources.versioned import VersionedTable

DETAIL_COLUMNS = ["patient_name", "address", "date_of_birth"]
_SCHEMA = (
    "patient_id bigint, patient_name string, address string, date_of_birth string, "
    "received_at timestamp, line_no bigint, was_stored boolean"
)


def deduplicate_patients(patients: DataFrame) -> DataFrame:
    """Keep the first row per patient id, ordered by the detail columns ascending, nulls last."""
    window = Window.partitionBy("patient_id").orderBy(
        *map(asc_nulls_last, DETAIL_COLUMNS)
    )
    return (
        patients.withColumn("rank", row_number().over(window))
        .filter("rank = 1")
        .drop("rank")
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    # Both ordering fields are null in a stored row, so any delivered row takes precedence.
    latest = F.max(struct("received_at", "line_no", *DETAIL_COLUMNS))
    return (
        rows.groupBy("patient_id")
        .agg(latest.alias("newest"), F.max("was_stored").alias("was_stored"))
        .select("patient_id", "newest.*", "was_stored")
    )


def _upsert_patients(register: DataFrame, delivered: DataFrame) -> DataFrame:
    return upsert(register, delivered, ["patient_id"], _get_latest_records)


class PatientRegister:
    """A table of each patient's latest delivered details, falling back to the stored record.

    Every row tracks its source line, so applying deliveries is idempotent and independent of their
    order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, merge=_upsert_patients)

    def create(self, patients: DataFrame) -> None:
        """Initialize the register from the stored records, unless it already exists."""
        if not self._table.exists():
            self._table.replace(
                deduplicate_patients(patients).withColumn("was_stored", lit(True))
            )

    def apply(self, lines: DataFrame) -> None:
        """Upsert the well-formed lines of any number of deliveries."""
        delivered = PATIENT_FILE.parse(lines).withColumn("was_stored", lit(False))
        self._table.append(delivered)
        self._table.compact_if_due()

    def compact(self) -> None:
        """Rewrite the current rows as a single Parquet folder to avoid merging on read."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current rows with their ``outcome``: kept, updated or inserted."""
        outcome = (
            when(isnull("line_no"), "kept")
            .when(col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            "patient_id", *DETAIL_COLUMNS, outcome.alias("outcome")
        )
