"""A diagnosis table, partitioned by month, with idempotent appends of delivered records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, lit
from pyspark.sql.types import StringType, StructField, StructType

from carequorum.operators.joins import fits_broadcast, restrict_to_values
from carequorum.operators.periods import with_year_month
from carequorum.operators.rows import union_all
from carequorum.sources.filesystem import create_folder
from carequorum.sources.layouts import DIAGNOSIS_FILE
from carequorum.sources.storage import append_rows, write_once
from carequorum.sources.tables import DIAGNOSES_SCHEMA

UNKNOWN_MONTH = "unknown"

_PARTITION_COLUMNS = ["year_month"]
_SCHEMA = StructType([*DIAGNOSES_SCHEMA, StructField("year_month", StringType())])


def _with_month_partition(records: DataFrame) -> DataFrame:
    with_month = with_year_month(records.select(*DIAGNOSES_SCHEMA.names), "diag_date")
    return with_month.fillna({"year_month": UNKNOWN_MONTH})


def _repartition_for_write(records: DataFrame) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones are split across tasks."""
    return records.hint("rebalance", *_PARTITION_COLUMNS)


class DiagnosisStore:
    """A plain Parquet table partitioned by ``year_month``.

    Deliveries are deduplicated against the table itself. After a failure, even in the middle of a
    write, the same lines can safely be reapplied: records that were already written are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def create(self, diagnoses: DataFrame) -> None:
        """Load the stored records, including duplicates, unless they were already loaded."""
        write_once(
            _repartition_for_write(_with_month_partition(diagnoses)),
            self._path,
            _PARTITION_COLUMNS,
        )

    def apply(self, lines: DataFrame) -> None:
        """Parse the well-formed lines and append the records that are not yet in the store.

        Only the partitions of incoming records are read, and only those with new ones are written.
        """
        create_folder(self._spark, self._path)
        delivered = (
            _with_month_partition(DIAGNOSIS_FILE.parse(lines)).distinct().persist()
        )
        try:
            existing = restrict_to_values(self.read(), "year_month", delivered)
            if fits_broadcast(delivered):
                existing = existing.join(broadcast(delivered), _SCHEMA.names, "semi")
            new_records = delivered.join(existing.distinct(), _SCHEMA.names, "anti")
            append_rows(
                _repartition_for_write(new_records), self._path, _PARTITION_COLUMNS
            )
        finally:
            delivered.unpersist()

    def read(self) -> DataFrame:
        """Return all records with their ``year_month``."""
        return self._spark.read.schema(_SCHEMA).parquet(self._path)


def monthly_growth(
    diagnoses: DataFrame, lines: DataFrame, store: DataFrame
) -> DataFrame:
    """Count a store's initial rows, delivered lines, appended rows and total rows per month."""
    sources = {
        "stored_rows": _with_month_partition(diagnoses),
        "delivered_lines": _with_month_partition(DIAGNOSIS_FILE.parse(lines)),
        "total_rows": store,
    }
    rows = union_all(
        df.select("year_month", lit(name).alias("source"))
        for name, df in sources.items()
    )
    counts = rows.groupBy("year_month").agg(
        *(count_if(col("source") == name).alias(name) for name in sources)
    )
    appended = (col("total_rows") - col("stored_rows")).alias("appended_rows")
    return counts.select(
        "year_month", "stored_rows", "delivered_lines", appended, "total_rows"
    )
