"""A prescription table in which a reissue replaces the whole earlier list of medicines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, when

from carequorum.operators.joins import salted_join
from carequorum.operators.upserts import upsert
from carequorum.sources.layouts import PRESCRIPTION_FILE
from carequorum.sources.versioned import VersionedTable

_SCHEMA = (
    "prescription_id bigint, medicine_id bigint, dosage string, "
    "received_at timestamp, line_no bigint"
)


def _get_latest_delivery_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest delivery for each reissued prescription."""
    delivered = rows.filter(isnotnull("line_no"))
    latest = delivered.groupBy("prescription_id").agg(
        F.max("received_at").alias("received_at")
    )
    return salted_join(
        delivered, latest, ["prescription_id", "received_at"], "semi"
    ).distinct()


def _upsert_prescriptions(table: DataFrame, delivered: DataFrame) -> DataFrame:
    return upsert(table, delivered, ["prescription_id"], _get_latest_delivery_rows)


class PrescriptionStore:
    """A table of each prescription's latest delivered rows, falling back to its stored rows.

    Every row tracks its source line, so applying deliveries is idempotent and independent of their
    order. Each delivery is applied atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, merge=_upsert_prescriptions)

    def create(self, prescriptions: DataFrame) -> None:
        """Initialize the table from the stored records, unless it already exists."""
        if not self._table.exists():
            self._table.replace(prescriptions)

    def apply(self, lines: DataFrame) -> None:
        """Upsert the well-formed lines of any number of deliveries."""
        self._table.append(PRESCRIPTION_FILE.parse(lines))
        self._table.compact_if_due()

    def compact(self) -> None:
        """Rewrite the current rows as a single Parquet folder to avoid merging on read."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current rows with their ``origin``: stored or delivered."""
        origin = when(isnull("line_no"), "stored").otherwise("delivered")
        return self._table.read().select(
            *PRESCRIPTION_FILE.schema.names, origin.alias("origin")
        )
