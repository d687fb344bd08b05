"""Streaming jobs that ingest raw diagnosis lines into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from carequorum.plans.loading.rejects import rejected_lines
from carequorum.plans.merging.diagnosis_store import DiagnosisStore
from carequorum.sources.layouts import DIAGNOSIS_FILE
from carequorum.sources.tables import DIAGNOSES_SCHEMA
from carequorum.streaming.runner import StreamJob, foreach_batch_writer

_LOADED_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        *DIAGNOSES_SCHEMA,
        StructField("diag_year", IntegerType()),
    ]
)


class DiagnosisLoader(StreamJob):
    """Appends valid lines to ``diagnoses``, partitioned by year, and the rest to ``quarantine``."""

    def sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = DIAGNOSIS_FILE.with_date_parts(DIAGNOSIS_FILE.parse(lines)).select(
            *_LOADED_SCHEMA.names
        )
        return {
            "diagnoses": self.append_to("diagnoses", parsed_df, ["diag_year"]),
            "quarantine": self.append_to(
                "quarantine", rejected_lines(DIAGNOSIS_FILE, lines)
            ),
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(_LOADED_SCHEMA).parquet(f"{self.path}/diagnoses")


class DiagnosisDeduplicator(StreamJob):
    """Appends each distinct record once, no matter how late a duplicate arrives.

    The output table is the deduplication state. ``dropDuplicates`` would keep a second copy of it
    in the state store and shuffle all duplicates of a record to one task.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._store = DiagnosisStore(spark, f"{path}/diagnoses")

    def sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "diagnoses": foreach_batch_writer(
                lines, lambda df, _: self._store.apply(df)
            )
        }

    def read(self) -> DataFrame:
        return self._store.read().drop("year_month")
