"""Streaming job that closes each month at its reporting deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, last_day
from pyspark.sql.streaming import DataStreamWriter

from carequorum.functions.dates import utc_date
from carequorum.operators.periods import filter_valid_dates, with_year_month
from carequorum.sources.layouts import DIAGNOSIS_FILE
from carequorum.sources.versioned import VersionedTable
from carequorum.streaming.runner import StreamJob, foreach_batch_writer

# A month closes at 00:00 UTC after this many days of the following month.
GRACE_DAYS = 3


class MonthClose(StreamJob):
    """Counts on-time and late diagnosis lines per month and appends late ones to ``corrections``.

    Lateness is determined by ``received_at``, never by processing order. Lines with an invalid
    diagnosis date are excluded. The state is one row per month.
    """

    state_partitions = 4

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "year_month string, on_time_lines bigint, late_lines bigint, max_delay_days int"
        self._months = VersionedTable(spark, f"{path}/months", schema)

    def sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = with_year_month(
            filter_valid_dates(DIAGNOSIS_FILE.parse(lines), "diag_date"), "day"
        )
        received_date = utc_date(col("received_at"))
        is_late = datediff(received_date, last_day("day")) > GRACE_DAYS
        monthly_stats = valid_df.groupBy("year_month").agg(
            count_if(~is_late).alias("on_time_lines"),
            count_if(is_late).alias("late_lines"),
            F.max(datediff(received_date, "day")).alias("max_delay_days"),
        )
        corrections = valid_df.filter(is_late).select("year_month", *lines.columns)
        return {
            "months": foreach_batch_writer(
                monthly_stats, lambda df, _: self._months.replace(df), "complete"
            ),
            "corrections": self.append_to("corrections", corrections),
        }

    def read(self) -> DataFrame:
        return self._months.read()
