"""Streaming jobs that maintain the standard dashboard aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from carequorum.functions.dates import year_number
from carequorum.operators.joins import restrict_to_values
from carequorum.operators.ranking import top_k_per_group
from carequorum.plans.diagnoses.over_time import daily_counts
from carequorum.plans.epidemics.ledger import EpidemicLedger
from carequorum.sources.layouts import PATIENT_FILE
from carequorum.sources.storage import materialize, release
from carequorum.sources.versioned import VersionedTable
from carequorum.streaming.runner import StreamJob, foreach_batch_writer


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    latest = F.max(struct("received_at", "line_no", "birth_year")).alias("newest")
    return lines.groupBy("patient_id").agg(latest).select("patient_id", "newest.*")


class BirthCohorts(StreamJob):
    """Counts patients per birth year from patient lines, applying birth date corrections.

    Each micro-batch looks up only its own patients, in files sorted by ID. It upserts their
    previous and new birth years, then applies only those deltas to the cohort sizes.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._patients = VersionedTable(
            spark,
            f"{path}/patients",
            "patient_id bigint, received_at timestamp, line_no bigint, birth_year int, "
            "former_year int",
            merge=lambda snapshot, changes: _get_latest_lines(
                snapshot.unionByName(changes)
            ),
            layout=lambda df: df.orderBy("patient_id"),
        )
        self._sizes = VersionedTable(
            spark, f"{path}/sizes", "birth_year int, patient_count bigint"
        )

    def sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        year = year_number(col("date_of_birth")).alias("birth_year")
        birth_years = PATIENT_FILE.parse(lines).select(
            "patient_id", "received_at", "line_no", year
        )
        return {"sizes": foreach_batch_writer(birth_years, self._update)}

    def read(self) -> DataFrame:
        return self._sizes.read()

    def _update(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(_get_latest_lines(batch_df))
        version = struct("received_at", "line_no")
        existing_df = restrict_to_values(
            self._patients.read(), "patient_id", incoming_df
        ).select(
            "patient_id",
            version.alias("former_line"),
            col("birth_year").alias("former_year"),
        )
        upserts_df = incoming_df.join(existing_df, "patient_id", "left")
        upserts_df = upserts_df.filter(
            isnull("former_line") | (version > col("former_line"))
        )
        changes_df = self._patients.append(upserts_df, label)
        release(incoming_df)

        cohort_sizes = (
            self._sizes.read()
            .union(changes_df.select("birth_year", lit(1)))
            .union(changes_df.select("former_year", lit(-1)).dropna())
            .groupBy("birth_year")
            .agg(F.sum("patient_count").alias("patient_count"))
        )
        self._sizes.replace(cohort_sizes.filter(col("patient_count") > 0), label)
        self._patients.compact_if_due()


class BusiestDays(StreamJob):
    """Ranks each year's ``top_k`` dates by diagnosis count. The state is one count per date."""

    state_partitions = 4

    def __init__(self, spark: SparkSession, path: str, top_k: int = 10):
        super().__init__(spark, path)
        self._top = top_k
        schema = "diag_year int, day_rank int, diag_date string, diagnosis_count bigint"
        self._ranking = VersionedTable(spark, f"{path}/ranking", schema)

    def sinks(self, diagnoses: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "ranking": foreach_batch_writer(
                daily_counts(diagnoses), self._publish, mode="complete"
            )
        }

    def read(self) -> DataFrame:
        return self._ranking.read()

    def _publish(self, counts_df: DataFrame, _label: str) -> None:
        # Unlabelled on purpose: a retried batch must be read again for Spark to commit its state.
        self._ranking.replace(
            top_k_per_group(
                counts_df,
                ["diag_year"],
                "diagnosis_count",
                ["diag_date"],
                self._top,
                "day_rank",
            )
        )


class EpidemicMonths(StreamJob):
    """Flags epidemic months from diagnosis rows; late-arriving rows can retract a flag."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._ledger = EpidemicLedger(spark, f"{path}/ledger")

    def sinks(self, diagnoses: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ledger": foreach_batch_writer(diagnoses, self._ledger.add)}

    def read(self) -> DataFrame:
        return self._ledger.verdicts().filter("is_epidemic").drop("is_epidemic")
