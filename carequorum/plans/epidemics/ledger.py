"""Persisted epidemic verdicts, updated incrementally without rescanning earlier diagnoses."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, when

from carequorum.operators.joins import restrict_to_values
from carequorum.operators.voting import is_majority
from carequorum.plans.epidemics.votes import MONTH, monthly_histograms, winners
from carequorum.sources.filesystem import list_names
from carequorum.sources.layouts import DIAGNOSIS_FILE
from carequorum.sources.replay import write_inbox_batches
from carequorum.sources.versioned import VersionedTable


def _merge_histograms(saved: DataFrame, delivered: DataFrame) -> DataFrame:
    grouped = saved.unionByName(delivered).groupBy(
        "year_month", "doctor_id", "diagnosis"
    )
    return grouped.agg(F.sum("n").alias("n"))


class EpidemicLedger:
    """Versioned store of per-doctor monthly histograms and the verdicts derived from them."""

    def __init__(self, spark: SparkSession, path: str):
        self._inbox = f"{path}/inbox"
        self._counts = VersionedTable(
            spark,
            f"{path}/counts",
            "year_month string, doctor_id bigint, diagnosis string, n bigint",
            merge=_merge_histograms,
            layout=lambda df: df.hint("rebalance", *MONTH).sortWithinPartitions(*MONTH),
        )
        self._verdicts = VersionedTable(
            spark,
            f"{path}/verdicts",
            "year_month string, diagnosis string, votes bigint, doctor_count bigint, "
            "is_epidemic boolean",
        )

    def add(self, diagnoses: DataFrame, batch_id: str) -> None:
        """Append a batch's counts and recompute the verdicts for the affected months.

        Both steps are idempotent per ``batch_id``. Retrying a batch completes a run that was
        interrupted between them, and is otherwise a no-op.
        """
        if self._verdicts.contains(batch_id):
            return
        batch_counts = self._counts.append(monthly_histograms(diagnoses), batch_id)
        histograms = restrict_to_values(self._counts.read(), "year_month", batch_counts)
        updated_verdicts = winners(histograms).withColumn(
            "is_epidemic", is_majority("votes", "doctor_count")
        )
        affected_months = batch_counts.select(*MONTH).distinct()
        unaffected_verdicts = self._verdicts.read().join(
            affected_months, list(MONTH), "anti"
        )
        self._verdicts.replace(
            unaffected_verdicts.unionByName(updated_verdicts), batch_id
        )
        self._counts.compact_if_due()

    def add_archive(self, lines: DataFrame, runs: int = 1) -> None:
        """Ingest the unprocessed diagnosis lines from the archive in ``runs`` batches.

        New lines are first staged in the inbox, so a batch ID always refers to the same lines.
        Only the last staged batch can have been interrupted, so it is retried.
        """
        spark = lines.sparkSession
        last_staged = list_names(spark, self._inbox)[-1:]
        for batch_id in chain(
            last_staged, write_inbox_batches(lines, self._inbox, runs)
        ):
            batch = spark.read.schema(lines.schema).parquet(f"{self._inbox}/{batch_id}")
            self.add(DIAGNOSIS_FILE.parse(batch), batch_id)

    def verdicts(self, after: str | None = None) -> DataFrame:
        """Return each month's most voted diagnosis and its ``is_epidemic`` flag.

        Reads the latest snapshot by default, or the one written for the batch ID in ``after``.
        """
        return (
            self._verdicts.read() if after is None else self._verdicts.written_as(after)
        )


def verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare epidemic diagnoses in two ledger snapshots and flag the months that ``changed``."""
    epidemic_diagnosis = when(col("is_epidemic"), col("diagnosis"))
    old_verdicts = before.select(
        "year_month", epidemic_diagnosis.alias("before_diagnosis")
    )
    new_verdicts = after.select(
        "year_month", epidemic_diagnosis.alias("after_diagnosis"), "doctor_count"
    )
    return old_verdicts.join(new_verdicts, "year_month", "right").withColumn(
        "changed", ~equal_null("before_diagnosis", "after_diagnosis")
    )
