"""Chronological views of a patient's diagnoses: history strings and episodes of care."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_distinct,
    isnotnull,
    lit,
    repeat,
)

from carequorum.operators.counting import count_by
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.ranking import concat_sorted
from carequorum.operators.sessions import with_sessions
from carequorum.operators.skew import find_hot_keys
from carequorum.sources.storage import write_table

EPISODE_GAP_DAYS = 30


def patient_history_lines(diagnoses: DataFrame, output_dir: str) -> DataFrame:
    """Write each patient's ``history`` as ``date,diagnosis;...``, in files sorted by patient.

    Entries are sorted lexicographically and duplicates are kept.
    """
    entries = diagnoses.dropna(subset=["diag_date", "diagnosis"]).select(
        "patient_id",
        "diag_date",
        lit(1).alias("entry_count"),
        concat_ws(",", "diag_date", "diagnosis").alias("text"),
    )
    if hot_keys := find_hot_keys(diagnoses, ["patient_id"]):
        entries = entries.filter(~hot_keys.matches).unionByName(
            _merge_entries_by_date(entries.filter(hot_keys.matches))
        )
    histories = (
        entries.repartitionByRange("patient_id")
        .groupBy("patient_id")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            concat_sorted(["diag_date"], col("text")).alias("history"),
        )
        .sortWithinPartitions("patient_id")
    )
    return write_table(histories, output_dir)


def _merge_entries_by_date(entries: DataFrame) -> DataFrame:
    """Pre-aggregate entries by patient and date, so no task collects a long history row by row."""
    entry_counts = count_by(entries, ["patient_id", "diag_date", "text"])
    repeated_text = repeat(concat(lit(";"), "text"), (col("n") - 1).cast("int"))
    return entry_counts.groupBy("patient_id", "diag_date").agg(
        F.sum("n").alias("entry_count"),
        concat_sorted(["text"], concat("text", repeated_text)).alias("text"),
    )


def patient_care_episodes(
    diagnoses: DataFrame, max_gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize visits by patient and diagnosis; a gap over ``max_gap_days`` starts an episode."""
    session_keys = ["patient_id", "diagnosis"]
    rows = filter_valid_dates(diagnoses.filter(isnotnull("diagnosis")), "diag_date")

    def aggregate_episodes(visits: DataFrame) -> DataFrame:
        return visits.groupBy(*session_keys, col("session_no").alias("episode_no")).agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            (F.max("day_no") - F.min("day_no") + 1).cast("long").alias("visit_days"),
            count_distinct("doctor_id").alias("doctor_count"),
        )

    rows = rows.select(*session_keys, "day", "doctor_id")
    return with_sessions(rows, session_keys, "day", max_gap_days, aggregate_episodes)
