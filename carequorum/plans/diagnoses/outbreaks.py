"""Outbreak detection from case records: daily spikes and clusters of linked cases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    unix_date,
    zeroifnull,
)

from carequorum.operators.components import connected_components, link_members
from carequorum.operators.counting import count_by, count_distinct_by
from carequorum.operators.joins import salted_join
from carequorum.operators.sessions import with_sessions
from carequorum.plans.diagnoses.over_time import filter_dated_cases
from carequorum.sources.storage import materialize


def outbreak_day_alerts(
    diagnoses: DataFrame, baseline_days: int = 28, min_cases: int = 3, factor: int = 3
) -> DataFrame:
    """Flag days when a diagnosis's patient count exceeds ``factor`` times its trailing mean."""
    dated_cases = filter_dated_cases(diagnoses)
    daily_counts = count_distinct_by(
        dated_cases, ["diagnosis", "day"], "patient_id", "case_count"
    )
    window = Window.partitionBy("diagnosis").orderBy(unix_date("day"))
    baseline_window = window.rangeBetween(-baseline_days, -1)
    cases = col("case_count")
    return (
        daily_counts.withColumn(
            "baseline_cases", zeroifnull(F.sum(cases).over(baseline_window))
        )
        .filter(
            (cases >= min_cases)
            & (cases * baseline_days > col("baseline_cases") * factor)
        )
        .withColumnRenamed("day", "alert_date")
    )


def outbreak_case_clusters(
    diagnoses: DataFrame, max_gap_days: int = 7, min_patients: int = 3
) -> DataFrame:
    """Cluster cases of the same diagnosis that are connected by a shared doctor or patient.

    Two such cases are linked if they are at most ``max_gap_days`` apart. To avoid generating case
    pairs, each doctor's cases are first grouped into sessions, which are internally connected.
    Only patients who appear in multiple sessions add edges between them.
    """
    case_cols = ["diagnosis", "day", "doctor_id", "patient_id"]
    dated_cases = (
        filter_dated_cases(diagnoses).filter(isnotnull("doctor_id")).select(*case_cols)
    )
    sessions = with_sessions(
        dated_cases, ["diagnosis", "doctor_id"], "day", max_gap_days
    )
    cases = materialize(
        sessions.select(*case_cols, col("session_id").alias("node")).distinct()
    )
    edges = link_members(
        cases, ["diagnosis", "patient_id"], "day", "node", max_gap_days
    )

    # A session with no edges forms its own cluster, and most of these are too small to report.
    large_sessions = count_by(cases, ["node"]).filter(col("n") >= min_patients)
    clusters = large_sessions.join(connected_components(edges), "node", "full").select(
        "node", coalesce("component", "node").alias("cluster")
    )
    return (
        salted_join(cases, clusters, ["node"])
        .groupBy("diagnosis", "cluster")
        .agg(
            F.min(struct("day", "doctor_id")).alias("first"),
            F.max("day").alias("last_date"),
            count("*").alias("case_count"),
            count_distinct("patient_id").alias("patient_count"),
            count_distinct("doctor_id").alias("doctor_count"),
        )
        .filter(col("patient_count") >= min_patients)
        .select(
            "diagnosis",
            col("first.day").alias("first_date"),
            col("first.doctor_id").alias("first_doctor_id"),
            "last_date",
            "case_count",
            "patient_count",
            "doctor_count",
        )
    )
