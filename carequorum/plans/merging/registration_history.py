"""Patient registration history (SCD Type 2) and point-in-time lookups against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, lit, struct

from carequorum.operators.joins import salted_join
from carequorum.operators.skew import find_hot_keys
from carequorum.operators.timelines import (
    GREATEST,
    LEAST,
    TOTAL,
    aggregate_preceding_rows,
)
from carequorum.plans.merging.patient_register import (
    DETAIL_COLUMNS,
    deduplicate_patients,
)
from carequorum.sources.layouts import DIAGNOSIS_FILE, PATIENT_FILE
from carequorum.sources.storage import materialize

_VERSION_COLUMNS = ["version_no", "valid_from", "valid_to", *DETAIL_COLUMNS]


def registration_versions(patients: DataFrame, patient_lines: DataFrame) -> DataFrame:
    """Build patient versions valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The stored record is version 0 and has a null ``valid_from``. The last line for each timestamp
    starts a new version unless the details are unchanged. The current version has a null
    ``valid_to``.
    """
    last_line = F.max(struct("line_no", *DETAIL_COLUMNS)).alias("last")
    delivered = (
        PATIENT_FILE.parse(patient_lines)
        .groupBy("patient_id", col("received_at").alias("valid_from"))
        .agg(last_line)
        .select(
            "patient_id", "valid_from", *(f"last.{name}" for name in DETAIL_COLUMNS)
        )
    )
    states = materialize(
        delivered.unionByName(deduplicate_patients(patients), allowMissingColumns=True)
    )
    hot_keys = find_hot_keys(states, ["patient_id"])
    order_by = ["valid_from"]

    details = struct(*DETAIL_COLUMNS)
    state = struct("valid_from", details.alias("details"))
    changes = aggregate_preceding_rows(
        states, hot_keys, order_by, "previous", GREATEST, state
    )
    changes = changes.filter(~equal_null("previous.details", details))
    is_delivered = isnotnull("valid_from").cast("int")
    numbered = aggregate_preceding_rows(
        changes, hot_keys, order_by, "earlier", TOTAL, is_delivered
    )
    numbered = numbered.withColumn(
        "version_no", (col("earlier") + is_delivered).cast("int")
    )
    valid_from = col("valid_from")
    versions = aggregate_preceding_rows(
        numbered, hot_keys, order_by, "valid_to", LEAST, valid_from, backwards=True
    )
    return versions.select("patient_id", *_VERSION_COLUMNS)


def versions_at_arrival(diagnosis_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each well-formed line to its patient's version as of ``received_at``; nulls if none.

    Arrivals and versions are unioned into one timeline to avoid the row explosion of a range join.
    """
    lines = DIAGNOSIS_FILE.parse(diagnosis_lines).select(
        "line_no", "patient_id", "received_at"
    )
    lines = materialize(lines)
    version_starts = versions.select(
        "patient_id",
        col("valid_from").alias("received_at"),
        struct(*_VERSION_COLUMNS).alias("begins"),
    )
    # The flag is null for versions, so an arrival sorts after a version with the same timestamp.
    arrivals = lines.select("patient_id", "received_at", lit(True).alias("is_arrival"))
    hot_keys = find_hot_keys(
        version_starts.unionByName(arrivals, allowMissingColumns=True), ["patient_id"]
    )
    timeline = version_starts.unionByName(arrivals.distinct(), allowMissingColumns=True)
    order_by = ["received_at", "is_arrival"]
    as_of_versions = aggregate_preceding_rows(
        timeline, hot_keys, order_by, "version", GREATEST, col("begins")
    )
    as_of_versions = as_of_versions.filter("is_arrival").select(
        "patient_id", "received_at", "version"
    )
    joined = salted_join(
        lines, as_of_versions, ["patient_id", "received_at"], hot=hot_keys
    )
    return joined.select("line_no", "patient_id", "version.*")
