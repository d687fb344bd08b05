"""Screen medicines for side effects using sequence symmetry analysis of first occurrences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, sqrt

from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join, salted_join
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.skew import HotKeys, find_hot_keys, apply_per_key, probe_keys
from carequorum.plans.medicines.lists import join_medicines
from carequorum.sources.storage import materialize

WINDOW_DAYS = 90
MIN_PATIENTS = 3


def medicine_side_effect_signals(
    diagnoses: DataFrame,
    prescriptions: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_patients: int = MIN_PATIENTS,
) -> DataFrame:
    """Count patients first diagnosed within ``window_days`` after or before starting a medicine.

    If the medicine has no effect, both sequences are equally likely; ``z_score`` measures the
    deviation from that. Same-day events are excluded. A medicine-diagnosis pair is reported only
    if ``patients_after`` is at least ``min_patients``.
    """
    patient_hot_keys, usage_hot_keys = probe_keys(
        diagnoses, ["patient_id"], ["prescription_id"]
    )
    join_hot_keys = usage_hot_keys, find_hot_keys(prescriptions, ["prescription_id"])
    visits = filter_valid_dates(diagnoses, "diag_date")
    row_count = sum(side.rows for side in join_hot_keys)
    first_usages = _first_occurrence_dates(
        visits, "prescription_id", patient_hot_keys, patient_hot_keys.rows
    )
    prescribed = join_medicines(first_usages, prescriptions, join_hot_keys)
    first_exposures = materialize(
        _first_occurrence_dates(prescribed, "medicine_id", patient_hot_keys, row_count)
    )
    exposure_counts = materialize(
        count_by(first_exposures, ["medicine_id"], "exposed_patients")
    )

    # Each join side has one row per patient and medicine or diagnosis, regardless of visit count.
    onsets = _first_occurrence_dates(
        visits, "diagnosis", patient_hot_keys, row_count
    ).withColumnRenamed("day", "onset")
    days_to_onset = datediff("onset", "day")
    after = col("patients_after")
    before = col("patients_before")
    signals = (
        salted_join(
            first_exposures,
            onsets,
            ["patient_id"],
            hot=patient_hot_keys,
            spread_by=["medicine_id"],
            rows=row_count,
        )
        .filter(F.abs(days_to_onset).between(1, window_days))
        .groupBy("medicine_id", "diagnosis")
        .agg(
            count_if(days_to_onset > 0).alias("patients_after"),
            count_if(days_to_onset < 0),
        )
        .toDF("medicine_id", "diagnosis", "patients_after", "patients_before")
        .filter(after >= min_patients)
    )
    z_score = ((after - before) / sqrt(after + before)).alias("z_score")
    return lookup_join(signals, exposure_counts, ["medicine_id"]).select(
        "medicine_id", "diagnosis", "exposed_patients", after, before, z_score
    )


def _first_occurrence_dates(
    events: DataFrame, item_col: str, hot_keys: HotKeys, row_count: int
) -> DataFrame:
    def get_earliest_dates(df: DataFrame) -> DataFrame:
        return df.groupBy("patient_id", item_col).agg(F.min("day").alias("day"))

    return apply_per_key(
        events.dropna(subset=[item_col]), hot_keys, get_earliest_dates, row_count
    )
