"""De-identified diagnoses for research, with pseudonymization and small-group suppression."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, sha2, struct, unhex, when

from carequorum.functions.dates import is_readable_date, format_year_month, year_number
from carequorum.functions.text import town_of
from carequorum.operators.counting import count_by, count_distinct_by
from carequorum.operators.joins import lookup_join
from carequorum.operators.periods import filter_valid_dates
from carequorum.sources.storage import materialize

MIN_PATIENTS = 5

# The block size of SHA-256, and the inner and outer padding bytes of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def research_release(
    patients: DataFrame,
    diagnoses: DataFrame,
    secret: str,
    min_patients: int = MIN_PATIENTS,
) -> DataFrame:
    """Return de-identified ``(pseudonym, birth_decade, town, year_month, diagnosis)`` rows.

    Only non-null diagnoses with a valid date are included. A (birth decade, town) group with fewer
    than ``min_patients`` patients has its town set to null, and is suppressed if the resulting
    group is still too small. Diagnoses with fewer than ``min_patients`` released patients are set
    to null. Rows are partitioned and sorted by output columns only, so their order does not leak
    patient ids or exact dates.
    """
    cases = filter_valid_dates(diagnoses.filter(isnotnull("diagnosis")), "diag_date")
    cases = cases.select(
        "patient_id", format_year_month(col("day")).alias("year_month"), "diagnosis"
    )
    released_patients = materialize(
        _pseudonymize_patients(patients, cases, secret, min_patients)
    )
    released_cases = materialize(lookup_join(cases, released_patients, ["patient_id"]))

    patient_counts = count_distinct_by(released_cases, ["diagnosis"], "patient_id")
    common_diagnoses = materialize(patient_counts.filter(col("n") >= min_patients))
    masked_diagnosis = when(isnotnull("n"), col("diagnosis")).alias("diagnosis")
    return (
        lookup_join(released_cases, common_diagnoses, ["diagnosis"], "left")
        .select("pseudonym", "birth_decade", "town", "year_month", masked_diagnosis)
        .hint("rebalance", "pseudonym", "year_month")
        .sortWithinPartitions("pseudonym", "year_month", "diagnosis")
    )


def pseudonym(patient_id: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the patient id cast to a string.

    The key is part of the query plan, so keep Spark's event logs as private as the secret itself.
    """
    key = secret.encode()
    if not key:
        raise ValueError("Pseudonyms need a secret.")
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    inner_key, outer_key = (
        lit(bytes(b ^ pad for b in key.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in _HMAC_PADS
    )
    inner_digest = sha2(
        concat(inner_key, patient_id.cast("string").cast("binary")), 256
    )
    return sha2(concat(outer_key, unhex(inner_digest)), 256)


def _pseudonymize_patients(
    patients: DataFrame, cases: DataFrame, secret: str, min_patients: int
) -> DataFrame:
    birth_date = col("date_of_birth")
    year = F.min(when(is_readable_date(birth_date), year_number(birth_date)))
    demographics = patients.groupBy("patient_id").agg(
        (year - year % 10).alias("birth_decade"),
        F.min(town_of(col("address"))).alias("town"),
    )
    # Wrap the decade and town in a struct to make joins on them null-safe.
    patient_groups = materialize(
        cases.select("patient_id")
        .distinct()
        .join(demographics, "patient_id", "left")
        .select("patient_id", struct("birth_decade", "town").alias("group"))
    )
    masked_town = when(col("n") >= min_patients, col("group.town"))
    generalized_group = col("group").withField("town", masked_town)
    groups = count_by(patient_groups, ["group"]).withColumn("shown", generalized_group)
    large_groups = (
        groups.groupBy("shown")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_patients)
    )
    released_groups = materialize(groups.join(large_groups, "shown", "semi"))
    return lookup_join(patient_groups, released_groups, ["group"]).select(
        "patient_id", pseudonym(col("patient_id"), secret).alias("pseudonym"), "shown.*"
    )
