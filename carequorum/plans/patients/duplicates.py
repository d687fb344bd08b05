"""Duplicate detection for people who are registered under several patient ids.

Only valid birth dates can match. Names and addresses are trimmed and lowercased before comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
)

from carequorum.functions.dates import is_readable_date, year_number
from carequorum.functions.text import normalize_text
from carequorum.operators.components import connected_components, link_members
from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join, many_to_many_join, salted_join
from carequorum.operators.near_texts import find_similar_pairs
from carequorum.operators.periods import filter_valid_dates
from carequorum.sources.storage import materialize


def patient_name_near_matches(patients: DataFrame) -> DataFrame:
    """Find pairs of ids with the same birth date and names within an edit distance of two."""
    with_birth_date = filter_valid_dates(patients, "date_of_birth")
    normalized = with_birth_date.select(
        "day", normalize_text(col("patient_name")).alias("text"), "patient_id"
    )
    patient_names = materialize(normalized.filter(isnotnull("text")).distinct())

    # Compare each distinct name once, regardless of how many ids share it.
    name_counts = materialize(count_by(patient_names, ["day", "text"]))
    exact_matches = name_counts.filter(col("n") > 1).select(
        "day", "text", col("text").alias("other_text"), lit(0).alias("distance")
    )
    matches = materialize(
        find_similar_pairs(name_counts.drop("n"), "day").unionByName(exact_matches)
    )

    left = materialize(lookup_join(patient_names, matches, ["day", "text"]))
    right = patient_names.toDF("day", "other_text", "other_id")
    return (
        many_to_many_join(left, right, ["day", "other_text"])
        .filter(col("patient_id") != col("other_id"))
        .groupBy(
            least("patient_id", "other_id").alias("patient_id_a"),
            greatest("patient_id", "other_id").alias("patient_id_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Assign each id a ``person_id``: the smallest id in its connected component of matches.

    Two registrations match if they share the birth date and either the name or the address.
    """
    match_fields = array(
        normalize_text(col("patient_name")), normalize_text(col("address"))
    )
    match_keys = filter_valid_dates(patients, "date_of_birth").select(
        "patient_id", "day", posexplode(match_fields).alias("trait", "value")
    )
    edges = link_members(
        match_keys.dropna(), ["day", "trait", "value"], "day", "patient_id"
    )

    components = connected_components(edges).withColumnRenamed("node", "patient_id")
    clusters = components.groupBy("component").agg(
        F.min("patient_id").alias("person_id"), count("*").alias("id_count")
    )
    return (
        patients.select("patient_id")
        .distinct()
        .join(salted_join(components, clusters, ["component"]), "patient_id", "left")
        .select(
            "patient_id",
            coalesce("person_id", "patient_id").alias("person_id"),
            coalesce("id_count", lit(1)).alias("id_count"),
        )
    )


def birth_cohort_people(patients: DataFrame) -> DataFrame:
    """Measure how much duplicate records and registrations inflate each birth cohort.

    Counts records, distinct ids and distinct people per birth year, using parseable dates only.
    """
    birth_date = col("date_of_birth")
    with_birth_year = patients.filter(is_readable_date(birth_date)).withColumn(
        "birth_year", year_number(birth_date)
    )
    return (
        count_by(with_birth_year, ["patient_id", "birth_year"])
        .join(patient_identity_clusters(patients), "patient_id")
        .groupBy("birth_year")
        .agg(
            F.sum("n").alias("record_count"),
            count("*").alias("id_count"),
            count_distinct("person_id").alias("person_count"),
        )
    )
