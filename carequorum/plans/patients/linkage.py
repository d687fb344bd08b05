"""Probabilistic record linkage of delivered and stored patients by name, address and birth date.

Implements the Fellegi-Sunter (1969) model. Each field of a pair has a comparison level: same,
similar, different or unknown. Level probabilities among non-matches (u) are derived from value
frequencies; those among matches (m) are estimated without labels by expectation maximization (EM).
Patient ids are not compared, so the links also cover people who were delivered under a new id.

Blocking requires an exact match on two fields (blocking key ``opener``). Large blocks are split
into sub-blocks (key ``clue``) on the remaining fields. The more stored patients a sub-block has,
the weaker the evidence for any one of them, so the match probability is scaled by a ``share``.
"""

import math
import warnings
from collections.abc import Callable, Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from carequorum.functions.dates import calendar_day
from carequorum.functions.text import normal_form
from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join, salted_join
from carequorum.operators.partitions import repartition_by_size
from carequorum.operators.rows import with_columns_once
from carequorum.operators.skew import find_hot_keys
from carequorum.sources.layouts import PATIENT_FILE
from carequorum.sources.storage import materialize, release

FIELDS = ("given_name", "family_name", "address", "birth_date")
LEVELS = ("different", "similar", "same", "unknown")

# One person can plausibly have this many ids. In a sub-block with more stored ids, probabilities
# are scaled by this number divided by the id count.
_IDS_PER_PERSON = 5
_MAX_EM_STEPS = 1000
_KNOWN_LEVELS = 3
# A value in more than this fraction of distinct profiles is a placeholder, not chance agreement.
_PLACEHOLDER_SHARE = 0.05

# Each blocking rule requires an exact match on two fields. The other two are used for sub-blocking.
_BLOCKING_FIELD_PAIRS = tuple(combinations(FIELDS, 2))
_OTHER_FIELDS = tuple(
    [name for name in FIELDS if name not in pair] for pair in _BLOCKING_FIELD_PAIRS
)
_OTHER_FIELD_COLUMNS = ("third", "fourth")
_SUB_BLOCK_KEY = ("opener", "clue")

PatternCounts = Mapping[tuple[int, ...], float]
# Adds aggregates computed over each row's sub-block.
WithTotals = Callable[[DataFrame, Mapping[str, Column]], DataFrame]


def probabilistic_patient_linkage(
    patient_lines: DataFrame, patients: DataFrame, min_probability: float = 0.1
) -> DataFrame:
    """Return pairs of delivered and stored patient ids with their match probability.

    Each pair includes the comparison levels of its best-matching records. Similar names differ by
    one typo, similar addresses share a town, and similar dates differ in one component.
    """
    patient_profiles = materialize(
        _build_profiles(PATIENT_FILE.parse(patient_lines), False).union(
            _build_profiles(patients, True)
        )
    )
    profiles = materialize(_aggregate_profiles(patient_profiles))
    side_counts = profiles.agg(
        *(count_if(col(side) > 0) for side in ("delivered", "stored"))
    ).first()
    candidates = materialize(
        _candidate_pairs(profiles, sum(side_counts), min_probability)
    )

    patterns = count_by(candidates.filter(col("share") == 1), FIELDS).collect()
    prior, weights = _learn_weights(
        {tuple(row[:-1]): row.n for row in patterns},
        _count_pairs_by_level(profiles, sum(side_counts)),
        math.prod(side_counts),
    )

    field_weights = (get(lit(row.tolist()), name) for name, row in zip(FIELDS, weights))
    probability = col("share") / (1 + exp(-(prior + sum(field_weights))))
    links = candidates.withColumn("match_probability", probability)
    links = links.filter(col("match_probability") >= min_probability)
    id_mapping = salted_join(
        patient_profiles,
        profiles.select("profile", "number"),
        ["profile"],
        rows=sum(side_counts),
    )
    id_mapping = materialize(id_mapping.drop("profile"))
    release(patient_profiles, profiles)
    hot_keys = find_hot_keys(id_mapping, ["number"])
    for side, is_stored in (("delivered", False), ("stored", True)):
        side_ids = id_mapping.filter(col("is_stored") == is_stored)
        side_ids = side_ids.select(
            "number", col("patient_id").alias(f"{side}_patient_id")
        )
        links = links.withColumnRenamed(side, "number")
        links = salted_join(
            side_ids, links, ["number"], hot=hot_keys, rows=hot_keys.rows
        ).drop("number")

    levels = (get(lit(list(LEVELS)), name).alias(f"{name}_match") for name in FIELDS)
    return (
        links.groupBy("delivered_patient_id", "stored_patient_id")
        .agg(F.max(struct("match_probability", *levels)).alias("best"))
        .select("delivered_patient_id", "stored_patient_id", "best.*")
    )


def _build_profiles(patients: DataFrame, is_stored: bool) -> DataFrame:
    """Return distinct ``(patient_id, profile, is_stored)`` rows, with unknown fields as ``""``."""
    cleaned = patients.select(
        "patient_id",
        normal_form(col("patient_name")).alias("name"),
        normal_form(col("address")).alias("address"),
        calendar_day(col("date_of_birth")).cast("string").alias("birth_date"),
    ).fillna("")
    profile = struct(
        substring_index("name", " ", 1).alias("given_name"),
        regexp_replace("name", r"\A[^ ]* ?", "").alias("family_name"),
        "address",
        "birth_date",
    )
    source_flag = lit(is_stored).alias("is_stored")
    return cleaned.select(
        "patient_id", profile.alias("profile"), source_flag
    ).distinct()


def _aggregate_profiles(patient_profiles: DataFrame) -> DataFrame:
    """Return distinct profiles with a surrogate key ``number`` and their id count on each side."""
    return (
        patient_profiles.groupBy("profile")
        .agg(count_if(~col("is_stored")).alias("delivered"), count_if("is_stored"))
        .toDF("profile", "delivered", "stored")
        .withColumn("number", monotonically_increasing_id())
    )


def _similarity_hashes(field: Column, value: Column) -> Column:
    """Return the hash of a value of ``field``, followed by the hashes of its fuzzy variants.

    Two values are similar if they share a hash. An unknown value has none. The hashes take many
    times the space of the source string, so they are computed where they are used.
    """

    def hash_field(name: str) -> Column:
        variant_hashes = transform(
            _fuzzy_variants(name, value), lambda variant: xxhash64(lit(name), variant)
        )
        return array_prepend(
            array_distinct(variant_hashes), xxhash64(lit(f"={name}"), value)
        )

    hashes = coalesce(*(when(field == name, hash_field(name)) for name in FIELDS))
    return when(value != "", hashes).otherwise(array())


def _fuzzy_variants(field_name: str, value: Column) -> Column:
    if field_name == "address":
        return array(substring_index(value, " ", -1))
    if field_name == "birth_date":
        masks = {1: "yyyy", 6: "MM", 9: "dd"}
        return array(*(overlay(value, lit(mask), pos) for pos, mask in masks.items()))
    # Every single-character deletion of the name, plus the name itself.
    positions = sequence(lit(1), length(value) + 1)
    return transform(positions, lambda pos: overlay(value, lit(""), pos, lit(1)))


def _candidate_pairs(
    profiles: DataFrame, profile_count: int, min_probability: float
) -> DataFrame:
    """Generate and compare all pairs whose best sub-block ``share`` reaches ``min_probability``.

    Rows are partitioned by blocking key, so sub-blocking, pairing and comparison need no further
    shuffle. Rows with a hot blocking key stay distributed and get their totals from a lookup join.
    """
    blocks = _explode_blocking_keys(profiles)
    hot_keys = find_hot_keys(blocks, ["opener"])
    non_hot_blocks = _explode_blocking_keys(
        repartition_by_size(profiles, ["number"], profile_count)
    ).filter(~hot_keys.matches)
    non_hot_blocks = repartition_by_size(
        non_hot_blocks.repartition("opener"), ["opener"], hot_keys.rows
    )
    pairs = _generate_block_pairs(non_hot_blocks, _totals_by_window, min_probability)
    if not hot_keys:
        return pairs
    return pairs.union(
        _generate_block_pairs(
            blocks.filter(hot_keys.matches), _totals_by_lookup, min_probability
        )
    )


def _explode_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Emit a row per pair of known fields, with their hash as ``opener`` and the other two fields."""
    profile = col("profile")

    def build_block_entry(rule_index: int) -> Column:
        a, b = (profile[name] for name in _BLOCKING_FIELD_PAIRS[rule_index])
        blocking_key = when((a != "") & (b != ""), xxhash64(lit(rule_index), a, b))
        other_fields = (
            profile[name].alias(column)
            for name, column in zip(_OTHER_FIELDS[rule_index], _OTHER_FIELD_COLUMNS)
        )
        return struct(
            blocking_key.alias("opener"), lit(rule_index).alias("kind"), *other_fields
        )

    block_entries = inline(
        array(*map(build_block_entry, range(len(_BLOCKING_FIELD_PAIRS))))
    )
    return profiles.select("number", "delivered", "stored", block_entries).dropna(
        subset=["opener"]
    )


def _other_field_name(column: str) -> Column:
    """Return the name of the field a row holds in ``column``, one of ``_OTHER_FIELD_COLUMNS``."""
    return get(
        lit([names[_OTHER_FIELD_COLUMNS.index(column)] for names in _OTHER_FIELDS]),
        "kind",
    )


def _totals_by_window(clues: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    window = Window.partitionBy(*_SUB_BLOCK_KEY)
    return clues.withColumns(
        {name: total.over(window) for name, total in totals.items()}
    )


def _totals_by_lookup(clues: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    clues = materialize(clues)
    sub_block_totals = clues.groupBy(*_SUB_BLOCK_KEY).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(clues, materialize(sub_block_totals), _SUB_BLOCK_KEY)


def _generate_block_pairs(
    blocks: DataFrame, with_totals: WithTotals, min_probability: float
) -> DataFrame:
    """Generate and compare the candidate pairs within each block.

    Large blocks are split on the similarity hashes of each remaining field in turn. Sub-blocks
    whose share is too small are never paired, which avoids quadratic work on oversized blocks.
    """

    def with_share(clues: DataFrame) -> DataFrame:
        totals = {"all_delivered": F.sum("delivered"), "all_stored": F.sum("stored")}
        return (
            with_totals(clues, totals)
            .filter(least(*totals) > 0)
            .withColumn(
                "share", _IDS_PER_PERSON / greatest("all_stored", lit(_IDS_PER_PERSON))
            )
            .drop(*totals)
        )

    sub_blocks = with_share(blocks.withColumn("clue", col("opener")))
    sub_blocks = sub_blocks.withColumns(
        {
            name: _similarity_hashes(_other_field_name(name), col(name))
            for name in _OTHER_FIELD_COLUMNS
        }
    )
    for column in _OTHER_FIELD_COLUMNS:
        # XOR with 0 leaves the sub-block key unchanged, for the pairs that differ in this field.
        hashes = array_prepend(
            when(col("share") < 1, col(column)).otherwise(array()), 0
        )
        sub_blocks = sub_blocks.withColumn("trait", explode(hashes))
        sub_blocks = with_share(
            sub_blocks.withColumn("clue", col("clue").bitwiseXOR(col("trait")))
        )
    return _compare_pairs(
        _pair_with_stored_profiles(
            sub_blocks.filter(col("share") >= min_probability), with_totals
        )
    )


def _pair_with_stored_profiles(clues: DataFrame, with_totals: WithTotals) -> DataFrame:
    """Pair each delivered profile with the few stored profiles (``partner``) in its sub-block."""
    stored_profiles = collect_list(
        when(col("stored") > 0, struct("number", *_OTHER_FIELD_COLUMNS))
    )
    delivered = with_totals(clues, {"partners": stored_profiles}).filter(
        col("delivered") > 0
    )
    return delivered.withColumn("partner", explode("partners"))


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct pairs with their highest share and each field's index into ``LEVELS``."""
    same_level = LEVELS.index("same")

    def compare_column(column: str) -> Column:
        a, b = col(column), col("partner")[column]
        return (
            when(least(size(a), size(b)) == 0, LEVELS.index("unknown"))
            .when(get(a, 0) == get(b, 0), same_level)
            .when(arrays_overlap(a, b), LEVELS.index("similar"))
            .otherwise(LEVELS.index("different"))
        )

    def compare_field(name: str) -> Column:
        levels = (
            when(_other_field_name(column) == name, compare_column(column))
            for column in _OTHER_FIELD_COLUMNS
        )
        return coalesce(*levels, lit(same_level))

    # A pair gets the same share under every blocking rule it matches, so keep only the first rule.
    matching_rules = (
        when((col(a) == same_level) & (col(b) == same_level), rule_index)
        for rule_index, (a, b) in enumerate(_BLOCKING_FIELD_PAIRS)
    )
    profile_ids = col("number").alias("delivered"), col("partner.number").alias(
        "stored"
    )
    return (
        with_columns_once(pairs, {name: compare_field(name) for name in FIELDS})
        .filter(col("kind") == coalesce(*matching_rules))
        .groupBy("opener", *profile_ids, *FIELDS)
        .agg(F.max("share").alias("share"))
        .drop("opener")
    )


def _count_pairs_by_level(profiles: DataFrame, profile_count: int) -> np.ndarray:
    """Count all delivered-stored profile pairs by field and known comparison level.

    Counts are products of value frequencies. Names that share two fuzzy variants count twice.
    """
    sides = ("delivered", "stored")
    field_values = array(*(col("profile")[name] for name in FIELDS))
    value_counts = (
        profiles.select(*sides, posexplode(field_values).alias("field", "value"))
        .groupBy("field", "value")
        .agg(*(count_if(col(side) > 0).cast("double").alias(side) for side in sides))
        .filter(col("delivered") + col("stored") <= _PLACEHOLDER_SHARE * profile_count)
        .withColumn(
            "traits", _similarity_hashes(get(lit(list(FIELDS)), "field"), col("value"))
        )
    )
    pair_count = col("delivered") * col("stored")

    def sum_over_exact_values(count: Column) -> Column:
        return F.sum(when(col("is_value"), count))

    field_totals = (
        value_counts.select(
            "field", *sides, posexplode("traits").alias("place", "trait")
        )
        .groupBy("field", "trait", (col("place") == 0).alias("is_value"))
        .agg(
            *(F.sum(side).alias(side) for side in sides),
            F.sum(pair_count).alias("same"),
        )
        .groupBy("field")
        .agg(
            sum_over_exact_values(col("delivered"))
            * sum_over_exact_values(col("stored")),
            F.sum(pair_count - col("same")),
            sum_over_exact_values(col("same")),
        )
    )
    counts = np.zeros((len(FIELDS), _KNOWN_LEVELS))
    for field, known, similar, same in field_totals.collect():
        counts[field] = max(known - similar - same, 0), similar, same
    return counts


def _learn_weights(
    pattern_counts: PatternCounts, u_counts: np.ndarray, total_pairs: int
) -> tuple[float, np.ndarray]:
    """Estimate the prior log odds of a match and the match weight of each field and level by EM.

    The prior is relative to all pairs, not just the candidates, which were selected for agreement.
    """

    def to_log_probs(counts: np.ndarray) -> np.ndarray:
        smoothed = counts[:, :_KNOWN_LEVELS] + 0.5
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    patterns = sorted(pattern_counts)
    levels = np.array(patterns, dtype=int).reshape(-1, len(FIELDS))
    pair_counts = np.array(
        [pattern_counts[pattern] for pattern in patterns], dtype=float
    )
    weights = np.zeros((len(FIELDS), len(LEVELS)))
    posterior = ((levels == LEVELS.index("same")).sum(axis=1) >= 3).astype(float)
    for _ in range(_MAX_EM_STEPS):
        matches, previous_posterior = posterior * pair_counts, posterior
        prior = math.log((matches.sum() + 0.5) / (total_pairs - matches.sum() + 0.5))
        m_counts = np.array(
            [np.bincount(column, matches, len(LEVELS)) for column in levels.T]
        )
        weights[:, :_KNOWN_LEVELS] = to_log_probs(m_counts) - to_log_probs(u_counts)
        posterior = 1 / (
            1 + np.exp(-prior - weights[np.arange(len(FIELDS)), levels].sum(axis=1))
        )
        if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-9):
            return prior, weights
    warnings.warn(
        f"The linkage weights did not converge in {_MAX_EM_STEPS} steps.", stacklevel=2
    )
    return prior, weights
