"""Normalization and parsing of free-text fields: names, addresses, diagnoses and dosages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    try_element_at,
    when,
)

# Matches a dosage's leading amount and mass unit, as in "2.5 mg at night" or "40mcg/day".
_MASS_PATTERN = r"(?i)\A *([0-9]+(?:\.[0-9]+)?) *(mg|mcg|g)(?:[ /]|\z)"
_MILLIGRAMS_PER_UNIT = {"mcg": 0.001, "mg": 1.0, "g": 1000.0}


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return when(trim(text) != "", lower(trim(text)))


def normalize_nfc(text: Column) -> Column:
    """Normalize the text to Unicode NFC.

    Spark has no built-in function for this, but it bundles ICU. Calling ICU keeps execution in the
    JVM, and ASCII text skips the call.
    """
    has_non_ascii = octet_length(text) != length(text)
    nfc = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(has_non_ascii, nfc).otherwise(text)


def normal_form(text: Column) -> Column:
    """Normalize the text to Unicode NFC, lowercase and trim it, and collapse repeated spaces."""
    cleaned = trim(lower(normalize_nfc(text)))
    return when(text.contains("  "), regexp_replace(cleaned, " {2,}", " ")).otherwise(
        cleaned
    )


def town_of(address: Column) -> Column:
    """Extract the town as the lowercased last word of an address, or null if it is blank."""
    return normalize_text(substring_index(trim(address), " ", -1))


def milligrams(dosage: Column) -> Column:
    """Convert a dosage's leading mass to milligrams, or null if it does not start with one."""
    amount = nullif(regexp_extract(dosage, _MASS_PATTERN, 1), lit("")).cast("double")
    unit = lower(regexp_extract(dosage, _MASS_PATTERN, 2))
    conversion_factors = map_from_arrays(
        lit(list(_MILLIGRAMS_PER_UNIT)), lit(list(_MILLIGRAMS_PER_UNIT.values()))
    )
    return amount * try_element_at(conversion_factors, unit)
