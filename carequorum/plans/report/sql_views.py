"""The standard questions as SQL over views, which remain available for ad hoc queries."""

from pyspark.sql import DataFrame

from carequorum.functions.dates import year_prefixes
from carequorum.operators.views import derived_view, register_views
from carequorum.plans.report.questions import COHORT_YEAR, VISIT_YEAR
from carequorum.sources.layouts import DIAGNOSIS_FILE, PATIENT_FILE, FileLayout

_MEDICINE_COUNTS_SQL = """
SELECT diag_date, prescription_id, diagnosis_rows * medicine_rows AS medicine_count
FROM (
    SELECT diag_date, prescription_id, count(*) AS diagnosis_rows
    FROM diagnoses WHERE {is_visit_year} GROUP BY ALL
)
JOIN (SELECT prescription_id, count(medicine_id) AS medicine_rows FROM prescriptions GROUP BY ALL)
USING (prescription_id)
"""

# The outer aggregates turn an empty result into a row with a null date and a count of 0.
_ANSWERS_SQL = """
WITH busiest AS (
    SELECT diag_date, count(*) AS n FROM diagnoses WHERE {is_visit_year}
    GROUP BY diag_date ORDER BY n DESC, diag_date LIMIT 1
), largest AS (
    SELECT diag_date, medicine_count AS n FROM medicine_counts ORDER BY n DESC, diag_date LIMIT 1
)
SELECT 'q21' AS label, CAST(NULL AS STRING) AS diag_date, count(*) AS row_count
FROM patients WHERE {is_cohort_year}
UNION ALL SELECT 'q22', min(diag_date), coalesce(min(n), 0) FROM busiest
UNION ALL SELECT 'q23', min(diag_date), coalesce(min(n), 0) FROM largest
"""


def publish_views(
    patients: DataFrame,
    prescriptions: DataFrame,
    diagnoses: DataFrame,
    year: int = VISIT_YEAR,
) -> DataFrame:
    """Register views for the three tables, with date parts, and ``medicine_counts`` for ``year``.

    Returns the ``medicine_counts`` view.
    """
    register_views(
        patients=PATIENT_FILE.with_date_parts(patients),
        prescriptions=prescriptions,
        diagnoses=DIAGNOSIS_FILE.with_date_parts(diagnoses),
    )
    query = _MEDICINE_COUNTS_SQL.format(
        is_visit_year=_year_predicate(DIAGNOSIS_FILE, year)
    )
    return derived_view(diagnoses.sparkSession, "medicine_counts", query)


def sql_view_answers(
    patients: DataFrame,
    prescriptions: DataFrame,
    diagnoses: DataFrame,
    cohort_year: int = COHORT_YEAR,
    visit_year: int = VISIT_YEAR,
) -> DataFrame:
    """Register and query the views, returning answers as ``(label, diag_date, row_count)`` rows."""
    publish_views(patients, prescriptions, diagnoses, visit_year)
    query = _ANSWERS_SQL.format(
        is_cohort_year=_year_predicate(PATIENT_FILE, cohort_year),
        is_visit_year=_year_predicate(DIAGNOSIS_FILE, visit_year),
    )
    return diagnoses.sparkSession.sql(query)


def _year_predicate(layout: FileLayout, year: int) -> str:
    prefix_filters = (
        f"{layout.date_column} LIKE '{prefix}%'" for prefix in year_prefixes(year)
    )
    return f"({' OR '.join(prefix_filters)}) AND {layout.year_column} = {year:d}"
