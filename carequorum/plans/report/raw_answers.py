"""Answers to the standard questions, computed from raw lines in two key comparison modes.

The *numeric* mode compares years and ids as integers. The *text* mode compares them as raw
strings, so ``007`` does not equal ``7``. A mismatch means a key is formatted inconsistently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    element_at,
    equal_null,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from carequorum.functions.dates import year_text
from carequorum.operators.counting import count_by
from carequorum.operators.periods import filter_year
from carequorum.operators.ranking import ordered_concat, value_with_max_count
from carequorum.operators.rows import OnError
from carequorum.operators.views import labelled_report, register_views
from carequorum.plans.epidemics.votes import monthly_histograms, verdicts
from carequorum.plans.report.questions import COHORT_YEAR, VISIT_YEAR
from carequorum.sources.filesystem import require_empty_folder
from carequorum.sources.layouts import DIAGNOSIS_FILE, PATIENT_FILE, PRESCRIPTION_FILE
from carequorum.sources.storage import materialize
from carequorum.sources.text import scan_lines, write_lines

# Report labels: the three questions in numeric mode, the same three in text mode, and the
# epidemic months.
QUESTIONS = ("birth_cohort", "busiest_day", "largest_prescription")
NUMERIC_LABELS = ("q21", "q22", "q23")
TEXT_LABELS = ("q31", "q32", "q33")
EPIDEMIC_LABEL = "q4"


def answer_cross_check(
    patient_lines: DataFrame,
    prescription_lines: DataFrame,
    diagnosis_lines: DataFrame,
    cohort_year: int = COHORT_YEAR,
    visit_year: int = VISIT_YEAR,
) -> DataFrame:
    """Return one row per question with its date and count in both modes, and whether they match."""
    answers = _compute_numeric_and_text_answers(
        PATIENT_FILE.parse(patient_lines),
        PRESCRIPTION_FILE.parse(prescription_lines),
        DIAGNOSIS_FILE.parse(diagnosis_lines),
        cohort_year,
        visit_year,
    )
    is_match = equal_null("numeric_date", "text_date") & equal_null(
        "numeric_count", "text_count"
    )
    return answers.withColumn("agrees", is_match)


def clinical_report(
    spark: SparkSession,
    patients_path: str,
    prescriptions_path: str,
    diagnoses_path: str,
    output_dir: str,
    on_error: OnError = "drop",
    cohort_year: int = COHORT_YEAR,
    visit_year: int = VISIT_YEAR,
) -> DataFrame:
    """Read the three raw files and write the seven answers, in order, as one text file.

    The typed tables stay available as the views ``patients``, ``prescriptions`` and ``diagnoses``.
    With ``on_error="fail"``, any malformed line fails the job, except for patient lines dropped by
    the layout's pre-filter.
    """
    require_empty_folder(spark, output_dir)
    patients = PATIENT_FILE.parse(scan_lines(spark, patients_path), on_error)
    prescriptions = PRESCRIPTION_FILE.parse(
        scan_lines(spark, prescriptions_path), on_error
    )
    diagnoses = DIAGNOSIS_FILE.parse(scan_lines(spark, diagnoses_path), on_error)
    register_views(
        patients=PATIENT_FILE.with_date_parts(patients.drop("line")),
        prescriptions=prescriptions.drop("line"),
        diagnoses=DIAGNOSIS_FILE.with_date_parts(diagnoses.drop("line")),
    )

    answers = _labelled(
        _compute_numeric_and_text_answers(
            patients, prescriptions, diagnoses, cohort_year, visit_year
        )
    )
    with_raw_doctor_ids = diagnoses.withColumn(
        "doctor_id", DIAGNOSIS_FILE.as_written("doctor_id")
    )
    epidemics = verdicts(monthly_histograms(with_raw_doctor_ids))
    epidemic_list = ordered_concat(
        epidemics, ["year_month"], ["year_month", "diagnosis"]
    )
    answers = answers.unionByName(
        epidemic_list.withColumn("label", lit(EPIDEMIC_LABEL))
    )

    report = materialize(
        labelled_report(answers, [*NUMERIC_LABELS, *TEXT_LABELS, EPIDEMIC_LABEL])
    )
    write_lines(report, output_dir)
    return report


def _compute_numeric_and_text_answers(
    patients: DataFrame,
    prescriptions: DataFrame,
    diagnoses: DataFrame,
    cohort_year: int,
    visit_year: int,
) -> DataFrame:
    """Answer the three questions in both comparison modes with a single scan of each file."""
    cohort, busiest, largest = QUESTIONS
    null_date = lit(None).cast("string")
    text_cohort_count = count_if(year_text(col("date_of_birth")) == str(cohort_year))
    cohort_answers = _filter_lines_by_year(patients, "date_of_birth", cohort_year).agg(
        array(
            _answer_struct(
                cohort, null_date, F.count("*"), null_date, text_cohort_count
            )
        ).alias("answers")
    )

    def find_peak_day(question: str, metric: str) -> Column:
        columns = []
        for count_col in (f"numeric_{metric}", f"text_{metric}"):
            columns += [
                value_with_max_count("diag_date", count_col),
                zeroifnull(F.max(count_col)),
            ]
        return _answer_struct(question, *columns)

    peak_day_answers = _daily_counts(prescriptions, diagnoses, visit_year).agg(
        array(find_peak_day(busiest, "lines"), find_peak_day(largest, "pairs")).alias(
            "answers"
        )
    )
    return cohort_answers.unionByName(peak_day_answers).select(inline("answers"))


def _filter_lines_by_year(lines: DataFrame, date_column: str, year: int) -> DataFrame:
    # Spark pushes the substring filter below parsing, unless a strict load must validate every line.
    return filter_year(
        lines.filter(col("line").contains(f"{year}-")), date_column, year
    )


def _answer_struct(question: str, *values: Column) -> Column:
    names = ("numeric_date", "numeric_count", "text_date", "text_count")
    fields = (value.alias(name) for name, value in zip(names, values, strict=True))
    return struct(lit(question).alias("question"), *fields)


def _daily_counts(
    prescriptions: DataFrame, diagnoses: DataFrame, year: int
) -> DataFrame:
    """Count diagnosis lines and the largest prescription's joined rows, per date and mode.

    A count is null if the date does not qualify for it. Both sides are pre-aggregated by raw id
    string and joined on the numeric id, since ids that are equal as text are also equal as numbers.
    """
    year_diagnoses = _filter_lines_by_year(diagnoses, "diag_date", year)
    diagnosis_counts = count_by(
        year_diagnoses.withColumn(
            "used_as", DIAGNOSIS_FILE.as_written("prescription_id")
        ),
        ["prescription_id", "diag_date", "used_as"],
        "lines",
    )
    medicine_counts = count_by(
        prescriptions.withColumn(
            "listed_as", PRESCRIPTION_FILE.as_written("prescription_id")
        ),
        ["prescription_id", "listed_as"],
        "medicines",
    )

    pair_count = col("lines") * col("medicines")
    per_raw_id = (
        diagnosis_counts.join(medicine_counts, "prescription_id", "left")
        .groupBy("prescription_id", "diag_date", "used_as", "lines")
        .agg(
            F.sum(pair_count).alias("pairs"),
            F.sum(when(col("used_as") == col("listed_as"), pair_count)).alias(
                "text_pairs"
            ),
        )
    )
    per_prescription = per_raw_id.groupBy("prescription_id", "diag_date").agg(
        F.sum("lines").alias("lines"),
        F.sum("pairs").alias("pairs"),
        F.max("text_pairs").alias("text_pairs"),
    )
    matches_year_text = year_text(col("diag_date")) == str(year)
    return per_prescription.groupBy("diag_date").agg(
        F.sum("lines").alias("numeric_lines"),
        F.max("pairs").alias("numeric_pairs"),
        when(matches_year_text, F.sum("lines")).alias("text_lines"),
        when(matches_year_text, F.max("text_pairs")).alias("text_pairs"),
    )


def _labelled(answers: DataFrame) -> DataFrame:
    """Unpivot to ``(label, value)`` rows: the count for the birth cohort, otherwise the date."""
    question_index = array_position(lit(list(QUESTIONS)), col("question")).cast("int")

    def build_entry(mode: str, labels: tuple[str, ...]) -> Column:
        count = col(f"{mode}_count").cast("string")
        date = col(f"{mode}_date")
        return struct(
            element_at(lit(list(labels)), question_index).alias("label"),
            when(col("question") == "birth_cohort", count)
            .otherwise(date)
            .alias("value"),
        )

    entries = array(
        build_entry("numeric", NUMERIC_LABELS), build_entry("text", TEXT_LABELS)
    )
    return answers.select(inline(entries))
