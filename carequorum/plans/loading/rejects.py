"""Rejected line handling: strict validation, quarantine and recovery.

Inputs are DataFrames of raw lines ``(line_no, line)``, keyed by file layout.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    split,
    transform,
    translate,
    trim,
    when,
)

from carequorum.functions.dates import is_readable_date
from carequorum.operators.fields import (
    apply_schema,
    field,
    filter_field_count,
    filter_numeric_key,
)
from carequorum.operators.rows import union_all, with_columns_once
from carequorum.plans.loading.loaders import partition_columns
from carequorum.sources.layouts import PATIENT_FILE, FileLayout
from carequorum.sources.storage import materialize, write_table
from carequorum.sources.text import write_lines


def strict_load_gate(
    files: Mapping[FileLayout, DataFrame], output_dir: str
) -> DataFrame:
    """Publish the files that pass strict validation and return line counts for every file.

    Each line is well-formed, dropped during cleaning, or fatal. Files with a fatal line are not
    written; the rest are written as typed tables to ``<output_dir>/<file name>``.
    """
    summary = materialize(
        union_all(
            _summarize_line_counts(layout, lines) for layout, lines in files.items()
        )
    )
    passed_files = {row.file_name for row in summary.filter("passed").collect()}
    for layout, lines in files.items():
        if layout.name in passed_files:
            records = layout.load(lines, "fail")
            write_table(
                records, f"{output_dir}/{layout.name}", partition_columns(layout)
            )
    return summary


def _summarize_line_counts(layout: FileLayout, lines: DataFrame) -> DataFrame:
    is_fatal = isnotnull("reason") & ~col("is_stray")
    return layout.classify(lines).agg(
        lit(layout.name).alias("file_name"),
        count("*").alias("line_count"),
        count_if(isnull("reason")).alias("well_formed_lines"),
        count_if("is_stray").alias("dropped_lines"),
        count_if(is_fatal).alias("fatal_lines"),
        F.min(when(is_fatal, col("line_no"))).alias("first_fatal_line_no"),
        (count_if(is_fatal) == 0).alias("passed"),
    )


def rejected_lines(layout: FileLayout, lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with the first applicable rejection ``reason``."""
    rejected = layout.classify(lines).filter(isnotnull("reason"))
    file_name = lit(layout.name).alias("file_name")
    return rejected.select(file_name, "line_no", "reason", "field_count", "line")


def quarantine_bad_lines(
    files: Mapping[FileLayout, DataFrame], output_dir: str
) -> DataFrame:
    """Write valid lines as text to ``accepted/<file name>`` and the rest to a ``quarantine`` table.

    Returns the quarantine table, which is partitioned by file name and reason.
    """
    for layout, lines in files.items():
        write_lines(layout.parse(lines), f"{output_dir}/accepted/{layout.name}")
    partition_cols = ["file_name", "reason"]
    rejected = union_all(
        rejected_lines(layout, lines) for layout, lines in files.items()
    )
    return write_table(
        rejected.hint("rebalance", *partition_cols),
        f"{output_dir}/quarantine",
        partition_cols,
    )


def recover_rejected_patients(lines: DataFrame) -> DataFrame:
    """Recover patient records rejected only because of quotes, extra spaces or slashes in dates."""
    has_balanced_quotes = regexp_count("line", lit('"')) % 2 == 0
    rejected = rejected_lines(PATIENT_FILE, lines).filter(has_balanced_quotes)
    parsed = with_columns_once(rejected, {"fields": _unquoted_fields(col("line"))})
    parsed = filter_numeric_key(
        filter_field_count(parsed, len(PATIENT_FILE.schema)), field(0)
    )
    return (
        apply_schema(parsed, PATIENT_FILE.schema, "drop")
        .withColumn("date_of_birth", translate("date_of_birth", "/", "-"))
        .filter(is_readable_date(col("date_of_birth")))
        .select("line_no", *PATIENT_FILE.schema.names)
    )


def _unquoted_fields(line: Column) -> Column:
    # Splitting on quotes yields alternating unquoted and quoted segments. Replace unquoted commas
    # with newlines, which cannot occur within a line, then split on the newlines.
    def replace_delimiters(segment: Column, index: Column) -> Column:
        return when(index % 2 == 0, translate(segment, ",", "\n")).otherwise(segment)

    delimited = array_join(transform(split(line, '"'), replace_delimiters), "")
    return transform(split(delimited, "\n"), lambda value: trim(value))
