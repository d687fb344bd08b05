"""Privacy jobs that run on a data folder."""

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession

from carequorum.plans.privacy import research, retention
from carequorum.sources.storage import scratch_path, write_table
from carequorum.sources.tables import read_tables

# Spark redacts properties with "secret" in the name from its logs; a command line is not redacted.
SECRET_PROPERTY = "spark.carequorum.pseudonymSecret"


def research_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, secret: str = ""
) -> DataFrame:
    """Publish generalized, pseudonymized diagnoses, using a one-off random secret if none is set."""
    secret = secret or spark.conf.get(SECRET_PROPERTY, None) or secrets.token_hex(32)
    rows = research.research_release(
        *read_tables(spark, data_dir, "patients", "diagnoses"), secret
    )
    return write_table(rows, output_dir or scratch_path(spark))


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = retention.CUTOFF.isoformat(),
) -> DataFrame:
    """Publish the tables without the patients last seen before a cutoff, and log the erasures."""
    tables = read_tables(spark, data_dir, "patients", "diagnoses", "prescriptions")
    purged = retention.purge(*tables, datetime.date.fromisoformat(cutoff))
    return retention.publish(purged, output_dir or scratch_path(spark)).erasure_log
