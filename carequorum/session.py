"""Spark session setup for the CLI, and concurrent execution of independent jobs in a session."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_DEFAULTS = {
    # Let AQE split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(properties: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    conf = SparkConf().setAll(list({**_DEFAULTS, **(properties or {})}.items()))
    return SparkSession.builder.appName("carequorum").config(conf=conf).getOrCreate()


def run_concurrently(
    action: Callable[[DataFrame], Result], tables: Sequence[DataFrame]
) -> list[Result]:
    """Run an action on each table concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(action), df)
            for df in tables
        ]
        return [future.result() for future in futures]
