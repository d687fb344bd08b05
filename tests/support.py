"""Helpers for building inputs and comparing results."""

import datetime
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carequorum import settings
from carequorum.sources import versioned
from carequorum.sources.tables import DELIVERED_LINES_SCHEMA, DIAGNOSES_SCHEMA, SCHEMAS

# Low thresholds force small inputs to use the plans intended for large, skewed tables.
LOW_THRESHOLDS_CONF = {
    settings.HOT_KEY_ROWS.key: 5,
    settings.BROADCAST_BYTES.key: 0,
    settings.BLOCK_EDGES.key: 24,
    settings.PAIR_BLOCK_SIZE.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parse_utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_diagnoses_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from (patient, doctor, date, diagnosis, prescription) tuples."""
    return create_df(spark, DIAGNOSES_SCHEMA, rows)


def create_delivery_df(
    spark: SparkSession, received_at: str, first_line_no: int, *lines: str
) -> DataFrame:
    rows = [
        (line_no, parse_utc(received_at), line)
        for line_no, line in enumerate(lines, first_line_no)
    ]
    return create_df(spark, DELIVERED_LINES_SCHEMA, rows)


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all six source tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert result.schema.names == expected.schema.names
    # Timestamps may be stored without a time zone, but they always represent UTC.
    types = [
        _UTC_TIMESTAMP_TYPE if pa.types.is_timestamp(dtype) else dtype
        for dtype in expected.schema.types
    ]
    expected = expected.cast(pa.schema(zip(expected.schema.names, types)))
    assert result.schema.types == expected.schema.types
    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in to_sorted_rows(expected)
    ]
    assert to_sorted_rows(result) == expected_rows


def parse_strict_date(text: str | None) -> datetime.date | None:
    """Parse a date in exact yyyy-MM-dd format, returning None for any other input."""
    try:
        parsed_date = datetime.date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return to_sorted_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def read_diagnoses_with_valid_dates(data_dir: str) -> list[tuple]:
    """Return the diagnosis rows that have a valid date, parsed as ``datetime.date``."""
    rows = read_table_rows(data_dir, "diagnoses")
    return [
        (*row[:2], parse_strict_date(row[2]), *row[3:])
        for row in rows
        if parse_strict_date(row[2])
    ]


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Find Cartesian products, nested loop joins and row-wise Python UDFs in the physical plan."""
    plan = get_physical_plan(df)
    return [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]


@contextmanager
def before_each_write(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``inspect`` before each DataFrame write, including scratch tables and micro-batches."""

    def wrap_write(write: Callable) -> Callable:
        def inspect_and_write(
            writer: DataFrameWriter, *args: object, **kwargs: object
        ) -> None:
            inspect(writer._df)
            write(writer, *args, **kwargs)

        return inspect_and_write

    with ExitStack() as patches:
        for method_name in ("parquet", "text", "save"):
            write = wrap_write(getattr(DataFrameWriter, method_name))
            patches.enter_context(
                mock.patch.object(DataFrameWriter, method_name, write)
            )
        yield


def count_shuffled_rows(job: Callable[[], DataFrame]) -> int:
    """Run a job and return the total rows shuffled for its result and all of its writes."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    def measure_shuffle(df: DataFrame) -> None:
        df.toArrow()
        counts.append(sum_shuffle_records(df._jdf.queryExecution().executedPlan()))

    counts: list[int] = []
    with before_each_write(measure_shuffle):
        measure_shuffle(job())
    return sum(counts)


def get_max_rows_per_task(df: DataFrame) -> float:
    """Return the highest average output rows per task of any aggregate or sort-merge join.

    Collect ``df`` first so that its plan metrics are populated.
    """

    def get_subtree_max(node) -> float:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_subtree_max(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_subtree_max(node.plan())
        rows_per_task = 0
        if node.nodeName().endswith(("Aggregate", "SortMergeJoin")):
            row_count = node.metrics().apply("numOutputRows").value()
            rows_per_task = row_count / max(node.execute().getNumPartitions(), 1)
        return max(
            [
                rows_per_task,
                *(
                    get_subtree_max(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    return get_subtree_max(df._jdf.queryExecution().executedPlan())


@contextmanager
def properties(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before(table: str) -> Iterator[None]:
    """Simulate a crash between writing a versioned table's new files and committing them."""
    commit = versioned.create_marker

    def commit_or_fail(spark: SparkSession, marker_path: str) -> None:
        if f"/{table}/_commits/" in marker_path:
            raise Stopped(marker_path)
        commit(spark, marker_path)

    with mock.patch.object(versioned, "create_marker", commit_or_fail):
        yield
