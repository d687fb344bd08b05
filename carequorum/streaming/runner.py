"""Start, resume and backfill streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from carequorum.sources.replay import write_inbox_batches


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


class StreamJob(ABC):
    """A streaming job whose tables and checkpoints share a directory accessible to all executors.

    Restarting with the same directory resumes from the checkpoint. Input is processed exactly
    once, even if the job stopped in the middle of a micro-batch.

    Spark writes one state file per shuffle partition and micro-batch. Jobs with small, date-keyed
    state therefore set ``state_partitions`` instead of using the cluster's thousands of partitions.
    """

    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by sink name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.path}/checkpoints"
        with _shuffle_partitions(streams[0].sparkSession, self.state_partitions):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, sink in self.sinks(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input and block until the queries finish."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def backfill(self, *tables: DataFrame, instalments: int = 3) -> DataFrame:
        """Replay stored tables in ``instalments`` batches, one run each, and return the output.

        Repeated calls replay only the rows that the job has not received yet, so they can resume an
        interrupted backfill or pick up rows added to the tables since.
        """
        inboxes = [f"{self.path}/backfill/feed-{index}" for index in range(len(tables))]
        writers = [
            write_inbox_batches(table, inbox, instalments)
            for table, inbox in zip(tables, inboxes)
        ]
        batch_writes = zip_longest(*writers)
        # Always run at least once, in case an earlier call wrote rows but did not process them.
        next(batch_writes, None)
        for _ in chain([None], batch_writes):
            self.catch_up(
                *(read_inbox(self.spark, i, t.schema) for t, i in zip(tables, inboxes))
            )
        return self.read()

    def append_to(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer for the Parquet table ``name``, using Spark's exactly-once file sink."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        return writer.partitionBy(*partition_by)


def foreach_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, str], object], mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` per micro-batch with a label stable across retries."""
    return df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch {batch_id}")
    )


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily override the shuffle partition count, which a query copies when it starts."""
    key = "spark.sql.shuffle.partitions"
    original_count = spark.conf.get(key)
    spark.conf.set(key, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(key, original_count)
