"""Stream-stream interval join of diagnosis lines and prescription lines."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from carequorum.operators.joins import JoinHotKeys, many_to_many_join
from carequorum.operators.skew import probe_keys
from carequorum.sources.filesystem import exists
from carequorum.sources.layouts import DIAGNOSIS_FILE, PRESCRIPTION_FILE
from carequorum.sources.storage import append_rows, materialize, release
from carequorum.sources.versioned import VersionedTable
from carequorum.streaming.runner import StreamJob, foreach_batch_writer

MAX_HOURS_APART = 168

_MICROS_PER_HOUR = 60 * 60 * 1_000_000
_JOIN_KEY = ("prescription_id", "slot", "is_diagnosis")
_DETAIL_COLUMNS = ("patient_id", "diag_date", "medicine_id")
_LINES_SCHEMA = (
    "batch string, is_diagnosis boolean, micros bigint, line_no bigint, prescription_id bigint, "
    "patient_id bigint, diag_date string, medicine_id bigint, slot bigint"
)
_PAIRS_SCHEMA = (
    "diagnosis_line_no bigint, prescription_line_no bigint, prescription_id bigint, "
    "patient_id bigint, diag_date string, medicine_id bigint"
)


class PrescriptionMatcher(StreamJob):
    """Joins lines with the same prescription ID that were received at most ``max_hours`` apart.

    Stored lines are partitioned by time slot, and a micro-batch reads only its own and adjacent
    slots. Unlike a watermarked stream-stream join, this drops nothing when one stream lags, and it
    can spread a hot key, such as a standing order, over many tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_hours: int = MAX_HOURS_APART
    ):
        super().__init__(spark, path)
        self._reach = max_hours * _MICROS_PER_HOUR
        self._lines = f"{path}/lines"
        self._pairs = VersionedTable(spark, f"{path}/pairs", _PAIRS_SCHEMA)

    def sinks(
        self, diagnosis_lines: DataFrame, prescription_lines: DataFrame
    ) -> dict[str, DataStreamWriter]:
        diagnoses = DIAGNOSIS_FILE.parse(diagnosis_lines).withColumn(
            "is_diagnosis", lit(True)
        )
        prescriptions = PRESCRIPTION_FILE.parse(prescription_lines)
        lines = (
            diagnoses.unionByName(prescriptions, allowMissingColumns=True)
            .fillna({"is_diagnosis": False})
            .withColumn("micros", unix_micros("received_at"))
            .withColumn("slot", floor(col("micros") / (self._reach + _MICROS_PER_HOUR)))
        )
        return {"pairs": foreach_batch_writer(lines, self._match)}

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _match(self, batch_df: DataFrame, label: str) -> None:
        columns = self._saved_lines([]).columns
        lines = batch_df.withColumn("batch", lit(label)).select(*columns)
        metrics = Observation()
        # Safe to collect: there is only about one slot per week.
        incoming_df = materialize(
            lines.observe(metrics, collect_set("slot").alias("slots"))
        )
        slots = metrics.get["slots"]
        existing_slots = self._saved_slots(_with_adjacent_slots(slots))
        candidates_df = self._save(incoming_df, slots, label)
        details = struct("batch", "micros", "line_no", *_DETAIL_COLUMNS)

        # Diagnoses find same-batch matches, so prescription lines only need to probe earlier data.
        is_probe = col("is_diagnosis") | col("slot").isin(
            _with_adjacent_slots(existing_slots)
        )
        probe_df = incoming_df.filter(is_probe).select(
            "prescription_id",
            _probe_slots().alias("slot"),
            (~col("is_diagnosis")).alias("is_diagnosis"),
            details.alias("new"),
        )
        hot_keys = _find_hot_join_keys(
            candidates_df, is_probe & (col("batch") == label)
        )
        joined_df = many_to_many_join(
            probe_df,
            candidates_df.select(*_JOIN_KEY, details.alias("partner")),
            _JOIN_KEY,
            hot_keys,
        )

        probe = col("new")
        stored = col("partner")
        stored_is_diagnosis = col("is_diagnosis")
        # A same-batch pair can match in both directions; keep the one probed by the diagnosis.
        is_duplicate = stored_is_diagnosis & (stored.batch == label)
        diagnosis = when(stored_is_diagnosis, stored).otherwise(probe)
        prescription = when(stored_is_diagnosis, probe).otherwise(stored)
        pairs = joined_df.filter(
            (F.abs(probe.micros - stored.micros) <= self._reach) & ~is_duplicate
        ).select(
            diagnosis.line_no.alias("diagnosis_line_no"),
            prescription.line_no.alias("prescription_line_no"),
            "prescription_id",
            *(
                coalesce(probe[name], stored[name]).alias(name)
                for name in _DETAIL_COLUMNS
            ),
        )
        self._pairs.append(pairs, label)
        self._pairs.compact_if_due()
        release(incoming_df)

    def _save(self, incoming_df: DataFrame, slots: list[int], label: str) -> DataFrame:
        """Append the batch idempotently and return all lines in its own and adjacent slots."""
        saved_df = self._saved_lines(slots).filter(col("batch") == label)
        unsaved_df = incoming_df
        if not saved_df.isEmpty():
            unsaved_df = incoming_df.join(saved_df, ["is_diagnosis", "line_no"], "anti")
        append_rows(unsaved_df.hint("rebalance", "slot"), self._lines, ["slot"])
        return self._saved_lines(_with_adjacent_slots(slots))

    def _folder(self, slot: int) -> str:
        return f"{self._lines}/slot={slot}"

    def _saved_slots(self, slots: Iterable[int]) -> list[int]:
        return [slot for slot in slots if exists(self.spark, self._folder(slot))]

    def _saved_lines(self, slots: Iterable[int]) -> DataFrame:
        reader = self.spark.read.schema(_LINES_SCHEMA)
        if existing_slots := self._saved_slots(slots):
            reader = reader.option("basePath", self._lines)
        return reader.parquet(*map(self._folder, existing_slots))


def _with_adjacent_slots(slots: Iterable[int]) -> set[int]:
    return {slot + offset for slot in slots for offset in (-1, 0, 1)}


def _probe_slots() -> Column:
    """Explode to the row's slot and both adjacent slots, which cover the whole join interval."""
    return explode(sequence(col("slot") - 1, col("slot") + 1))


def _find_hot_join_keys(candidates_df: DataFrame, is_probe: Column) -> JoinHotKeys:
    """Return the hot keys on the probe side and the stored side of the join.

    The stored lines include the current batch, so a single scan covers both sides.
    """
    slot = col("slot")
    # Null keys are skipped: one side counts only probe lines, the other counts each line once.
    keys_df = candidates_df.withColumn("sought_slot", _probe_slots()).withColumns(
        {
            "seeks_diagnosis": when(is_probe, ~col("is_diagnosis")),
            "slot": when(slot == col("sought_slot"), slot),
        }
    )
    probe_hot_keys, stored_hot_keys = probe_keys(
        keys_df, ["prescription_id", "sought_slot", "seeks_diagnosis"], _JOIN_KEY
    )
    return replace(probe_hot_keys, columns=_JOIN_KEY), stored_hot_keys
