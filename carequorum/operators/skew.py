"""Data skew handling: detect keys with too many rows for one task, and salt or isolate them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from carequorum.operators.partitions import repartition_by_size
from carequorum.settings import HOT_KEY_ROWS, TASK_ROWS

_PROBE_HITS = 100
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys. They affect only partitioning, never query results.

    ``slices`` maps the hash of each key to its number of salt buckets.
    ``rows`` is the estimated row count of the whole table.
    """

    columns: tuple[str, ...]
    slices: Mapping[int, int]
    rows: int

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def matches(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return xxhash64(*self.columns).isin(*self.slices) if self else lit(False)

    def spread(self, df: DataFrame, salt_col: str, by: Sequence[str] = ()) -> DataFrame:
        """Add ``salt_col``, distributing the rows of each hot key across its salt buckets.

        The salt is a hash rather than a random number, so task retries are deterministic. The hash
        covers ``by`` if given. Otherwise it covers all hashable columns and the input partition
        ID, so even exact duplicates can land in different buckets.
        """
        hashable_cols = [
            name for name, data_type in df.dtypes if "map<" not in data_type
        ]
        row_hash = F.hash(*by) if by else F.hash(*hashable_cols, spark_partition_id())
        salt = pmod(row_hash, self._slice_count())
        return df.withColumn(salt_col, when(self.matches, salt).otherwise(0))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate the rows of each hot key once per salt bucket."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self._slice_count() - 1))
        )

    def _slice_count(self) -> Column:
        num_salts = lit(1)
        for size in sorted(set(self.slices.values())):
            key_hashes = [key_hash for key_hash, n in self.slices.items() if n == size]
            num_salts = when(xxhash64(*self.columns).isin(key_hashes), size).otherwise(
                num_salts
            )
        return num_salts


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate which non-null keys are hot from a small sample of the key columns.

    Returns at most four keys per shuffle partition, most frequent first. Any other key is smaller
    than a quarter of an average partition and needs no salting. A fixed budget of salt buckets is
    allocated by key frequency, so replication scales with cluster size rather than data size.
    """
    return probe_keys(df, columns)[0]


def probe_keys(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Run ``find_hot_keys`` for several sets of key columns in a single scan."""
    spark = df.sparkSession
    hot_threshold = HOT_KEY_ROWS.of(spark)
    salt_budget = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, _PROBE_HITS / min(hot_threshold, TASK_ROWS.of(spark)))
    key_hashes = (
        when(reduce(and_, map(isnotnull, key)), xxhash64(*key)) for key in keys
    )
    # An extra constant key gives the total row count of the sample.
    total_index = len(keys)
    top_keys = (
        df.select(*dict.fromkeys(chain(*keys)))
        .sample(fraction, seed=0)
        .select(posexplode(array(*key_hashes, lit(0))).alias("key", "digest"))
        .dropna()
        .groupBy("key", "digest")
        .count()
        .filter(
            (col("count") >= hot_threshold * fraction) | (col("key") == total_index)
        )
        .orderBy(desc("count"), "key", "digest")
        .take(salt_budget * len(keys) + 1)
    )
    estimated_rows = round(
        sum(row["count"] for row in top_keys if row.key == total_index) / fraction
    )
    results = []
    for index, key in enumerate(keys):
        counts = dict([row[1:] for row in top_keys if row.key == index][:salt_budget])
        total = sum(counts.values())
        # Powers of two limit the distinct bucket counts, which keeps the lookup expression short.
        salt_counts = {
            key_hash: 1 << (salt_budget * n // total).bit_length()
            for key_hash, n in counts.items()
        }
        results.append(HotKeys(tuple(key), salt_counts, estimated_rows))
    return results


def apply_per_key(
    df: DataFrame,
    hot: HotKeys,
    transform: Callable[[DataFrame], DataFrame],
    estimated_rows: int | None = None,
) -> DataFrame:
    """Apply ``transform`` with as few shuffles as skew allows. Its groupings must include the key.

    Non-hot keys are shuffled once, and every aggregation reuses that partitioning. For hot keys,
    each step partially aggregates the rows and shuffles them by its own, finer grouping.

    The partition count is based on the size of the table that ``hot`` was sampled from. Pass
    ``estimated_rows`` if ``transform`` processes more rows than that.
    """
    partitioned = df.filter(~hot.matches).repartition(*hot.columns)
    non_hot_df = transform(
        repartition_by_size(partitioned, hot.columns, estimated_rows or hot.rows)
    )
    return (
        non_hot_df.unionByName(transform(df.filter(hot.matches))) if hot else non_hot_df
    )
