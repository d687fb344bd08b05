"""Gap-based sessionization of each key's dates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dense_rank,
    isnull,
    lag,
    last,
    monotonically_increasing_id,
    when,
)

from carequorum.operators.joins import lookup_join
from carequorum.operators.partitions import repartition_by_size
from carequorum.operators.skew import find_hot_keys
from carequorum.sources.storage import materialize


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    max_gap_days: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign each row to a session, starting a new one after a gap of more than ``max_gap_days``.

    ``session_no`` and ``day_no`` number a key's sessions and distinct days from 1. ``session_id``
    is unique across keys but nondeterministic, so materialize the result before reusing it. Keys
    and days must not be null.

    For hot keys, the window runs only over distinct days, and the sessions are joined back to the
    rows. For other keys, ``transform`` needs no extra shuffle as long as its groupings include
    ``keys``.
    """
    hot = find_hot_keys(df, keys)
    non_hot_df = _number_sessions(
        repartition_by_size(df.filter(~hot.matches), keys, hot.rows),
        keys,
        day_col,
        max_gap_days,
    )
    if not hot:
        return transform(non_hot_df)
    hot_df = df.filter(hot.matches)
    hot_days = _number_sessions(
        hot_df.select(*keys, day_col).distinct(), keys, day_col, max_gap_days
    )
    hot_days = materialize(hot_days.withColumn("session_id", -1 - col("session_id")))
    return transform(non_hot_df).unionByName(
        transform(lookup_join(hot_df, hot_days, [*keys, day_col]))
    )


def _number_sessions(
    df: DataFrame, keys: Sequence[str], day_col: str, max_gap_days: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(day_col)
    is_session_start = isnull("_gap") | (col("_gap") > max_gap_days)
    return (
        df.withColumn("_gap", datediff(day_col, lag(day_col).over(window)))
        .withColumn("_new_id", when(is_session_start, monotonically_increasing_id()))
        .withColumns(
            {
                "session_no": count("_new_id").over(window).cast("int"),
                "day_no": dense_rank().over(window),
                "session_id": last("_new_id", ignorenulls=True).over(window),
            }
        )
        .drop("_gap", "_new_id")
    )
