"""String similarity self-join: find all pairs within edit distance 2 without a cross join.

Each string is split into segments. Two edits affect at most two segments, so the others appear
unchanged and at nearly the same offset in any match. Joining on these signatures finds every match
with few false positives, and the candidates are then verified by edit distance (based on Li, Deng,
Wang and Feng, "Pass-Join", 2011).

Strings start in one bucket per blocking key and length. Only oversized buckets are split, and only
on ``rest``: the substring in which their strings may still differ. Each split halves ``rest``.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    reverse,
    sequence,
    substring,
    xxhash64,
)

from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join
from carequorum.operators.rows import union_all, with_columns_once
from carequorum.settings import PAIR_BLOCK_SIZE
from carequorum.sources.storage import materialize

_MAX_EDITS = 2
_SEGMENTS = 4


def find_similar_pairs(texts: DataFrame, block_col: str) -> DataFrame:
    """Return ``(block_col, text, other_text, distance)`` once per unordered match within a block.

    ``texts`` must be a materialized table of distinct, non-null ``(block_col, text)`` rows.
    """
    # Each row probes for strings ``growth`` characters shorter. Base rows also form the index side.
    length_diff = explode(sequence(lit(0), least(length("text"), lit(_MAX_EDITS))))
    df = texts.select(
        block_col, "text", col("text").alias("rest"), length_diff.alias("growth")
    )
    bucket = xxhash64(block_col, length("text") - col("growth"))
    df = df.withColumns({"is_base": col("growth") == 0, "bucket": bucket})

    block_size = PAIR_BLOCK_SIZE.of(texts.sparkSession)
    single_salt = lit(1).alias("slices")
    finalized = []
    while True:
        bucket_sizes = count_by(df.filter("is_base"), ["bucket"])
        oversized_buckets = materialize(bucket_sizes.filter(col("n") > block_size))
        if oversized_buckets.isEmpty():
            return _verify_candidates(
                union_all([*finalized, df.select("*", single_salt)]), block_col
            )
        with_sizes = lookup_join(df, oversized_buckets, ["bucket"], "left")
        oversized_df = _strip_common_affixes(
            materialize(with_sizes.filter(isnotnull("n")))
        )
        # Substrings too short to split all match each other, so their buckets can only be salted.
        is_short = length("rest") - col("growth") <= _MAX_EDITS
        num_salts = ceil(col("n") / block_size).alias("slices")
        finalized.append(
            with_sizes.filter(isnull("n")).select(*df.columns, single_salt)
        )
        finalized.append(oversized_df.filter(is_short).select(*df.columns, num_salts))
        df = materialize(
            _rebucket_by_segments(oversized_df.filter(~is_short)).select(*df.columns)
        )


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``. Edit distances are unaffected."""

    def common_prefix_length(text: Column) -> Column:
        min_text, max_text = F.min(text), F.max(text)
        lengths = sequence(lit(0), length(min_text))
        return array_max(
            F.filter(lengths, lambda n: left(min_text, n) == left(max_text, n))
        )

    rest = col("rest")
    affixes = df.groupBy("bucket").agg(
        common_prefix_length(rest).alias("prefix"),
        least(
            common_prefix_length(rest) + common_prefix_length(reverse(rest)),
            F.min(length(rest)),
        ),
    )
    df = lookup_join(
        df, materialize(affixes.toDF("bucket", "prefix", "common")), ["bucket"]
    )
    stripped = substring(rest, col("prefix") + 1, length(rest) - col("common"))
    return df.withColumn("rest", stripped)


def _rebucket_by_segments(df: DataFrame) -> DataFrame:
    """Explode each row by two-segment edit pattern and rebucket on the two unedited segments."""

    def edit_patterns_sql(length_diff: int) -> str:
        """Build SQL structs for each pair of edited segments and shift of the text between them."""
        return ", ".join(
            f"named_struct('first', {first}, 'second', {second}, 'shift', {shift})"
            for first, second in combinations(range(_SEGMENTS), 2)
            for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
        )

    def segment_start(segment: Column) -> Column:
        return floor((length("rest") - col("growth")) * segment / _SEGMENTS).cast("int")

    def slice_rest(start: Column, stop: Column) -> Column:
        return substring("rest", start + 1, stop - start)

    patterns = array(
        *(expr(f"array({edit_patterns_sql(n)})") for n in range(_MAX_EDITS + 1))
    )
    first = col("first")
    second = col("second")
    shift = col("shift")
    start1 = segment_start(first)
    end1 = segment_start(first + 1) + shift
    start2 = segment_start(second) + shift
    end2 = segment_start(second + 1) + col("growth")
    unedited = (
        slice_rest(lit(0), start1),
        slice_rest(end1, start2),
        slice_rest(end2, length("rest")),
    )
    return (
        df.select("*", inline(get(patterns, "growth")))
        .filter((start1 <= end1) & (start2 <= end2))
        .withColumns(
            {
                "bucket": xxhash64("bucket", first, second, *unedited),
                "rest": concat(slice_rest(start1, end1), slice_rest(start2, end2)),
                "is_base": col("is_base") & (shift == 0),
            }
        )
    )


def _verify_candidates(df: DataFrame, block_col: str) -> DataFrame:
    salt = pmod(xxhash64("text"), col("slices")).alias("slice")
    all_salts = explode(sequence(lit(0).cast("long"), col("slices") - 1)).alias("slice")
    shorter = df.filter("is_base").select("bucket", salt, block_col, "text", "rest")
    longer = df.select("bucket", all_salts, "growth", "text", "rest")
    longer = longer.withColumnsRenamed({"text": "other_text", "rest": "other_rest"})
    is_canonical_order = (col("growth") > 0) | (col("text") < col("other_text"))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        shorter.hint("merge")
        .join(longer, ["bucket", "slice"])
        .filter(
            is_canonical_order & (levenshtein("rest", "other_rest", _MAX_EDITS) >= 0)
        )
        .select(block_col, "text", "other_text")
        .distinct()
        .transform(
            with_columns_once,
            {"distance": levenshtein("text", "other_text", _MAX_EDITS)},
        )
        .filter(col("distance") >= 0)
    )
