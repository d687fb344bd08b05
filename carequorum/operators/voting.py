"""Plurality and majority voting, where each voter votes for their most frequent value (mode).

Values are never collected into arrays. The input is a histogram ``(period, voter, value, n)``, and
each step reduces it before shuffling, so skewed voters or periods do not overload a task. Ties are
always broken by the smallest value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequorum.operators.counting import count_by, with_group_total
from carequorum.operators.histograms import group_histogram
from carequorum.operators.ranking import top_k_per_group, value_with_max_count


def histogram_mode(histogram: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Return the histogram row for each group's most frequent value."""
    return top_k_per_group(histogram, keys, "n", [col], 1).drop("rank")


def group_mode(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Return each group's most frequent non-null value of ``col`` and its row count ``n``."""
    return histogram_mode(group_histogram(df, keys, col), keys, col)


def tally_votes(
    histogram: DataFrame, period_cols: Sequence[str], voter_col: str, col: str
) -> DataFrame:
    """Count the ``votes`` per period and value, along with the period's total ``voters``."""
    voter_modes = histogram_mode(histogram, [*period_cols, voter_col], col)
    return with_group_total(
        count_by(voter_modes, [*period_cols, col], "votes"),
        period_cols,
        "votes",
        "voters",
    )


def plurality_winner(
    vote_counts: DataFrame, period_cols: Sequence[str], col: str
) -> DataFrame:
    """Return the value with the most ``votes`` per period, along with its total ``voters``."""
    return vote_counts.groupBy(*period_cols).agg(
        value_with_max_count(col, "votes").alias(col),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("voters"),
    )


def is_majority(votes_col: str, total_col: str) -> Column:
    """Return whether the votes are a strict majority: true for 1 of 1, false for 2 of 4."""
    return F.col(votes_col) * 2 > F.col(total_col)


def filter_majority(
    df: DataFrame, votes_col: str = "votes", total_col: str = "voters"
) -> DataFrame:
    """Keep the rows whose votes are more than half of their total."""
    return df.filter(is_majority(votes_col, total_col))
