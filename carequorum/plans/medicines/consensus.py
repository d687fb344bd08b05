"""Treatment consensus: a vote among doctors on the medicine prescribed for each diagnosis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, sort_array, struct

from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join, many_to_many_join
from carequorum.operators.ranking import value_with_max_count
from carequorum.operators.skew import HotKeys, find_hot_keys, apply_per_key, probe_keys
from carequorum.operators.voting import is_majority, plurality_winner, tally_votes
from carequorum.plans.medicines.lists import (
    BulkOrders,
    find_bulk_orders,
    count_medicine_rows,
    join_medicines,
)
from carequorum.sources.storage import materialize

_VOTER_KEY = ["diagnosis", "doctor_id"]


def treatment_consensus(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Return the medicine with the most votes for each diagnosis, and whether it has a majority.

    Each doctor votes for the medicine they prescribed most often for the diagnosis.
    """
    usages = diagnoses.select(*_VOTER_KEY, "prescription_id").dropna()
    voter_hot_keys, usage_hot_keys = probe_keys(usages, _VOTER_KEY, ["prescription_id"])
    prescription_hot_keys = find_hot_keys(prescriptions, ["prescription_id"])
    row_count = usage_hot_keys.rows + prescription_hot_keys.rows
    if bulk_orders := find_bulk_orders(
        usages, prescriptions, count_medicine_rows(prescriptions, prescription_hot_keys)
    ):
        histograms = _histograms_with_bulk_orders(
            bulk_orders, usages, prescriptions, voter_hot_keys, row_count
        )
    else:
        prescribed = join_medicines(
            usages, prescriptions, (usage_hot_keys, prescription_hot_keys)
        )
        histograms = _sum_medicine_counts(prescribed, voter_hot_keys, row_count)
    votes = tally_votes(histograms, ["diagnosis"], "doctor_id", "medicine_id")
    return (
        plurality_winner(votes, ["diagnosis"], "medicine_id")
        .withColumn("is_majority", is_majority("votes", "voters"))
        .withColumnRenamed("voters", "doctor_count")
    )


def _sum_medicine_counts(
    counts: DataFrame, hot_keys: HotKeys, row_count: int
) -> DataFrame:
    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_VOTER_KEY, "medicine_id").agg(F.sum("n").alias("n"))

    return apply_per_key(counts, hot_keys, sum_counts, row_count)


def _histograms_with_bulk_orders(
    bulk_orders: BulkOrders,
    usages: DataFrame,
    prescriptions: DataFrame,
    hot_keys: HotKeys,
    row_count: int,
) -> DataFrame:
    """Compute exact counts, including bulk orders, for each voter's candidate top medicines.

    Candidates are the medicines on the voter's regular prescriptions, plus the top medicine across
    their bulk orders, which no remaining medicine can outrank. That top medicine is computed once
    per distinct combination of bulk orders (``mix``).
    """
    bulk_usages, regular_usages = bulk_orders.split(usages)
    order_struct = struct("prescription_id", "uses")
    voters = materialize(
        count_by(bulk_usages, [*_VOTER_KEY, "prescription_id"], "uses")
        .groupBy(*_VOTER_KEY)
        .agg(sort_array(collect_list(order_struct)).alias("mix"))
    )
    pair_count = (col("uses") * col("listed")).alias("n")
    orders = voters.select("mix").distinct().select("mix", inline("mix"))
    top_bulk_medicines = (
        many_to_many_join(
            materialize(orders), bulk_orders.medicines, ["prescription_id"]
        )
        .groupBy("mix", "medicine_id")
        .agg(F.sum(pair_count).alias("n"))
        .groupBy("mix")
        .agg(
            value_with_max_count("medicine_id", "n").alias("medicine_id"),
            lit(0).alias("n"),
        )
    )
    candidates = join_medicines(regular_usages, prescriptions).unionByName(
        lookup_join(voters, materialize(top_bulk_medicines), ["mix"]),
        allowMissingColumns=True,
    )
    candidates = materialize(_sum_medicine_counts(candidates, hot_keys, row_count))

    candidate_orders = candidates.join(voters, _VOTER_KEY).select(
        *_VOTER_KEY, "medicine_id", inline("mix")
    )
    bulk_matches = lookup_join(
        candidate_orders, bulk_orders.medicines, ["prescription_id", "medicine_id"]
    )
    counts = candidates.unionByName(
        bulk_matches.select(*_VOTER_KEY, "medicine_id", pair_count)
    )
    return _sum_medicine_counts(counts, hot_keys, row_count)
