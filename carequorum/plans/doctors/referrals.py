"""Doctor centrality in the referral graph inferred from consecutive patient visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
)

from carequorum.operators.counting import count_by
from carequorum.operators.joins import many_to_many_join, salted_join
from carequorum.operators.page_rank import page_rank
from carequorum.operators.periods import filter_valid_dates
from carequorum.operators.rows import union_all
from carequorum.operators.skew import find_hot_keys
from carequorum.sources.storage import materialize

MAX_GAP_DAYS = 30

# Transitions with more than this many doctors on both days are routed through a relay node.
MAX_DIRECT_DOCTORS = 16

_TRANSITION_KEY = ["patient_id", "move_day"]


def doctor_referral_rank(
    diagnoses: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return each doctor's outgoing and incoming referral counts and weighted PageRank ``score``.

    When a patient's consecutive visit days are at most ``max_gap_days`` apart, a referral is
    inferred from each doctor on the earlier day to each other doctor on the later day.
    """
    dated_rows = filter_valid_dates(
        diagnoses.filter(isnotnull("doctor_id")), "diag_date"
    )
    edges = materialize(
        _build_edges(materialize(_transition_endpoints(dated_rows, max_gap_days)))
    )
    doctors = dated_rows.select(_doctor_node("doctor_id").alias("node")).distinct()

    outgoing = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("referrals_out")
    )
    incoming = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("referrals_in")
    )
    return (
        page_rank(doctors, edges)
        .join(outgoing, "node", "left")
        .join(incoming, "node", "left")
        .select(
            col("node.id").alias("doctor_id"), "referrals_out", "referrals_in", "score"
        )
        .fillna(0)
    )


def _transition_endpoints(diagnoses: DataFrame, max_gap_days: int) -> DataFrame:
    """Return the source and destination doctors of each transition between consecutive visit days.

    Transitions are keyed by patient and later day. ``others`` counts doctors at the opposite end.
    """
    visits = diagnoses.select("patient_id", "day", "doctor_id").distinct()
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    transitions = (
        count_by(visits, ["patient_id", "day"])
        .withColumn("later", lead(struct("day", "n")).over(patient_window))
        .filter(datediff("later.day", "day") <= max_gap_days)
    )
    src_endpoint = struct(
        "day", lit(True).alias("sends"), col("later.n").alias("others")
    )
    dst_endpoint = struct(
        "later.day", lit(False).alias("sends"), col("n").alias("others")
    )
    endpoints = transitions.select(
        "patient_id",
        col("later.day").alias("move_day"),
        (least("n", "later.n") > MAX_DIRECT_DOCTORS).alias("is_relayed"),
        inline(array(src_endpoint, dst_endpoint)),
    )
    join_keys = ["patient_id", "day"]
    return salted_join(
        visits, endpoints, join_keys, hot=find_hot_keys(diagnoses, join_keys)
    ).drop("day")


def _doctor_node(column: str) -> Column:
    return struct(col(column).alias("id"), lit(None).cast("date").alias("day"))


def _build_edges(endpoints: DataFrame) -> DataFrame:
    """Build weighted edges, at most ``MAX_DIRECT_DOCTORS`` per doctor in a transition."""

    def select_edges(
        df: DataFrame, src: Column, dst: Column, weight: Column
    ) -> DataFrame:
        return df.select(src.alias("src"), dst.alias("dst"), weight.alias("weight"))

    doctor_node = _doctor_node("doctor_id")
    is_source = col("sends")
    direct = endpoints.filter(~col("is_relayed"))
    relayed = endpoints.filter("is_relayed")
    direct_pairs = many_to_many_join(
        direct.filter(is_source).select(*_TRANSITION_KEY, "doctor_id"),
        direct.filter(~is_source).select(
            *_TRANSITION_KEY, col("doctor_id").alias("receiver")
        ),
        _TRANSITION_KEY,
    ).filter(col("doctor_id") != col("receiver"))

    relay_node = struct(col("patient_id").alias("id"), col("move_day").alias("day"))
    # A doctor on both sides of a relay gets a self-referral. A self-loop of weight -1 cancels it.
    self_referrals = count_by(relayed, [*_TRANSITION_KEY, "doctor_id"]).filter(
        col("n") == 2
    )
    edges = union_all(
        [
            select_edges(direct_pairs, doctor_node, _doctor_node("receiver"), lit(1)),
            select_edges(
                relayed.filter(is_source), doctor_node, relay_node, col("others")
            ),
            select_edges(
                relayed.filter(~is_source), relay_node, doctor_node, col("others")
            ),
            select_edges(self_referrals, doctor_node, doctor_node, lit(-1)),
        ]
    )
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
