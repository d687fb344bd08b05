"""Predict a prescription's diagnosis from its medicines.

Each medicine splits one vote among the diagnoses it was prescribed for, so a specialized medicine
is a stronger signal than a common painkiller. A prescription's date and diagnosis come from the
earliest diagnosis row that references it.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    trim,
    xxhash64,
)

from carequorum.operators.counting import count_by, count_distinct_by
from carequorum.operators.joins import lookup_join, salted_join
from carequorum.operators.partitions import repartition_by_size
from carequorum.operators.ranking import value_with_max_count
from carequorum.operators.skew import find_hot_keys, apply_per_key
from carequorum.operators.voting import histogram_mode
from carequorum.plans.diagnoses.over_time import filter_dated_cases
from carequorum.plans.medicines.lists import drop_null_medicines
from carequorum.sources.storage import materialize

FIRST_TEST_DAY = datetime.date(2025, 1, 1)

# Shares are stored as fixed-point integers (billionths) so that sums do not depend on row order.
SHARE_UNITS = 1_000_000_000

_PRESCRIPTION_KEY = ["prescription_id"]
# Expected large shares per medicine, used to size partitions. Exceeding it only makes tasks larger.
_LARGE_SHARES = 4


def diagnosis_from_medicines(
    diagnoses: DataFrame,
    prescriptions: DataFrame,
    first_test_day: datetime.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Return actual and predicted diagnoses for prescriptions dated ``first_test_day`` or later.

    The model is trained only on earlier prescriptions. Prescriptions with no votes fall back to
    the most frequent diagnosis in the training set.
    """
    usages = diagnoses.dropna(subset=_PRESCRIPTION_KEY)
    examples = apply_per_key(
        filter_dated_cases(usages),
        find_hot_keys(usages, _PRESCRIPTION_KEY),
        _first_uses,
    )
    prescribed = materialize(_with_medicines(examples, prescriptions))
    is_train = col("day") < first_test_day
    train_df = prescribed.filter(is_train)
    test_df = prescribed.filter(~is_train).withColumnRenamed(
        "diagnosis", "actual_diagnosis"
    )

    repartitioned = repartition_by_size(train_df, _PRESCRIPTION_KEY, prescribed.count())
    class_counts = count_distinct_by(repartitioned, ["diagnosis"], "prescription_id")
    fallback_diagnosis = class_counts.agg(
        value_with_max_count("diagnosis", "n")
    ).scalar()
    key_cols = ["prescription_id", "actual_diagnosis"]
    return _predict_diagnoses(test_df, key_cols, train_df).select(
        *key_cols,
        coalesce("diagnosis", fallback_diagnosis).alias("predicted_diagnosis"),
    )


def missing_diagnosis_suggestions(
    diagnoses: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Suggest a diagnosis for each prescription whose diagnosis is null or blank in every row.

    ``blank_rows`` counts those rows, and ``vote_share`` is the suggestion's fraction of the votes
    from the prescription's medicines. Prescriptions with no votes are omitted.
    """
    has_diagnosis = coalesce(trim("diagnosis") != "", lit(False))

    def find_unlabeled(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("prescription_id")
            .agg(count("*").alias("blank_rows"), some(has_diagnosis).alias("is_named"))
            .filter(~col("is_named"))
        )

    usages = diagnoses.dropna(subset=_PRESCRIPTION_KEY)
    hot_keys = find_hot_keys(usages, _PRESCRIPTION_KEY)
    unlabeled = apply_per_key(usages, hot_keys, find_unlabeled)
    labeled = apply_per_key(
        filter_dated_cases(usages.filter(has_diagnosis)), hot_keys, _first_uses
    )
    examples = labeled.unionByName(unlabeled.drop("is_named"), allowMissingColumns=True)
    prescribed = materialize(_with_medicines(examples, prescriptions))

    key_cols = ["prescription_id", "blank_rows"]
    unlabeled_medicines = prescribed.filter(isnull("diagnosis")).drop("diagnosis")
    return (
        _predict_diagnoses(
            unlabeled_medicines, key_cols, prescribed.filter(isnotnull("diagnosis"))
        )
        .filter(isnotnull("diagnosis"))
        .select(
            *key_cols,
            col("diagnosis").alias("suggested_diagnosis"),
            (col("n") / col("medicines") / SHARE_UNITS).alias("vote_share"),
        )
    )


def _first_uses(cases: DataFrame) -> DataFrame:
    earliest = F.min(struct("day", "diagnosis")).alias("first")
    return (
        cases.groupBy("prescription_id")
        .agg(earliest)
        .select("prescription_id", "first.*")
    )


def _with_medicines(examples: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Join ``examples`` (one row per prescription) to each prescription's distinct medicines."""
    medicine_rows = drop_null_medicines(prescriptions).select(
        "prescription_id", "medicine_id"
    )
    hot_keys = find_hot_keys(medicine_rows, ["prescription_id"])
    deduplicated = apply_per_key(medicine_rows, hot_keys, lambda df: df.distinct())
    return salted_join(
        deduplicated, examples, ["prescription_id"], hot=hot_keys, rows=hot_keys.rows
    )


def _predict_diagnoses(
    medicines: DataFrame, key_cols: Sequence[str], train_df: DataFrame
) -> DataFrame:
    """Return each key's ``medicines`` count, top-scoring ``diagnosis`` and vote total ``n``.

    The prediction is null if there are no votes. Each distinct medicine list is scored once,
    regardless of how many prescriptions share it.
    """
    model = materialize(_fit_indication_model(train_df))
    max_shares = materialize(
        model.groupBy("medicine_id").agg(F.max("share").alias("top"))
    )
    list_hashes = [
        bit_xor(xxhash64(lit(seed), "medicine_id")).alias(seed) for seed in "ab"
    ]

    def summarize_lists(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(*key_cols).agg(
            struct(*list_hashes), count("*"), F.max("top")
        )
        return aggregated.toDF(*key_cols, "list", "medicines", "top")

    def deduplicate_lists(df: DataFrame) -> DataFrame:
        min_id = F.min("prescription_id").alias("prescription_id")
        return df.groupBy("list", "medicines", "top").agg(min_id)

    hot_keys = find_hot_keys(medicines, _PRESCRIPTION_KEY)
    with_max_shares = lookup_join(medicines, max_shares, ["medicine_id"], "left")
    summaries = materialize(apply_per_key(with_max_shares, hot_keys, summarize_lists))
    list_hot_keys = find_hot_keys(summaries, ["list"])
    representatives = apply_per_key(summaries, list_hot_keys, deduplicate_lists)
    medicine_rows = medicines.select("prescription_id", "medicine_id")
    medicine_lists = materialize(
        salted_join(
            medicine_rows,
            representatives,
            _PRESCRIPTION_KEY,
            hot=hot_keys,
            rows=hot_keys.rows,
        )
    )
    return salted_join(
        summaries,
        _score_medicine_lists(medicine_lists, model),
        ["list"],
        "left",
        list_hot_keys,
    )


def _score_medicine_lists(medicine_lists: DataFrame, model: DataFrame) -> DataFrame:
    """Find each list's exact top diagnosis, pruning to limit fan-out from common medicines.

    The winning score is at least ``top``, the largest share among the list's medicines. The first
    pass skips shares too small to add up to ``top / 2``. Only diagnoses within ``top / 2`` of the
    best partial score can still win, so the second pass computes full scores for those alone.
    """
    is_large_share = col("share") >= col("top") / (2 * col("medicines"))
    score_gap = F.max("n").over(Window.partitionBy("list")) - col("n")
    estimated_rows = _LARGE_SHARES * medicine_lists.count()
    candidates = (
        repartition_by_size(
            lookup_join(medicine_lists, model, ["medicine_id"]).filter(is_large_share),
            ["list"],
            estimated_rows,
        )
        .groupBy("list", "top", "diagnosis")
        .agg(F.sum("share").alias("n"))
        .withColumn("lead", score_gap)
        .filter(2 * col("lead") <= col("top"))
        .select("list", "diagnosis")
    )
    candidate_pairs = materialize(medicine_lists.join(candidates, "list"))
    votes = (
        repartition_by_size(
            lookup_join(candidate_pairs, model, ["medicine_id", "diagnosis"]),
            ["list"],
            candidate_pairs.count(),
        )
        .groupBy("list", "diagnosis")
        .agg(F.sum("share").alias("n"))
    )
    return histogram_mode(votes, ["list"], "diagnosis")


def _fit_indication_model(train_df: DataFrame) -> DataFrame:
    """For each medicine, compute each diagnosis's ``share`` of the prescriptions containing it."""
    counts = count_by(train_df, ["medicine_id", "diagnosis"])
    totals = counts.groupBy("medicine_id").agg(F.sum("n").alias("total"))
    share = ceil(col("n") / col("total") * SHARE_UNITS).alias("share")
    return counts.join(totals, "medicine_id").select("medicine_id", "diagnosis", share)
