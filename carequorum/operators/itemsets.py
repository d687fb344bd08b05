"""Frequent itemset and pair mining over baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carequorum.operators.counting import count_by
from carequorum.operators.joins import lookup_join
from carequorum.operators.ranking import top_k
from carequorum.operators.rows import union_all
from carequorum.settings import PAIR_BLOCK_SIZE
from carequorum.sources.storage import materialize, release


def _slice_after(array_col: str, position_col: str) -> Column:
    return F.slice(array_col, col(position_col) + 2, size(array_col))


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` baskets.

    ``basket_items`` is a materialized table of distinct ``(basket, item)`` rows. The result has the
    sorted ``itemset`` and its support count, ``baskets``.

    Itemsets grow by one item per iteration. Each intermediate row holds a frequent prefix, a basket
    suffix of candidate extensions, and the number of baskets sharing that prefix and suffix. Unlike
    in FP-growth, no task has to hold all of an item's baskets in memory.
    """
    frequent = (
        count_by(basket_items, ["item"]).filter(col("n") >= min_support).drop("n")
    )
    baskets = lookup_join(
        basket_items, materialize(frequent), ["item"], "semi"
    ).groupBy("basket")
    projections = baskets.agg(sort_array(collect_list("item")).alias("options")).select(
        array().alias("itemset"), "options", lit(1).alias("baskets")
    )

    levels, to_release = [], []
    while True:
        projections = materialize(_extend_itemsets(projections))
        release(*to_release)
        extensions = materialize(
            projections.select("itemset", explode("options").alias("item"), "baskets")
            .groupBy("itemset", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )
        extended_itemset = array_append("itemset", col("item"))
        levels.append(extensions.select(extended_itemset.alias("itemset"), "baskets"))

        allowed = extensions.groupBy("itemset").agg(
            collect_list("item").alias("allowed")
        )
        allowed = materialize(allowed.filter(size("allowed") > 1))
        to_release = [projections, allowed]
        if allowed.isEmpty():
            release(*to_release)
            return union_all(levels)
        candidates = sort_array(array_intersect("allowed", "options"))
        projections = lookup_join(
            projections.filter(size("options") > 1), allowed, ["itemset"]
        )
        projections = projections.withColumn("options", candidates)


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    return (
        projections.select("*", posexplode("options").alias("position", "item"))
        .filter(col("position") + 1 < size("options"))
        .groupBy(
            concat("itemset", array("item")).alias("itemset"),
            _slice_after("options", "position").alias("options"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find all item pairs that co-occur in at least ``min_support`` baskets, for a low threshold.

    ``basket_items`` is a materialized table of distinct ``(basket, item)`` rows. The result has
    ``item_a`` < ``item_b``, their co-occurrence count ``shared``, and their individual support
    counts ``baskets_a`` and ``baskets_b``.

    A frequent pair must occur outside the ``min_support - 1`` largest baskets, so pair generation
    skips them and each item only records which of them contain it. Other large baskets are split
    into blocks, and each pair of blocks is a bounded unit of work.
    """
    spark = basket_items.sparkSession
    block_size = PAIR_BLOCK_SIZE.of(spark)
    oversized = materialize(
        count_by(basket_items, ["basket"]).filter(col("n") > block_size)
    )
    largest = [
        row.basket
        for row in top_k(oversized, "n", ["basket"], min_support - 1).collect()
    ]
    is_largest = col("basket").isin(largest)

    items = materialize(
        basket_items.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            collect_list(when(is_largest, col("basket"))).alias("widest"),
        )
        .filter(col("baskets") >= min_support)
        .withColumn("code", monotonically_increasing_id())
    )
    encoded = lookup_join(
        basket_items.filter(~is_largest), items.select("item", "code"), ["item"]
    )
    block_counts = oversized.select(
        "basket", ceil(col("n") / block_size).alias("blocks")
    )
    pairs = count_by(
        _generate_code_pairs(encoded.drop("item"), block_counts),
        ["code_a", "code_b"],
        "shared",
    )

    for side in "ab":
        item_lookup = items.toDF(*(f"{column}_{side}" for column in items.columns))
        pairs = lookup_join(pairs, item_lookup, [f"code_{side}"])
    support = col("shared") + size(array_intersect("widest_a", "widest_b"))
    pair_items = [
        struct(
            col(f"item_{side}").alias("item"), col(f"baskets_{side}").alias("baskets")
        )
        for side in "ab"
    ]
    return (
        pairs.filter(support >= min_support)
        .select(
            least(*pair_items).alias("a"),
            greatest(*pair_items).alias("b"),
            support.alias("shared"),
        )
        .select("a.item", "b.item", "shared", "a.baskets", "b.baskets")
        .toDF("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _generate_code_pairs(encoded: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Generate one ``(code_a, code_b)`` row per item pair in each basket, block by block."""
    blocks = (
        lookup_join(encoded, block_counts, ["basket"], "left")
        .fillna({"blocks": 1})
        .groupBy("basket", "blocks", pmod(xxhash64("code"), "blocks").alias("block"))
        .agg(collect_list("code").alias("codes"))
    )
    intra_block = blocks.select(
        "codes", posexplode("codes").alias("position", "code")
    ).select("code", _slice_after("codes", "position").alias("partners"))

    split_baskets = blocks.filter(col("blocks") > 1)
    earlier_block = explode(sequence(lit(0).cast("long"), col("block") - 1))
    replicated = split_baskets.filter(col("block") > 0).withColumn(
        "block", earlier_block
    )
    cross_block = (
        replicated.join(
            split_baskets.withColumnRenamed("codes", "partners"), ["basket", "block"]
        )
        .repartition("codes", "partners")
        .select(explode("codes").alias("code"), "partners")
    )
    return (
        intra_block.unionByName(cross_block)
        .select("code", explode("partners").alias("partner"))
        .select(least("code", "partner"), greatest("code", "partner"))
        .toDF("code_a", "code_b")
    )
