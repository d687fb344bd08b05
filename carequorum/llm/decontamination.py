"""Benchmark contamination detection with spaced seeds, using only native Spark expressions.

A spaced seed hashes the words at the 1s of a mask and ignores those at its 0s (Ma, Tromp and Li,
"PatternHunter", 2002). A seed shared by a document and a benchmark item gives a candidate
alignment. Comparing the surrounding words then removes false positives while tolerating
substitutions. The corpus is scanned once, and no text is shuffled.

A hot seed, such as one from a question template, would join every item containing it to every
document containing it. For these seeds, a second pass compares the distinct windows on both sides
under every possible set of substitutions. This finds the same overlaps with an equi-join.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from carequorum.llm.batches import sanitize_text
from carequorum.operators.counting import count_by
from carequorum.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    split_by_lookup,
)
from carequorum.operators.rows import with_columns_once
from carequorum.settings import Setting
from carequorum.sources.storage import materialize

# Seeds with more benchmark occurrences than this are hot and skip per-occurrence verification.
MAX_SEED_OCCURRENCES = Setting("spark.carequorum.seedPlaces", 64)

# Maximum number of 64-bit rows in the Bloom filter for a large benchmark, regardless of its size.
_BLOOM_FILTER_ROWS = 1 << 21


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    The masks must produce no false negatives: for any set of substitution positions, at least one
    mask must fit in the window with a 0 at every substitution it covers.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("110111", "111011", "1100001011")

    def __post_init__(self) -> None:
        if any(mask[0] != "1" or mask[-1] != "1" for mask in self.masks):
            raise ValueError("A mask starts and ends with 1.")
        placements = [
            {shift + position for position in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"The masks miss substitutions at {mismatches}.")

    @property
    def steps_around_seed(self) -> range:
        """Offsets from a seed's start of the words that can share a window with it."""
        return range(min(map(len, self.masks)) - self.window, self.window)

    @property
    def outlines(self) -> list[list[int]]:
        """All possible match patterns of an overlap, as offsets from its first matching word."""
        matches = self.window - self.substitutions
        short_patterns = [
            list(range(size)) for size in range(min(map(len, self.masks)), matches)
        ]
        return short_patterns + [
            [0, *c] for c in combinations(range(1, self.window), matches - 1)
        ]

    def needed(self, item_length_col: str) -> Column:
        """Return the minimum number of matching words for an overlap, given the item's length."""
        return least(lit(self.window - self.substitutions), item_length_col)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find verified overlaps between documents ``(doc_id, text)`` and items ``(item_id, text)``.

    Text is tokenized into lowercase runs of letters and digits. Each output row ``(doc_id, item_id,
    shift, matched_words, item_words)`` aligns word i of the item with word ``shift + i`` of the
    document and counts the matching words across all windows that satisfy the rule.

    An item too short for the rule must match in full. Items shorter than every mask never match,
    nor do null or empty texts. Items with identical words are deduplicated, keeping the smallest
    id. Duplicate rows produce one result row, and rows with a null ``doc_id`` are dropped. Other
    columns are ignored.

    This lists every pair for auditing. To filter a corpus, use ``find_contaminated_documents``.
    """
    items, item_seeds = _build_benchmark_index(benchmark, rule)
    return (
        _verify_hits(
            _find_seed_hits(
                docs.select("doc_id", "text").dropna(), items, item_seeds, rule
            ),
            rule,
        )
        .groupBy("doc_id", "item_key", "item_id", "item_words", "shift")
        .agg(count_distinct("matched").alias("matched_words"))
        .select("doc_id", "item_id", "shift", "matched_words", "item_words")
    )


def find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return materialized ``(doc_id, item_id, matched_words)`` rows for contaminated documents.

    ``item_id`` is the smallest overlapping item id, and ``matched_words`` counts the document
    positions matched in any overlap. Edge cases are handled as in ``find_overlaps``.
    The cost per document does not grow with the number of items that share a passage.
    """
    texts = docs.select("doc_id", "text").dropna()
    items, item_seeds = _build_benchmark_index(benchmark, rule)
    is_hot = col("n") > MAX_SEED_OCCURRENCES.of(docs.sparkSession)
    hot_keys = materialize(count_by(item_seeds, ["seed"]).filter(is_hot).select("seed"))

    def find_matches(seeds: DataFrame) -> DataFrame:
        verified = _verify_hits(_find_seed_hits(texts, items, seeds, rule), rule)
        return verified.select(
            "doc_id", "item_id", expr("shift + matched").alias("place")
        )

    if hot_keys.isEmpty():
        matches = find_matches(item_seeds)
    else:
        hot, rare = map(materialize, split_by_lookup(item_seeds, hot_keys, ["seed"]))
        matches = find_matches(rare).unionByName(
            _find_window_matches(texts, items, hot, rule)
        )
    min_item_id = F.min("item_id").alias("item_id")
    word_count = count("*").alias("matched_words")
    matched_positions = matches.groupBy("doc_id", "place").agg(min_item_id)
    return materialize(matched_positions.groupBy("doc_id").agg(min_item_id, word_count))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_id, matched_words)`` for each input row.

    The last two columns come from ``find_contaminated_documents`` and are null and 0 for clean
    documents. Edge cases are handled as in ``find_overlaps``, so a null id is never flagged.
    """
    contaminated = find_contaminated_documents(docs, benchmark, rule)
    return lookup_join(docs.select("doc_id"), contaminated, ["doc_id"], "left").select(
        "doc_id",
        col("matched_words").isNotNull().alias("contaminated"),
        "item_id",
        zeroifnull("matched_words").alias("matched_words"),
    )


def _build_benchmark_index(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Materialize the deduplicated benchmark items and their seeds."""
    items = materialize(
        benchmark.groupBy(_words("text").alias("item"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item_key": xxhash64("item"), "item_words": F.size("item")})
    )
    seeds = _generate_seeds(items, "item_key", col("item"), rule)
    return items, materialize(
        seeds.select("seed", "item_key", col("at").alias("item_at"))
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        lower(sanitize_text(text_col)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _generate_seeds(
    df: DataFrame, key_col: str, words: Column, rule: OverlapRule
) -> DataFrame:
    """Generate a ``(key_col, words, at, seed)`` row for each mask and position ``at`` it fits.

    Spark codegen passes the word array by reference, so it adds no cost within a task.
    """
    seeds = []
    for mask_idx, mask in enumerate(rule.masks):
        seed_words = [
            get("words", col("at") + offset) for offset in _get_mask_positions(mask)
        ]
        is_in_bounds = col("at") + len(mask) <= F.size("words")
        seeds.append(when(is_in_bounds, xxhash64(lit(mask_idx), *seed_words)))
    return (
        df.select(key_col, words.alias("words"))
        .select(key_col, "words", posexplode_outer("words").alias("at", "word"))
        .select(key_col, "words", "at", explode(array(*seeds)).alias("seed"))
        .filter(col("seed").isNotNull())
    )


def _find_seed_hits(
    texts: DataFrame, items: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join document seeds to ``item_seeds``, adding the item and context words (``around``)."""
    doc_seeds = _generate_seeds(texts, "doc_id", _words("text"), rule)
    # Unlike a higher-order function, this supports codegen and so avoids copying the document.
    context = array(
        *(get("words", col("at") + offset) for offset in rule.steps_around_seed)
    )
    if fits_broadcast(item_seeds) and fits_broadcast(items):
        hits = doc_seeds.join(broadcast(item_seeds), "seed").withColumn(
            "around", context
        )
        hits = hits.join(broadcast(items), "item_key")
    else:
        candidates = materialize(
            _apply_bloom_filter(doc_seeds, item_seeds)
            .withColumn("around", context)
            .drop("words")
        )
        hits = lookup_join(
            materialize(salted_join(candidates, item_seeds, ["seed"])),
            items,
            ["item_key"],
        )
    return hits.withColumn("shift", col("at") - col("item_at"))


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify each hit and return one row per ``matched`` item position in its overlaps."""
    positions = array(*(col("item_at") + offset for offset in rule.steps_around_seed))
    equal_positions = F.filter(
        positions, lambda pos, i: get("around", i) == get("item", pos)
    )
    required = rule.needed("item_words")
    starts = F.filter(
        "equal", lambda pos, i: get("equal", i + required - 1) - pos < rule.window
    )
    # The windows around a hit overlap each other, so their union is one contiguous span.
    span_end = try_element_at("firsts", lit(-1)) + rule.window - 1
    matched_positions = F.filter(
        "equal", lambda pos: pos.between(get("firsts", 0), span_end)
    )
    return (
        hits.transform(with_columns_once, {"equal": equal_positions})
        .transform(with_columns_once, {"firsts": starts})
        .withColumn("matched", explode(matched_positions))
    )


def _find_window_matches(
    texts: DataFrame, items: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``(doc_id, item_id, place)`` rows for overlaps containing any of ``item_seeds``.

    Windows are deduplicated before comparison. Where items share the same words under a match
    pattern, the smallest item id is kept.
    """
    seeded_items = lookup_join(item_seeds, items, ["item_key"])
    seeded_items = seeded_items.withColumnsRenamed({"item": "words", "item_at": "at"})
    item_index = materialize(
        _explode_windows(seeded_items, rule)
        .groupBy("window", rule.needed("item_words").alias("needed"))
        .agg(F.min("item_id").alias("item_id"))
        .transform(_explode_outlines, rule)
        .filter(F.size("outline") == col("needed"))
        .groupBy("seed")
        .agg(F.min("item_id").alias("item_id"))
    )
    hits = _apply_bloom_filter(
        _generate_seeds(texts, "doc_id", _words("text"), rule), item_seeds
    )
    windows = materialize(
        _explode_windows(hits, rule).select("doc_id", "start", "window").distinct()
    )
    candidates = _apply_bloom_filter(
        _explode_outlines(windows.select("window").distinct(), rule), item_index
    )
    matched = materialize(
        lookup_join(
            materialize(candidates.select("window", "outline", "seed")),
            item_index,
            ["seed"],
        )
        .withColumn("step", explode("outline"))
        .groupBy("window")
        .agg(F.min("item_id").alias("item_id"), collect_set("step").alias("steps"))
    )
    doc_matches = lookup_join(windows, matched, ["window"]).withColumn(
        "step", explode("steps")
    )
    return doc_matches.select("doc_id", "item_id", expr("start + step").alias("place"))


def _explode_windows(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each seed into the ``start`` and text of every ``window`` that can contain it."""
    min_start = greatest(col("at") + rule.steps_around_seed.start, lit(0))
    window_text = array_join(F.slice("words", col("start") + 1, rule.window), " ")
    starts = seeds.withColumn("start", explode_outer(sequence(min_start, "at")))
    return starts.withColumn("window", window_text)


def _explode_outlines(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Emit each match pattern (``outline``) that fits a window, hashing its words as ``seed``."""
    patterns = from_json(lit(str(rule.outlines)), "array<array<int>>")
    words = (
        get("words", get("outline", i)) for i in range(rule.window - rule.substitutions)
    )
    # Each row explodes into hundreds, which AQE partition sizing cannot anticipate. Splitting
    # before the shuffle also stops codegen from repeating the split for every pattern.
    num_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        windows.withColumn("words", split("window", " "))
        .repartition(num_partitions, "words")
        .withColumn("outline", explode(patterns))
        .filter(array_max("outline") < F.size("words"))
        .withColumn("seed", xxhash64("outline", *words))
    )


def _apply_bloom_filter(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter seeds with a blocked Bloom filter of ``item_seeds``; a few false positives pass."""
    block_idx = pmod(shiftright("seed", 18), lit(_BLOOM_FILTER_ROWS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(seed >> {bit} & 63))" for bit in (0, 6, 12))
    )
    bloom_filter = item_seeds.groupBy(block_idx.alias("row")).agg(
        bit_or(bitmask).alias("bits")
    )
    joined = seeds.join(broadcast(bloom_filter), block_idx == col("row"))
    return joined.filter(col("bits").bitwiseAND(bitmask) == bitmask).select(
        *seeds.columns
    )
