"""Extract the main text of web pages by inferring each host's template.

Tokens with the same occurrence vector (per-page counts) on a host form an equivalence class. The
vector is never materialised: its fingerprint is a sum over pages, which Spark partially aggregates
before the shuffle, so a host may have any number of pages. The ``templates`` module then resolves
how the classes nest on each page.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    inline_outer,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from carequorum.llm.batches import map_texts, sanitize_text
from carequorum.llm.markup import tokenize
from carequorum.llm.templates import Skeleton, main_text, compute_page_votes
from carequorum.operators.joins import lookup_join
from carequorum.sources.storage import materialize

_ROWS_PER_BATCH = 256
_SKELETON_SCHEMA = (
    "struct<kinds: binary, keys: array<long>, flags: binary, sizes: array<int>>"
)
_VOTES_SCHEMA = "array<struct<role: long, class_id: long, place: int, is_nested: boolean, size: double>>"
_VOTE_FIELDS = {
    "role": pa.int64(),
    "class_id": pa.int64(),
    "place": pa.int32(),
    "is_nested": pa.bool_(),
    "size": pa.float64(),
}


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_fraction: float = 0.1
) -> DataFrame:
    """Return one ``(page_id, url, text)`` row for each ``(page_id, url, html)`` input row.

    ``text`` is the article's text blocks, separated by blank lines. The article is the template
    slot with the most variable text, with ties going to the first slot. Static template text is
    dropped, as is anything the markup identifies as boilerplate (navigation, ads, forms, comments).

    Null or empty HTML produces empty text. Pages with no host, or whose host has too few pages or
    only duplicates, are processed individually. Duplicate rows are preserved, and ids may be null.
    Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", _extract_host("url").alias("host"))
    templates = infer_templates(pages, min_pages, min_fraction)
    text = arrow_udf(_extract_main_text_batch, "string")(
        sanitize_text("html"), "roles", "sizes", "steady"
    )
    return lookup_join(pages, templates, ["host"], "left").select(
        "page_id", "url", text.alias("text")
    )


def infer_templates(pages: DataFrame, min_pages: int, min_fraction: float) -> DataFrame:
    """Infer a template per ``host``: its ``roles``, their slot ``sizes`` and its ``steady`` keys.

    A token is included only if it appears on at least ``min_pages`` pages and ``min_fraction`` of
    the host's pages. The fraction caps the template at a multiple of the average page size,
    however large the host.
    """
    skeleton = map_texts("html", lambda: _extract_skeletons, _SKELETON_SCHEMA).alias(
        "page"
    )
    skeletons = materialize(
        pages.filter(col("host") != "")
        .select("host", xxhash64("page_id", "url", "html").alias("page_key"), skeleton)
        .select("host", "page_key", "page.*")
    )
    classes = _find_equivalence_classes(skeletons, min_pages, min_fraction)

    votes = arrow_udf(_compute_votes, _VOTES_SCHEMA)(
        *Skeleton._fields, "members", "class_ids", "steady"
    )
    is_valid = bool_and("is_nested") & (F.min("place") == F.max("place"))
    # Round up to integers so the sum does not depend on aggregation order.
    total_size = F.sum(ceil("size")).cast("double")
    valid_slots = (
        lookup_join(skeletons, classes, ["host"])
        .select("host", inline_outer(votes))
        .groupBy("host", "class_id", "role")
        .agg(is_valid.alias("is_valid"), total_size.alias("size"))
        .withColumn(
            "is_valid", F.min("is_valid").over(Window.partitionBy("host", "class_id"))
        )
        .filter("is_valid")
        .groupBy("host")
        .agg(collect_list(struct("role", "size")).alias("slots"))
    )
    return materialize(
        valid_slots.join(classes, "host").select(
            "host",
            col("slots.role").alias("roles"),
            col("slots.size").alias("sizes"),
            "steady",
        )
    )


def _find_equivalence_classes(
    skeletons: DataFrame, min_pages: int, min_fraction: float
) -> DataFrame:
    """Return each host's frequent token keys (``members``), their ``class_ids`` and ``steady`` keys.

    A key is steady if it has the same count on every page that contains it.
    """

    def compute_fingerprint(count: Column) -> Column:
        return F.sum(xxhash64("page_key", count).cast("decimal(20)"))

    host_page_counts = materialize(
        skeletons.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    # Each occurrence of a steady token is a separate role, so use presence rather than counts.
    has_constant_count = F.min("times") == F.max("times")
    fingerprint = when(has_constant_count, compute_fingerprint(lit(1))).otherwise(
        compute_fingerprint(col("times"))
    )
    occurrences = arrow_udf(_count_occurrences, "array<struct<key: long, times: int>>")(
        "keys"
    )
    token_stats = materialize(
        skeletons.select("host", "page_key", inline_outer(occurrences))
        .groupBy("host", "key")
        .agg(
            F.count("*").alias("pages"),
            has_constant_count.alias("is_steady"),
            xxhash64(fingerprint).alias("class_id"),
        )
        .filter(col("pages") >= min_pages)
    )
    return materialize(
        lookup_join(token_stats, host_page_counts, ["host"])
        .filter(col("pages") >= min_fraction * col("host_pages"))
        .groupBy("host")
        .agg(
            collect_list(struct("key", "class_id")).alias("tokens"),
            collect_list(when(col("is_steady"), col("key"))).alias("steady"),
        )
        .withColumns(
            {"members": col("tokens.key"), "class_ids": col("tokens.class_id")}
        )
        .drop("tokens")
    )


def _extract_host(url_col: str) -> Column:
    """Extract the lowercase hostname, or an empty string if there is none."""
    host = regexp_extract(
        url_col, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return lower(coalesce(host, lit("")))


def _iter_lists(column: pa.Array) -> Iterator[list]:
    """Iterate over a list column lazily to avoid converting a whole batch to Python objects."""
    values = column.values.to_numpy(zero_copy_only=False)
    return (
        values[start:end].tolist()
        for start, end in pairwise(column.offsets.to_pylist())
    )


def _extract_skeletons(pages: pa.Array) -> pa.Array:
    kinds, keys, flags, sizes = zip(
        *(Skeleton.of(tokenize(page)) for page in pages.to_pylist())
    )
    columns = [
        pa.array(map(bytes, kinds), pa.binary()),
        pa.array(keys, pa.list_(pa.int64())),
        pa.array(map(bytes, flags), pa.binary()),
        pa.array(sizes, pa.list_(pa.int32())),
    ]
    return pa.StructArray.from_arrays(columns, Skeleton._fields)


def _count_occurrences(keys: pa.Array) -> pa.Array:
    element_type = pa.struct({"key": pa.int64(), "times": pa.int32()})
    return _to_list_array(
        (list(Counter(token_keys).items()) for token_keys in _iter_lists(keys)),
        element_type,
    )


def _compute_votes(*columns: pa.Array) -> pa.Array:
    rows = zip(
        *(
            _iter_lists(c) if pa.types.is_list(c.type) else c.to_pylist()
            for c in columns
        )
    )
    votes = (
        compute_page_votes(
            Skeleton(*skeleton_fields), dict(zip(members, class_ids)), set(steady)
        )
        for *skeleton_fields, members, class_ids, steady in rows
    )
    return _to_list_array(votes, pa.struct(_VOTE_FIELDS))


def _extract_main_text_batch(
    pages: pa.Array, roles: pa.Array, sizes: pa.Array, steady: pa.Array
) -> pa.Array:
    templates = map(dict, map(zip, _iter_lists(roles), _iter_lists(sizes)))
    tokens = (tokenize(page.as_py()) for page in pages)
    return pa.array(
        map(main_text, tokens, templates, map(set, _iter_lists(steady))), pages.type
    )


def _to_list_array(rows: Iterator[list], element_type: pa.DataType) -> pa.Array:
    batches = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
    return pa.concat_arrays(
        [pa.array(batch, pa.list_(element_type)) for batch in batches]
    )
