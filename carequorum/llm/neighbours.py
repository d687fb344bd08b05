"""Approximate nearest neighbour search by multi-index hashing, reranked by exact cosine similarity.

The index and the queries are each hash-partitioned by id into blocks of bounded size, so duplicate
vectors cannot cause data skew. Each pair of blocks is searched with ``MultiIndex`` and produces
at most k rows per query.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    zeroifnull,
)

from carequorum.llm.multi_index import CODE_TYPE, Coder, MultiIndex
from carequorum.llm.training import presample_by_hash
from carequorum.operators.counting import count_by
from carequorum.operators.ranking import top_k
from carequorum.sources.storage import materialize

CandidateSelector = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]

_PAIRS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_BLOCK_ROWS = 16_384


@dataclass(frozen=True)
class VectorIndex:
    """A materialised ``(vec_id, embedding, code)`` table and the encoder that produced its codes."""

    rows: DataFrame
    coder: Coder

    def search(
        self,
        queries: DataFrame,
        k: int,
        margin: int = 24,
        block_rows: int = _BLOCK_ROWS,
    ) -> DataFrame:
        """Return up to k approximate neighbours per query as ``(query_id, rank, vec_id, score)``.

        In each block, the candidates are all codes within the k-th smallest Hamming distance to
        the query plus ``margin``. ``score`` is the double-precision cosine similarity of the
        original vectors, and ties go to the smaller id. A query's own id is excluded. Queries are
        ``(vec_id, embedding)`` rows and must be valid as defined by ``build_index``.
        """
        substring_bits = self.coder.substring_bits

        def build_selector(codes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
            multi_index = MultiIndex(codes, substring_bits)
            return lambda code: multi_index.search(code, k + 1, margin)

        return self._nearest(queries, k, block_rows, build_selector)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Compute recall@k of ``results`` against brute-force search, or 1 if no neighbours exist."""
        ground_truth = self._nearest(queries, k, _BLOCK_ROWS, _brute_force_selector)
        hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
        recall_df = ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(
            avg(zeroifnull("hit"))
        )
        return recall_df.fillna(1.0).first()[0]

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int,
        selector_factory: CandidateSelector,
    ) -> DataFrame:
        queries = _encode_vectors(_filter_valid_vectors(queries), self.coder)
        num_index_blocks, num_query_blocks = (
            max(1, math.ceil(df.count() / block_rows)) for df in (self.rows, queries)
        )

        def rerank(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
            return _rerank(index_block, query_block, k, selector_factory)

        pairs = (
            _assign_blocks_and_replicate(
                self.rows, "across", num_index_blocks, "down", num_query_blocks
            )
            .groupBy("across", "down")
            .cogroup(
                _assign_blocks_and_replicate(
                    queries, "down", num_query_blocks, "across", num_index_blocks
                ).groupBy("across", "down")
            )
            .applyInArrow(rerank, "query_id long, vec_id long, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def build_index(
    vectors: DataFrame,
    num_substrings: int = 24,
    substring_bits: int = 12,
    sample_rows: int = 10_000,
) -> VectorIndex:
    """Fit an encoder on at most ``sample_rows`` rows of ``(vec_id, embedding)`` and encode all rows.

    A row is invalid and dropped if its id or vector is null, if the vector is empty, all zeros or
    has a null or non-finite component, or if its dimension is not the most common one. For
    duplicate ids, the lexicographically smallest vector is used. Other columns are ignored.
    Searching an empty index returns no rows.
    """
    if not 1 <= substring_bits <= 8 * CODE_TYPE.itemsize:
        raise ValueError("A substring has 1 to 16 bits.")
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = count_by(
        valid_vectors.select(size("embedding").alias("dimensions")), ["dimensions"]
    )
    dimensions, row_count = top_k(dimension_counts, "n", ["dimensions"]).first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)
    sample = presample_by_hash(valid_vectors, "vec_id", row_count, sample_rows)
    sample = sample.orderBy("ticket", "embedding").limit(sample_rows).toArrow()
    training_vectors = (
        _to_unit_vectors(sample["embedding"].combine_chunks())
        if len(sample)
        else np.ones((1, dimensions))
    )
    coder = Coder.fit(training_vectors, num_substrings, substring_bits)
    return VectorIndex(_encode_vectors(valid_vectors, coder), coder)


def _brute_force_selector(codes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda _: np.arange(len(codes))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above every number, so checking the min and max catches all non-finite values.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = array_contains("embedding", math.inf).isNotNull()
    is_valid = (
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _encode_vectors(valid_vectors: DataFrame, coder: Coder) -> DataFrame:
    @arrow_udf("binary")
    def encode_batch(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in coder.encode(_to_unit_vectors(embeddings))],
            pa.binary(),
        )

    compatible_vectors = valid_vectors.filter(size("embedding") == len(coder.centre))
    return materialize(compatible_vectors.withColumn("code", encode_batch("embedding")))


def _assign_blocks_and_replicate(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> DataFrame:
    block_id = pmod(F.hash("vec_id"), lit(num_blocks))
    return df.withColumns(
        {
            block_col: block_id,
            replica_col: explode(sequence(lit(0), lit(num_replicas - 1))),
        }
    )


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled embedding matrix and its row norms.

    Scaling each row by a power of two prevents overflow without changing cosine similarity.
    """
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.square(matrix).sum(axis=1))


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(embeddings)
    return matrix / norms[:, None]


def _unpack_block(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a block's ids, vectors, norms and codes, deduplicated and sorted by id."""
    ids = table["vec_id"].to_numpy()
    embeddings = table["embedding"].combine_chunks()
    unique_indices = np.unique(ids, return_index=True)[1]
    if len(unique_indices) < len(ids):
        vector_order = np.lexsort(
            embeddings.flatten().to_numpy().reshape(len(ids), -1).T[::-1]
        )
        unique_indices = vector_order[
            np.unique(ids[vector_order], return_index=True)[1]
        ]
    codes = np.frombuffer(b"".join(table["code"].to_pylist()), CODE_TYPE).reshape(
        len(ids), -1
    )
    return (
        ids[unique_indices],
        *_to_scaled_matrix(embeddings.take(unique_indices)),
        codes[unique_indices],
    )


def _rerank(
    index_block: pa.Table,
    query_block: pa.Table,
    k: int,
    selector_factory: CandidateSelector,
) -> pa.Table:
    if not len(index_block) or not len(query_block):
        return _PAIRS_SCHEMA.empty_table()
    ids, vectors, norms, codes = _unpack_block(index_block)
    select_candidates = selector_factory(codes)
    results = []
    for query_id, query_vector, query_norm, query_code in zip(
        *_unpack_block(query_block)
    ):
        candidates = select_candidates(query_code)
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, this rounds identical rows the same way, which preserves ties.
        scores = (vectors[candidates] * query_vector).sum(axis=1) / (
            norms[candidates] * query_norm
        )
        top_indices = np.lexsort((candidates, -scores))[:k]
        results.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_PAIRS_SCHEMA
    )
