import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carequorum.llm import jobs
from carequorum.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from carequorum.llm.packing_plan import (
    find_exact_fit_combinations,
    solve_repeats_nnls,
    plan_sequences,
    pack_least_squares,
)
from carequorum.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, properties, to_sorted_rows, read_table_rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


def test_nnls_solution_is_optimal():
    counts = np.random.default_rng(0).integers(0, 50, 41).astype(float)
    combinations = find_exact_fit_combinations(counts)
    weights = np.sqrt(np.arange(41) / 40)
    repeats = solve_repeats_nnls(combinations, counts, weights)
    packing_matrix = np.stack([np.bincount(row, minlength=41) for row in combinations])
    neg_gradient = packing_matrix @ (weights**2 * (counts - repeats @ packing_matrix))
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


@pytest.mark.parametrize(
    "window, scale", [(2048, 1), (2048, 10**7), (100, 1), (777, 3)]
)
def test_plan_packs_all_pieces_with_low_padding(window, scale):
    lengths = (
        np.random.default_rng(0).lognormal(6.6, 1, 50_000).astype(int) % window + 1
    )
    histogram = scale * np.bincount(lengths, minlength=window + 1)
    packed_counts = np.zeros_like(histogram)
    num_sequences = 0
    for pieces, repeats in plan_sequences(histogram):
        assert sum(pieces.elements()) <= window and repeats > 0
        packed_counts += repeats * np.bincount(
            list(pieces.elements()), minlength=window + 1
        )
        num_sequences += repeats
    assert (packed_counts == histogram).all()
    assert scale * lengths.sum() > 0.99 * window * num_sequences


def test_least_squares_leaves_few_pieces_for_greedy_packing():
    remaining_counts = np.arange(129)[::-1] * 100 + 3000
    remaining_counts[0] = 0
    total_pieces = remaining_counts.sum()
    assert all(
        pattern.pieces.total() <= 3 for pattern in pack_least_squares(remaining_counts)
    )
    assert remaining_counts.sum() < 0.01 * total_pieces


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_path, ids_of):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ats1é漢'.,!(  \n\t\xa0\u2003", k=80)) for _ in range(300)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([generate_text(n, n) for n in range(60)] + random_texts),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, rows), tokenizer_path, 1, 96),
        96,
    )
    pieces = packed_df.collect()
    lengths = sequence_lengths(pieces)
    sequences = {}
    for sequence_id, num_tokens, offsets, ids in assemble_sequences(
        packed_df, 7, 96
    ).collect():
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert num_tokens == lengths[sequence_id] <= 96 and offsets[0] == 0
        assert sequences[sequence_id][num_tokens:] == [7] * (
            96 - num_tokens if num_tokens.bit_count() > 1 else 0
        )

    expected = {doc_id: ids_of(text) for doc_id, text in rows}
    assert sum(lengths.values()) == sum(len(expected[doc_id]) for doc_id, _ in rows)
    restored = {doc_id: [None] * len(ids) for doc_id, ids in expected.items()}
    for p in pieces:
        ids = sequences[p.sequence_id][p.offset : p.offset + p.length]
        restored[p.doc_id][p.start : p.start + p.length] = ids
    assert restored == expected


def test_packing_is_independent_of_partitioning(spark):
    rows = [(n, 0, 5 if n % 3 else n % 16 + 1) for n in range(900)]
    pieces_df = create_df(spark, "a long, b long, c long", rows)
    pieces_df = with_conflicting_columns(pieces_df).withColumns(
        {"doc_id": "a", "start": "b", "length": "c"}
    )
    with properties(spark, {"spark.sql.shuffle.partitions": 11}):
        repartitioned_rows = to_sorted_rows(pack_pieces(pieces_df.repartition(7), 16))
    assert (
        to_sorted_rows(pack_pieces(pieces_df, 16)) == repartitioned_rows
        and len(repartitioned_rows) == 900
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, []), tokenizer_path, 1)
    )
    assert assemble_sequences(packed_df, 0).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            create_documents_df(spark, []),
            resolve_tokenizer_path("word_bpe_49k.json"),
            1,
        )


def test_job_packs_every_token_exactly_once(spark, small_data, ids_of):
    pieces = jobs.packed_pieces(spark, small_data).collect()
    expected = []
    for doc_id, text, *_ in read_table_rows(small_data, "documents"):
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert sorted(piece[:5] for piece in pieces) == expected
    lengths = sequence_lengths(pieces).values()
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)
