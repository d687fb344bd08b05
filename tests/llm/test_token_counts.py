import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from carequorum.llm import jobs
from carequorum.llm.tables import resolve_tokenizer_path
from carequorum.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import create_df, to_sorted_rows, read_table_rows


def serialize_unigram_model(scores):
    """Serialize a SentencePiece unigram model to protobuf, with default normalization."""

    def encode_piece(piece, score, piece_type):
        encoded = piece.encode()
        fields = (
            bytes([0x0A, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(piece, s, 1) for piece, s in scores.items()
    )


@pytest.fixture(scope="module")
def whole_text_count():
    """Return a reference token counter: Hugging Face Unigram, same vocabulary, unsplit text."""
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    )
    piece_ids = [i for i in range(len(processor)) if not processor.is_control(i)]
    model = Unigram(
        [(processor.id_to_piece(i), processor.get_score(i)) for i in piece_ids], 0, True
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@pytest.mark.parametrize(
    "across_words", [{}, {"a▁b": -1}], ids=["word pieces", "phrase pieces"]
)
def test_ties_and_unknown_characters_match_sentencepiece(spark, across_words):
    # Most pieces cost one per character, so nearly every text has several optimal segmentations.
    tied_scores = {
        piece: -len(piece)
        for piece in ("▁", "a", "b", "▁a", "ab", "aab", "bab", "bbba", "cb")
    }
    model = serialize_unigram_model({**tied_scores, "ba": -1.5, **across_words})
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabbbc é\n", k=rng.randrange(25))) for _ in range(1500)
    ]
    expected = map(
        len, SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    )
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)), UnigramVocabulary(model)
    )
    assert to_sorted_rows(counts_df) == list(enumerate(expected))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, whole_text_count, rows):
    vocabulary = UnigramVocabulary.load(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))
    expected_df = create_df(
        spark, "doc_id long, n long", [(n, whole_text_count(t)) for n, t in rows]
    )
    assert to_sorted_rows(
        count_tokens(create_documents_df(spark, rows), vocabulary)
    ) == to_sorted_rows(expected_df)


def test_token_counts_job_matches_reference_on_full_documents(
    spark, small_data, whole_text_count
):
    expected = [
        (row[0], whole_text_count(row[1]))
        for row in read_table_rows(small_data, "documents")
    ]
    assert to_sorted_rows(jobs.token_counts(spark, small_data)) == expected
