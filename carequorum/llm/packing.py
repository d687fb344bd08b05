"""Pack documents into training sequences with minimal padding.

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns each piece a
sequence and an offset using ``packing_plan``, and ``assemble_sequences`` concatenates the token
ids. A document is split only if it is longer than the context window.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from carequorum.llm.allotment import (
    assign_quotas,
    count_group_sizes,
    build_quota_table,
    restore_input_columns,
)
from carequorum.llm.batches import (
    WordCache,
    Words,
    before_blanks,
    concatenated_ranges,
    slice_text_batch,
    utf8_buffers,
    sanitize_text,
)
from carequorum.llm.packing_plan import PackingPattern, plan_sequences
from carequorum.sources.storage import materialize

WINDOW = 2048
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_WORDS_PER_CALL = 2000
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in '.,;:!?"()' for byte in range(256)])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append ``eos_id``, and split every ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which holds the piece's
    token ids as little-endian uint32. ``tokenizer_path`` must point to a byte-level BPE tokenizer.

    Null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with a
    null id are processed normally. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _require_byte_level(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = WordCache(_WordEncoder(tokenizer_json), pa.list_(pa.uint32()))
        for batch in batches:
            for row_slice in slice_text_batch(batch["text"]):
                words = Words.cut(batch["text"][row_slice], _find_word_boundaries)
                encoded = encode_words(words.values)
                doc_offsets = encoded.offsets.to_numpy()[words.bounds].astype(np.int64)
                ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id)
                yield _split_into_windows(
                    batch["doc_id"][row_slice], ids, np.diff(doc_offsets) + 1, window
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to ``(doc_id, start, length)``.

    Lengths must be between 1 and ``window``. Only the length histogram is collected to the driver.
    Every row, including duplicates, is assigned exactly once, and pieces of equal length are
    ordered by a hash of ``doc_id`` and ``start``. Existing ``sequence_id`` and ``offset`` columns
    are overwritten; other columns pass through.
    """
    pieces = materialize(pieces)
    length_error = raise_error(lit(f"A piece must hold 1 to {window} tokens."))
    length = when(col("length").between(1, window), col("length")).otherwise(
        length_error
    )
    length = length.cast("int")
    patterns = plan_sequences(count_group_sizes(pieces, length, window + 1))
    quotas = build_quota_table(
        list(_patterns_to_quotas(patterns)), "each", "first_sequence", "first_offset"
    )
    return restore_input_columns(
        assign_quotas(pieces, length, ["doc_id", "start"], quotas),
        sequence_id=col("first_sequence") + expr("place div each"),
        offset=col("first_offset") + col("place") % col("each") * col("group"),
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Build ``(sequence_id, tokens, offsets, ids)`` rows from packed pieces with an ``ids`` column.

    ``offsets`` holds the start of each piece, for the attention mask. ``ids`` is padded to the
    window size unless ``tokens`` is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    num_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    padded = rpad(ids, num_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes()))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "tokens", offsets, padded.alias("ids"))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed byte-level token boundaries: whitespace, and punctuation after a letter."""
    is_boundary = before_blanks(data)
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
    return is_boundary


def _require_byte_level(config: dict) -> None:
    """Require a plain byte-level tokenizer, so encoding words separately gives the same ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain or config["normalizer"]:
        raise ValueError(
            "Packing needs a byte-level tokenizer that leaves the text as it is."
        )
    for token in config["added_tokens"]:
        words = Words.cut(pa.array([token["content"]]), _find_word_boundaries).values
        if (
            len(words) > 1
            or token["lstrip"]
            or token["rstrip"]
            or not token["content"].isascii()
        ):
            raise ValueError(
                f"The added token {token['content']!r} is not one plain ASCII word."
            )


class _WordEncoder:
    """Encodes words in batches and recovers word boundaries from token byte lengths."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def __call__(self, words: pa.Array) -> pa.Array:
        # Concatenate adjacent words only where the tokenizer is guaranteed to split them again.
        offsets, data = utf8_buffers(words)
        can_concat = np.append(
            _find_word_boundaries(np.frombuffer(data, np.uint8)), False
        )[offsets]
        can_concat[::_WORDS_PER_CALL] = False
        chunk_offsets = offsets[~can_concat].tolist()
        chunks = (
            str(data[start:end], "utf-8") for start, end in pairwise(chunk_offsets)
        )
        ids = np.concatenate([self._encode(chunk) for chunk in chunks])
        token_offsets = np.searchsorted(
            np.cumsum(self._bytes_of[ids]), offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _split_into_windows(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = window * concatenated_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(window, doc_lengths[doc_indices] - starts)
    pieces = np.split(ids.astype(ID_TYPE, copy=False), np.cumsum(lengths))[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )


def _patterns_to_quotas(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    first_sequence = 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in pieces.items():
            yield length, count * repeats, count, first_sequence, offset
            offset += length * count
        first_sequence += repeats
