"""Helpers for applying vectorized functions to a text column in chunks of a few megabytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

ArrayFunction = Callable[[pa.Array], pa.Array]
BoundaryRule = Callable[[np.ndarray], np.ndarray]

_SLICE_BYTES = 2 << 20
_REMEMBERED_WORDS = 400_000
_MAX_CACHE_BYTES = 16 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. Used by every operator."""
    return coalesce(make_valid_utf8(text), lit(""))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of roughly ``target_size`` each, without splitting any item."""
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(sizes)])
    )


def slice_text_batch(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch, sized to limit the memory used by per-byte intermediate arrays."""
    yield from slice_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, init_fn: Callable[[], ArrayFunction], return_type: str
) -> Column:
    """Map each text to a value with an Arrow UDF. ``init_fn`` builds the mapper once per task."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        map_fn = init_fn()
        for texts in batches:
            yield pa.concat_arrays(
                [map_fn(texts[chunk]) for chunk in slice_text_batch(texts)]
            )

    return apply(sanitize_text(text))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return a string array's offsets, rebased to 0, and its UTF-8 data buffer."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


@dataclass(frozen=True)
class Words:
    """Texts split losslessly into words: text i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, boundary_rule: BoundaryRule) -> "Words":
        """Split before each UTF-8 byte flagged by ``boundary_rule``, without copying the text."""
        offsets, data = utf8_buffers(texts)
        is_boundary = np.append(boundary_rule(np.frombuffer(data, np.uint8)), True)
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        values = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        )
        return cls(values, np.searchsorted(splits, offsets))

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(word_values, dtype=np.int64)])[self.bounds]
        )


def before_blanks(data: np.ndarray) -> np.ndarray:
    """Flag each space or line feed that is guaranteed to follow a non-whitespace character."""
    is_boundary = (data == 0x20) | (data == 0x0A)
    is_boundary[1:] &= data[:-1] > 0x20
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


class WordCache:
    """Bounded cache that memoizes an expensive function per distinct word."""

    def __init__(self, compute_fn: ArrayFunction, return_type: pa.DataType):
        self._compute = compute_fn
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], return_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        offset = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        if len(self._words) > offset:
            self._results = pa.concat_arrays(
                [self._results, self._compute(self._words[offset:])]
            )
        results = self._results.take(encoded.indices[offset:])
        # Words are in first-seen order, so evicting the newer half tends to keep frequent ones.
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
