"""Binary vector quantisation and hash tables for Hamming distance search over a block of codes."""

from dataclasses import dataclass

import numpy as np

from carequorum.llm.batches import concatenated_ranges

CODE_TYPE = np.dtype("<u2")

_ROTATION_ITERATIONS = 25


@dataclass(frozen=True)
class Coder:
    """Encodes a unit vector as its sign bits after centring and rotation, split into substrings."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_substrings: int, substring_bits: int
    ) -> "Coder":
        """Learn rotations that minimise the sample's quantisation error (iterative quantisation).

        See Gong and Lazebnik, 2011. One rotation yields at most one bit per dimension, so longer
        codes use several, each with its own random initialisation.
        """
        centre = sample.mean(axis=0)
        centred = sample - centre
        code_bits = num_substrings * substring_bits
        num_components = min(code_bits, sample.shape[1])
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -num_components:
        ]
        projected = centred @ principal_axes
        rng = np.random.default_rng(0)
        rotations = []
        for _ in range(-(-code_bits // num_components)):
            rotation = np.linalg.qr(
                rng.standard_normal((num_components, num_components))
            ).Q
            for _ in range(_ROTATION_ITERATIONS):
                u, _, vh = np.linalg.svd(
                    projected.T @ np.sign(projected @ rotation) + rotation
                )
                rotation = u @ vh
            rotations.append(principal_axes @ rotation)
        return cls(centre, np.hstack(rotations)[:, :code_bits], substring_bits)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of substring values."""
        sign_bits = (unit_vectors - self.centre) @ self.projection > 0
        grouped_bits = sign_bits.reshape(len(unit_vectors), -1, self.substring_bits)
        return (grouped_bits @ (1 << np.arange(self.substring_bits))).astype(CODE_TYPE)


class MultiIndex:
    """Multi-index hashing with one hash table per substring (Norouzi, Punjani and Fleet, 2012).

    If two codes with m substrings differ in at most ``m * t + a`` bits, they differ in at most t
    bits in one of the first ``a + 1`` substrings, or in fewer than t bits in one of the others.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self._codes = codes
        self._substrings = codes.shape[1]
        self._table_keys = np.arange(self._substrings) << substring_bits
        bucket_keys = (codes + self._table_keys).ravel()
        self._rows = np.argsort(bucket_keys, kind="stable") // self._substrings
        self._sizes = np.bincount(
            bucket_keys, minlength=self._substrings << substring_bits
        )
        self._starts = np.cumsum(self._sizes) - self._sizes
        flip_masks = np.arange(1 << substring_bits)
        self._flips = [
            flip_masks[np.bitwise_count(flip_masks) == n]
            for n in range(substring_bits + 1)
        ]
        self._words = np.ascontiguousarray(_to_uint64_words(codes).T)

    def search(self, query_code: np.ndarray, k: int, margin: int) -> np.ndarray:
        """Return the indices of rows within the k-th smallest Hamming distance plus ``margin``."""
        code_bits = self._substrings * (len(self._flips) - 1)
        radius = code_bits
        histogram = np.zeros(code_bits + 1, np.int64)
        is_seen = np.zeros(len(self._codes), bool)
        query_words = _to_uint64_words(query_code[None]).T
        candidates, distances = [], []
        for substring_distance, flip_masks in enumerate(self._flips):
            num_tables = radius - self._substrings * substring_distance + 1
            if num_tables <= 0:
                break
            bucket_keys = (
                (query_code + self._table_keys)[:num_tables, None] ^ flip_masks
            ).ravel()
            was_seen = is_seen.copy()
            is_seen[
                self._rows[
                    concatenated_ranges(
                        self._starts[bucket_keys], self._sizes[bucket_keys]
                    )
                ]
            ] = True
            candidates.append(np.flatnonzero(is_seen > was_seen))
            differing_bits = self._words.take(candidates[-1], axis=1) ^ query_words
            distances.append(
                np.bitwise_count(differing_bits).sum(axis=0, dtype=np.int32)
            )
            histogram += np.bincount(distances[-1], minlength=code_bits + 1)
            radius = min(code_bits, np.searchsorted(np.cumsum(histogram), k) + margin)
        return np.concatenate(candidates)[np.concatenate(distances) <= radius]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), CODE_TYPE)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64)
