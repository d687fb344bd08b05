"""Clustering of 64-bit fingerprints by bit-sliced Hamming distance, 64 comparisons at a time.

Fingerprints are transposed into bit planes: plane b holds bit b of every fingerprint, packed 64 per
machine word. A query is compared with a block of 64 fingerprints one plane at a time, and the 64
distances accumulate in counters that are also bit-sliced.
"""

import numpy as np

from carequorum.llm.batches import concatenated_ranges, slice_by_size

_LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 16_384


def link_within_cells(
    fingerprints: np.ndarray, cell_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its cell.

    Cells are contiguous runs with the given sizes, and edges join fingerprints within Hamming
    distance ``radius``. Components are merged incrementally, so a cell of near-duplicates never
    needs all its pairs in memory.
    """
    planes = to_bit_planes(fingerprints)
    rows = np.arange(len(fingerprints))
    cell_ends = np.repeat(np.cumsum(cell_sizes), cell_sizes)
    first_blocks = (rows + 1) // _LANES
    block_counts = np.where(
        rows + 1 < cell_ends, (cell_ends - 1) // _LANES - first_blocks + 1, 0
    )
    roots = rows.copy()
    for batch in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        query_idx = np.repeat(rows[batch], block_counts[batch])
        blocks = concatenated_ranges(first_blocks[batch], block_counts[batch])
        # Compare each query only with later fingerprints in the same cell.
        lanes = _lane_mask_from(query_idx + 1 - _LANES * blocks)
        lanes &= ~_lane_mask_from(cell_ends[query_idx] - _LANES * blocks)
        pair_idx, masks = find_within_radius(
            planes, fingerprints[query_idx], blocks, lanes, radius
        )
        hits, lane_idx = np.nonzero(_unpack_bits(masks))
        _merge(
            roots, query_idx[pair_idx][hits], _LANES * blocks[pair_idx][hits] + lane_idx
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so bit i of ``planes[b, block]`` is bit b of fingerprint ``64 * block + i``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and match masks of (query, block) pairs with ``lanes`` within the radius."""
    # Bias the counters so they overflow as soon as the Hamming distance exceeds the radius.
    num_bits = max(radius.bit_length(), 1)
    bias = (1 << num_bits) - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES * (bias >> bit & 1)) for bit in range(num_bits)
    ]
    pair_idx = np.arange(len(queries))
    for start in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for plane in range(start, start + _PLANES_BETWEEN_CHECKS, 2):
            diff_lo, diff_hi = (
                planes[b, blocks] ^ -(queries >> b & 1) for b in (plane, plane + 1)
            )
            # A carry-save adder adds two planes to the lowest bit and propagates a single carry.
            partial_sum = counters[0] ^ diff_lo
            carry = (counters[0] & diff_lo) | (partial_sum & diff_hi)
            counters[0] = partial_sum ^ diff_hi
            for bit in range(1, num_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lanes = lanes & ~carry
        # Prune a block once all its distances exceed the radius.
        active_idx = np.flatnonzero(lanes)
        pair_idx, queries, blocks, lanes, *counters = (
            array[active_idx] for array in (pair_idx, queries, blocks, lanes, *counters)
        )
    return pair_idx, lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < _LANES, _ALL_LANES << np.clip(start, 0, 63).astype(np.uint64), 0
    )


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
