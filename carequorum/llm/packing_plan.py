"""Plan which piece lengths to pack into each sequence, given a length histogram.

Implements non-negative least-squares histogram packing (Krell, Kosec, Perez and Fitzgibbon,
"Efficient sequence packing without cross-contamination", 2021). Its cost depends only on the window
size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of length bins in the least-squares step, which gives about 22,000 combinations.
_LENGTH_CLASSES = 512
_TOLERANCE = 1e-7


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences with that layout."""

    pieces: Counter
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns covering ``histogram[n]`` pieces of length n; the last n is the window size."""
    remaining = histogram.copy()
    return [*pack_least_squares(remaining), *pack_greedy(remaining)]


def pack_least_squares(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Fit and round repeat counts for exact-fit combinations, updating ``remaining`` in place."""
    window = len(remaining) - 1
    bin_width = -(-window // _LENGTH_CLASSES)
    num_bins = window // bin_width
    # Lengths are rounded up, so a combination of bins that fills the window never exceeds it.
    length_to_bin = np.minimum(-(-np.arange(window + 1) // bin_width), num_bins)
    counts = np.bincount(length_to_bin, remaining, num_bins + 1)
    combinations = find_exact_fit_combinations(counts)
    # Long pieces are harder to pack afterwards, so their residuals get a higher weight.
    weights = np.sqrt(np.arange(num_bins + 1) / num_bins)
    repeats = np.rint(solve_repeats_nnls(combinations, counts, weights)).astype(
        np.int64
    )
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        candidates = [
            np.flatnonzero(length_to_bin == b)[::-1].tolist()
            for b in combinations[index]
            if b
        ]
        yield from _expand_combination(candidates, int(repeats[index]), remaining)


def find_exact_fit_combinations(counts: np.ndarray) -> np.ndarray:
    """Return all triples of observed lengths that sum to the window size; 0 marks an empty slot."""
    window = len(counts) - 1
    shortest, middle = np.triu_indices(window // 2 + 1)
    triples = np.stack([window - shortest - middle, middle, shortest], axis=1)
    triples = triples[triples[:, 0] >= triples[:, 1]]
    return triples[((counts[triples] > 0) | (triples == 0)).all(axis=1)]


def solve_repeats_nnls(
    combinations: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for repeat counts ``x >= 0`` minimising the weighted squared error against ``counts``.

    The Lawson-Hanson active-set method selects no more combinations than there are lengths, so the
    rounding error is small. The inverse of the active Gram matrix is updated incrementally.
    """
    sq_weights = weights**2
    first, second, third = np.ascontiguousarray(combinations.T)
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    for _ in range(10 * len(counts) if len(combinations) else 0):
        fitted_counts = np.bincount(
            combinations[active].ravel(), np.repeat(repeats, 3), len(counts)
        )
        residuals = sq_weights * (counts - fitted_counts)
        gains = residuals[first] + residuals[second] + residuals[third]
        entering = gains.argmax()
        column = sq_weights * np.bincount(combinations[entering], minlength=len(counts))
        gram_column = column[combinations[active]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1.0)
        schur_complement = (
            column[combinations[entering]].sum() - gram_column @ direction[:-1]
        )
        if (
            gains[entering] <= _TOLERANCE * counts.max()
            or schur_complement <= _TOLERANCE**2
        ):
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0.0)
        while (
            (
                solution := gram_inv
                @ (sq_weights * counts)[combinations[active]].sum(axis=1)
            )
            < 0
        ).any():
            negative = np.flatnonzero(solution < 0)
            steps = repeats[negative] / (repeats[negative] - solution[negative])
            leaving = negative[steps.argmin()]
            repeats = np.delete(repeats + steps.min() * (solution - repeats), leaving)
            active = np.delete(active, leaving)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
        repeats = solution
    return np.bincount(active, repeats, len(combinations))


def pack_greedy(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Fill each sequence with the longest pieces that fit, consuming ``remaining`` in place."""
    while remaining.any():
        pieces, capacity = Counter(), len(remaining) - 1
        max_length = capacity
        while len(candidates := np.flatnonzero(remaining[: max_length + 1])):
            length = int(candidates[-1])
            pieces[length] = min(int(remaining[length]), capacity // length)
            capacity -= length * pieces[length]
            max_length = min(capacity, length - 1)
        yield _consume_pieces(pieces, int(remaining.max()), remaining)


def _expand_combination(
    candidates: list[list[int]], repeats: int, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Expand a combination of length bins into exact-length patterns while pieces remain."""
    while repeats:
        pieces = Counter()
        for lengths in candidates:
            length = next((n for n in lengths if remaining[n] > pieces[n]), None)
            if length is None:
                return
            pieces[length] += 1
        pattern = _consume_pieces(pieces, repeats, remaining)
        repeats -= pattern.repeats
        yield pattern


def _consume_pieces(
    pieces: Counter, max_repeats: int, remaining: np.ndarray
) -> PackingPattern:
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in pieces.items()),
    )
    for length, count in pieces.items():
        remaining[length] -= count * repeats
    return PackingPattern(pieces, repeats)
