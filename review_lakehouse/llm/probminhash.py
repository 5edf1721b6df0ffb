"""Weighted shingle sets, their probability Jaccard similarity, and signatures that estimate it.

The similarity follows Moulton and Jiang (2018) and reduces to the Jaccard index for equal weights. The
signature is ProbMinHash (Ertl, 2020), vectorised across all elements.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from review_lakehouse.llm import codepoints as cp

_COLUMNS_PER_MATMUL = 4096


class Shingles(NamedTuple):
    """Distinct hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: str, ngram_size: int) -> Shingles:
    """Return hashed, lower-cased word n-grams. A text with fewer than ``ngram_size`` words uses all of them.

    Weights are proportional to 1 + ln(count), so repetition matters but one repeated line cannot dominate.
    """
    code_points = cp.code_points(text.lower())
    word_hashes = cp.run_hashes(
        code_points, cp.classify_code_points(code_points) <= cp.DIGIT
    )
    hashes, counts = np.unique(
        cp.window_hashes(word_hashes, ngram_size), return_counts=True
    )
    weights = 1 + np.log(counts)
    return Shingles(hashes, weights / weights.sum())


def signature(shingles: Shingles, size: int) -> np.ndarray:
    """Compute the ProbMinHash signature: the hash of the earliest-arriving shingle in each of ``size`` registers.

    Each shingle generates a Poisson process with its weight as the rate, and each arrival is assigned to a
    random register. Times and registers are seeded by the shingle's hash, so two texts agree on a register
    with probability equal to their similarity. A shingle is dropped once it cannot lower any register's minimum.
    """
    hashes, weights = shingles
    min_times = np.full(size, np.inf)
    register_hashes = np.zeros(size, dtype=np.uint64)
    last_times, num_drawn = np.zeros(len(hashes)), 0
    arrivals_to_fill = size * (np.log(size) + 1)
    while len(hashes):
        steps = int(arrivals_to_fill / len(hashes)) + 1
        draws = cp.mix64(
            hashes
            + np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)[:, None]
            * cp.GOLDEN_GAMMA
        )
        interarrival_times = -np.log(((draws >> np.uint64(24)) + 0.5) / (1 << 40))
        times = last_times + np.cumsum(interarrival_times, axis=0) / weights
        registers = (
            (draws & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)
        ).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times.take(registers))
        register_hashes[registers.take(min_idx)] = hashes.take(min_idx % len(hashes))
        active = times[-1] < min_times.max()
        hashes = hashes[active]
        weights = weights[active]
        last_times = times[-1][active]
        num_drawn = num_drawn + steps
    return register_hashes


def band_keys(shingles: Shingles, bands: int, rows: int) -> np.ndarray:
    """Return one LSH bucket key per signature band, or an empty array if there are no shingles."""
    if not len(shingles.hashes):
        return np.empty(0, dtype=np.int64)
    positional_hashes = cp.mix64(
        signature(shingles, bands * rows) + np.arange(bands * rows, dtype=np.uint64)
    )
    return positional_hashes.reshape(bands, rows).sum(axis=1).view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i).

    With shingles sorted by descending x/y, the maximum is the x term up to i and the y term after it.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(right.weights[right_idx] / left.weights[left_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    return float(
        np.sum(1 / ((1 - x.sum() + np.cumsum(x)) / x + (1 - np.cumsum(y)) / y))
    )


def similarity_bounds(shingle_sets: Sequence[Shingles]) -> np.ndarray:
    """Compute a matrix of upper bounds on the similarity of different texts, using matrix products.

    If the shared shingles account for fractions a and b of two texts' weight, the similarity is at most
    ab / (a + b - ab). The bound is tight when the shared shingles have proportional weights.
    """
    hashes, weights = map(np.concatenate, zip(*shingle_sets))
    row_idx = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    shared_idx = order[
        np.append(is_duplicate, False) | np.insert(is_duplicate, 0, False)
    ]
    col_idx = np.cumsum(
        np.diff(hashes[shared_idx], prepend=hashes[shared_idx[:1]]) != 0
    )

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)))
    splits = np.flatnonzero(np.diff(col_idx // _COLUMNS_PER_MATMUL)) + 1
    for entries, block_cols in zip(
        np.split(shared_idx, splits), np.split(col_idx % _COLUMNS_PER_MATMUL, splits)
    ):
        block = np.zeros(
            (len(shingle_sets), block_cols.max(initial=0) + 1), dtype=np.float32
        )
        block[row_idx[entries], block_cols] = weights[entries]
        overlap += block @ np.sign(block).T
    product = overlap * overlap.T
    return product / np.maximum(overlap + overlap.T - product, np.finfo(float).tiny)
