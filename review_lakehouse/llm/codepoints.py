"""Vectorized NumPy text utilities: character classification and 64-bit hashing of words and n-grams."""

from functools import cache

import numpy as np
import regex

# Ordered so that <= MARK selects word characters and <= DIGIT selects word characters and digits.
CAPITAL, LETTER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)

_CLASS_PATTERNS = {
    LETTER: r"\p{L}+",
    CAPITAL: r"\p{Lu}+",
    MARK: r"\p{M}+",
    DIGIT: r"\p{N}+",
    SPACE: r"\s+",
    PUNCTUATION: r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]+",
}
# 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_CODE_POINT_BITS = 21


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def classify_code_points(points: np.ndarray) -> np.ndarray:
    return _class_table().take(points)


@cache
def _class_table() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.full(len(all_chars), SYMBOL, dtype=np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_lengths(mask: np.ndarray) -> np.ndarray:
    """Return the length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[1::2] - edges[::2]


def run_hashes(points: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Hash each run of code points where ``mask`` is true."""
    lengths = run_lengths(mask)
    starts = np.cumsum(lengths) - lengths
    offsets = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    packed_points = (offsets << _CODE_POINT_BITS | points[mask]).view(np.uint64)
    return mix64(np.add.reduceat(mix64(packed_points), starts))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. Shorter input yields one hash, and empty input yields none."""
    width = max(1, min(width, len(hashes)))
    n_windows = len(hashes) - width + 1
    windows = hashes[:n_windows]
    for offset in range(1, width):
        windows = windows * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return mix64(windows)
