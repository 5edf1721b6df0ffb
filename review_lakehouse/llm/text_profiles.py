"""Text features for the quality classifier: surface statistics and word document frequencies."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from review_lakehouse.llm import codepoints as cp

FORM_STATISTICS = (
    "log_chars",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "log_word_length",
    "short_word_share",
    "log_words_per_line",
    "repeated_word_share",
    "commonest_word_share",
    "repeated_phrase_share",
)
STATISTICS = (
    *FORM_STATISTICS,
    "untrusted_word_share",
    "mean_word_trust",
    "least_word_trust",
)

_WORD_BITS = 18


class Profile(NamedTuple):
    """A text's fingerprint (``identity``), surface statistics (``form``) and distinct word hash buckets (``words``)."""

    identity: int
    form: Sequence[float]
    words: np.ndarray


def profile_of(text: str) -> Profile:
    """Compute a text's profile. Phrases are word trigrams, and short words have at most three characters."""
    code_points = cp.code_points(text)
    char_classes = cp.classify_code_points(code_points)
    class_fractions = np.bincount(char_classes, minlength=cp.SYMBOL + 1) / max(
        1, len(code_points)
    )
    is_word_char = char_classes <= cp.DIGIT
    word_lengths = cp.run_lengths(is_word_char)
    word_hashes = cp.run_hashes(code_points, is_word_char)
    buckets, word_counts = np.unique(
        (word_hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int32), return_counts=True
    )
    trigram_counts = np.unique(cp.window_hashes(word_hashes, 3), return_counts=True)[1]
    inv_word_count = 1 / max(1, len(word_hashes))
    surface_stats = [
        np.log1p(len(code_points)),
        *class_fractions[[cp.CAPITAL, cp.DIGIT, cp.SPACE, cp.PUNCTUATION, cp.SYMBOL]],
        np.log1p(word_lengths.sum() * inv_word_count),
        np.count_nonzero(word_lengths <= 3) * inv_word_count,
        np.log1p(len(word_hashes) / (1 + text.count("\n"))),
        (len(word_hashes) - len(buckets)) * inv_word_count,
        (word_counts.max(initial=1) - 1) * inv_word_count,
        (trigram_counts.sum() - len(trigram_counts)) * inv_word_count,
    ]
    return Profile(
        int(word_hashes.view(np.int64).sum()) ^ len(code_points), surface_stats, buckets
    )


@dataclass(frozen=True)
class WordUsage:
    """Document frequency of each hashed word in a sample."""

    counts: np.ndarray
    members: frozenset[int]

    @classmethod
    def of(cls, profiles: Sequence[Profile]) -> "WordUsage":
        counts = np.zeros(1 << _WORD_BITS, dtype=np.int32)
        for profile in profiles:
            counts[profile.words] += 1
        return cls(counts, frozenset(profile.identity for profile in profiles))

    def by_others(self, text: Profile) -> tuple[np.ndarray, int]:
        """Return the leave-one-out document frequencies of a text's words, and the sample size.

        A text that is in the sample is excluded from both to avoid leakage.
        """
        in_sample = text.identity in self.members
        return self.counts.take(text.words) - in_sample, len(self.members) - in_sample


@dataclass(frozen=True)
class Vocabulary:
    """Document frequencies for the trusted and unlabelled samples.

    A word's trust is the smoothed log ratio of its trusted frequency to that expected from the unlabelled sample.
    """

    trusted: WordUsage
    unlabelled: WordUsage

    def statistics(self, profiles: Sequence[Profile]) -> np.ndarray:
        """Return a matrix with one row of ``STATISTICS`` per profile."""
        return np.array(
            [[*profile.form, *self._of_words(profile)] for profile in profiles]
        ).reshape(-1, len(STATISTICS))

    def _of_words(self, text: Profile) -> tuple[float, float, float]:
        if not len(text.words):
            return 0, 0, 0
        (trusted_freq, num_trusted), (unlabelled_freq, num_unlabelled) = (
            self.trusted.by_others(text),
            self.unlabelled.by_others(text),
        )
        log_ratios = np.log(
            (trusted_freq + 1)
            / (unlabelled_freq * (num_trusted / max(1, num_unlabelled)) + 1)
        )
        return np.mean(trusted_freq == 0), log_ratios.mean(), log_ratios.min()
