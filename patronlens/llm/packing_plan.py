"""Bin packing over a histogram of piece lengths: exact fits first, then best-fit decreasing.

Each pattern is repeated for as many sequences as the counts allow, so planning time and plan size depend on
the sequence capacity rather than on the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3
# Lengths whose count exceeds this multiple of the mean are used first. Otherwise their pieces would be left over
# with no other lengths to combine with.
_ABUNDANT_PIECE_COUNT = 8
# Fractions of the exact-fit patterns to try keeping. The remaining pieces are packed by best-fit decreasing.
_EXACT_PATTERN_FRACTIONS = (1, 0.75, 0.5, 0.25, 0)


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` that is repeated in ``n_sequences`` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


class _SubsetSumIndex:
    """Counts of available pieces, with subset-sum tables for combinations of one, two and three pieces.

    A combination has at most three pieces of any length, so counts are capped at three in the tables.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove pieces if ``count`` is negative."""
        old_capped_count = min(self.counts[length], _MAX_COMBINATION_SIZE)
        self.counts[length] += count
        delta = min(self.counts[length], _MAX_COMBINATION_SIZE) - old_capped_count
        for _ in range(delta):
            self._ways[1:, length:] += self._ways[:-1, :-length].copy()
        for _ in range(-delta):
            for n_pieces in range(1, _MAX_COMBINATION_SIZE + 1):
                self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]

    def take_longest(self, max_length: int) -> int | None:
        """Remove the longest piece of at most ``max_length`` and return its length, or None if there is none."""
        available = np.flatnonzero(self.counts[: max_length + 1])
        if not len(available):
            return None
        self.add(available[-1], -1)
        return int(available[-1])

    def take_abundant(self, gap: int) -> int | None:
        """Remove a piece of an abundant length, if the rest of ``gap`` appears to have an exact complement."""
        counts = self.counts[: gap + 1]
        mean_count = self.counts.sum() / max(np.count_nonzero(self.counts), 1)
        lengths = np.flatnonzero(
            (counts > _ABUNDANT_PIECE_COUNT * mean_count)
            & self._ways[:, gap::-1].any(axis=0)
        )
        return (
            self.take_longest(lengths[np.argmax(lengths * counts[lengths])])
            if len(lengths)
            else None
        )

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove the fewest pieces that fill ``gap`` exactly, preferring similar lengths to conserve short pieces."""
        if not gap:
            return []
        if not self._ways[:, gap].any():
            return None
        n_others = int(np.flatnonzero(self._ways[:, gap])[0]) - 1
        lengths = np.arange(-(-gap // (n_others + 1)), gap + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[n_others, gap - lengths] > 0)
        ].tolist():
            self.add(length, -1)
            if self._ways[n_others, gap - length]:
                break
            self.add(length, 1)
        return [length, *self.take_complement(gap - length)]


def _find_exact_fit_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Find patterns that fill a sequence exactly, seeding each with the longest available piece.

    Lengths that cannot seed an exact fit are skipped.
    """
    index = _SubsetSumIndex(histogram, capacity)
    patterns = []
    while seed_length := index.take_longest(capacity):
        lengths = [seed_length]
        gap = capacity - seed_length
        while filler_length := index.take_abundant(gap):
            lengths.append(filler_length)
            gap -= filler_length
        # If no combination of up to three pieces fills the gap, shrink it with another piece and retry.
        while (complement := index.take_complement(gap)) is None and (
            filler_length := index.take_longest(gap // 2)
        ):
            lengths.append(filler_length)
            gap -= filler_length
        if complement is None:
            for length in lengths:
                index.add(length, 1)
            index.add(seed_length, -index.counts[seed_length])
            continue
        required_counts = Counter(lengths + complement)
        n_repeats = min(
            int(index.counts[length]) // count
            for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            index.add(length, -n_repeats * count)
        patterns.append(PackingPattern((*lengths, *complement), 1 + n_repeats))
    return patterns


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the sequence with the least remaining capacity that fits it."""
    bins_by_gap = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            gap, (lengths, n_sequences) = bins_by_gap.pop(
                bisect.bisect_left(bins_by_gap, (length,))
            )
            n_per_bin = min(gap // length, count)
            n_filled = min(n_sequences, count // n_per_bin)
            count -= n_per_bin * n_filled
            bisect.insort(
                bins_by_gap,
                (
                    gap - n_per_bin * length,
                    PackingPattern(lengths + (length,) * n_per_bin, n_filled),
                ),
            )
            if n_filled < n_sequences:
                bisect.insort(
                    bins_by_gap, (gap, PackingPattern(lengths, n_sequences - n_filled))
                )
    return [pattern for _, pattern in bins_by_gap if pattern.lengths]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly the pieces in the length ``histogram``, none exceeding ``capacity``.

    Exact-fit patterns can use up short pieces that the residuals need, so the later patterns are dropped when
    that reduces the sequence count. A plan never uses more sequences than best-fit decreasing alone.
    """
    exact_patterns = _find_exact_fit_patterns(histogram, capacity)

    def complete_plan(patterns: list[PackingPattern]) -> list[PackingPattern]:
        residuals = Counter(histogram)
        for lengths, n_sequences in patterns:
            for length in lengths:
                residuals[length] -= n_sequences
        return patterns + best_fit_decreasing(residuals, capacity)

    plans = (
        complete_plan(exact_patterns[: round(fraction * len(exact_patterns))])
        for fraction in _EXACT_PATTERN_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(pattern.n_sequences for pattern in plan))
