"""Token allocation from queues to windows using deficit round-robin (Shreedhar and Varghese, 1995)."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np


class MixtureSchedule:
    """Schedule that drains queues of known lengths in proportion to their weights.

    When a queue is exhausted, its share is redistributed among the others. Each queue's target and
    served token counts have a closed form at any offset, so any range of windows can be scheduled
    independently, starting from exactly the deficits that the previous range ends with.
    """

    def __init__(self, lengths: Sequence[int], weights: Sequence[float]):
        self.total = sum(lengths)
        queues = [
            (length, Fraction(weight))
            for length, weight in zip(lengths, weights, strict=True)
        ]
        exhaustion_times = sorted(
            {length / weight for length, weight in queues if length}
        )
        self._milestones = [
            [min(length, math.floor(weight * time)) for length, weight in queues]
            for time in [0, *exhaustion_times]
        ]
        self._reached = [sum(milestone) for milestone in self._milestones]

    def served(self, tokens: int) -> list[int]:
        """Return integer counts per queue that sum to ``tokens`` and are non-decreasing in ``tokens``."""
        start_counts, phase_lengths, offset = self._phase(tokens)
        shares = iter(
            _apportion(offset, [length for length in phase_lengths if length])
        )
        return [
            base + next(shares) if length else base
            for base, length in zip(start_counts, phase_lengths)
        ]

    def grants(self, start: int, stop: int, window: int) -> np.ndarray:
        """Return token counts by window and queue for the token range ``[start, stop)``."""
        served = self.served(start)
        backlog = np.array(self.served(stop)) - served
        bounds = [*range(start, min(stop, self.total), window), min(stop, self.total)]
        targets = np.array([self._owed(bound, served) for bound in bounds])
        deficit, grants = targets[0].copy(), []
        for capacity, quantum in zip(np.diff(bounds), np.diff(targets, axis=0)):
            deficit += quantum
            allocated = _schedule_window(deficit, backlog, capacity)
            deficit -= allocated
            backlog -= allocated
            grants.append(allocated)
        return np.array(grants)

    def _owed(self, tokens: int, served: list[int]) -> list[float]:
        """Return each queue's exact share of the first ``tokens`` tokens, minus its ``served`` count."""
        start_counts, phase_lengths, offset = self._phase(tokens)
        phase_total = sum(phase_lengths)
        return [
            ((base - n_served) * phase_total + offset * length) / phase_total
            for base, length, n_served in zip(start_counts, phase_lengths, served)
        ]

    def _phase(self, tokens: int) -> tuple[list[int], list[int], int]:
        """Locate the phase containing ``tokens``; return its per-queue starts and lengths, and the offset into it."""
        tokens = min(tokens, self.total)
        phase = max(1, bisect_left(self._reached, tokens))
        start_counts, end_counts = self._milestones[phase - 1 : phase + 1]
        return (
            start_counts,
            [end - start for start, end in zip(start_counts, end_counts)],
            tokens - self._reached[phase - 1],
        )


def own_part(tokens: int, splits: Sequence[Sequence[int]]) -> int:
    """Return how many of the first ``tokens`` tokens of a shared queue belong to one source.

    The sources are recursively bisected until only this one remains. Each split holds the token count
    of this source's half, the total of both halves, and 1 if this half loses rounding ties, else 0. The
    shares of all sources sum to ``tokens`` and are non-decreasing in ``tokens``.
    """
    for half_tokens, total_tokens, loses_ties in splits:
        tokens = (2 * tokens * half_tokens + total_tokens - loses_ties) // (
            2 * total_tokens
        )
    return tokens


def allocate_to_windows(lengths: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Allocate source tokens proportionally to windows whose total capacity equals the total length.

    Returns one (source, window, tokens) row per non-empty allocation, sorted by source and window.
    """
    deficit = np.zeros(len(lengths))
    backlog = lengths.copy()
    grants = [np.empty((0, 3), np.int64)]
    for window in np.flatnonzero(capacities):
        deficit += lengths * capacities[window] / capacities.sum()
        allocated = _schedule_window(deficit, backlog, capacities[window])
        deficit -= allocated
        backlog -= allocated
        sources = np.flatnonzero(allocated)
        grants.append(
            np.column_stack(
                (sources, np.full(len(sources), window), allocated[sources])
            )
        )
    all_grants = np.vstack(grants)
    return all_grants[np.argsort(all_grants[:, 0], kind="stable")]


def _apportion(tokens: int, lengths: list[int]) -> list[int]:
    """Split tokens in proportion to lengths, bisecting by weight so rounding errors do not accumulate."""
    if len(lengths) < 2:
        return [tokens]
    *prefix_sums, total = accumulate(lengths, initial=0)
    split_index = min(
        range(1, len(lengths)), key=lambda i: abs(2 * prefix_sums[i] - total)
    )
    left_tokens = own_part(tokens, [(prefix_sums[split_index], total, 0)])
    return _apportion(left_tokens, lengths[:split_index]) + _apportion(
        tokens - left_tokens, lengths[split_index:]
    )


def _schedule_window(
    deficit: np.ndarray, backlog: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the number of tokens each queue contributes to fill one window."""
    # Allocate the integer part of each queue's deficit, in queue order, up to the window capacity.
    requested = np.minimum(np.maximum(deficit, 0).astype(np.int64), backlog)
    allocated = np.minimum(
        requested, np.maximum(capacity - requested.cumsum() + requested, 0)
    )
    # Give leftover capacity one token at a time to the largest deficits, even if they go negative.
    while remaining := capacity - allocated.sum():
        eligible = np.flatnonzero(allocated < backlog)
        allocated[
            eligible[
                np.argsort((allocated - deficit)[eligible], kind="stable")[:remaining]
            ]
        ] += 1
    return allocated
