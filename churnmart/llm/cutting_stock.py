"""The cutting-stock problem on a histogram of lengths, solved by column generation.

A pattern is a multiset of lengths that fits the capacity. The linear program of Gilmore and Gomory
(1961) finds how often to use each pattern. Its size depends only on the capacity, not on the
number of pieces.
"""

from __future__ import annotations

import logging
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

EPSILON = 1e-9

# Columns generated per pricing pass, and the pass limit at which a feasible plan is returned as is.
COLUMNS_PER_PASS = 30
MAX_PASSES = 200

logger = logging.getLogger(__name__)


def first_fit_decreasing(
    demand: np.ndarray, whole: bool
) -> list[tuple[Pattern, float]]:
    """Pack by first-fit decreasing; `demand[n]` counts pieces of length n, up to the capacity.

    If `whole` is true, usage counts are integers. Otherwise each pattern exhausts exactly one
    length, so the patterns form an initial basis for the simplex method.
    """
    residual = demand.astype(float)
    is_active = demand > 0
    plan = []
    while is_active.any():
        free_space = max_length = len(demand) - 1
        counts: dict[int, int] = {}
        while (
            candidates := np.flatnonzero(is_active[: min(free_space, max_length) + 1])
        ).size:
            length = int(candidates[-1])
            counts[length] = min(free_space // length, max(int(residual[length]), 1))
            free_space = free_space - counts[length] * length
            max_length = length - 1
        bottleneck = min(counts, key=lambda n: residual[n] / counts[n])
        uses = (
            residual[bottleneck] // counts[bottleneck]
            if whole
            else residual[bottleneck] / counts[bottleneck]
        )
        residual[list(counts)] -= uses * np.array(list(counts.values()))
        is_active &= residual > 0 if whole else np.arange(len(residual)) != bottleneck
        plan.append((tuple(Counter(counts).elements()), uses))
    return plan


def solve_pricing_problem(prices: np.ndarray, lengths: np.ndarray) -> list[Pattern]:
    """Return the highest-priced patterns, best first, using the unbounded-knapsack recurrence.

    One pass finds the best pattern containing each length, generating many columns at once.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    piece_values = np.full(capacity + 1, -np.inf)
    piece_values[lengths] = prices[lengths]
    for free_space in range(1, capacity + 1):
        totals = piece_values[: free_space + 1] + best_value[free_space::-1]
        if totals[piece := int(totals.argmax())] > 0:
            best_value[free_space], last_piece[free_space] = totals[piece], piece
    patterns: dict[Pattern, None] = {}
    for first_piece in lengths[
        np.argsort(-prices[lengths] - best_value[capacity - lengths], kind="stable")
    ]:
        pieces = [int(first_piece)]
        free_space = capacity - first_piece
        while piece := last_piece[free_space]:
            pieces.append(piece)
            free_space -= piece
        patterns[tuple(sorted(pieces, reverse=True))] = None
        if len(patterns) == COLUMNS_PER_PASS:
            break
    return list(patterns)


class MasterProblem:
    """The linear program over the patterns found so far, kept in revised simplex form."""

    def __init__(self, demand: np.ndarray) -> None:
        self.lengths = np.flatnonzero(demand)
        initial_plan = first_fit_decreasing(demand, whole=False)
        self.patterns = [pattern for pattern, _ in initial_plan]
        self.uses = np.array([uses for _, uses in initial_plan])
        columns = np.array(
            [np.bincount(p, minlength=len(demand)) for p in self.patterns]
        )
        # Row n holds the change in pattern usage per additional piece of length n.
        self._inverse = np.zeros((len(demand), len(self.patterns)))
        self._inverse[self.lengths] = np.linalg.inv(columns[:, self.lengths])
        self.prices = self._inverse.sum(axis=1)

    def offer(self, pattern: Pattern) -> bool:
        """Pivot the pattern into the basis if its total dual price exceeds one sequence's cost."""
        gain = self.prices[list(pattern)].sum() - 1
        if gain <= EPSILON:
            return False
        direction = self._inverse[list(pattern)].sum(axis=0)
        candidates = np.flatnonzero(direction > 1e-6)
        leaving = candidates[
            np.argmin((self.uses[candidates] + EPSILON) / direction[candidates])
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot = self._inverse[:, leaving] / direction[leaving]
        direction[leaving] -= 1
        nonzero_rows = np.flatnonzero(abs(pivot) > 1e-13)
        self._inverse[nonzero_rows] -= np.outer(pivot[nonzero_rows], direction)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices -= gain * pivot
        self.patterns[leaving] = pattern
        return True


def solve_relaxation(demand: np.ndarray, tolerance: float) -> MasterProblem:
    """Generate columns until the sequence count is within `tolerance` of a proven lower bound."""
    master = MasterProblem(demand)
    ideal_prices = np.arange(len(demand)) / (len(demand) - 1)
    lower_bound = ideal_prices @ demand
    for _ in range(MAX_PASSES):
        if master.uses.sum() <= lower_bound * (1 + tolerance):
            return master
        # Dual prices oscillate. Smoothing them towards the prices of a perfect packing finds
        # low-waste patterns first; fall back to the exact prices to confirm optimality.
        for smoothing in (0.99, 0.0):
            prices = smoothing * ideal_prices + (1 - smoothing) * master.prices
            patterns = solve_pricing_problem(prices, master.lengths)
            lower_bound = max(
                lower_bound, prices @ demand / prices[list(patterns[0])].sum()
            )
            if sum(map(master.offer, patterns)):
                break
        else:
            return master
    logger.warning(
        "packing stopped %.2f%% above its bound",
        100 * (master.uses.sum() / lower_bound - 1),
    )
    return master


def solve_cutting_stock(demand: np.ndarray, tolerance: float) -> Counter[Pattern]:
    """Return integer pattern counts that satisfy the demand exactly.

    The LP solution is rounded down, and first-fit decreasing packs the few remaining pieces.
    """
    plan: Counter[Pattern] = Counter()
    if not demand.any():
        return plan
    master = solve_relaxation(demand, tolerance)
    residual = demand.copy()
    for pattern, uses in zip(master.patterns, master.uses, strict=True):
        lengths, counts = np.unique(pattern, return_counts=True)
        integer_uses = int(min(uses + EPSILON, *(residual[lengths] // counts)))
        residual[lengths] -= integer_uses * counts
        plan[pattern] += integer_uses
    for pattern, uses in first_fit_decreasing(residual, whole=True):
        plan[pattern] += int(uses)
    return +plan
