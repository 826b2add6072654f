"""Pack items into as few sequences as possible, given only a histogram of their lengths.

A pattern is a multiset of lengths that fit into one sequence. A linear program chooses how often to
use each. There are too many patterns to enumerate, so the simplex method uses column generation,
solving a knapsack problem over the dual prices (Gilmore and Gomory, "A linear programming approach
to the cutting-stock problem", 1961). The problem size depends on the sequence length, not on the
corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]

PRICING_ROUNDS = 150

_EPSILON, _PIVOT = 1e-7, 1e-6
_COLUMNS_PER_PRICING = 48


def plan_patterns(
    demand: np.ndarray, pricing_rounds: int = PRICING_ROUNDS
) -> dict[Pattern, int]:
    """Return how often to use each pattern to pack ``demand[length]`` items of each length.

    Sequences hold ``len(demand) - 1`` tokens. The LP solution is rounded down, then up where the
    remaining demand allows. Leftover items are packed with first-fit decreasing.
    """
    remaining = demand.astype(np.int64)
    plan = Counter()
    lp_solution = sorted(
        solve_relaxation(demand, pricing_rounds).items(), key=lambda item: -item[1] % 1
    )
    rounded_down = [(pattern, int(uses + _EPSILON)) for pattern, uses in lp_solution]
    rounded_up = [(pattern, 1) for pattern, uses in lp_solution if uses % 1 > 0.5]
    for pattern, target_uses in rounded_down + rounded_up:
        uses = min(target_uses, int(_max_pattern_uses(pattern, remaining)))
        np.subtract.at(remaining, list(pattern), uses)
        plan[pattern] += uses
    for pattern, uses in _first_fit_decreasing(remaining):
        plan[pattern] += int(uses)
    return dict(sorted((+plan).items(), reverse=True))


def solve_relaxation(demand: np.ndarray, pricing_rounds: int) -> dict[Pattern, float]:
    """Solve the LP relaxation and return fractional pattern counts that meet the demand.

    Stops when the solution is provably within half a sequence of the optimum, or after
    ``pricing_rounds``. Every round's solution is feasible; later rounds only reduce padding.
    """
    lengths = np.flatnonzero(demand)
    capacity = len(demand) - 1
    if not len(lengths):
        return {}
    row_by_length = np.cumsum(demand > 0) - 1
    # Perturb the demand to avoid degenerate vertices, which could make the simplex method cycle.
    perturbed_demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(demand)
    )
    basis, uses = map(list, zip(*_first_fit_decreasing(perturbed_demand.copy())))
    matrix = np.array(
        [np.bincount(row_by_length[list(p)], minlength=len(lengths)) for p in basis]
    )
    basis_inverse = np.linalg.inv(matrix.T)
    uses = np.array(uses)
    lower_bound = lengths @ perturbed_demand[lengths] / capacity
    for _ in range(pricing_rounds):
        best_value, patterns = _find_best_patterns(
            lengths, basis_inverse.sum(axis=0), capacity
        )
        lower_bound = max(lower_bound, uses.sum() / best_value)
        if uses.sum() < lower_bound + 0.5:
            break
        directions = np.array(
            [basis_inverse[:, row_by_length[list(p)]].sum(axis=1) for p in patterns]
        )
        for leaving, entering in _pivot_into_basis(basis_inverse, uses, directions):
            basis[leaving] = patterns[entering]
    return dict(zip(basis, uses.clip(min=0).tolist(), strict=True))


def _pivot_into_basis(
    basis_inverse: np.ndarray, uses: np.ndarray, directions: np.ndarray
) -> list[tuple[int, int]]:
    """Pivot candidate columns into the basis in place, using the greatest-improvement rule.

    Returns the leaving basis position and entering column index of each pivot. Rank-one updates to
    the inverse are accumulated and applied in a single matrix product.
    """
    pivots = []
    factors = np.zeros_like(directions)
    pivot_rows = np.zeros_like(directions)
    for step in range(len(directions)):
        ratios = np.where(
            directions > _PIVOT, uses / np.maximum(directions, _PIVOT), uses.sum()
        )
        improvements = (directions.sum(axis=1) - 1 - _EPSILON) * np.maximum(
            ratios.min(axis=1), 1e-12
        )
        if improvements[entering := improvements.argmax()] <= 0:
            break
        leaving = ratios[entering].argmin()
        factors[step] = directions[entering] / directions[entering, leaving]
        factors[step, leaving] -= 1 / directions[entering, leaving]
        pivot_rows[step] = (
            basis_inverse[leaving] - factors[:step, leaving] @ pivot_rows[:step]
        )
        uses -= uses[leaving] * factors[step]
        directions -= np.outer(directions[:, leaving], factors[step])
        pivots.append((leaving, entering))
    basis_inverse -= factors.T @ pivot_rows
    return pivots


def _find_best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Solve the unbounded knapsack problem; return the best value and several top patterns."""
    best_values = np.zeros(capacity + 1)
    best_lengths = np.zeros(capacity + 1, np.int64)
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = dual_prices.clip(min=0)
    for size in range(1, capacity + 1):
        values = price_by_length[size:0:-1] + best_values[:size]
        remainder = values.argmax()
        best_values[size], best_lengths[size] = values[remainder], size - remainder

    def build_pattern(first_length: int) -> Pattern:
        pattern = [first_length]
        free_space = capacity - first_length
        while free_space:
            pattern += (
                [int(best_lengths[free_space])]
                if price_by_length[best_lengths[free_space]] > 0
                else []
            )
            free_space -= best_lengths[free_space]
        return tuple(sorted(pattern, reverse=True))

    first_lengths = lengths[
        np.argsort(-dual_prices - best_values[capacity - lengths])[
            :_COLUMNS_PER_PRICING
        ]
    ]
    return best_values[capacity], list(
        dict.fromkeys(map(build_pattern, first_lengths.tolist()))
    )


def _first_fit_decreasing(remaining: np.ndarray) -> Iterator[tuple[Pattern, float]]:
    """Consume ``remaining`` in place by first-fit decreasing; floats give fractional counts."""
    while remaining.any():
        pattern = []
        free_space = len(remaining) - 1
        available = np.ceil(remaining)
        while len(feasible_lengths := np.flatnonzero(available[: free_space + 1])):
            length = int(feasible_lengths[-1])
            count = int(min(available[length], free_space // length))
            pattern += [length] * count
            free_space, available[length] = free_space - length * count, 0
        uses = remaining.dtype.type(_max_pattern_uses(pattern, remaining))
        np.subtract.at(remaining, pattern, uses)
        remaining[min(pattern, key=remaining.__getitem__)] *= (
            remaining.dtype.kind == "i"
        )
        yield tuple(pattern), uses


def _max_pattern_uses(pattern: Pattern, remaining: np.ndarray) -> float:
    return min(remaining[length] / count for length, count in Counter(pattern).items())
