"""Solve the bin packing configuration linear program (LP) over a histogram of item lengths.

A configuration is a multiset of item lengths that fits in one sequence. The LP chooses how often to use each
configuration to cover all items with the fewest sequences (Gilmore and Gomory, 1961). It is solved with
multiplicative weights over the full demand: a length's dual price increases while its demand is unmet, and a
configuration's usage increases while the value of its items exceeds the cost of a sequence. Column generation
adds the highest-value configurations by solving a knapsack problem.

The total value of all items divided by the highest configuration value is a lower bound on the sequence count
(Farley, 1990), and the solver iterates until it is within `OPTIMALITY_GAP` of this bound. A greedy pass and
best-fit decreasing provide a warm start, which is often sufficient. Runtime depends on the sequence capacity,
not on the number of items.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# Maximum relative gap between the LP solution and a proven lower bound.
OPTIMALITY_GAP = 0.002

# Learning rates for usage (primal) and prices (dual). Convergence requires their product to be below 1.
USE_RATE, PRICE_RATE = 8.0, 0.1

# Each greedy step covers at most this fraction of any length's demand, unless that is less than one sequence.
STEP_SIZE = 0.25

# In the greedy pass, a length's price decays by a factor of exp(-RATE) as its coverage goes from 0% to 100%.
RATE = 0.02

# Relative optimality tolerance of the knapsack solver in the greedy pass.
PRICING_TOLERANCE = 0.005

_EPSILON = 1e-6

# The item lengths in one sequence, in descending order.
Configuration = tuple[int, ...]


def plan_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration needed to pack exactly `demand[n]` items of each length n.

    The capacity is the last index of `demand`. The plan is either within `OPTIMALITY_GAP` of the optimum or no
    worse than rounding a fractional solution within that gap, which adds at most one sequence per
    configuration. It never uses more sequences than `pack_best_fit_decreasing`.
    """
    plan = min(
        _round_solution(_greedy_packing(demand), demand),
        _round_solution({}, demand),
        key=Counter.total,
    )
    if not plan:
        return plan
    for solution, lower_bound in iter_fractional_packings(demand, plan):
        if plan.total() <= (1 + OPTIMALITY_GAP) * math.ceil(lower_bound - _EPSILON):
            return plan
        if solution.total() <= (1 + OPTIMALITY_GAP) * lower_bound:
            return min(plan, _round_solution(solution, demand), key=Counter.total)


def iter_fractional_packings(
    demand: np.ndarray, initial_plan: Counter[Configuration]
) -> Iterator[tuple[Counter[Configuration], float]]:
    """Yield solutions that cover at least the demand, each paired with the best lower bound so far.

    The iterator is infinite, and the solutions and bounds converge. The first solution is `initial_plan`,
    which must cover the demand.
    """
    capacity = len(demand) - 1
    item_lengths = np.flatnonzero(demand)
    counts = demand.tolist()
    prices = relative_sizes = np.where(
        demand > 0, np.arange(capacity + 1) / capacity, 0
    )
    lower_bound = max(relative_sizes @ demand, demand[capacity // 2 + 1 :].sum())
    yield initial_plan, lower_bound

    pool, best_configurations = dict(initial_plan), set(
        _iter_best_configurations_by_length(prices, item_lengths)
    )
    for steps in itertools.count(50, 25):
        for configuration in best_configurations:
            max_usage = min(
                counts[length] / configuration.count(length)
                for length in set(configuration)
            )
            pool[configuration] = max(
                pool.get(configuration, 0), max_usage / steps**1.5
            )
        pool, prices, unmet_demand = _run_multiplicative_weights(
            pool, np.maximum(prices, relative_sizes / steps), demand, steps
        )
        best_configurations = set(
            _iter_best_configurations_by_length(prices, item_lengths)
        )
        lower_bound = max(
            lower_bound,
            prices
            @ demand
            / max(prices[list(lengths)].sum() for lengths in best_configurations),
        )
        residual_packing = {
            (n,) * (capacity // n): unmet_demand[n] / (capacity // n)
            for n in np.flatnonzero(unmet_demand > 0).tolist()
        }
        yield Counter(pool) + Counter(residual_packing), lower_bound


def _run_multiplicative_weights(
    pool: Mapping[Configuration, float],
    prices: np.ndarray,
    demand: np.ndarray,
    steps: int,
) -> tuple[dict[Configuration, float], np.ndarray, np.ndarray]:
    """Run `steps` updates and return the mean usage, the mean prices and the demand that usage leaves unmet."""
    capacity = len(demand) - 1
    entries = [
        (index, *entry)
        for index, lengths in enumerate(pool)
        for entry in Counter(lengths).items()
    ]
    pool_indices, lengths, copies = np.array(entries).T.copy()

    def compute_coverage(usage: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, copies * usage[pool_indices], capacity + 1)

    usage = np.array(list(pool.values()), float)
    coverage = compute_coverage(usage)
    mean_usage = 0.0
    mean_prices = 0.0
    for _ in range(steps):
        profit = np.bincount(pool_indices, copies * prices[lengths]) - 1
        usage = np.maximum(
            usage * np.exp(np.clip(USE_RATE * profit, -1, 1)), _EPSILON**2
        )
        previous_coverage = coverage
        coverage = compute_coverage(usage)
        # Extrapolate coverage one step ahead; otherwise prices oscillate around the optimum instead of converging.
        shortfall = 1 - (2 * coverage - previous_coverage) / np.maximum(demand, 1)
        prices = prices * np.exp(np.clip(PRICE_RATE * shortfall, -1, 1))
        mean_usage = mean_usage + usage / steps
        mean_prices = mean_prices + prices / steps

    mean_usage[mean_usage < _EPSILON] = 0
    return (
        +Counter(dict(zip(pool, mean_usage.tolist()))),
        mean_prices,
        demand - compute_coverage(mean_usage),
    )


def _iter_best_configurations_by_length(
    prices: np.ndarray, lengths: np.ndarray
) -> Iterator[Configuration]:
    """Yield the highest-value configuration containing each length, solving the unbounded knapsack exactly.

    `lengths` must be sorted in ascending order.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for free_space in range(lengths[0], capacity + 1):
        candidates = lengths[: lengths.searchsorted(free_space, "right")]
        values = best_values[free_space - candidates] + prices[candidates]
        best_index = values.argmax()
        best_values[free_space], last_item[free_space] = values[best_index], int(
            candidates[best_index]
        )
    for length in lengths.tolist():
        selected, free_space = [length], capacity - length
        while last_item[free_space]:
            selected.append(last_item[free_space])
            free_space -= last_item[free_space]
        yield tuple(sorted(selected, reverse=True))


def _greedy_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Build a fractional packing that meets the demand exactly, fullest sequences first, without backtracking."""
    capacity = len(demand) - 1
    prices = np.arange(capacity + 1, dtype=float)
    remaining = demand.astype(float)
    solution = Counter()
    while (available := np.ceil(remaining - _EPSILON)).max() > 0:
        configuration = solve_bounded_knapsack(prices, available, PRICING_TOLERANCE)
        lengths, copies = np.array(list(Counter(configuration).items())).T
        usage = min(
            (remaining[lengths] / copies).min(),
            max(1.0, STEP_SIZE * (demand[lengths] / copies).min()),
        )
        solution[configuration] += usage
        remaining[lengths] -= usage * copies
        prices[lengths] *= np.exp(-RATE * usage * copies / demand[lengths])
    return solution


def solve_bounded_knapsack(
    prices: np.ndarray, available: np.ndarray, tolerance: float = 0.0
) -> Configuration:
    """Solve the bounded knapsack by dynamic programming (DP) over capacity, to within `tolerance` of the optimum.

    At most one item longer than half the capacity can fit, so long items initialize the DP table. Short items
    are added in descending order of price per token, until no combination of the remaining items could
    improve on adding only the best one.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(available > 0)
    long_lengths = lengths[2 * lengths > capacity]
    short_lengths = lengths[2 * lengths <= capacity]
    pending = short_lengths[
        np.argsort(-prices[short_lengths] / short_lengths, kind="stable")
    ]
    long_values = np.zeros(capacity + 1)
    long_values[long_lengths] = prices[long_lengths]
    best_values = np.maximum.accumulate(long_values)
    spare_capacity = np.arange(capacity, -1, -1.0)
    decisions, selected = [], []
    while len(pending):
        candidate_values = best_values[capacity - pending] + prices[pending]
        if candidate_values.max() > best_values[-1]:
            incumbent_value = candidate_values.max()
            selected = [int(pending[candidate_values.argmax()])]
        else:
            incumbent_value, selected = best_values[-1], []
        upper_bounds = (best_values + spare_capacity * prices[pending[0]] / pending[0])[
            spare_capacity >= 2 * pending.min()
        ]
        if incumbent_value >= (1 - tolerance) * upper_bounds.max():
            break
        batch = pending[: len(decisions) + 4]
        pending = pending[len(decisions) + 4 :]
        selected = []
        for length in batch.tolist():
            for copies in _binary_decompose(
                min(int(available[length]), capacity // length)
            ):
                size = copies * length
                values_if_taken = best_values[:-size] + copies * prices[length]
                decisions.append((length, copies, values_if_taken > best_values[size:]))
                np.maximum(best_values[size:], values_if_taken, out=best_values[size:])

    free_space = capacity - sum(selected)
    for length, copies, taken in reversed(decisions):
        if copies * length <= free_space and taken[free_space - copies * length]:
            selected += [length] * copies
            free_space -= copies * length
    if long_item := int(long_values[: free_space + 1].argmax()):
        selected.append(long_item)
    return tuple(sorted(selected, reverse=True))


def pack_best_fit_decreasing(demand: np.ndarray) -> list[Configuration]:
    """Pack each item, longest first, into the fullest sequence that can hold it."""
    return list(_round_solution({}, demand).elements())


def _round_solution(
    solution: Mapping[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution down, drop items that exceed the demand, and pack the remainder by best fit."""
    plan, remaining = Counter(), demand.tolist()
    for configuration, fractional_usage in solution.items():
        usage = int(fractional_usage + _EPSILON)
        while usage and (
            item_counts := +Counter(
                {
                    n: min(copies, remaining[n])
                    for n, copies in Counter(configuration).items()
                }
            )
        ):
            num_filled = min(
                usage,
                *(
                    remaining[length] // copies
                    for length, copies in item_counts.items()
                ),
            )
            plan[tuple(item_counts.elements())] += num_filled
            usage -= num_filled
            for length, copies in item_counts.items():
                remaining[length] -= num_filled * copies
    return _extend_with_best_fit(plan, remaining)


def _extend_with_best_fit(
    plan: Counter[Configuration], demand: list[int]
) -> Counter[Configuration]:
    """Add `demand[n]` items of each length n to a plan by best fit, filling identical sequences as a group."""
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, usage)
        for lengths, usage in [*plan.items(), ((), sum(demand))]
    )
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            free_space, lengths, usage = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            num_filled = min(usage, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    lengths + (length,) * copies,
                    num_filled,
                ),
            )
            if num_filled < usage:
                insort(groups, (free_space, lengths, usage - num_filled))
            remaining -= num_filled * copies
    extended_plan = Counter()
    for _, lengths, usage in groups:
        if lengths:
            extended_plan[tuple(sorted(lengths, reverse=True))] += usage
    return extended_plan


def _binary_decompose(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every integer from 0 to `count`."""
    power = 1
    while count > 0:
        yield min(power, count)
        count, power = count - power, 2 * power
