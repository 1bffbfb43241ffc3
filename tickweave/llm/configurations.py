"""Solver for the bin packing configuration linear program (LP) over a histogram of lengths.

A *configuration* is a multiset of lengths that fits into one sequence. The LP minimises the
fractional number of sequences whose configurations cover the histogram. It is solved by
multiplicative weights (Young, 2001): each length has a price that decays as it is covered, and a
knapsack solver finds the highest-value configurations at those prices. The running time depends
only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

PRICE_DECAY = 8.0
TOLERANCE = 0.1
NUM_PERTURBATIONS = 5
TRIES_PER_PERTURBATION = 4
ROUNDING_DRAWS = 20_000


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` sequences, each holding `pieces[length]` pieces of each length."""

    sequences: int
    pieces: dict[int, int]


class FractionalCover(NamedTuple):
    """Configuration `c` is used `usage[c]` times. It holds `copies[i]` of `length[i]` where `owner[i] == c`."""

    usage: np.ndarray
    owner: np.ndarray
    length: np.ndarray
    copies: np.ndarray


class KnapsackSolution(NamedTuple):
    """DP table indexed by capacity: the optimal value, and one length and its copy count for backtracking."""

    value: np.ndarray
    length: np.ndarray
    copies: np.ndarray


def plan_patterns(histogram: np.ndarray, seed: int = 42) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[n]` pieces of length n, with capacity `len(histogram) - 1`."""
    return (
        round_cover(solve_fractional_cover(histogram, seed), histogram)
        if histogram.any()
        else []
    )


def solve_knapsack(price: np.ndarray) -> KnapsackSolution:
    """Solve the unbounded knapsack problem by dynamic programming, skipping lengths dominated by shorter ones."""
    size = len(price)
    value = np.zeros(size)
    length = np.zeros(size, np.int64)
    copies = np.zeros(size, np.int64)
    while (improves_value := price > value).any():
        item = int(improves_value.argmax())
        count = np.arange(-(-size // item))[:, None]
        base_value = np.resize(value, (len(count), item)) - count * price[item]
        best = np.maximum.accumulate(base_value)
        added_copies = (
            count - np.maximum.accumulate((base_value == best) * count)
        ).ravel()[:size]
        value = np.maximum(value, (best + count * price[item]).ravel()[:size])
        length = np.where(added_copies, item, length)
        copies = np.where(added_copies, added_copies, copies)
    return KnapsackSolution(value, length, copies)


def solve_fractional_cover(histogram: np.ndarray, seed: int = 42) -> FractionalCover:
    """Cover every length iteratively, using configurations priced within `TOLERANCE` of the optimum.

    Initial prices are proportional to length. Each step is sized so that no price falls by more than `TOLERANCE`.
    """
    rng = np.random.default_rng(seed)
    lengths = np.arange(len(histogram))
    demand = np.maximum(histogram, 1)
    step_size = TOLERANCE / PRICE_DECAY
    coverage, steps, num_configs = (histogram == 0).astype(float), [], 0
    while (is_uncovered := coverage < 1 - step_size / 2).any():
        price = is_uncovered * lengths * np.exp(-PRICE_DECAY * coverage)
        first, config_id, length, copies = _generate_configurations(
            price, is_uncovered * histogram * lengths, rng
        )
        usage = step_size * histogram[first]
        load = np.bincount(length, usage[config_id] * copies, len(lengths)) / (
            step_size * demand
        )
        max_load = np.ones(len(first))
        np.maximum.at(max_load, config_id, load[length])
        usage /= max_load
        coverage += (
            np.bincount(length, usage[config_id] * copies, len(lengths)) / demand
        )
        steps.append(
            (
                usage,
                *(
                    array.astype(np.int32)
                    for array in (config_id + num_configs, length, copies)
                ),
            )
        )
        num_configs += len(first)
    return FractionalCover(*map(np.concatenate, zip(*steps)))


def round_cover(cover: FractionalCover, histogram: np.ndarray) -> list[PackingPattern]:
    """Convert fractional usage to integer sequence counts by systematic rounding, longest pieces first.

    Rounding under-allocates some lengths and over-allocates others. A slot whose length is exhausted is
    filled by best fit from the remaining pieces, and leftover pieces go into new sequences filled the same way.
    """
    max_length = np.zeros(len(cover.usage), np.int32)
    np.maximum.at(max_length, cover.owner, cover.length)
    order = np.argsort(-max_length, kind="stable")
    unit = int(cover.usage.sum() // ROUNDING_DRAWS) + 1
    rounded = unit * np.diff(
        np.rint(np.cumsum(cover.usage[order]) / unit), prepend=0
    ).astype(np.int64)
    counts = np.column_stack([order, rounded])[rounded > 0].tolist()
    selected = {
        config_id: PackingPattern(count, Counter()) for config_id, count in counts
    }
    is_selected = np.isin(cover.owner, list(selected))
    for config_id, length, copies in zip(
        *(array[is_selected].tolist() for array in cover[1:])
    ):
        selected[config_id].pieces[length] += copies

    remaining, patterns = histogram.copy(), []
    for num_needed, pieces in [*selected.values(), PackingPattern(0, {0: 0})]:
        while remaining[max(pieces) + 1 :].any():
            patterns.append(_allocate_pattern(remaining, {}, int(remaining.max())))
        while num_needed and remaining[max(pieces)]:
            patterns.append(_allocate_pattern(remaining, pieces, num_needed))
            num_needed -= patterns[-1].sequences
    return patterns


def _generate_configurations(
    price: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Backtrack through the knapsack table to build a near-optimal configuration for each length that has one.

    Optimal solutions all use the same few lengths, which would force a tiny step size. To diversify them,
    backtracking first tries to complete the sequence with one piece, then tries random lengths, provided
    the table shows that the target value is still reachable.
    """
    table = solve_knapsack(price)
    capacity = len(price) - 1
    target = (1 - TOLERANCE) * table.value[capacity]
    cum_weights = np.cumsum(weights)
    first = np.flatnonzero((price > 0) & (price + table.value[::-1] >= target))
    config_id = np.arange(len(first))
    space = capacity - first
    deficit = target - price[first]
    parts = [(config_id, first, np.ones_like(first))]
    while (has_space := table.length[space] > 0).any():
        config_id = config_id[has_space]
        space = space[has_space]
        deficit = deficit[has_space]
        length = table.length[space]
        copies = table.copies[space]
        if len(parts) <= NUM_PERTURBATIONS:
            samples = (
                rng.random((TRIES_PER_PERTURBATION, len(space))) * cum_weights[space]
            )
            candidates = np.vstack(
                [space, np.searchsorted(cum_weights, samples, "right")]
            )
            is_feasible = (price[candidates] > 0) & (
                price[candidates] + table.value[space - candidates] >= deficit
            )
            has_feasible = is_feasible.any(axis=0)
            length = np.where(
                has_feasible,
                candidates[is_feasible.argmax(axis=0), np.arange(len(space))],
                length,
            )
            copies = np.where(has_feasible, 1, copies)
        parts.append((config_id, length, copies))
        space = space - copies * length
        deficit = deficit - copies * price[length]
    return first, *map(np.concatenate, zip(*parts))


def _allocate_pattern(
    remaining: np.ndarray, planned: dict[int, int], max_sequences: int
) -> PackingPattern:
    """Allocate up to `max_sequences` identical sequences, deducting their pieces from `remaining` in place.

    The planned pieces that are still available are placed first, and the rest is filled by best fit.
    """
    pieces = Counter(
        {
            length: min(copies, int(remaining[length]))
            for length, copies in planned.items()
            if remaining[length]
        }
    )
    space = (
        len(remaining) - 1 - sum(length * copies for length, copies in pieces.items())
    )
    candidates = np.flatnonzero(remaining[: space + 1])
    while len(candidates):
        length = int(candidates[-1])
        copies = min(space // length, int(remaining[length]) - pieces[length])
        pieces[length] += copies
        space -= copies * length
        candidates = candidates[
            : min(len(candidates) - 1, np.searchsorted(candidates, space, "right"))
        ]
    num_sequences = min(
        max_sequences,
        *(int(remaining[length]) // copies for length, copies in pieces.items()),
    )
    for length, copies in pieces.items():
        remaining[length] -= num_sequences * copies
    return PackingPattern(num_sequences, dict(pieces))
