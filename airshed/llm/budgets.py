"""Fill a token budget with whole documents, using only a histogram of document lengths."""

from collections.abc import Iterator

import numpy as np

# Tokens reserved for the knapsack solver. Raised to twice the longest document length if that is larger.
_KNAPSACK_TOKENS = 1 << 15


def _binary_split_counts(
    counts: np.ndarray, order: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... and a remainder, in that order, so any quantity can be formed."""
    remaining, size = counts.copy(), 1
    while remaining.any():
        bundle_sizes = np.minimum(remaining, size)
        buckets = order[bundle_sizes[order] > 0]
        yield from zip(buckets.tolist(), bundle_sizes[buckets].tolist())
        remaining = remaining - bundle_sizes
        size = 2 * size


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray
) -> np.ndarray:
    """Return how many documents to select per length, up to `counts`, for the total closest to the budget.

    Solves the bounded knapsack problem by dynamic programming over reachable totals. Ties go to the lower total.
    If several selections have the same total, the first one found when trying lengths in the given `order` is used.
    """
    reachable = np.zeros(budget + min(budget, int(lengths.max(initial=0))) + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles = []
    for bucket, quantity in _binary_split_counts(counts, order):
        if reachable[budget]:
            break
        weight = quantity * int(lengths[bucket])
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, len(bundles)
        bundles.append((bucket, quantity, weight))

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        bucket, quantity, weight = bundles[backpointers[total]]
        selected[bucket] += quantity
        total -= weight
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the budget proportionally across lengths, carrying rounding remainders to the next shorter length."""
    total_tokens = int(lengths @ counts)
    selected = np.zeros_like(counts)
    cumulative_tokens = allocated_tokens = 0
    for bucket in np.argsort(-lengths).tolist():
        length = int(lengths[bucket])
        count = int(counts[bucket])
        cumulative_tokens += length * count
        selected[bucket] = quantity = min(
            count,
            (cumulative_tokens * budget // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += length * quantity
    return selected


def allocate_token_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray
) -> np.ndarray:
    """Return how many documents to select per positive length to match the token budget as closely as possible.

    Most of the budget is allocated proportionally, which preserves the length distribution. The knapsack solver fills
    the remainder, so its table size depends on the longest document rather than on the budget.
    """
    proportional_budget = budget - max(
        _KNAPSACK_TOKENS, 2 * int(lengths.max(initial=0))
    )
    selected = _allocate_proportionally(lengths, counts, max(proportional_budget, 0))
    return selected + solve_bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), order
    )
