"""A single island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin index. Indices are contiguous and start at 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
INJECTED_BINS = 12
DISSOLVED_BINS = 6
ORDER_NOISE = 0.02


class Island:
    """Evolves a population of packings for one set of items."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def fills(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, which make the emptiest bin easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing. ``noise`` randomly perturbs the item order."""
        packing, loads = packing.copy(), self.fills(packing)
        items = np.flatnonzero(packing == UNPLACED)
        noisy_lengths = self.lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        min_length = int(self.lengths[items].min(initial=self.capacity))
        open_bin_ids = np.flatnonzero(
            (loads > 0) & (loads + min_length <= self.capacity)
        )
        open_bins = sorted(
            zip((self.capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        n_bins, assignments = len(loads), []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if free_space - length >= min_length:
                insort(open_bins, (free_space - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus random variants unless it meets the lower bound."""
        empty_packing = np.full(len(self.lengths), UNPLACED, dtype=np.int32)
        baseline = self.best_fit(empty_packing)
        if self.cost(baseline)[0] == self._fewest_bins:
            return [baseline]
        return [
            baseline,
            *(
                self.best_fit(empty_packing, ORDER_NOISE)
                for _ in range(population_size - 1)
            ),
        ]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins into the recipient and repack displaced items by best fit.

        Recipient bins that contain an injected item are removed. As a mutation, a few underfilled bins are removed too.
        """
        donor_loads = self.fills(donor)
        recipient_loads = self.fills(recipient)
        candidate_bins = np.flatnonzero(donor_loads >= donor_loads.mean())
        is_injected = np.isin(
            donor,
            self._random.choice(
                candidate_bins, self._random.integers(1, INJECTED_BINS + 1)
            ),
        )
        noisy_slack = (self.capacity - recipient_loads) * self._random.random(
            len(recipient_loads)
        )
        removed_bins = np.concatenate(
            [recipient[is_injected], np.argsort(noisy_slack)[-DISSOLVED_BINS:]]
        )
        child = np.where(np.isin(recipient, removed_bins), UNPLACED, recipient)
        child[is_injected] = len(recipient_loads) + donor[is_injected]
        return self.best_fit(child, ORDER_NOISE)

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve and return the ``population_size`` best packings, best first. Stops early at the lower bound."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            best_costs = sorted(by_cost)[:population_size]
            if best_costs[0][0] == self._fewest_bins:
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(best_costs), size=3)
            child = self.cross(
                by_cost[best_costs[min(rank_a, rank_b)]],
                by_cost[best_costs[donor_rank]],
            )
            by_cost = {cost: by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
