"""A grouping genetic algorithm for bin packing (Falkenauer, "A hybrid grouping genetic algorithm", 1996).

Each gene is a whole bin. A packing is an array mapping each item to its bin, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 16
_MAX_REMOVED_BINS = 48


@dataclass(frozen=True)
class GeneticPacker:
    """Builds and optimizes packings for items of the given ``lengths``, each between 1 and ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Create the initial population: best-fit decreasing, then best fit with increasingly noisy item orders."""
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        return [
            self._best_fit(empty_packing, disorder=0.02 * index)
            for index in range(count)
        ]

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it sorted by ascending cost, stopping early at a provably optimal packing.

        Each generation produces one child, which replaces its parent if its cost is no higher.
        """
        population = list(population)
        costs = [self.cost(packing) for packing in population]
        min_bins = self.lower_bound()
        for _ in range(generations):
            if min(costs)[0] == min_bins:
                break
            parent, donor = sorted(
                self.random.choice(len(population), 2, replace=False),
                key=costs.__getitem__,
            )
            child = self.cross(population[parent], population[donor])
            if (cost := self.cost(child)) <= costs[parent]:
                population[parent], costs[parent] = child, cost
        return [
            population[index]
            for index in sorted(range(len(costs)), key=costs.__getitem__)
        ]

    def cross(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, remove overlapping parent bins, and reinsert unplaced items.

        As a mutation, additional parent bins are removed at random, weighted by their free space.
        """
        donor_loads = self._loads(donor)
        free_space = self.capacity - self._loads(parent)
        injected_items = self._pick(
            donor_loads >= np.median(donor_loads), _MAX_INJECTED_BINS
        )[donor]
        removed_bins = self._pick(free_space, _MAX_REMOVED_BINS)
        removed_bins[parent[injected_items]] = True
        child = np.where(
            injected_items,
            len(free_space) + donor,
            np.where(removed_bins[parent], _UNPLACED, parent),
        )
        self._exchange(child)
        return self._best_fit(child, disorder=self.random.uniform(0, 0.2))

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and, as a tiebreaker, the negated sum of squared loads. Lower is better."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def lower_bound(self) -> int:
        """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        counts = np.bincount(self.lengths, minlength=self.capacity + 2)
        suffix_counts = np.cumsum(counts[::-1])[::-1]
        suffix_volumes = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
        # An item counts as a full bin if it leaves too little space for the smallest length considered.
        min_length = np.arange(1, (self.capacity + 1) // 2 + 1)
        large_cutoff = self.capacity - min_length + 1
        volume = (
            suffix_counts[large_cutoff] * self.capacity
            + suffix_volumes[min_length]
            - suffix_volumes[large_cutoff]
        )
        return max(
            -(-int(volume.max()) // self.capacity),
            int(suffix_counts[self.capacity // 2 + 1]),
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != _UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)

    def _pick(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of 1 to ``max_bins`` bins sampled by weight. No bin is selected if all weights are zero."""
        cum_weights = np.cumsum(weights)
        selected = np.zeros(len(weights), bool)
        if cum_weights[-1]:
            draws = self.random.integers(
                cum_weights[-1],
                size=self.random.integers(1, min(max_bins, len(weights)) + 1),
            )
            selected[np.searchsorted(cum_weights, draws, "right")] = True
        return selected

    def _exchange(self, packing: np.ndarray) -> None:
        """Swap unplaced items with shorter placed ones, in place, to fill bins and leave items that fit more easily."""
        free_space = np.append(self.capacity - self._loads(packing), 0)[packing]
        candidates = self.random.permutation(np.flatnonzero(free_space))
        candidates = candidates[np.unique(packing[candidates], return_index=True)[1]]
        candidates = candidates[
            np.argsort(self.lengths[candidates] + free_space[candidates], kind="stable")
        ]
        max_lengths = (self.lengths[candidates] + free_space[candidates]).tolist()
        candidates = candidates.tolist()
        for item in np.flatnonzero(packing == _UNPLACED).tolist():
            index = bisect_left(max_lengths, self.lengths[item])
            if (
                index < len(candidates)
                and self.lengths[candidates[index]] < self.lengths[item]
            ):
                packing[item], packing[candidates[index]] = (
                    packing[candidates[index]],
                    _UNPLACED,
                )
                del max_lengths[index], candidates[index]

    def _best_fit(self, partial_packing: np.ndarray, disorder: float) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the fullest bin that fits it or to a new bin."""
        is_placed = partial_packing != _UNPLACED
        items = np.flatnonzero(partial_packing == _UNPLACED)
        packing = partial_packing.copy()
        packing[is_placed] = (
            np.cumsum(np.bincount(partial_packing[is_placed]) > 0) - 1
        )[partial_packing[is_placed]]
        priority = self.lengths[items] * (
            1 + disorder * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-priority, kind="stable")]

        # Encode each bin's free space and index in one integer key, so the keys sort by free space.
        free_space = self.capacity - self._loads(packing)
        radix = len(packing)
        open_bins = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        bin_keys = np.sort(free_space[open_bins] * radix + open_bins).tolist()
        n_bins = len(free_space)
        assignments = []
        for scaled_length in (self.lengths[items] * radix).tolist():
            index = bisect_left(bin_keys, scaled_length)
            if index < len(bin_keys):
                bin_key = bin_keys.pop(index) - scaled_length
            else:
                bin_key = self.capacity * radix + n_bins - scaled_length
                n_bins = n_bins + 1
            assignments.append(bin_key % radix)
            if bin_key >= radix:
                insort(bin_keys, bin_key)
        packing[items] = assignments
        return packing
