"""Find similar vector pairs by counting collisions on sorted one-dimensional projections.

For two unit vectors at distance d, the difference between their random projections is normal with standard deviation d.
A vector collides with a query if its projection falls in a window centred on the query's. Only pairs that collide on
enough projections are compared (Huang et al., "Query-aware locality-sensitive hashing", 2015).

A window contains a constant fraction of the vectors, so counting over the whole table would be quadratic. The signs of
additional projections therefore partition the space into cells, in several tilings, and counting is done per cell.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_N_PROJECTIONS = 32
# Window half-width, in standard deviations of the projected difference for a pair at the threshold.
_WINDOW_DEVIATIONS = 1.5
_MIN_CUTS = 4
_QUERY_BATCH_SIZE = 32
_COMPONENTS_PER_BATCH = 1 << 20
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ProjectionPlan:
    """LSH parameters: ``tilings`` hash tables of ``cuts`` sign bits each, and the collisions a candidate pair needs."""

    threshold: float
    tilings: int
    cuts: int
    half_window: float
    min_collisions: int
    seed: int

    @classmethod
    def calibrate(
        cls, n_vectors: int, threshold: float, recall: float, cell_size: int, seed: int
    ) -> Self:
        """Build a plan that achieves ``recall`` for pairs at exactly ``threshold``, and higher recall for closer pairs.

        The false negative budget is split evenly between pairs that never share a cell and pairs with too few collisions.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        miss_rate = (1 - recall) / 2
        cuts = max((n_vectors // cell_size).bit_length(), _MIN_CUTS)
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** cuts
        tilings = math.ceil(math.log(miss_rate) / math.log1p(-p_same_cell))
        p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = [
            math.comb(_N_PROJECTIONS, k)
            * p_collision**k
            * (1 - p_collision) ** (_N_PROJECTIONS - k)
            for k in range(_N_PROJECTIONS)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_rate, "right"))
        return cls(
            threshold,
            tilings,
            cuts,
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold),
            min_collisions,
            seed,
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each tiling."""
        signs = (
            _rescale(vectors)
            @ self._directions(vectors.shape[1], self.tilings * self.cuts, purpose=0)
            > 0
        )
        return signs.reshape(len(vectors), self.tilings, self.cuts) @ (
            1 << np.arange(self.cuts)
        )

    def cliques(self, vectors: np.ndarray, centres: list[list[float]]) -> np.ndarray:
        """Return, per vector, the index of the first centre within half the threshold angle (less a margin), or -1."""
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _ROUNDING_MARGIN
        vectors, clique_ids = _l2_normalize(vectors), np.full(len(vectors), -1)
        for index, centre in reversed(list(enumerate(map(np.array, centres)))):
            if (
                len(centre) == vectors.shape[1]
                and np.isfinite(centre).all()
                and centre.any()
            ):
                clique_ids[vectors @ _l2_normalize(centre[None])[0] >= min_cosine] = (
                    index
                )
        return clique_ids

    def candidates(
        self, vectors: np.ndarray, n_queries: int, first_other: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs ``a < b`` with enough collisions, where ``a < n_queries`` and ``b >= first_other``."""
        projections = (
            _l2_normalize(vectors)
            @ self._directions(vectors.shape[1], _N_PROJECTIONS, purpose=1)
        ).T
        order = np.argsort(projections)
        rank, low, high = np.empty(
            (3, *projections.shape), np.min_scalar_type(len(vectors))
        )
        for index, sorted_values in enumerate(
            np.take_along_axis(projections, order, axis=1)
        ):
            rank[index, order[index]] = np.arange(len(sorted_values))
            low[index, order[index]] = sorted_values.searchsorted(
                sorted_values - self.half_window, "left"
            )
            high[index, order[index]] = sorted_values.searchsorted(
                sorted_values + self.half_window, "right"
            )

        pair_batches = [np.empty((2, 0), np.int64)]
        for start in range(
            0, n_queries if first_other < len(vectors) else 0, _QUERY_BATCH_SIZE
        ):
            queries = slice(start, min(start + _QUERY_BATCH_SIZE, n_queries))
            other_start = max(start, first_other)
            # Unsigned subtraction wraps ranks below the window to large values, so one comparison checks both bounds.
            collides = (
                rank[:, None, other_start:] - low[:, queries, None]
                < (high - low)[:, queries, None]
            )
            collision_counts = collides.view(np.uint8).sum(axis=0, dtype=np.uint8)
            a, b = np.divmod(
                np.flatnonzero(collision_counts >= self.min_collisions),
                len(vectors) - other_start,
            )
            pair_batches.append(np.stack([a + start, b + other_start]))
        a, b = np.concatenate(pair_batches, axis=1)
        return a[a < b], b[a < b]

    def verify(
        self, vectors: np.ndarray, a: np.ndarray, b: np.ndarray, tiling: int
    ) -> np.ndarray:
        """Return a mask of pairs meeting the cosine threshold, skipping those covered by an earlier tiling's cell."""
        earlier_cells = self.cells(vectors)[:, :tiling]
        vectors = _rescale(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        is_match = np.zeros(len(a), bool)
        batch_size = _COMPONENTS_PER_BATCH // max(vectors.shape[1], tiling) + 1
        for start in range(0, len(a), batch_size):
            pairs = np.arange(start, min(start + batch_size, len(a)))
            pairs = pairs[
                (earlier_cells[a[pairs]] != earlier_cells[b[pairs]]).all(axis=1)
            ]
            dot_products = np.einsum("ij,ij->i", vectors[a[pairs]], vectors[b[pairs]])
            is_match[pairs] = (
                dot_products / (norms[a[pairs]] * norms[b[pairs]]) >= self.threshold
            )
        return is_match

    def _directions(self, dimensions: int, count: int, purpose: int) -> np.ndarray:
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimensions, count)
        )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
