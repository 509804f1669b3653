"""Multiprobe LSH with Gaussian projections (Lv, Josephson, Wang, Charikar and Li, VLDB 2007).

Each hash quantizes a random projection into equal-width slots, and a table's bucket is a tuple of slots. A neighbour
outside the query's bucket most likely lies just across the slot boundaries closest to the query. Buckets from all
tables are therefore probed in order of the sum of squared distances to the boundaries crossed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from paged_events.llm.arrays import concat_ranges

_NUM_TABLES = 32
_HASHES_PER_TABLE = 14
_PERTURBATIONS_PER_TABLE = 256
_TUNING_QUERIES = 200


@dataclass(frozen=True)
class HashFamily:
    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    """Weights for summing slots into a bucket key, so moving to an adjacent slot takes a single addition."""
    width: float
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, neighbours: int, recall: float) -> HashFamily:
        """Tune the slot width and minimum probe count to reach ``recall`` against brute force on the sample.

        Neighbours in the full table are at least as close as those in a sample, so they are no harder to find.
        """
        rng = np.random.default_rng(0)
        shape = (_NUM_TABLES, _HASHES_PER_TABLE)
        queries = sample[:_TUNING_QUERIES]
        nearest = np.array(
            [
                np.argsort(distances(sample, query), kind="stable")[: neighbours + 1]
                for query in queries
            ]
        )
        radius = np.quantile(
            np.linalg.norm(sample[nearest[:, -1]] - queries, axis=1), 0.9
        )
        directions = rng.normal(size=(sample.shape[1], *shape))
        multipliers = rng.integers(-(2**63), 2**63, shape)
        family = cls(
            directions,
            rng.random(shape),
            multipliers,
            3 * radius or 1.0,
            _NUM_TABLES * _PERTURBATIONS_PER_TABLE,
        )
        while len(sample) > 1:
            required_probes = list(
                map(
                    family._probes_to_reach,
                    queries,
                    family.keys(sample)[nearest[:, 1:]],
                )
            )
            num_probes = int(np.quantile(required_probes, recall, method="higher"))
            if num_probes <= family.probes // 2:
                return replace(family, probes=max(num_probes, _NUM_TABLES))
            family = replace(family, width=1.25 * family.width)
        return family

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each hash table."""
        return self._keys(np.floor(self._positions(vectors)))

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, starting with those most likely to contain a neighbour."""
        positions = self._positions(query)
        slots = np.floor(positions)
        boundary_distances = np.hstack([positions - slots, 1 - (positions - slots)])
        boundary_order = np.argsort(boundary_distances, axis=1)
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ _perturbations().T
        )
        table_ids, perturbation_ids = np.divmod(
            np.argsort(costs, axis=None)[: self.probes], _PERTURBATIONS_PER_TABLE
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self.multipliers, self.multipliers]), boundary_order, axis=1
        )
        return self._keys(slots)[table_ids] + np.einsum(
            "pb,pb->p", key_deltas[table_ids], _perturbations()[perturbation_ids]
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(
            np.tensordot(vectors, self.directions, 1) / self.width + self.shifts,
            -(2.0**52),
            2.0**52,
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.multipliers).sum(axis=-1) + np.arange(
            _NUM_TABLES
        )

    def _probes_to_reach(
        self, query: np.ndarray, neighbour_keys: np.ndarray
    ) -> list[int]:
        probe_keys = self.probe_keys(query)
        return [
            np.append(np.isin(probe_keys, keys), True).argmax() + 1
            for keys in neighbour_keys
        ]


class HashTables:
    """An LSH index that stores all hash tables in a single sorted array of bucket keys."""

    def __init__(self, vectors: np.ndarray, family: HashFamily):
        keys = np.concatenate(
            [
                family.keys(chunk)
                for chunk in np.array_split(vectors, len(vectors) // 1024 + 1)
            ]
        ).ravel()
        order = np.argsort(keys)
        self._family = family
        self._keys = keys[order]
        self._rows = order // _NUM_TABLES

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets, in ascending order."""
        probe_keys = np.sort(self._family.probe_keys(query))
        starts = np.searchsorted(self._keys, probe_keys)
        stops = np.searchsorted(self._keys, probe_keys, "right")
        return np.flatnonzero(
            np.bincount(self._rows[concat_ranges(starts, stops - starts)])
        )


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("rd,rd->r", differences, differences))


@cache
def _perturbations() -> np.ndarray:
    """Return the most likely perturbation sets as 0/1 rows over the slot boundaries, from closest to furthest.

    Sets are generated in order of expected cost by applying shift and expand operations to their last boundary.
    Sets that cross both boundaries of the same slot are skipped.
    """
    num_boundaries = 2 * _HASHES_PER_TABLE
    expected_costs = (np.arange(1, num_boundaries + 1) / (num_boundaries + 1)) ** 2
    perturbations = [()]
    heap = [(expected_costs[0], (0,))]
    while len(perturbations) < _PERTURBATIONS_PER_TABLE:
        _, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            perturbations.append(crossed)
        if crossed[-1] + 1 < num_boundaries:
            for successor in (
                (*crossed[:-1], crossed[-1] + 1),
                (*crossed, crossed[-1] + 1),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(np.arange(num_boundaries), crossed) for crossed in perturbations],
        np.int64,
    )
