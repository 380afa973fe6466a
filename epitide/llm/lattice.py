"""Multi-probe locality-sensitive hashing on the E8 lattice (Jégou et al., 2008).

Each hash table projects a unit vector onto blocks of eight random directions, adds a random offset
and quantizes each block to the nearest lattice point. E8 is the densest sphere packing in eight
dimensions, so similar vectors collide more often than they would in a grid of the same density.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a Voronoi cell to those sharing a face with it.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Projections are scaled so that vectors at the threshold differ by this much per coordinate.
# The collision rate per block is then about 1/3 for such pairs and 1/200 for unrelated pairs.
_SPREAD_AT_THRESHOLD = 0.2
_UNRELATED_PER_BLOCK = 200


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.round(points)
    error = points - rounded
    max_error_index = np.abs(error).argmax(axis=-1, keepdims=True)
    correction = np.copysign(rounded.sum(axis=-1, keepdims=True) % 2, error)
    return rounded + correction * (np.arange(8) == max_error_index)


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis (Conway and Sloane, 1982)."""
    integer = _nearest_d8_point(points)
    half_integer = _nearest_d8_point(points - 0.5) + 0.5
    error_diff = ((points - integer) ** 2 - (points - half_integer) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(error_diff > 0, half_integer, integer)


@dataclass(frozen=True)
class LatticeHash:
    """An LSH family for a cosine similarity threshold. Deterministic for a given seed."""

    threshold: float
    blocks: int = 1
    tables: int = 1
    probes: int = 0
    seed: int = 0

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, rows: int, probes: int = 3, seed: int = 0
    ) -> LatticeHash:
        """Choose enough blocks to keep cells sparse for ``rows`` and enough tables for ``recall``.

        Under Gaussian projections, the collision probability of two vectors depends only on their
        angle. It is therefore estimated from random pairs at the threshold and holds for any data.
        """
        blocks = max(2, math.ceil(math.log(max(rows, 1), _UNRELATED_PER_BLOCK)))
        family = cls(threshold, blocks, 1, probes, seed)
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (4_000, blocks, 8))
        perturbed = points + rng.normal(0, _SPREAD_AT_THRESHOLD, points.shape)
        collision_prob = (
            (family._keys(points, 0)[:, :1] == family._keys(perturbed, 0))
            .any(axis=1)
            .mean()
        )
        return replace(
            family,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def _keys(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return each row's cell key, followed by the keys of its nearest neighbouring cells."""
        rng = np.random.default_rng([self.seed, 1, table])
        multipliers = rng.integers(2**63, size=(self.blocks, 8))
        centres = nearest_e8_point(points)
        cell_keys = ((2 * centres).astype(np.int64) * multipliers).sum(axis=(1, 2))[
            :, None
        ] + table
        if self.probes == 0:
            return cell_keys
        # The hash is linear in the lattice point, so each neighbour's key is at a fixed offset.
        key_offsets = (multipliers @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        probe_scores = ((points - centres).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(points), -1
        )
        nearest = np.argpartition(probe_scores, -self.probes, axis=1)[:, -self.probes :]
        return np.hstack([cell_keys, cell_keys + key_offsets[nearest]])

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's cell key in the given hash table, followed by its probe keys."""
        rng = np.random.default_rng([self.seed, 0, table])
        scale = _SPREAD_AT_THRESHOLD / math.sqrt(2 - 2 * self.threshold)
        directions = rng.normal(0, scale, (unit_vectors.shape[1], 8 * self.blocks))
        points = unit_vectors @ directions + rng.uniform(0, 2, 8 * self.blocks)
        return self._keys(points.reshape(-1, self.blocks, 8), table)
