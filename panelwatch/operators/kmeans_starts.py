"""Starting centres for k-means, refined on a bounded sample of the points.

Passes over all points are what k-means costs, so each start is first settled on
a sample of distinct points and needs only a few passes afterwards. Settling
alone often ends in a partition that could be cheaper: two centres share one
group while another group has none of its own. ``swap_search`` therefore takes
single centres away and puts them where points are far from their own centre.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct points that the starts are refined on.
SAMPLE_POINTS = 4096
#: Points, the farthest from their own centres, that a centre is moved to in turn.
FARTHEST = 10


def sample_points(points: DataFrame, columns: list[str], seed: int, most: int = SAMPLE_POINTS) -> np.ndarray:
    """The distinct points with the smallest hashes, however the points are partitioned."""
    distinct = points.select(*columns).distinct()
    rows = distinct.orderBy(F.xxhash64(F.lit(seed), *columns), *columns).limit(most).collect()
    return np.array([tuple(row) for row in rows], dtype=float).reshape(len(rows), len(columns))


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def spread_centres(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k distinct points, each drawn with a chance in proportion to its squared distance from those before."""
    chosen = [x[rng.integers(len(x))]]
    nearest = np.full(len(x), np.inf)
    while len(chosen) < k:
        nearest = np.minimum(nearest, ((x - chosen[-1]) ** 2).sum(axis=1))
        chosen.append(x[rng.choice(len(x), p=nearest / nearest.sum())])
    return np.array(chosen)


def settle(x: np.ndarray, centres: np.ndarray, max_iter: int) -> tuple[float, np.ndarray]:
    """Lloyd's passes until the centres rest; the cost, infinite if a cluster is empty, and the centres."""
    k = len(centres)
    for _ in range(max_iter):
        own = _squared_distances(x, centres).argmin(axis=1)
        sizes = np.bincount(own, minlength=k)
        sums = np.stack([np.bincount(own, weights=column, minlength=k) for column in x.T], axis=1)
        means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        rests = np.abs(means - centres).max() <= 1e-12
        centres = means
        if rests:
            break
    squared = _squared_distances(x, centres)
    filled = len(np.unique(squared.argmin(axis=1))) == k
    return (float(squared.min(axis=1).sum()) if filled else np.inf), centres


def swap_search(x: np.ndarray, cost: float, centres: np.ndarray, max_iter: int) -> np.ndarray:
    """Move single centres to far points, settle, and keep the cheapest outcome, as long as that lowers the cost."""
    while True:
        farthest = x[np.argsort(-_squared_distances(x, centres).min(axis=1), kind="stable")[:FARTHEST]]
        tries = []
        for moved in range(len(centres)):
            for point in farthest:
                start = centres.copy()
                start[moved] = point
                tries.append(settle(x, start, max_iter))
        best = min(tries, key=lambda found: found[0])
        if not best[0] < cost * (1 - 1e-9):
            return centres
        cost, centres = best


def refined_starts(x: np.ndarray, k: int, starts: int, seed: int, max_iter: int) -> list[np.ndarray]:
    """Centres of ``starts`` seeded starts, settled on ``x``, after those that a search from the best of them found."""
    settled = [settle(x, spread_centres(x, k, np.random.default_rng([seed, k, start])), max_iter) for start in range(1, starts + 1)]
    return [swap_search(x, *min(settled, key=lambda found: found[0]), max_iter), *[centres for _, centres in settled]]
