"""Comparing rows with all others, in blocks, where an exact answer is wanted.

Rows are dealt into blocks of bounded size, which are then brought together.
Where rows are points, each meets only the blocks that can hold its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.operators.kmeans_starts import sample_points
from panelwatch.session import shared_dir


def compare_blocks(rows: DataFrame, pairs: Sequence[tuple[int, int]], compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare(these, others)`` for every pair of blocks; ``rows`` has its block's number in ``_block``.

    Each row is sent once for every pair that its block is part of.
    """
    plan = rows.sparkSession.createDataFrame([(int(a), int(b)) for a, b in pairs], "_these int, _others int")
    # A few numbers per pair of blocks.
    sides = (rows.join(F.broadcast(plan), F.col("_block") == F.col(side)) for side in ("_these", "_others"))
    # Anew under the same names, since both sides come from the same rows.
    these, others = (side.toDF(*side.columns) for side in sides)
    return these.groupBy("_these", "_others").cogroup(others.groupBy("_these", "_others")).applyInPandas(compare, schema)


#: Points per block, give or take.
BLOCK_POINTS = 2000
#: Points per block that the cuts between blocks are chosen on; they decide how even the blocks are, not what is found.
CUT_POINTS = 32
#: Points compared with a block at once; they lie close together, so much of the block is out of their reach.
AT_ONCE = 64


def _cuts(x: np.ndarray, most: float, numbers: Iterator[int]) -> tuple | int:
    """Halve points at the middle of their widest axis until no part exceeds ``most``: ``(axis, cut, below, above)`` or a block's number."""
    axis = int(np.ptp(x, axis=0).argmax()) if len(x) > max(most, 1) else 0
    values = np.sort(x[:, axis])
    if len(x) <= max(most, 1) or values[0] == values[-1]:
        return next(numbers)
    middle = values[(len(x) - 1) // 2]
    cut = middle if middle < values[-1] else values[values < middle][-1]
    below = x[:, axis] <= cut
    return axis, cut, _cuts(x[below], most, numbers), _cuts(x[~below], most, numbers)


def _block_of(x: np.ndarray, cuts: tuple | int) -> np.ndarray:
    """The block that each point lies in."""
    if isinstance(cuts, int):
        return np.full(len(x), cuts, dtype=np.int32)
    axis, cut, below, above = cuts
    block, high = np.empty(len(x), dtype=np.int32), x[:, axis] > cut
    block[~high], block[high] = _block_of(x[~high], below), _block_of(x[high], above)
    return block


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squared = np.zeros((len(x), len(y)))
    for axis in range(x.shape[1]):
        squared += (x[:, axis, None] - y[None, :, axis]) ** 2
    return squared


def _near_in_block(these: pd.DataFrame, others: pd.DataFrame, columns: list[str], k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The k nearest others of each point, ties included, but none whose squared distance exceeds the point's ``_within``.

    Yields, for some points at a time, their places, those of the others, the others' weights and squared distances.
    """
    x, y, weight = these[columns].to_numpy(), others[columns].to_numpy(), others["weight"].to_numpy()
    ids, other_ids, within = these["point"].to_numpy(), others["point"].to_numpy(), these["_within"].to_numpy()
    part = _block_of(x, _cuts(x, AT_ONCE, count()))
    by_part = np.argsort(part, kind="stable")
    for some in np.split(by_part, np.flatnonzero(np.diff(part[by_part], prepend=-1)))[1:]:
        limit, low, high = within[some], x[some].min(axis=0), x[some].max(axis=0)
        apart = (np.maximum(np.maximum(low - y, y - high), 0) ** 2).sum(axis=1)
        # Any k + 1 points, one of which may be the point itself, limit how far its neighbours can be; near ones do so best.
        if len(y) > AT_ONCE > k:
            first = np.argpartition(apart, AT_ONCE)[:AT_ONCE]
            limit = np.minimum(limit, np.partition(_squared_distances(x[some], y[first]), k, axis=1)[:, k])
        close = np.flatnonzero(apart <= limit.max() * (1 + 1e-9))
        squared = _squared_distances(x[some], y[close])
        crowded = np.flatnonzero((squared <= limit[:, None]).sum(axis=1) > k + 1)
        if len(crowded):
            limit[crowded] = np.partition(squared[crowded], k, axis=1)[:, k]
        i, j = np.nonzero(squared <= limit[:, None])
        left = weight[close[j]] - (other_ids[close[j]] == ids[some[i]])
        i, j, left = i[left > 0], j[left > 0], left[left > 0]
        order = np.lexsort((squared[i, j], i))
        i, j, left = i[order], j[order], left[order]
        upto, away = np.cumsum(left), squared[i, j]
        upto -= (upto - left)[np.searchsorted(i, i)]
        kth = np.full(len(limit), np.inf)
        np.minimum.at(kth, i[upto >= k], away[upto >= k])
        near = away <= kth[i]
        yield some[i[near]], close[j[near]], left[near], away[near]


def _visits(points: DataFrame, columns: list[str], k: int, block_points: int) -> tuple[DataFrame, DataFrame]:
    """Points dealt into blocks, with ``_block``, and one row per point and block that can hold one of its k nearest, ``_visited``.

    The k-th nearest in a point's own block limits how far its neighbours can
    be, so only blocks that reach into that distance count: a few, however many there are.
    """
    blocks = -(-points.count() // block_points)
    chosen = sample_points(points, columns, seed=1, most=CUT_POINTS * blocks)
    cuts = _cuts(chosen, len(chosen) / max(blocks, 1), count())

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(_block=_block_of(batch[columns].to_numpy(), cuts), _within=np.inf)

    shared_dir(points.sparkSession)
    rows = points.select("point", "weight", *columns)
    dealt = rows.mapInPandas(deal, rows.withColumns({"_block": F.lit(0), "_within": F.lit(0.0)}).schema).checkpoint(eager=True)
    edges = [edge(c).alias(f"{edge.__name__}_{c}") for edge in (F.min, F.max) for c in columns]
    boxes = dealt.groupBy("_block").agg(*edges).toPandas()  # one row per block
    numbers, low, high = boxes["_block"].to_numpy(), *np.split(boxes.drop(columns="_block").to_numpy(), 2, axis=1)

    def limit(own: pd.DataFrame) -> pd.DataFrame:
        within = np.full(len(own), np.inf)
        for i, _, weight, squared in _near_in_block(own, own, columns, k):
            farthest, found = np.zeros(len(own)), np.bincount(i, weight, len(own))
            np.maximum.at(farthest, i, squared)
            within = np.where(found >= k, farthest, within)
        x, visits = own[columns].to_numpy(), []
        for at, most in zip(x, within):
            apart = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=1)
            visits.append(numbers[apart <= most * (1 + 1e-9)])
        return own.assign(_within=within, _visits=visits)

    limited = dealt.groupBy("_block").applyInPandas(limit, dealt.withColumn("_visits", F.array(F.lit(0))).schema)
    return dealt, limited.select("point", *columns, "_within", F.explode("_visits").alias("_visited"))


def nearest_neighbours(points: DataFrame, columns: list[str], k: int, block_points: int = BLOCK_POINTS) -> DataFrame:
    """For distinct ``points`` (``point``, ``weight`` and coordinates), all others within the distance of the k-th nearest.

    A point of weight w stands for w equal ones, which are neighbours of each
    other. One row per point and neighbour: ``point``, ``other``, ``weight`` (of the
    neighbour, less one for the point itself), ``distance`` and ``reach``, the distance of the
    k-th nearest, or of the farthest if there are fewer. Exact, ties included.
    """
    dealt, visitors = _visits(points, columns, k, block_points)

    def compare(these: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        ids, other_ids = these["point"].to_numpy(), others["point"].to_numpy()
        found = [pd.DataFrame({"point": ids[i], "other": other_ids[j], "weight": w, "distance": np.sqrt(d)}) for i, j, w, d in _near_in_block(these, others, columns, k)]
        return pd.concat(found) if found else pd.DataFrame(columns=["point", "other", "weight", "distance"])

    kind = dealt.schema["point"].dataType.simpleString()
    members = dealt.toDF(*dealt.columns).groupBy("_block")
    near = visitors.groupBy("_visited").cogroup(members).applyInPandas(compare, f"point {kind}, other {kind}, weight bigint, distance double")
    around = Window.partitionBy("point")
    upto = F.sum("weight").over(around.orderBy("distance").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    kth = F.min(F.when(F.col("_upto") >= k, F.col("distance"))).over(around)
    reach = F.coalesce(kth, F.max("distance").over(around))
    return near.withColumn("_upto", upto).withColumn("reach", reach).where("distance <= reach").drop("_upto")


def local_outlier_scores(points: DataFrame, columns: list[str], k: int, block_points: int = BLOCK_POINTS) -> DataFrame:
    """How much sparser a point lies than its neighbours: ``point`` and ``outlier_score``, about 1 where it does not.

    The gap to a neighbour is their distance, or the neighbour's own reach if
    that is larger; density is one over the mean gap. The score is the
    neighbours' mean density over the point's. Points without others, or with a mean gap of 0 in this, have no row.
    """
    near = nearest_neighbours(points, columns, k, block_points).checkpoint(eager=True)
    reaches = near.groupBy(F.col("point").alias("other")).agg(F.max("reach").alias("_reach"))
    gap = F.greatest("distance", "_reach") * F.col("weight")
    density = near.drop("reach").join(reaches, "other").groupBy("point").agg(F.try_divide(F.sum("weight"), F.sum(gap)).alias("density"))
    density = density.checkpoint(eager=True)
    around = near.join(density.select(F.col("point").alias("other"), "density"), "other").groupBy("point").agg(
        F.when(F.count_if(F.col("density").isNull()) == 0, F.sum(F.col("density") * F.col("weight")) / F.sum("weight")).alias("_around")
    )
    return around.join(density, "point").select("point", (F.col("_around") / F.col("density")).alias("outlier_score")).where("outlier_score is not null")
