"""How many random cuts it takes to set a point apart from all others: few for an unusual one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.session import shared_dir

#: With so many trees, an average is off by some 2 to 3%.
TREES = 1000
#: Points that one task takes on; larger groups are cut by all tasks together.
GROUP_POINTS = 200_000


def cuts_until_alone(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """How many cuts each of some distinct points (one per row) goes through in one random tree.

    All groups of a level are cut at once: each on one of the axes that vary in
    it, at a uniformly random value between its smallest and largest.
    """
    cuts = np.zeros(len(points), dtype=np.int64)
    members, sizes = np.arange(len(points)), np.array([len(points)])
    while True:
        shared = sizes > 1
        members, sizes = members[np.repeat(shared, sizes)], sizes[shared]
        if not len(members):
            return cuts
        groups = np.arange(len(sizes))
        first, group = np.cumsum(sizes) - sizes, np.repeat(groups, sizes)
        low, high = (extreme.reduceat(points[members], first, axis=0) for extreme in (np.minimum, np.maximum))
        axis = np.where(high > low, rng.random(low.shape), -1.0).argmax(axis=1)
        low, high = low[groups, axis], high[groups, axis]
        cut, value = low + rng.random(len(sizes)) * (high - low), points[members, axis[group]]
        # The largest value lies above the cut even if rounding has moved the cut there.
        side = 2 * group + ((value > cut[group]) | (value == high[group]))
        cuts[members] += 1
        members = members[np.argsort(side, kind="stable")]
        sizes = np.bincount(side)


def _cut_large_groups(grown: DataFrame, axes: list[str], group_points: int) -> DataFrame:
    """Cut every group of more than ``group_points`` once, in the same way."""
    limits = [F.struct(F.lit(i).alias("axis"), F.min(a).alias("low"), F.max(a).alias("high")) for i, a in enumerate(axes)]
    large = grown.groupBy("_tree", "_group").agg(F.count("*").alias("_points"), F.array(*limits).alias("_limits")).where(F.col("_points") > group_points)
    varying = F.filter("_limits", lambda limit: limit["high"] > limit["low"])
    draws = [F.pmod(F.xxhash64("_tree", "_group", F.lit(use)), F.lit(1 << 31)) / (1 << 31) for use in ("axis", "cut")]
    chosen = large.withColumn("_on", F.element_at(varying, (F.floor(draws[0] * F.size(varying)) + 1).cast("int")))
    cut = F.col("_on.low") + draws[1] * (F.col("_on.high") - F.col("_on.low"))
    placed = grown.join(chosen.select("_tree", "_group", "_on", cut.alias("_cut")), ["_tree", "_group"], "left")
    value = F.element_at(F.array(*axes), F.col("_on.axis") + 1)
    side = (value > F.col("_cut")) | (value == F.col("_on.high"))
    moved = F.when(F.col("_on").isNull(), F.col("_group")).otherwise(F.xxhash64("_group", side))
    return placed.withColumns({"_group": moved, "_cuts": F.col("_cuts") + F.col("_on").isNotNull().cast("long")}).select(grown.columns)


def splits_needed(points: DataFrame, key: str, axes: list[str], trees: int = TREES, group_points: int = GROUP_POINTS) -> DataFrame:
    """``key`` and ``splits_needed``, the average number of cuts that set a point apart from all others.

    ``points`` differ from each other in ``axes``, numbers without nulls. Every
    tree cuts all of them, not a sample. Its upper part is grown by Spark level
    by level until no group exceeds ``group_points``; each group left is then
    finished in a task of its own. A single point needs 0 cuts.
    """
    shared_dir(points.sparkSession)
    numbers = [F.col(axis).cast("double").alias(axis) for axis in axes]
    start = F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("_tree"), F.lit(0).cast("long").alias("_group"), F.lit(0).cast("long").alias("_cuts")
    grown, largest = points.select(key, *numbers, *start), points.count()
    while largest > group_points:
        grown = _cut_large_groups(grown, axes, group_points).checkpoint(eager=True)
        largest = grown.groupBy("_tree", "_group").count().agg(F.max("count")).first()[0]

    def finish(group: pa.Table) -> pa.Table:
        seed = [group["_tree"][0].as_py(), group["_group"][0].as_py() % 2**64]
        cuts = cuts_until_alone(np.column_stack([group[axis].to_numpy() for axis in axes]), np.random.default_rng(seed))
        return pa.table({key: group[key], "_cuts": pa.array(cuts + group["_cuts"].to_numpy())})

    kind = points.schema[key].dataType.simpleString()
    finished = grown.groupBy("_tree", "_group").applyInArrow(finish, f"`{key}` {kind}, _cuts long")
    return finished.groupBy(key).agg(F.avg("_cuts").alias("splits_needed"))
