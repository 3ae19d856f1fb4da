"""Exact interpolated quantiles and interquartile-range fences.

Quantiles interpolate linearly at position (n - 1) * p of the sorted values
(the usual "type 7" definition). Spark's exact ``percentile`` aggregate keeps
every distinct value of a group in one task, which does not survive a group of
a billion values. :func:`exact_quantiles` instead

1. counts the rows of each (group, value), so ties collapse before the shuffle;
2. sorts the counts by range partitioning, so a large group spreads over tasks;
3. adds up the counts within each partition, and then over the partitions, which
   gives every value its ranks, and keeps the values at the two ranks next to
   each position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.session import shared_dir

DEFAULT_ACCURACY = 10_000


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The single row is broadcast, and computed once however many columns are used.
    """
    return df.crossJoin(F.broadcast(one_row))


def _ranked_values(values: DataFrame, by: list[str]) -> DataFrame:
    """Each distinct ``_x`` of a group with its first and last rank (from 0) and the group's size ``_n``."""
    shared_dir(values.sparkSession)
    counts = values.groupBy(*by, "_x").agg(F.count("*").alias("_c"))
    ordered = counts.repartitionByRange(*by, "_x").withColumn("_part", F.spark_partition_id())
    # Stored, so that the values stay in their partitions if a task is repeated.
    ordered = ordered.checkpoint(eager=True)
    upto = Window.partitionBy("_part", *by).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition and group present: few, whatever the number of rows.
    parts = ordered.groupBy("_part", *by).agg(F.sum("_c").alias("_rows"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.struct("_part", *by).alias("_key"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(group).alias("_n"),
    )
    summed = ordered.withColumn("_upto", F.sum("_c").over(upto)).withColumn("_key", F.struct("_part", *by))
    last = F.col("_before") + F.col("_upto") - 1
    return summed.join(parts, "_key").select(*by, "_x", "_n", (last - F.col("_c") + 1).alias("_first"), last.alias("_last"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group: ``n`` (non-null values) and one column per probability.

    Without grouping columns the result is a single row, with n = 0 and null
    quantiles when there are no values. With them, groups without values are
    absent.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    by = list(by)
    values = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    picked = []
    for i, p in enumerate(probs):
        position = (F.col("_n") - 1) * F.lit(float(p))
        for side, rank in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            picked.append(F.max(F.when(rank.between(F.col("_first"), F.col("_last")), F.col("_x"))).alias(f"_{side}{i}"))
    found = _ranked_values(values, by).groupBy(*by).agg(F.coalesce(F.max("_n"), F.lit(0).cast("bigint")).alias("n"), *picked)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        position = (F.col("n") - 1) * F.lit(float(p))
        share = position - F.floor(position)
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(low == high, low).otherwise((F.lit(1.0) - share) * low + share * high).alias(name))
    return found.select(*by, "n", *out)


def iqr_fence(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    multiplier: float = 1.5,
    lower: float = 0.25,
    upper: float = 0.75,
) -> DataFrame:
    """Per group: n, q1, q3, iqr and the upper fence q3 + multiplier * iqr."""
    q = exact_quantiles(df, value, [lower, upper], by, names=["q1", "q3"])
    return q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "upper_limit", F.col("q3") + F.lit(multiplier) * F.col("iqr")
    )


def flag_above_fence(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    flag: str = "is_anomaly",
    limit: str = "upper_limit",
) -> DataFrame:
    """Attach the group's upper fence and flag values strictly above it."""
    fence = iqr_fence(df, value, by).select(*by, F.col("upper_limit").alias(limit))
    joined = df.join(fence, list(by), "left") if by else attach(df, fence)
    return joined.withColumn(flag, F.col(value) > F.col(limit))


def approx_fence(df: DataFrame, value: str, multiplier: float = 1.5, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quartiles and fence from a quantile sketch, whose rank error is at most n / accuracy.

    ``df`` is read twice and should be stored: once for its number of values,
    once for the sketch. The sketch is asked for the two ranks next to each
    quartile's position, between which the quartile is interpolated.
    """
    present = df.select(F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    n = present.count()
    positions = [(n - 1) * p for p in (0.25, 0.75)] if n else [0.0, 0.0]
    ranks = [r for position in positions for r in (math.floor(position), math.ceil(position))]
    shares = [F.lit((r + 0.5) / max(n, 1)) for r in ranks]
    sketch = present.agg(F.percentile_approx("_x", F.array(*shares), accuracy).alias("_q"))
    q1, q3 = (
        F.col("_q")[2 * i] + F.lit(position - math.floor(position)) * (F.col("_q")[2 * i + 1] - F.col("_q")[2 * i])
        for i, position in enumerate(positions)
    )
    return sketch.select(q1.alias("q1"), q3.alias("q3")).withColumn(
        "upper_limit", F.col("q3") + F.lit(multiplier) * (F.col("q3") - F.col("q1"))
    )


def adjusted_p_values(df: DataFrame, p_value: str, name: str = "adjusted_p_value") -> DataFrame:
    """``df`` with p-values adjusted for their number, so that a limit on them bounds the share of false discoveries.

    Benjamini and Hochberg's step-up rule: the smallest ``p * n / rank`` over all
    values ``p`` not below the row's own, where ``rank`` counts the values up to
    ``p``. ``df`` is read twice and should be stored.
    """
    ranked = _ranked_values(df.select(F.col(p_value).alias("_x")), [])
    raised = ranked.select("_x", (F.col("_x") * F.col("_n") / (F.col("_last") + 1)).alias("_raised"))
    ordered = raised.repartitionByRange("_x").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    # One row per partition: the least value of all later ones.
    later = Window.orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.min("_raised").alias("_least")).select("_part", F.min("_least").over(later).alias("_later"))
    from_here = Window.partitionBy("_part").orderBy(F.desc("_x")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ordered.withColumn("_here", F.min("_raised").over(from_here)).join(parts, "_part")
    # ``least`` skips the null of the last partition.
    adjusted = found.select(F.col("_x").alias(p_value), F.least("_here", "_later").alias(name))
    return df.join(adjusted, p_value)
