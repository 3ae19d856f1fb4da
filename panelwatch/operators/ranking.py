"""Rankings: top-k rows, peaks per group and the groups with the highest peaks.

Ties are always broken by explicit keys, so results do not depend on the
partitioning. ``orderBy(...).limit(k)`` plans as a per-partition top-k
merged once (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, value: str, k: int, ties: Sequence[str] = (), descending: bool = True) -> DataFrame:
    """The k rows with the largest (or smallest) non-null value; ties by ``ties`` ascending."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return df.where(F.col(value).isNotNull()).orderBy(order, *[F.col(c).asc_nulls_last() for c in ties]).limit(k)


def peak_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    carry: Sequence[str],
    earliest: str = "date",
    then: Sequence[str] = (),
) -> DataFrame:
    """Per group, the row with the largest non-null ``value``.

    Ties go to the earliest ``earliest``, then to the smallest of ``then``.
    Computed with ``min_by`` over the ordering (-value, day, then...), an
    aggregate that combines map-side, so a hot group is never gathered whole.
    """
    fields = [c for c in dict.fromkeys([earliest, value, *carry]) if c not in keys]
    order = F.struct(-F.col(value), F.unix_date(F.col(earliest)), *[F.col(c) for c in then])
    best = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in fields]), order).alias("_best"))
    )
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in fields])


def top_groups_by_peak(df: DataFrame, key: str, value: str, k: int, peak: str) -> DataFrame:
    """The k groups with the highest maximum ``value``; a group without values ranks last."""
    peaks = df.groupBy(key).agg(F.max(value).alias(peak))
    return peaks.orderBy(F.col(peak).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def rank_within_groups(df: DataFrame, group: str, order: Sequence, rank: str = "rank") -> DataFrame:
    """Row number of each row within its group, in the given total order, without a per-group task.

    A window partitioned by the group would sort each group in one task; a
    group holding a third of the rows would then sit on one executor. Here the
    rows are range-partitioned by (group, order) and sorted within
    partitions, each row takes its position inside its partition, and the
    count of same-group rows in earlier partitions is added. The ordered
    frame is checkpointed so positions stay fixed if a task is recomputed.
    ``order`` must make the order total (end it with a unique key).
    """
    keys = [F.col(group), *order]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    positioned = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    positioned = positioned.checkpoint(eager=True)
    starts = positioned.groupBy("_part", group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # One row per (partition, group) present: a small frame whatever the data size.
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).select(
        "_part", group, "_first", "_before"
    )
    ranked = positioned.join(offsets, ["_part", group]).withColumn(
        rank, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    )
    return ranked.drop("_part", "_mid", "_first", "_before")


def rows_of_top_groups(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """All rows of the k groups with the highest maximum ``value``, from one read of ``df``.

    Each group is packed into its peak and an array of its rows, which the
    calendar bounds (one row per entity and day); the k best are unpacked. A
    null key is no group.
    """
    packed = df.groupBy(key).agg(F.max(value).alias("_peak"), F.collect_list(F.struct(*df.columns)).alias("_rows"))
    best = packed.orderBy(F.col("_peak").desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)
    return best.where(F.col(key).isNotNull()).select(F.explode("_rows").alias("_row")).select("_row.*")
