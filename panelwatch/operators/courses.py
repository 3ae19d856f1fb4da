"""Searches in the course of one entity's series: lasting changes of level, and separate waves.

An entity's series is packed into one row first. It holds one value per day of
the calendar, so it stays small however many source rows the entity has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed_series(series: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per entity: its keys, ``date`` as an array in order, and one array per value column."""
    days = F.array_sort(F.collect_list(F.struct("date", *values))).alias("_days")
    return series.groupBy(*keys).agg(days).select(*keys, *[F.col(f"_days.{c}").alias(c) for c in ("date", *values)])


def search_series(packed: DataFrame, search: Callable[..., Iterator[tuple]], schema: str, together: int | None = None) -> DataFrame:
    """The rows that ``search`` finds in each packed series; it gets the columns of ``packed`` as arguments.

    With ``together`` it gets so many series at once, or fewer: each argument then holds one value per series.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entities = batch.itertuples(index=False, name=None)
            if together:
                entities = (zip(*some) for some in batched(entities, together))
            found = [row for entity in entities for row in search(*entity)]
            yield pd.DataFrame(found, columns=names)

    names = [field.split()[0] for field in schema.split(",")]
    return packed.mapInPandas(run, schema)


#: Totals closer than this are equal; sums of squares carry rounding errors far below it.
SAME_COST = 1e-9


def level_stretches(y: np.ndarray, least: int, penalty: float) -> list:
    """First places of the stretches, of at least ``least`` values, into which ``y`` divides at the lowest cost.

    ``y`` is one series, or a matrix with a series in each row, which gives a list for each.

    A division costs the squared deviations from its stretches' means, plus
    ``penalty`` for every stretch after the first. Of equally cheap divisions
    that with the earliest first change counts, then the earliest second, and so
    on; no further change ranks last.

    The best division of each rest of the series is found from the end on, for
    all series in the same steps.
    """
    series = np.atleast_2d(y)
    count, n = series.shape
    sums, squares = (np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0))) for values in (series, series * series))
    lengths = np.arange(n + 1)
    best_end = np.full((count, n + 1), n)
    # Squares up to the end of a stretch and the cost of all that follows; too near the end of the series none can follow.
    later = np.full((count, n + 1), np.inf)
    later[:, n] = squares[:, n]
    for start in range(n - least, -1, -1):
        nearest = start + least
        total = later[:, nearest:] - (sums[:, nearest:] - sums[:, start, None]) ** 2 / lengths[least : n + 1 - start]
        lowest = total.min(axis=1)
        best_end[:, start] = nearest + (total < lowest[:, None] + SAME_COST).argmax(axis=1)
        later[:, start] = lowest + penalty
    found = []
    for ends in best_end.tolist():
        firsts, at = [], 0
        while at < n:
            firsts.append(at)
            at = ends[at]
        found.append(firsts)
    return found if np.ndim(y) == 2 else found[0]


def wave_peaks(values: Sequence[int], least: int) -> list[int]:
    """Places of the values, ``least`` or more, that stand out from both sides.

    On each side the series must fall to half of the value or less before a
    higher one comes, or no higher one comes. Of equal values the earlier counts
    as higher. Each value is put on a stack once and taken off once.
    """

    def stands_out(order: range, equal_is_higher: bool) -> set[int]:
        found, stack = set(), []  # (place, lowest value since the one below it on the stack)
        for i in order:
            low = values[i]
            while stack and (values[stack[-1][0]] < values[i] or (values[stack[-1][0]] == values[i] and not equal_is_higher)):
                low = min(low, stack.pop()[1])
            if not stack or 2 * low <= values[i]:
                found.add(i)
            stack.append((i, low))
        return found

    n = len(values)
    both = stands_out(range(n), True) & stands_out(range(n - 1, -1, -1), False)
    return sorted(i for i in both if values[i] >= least)


def waves(values: Sequence[int], least: int) -> Iterator[tuple[int, int, int]]:
    """First, highest and last place of every wave: it ends at the first lowest value before the next peak and starts at the last one after the previous."""
    peaks = wave_peaks(values, least)
    values = np.asarray(values)
    for before, peak, after in zip([0, *peaks], peaks, [*peaks[1:], len(values) - 1]):
        start = peak - int(values[before : peak + 1][::-1].argmin())
        yield start, peak, peak + int(values[peak : after + 1].argmin())
