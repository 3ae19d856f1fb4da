"""Changes to the cells of wide rows, made in each row before the table is unpivoted.

A source row holds its whole series, so gaps and faults of reporting are mended
where the row is read, by NumPy over Arrow batches, without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.sources.wide import WideTable

#: Takes cells (rows x days) and which of them are known; gives both anew.
Change = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Wide rows that a calculation takes on at once.
ROWS_AT_ONCE = 256


def carry_forward(cells: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A missing cell takes the latest earlier value of its row; before the first value it stays missing."""
    latest = np.maximum.accumulate(np.where(known, np.arange(cells.shape[1]), -1), axis=1)
    return np.take_along_axis(cells, np.maximum(latest, 0), axis=1), latest >= 0


def new_counts(cells: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Daily rises of the row, freed of gaps, one-day spikes and corrections; never missing or negative.

    Gaps are filled forward. Then each value but the row's first and last becomes
    the median of itself and its two neighbours, which takes out one-day spikes.
    Falls, and all days up to the first value, count 0.
    """
    filled, known = carry_forward(cells, known)
    smooth = filled.copy()
    before, here, after = filled[:, :-2], filled[:, 1:-1], filled[:, 2:]
    median = np.maximum(np.minimum(before, here), np.minimum(np.maximum(before, here), after))
    smooth[:, 1:-1] = np.where(known[:, :-2], median, here)
    rises = np.zeros_like(cells)
    rises[:, 1:] = np.where(known[:, :-1], np.maximum(np.diff(smooth, axis=1), 0), 0)
    return rises, np.ones_like(known)


def matrix(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of equally long arrays as a matrix, and which of its cells are known."""
    flat = column.flatten()
    shape = (len(column), len(flat) // max(len(column), 1))
    known = flat.is_valid().to_numpy(zero_copy_only=False).reshape(shape)
    return flat.fill_null(0).to_numpy(zero_copy_only=False).reshape(shape), known


def pieces(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows: a whole one can hold 10,000 rows of all days, and each step of a calculation as much again."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def with_changed_cells(rows: DataFrame, change: Change, out: str = "cells") -> DataFrame:
    """``rows`` with its ``cells`` changed, in place or as a further column ``out``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            cells, known = change(*matrix(batch.column("cells")))
            flat = pa.array(cells.ravel(), pa.int64(), mask=~known.ravel())
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * cells.shape[1]
            columns = dict(zip(batch.schema.names, batch.columns)) | {out: pa.ListArray.from_arrays(offsets, flat)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = rows.schema if out in rows.columns else rows.withColumn(out, F.col("cells")).schema
    return rows.mapInArrow(apply, schema)


class ChangedTable(WideTable):
    """A wide table whose cells are changed as it is read."""

    change: ClassVar[Change]

    def with_cells(self, *columns: str, since: dt.date | None = None) -> DataFrame:
        # A cell may depend on all earlier ones, so later dates are cut out afterwards.
        rows = with_changed_cells(super().with_cells(*columns), type(self).change)
        skipped = len(self.date_columns) - len(self.columns_since(since))
        return rows.withColumn("cells", F.slice("cells", skipped + 1, len(self.date_columns))) if skipped else rows


class RepairedTable(ChangedTable):
    """A wide table whose gaps are filled with the last reported counts."""

    change = staticmethod(carry_forward)


class NewCountsTable(ChangedTable):
    """A wide table of daily new counts in place of cumulative ones."""

    change = staticmethod(new_counts)


def changed(kind: type[ChangedTable], table: WideTable) -> ChangedTable:
    return kind(table.layout, table.df, table.headers)
