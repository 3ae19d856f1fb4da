"""Reading wide tables and turning their date cells into arrays.

A wide table has a fixed set of id columns and one column per day. Its width
(1,143 days in the stored tables) is data-dependent, so the plan is built from
the header: the date columns are validated, ordered by the date they name and
packed into a single ``ARRAY<BIGINT>`` in one SQL projection right after the
scan. Everything downstream then works on narrow rows, which keeps Spark's
analysis cheap and whole-stage code generation available.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelwatch.functions.dates import header_date
from panelwatch.sources.layouts import LAYOUTS, WideLayout


def quote(name: str) -> str:
    """Backtick-quote a column name for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class DateColumn:
    header: str
    position: int  # 1-based ordinal among all columns of the table
    date: dt.date | None


@dataclass(frozen=True)
class WideTable:
    """A wide table read with its declared layout."""

    layout: WideLayout
    df: DataFrame
    headers: tuple[DateColumn, ...]

    @property
    def date_columns(self) -> list[DateColumn]:
        """Date columns ordered by the date they name."""
        return sorted(self.headers, key=lambda c: c.date)

    def columns_since(self, since: dt.date | None = None) -> list[DateColumn]:
        """Date columns naming ``since`` or a later day, in date order (all when None)."""
        return [c for c in self.date_columns if since is None or c.date >= since]

    def dates_sql(self, since: dt.date | None = None) -> str:
        """SQL literal: the ordered dates as an ``ARRAY<DATE>``."""
        days = ", ".join(f"DATE'{c.date.isoformat()}'" for c in self.columns_since(since))
        return f"array({days})"

    def cells_sql(self, since: dt.date | None = None) -> str:
        """SQL expression: the row's cells in date order as an ``ARRAY<BIGINT>``."""
        types = {f.name: f.dataType for f in self.df.schema.fields}
        parts = []
        for column in self.columns_since(since):
            ref = quote(column.header)
            parts.append(ref if isinstance(types[column.header], T.LongType) else f"CAST({ref} AS BIGINT)")
        return "array(" + ", ".join(parts) + ")"

    def with_cells(self, *columns: str, since: dt.date | None = None) -> DataFrame:
        """The chosen id columns (SQL expressions allowed) plus ``cells``, an array in date order."""
        return self.df.selectExpr(*columns, f"{self.cells_sql(since)} AS cells")

    def long_cells(self, *columns: str, value: str = "value", since: dt.date | None = None) -> DataFrame:
        """One row per source row and date column: the chosen columns, ``date`` and the cell.

        Null cells are kept and repeated source rows repeat. The cells are
        packed into an array by one projection and exploded from that column,
        so the generator works on a narrow row; ``since`` prunes the date
        columns the scan reads.
        """
        narrow = self.with_cells(*columns, since=since)
        keep = [quote(c) for c in narrow.columns if c != "cells"]
        return narrow.selectExpr(*keep, "posexplode(cells) AS (_pos, _cell)").selectExpr(
            *keep, f"element_at({self.dates_sql(since)}, _pos + 1) AS date", f"_cell AS {quote(value)}"
        )


def date_columns_of(layout: WideLayout, columns: list[str]) -> tuple[DateColumn, ...]:
    ids = set(layout.id_names)
    return tuple(
        DateColumn(name, position, header_date(name))
        for position, name in enumerate(columns, start=1)
        if name not in ids
    )


def validate_headers(layout: WideLayout, headers: tuple[DateColumn, ...]) -> None:
    """Fail on a date header that names no date, or names a date twice."""
    bad = [c.header for c in headers if c.date is None]
    if bad:
        raise ValueError(f"{layout.name}: headers that are not dates: {bad[:10]}")
    seen: dict[dt.date, str] = {}
    repeated = []
    for column in headers:
        if column.date in seen:
            repeated.append((seen[column.date], column.header))
        seen[column.date] = column.header
    if repeated:
        raise ValueError(f"{layout.name}: headers naming the same date: {repeated[:10]}")
    if not headers:
        raise ValueError(f"{layout.name}: no date columns")


def _read_csv(spark: SparkSession, path: str, layout: WideLayout, null_value: str, trim: bool) -> DataFrame:
    # Read as a row: as column names, repeated headers would be told apart by numbers.
    first = spark.read.option("escape", '"').option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path).first()
    header = [name or "" for name in first or ()]
    fields = []
    for name in header:
        canonical = layout.csv_names.get(name, name)
        if canonical in layout.id_names:
            fields.append(T.StructField(canonical, layout.id_type(canonical), True))
        else:
            fields.append(T.StructField(name, T.LongType(), True))
    return (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_wide(
    spark: SparkSession,
    path: str,
    layout: WideLayout,
    fmt: str = "parquet",
    validate: bool = True,
    null_value: str = "NA",
    trim: bool = True,
) -> WideTable:
    """Read one wide table; every non-id column must be a date header.

    In CSV files, fields that hold ``null_value`` or nothing are null, and outer spaces go unless ``trim`` is false.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = _read_csv(spark, path, layout, null_value, trim)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    missing = [name for name in layout.id_names if name not in df.columns]
    if missing:
        raise ValueError(f"{layout.name}: id columns missing: {missing}")
    headers = date_columns_of(layout, df.columns)
    if validate:
        validate_headers(layout, headers)
    return WideTable(layout, df, headers)


def stored_at(spark: SparkSession, base: str, layout: WideLayout) -> tuple[str, str]:
    """Path and format of a table below ``base``: Parquet if there is one, else CSV under its own or its published name."""
    folder = base.rstrip("/")
    places = [(f"{folder}/{layout.name}.parquet", "parquet"), (f"{folder}/{layout.name}.csv", "csv"), (f"{folder}/{layout.published_as}", "csv")]
    for path, fmt in places:
        try:
            spark.read.text(path)  # fails at once if there is nothing; no data is read
            return path, fmt
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"{layout.name}: none of {[path for path, _ in places]} exists")


def load_tables(
    spark: SparkSession, base: str, names: tuple[str, ...] = tuple(LAYOUTS), validate: bool = True, **csv_options: str | bool
) -> dict[str, WideTable]:
    """Read a set of named wide tables stored under one base location, as Parquet or else as CSV (see :func:`read_wide`)."""
    tables = {}
    for name in names:
        path, fmt = stored_at(spark, base, LAYOUTS[name])
        tables[name] = read_wide(spark, path, LAYOUTS[name], fmt, validate, **csv_options)
    return tables
