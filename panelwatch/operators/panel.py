"""Long per-entity daily panels built from wide cumulative tables.

The plan for a panel is: unpivot each wide row into (entity, date, cell) rows
inside the scan stage, stack the confirmed and deaths inputs, and aggregate
once on (entity, date). The partial aggregate runs before the shuffle, so a
hot entity with a large share of the source rows is combined map-side and
never lands whole in one task. A single window on the entity then takes the
difference to the previous date. Two shuffles in all; the second moves only
rolled-up series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.session import shared_dir
from panelwatch.sources.layouts import GLOBAL_KEYS, REGIONAL_KEYS
from panelwatch.sources.wide import WideTable, quote

Keys = Sequence[tuple[str, str]]


def _key_exprs(keys: Keys) -> list[str]:
    return [f"{quote(src)} AS {quote(dst)}" for src, dst in keys]


def _out(keys: Keys) -> list[str]:
    return [dst for _, dst in keys]


def sum_or_zero(column: str) -> Column:
    """Sum that skips nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(column), F.lit(0).cast("bigint"))


def rollup_series(
    table: WideTable,
    keys: Keys,
    measure: str,
    extra_sums: Sequence[str] = (),
    since: dt.date | None = None,
) -> DataFrame:
    """Sum a wide table's cells per entity and date.

    One row per distinct entity and header date. Repeated source rows each
    count, null cells are skipped and an all-null group sums to 0. Extra id
    columns (such as population) are summed over the same rows.
    """
    out = _out(keys)
    cells = table.long_cells(*_key_exprs(keys), *map(quote, extra_sums), value="_cell", since=since)
    aggs = [sum_or_zero("_cell").alias(measure)] + [sum_or_zero(c).alias(c) for c in extra_sums]
    return cells.groupBy(*out, "date").agg(*aggs)


def add_daily(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Add ``daily = value - previous row's value`` per entity, ordered by date.

    The first row of an entity, or a row where either value is null, gets
    null. Negative differences (downward revisions) are kept.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    return df.withColumns(
        {daily: F.col(value) - F.lag(value).over(window) for value, daily in measures.items()}
    )


def aligned_series(
    confirmed: WideTable,
    deaths: WideTable,
    keys: Keys,
    with_population: bool = False,
    since: dt.date | None = None,
) -> DataFrame:
    """Confirmed and deaths per entity and date, as a full outer join would align them.

    A measure is null where the entity is absent from that input. Computed as
    one aggregate over both inputs stacked, which costs one shuffle where a
    roll-up of each side followed by a join costs three.
    """
    key_exprs = _key_exprs(keys)
    pop = "population" if with_population else "CAST(NULL AS BIGINT)"
    c = confirmed.long_cells(
        *key_exprs, "true AS _in_c", "false AS _in_d", "CAST(NULL AS BIGINT) AS _pop", value="_c", since=since
    ).withColumn("_d", F.lit(None).cast("bigint"))
    d = deaths.long_cells(
        *key_exprs, "false AS _in_c", "true AS _in_d", f"{pop} AS _pop", value="_d", since=since
    ).withColumn("_c", F.lit(None).cast("bigint"))
    stacked = c.unionByName(d)
    aggs = [
        F.when(F.bool_or("_in_c"), sum_or_zero("_c")).alias("confirmed"),
        F.when(F.bool_or("_in_d"), sum_or_zero("_d")).alias("deaths"),
    ]
    if with_population:
        aggs.append(F.when(F.bool_or("_in_d"), sum_or_zero("_pop")).alias("population"))
    return stacked.groupBy(*_out(keys), "date").agg(*aggs)


DAILY = {"confirmed": "daily_cases", "deaths": "daily_deaths"}


def latest_bound(*tables: WideTable) -> dt.date:
    """Earliest date a panel must keep so that its last date's rows are exact.

    The last panel date is the latest header of some table; an entity's
    previous date lies at or after the second-latest header of each table
    that holds it. Keeping every header from the smallest of those onwards
    therefore reproduces the last date's rows, daily values included, while
    the scan reads two date columns per table instead of all of them.
    """
    bounds = []
    for table in tables:
        days = [c.date for c in table.date_columns]
        bounds.append(days[-2] if len(days) > 1 else days[-1])
    return min(bounds)


def latest_rows(panel: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows on the panel's last date; an entity that stopped earlier has none.

    ``keys`` name the entity (by default ``state, country`` when the panel
    has states, else ``country``). Each entity's last row is taken by
    ``max_by`` over the date in one aggregate on the entity, which adds no
    shuffle since the panel is partitioned by it. That frame, one row per
    entity, is checkpointed to the shared folder, and the panel's last date
    (the largest of the entities' last dates) is read from it, so the panel
    is built once rather than a second time for the date.
    """
    keys = list(keys or (["state", "country"] if "state" in panel.columns else ["country"]))
    rest = [c for c in panel.columns if c not in keys]
    per = panel.groupBy(*keys).agg(F.max_by(F.struct(*rest), "date").alias("_row"))
    shared_dir(panel.sparkSession)
    per = per.checkpoint(eager=True)
    last = per.agg(F.max("_row.date")).scalar()
    return per.where(F.col("_row.date") == last).select(*keys, "_row.*").select(*panel.columns)


def global_panel(confirmed: WideTable, deaths: WideTable, since: dt.date | None = None) -> DataFrame:
    """country, date, confirmed, deaths, daily_cases, daily_deaths.

    ``since`` drops earlier dates before the scan (see :func:`latest_bound`);
    daily values on the first kept date are then null.
    """
    series = aligned_series(confirmed, deaths, GLOBAL_KEYS, since=since)
    return add_daily(series, ["country"], DAILY).select(
        "country", "date", "confirmed", "deaths", "daily_cases", "daily_deaths"
    )


def regional_panel(confirmed: WideTable, deaths: WideTable, since: dt.date | None = None) -> DataFrame:
    """state, country, date, confirmed, deaths, population, daily_cases, daily_deaths."""
    series = aligned_series(confirmed, deaths, REGIONAL_KEYS, with_population=True, since=since)
    return add_daily(series, ["state", "country"], DAILY).select(
        "state", "country", "date", "confirmed", "deaths", "population", "daily_cases", "daily_deaths"
    )


def full_join_series(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two rolled-up series on their keys, null keys matching.

    Keys are coalesced from both sides, so each output row carries one key set.
    """
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.alias("_l").join(right.alias("_r"), cond, "full")
    key_cols = [F.coalesce(F.col(f"_l.{quote(k)}"), F.col(f"_r.{quote(k)}")).alias(k) for k in keys]
    rest = [F.col(f"_l.{quote(c)}") for c in left.columns if c not in keys] + [
        F.col(f"_r.{quote(c)}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *rest)
