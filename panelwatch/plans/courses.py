"""The course of reporting and infection per country: lasting changes, spikes, waves and invented digits."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwatch.functions.measures import percent
from panelwatch.operators.blocks import compare_blocks
from panelwatch.operators.cells import NewCountsTable, RepairedTable, changed
from panelwatch.operators.courses import level_stretches, packed_series, search_series, waves
from panelwatch.operators.panel import add_daily, aligned_series, rollup_series
from panelwatch.operators.quantiles import adjusted_p_values
from panelwatch.operators.warping import envelopes, most_similar
from panelwatch.plans.ingest import country_confirmed_series
from panelwatch.plans.inputs import global_inputs, materialize, regional_inputs, tables
from panelwatch.sources.layouts import GLOBAL_KEYS, REGIONAL_KEYS
from panelwatch.sources.wide import WideTable

#: A change of level lasts this many days at least, and must save this much squared deviation.
LEAST_DAYS = 28
CHANGE_PENALTY = 5.0
#: Spikes are judged against this many preceding days.
USUAL_DAYS = 28
SPIKE_SCORE = 10
#: Weekly cases at the peak of a wave.
WAVE_CASES = 100
#: Days with so many new cases count for their last digit; a country needs so many of them.
DIGIT_CASES = 100
DIGIT_DAYS = 50
FALSE_DISCOVERIES = 0.05
#: States are compared with up to so many days of delay, and so many others are named for each.
SHIFT_DAYS = 28
SIMILAR = 3
#: Deaths are looked for up to so many days after cases.
MOST_DELAY = 42
SERIES_PER_BLOCK = 32


def repaired_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per country and date, with missing cells taken from the row's last report."""
    (confirmed,) = tables(spark, data_dir, "global_confirmed")
    return rollup_series(changed(RepairedTable, confirmed), GLOBAL_KEYS, "confirmed")


def _level_changes(countries: Sequence[str], dates: Sequence[np.ndarray], confirmed: Sequence[np.ndarray]) -> Iterator[tuple]:
    # Every country has a total for each date of the table, so the series are equally long.
    changed_totals = (np.diff(np.stack(confirmed), axis=1) != 0).astype(float)
    for country, days, reported, stretches in zip(countries, dates, changed_totals, level_stretches(changed_totals, LEAST_DAYS, CHANGE_PENALTY)):
        firsts = [*stretches, len(reported)]
        for before, first, end in zip(firsts, firsts[1:], firsts[2:]):
            yield country, days[first + 1], reported[before:first].mean(), reported[first:end].mean(), end - first


def reporting_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a country lastingly changed how often its total moves, such as from daily to weekly.

    The shares are those of days with a changed total, in the stretches before
    and after; ``days`` is the length of the latter. Countries without a change have no row.
    """
    packed = packed_series(repaired_series(spark, data_dir), ["country"], ["confirmed"])
    schema = "country string, change_date date, share_before double, share_after double, days bigint"
    return search_series(packed, _level_changes, schema, SERIES_PER_BLOCK)


def _spikes(country: str, dates: np.ndarray, confirmed: np.ndarray) -> Iterator[tuple]:
    daily = np.diff(confirmed)
    if len(daily) <= USUAL_DAYS:
        return
    recent = np.lib.stride_tricks.sliding_window_view(daily[:-1], USUAL_DAYS)
    usual = np.median(recent, axis=1)
    deviation = np.median(np.abs(recent - usual[:, None]), axis=1)
    away = daily[USUAL_DAYS:] - usual
    score = np.divide(away, deviation, out=np.zeros_like(away), where=deviation > 0)
    for i in np.flatnonzero(score > SPIKE_SCORE):
        yield country, dates[i + USUAL_DAYS + 1], daily[i + USUAL_DAYS], usual[i], deviation[i], score[i]


def rolling_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far more new cases than the country's preceding 28 days: their median plus over 10 median deviations.

    A country whose usual deviation is 0, such as a weekly reporter, is not
    flagged. Later dates never change an earlier flag.
    """
    packed = packed_series(repaired_series(spark, data_dir), ["country"], ["confirmed"])
    schema = "country string, date date, daily_cases bigint, usual_cases double, usual_deviation double, score double"
    return search_series(packed, _spikes, schema)


def clean_counts(confirmed: WideTable, deaths: WideTable, dataset: str) -> DataFrame:
    """New cases and deaths per place, day and week, freed of gaps, one-day spikes and corrections.

    ``state`` is null for the global tables. Weekly values sum the date and the
    six before, and are null on the first seven dates. A measure is null where its table lacks the place.
    """
    keys = REGIONAL_KEYS if confirmed.layout.name.startswith("regional") else GLOBAL_KEYS
    summed = aligned_series(changed(NewCountsTable, confirmed), changed(NewCountsTable, deaths), keys)
    if "state" not in summed.columns:
        summed = summed.withColumn("state", F.lit(None).cast("string"))
    place = Window.partitionBy("country", "state").orderBy("date")
    week = {
        weekly: F.when(F.row_number().over(place) > 7, F.sum(new).over(place.rowsBetween(-6, 0)))
        for weekly, new in (("weekly_cases", "confirmed"), ("weekly_deaths", "deaths"))
    }
    return summed.withColumns(week).select(
        F.lit(dataset).alias("dataset"), "country", "state", "date",
        F.col("confirmed").alias("new_cases"), F.col("deaths").alias("new_deaths"), "weekly_cases", "weekly_deaths",
    )


def _country_waves(country: str, dates: np.ndarray, weekly: np.ndarray, new: np.ndarray) -> Iterator[tuple]:
    for number, (start, peak, end) in enumerate(waves(weekly.tolist(), WAVE_CASES), 1):
        yield country, number, dates[start], dates[peak], dates[end], weekly[peak], new[start + 1 : end + 1].sum()


def significant_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate waves of infection in each country, with start, peak, end and size.

    A wave peaks at 100 weekly cases or more, and falls to half or less on both
    sides before any higher week. Countries without a wave have no row.
    """
    weeks = clean_counts(*global_inputs(spark, data_dir), "Global").where("weekly_cases is not null")
    packed = packed_series(weeks, ["country"], ["weekly_cases", "new_cases"])
    schema = "country string, wave int, start_date date, peak_date date, end_date date, peak_weekly_cases bigint, cases bigint"
    return search_series(packed, _country_waves, schema)


def _at(days: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values on the wanted days; NaN on days without one."""
    place = np.minimum(np.searchsorted(days, wanted), len(days) - 1)
    return np.where(days[place] == wanted, values[place], np.nan)


def rank_correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Pearson's correlation of the ranks, equal values sharing their mean rank; None if a side is constant or a single pair."""
    ranks = [pd.Series(side).rank().to_numpy() for side in (x, y)]
    if len(x) < 2 or any(side.min() == side.max() for side in ranks):
        return None
    return float(np.corrcoef(*ranks)[0, 1])


def best_delay(days: np.ndarray, cases: np.ndarray, deaths: np.ndarray) -> tuple[int, float] | None:
    """The delay with the highest rank correlation between deaths and earlier cases, the smallest of equals; None if there is none."""
    found = []
    for delay in range(MOST_DELAY + 1):
        earlier = _at(days, days - delay, cases)
        both = ~(np.isnan(earlier) | np.isnan(deaths))
        found.append((rank_correlation(earlier[both], deaths[both]), delay))
    known = [(r, delay) for r, delay in found if r is not None]
    highest = max((r for r, _ in known), default=None)
    return next(((delay, r) for r, delay in known if r > highest - 1e-12), None)


def _quarterly_deaths(country: str, dates: np.ndarray, *series: np.ndarray) -> Iterator[tuple]:
    cases, deaths, weekly_cases, weekly_deaths = (np.asarray(values, dtype=float) for values in series)
    days = np.array(dates, dtype="datetime64[D]").astype(np.int64)
    best = best_delay(days, weekly_cases, weekly_deaths)
    if best:
        table = pd.DataFrame({"quarter": pd.PeriodIndex(dates, freq="Q"), "cases": np.nan_to_num(_at(days, days - best[0], cases)), "deaths": deaths})
        for quarter, n, died in table.groupby("quarter").sum().itertuples():
            yield country, quarter.start_time.date(), *best, int(n), int(died)


def delayed_deaths(weeks: DataFrame) -> DataFrame:
    """Per country and quarter, its deaths and the cases that many days earlier as deaths follow cases in the country.

    ``weeks`` are rows of :func:`clean_counts`. Days before the first count no cases. Countries whose cases or deaths never change have no row.
    """
    packed = packed_series(weeks, ["country"], ["new_cases", "new_deaths", "weekly_cases", "weekly_deaths"])
    schema = "country string, quarter_start date, delay_days int, correlation double, cases bigint, deaths bigint"
    return search_series(packed, _quarterly_deaths, schema).withColumn("death_case_percent", percent("deaths", "cases"))


def chance_of_chi_square(x: float, freedom: int) -> float:
    """The chance that a chi-square variable with an odd number of degrees of freedom is at least ``x``."""
    term, total = math.sqrt(2 * x / math.pi) * math.exp(-x / 2), 0.0
    for odd in range(3, freedom + 1, 2):
        total += term
        term *= x / odd
    return math.erfc(math.sqrt(x / 2)) + total


def digit_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose daily cases have last digits too uneven to be chance, a sign of rounded or invented numbers.

    Days with at least 100 new cases count, and countries with at least 50 such
    days are tested by chi-square. ``unlikely`` allows for the number of tests: of
    the countries so marked, about 5% are expected to be marked by chance.
    """

    @F.pandas_udf("double")
    def chance(x: pd.Series) -> pd.Series:
        return x.map(lambda value: chance_of_chi_square(value, 9))

    series = country_confirmed_series(spark, data_dir)
    daily = add_daily(series, ["country"], {"confirmed": "cases"}).where(F.col("cases") >= DIGIT_CASES)
    often = [F.count_if(F.col("cases") % 10 == digit) for digit in range(10)]
    counted = daily.groupBy("country").agg(F.count("*").alias("days"), F.array(*often).alias("_often")).where(F.col("days") >= DIGIT_DAYS)
    expected = F.col("days") / 10
    squares = F.aggregate("_often", F.lit(0.0), lambda total, n: total + (n - expected) * (n - expected) / expected)
    tested = materialize(counted.select("country", "days", squares.alias("chi_square")).withColumn("p_value", chance("chi_square")))
    adjusted = adjusted_p_values(tested, "p_value")
    return adjusted.select(*tested.columns, "adjusted_p_value", (F.col("adjusted_p_value") <= FALSE_DISCOVERIES).alias("unlikely"))


def similar_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state the three states whose epidemic took the most similar course, even if some weeks earlier or later.

    Weekly cases are standardized, so size does not count, and compared by
    dynamic time warping with up to 28 days between paired dates. States without any change are left out.
    """
    weeks = clean_counts(*regional_inputs(spark, data_dir), "United States").where("weekly_cases is not null")
    packed = packed_series(weeks, ["state", "country"], ["weekly_cases"])
    moving = materialize(packed.where(F.array_min("weekly_cases") < F.array_max("weekly_cases")))
    blocks = max(1, -(-moving.count() // SERIES_PER_BLOCK))
    dealt = moving.withColumn("_block", F.pmod(F.xxhash64("state", "country"), F.lit(blocks)).cast("int"))

    def compare(these: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        days = np.array(these["date"].iloc[0], dtype="datetime64[D]").astype(np.int64)
        x, y = (np.stack(side["weekly_cases"]).astype(float) for side in (these, others))
        x, y = ((side - side.mean(axis=1, keepdims=True)) / side.std(axis=1, keepdims=True) for side in (x, y))
        lows, highs = envelopes(y, days, SHIFT_DAYS)
        found = []
        for state, country, own in zip(these["state"], these["country"], x):
            rest = np.flatnonzero((others["state"] != state) | (others["country"] != country))
            near, squared = most_similar(own, y[rest], lows[rest], highs[rest], days, SHIFT_DAYS, SIMILAR)
            names = others.iloc[rest[near]]
            found += zip([state] * len(near), [country] * len(near), names["state"], names["country"], np.sqrt(squared))
        return pd.DataFrame(found, columns=["state", "country", "similar_state", "similar_country", "distance"])

    schema = "state string, country string, similar_state string, similar_country string, distance double"
    pairs = [(a, b) for a in range(blocks) for b in range(blocks)]
    ranks = Window.partitionBy("state", "country").orderBy("distance", "similar_state", "similar_country")
    ranked = compare_blocks(dealt, pairs, compare, schema).withColumn("rank", F.row_number().over(ranks))
    return ranked.where(F.col("rank") <= SIMILAR).select("state", "country", "rank", "similar_state", "similar_country", "distance")


# Reference SQL (DuckDB): gaps filled per source row, then summed, and judged against the 28 days before.
_FILLED = """
    r AS (SELECT *, row_number() OVER () AS row_id FROM {table}),
    c AS (SELECT {keys}, row_id, strptime(substr(h, 2), '%Y%m%d')::DATE AS date, v
          FROM r UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS('^d[0-9]+$')))),
    g AS (SELECT * EXCLUDE (v), last_value(v IGNORE NULLS) OVER (PARTITION BY row_id ORDER BY date) AS v FROM c)"""

ROLLING_SPIKE_FLAGS_SQL = f"""
WITH {_FILLED.format(table="global_confirmed", keys="country_region AS country")},
     s AS (SELECT country, date, coalesce(sum(v), 0)::BIGINT AS n FROM g GROUP BY ALL),
     d AS (SELECT country, date, n - lag(n) OVER (PARTITION BY country ORDER BY date) AS n FROM s),
     u AS (SELECT *, list(n) FILTER (n IS NOT NULL) OVER w AS l, median(n) OVER w AS m
           FROM d WINDOW w AS (PARTITION BY country ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
     a AS (SELECT *, list_aggregate(list_transform(l, lambda x: abs(x - m)), 'median') AS q FROM u WHERE len(l) = 28)
SELECT country, date, n AS daily_cases, m AS usual_cases, q AS usual_deviation, (n - m) / q AS score
FROM a WHERE q > 0 AND (n - m) / q > 10
"""


def _clean_sql(kind: str, keys: str, dataset: str) -> str:
    """New counts of one pair of tables: the median of three neighbours where all are known and none is the last."""
    parts = []
    for measure in ("confirmed", "deaths"):
        parts.append(f"""(WITH {_FILLED.format(table=f"{kind}_{measure}", keys=keys)},
            n AS (SELECT *, lag(v) OVER w AS b, lead(v) OVER w AS f FROM g WINDOW w AS (PARTITION BY row_id ORDER BY date)),
            m AS (SELECT *, CASE WHEN b IS NULL OR f IS NULL THEN v ELSE greatest(least(b, v), least(greatest(b, v), f)) END AS s FROM n),
            i AS (SELECT *, coalesce(greatest(s - lag(s) OVER (PARTITION BY row_id ORDER BY date), 0), 0) AS x FROM m)
            SELECT country, state, date, sum(x)::BIGINT AS x FROM i GROUP BY ALL)""")
    return f"""SELECT '{dataset}' AS dataset, coalesce(c.country, d.country) AS country, coalesce(c.state, d.state) AS state,
        coalesce(c.date, d.date) AS date, c.x AS new_cases, d.x AS new_deaths
    FROM {parts[0]} c FULL JOIN {parts[1]} d
    ON c.country = d.country AND c.state IS NOT DISTINCT FROM d.state AND c.date = d.date"""


CLEAN_PANEL_SQL = f"""
WITH p AS ({_clean_sql("global", "country_region AS country, NULL::VARCHAR AS state", "Global")}
           UNION ALL {_clean_sql("regional", "country_region AS country, province_state AS state", "United States")})
SELECT *, CASE WHEN row_number() OVER w > 7 THEN (sum(new_cases) OVER v)::BIGINT END AS weekly_cases,
       CASE WHEN row_number() OVER w > 7 THEN (sum(new_deaths) OVER v)::BIGINT END AS weekly_deaths
FROM p WINDOW w AS (PARTITION BY dataset, country, state ORDER BY date),
              v AS (PARTITION BY dataset, country, state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
