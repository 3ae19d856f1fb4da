"""Loading the wide tables and building the two panels from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators.panel import global_panel, latest_bound, latest_rows, regional_panel
from panelwatch.session import shared_dir
from panelwatch.sources.wide import WideTable, load_tables


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that later steps read several times.

    A reliable checkpoint in the shared folder: the frame is computed once,
    and a lost executor costs a re-read, not a rebuild from the wide inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[WideTable]:
    loaded = load_tables(spark, data_dir, names)
    return [loaded[n] for n in names]


def global_inputs(spark: SparkSession, data_dir: str) -> tuple[WideTable, WideTable]:
    c, d = tables(spark, data_dir, "global_confirmed", "global_deaths")
    return c, d


def regional_inputs(spark: SparkSession, data_dir: str) -> tuple[WideTable, WideTable]:
    c, d = tables(spark, data_dir, "regional_confirmed", "regional_deaths")
    return c, d


def global_panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_panel(*global_inputs(spark, data_dir))


def regional_panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_panel(*regional_inputs(spark, data_dir))


def global_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global panel rows on its last date, reading only the last dates' columns."""
    c, d = global_inputs(spark, data_dir)
    return latest_rows(global_panel(c, d, since=latest_bound(c, d)))


def regional_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional panel rows on its last date, reading only the last dates' columns."""
    c, d = regional_inputs(spark, data_dir)
    return latest_rows(regional_panel(c, d, since=latest_bound(c, d)))


def series_sql(table: str, keys: str, measure: str, extra: str = "") -> str:
    """DuckDB: a wide table unpivoted (nulls kept) and summed per entity and date."""
    ids = {"global": "province_state, country_region, lat, lon",
           "regional": "uid, iso2, iso3, code3, fips, admin2, province_state, country_region, lat, lon, combined_key"}
    kind = "global" if table.startswith("global") else "regional"
    all_ids = ids[kind] + (", population" if table == "regional_deaths" else "")
    extra_sum = f", coalesce(sum({extra}), 0)::BIGINT AS {extra}" if extra else ""
    return f"""
    SELECT {keys}, strptime(substr(h, 2), '%Y%m%d')::DATE AS date,
           coalesce(sum(v), 0)::BIGINT AS {measure}{extra_sum}
    FROM {table} UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE ({all_ids}))))
    GROUP BY ALL"""


# Reference SQL (DuckDB, tables registered as views under their names) for the
# global panel: provinces summed per country and day, the two measures fully
# outer joined, daily values differenced per country.
GLOBAL_PANEL_SQL = f"""
WITH c AS ({series_sql("global_confirmed", "country_region AS country", "confirmed")}),
     d AS ({series_sql("global_deaths", "country_region AS country", "deaths")}),
     j AS (SELECT coalesce(c.country, d.country) AS country, coalesce(c.date, d.date) AS date,
                  c.confirmed, d.deaths
           FROM c FULL JOIN d ON c.country = d.country AND c.date = d.date)
SELECT country, date, confirmed, deaths,
       confirmed - lag(confirmed) OVER w AS daily_cases,
       deaths - lag(deaths) OVER w AS daily_deaths
FROM j WINDOW w AS (PARTITION BY country ORDER BY date)
"""

# Reference SQL for the regional panel, keyed by (state, country).
REGIONAL_PANEL_SQL = f"""
WITH c AS ({series_sql("regional_confirmed", "province_state AS state, country_region AS country", "confirmed")}),
     d AS ({series_sql("regional_deaths", "province_state AS state, country_region AS country", "deaths", "population")}),
     j AS (SELECT coalesce(c.state, d.state) AS state, coalesce(c.country, d.country) AS country,
                  coalesce(c.date, d.date) AS date, c.confirmed, d.deaths, d.population
           FROM c FULL JOIN d ON c.state = d.state AND c.country = d.country AND c.date = d.date)
SELECT state, country, date, confirmed, deaths, population,
       confirmed - lag(confirmed) OVER w AS daily_cases,
       deaths - lag(deaths) OVER w AS daily_deaths
FROM j WINDOW w AS (PARTITION BY state, country ORDER BY date)
"""
