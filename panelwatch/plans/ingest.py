"""Reshaping and roll-up: wide tables to long series, and checks on the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwatch.functions.dates import header_date_col
from panelwatch.operators.panel import rollup_series
from panelwatch.plans.inputs import series_sql, tables
from panelwatch.sources.layouts import GLOBAL_KEYS, REGIONAL_KEYS
from panelwatch.sources.wide import WideTable, load_tables

ALL_TABLES = ("global_confirmed", "global_deaths", "regional_confirmed", "regional_deaths")


def _keys(table: WideTable):
    return GLOBAL_KEYS if table.layout.name.startswith("global") else REGIONAL_KEYS


def country_confirmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """country, date, confirmed: province rows summed per country and day."""
    (t,) = tables(spark, data_dir, "global_confirmed")
    return rollup_series(t, GLOBAL_KEYS, "confirmed")


def country_deaths_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """country, date, deaths: province rows summed per country and day."""
    (t,) = tables(spark, data_dir, "global_deaths")
    return rollup_series(t, GLOBAL_KEYS, "deaths")


def state_confirmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """state, country, date, confirmed: county rows summed per state and day."""
    (t,) = tables(spark, data_dir, "regional_confirmed")
    return rollup_series(t, REGIONAL_KEYS, "confirmed")


def state_deaths_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """state, country, date, deaths, population: county rows summed per state and day."""
    (t,) = tables(spark, data_dir, "regional_deaths")
    return rollup_series(t, REGIONAL_KEYS, "deaths", extra_sums=["population"])


def date_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-id column of each table with the date its header names.

    The headers are read from the tables' schemas (no data is scanned) and
    parsed by the same rule the readers apply; ``is_duplicate`` marks a
    header whose date another header of the table also names.
    """
    loaded = load_tables(spark, data_dir, ALL_TABLES, validate=False)
    rows = [
        (name, column.header, column.position)
        for name in ALL_TABLES
        for column in loaded[name].headers
    ]
    headers = spark.createDataFrame(rows, "table_name string, header string, position int")
    dated = headers.withColumn("date", header_date_col(F.col("header")))
    same_date = Window.partitionBy("table_name", "date")
    return dated.withColumn(
        "is_duplicate", F.col("date").isNotNull() & (F.count(F.lit(1)).over(same_date) > 1)
    ).select("table_name", "header", "position", "date", "is_duplicate")


def province_long_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global confirmed unpivoted: one row per source row and date, nulls kept."""
    (t,) = tables(spark, data_dir, "global_confirmed")
    return t.long_cells(
        "province_state AS province", "country_region AS country", "lat", "lon AS long", value="confirmed"
    )


def county_long_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional deaths unpivoted: one row per source row and date, nulls kept."""
    (t,) = tables(spark, data_dir, "regional_deaths")
    return t.long_cells(
        "uid", "admin2", "province_state AS state", "country_region AS country", "population", value="deaths"
    )


def missing_cells_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and date column: source rows and how many of their cells are null."""
    parts = []
    for t in tables(spark, data_dir, *ALL_TABLES):
        counts = t.long_cells(value="_cell").groupBy("date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_cell").isNull()).alias("missing")
        )
        parts.append(counts.select(F.lit(t.layout.name).alias("table_name"), "date", "rows", "missing"))
    return _union(parts)


def rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and date: the raw cell total against the total of the rolled-up series."""
    parts = []
    for t in tables(spark, data_dir, *ALL_TABLES):
        cells = t.long_cells(value="_cell").groupBy("date").agg(
            F.coalesce(F.sum("_cell"), F.lit(0).cast("bigint")).alias("cell_total")
        )
        series = rollup_series(t, _keys(t), "_v").groupBy("date").agg(F.sum("_v").alias("series_total"))
        both = cells.join(series, "date", "full")
        parts.append(
            both.select(
                F.lit(t.layout.name).alias("table_name"),
                "date",
                "cell_total",
                "series_total",
                F.col("cell_total").eqNullSafe(F.col("series_total")).alias("matches"),
            )
        )
    return _union(parts)


def _entities(table: WideTable) -> DataFrame:
    """Distinct entity keys of a table, read from its id columns only."""
    keys = _keys(table)
    return table.df.select(*[F.col(src).alias(dst) for src, dst in keys]).distinct()


def one_input_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries and states found in only one of the confirmed and deaths tables."""
    gc, gd, rc, rd = tables(spark, data_dir, *ALL_TABLES)
    parts = []
    for dataset, conf, deaths in (("Global", gc, gd), ("United States", rc, rd)):
        keys = [dst for _, dst in _keys(conf)]
        tagged = _entities(conf).withColumn("_src", F.lit("confirmed")).unionByName(
            _entities(deaths).withColumn("_src", F.lit("deaths"))
        )
        once = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"), F.min("_src").alias("found_in"))
        once = once.where(F.col("_k") == 1)
        state = F.col("state") if "state" in keys else F.lit(None).cast("string")
        parts.append(once.select(F.lit(dataset).alias("dataset"), "country", state.alias("state"), "found_in"))
    return _union(parts)


def country_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per global table and country: source rows, null cells and dates on which every cell is null."""
    parts = []
    for t in tables(spark, data_dir, "global_confirmed", "global_deaths"):
        per_day = (
            t.long_cells("country_region AS country", value="_cell")
            .groupBy("country", "date")
            .agg(F.count(F.lit(1)).alias("_rows"), F.count("_cell").alias("_present"))
        )
        per_country = per_day.groupBy("country").agg(
            F.max("_rows").alias("source_rows"),
            F.sum(F.col("_rows") - F.col("_present")).alias("missing_cells"),
            F.count_if(F.col("_present") == 0).alias("all_missing_dates"),
        )
        parts.append(
            per_country.select(
                F.lit(t.layout.name).alias("table_name"),
                "country",
                "source_rows",
                "missing_cells",
                "all_missing_dates",
            )
        )
    return _union(parts)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, geographic units and date span of the four rolled-up series.

    A rolled-up series holds one row per distinct entity and header date, so
    its row count is (distinct entities) x (date columns) and its date span
    is the header span. Only the id columns are scanned to count entities.
    """
    specs = (
        ("US confirmed cases", "regional_confirmed", 4),
        ("Global confirmed cases", "global_confirmed", 3),
        ("US deaths", "regional_deaths", 5),
        ("Global deaths", "global_deaths", 3),
    )
    loaded = load_tables(spark, data_dir, ALL_TABLES)
    parts = []
    for dataset, name, width in specs:
        t = loaded[name]
        keys = [dst for _, dst in _keys(t)]
        days = [c.date for c in t.date_columns]
        entities = _entities(t).agg(
            F.count(F.lit(1)).alias("_entities"),
            F.count_distinct(F.struct(keys[0])).alias("geographic_units"),
        )
        some = F.col("_entities") > 0
        parts.append(
            entities.select(
                F.lit(dataset).alias("dataset"),
                (F.col("_entities") * F.lit(len(days))).alias("rows"),
                F.lit(width).cast("int").alias("columns"),
                "geographic_units",
                F.when(some, F.lit(min(days))).alias("first_date"),
                F.when(some, F.lit(max(days))).alias("last_date"),
            )
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


__all__ = [
    "country_confirmed_series",
    "country_deaths_series",
    "state_confirmed_series",
    "state_deaths_series",
    "date_header_map",
    "province_long_cells",
    "county_long_cells",
    "missing_cells_by_date",
    "rollup_totals",
    "one_input_entities",
    "country_missing_counts",
    "dataset_summary",
]


# Reference SQL (DuckDB, wide tables registered as views under their names).
COUNTRY_CONFIRMED_SERIES_SQL = series_sql("global_confirmed", "country_region AS country", "confirmed")
COUNTRY_DEATHS_SERIES_SQL = series_sql("global_deaths", "country_region AS country", "deaths")
STATE_CONFIRMED_SERIES_SQL = series_sql(
    "regional_confirmed", "province_state AS state, country_region AS country", "confirmed"
)
STATE_DEATHS_SERIES_SQL = series_sql(
    "regional_deaths", "province_state AS state, country_region AS country", "deaths", "population"
)

PROVINCE_LONG_CELLS_SQL = """SELECT province_state AS province, country_region AS country, lat, lon AS long,
       strptime(substr(h, 2), '%Y%m%d')::DATE AS date, v AS confirmed
FROM global_confirmed UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE (province_state, country_region, lat, lon))))"""

COUNTY_LONG_CELLS_SQL = """SELECT uid, admin2, province_state AS state, country_region AS country, population,
       strptime(substr(h, 2), '%Y%m%d')::DATE AS date, v AS deaths
FROM regional_deaths UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE (uid, iso2, iso3, code3, fips, admin2,
    province_state, country_region, lat, lon, combined_key, population))))"""

_GLOBAL_IDS_SQL = "province_state, country_region, lat, lon"
_REGIONAL_IDS_SQL = "uid, iso2, iso3, code3, fips, admin2, province_state, country_region, lat, lon, combined_key"


def _missing_sql(table: str, ids: str) -> str:
    return f"""SELECT '{table}' AS table_name, strptime(substr(h, 2), '%Y%m%d')::DATE AS date,
       count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing
FROM {table} UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE ({ids})))) GROUP BY ALL"""


MISSING_CELLS_BY_DATE_SQL = " UNION ALL ".join(
    [
        _missing_sql("global_confirmed", _GLOBAL_IDS_SQL),
        _missing_sql("global_deaths", _GLOBAL_IDS_SQL),
        _missing_sql("regional_confirmed", _REGIONAL_IDS_SQL),
        _missing_sql("regional_deaths", _REGIONAL_IDS_SQL + ", population"),
    ]
)

ONE_INPUT_ENTITIES_SQL = """
SELECT 'Global' AS dataset, country_region AS country, NULL::VARCHAR AS state, 'confirmed' AS found_in
FROM (SELECT DISTINCT country_region FROM global_confirmed EXCEPT SELECT DISTINCT country_region FROM global_deaths)
UNION ALL
SELECT 'Global', country_region, NULL, 'deaths'
FROM (SELECT DISTINCT country_region FROM global_deaths EXCEPT SELECT DISTINCT country_region FROM global_confirmed)
UNION ALL
SELECT 'United States', country_region, province_state, 'confirmed'
FROM (SELECT DISTINCT province_state, country_region FROM regional_confirmed
      EXCEPT SELECT DISTINCT province_state, country_region FROM regional_deaths)
UNION ALL
SELECT 'United States', country_region, province_state, 'deaths'
FROM (SELECT DISTINCT province_state, country_region FROM regional_deaths
      EXCEPT SELECT DISTINCT province_state, country_region FROM regional_confirmed)
"""


def _country_missing_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, country, max(n) AS source_rows, sum(n - present)::BIGINT AS missing_cells,
       count(*) FILTER (WHERE present = 0) AS all_missing_dates
FROM (SELECT country_region AS country, h, count(*) AS n, count(v) AS present
      FROM {table} UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE ({_GLOBAL_IDS_SQL})))) GROUP BY ALL)
GROUP BY country"""


COUNTRY_MISSING_COUNTS_SQL = _country_missing_sql("global_confirmed") + " UNION ALL " + _country_missing_sql("global_deaths")

DATASET_SUMMARY_SQL = f"""
SELECT 'US confirmed cases' AS dataset, count(*) AS rows, 4 AS columns, count(DISTINCT state) AS geographic_units,
       min(date) AS first_date, max(date) AS last_date FROM ({STATE_CONFIRMED_SERIES_SQL})
UNION ALL SELECT 'Global confirmed cases', count(*), 3, count(DISTINCT country), min(date), max(date) FROM ({COUNTRY_CONFIRMED_SERIES_SQL})
UNION ALL SELECT 'US deaths', count(*), 5, count(DISTINCT state), min(date), max(date) FROM ({STATE_DEATHS_SERIES_SQL})
UNION ALL SELECT 'Global deaths', count(*), 3, count(DISTINCT country), min(date), max(date) FROM ({COUNTRY_DEATHS_SERIES_SQL})
"""


def _rollup_totals_sql(table: str, keys: str, ids: str) -> str:
    return f"""SELECT '{table}' AS table_name, coalesce(c.date, s.date) AS date, c.cell_total, s.series_total,
       c.cell_total IS NOT DISTINCT FROM s.series_total AS matches
FROM (SELECT strptime(substr(h, 2), '%Y%m%d')::DATE AS date, coalesce(sum(v), 0)::BIGINT AS cell_total
      FROM {table} UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE ({ids})))) GROUP BY h) c
FULL JOIN (SELECT date, sum(v)::BIGINT AS series_total FROM ({series_sql(table, keys, "v")}) GROUP BY date) s
ON c.date = s.date"""


ROLLUP_TOTALS_SQL = " UNION ALL ".join(
    [
        _rollup_totals_sql("global_confirmed", "country_region", _GLOBAL_IDS_SQL),
        _rollup_totals_sql("global_deaths", "country_region", _GLOBAL_IDS_SQL),
        _rollup_totals_sql("regional_confirmed", "province_state, country_region", _REGIONAL_IDS_SQL),
        _rollup_totals_sql("regional_deaths", "province_state, country_region", _REGIONAL_IDS_SQL + ", population"),
    ]
)

# Headers from the catalog; a date is dYYYYMMDD or month/day/year, where a
# two-digit year from 69 to 99 is 19yy and any other is 20yy.
DATE_HEADER_MAP_SQL = f"""
WITH h AS (
  SELECT table_name, column_name AS header, ordinal_position::INT AS position
  FROM information_schema.columns
  WHERE (table_name IN ('global_confirmed', 'global_deaths')
         AND column_name NOT IN ({", ".join(f"'{c}'" for c in _GLOBAL_IDS_SQL.split(", "))}))
     OR (table_name IN ('regional_confirmed', 'regional_deaths')
         AND column_name NOT IN ({", ".join(f"'{c}'" for c in _REGIONAL_IDS_SQL.split(", "))})
         AND NOT (table_name = 'regional_deaths' AND column_name = 'population'))
), d AS (
  SELECT *, CASE
    WHEN regexp_full_match(header, 'd[0-9]{{8}}') THEN try_strptime(substr(header, 2), '%Y%m%d')::DATE
    WHEN regexp_full_match(header, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})') THEN try_strptime(printf(
      '%04d-%02d-%02d',
      CASE WHEN length(split_part(header, '/', 3)) = 4 THEN split_part(header, '/', 3)::INT
           WHEN split_part(header, '/', 3)::INT >= 69 THEN 1900 + split_part(header, '/', 3)::INT
           ELSE 2000 + split_part(header, '/', 3)::INT END,
      split_part(header, '/', 1)::INT, split_part(header, '/', 2)::INT), '%Y-%m-%d')::DATE
  END AS date FROM h
)
SELECT table_name, header, position, date,
       date IS NOT NULL AND count(*) OVER (PARTITION BY table_name, date) > 1 AS is_duplicate
FROM d"""
