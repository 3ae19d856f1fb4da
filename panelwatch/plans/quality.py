"""Data-quality summaries of the two panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators.quantiles import exact_quantiles
from panelwatch.plans import ingest
from panelwatch.plans.inputs import GLOBAL_PANEL_SQL, REGIONAL_PANEL_SQL, global_panel_of, materialize, regional_panel_of
from panelwatch.sources.wide import load_tables


def validation_row(panel: DataFrame, dataset: str, unit: str) -> DataFrame:
    """One quality row: distinct units (null counted once), date span, missing measures, negatives."""
    return panel.agg(
        F.lit(dataset).alias("dataset"),
        F.count_distinct(F.struct(unit)).alias("geographic_units"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("confirmed").isNull()).alias("missing_confirmed"),
        F.count_if(F.col("deaths").isNull()).alias("missing_deaths"),
        F.count_if(F.col("daily_cases") < 0).alias("negative_daily_cases"),
        F.count_if(F.col("daily_deaths") < 0).alias("negative_daily_deaths"),
    )


def validation_rows(panel: DataFrame, regional: DataFrame) -> DataFrame:
    """One data-quality row for the global panel and one for the regional panel."""
    return validation_row(panel, "Global", "country").unionByName(validation_row(regional, "United States", "state"))


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data-quality rows of both panels, built from the wide tables."""
    return validation_rows(global_panel_of(spark, data_dir), regional_panel_of(spark, data_dir))


STATISTICS = ("min_value", "q1", "median", "mean", "q3", "max_value")


def column_cells(df: DataFrame) -> DataFrame:
    """One row per cell: ``column_name``, its value ``v`` as a number (dates as day numbers, texts null) and ``missing``."""

    def as_number(name: str, kind: str) -> Column:
        if kind == "string":
            return F.lit(None).cast("double")
        return (F.unix_date(name) if kind == "date" else F.col(name)).cast("double")

    cells = [
        F.struct(F.lit(name).alias("column_name"), as_number(name, kind).alias("v"), F.col(name).isNull().alias("missing"))
        for name, kind in df.dtypes
    ]
    return df.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*")


def column_summary(cells: DataFrame, *keys: str) -> DataFrame:
    """Per column (and further ``keys``): number of rows, minimum, quartiles, mean, maximum and null count."""
    by = [*keys, "column_name"]
    simple = cells.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.min("v").alias("min_value"),
        F.avg("v").alias("mean"),
        F.max("v").alias("max_value"),
        F.count_if("missing").alias("nulls"),
    )
    quartiles = exact_quantiles(cells, "v", [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"])
    return simple.join(quartiles.drop("n"), by, "left").select(*by, "rows", *STATISTICS, "nulls")


def panel_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each column of the global panel (built once, then read by each pass)."""
    panel = materialize(global_panel_of(spark, data_dir))
    return column_summary(column_cells(panel)).drop("rows")


def series_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each column of the four rolled-up series, to spot gaps and implausible values before they are aligned."""
    series = {
        "Global confirmed cases": ingest.country_confirmed_series,
        "Global deaths": ingest.country_deaths_series,
        "US confirmed cases": ingest.state_confirmed_series,
        "US deaths": ingest.state_deaths_series,
    }
    cells = [column_cells(materialize(f(spark, data_dir))).withColumn("dataset", F.lit(name)) for name, f in series.items()]
    return column_summary(reduce(DataFrame.unionByName, cells), "dataset")


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and place: source rows delivered more than once, and what they add to the total on the last date.

    Rows are repeats if all their columns are equal, null equal to null. Only
    places with repeats are listed.
    """
    parts = []
    for table in load_tables(spark, data_dir).values():
        rows = table.with_cells(*table.layout.id_names)
        places = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
        state = F.col("province_state") if table.layout.name.startswith("regional") else F.lit(None).cast("string")
        latest, extra = F.element_at("cells", -1), F.col("_copies") - 1
        found = places.groupBy(F.col("country_region").alias("country"), state.alias("state")).agg(
            F.sum(extra).alias("extra_rows"),
            F.coalesce(F.sum(latest * F.col("_copies")), F.lit(0)).alias("latest_total"),
            F.coalesce(F.sum(latest * extra), F.lit(0)).alias("latest_extra"),
        )
        parts.append(found.where("extra_rows > 0").select(F.lit(table.layout.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the validation rows.
PANEL_VALIDATION_SQL = f"""
SELECT 'Global' AS dataset, count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS geographic_units,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE confirmed IS NULL) AS missing_confirmed, count(*) FILTER (WHERE deaths IS NULL) AS missing_deaths,
       count(*) FILTER (WHERE daily_cases < 0) AS negative_daily_cases, count(*) FILTER (WHERE daily_deaths < 0) AS negative_daily_deaths
FROM ({GLOBAL_PANEL_SQL})
UNION ALL
SELECT 'United States', count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END),
       min(date), max(date),
       count(*) FILTER (WHERE confirmed IS NULL), count(*) FILTER (WHERE deaths IS NULL),
       count(*) FILTER (WHERE daily_cases < 0), count(*) FILTER (WHERE daily_deaths < 0)
FROM ({REGIONAL_PANEL_SQL})
"""


# Reference SQL (DuckDB) for the column summary of the global panel; dates count as days since 1970-01-01.
PANEL_COLUMN_SUMMARY_SQL = f"""
WITH p AS ({GLOBAL_PANEL_SQL}),
s AS (SELECT 'confirmed' AS column_name, confirmed::DOUBLE AS v FROM p
      UNION ALL SELECT 'deaths', deaths::DOUBLE FROM p
      UNION ALL SELECT 'daily_cases', daily_cases::DOUBLE FROM p
      UNION ALL SELECT 'daily_deaths', daily_deaths::DOUBLE FROM p
      UNION ALL SELECT 'date', (date - DATE '1970-01-01')::DOUBLE FROM p)
SELECT column_name, min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max_value, count(*) - count(v) AS nulls
FROM s GROUP BY column_name
UNION ALL
SELECT 'country', NULL, NULL, NULL, NULL, NULL, NULL, count(*) - count(country) FROM p"""
