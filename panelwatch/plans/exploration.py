"""Rule-based detection: rankings, death-to-case ratio fences and per-capita spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.functions.measures import MIN_CONFIRMED, MIN_POPULATION, per_capita, percent, ratio
from panelwatch.operators.quantiles import approx_fence, attach, flag_above_fence, iqr_fence
from panelwatch.operators.ranking import peak_per_group, rows_of_top_groups, top_groups_by_peak, top_k
from panelwatch.plans.inputs import (
    GLOBAL_PANEL_SQL,
    REGIONAL_PANEL_SQL,
    global_latest,
    global_panel_of,
    materialize,
    regional_inputs,
    regional_latest,
    regional_panel_of,
    tables,
)

TOP_ROWS = 10
TOP_ENTITIES = 4


# Daily rankings over the global panel.


def largest_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest one-day increases in confirmed cases; a country may repeat."""
    panel = global_panel_of(spark, data_dir)
    return top_k(panel, "daily_cases", TOP_ROWS, ties=["country", "date"]).select("country", "date", "daily_cases")


def largest_death_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest one-day increases in deaths."""
    panel = global_panel_of(spark, data_dir)
    return top_k(panel, "daily_deaths", TOP_ROWS, ties=["country", "date"]).select("country", "date", "daily_deaths")


def largest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most negative one-day changes in confirmed cases."""
    panel = global_panel_of(spark, data_dir).where(F.col("daily_cases") < 0)
    return top_k(panel, "daily_cases", TOP_ROWS, ties=["country", "date"], descending=False).select(
        "country", "date", "daily_cases"
    )


def state_largest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most negative one-day changes in state confirmed cases."""
    panel = regional_panel_of(spark, data_dir).where(F.col("daily_cases") < 0)
    return top_k(panel, "daily_cases", TOP_ROWS, ties=["state", "country", "date"], descending=False).select(
        "state", "country", "date", "daily_cases"
    )


def tagged_daily_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and regional daily values stacked by column name, tagged by dataset."""
    g = global_panel_of(spark, data_dir).select(
        F.lit("Global").alias("dataset"),
        "country",
        F.lit(None).cast("string").alias("state"),
        "date",
        "daily_cases",
        "daily_deaths",
    )
    r = regional_panel_of(spark, data_dir).select(
        F.lit("United States").alias("dataset"), "country", "state", "date", "daily_cases", "daily_deaths"
    )
    return g.unionByName(r)


def top_peak_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four countries with the highest single-day increase in confirmed cases."""
    panel = global_panel_of(spark, data_dir)
    return top_groups_by_peak(panel, "country", "daily_cases", TOP_ENTITIES, "max_daily_cases")


def top_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole daily history of the four countries with the highest single-day increase."""
    return rows_of_top_groups(global_panel_of(spark, data_dir), "country", "daily_cases", TOP_ENTITIES)


def country_peak_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the day and size of its largest one-day increase (earliest on ties)."""
    panel = global_panel_of(spark, data_dir)
    return peak_per_group(panel, ["country"], "daily_cases", ["confirmed"]).select(
        "country", "date", "daily_cases", "confirmed"
    )


def country_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, days with a downward correction in cases and in deaths."""
    panel = global_panel_of(spark, data_dir)
    return panel.groupBy("country").agg(
        F.count_if(F.col("daily_cases") < 0).alias("negative_case_corrections"),
        F.count_if(F.col("daily_deaths") < 0).alias("negative_death_corrections"),
    )


def state_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, days with a downward correction in cases and in deaths."""
    panel = regional_panel_of(spark, data_dir)
    return panel.groupBy("state", "country").agg(
        F.count_if(F.col("daily_cases") < 0).alias("negative_daily_cases"),
        F.count_if(F.col("daily_deaths") < 0).alias("negative_daily_deaths"),
    )


# Death-to-case ratios on the last date.


def latest_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global panel rows on the panel's last date."""
    return global_latest(spark, data_dir)


def latest_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative confirmed and deaths of every country on the panel's last date."""
    return global_latest(spark, data_dir).select("country", "confirmed", "deaths")


def eligible_ratios(latest: DataFrame, min_confirmed: int = MIN_CONFIRMED) -> DataFrame:
    """Rows with both measures and at least ``min_confirmed`` cases, with ratio and percent."""
    kept = latest.where(
        F.col("confirmed").isNotNull() & F.col("deaths").isNotNull() & (F.col("confirmed") >= min_confirmed)
    )
    return kept.withColumn("death_case_ratio", ratio("deaths", "confirmed")).withColumn(
        "death_case_percent", F.col("death_case_ratio") * F.lit(100.0)
    )


def latest_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death-to-case ratio on the last date for countries with complete data and >= 100,000 cases."""
    return eligible_ratios(global_latest(spark, data_dir))


def top_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten eligible countries with the highest latest death-to-case percentage."""
    eligible = eligible_ratios(global_latest(spark, data_dir))
    return top_k(eligible, "death_case_percent", TOP_ROWS, ties=["country"]).select(
        "country", "confirmed", "deaths", "death_case_percent"
    )


def ratio_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible country with the upper 1.5 IQR fence of percentages and its flag."""
    eligible = materialize(eligible_ratios(global_latest(spark, data_dir)))
    flagged = flag_above_fence(eligible, "death_case_percent", limit="upper_ratio_limit")
    return flagged.select("country", "confirmed", "deaths", "death_case_percent", "upper_ratio_limit", "is_anomaly")


def ratio_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible countries strictly above the upper fence, highest first."""
    return (
        ratio_flags(spark, data_dir)
        .where("is_anomaly")
        .select("country", "confirmed", "deaths", "death_case_percent")
        .orderBy(F.desc("death_case_percent"), "country")
    )


def ratio_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR, upper fence and number flagged, over eligible countries, as one row."""
    eligible = materialize(eligible_ratios(global_latest(spark, data_dir)))
    fence = iqr_fence(eligible, "death_case_percent")
    flagged = attach(eligible, fence.select("upper_limit")).agg(
        F.count_if(F.col("death_case_percent") > F.col("upper_limit")).alias("flagged")
    )
    return attach(fence, flagged).select(
        F.col("n").alias("eligible"), "q1", "q3", "iqr", "upper_limit", "flagged"
    )


def approx_ratio_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based ratio fence for very large entity sets, with its flags."""
    eligible = materialize(eligible_ratios(global_latest(spark, data_dir)))
    fence = approx_fence(eligible, "death_case_percent")
    return attach(eligible, fence).select(
        "country",
        "death_case_percent",
        "q1",
        "q3",
        "upper_limit",
        (F.col("death_case_percent") > F.col("upper_limit")).alias("is_anomaly"),
    )


def regional_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's confirmed, deaths, population and death percentage on the last date."""
    latest = regional_latest(spark, data_dir)
    return latest.select(
        "state", "country", "confirmed", "deaths", "population", percent("deaths", "confirmed").alias("death_case_percent")
    )


def state_ratio_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratio fence applied to states on the regional panel's last date."""
    eligible = materialize(eligible_ratios(regional_latest(spark, data_dir)))
    flagged = flag_above_fence(eligible, "death_case_percent", limit="upper_ratio_limit")
    return flagged.select(
        "state", "country", "confirmed", "deaths", "death_case_percent", "upper_ratio_limit", "is_anomaly"
    )


# Per-capita spikes on the regional panel.


def state_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (state, population) pairs of the regional panel.

    Population is constant over a state's dates, so the pairs come from the
    id columns alone: summed over the state's deaths rows, null for a state
    found only in the confirmed table.
    """
    conf, deaths = regional_inputs(spark, data_dir)
    keys = [F.col("province_state").alias("state"), F.col("country_region").alias("country")]
    from_deaths = deaths.df.select(*keys, "population").groupBy("state", "country").agg(
        F.coalesce(F.sum("population"), F.lit(0).cast("bigint")).alias("population")
    )
    only_confirmed = conf.df.select(*keys).distinct().join(from_deaths, ["state", "country"], "left_anti")
    pairs = from_deaths.unionByName(only_confirmed.withColumn("population", F.lit(None).cast("bigint")))
    # One row per state: a small result, listed largest first.
    return pairs.select("state", "population").distinct().orderBy(F.desc_nulls_last("population"), "state")


def daily_rates(panel: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """Rows of states with at least ``min_population`` residents, with daily cases per 100,000."""
    return panel.where(F.col("population") >= min_population).withColumn(
        "daily_cases_per_100k", per_capita("daily_cases", "population")
    )


def state_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional panel rows with population >= 500,000 and daily cases per 100,000."""
    return daily_rates(regional_panel_of(spark, data_dir))


def top_peak_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four state names with the highest single-day rate, across countries."""
    rates = daily_rates(regional_panel_of(spark, data_dir))
    return top_groups_by_peak(rates, "state", "daily_cases_per_100k", TOP_ENTITIES, "max_daily_cases_per_100k")


def top_state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole daily history, with rates, of the four states with the highest per-capita spike."""
    rates = daily_rates(regional_panel_of(spark, data_dir))
    return rows_of_top_groups(rates, "state", "daily_cases_per_100k", TOP_ENTITIES)


def top_spikes(rates: DataFrame, k: int = TOP_ENTITIES) -> DataFrame:
    """For each of the k state names with the highest peak rate, the row of the day and country where it peaked."""
    peaks = peak_per_group(rates, ["state"], "daily_cases_per_100k", ["country", "daily_cases"], then=["country"])
    return top_k(peaks, "daily_cases_per_100k", k, ties=["state"])


def state_spikes(rates: DataFrame, k: int = TOP_ENTITIES) -> DataFrame:
    """The day each of the k highest-spiking states peaked."""
    return top_spikes(rates, k).select("state", "date", "daily_cases", "daily_cases_per_100k")


def state_spike_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day each of the four highest-spiking states peaked."""
    return state_spikes(daily_rates(regional_panel_of(spark, data_dir)))


def state_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and country of >= 500,000 people: its peak daily rate and the day (earliest on ties)."""
    rates = daily_rates(regional_panel_of(spark, data_dir))
    return peak_per_group(
        rates, ["state", "country"], "daily_cases_per_100k", ["population", "daily_cases"]
    ).select("state", "country", "date", "population", "daily_cases", "daily_cases_per_100k")


# County rows, one per uid.


def _county_cells(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """One row per distinct uid with its cells as an array; identical copies count once.

    The copies are identical in every column, so keeping any one per uid is
    exact; the shuffle carries one packed array per source row.
    """
    (t,) = tables(spark, data_dir, name)
    packed = t.with_cells("uid", *columns)
    return packed.dropDuplicates(["uid"]), t


def county_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new confirmed cases per county and date."""
    rows, t = _county_cells(spark, data_dir, "regional_confirmed", "province_state AS state", "country_region AS country")
    daily = rows.withColumn("daily", F.transform("cells", lambda x, i: x - F.get(F.col("cells"), i - 1)))
    exploded = daily.select("uid", "state", "country", F.posexplode(F.arrays_zip("cells", "daily")).alias("_pos", "_z"))
    return exploded.selectExpr(
        "uid", "state", "country", f"element_at({t.dates_sql()}, _pos + 1) AS date", "_z.cells AS confirmed", "_z.daily AS daily_cases"
    )


def county_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: days on which cumulative cases fell, and the largest fall.

    Computed on each packed row before removing copies, so the only shuffle
    carries a few numbers per source row.
    """
    (t,) = tables(spark, data_dir, "regional_confirmed")
    packed = t.with_cells("uid", "province_state AS state", "country_region AS country")
    drops = packed.select(
        "uid",
        "state",
        "country",
        F.filter(
            F.transform("cells", lambda x, i: x - F.get(F.col("cells"), i - 1)), lambda d: d < 0
        ).alias("_neg"),
    )
    per_row = drops.select(
        "uid",
        "state",
        "country",
        F.size("_neg").cast("bigint").alias("negative_days"),
        (-F.array_min("_neg")).alias("largest_drop"),
    )
    return per_row.dropDuplicates(["uid"])


def county_peak_rates(spark: SparkSession, data_dir: str, k: int = TOP_ROWS) -> DataFrame:
    """The ten county-days with the highest new deaths per 100,000 among counties of >= 500,000.

    Each packed row first keeps its own k best days (ordered by rate, then
    date), so only k candidates per county reach the shuffle that removes
    copies; the global top k is among them.
    """
    (t,) = tables(spark, data_dir, "regional_deaths")
    packed = t.with_cells("uid", "combined_key", "population").where(F.col("population") >= MIN_POPULATION)
    dates = F.expr(t.dates_sql())
    days = packed.select(
        "uid",
        "combined_key",
        "population",
        F.transform(
            "cells",
            lambda x, i: F.struct(
                (-per_capita(x - F.get(F.col("cells"), i - 1), F.col("population"))).alias("neg_rate"),
                F.element_at(dates, i + 1).alias("date"),
                (x - F.get(F.col("cells"), i - 1)).alias("daily_deaths"),
            ),
        ).alias("_days"),
    )
    best = days.select(
        "uid",
        "combined_key",
        "population",
        F.slice(F.array_sort(F.filter("_days", lambda d: d["neg_rate"].isNotNull())), 1, k).alias("_best"),
    )
    candidates = best.select("uid", "combined_key", "population", F.explode("_best").alias("_d")).select(
        "uid",
        "combined_key",
        F.col("_d.date").alias("date"),
        "population",
        F.col("_d.daily_deaths").alias("daily_deaths"),
        (-F.col("_d.neg_rate")).alias("daily_deaths_per_100k"),
    )
    distinct = candidates.dropDuplicates(["uid", "date"])
    return top_k(distinct, "daily_deaths_per_100k", k, ties=["uid", "date"])


# Reference SQL (DuckDB, with the wide tables registered as views under their
# names) for the queries above whose results are fixed by the data.

_G = f"({GLOBAL_PANEL_SQL})"
_R = f"({REGIONAL_PANEL_SQL})"
_G_ELIGIBLE = f"""(SELECT *, deaths / confirmed AS death_case_ratio, deaths / confirmed * 100 AS death_case_percent
    FROM {_G} WHERE date = (SELECT max(date) FROM {_G})
      AND confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 100000)"""
_R_ELIGIBLE = f"""(SELECT *, deaths / confirmed * 100 AS death_case_percent
    FROM {_R} WHERE date = (SELECT max(date) FROM {_R})
      AND confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 100000)"""
_RATES = f"(SELECT *, daily_cases / population * 100000 AS daily_cases_per_100k FROM {_R} WHERE population >= 500000)"

LARGEST_INCREASES_SQL = f"""SELECT country, date, daily_cases FROM {_G}
WHERE daily_cases IS NOT NULL ORDER BY daily_cases DESC, country, date LIMIT 10"""

LARGEST_DEATH_INCREASES_SQL = f"""SELECT country, date, daily_deaths FROM {_G}
WHERE daily_deaths IS NOT NULL ORDER BY daily_deaths DESC, country, date LIMIT 10"""

LARGEST_CORRECTIONS_SQL = f"""SELECT country, date, daily_cases FROM {_G}
WHERE daily_cases < 0 ORDER BY daily_cases, country, date LIMIT 10"""

STATE_LARGEST_CORRECTIONS_SQL = f"""SELECT state, country, date, daily_cases FROM {_R}
WHERE daily_cases < 0 ORDER BY daily_cases, state, country, date LIMIT 10"""

TAGGED_DAILY_UNION_SQL = f"""SELECT 'Global' AS dataset, country, NULL::VARCHAR AS state, date, daily_cases, daily_deaths FROM {_G}
UNION ALL SELECT 'United States', country, state, date, daily_cases, daily_deaths FROM {_R}"""

TOP_PEAK_COUNTRIES_SQL = f"""SELECT country, max(daily_cases) AS max_daily_cases FROM {_G}
GROUP BY country ORDER BY max_daily_cases DESC NULLS LAST, country LIMIT 4"""

TOP_COUNTRY_SERIES_SQL = f"""SELECT * FROM {_G} WHERE country IN (SELECT country FROM ({TOP_PEAK_COUNTRIES_SQL}))"""

COUNTRY_PEAK_DATES_SQL = f"""SELECT country, arg_min(date, (-daily_cases, date)) AS date, max(daily_cases) AS daily_cases,
       arg_min(confirmed, (-daily_cases, date)) AS confirmed
FROM {_G} WHERE daily_cases IS NOT NULL GROUP BY country"""

COUNTRY_NEGATIVE_COUNTS_SQL = f"""SELECT country,
       count(*) FILTER (WHERE daily_cases < 0) AS negative_case_corrections,
       count(*) FILTER (WHERE daily_deaths < 0) AS negative_death_corrections
FROM {_G} GROUP BY country"""

STATE_NEGATIVE_COUNTS_SQL = f"""SELECT state, country,
       count(*) FILTER (WHERE daily_cases < 0) AS negative_daily_cases,
       count(*) FILTER (WHERE daily_deaths < 0) AS negative_daily_deaths
FROM {_R} GROUP BY state, country"""

LATEST_COUNTRY_ROWS_SQL = f"""SELECT * FROM {_G} WHERE date = (SELECT max(date) FROM {_G})"""

LATEST_COUNTRY_TOTALS_SQL = f"""SELECT country, confirmed, deaths FROM ({LATEST_COUNTRY_ROWS_SQL})"""

LATEST_RATIOS_SQL = f"SELECT * FROM {_G_ELIGIBLE}"

TOP_RATIOS_SQL = f"""SELECT country, confirmed, deaths, death_case_percent FROM {_G_ELIGIBLE}
ORDER BY death_case_percent DESC, country LIMIT 10"""

_G_FENCE = f"""(SELECT count(*) AS eligible,
        quantile_cont(death_case_percent, 0.25) AS q1, quantile_cont(death_case_percent, 0.75) AS q3
    FROM {_G_ELIGIBLE})"""

RATIO_FLAGS_SQL = f"""SELECT country, confirmed, deaths, death_case_percent,
       q3 + 1.5 * (q3 - q1) AS upper_ratio_limit, death_case_percent > q3 + 1.5 * (q3 - q1) AS is_anomaly
FROM {_G_ELIGIBLE}, {_G_FENCE}"""

RATIO_ANOMALIES_SQL = f"""SELECT country, confirmed, deaths, death_case_percent FROM ({RATIO_FLAGS_SQL}) WHERE is_anomaly"""

RATIO_FENCE_SQL = f"""SELECT eligible, q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper_limit,
       (SELECT count(*) FROM ({RATIO_FLAGS_SQL}) WHERE is_anomaly) AS flagged
FROM {_G_FENCE}"""

REGIONAL_LATEST_TOTALS_SQL = f"""SELECT state, country, confirmed, deaths, population,
       CASE WHEN confirmed <> 0 THEN deaths / confirmed * 100 END AS death_case_percent
FROM {_R} WHERE date = (SELECT max(date) FROM {_R})"""

STATE_RATIO_FLAGS_SQL = f"""SELECT state, country, confirmed, deaths, death_case_percent,
       q3 + 1.5 * (q3 - q1) AS upper_ratio_limit, death_case_percent > q3 + 1.5 * (q3 - q1) AS is_anomaly
FROM {_R_ELIGIBLE}, (SELECT quantile_cont(death_case_percent, 0.25) AS q1,
                            quantile_cont(death_case_percent, 0.75) AS q3 FROM {_R_ELIGIBLE})"""

STATE_POPULATIONS_SQL = f"SELECT DISTINCT state, population FROM {_R}"

STATE_DAILY_RATES_SQL = f"SELECT * FROM {_RATES}"

TOP_PEAK_STATES_SQL = f"""SELECT state, max(daily_cases_per_100k) AS max_daily_cases_per_100k FROM {_RATES}
GROUP BY state ORDER BY max_daily_cases_per_100k DESC NULLS LAST, state LIMIT 4"""

TOP_STATE_SERIES_SQL = f"""SELECT * FROM {_RATES} WHERE state IN (SELECT state FROM ({TOP_PEAK_STATES_SQL}))"""

STATE_PEAK_RATES_SQL = f"""SELECT state, country,
       arg_min(date, (-daily_cases_per_100k, date)) AS date, any_value(population) AS population,
       arg_min(daily_cases, (-daily_cases_per_100k, date)) AS daily_cases,
       max(daily_cases_per_100k) AS daily_cases_per_100k
FROM {_RATES} WHERE daily_cases_per_100k IS NOT NULL GROUP BY state, country"""

STATE_SPIKE_DATES_SQL = f"""SELECT state,
       arg_min(date, (-daily_cases_per_100k, date, country)) AS date,
       arg_min(daily_cases, (-daily_cases_per_100k, date, country)) AS daily_cases,
       max(daily_cases_per_100k) AS daily_cases_per_100k
FROM ({TOP_STATE_SERIES_SQL}) WHERE daily_cases_per_100k IS NOT NULL GROUP BY state"""

_COUNTY_CELLS = """(SELECT uid, province_state AS state, country_region AS country,
        strptime(substr(h, 2), '%Y%m%d')::DATE AS date, v AS confirmed
    FROM (SELECT DISTINCT ON (uid) * FROM regional_confirmed)
    UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE (uid, iso2, iso3, code3, fips, admin2,
        province_state, country_region, lat, lon, combined_key)))))"""

COUNTY_DAILY_CASES_SQL = f"""SELECT uid, state, country, date, confirmed,
       confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS daily_cases
FROM {_COUNTY_CELLS}"""

COUNTY_NEGATIVE_COUNTS_SQL = f"""SELECT uid, any_value(state) AS state, any_value(country) AS country,
       count(*) FILTER (WHERE daily_cases < 0) AS negative_days,
       -min(daily_cases) FILTER (WHERE daily_cases < 0) AS largest_drop
FROM ({COUNTY_DAILY_CASES_SQL}) GROUP BY uid"""

COUNTY_PEAK_RATES_SQL = """WITH d AS (
    SELECT uid, combined_key, population, strptime(substr(h, 2), '%Y%m%d')::DATE AS date, v
    FROM (SELECT DISTINCT ON (uid) * FROM regional_deaths WHERE population >= 500000)
    UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE (uid, iso2, iso3, code3, fips, admin2,
        province_state, country_region, lat, lon, combined_key, population))))),
r AS (SELECT uid, combined_key, date, population,
             v - lag(v) OVER (PARTITION BY uid ORDER BY date) AS daily_deaths FROM d)
SELECT uid, combined_key, date, population, daily_deaths, daily_deaths / population * 100000 AS daily_deaths_per_100k
FROM r WHERE daily_deaths IS NOT NULL ORDER BY daily_deaths_per_100k DESC, uid, date LIMIT 10"""
