"""How countries report over time: lasting anomalies, gaps, weekly rhythms and changes of cluster."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwatch.functions.measures import MIN_CONFIRMED
from panelwatch.operators.cells import carry_forward, with_changed_cells
from panelwatch.operators.features import FEATURES
from panelwatch.operators.panel import add_daily, sum_or_zero
from panelwatch.operators.quantiles import exact_quantiles, iqr_fence
from panelwatch.operators.ranking import peak_per_group
from panelwatch.plans.exploration import eligible_ratios
from panelwatch.plans.ingest import country_confirmed_series
from panelwatch.plans.inputs import GLOBAL_PANEL_SQL, global_panel_of, materialize, series_sql
from panelwatch.plans.modeling import Z
from panelwatch.sources.wide import WideTable


def weekday_reporting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and weekday (1 = Monday): days, days without change, corrections and the median of daily cases.

    A country that reports once a week has changes on one weekday only, which
    explains daily spikes that are no outbreaks.
    """
    daily = add_daily(country_confirmed_series(spark, data_dir), ["country"], {"confirmed": "daily_cases"})
    weekday = (F.weekday("date") + 1).cast("int").alias("weekday")
    changes = materialize(daily.where("daily_cases is not null").select("country", weekday, "daily_cases"))
    counts = changes.groupBy("country", "weekday").agg(
        F.count("*").alias("days"),
        F.count_if(F.col("daily_cases") == 0).alias("unchanged_days"),
        F.count_if(F.col("daily_cases") < 0).alias("negative_days"),
    )
    medians = exact_quantiles(changes, "daily_cases", [0.5], by=["country", "weekday"], names=["median_daily_cases"])
    return counts.join(medians.drop("n"), ["country", "weekday"])


def large_countries_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries that once had enough cases for the analyses but are missing from them for their values on the last date.

    The last date's values are null where a country has no row on it, or is
    absent from that input.
    """
    large = F.col("confirmed") >= MIN_CONFIRMED
    per = materialize(
        global_panel_of(spark, data_dir)
        .groupBy("country")
        .agg(
            F.max("confirmed").alias("max_confirmed"),
            F.max(F.when(large, F.col("date"))).alias("last_large_date"),
            F.max_by(F.struct("date", "confirmed", "deaths"), "date").alias("_last"),
        )
    )
    on_last = F.col("_last.date") == per.agg(F.max("_last.date")).scalar()
    latest = [F.when(on_last, F.col(f"_last.{m}")).alias(f"latest_{m}") for m in ("confirmed", "deaths")]
    left_out = F.expr(f"latest_confirmed is null or latest_deaths is null or latest_confirmed < {MIN_CONFIRMED}")
    return per.where("last_large_date is not null").select("country", "max_confirmed", "last_large_date", *latest).where(left_out)


def daily_ratios(panel: DataFrame) -> DataFrame:
    """Date, country and death-to-case percentage of every country on the days on which it is eligible."""
    return eligible_ratios(panel).select("date", "country", "death_case_percent")


def daily_fences(panel: DataFrame, ratios: DataFrame) -> DataFrame:
    """One row per date of the panel: eligible countries, quartiles and upper fence of their percentages."""
    fences = iqr_fence(ratios, "death_case_percent", by=["date"]).select("date", "n", "q1", "q3", "upper_limit")
    dates = panel.select("date").distinct().join(fences, "date", "left")
    return dates.select("date", F.coalesce("n", F.lit(0)).alias("eligible"), "q1", "q3", "upper_limit")


def flagged_days(ratios: DataFrame, fences: DataFrame) -> DataFrame:
    """Per country ever eligible: on how many dates it was eligible and above that date's fence, and when."""
    # One row per day of the calendar: small however many countries there are.
    limits = F.broadcast(fences.select("date", "upper_limit"))
    flagged = F.col("death_case_percent") > F.col("upper_limit")
    days = ratios.join(limits, "date").withColumn("_flagged", F.when(flagged, F.col("date")))
    per = days.groupBy("country").agg(
        F.count("*").alias("days_eligible"),
        F.count("_flagged").alias("days_flagged"),
        F.min("_flagged").alias("first_flagged"),
        F.max("_flagged").alias("last_flagged"),
    )
    now = F.col("last_flagged") == fences.agg(F.max("date")).scalar()
    return per.withColumn("flagged_now", F.coalesce(now, F.lit(False)))


def repaired_gaps(confirmed: WideTable) -> DataFrame:
    """Per country, its peak and corrections as reported and with gaps filled, and how many cells were filled.

    As reported, a missing cell counts nothing in its country's total, so the
    total drops on that day and jumps back on the next.
    """
    rows = with_changed_cells(confirmed.with_cells("country_region AS country"), carry_forward, "repaired")
    days = rows.select("country", F.posexplode(F.arrays_zip("cells", "repaired")).alias("_pos", "_day"))
    date = f"element_at({confirmed.dates_sql()}, _pos + 1) AS date"
    cells = days.selectExpr("country", date, "_day.cells AS reported", "_day.repaired AS repaired")
    series = cells.groupBy("country", "date").agg(
        sum_or_zero("reported").alias("reported"),
        sum_or_zero("repaired").alias("repaired"),
        F.count_if(F.col("reported").isNull() & F.col("repaired").isNotNull()).alias("filled"),
    )
    names = "reported", "repaired"
    daily = materialize(add_daily(series, ["country"], {name: f"{name}_peak" for name in names}))
    found = daily.groupBy("country").agg(
        F.sum("filled").alias("filled_cells"), *[F.count_if(F.col(f"{name}_peak") < 0).alias(f"{name}_corrections") for name in names]
    )
    for name in names:
        peak = peak_per_group(daily, ["country"], f"{name}_peak", []).withColumnRenamed("date", f"{name}_peak_date")
        found = found.join(peak, "country", "left")
    return found.select("country", "filled_cells", *[f"{name}_{what}" for name in names for what in ("peak", "peak_date", "corrections")])


def month_end_features(panel: DataFrame) -> DataFrame:
    """The clustering features of each country on the last date of every month, as if the panel ended that day.

    ``panel`` is read twice and should be stored.
    """
    # One row per month of the calendar.
    ends = F.broadcast(panel.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("date")).select("date"))
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = panel.select(
        "country",
        "date",
        "confirmed",
        "deaths",
        F.max("daily_cases").over(so_far).alias("max_daily_cases"),
        F.stddev_samp("daily_cases").over(so_far).alias("sd_daily_cases"),
        F.count(F.when(F.col("daily_cases") < 0, 1)).over(so_far).alias("negative_case_corrections"),
    )
    return eligible_ratios(history.join(ends, "date", "left_semi")).select("date", "country", *FEATURES)


def cluster_history(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Label dated features with a fitted clustering and mark where a country changed cluster.

    A row with a missing feature (a deviation needs two daily values) has no cluster.
    """
    fitted = model.stages[-1]
    labels = [f"{fitted.getOrDefault(fitted.labelPrefix)}{i}" for i in range(1, len(fitted.clusterCentres()) + 1)]
    centre = F.create_map(*[x for label, at in zip(labels, fitted.clusterCentres()) for x in (F.lit(label), F.array(*map(F.lit, at)))])
    gaps = [F.col(Z[f]) - centre[F.col("cluster")][i] for i, f in enumerate(FEATURES)]
    distance = F.sqrt(sum((gap * gap for gap in gaps), F.lit(0.0)))
    found = model.transform(features).withColumn("distance_from_centre", distance)
    found = found.withColumn("cluster", F.when(F.col("distance_from_centre").isNotNull(), F.col("cluster")))
    before = Window.partitionBy("country").orderBy("date")
    changed = F.when(F.row_number().over(before) > 1, ~F.col("cluster").eqNullSafe(F.lag("cluster").over(before)))
    return found.select("date", "country", "death_case_percent", "cluster", "distance_from_centre", changed.alias("changed"))


# Reference SQL (DuckDB) for the queries that the data fix.
WEEKDAY_REPORTING_PROFILE_SQL = f"""
WITH s AS ({series_sql("global_confirmed", "country_region AS country", "confirmed")}),
     d AS (SELECT country, isodow(date)::INT AS weekday, confirmed - lag(confirmed) OVER (PARTITION BY country ORDER BY date) AS n FROM s)
SELECT country, weekday, count(*) AS days, count(*) FILTER (WHERE n = 0) AS unchanged_days,
       count(*) FILTER (WHERE n < 0) AS negative_days, quantile_cont(n::DOUBLE, 0.5) AS median_daily_cases
FROM d WHERE n IS NOT NULL GROUP BY country, weekday
"""

LARGE_COUNTRIES_LEFT_OUT_SQL = f"""
WITH p AS ({GLOBAL_PANEL_SQL}),
     l AS (SELECT country, confirmed, deaths FROM p WHERE date = (SELECT max(date) FROM p))
SELECT p.country, max(p.confirmed) AS max_confirmed, max(p.date) FILTER (WHERE p.confirmed >= 100000) AS last_large_date,
       any_value(l.confirmed) AS latest_confirmed, any_value(l.deaths) AS latest_deaths
FROM p LEFT JOIN l ON p.country = l.country
GROUP BY p.country
HAVING max(p.confirmed) >= 100000
   AND (any_value(l.confirmed) IS NULL OR any_value(l.deaths) IS NULL OR any_value(l.confirmed) < 100000)
"""

RATIO_HISTORY_SQL = f"""
WITH p AS ({GLOBAL_PANEL_SQL}),
     e AS (SELECT country, date, deaths / confirmed * 100 AS pct FROM p WHERE confirmed >= 100000 AND deaths IS NOT NULL),
     f AS (SELECT date, quantile_cont(pct, 0.75) + 1.5 * (quantile_cont(pct, 0.75) - quantile_cont(pct, 0.25)) AS fence FROM e GROUP BY date)
SELECT country, count(*) AS days_eligible, count(*) FILTER (WHERE pct > fence) AS days_flagged,
       min(date) FILTER (WHERE pct > fence) AS first_flagged, max(date) FILTER (WHERE pct > fence) AS last_flagged,
       bool_or(pct > fence AND date = (SELECT max(date) FROM p)) AS flagged_now
FROM e JOIN f USING (date) GROUP BY country
"""

REPAIRED_GAPS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS row_id FROM global_confirmed),
     c AS (SELECT country_region AS country, row_id, strptime(substr(h, 2), '%Y%m%d')::DATE AS date, v
           FROM r UNPIVOT INCLUDE NULLS (v FOR h IN (COLUMNS(* EXCLUDE (province_state, country_region, lat, lon, row_id))))),
     g AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY row_id ORDER BY date) AS w FROM c),
     s AS (SELECT country, date, coalesce(sum(v), 0) AS a, coalesce(sum(w), 0) AS b, count(*) FILTER (WHERE v IS NULL AND w IS NOT NULL) AS n
           FROM g GROUP BY country, date),
     d AS (SELECT country, date, n, a - lag(a) OVER t AS a, b - lag(b) OVER t AS b FROM s WINDOW t AS (PARTITION BY country ORDER BY date))
SELECT country, sum(n)::BIGINT AS filled_cells,
       max(a)::BIGINT AS reported_peak, arg_min(date, (-a, date)) FILTER (WHERE a IS NOT NULL) AS reported_peak_date,
       count(*) FILTER (WHERE a < 0) AS reported_corrections,
       max(b)::BIGINT AS repaired_peak, arg_min(date, (-b, date)) FILTER (WHERE b IS NOT NULL) AS repaired_peak_date,
       count(*) FILTER (WHERE b < 0) AS repaired_corrections
FROM d GROUP BY country
"""
