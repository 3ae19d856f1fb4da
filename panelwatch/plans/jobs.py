"""Batch jobs that store their results as tables.

Each job writes Parquet tables (and, for clustering, the fitted pipeline)
under ``out_dir``, replacing an earlier run, and returns its headline table
read back from storage. Intermediate results that later steps reuse are
written first and read back, which cuts the lineage: a lost executor then
costs a re-read, not a rebuild from the wide inputs. ``out_dir`` defaults to
the folder ``panelwatch`` in ``spark.checkpoint.dir``, the same for every session.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators.cells import RepairedTable, changed
from panelwatch.operators.features import entity_features
from panelwatch.operators.panel import global_panel, latest_rows, regional_panel
from panelwatch.operators.quantiles import flag_above_fence
from panelwatch.operators.ranking import rows_of_top_groups, top_k
from panelwatch.plans import courses, exploration, history, ingest, modeling, quality
from panelwatch.plans.inputs import global_inputs, global_panel_of, materialize, regional_inputs
from panelwatch.session import output_dir, shared_dir
from panelwatch.sources.published import store_published, write_published
from panelwatch.sources.wide import load_tables


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or output_dir(spark)).rstrip("/")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing it, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def global_panel_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the per-country daily panel from the wide tables and store it as ``global_panel``.

    Reading validates every date header (a non-date or repeated date fails
    the job before any data is read).
    """
    c, d = global_inputs(spark, data_dir)
    return write_table(global_panel(c, d), f"{_out(spark, out_dir)}/global_panel")


def regional_panel_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the per-state daily panel with population and store it as ``regional_panel``."""
    c, d = regional_inputs(spark, data_dir)
    return write_table(regional_panel(c, d), f"{_out(spark, out_dir)}/regional_panel")


def ratio_outlier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag countries above the upper IQR fence of latest death-to-case percentages.

    Stores ``ratio_flags`` (every eligible country with fence and flag),
    ``top_ratios`` (the ten highest) and ``ratio_anomalies`` (the flagged).
    """
    out = _out(spark, out_dir)
    flags = write_table(exploration.ratio_flags(spark, data_dir), f"{out}/ratio_flags")
    write_table(
        top_k(flags, "death_case_percent", exploration.TOP_ROWS, ties=["country"]).select(
            "country", "confirmed", "deaths", "death_case_percent"
        ),
        f"{out}/top_ratios",
    )
    write_table(
        flags.where("is_anomaly").select("country", "confirmed", "deaths", "death_case_percent"),
        f"{out}/ratio_anomalies",
    )
    return flags


def state_spike_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the four states with the highest daily cases per 100,000 and the day each peaked.

    Stores ``state_daily_rates`` (the per-capita panel) and
    ``top_state_series`` (every row of the four states); returns the peaks.
    """
    out = _out(spark, out_dir)
    c, d = regional_inputs(spark, data_dir)
    rates = write_table(exploration.daily_rates(regional_panel(c, d)), f"{out}/state_daily_rates")
    top = rows_of_top_groups(rates, "state", "daily_cases_per_100k", exploration.TOP_ENTITIES)
    return exploration.state_spikes(write_table(top, f"{out}/top_state_series"))


def cluster_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the k = 4 clustering and label every eligible country with its cluster.

    Saves the fitted pipeline (ln(x + 1), z-scoring and k-means) under
    ``assignment_model``, so that new rows of raw features can be labelled with
    ``PipelineModel.load(...).transform(...)`` without refitting; returns the
    countries' raw features and cluster labels.
    """
    clustering = modeling.Clustering(spark, data_dir)
    clustering.model.write().overwrite().save(f"{_out(spark, out_dir)}/assignment_model")
    return clustering.assignments()


def cluster_outlier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster eligible countries with k = 4 and flag Cluster_1 members far from its centre.

    Stores ``elbow`` (best cost for each k from 2 to 8, null where there are
    fewer distinct points than k), the fitted pipeline under ``outlier_model``, and ``cluster_profiles``, ``cluster_centres`` and
    ``centre_distances``; returns Cluster_1's members with their flags.
    """
    out = _out(spark, out_dir)
    clustering = modeling.Clustering(spark, data_dir, sweep=modeling.SWEEP)
    write_table(clustering.elbow(spark), f"{out}/elbow")
    clustering.model.write().overwrite().save(f"{out}/outlier_model")
    write_table(clustering.profiles(), f"{out}/cluster_profiles")
    write_table(clustering.centres(), f"{out}/cluster_centres")
    write_table(clustering.distances().select("country", "cluster", "distance_from_centre"), f"{out}/centre_distances")
    return write_table(clustering.target_flags(), f"{out}/cluster_1_distance_flags")


def gap_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing cells with the last reported count and show which peaks and corrections were only gaps.

    Stores the panel built from the repaired tables as ``repaired_global_panel``.
    """
    tables = global_inputs(spark, data_dir)
    repaired = global_panel(*[changed(RepairedTable, t) for t in tables])
    write_table(repaired, f"{_out(spark, out_dir)}/repaired_global_panel")
    return history.repaired_gaps(tables[0])


def clean_panel_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store new cases and deaths per day and week of every country and state as ``clean_panel``.

    Gaps, one-day spikes and corrections are taken out of every source row
    first, so that nothing is negative.
    """
    countries = courses.clean_counts(*global_inputs(spark, data_dir), "Global")
    states = courses.clean_counts(*regional_inputs(spark, data_dir), "United States")
    return write_table(countries.unionByName(states), f"{_out(spark, out_dir)}/clean_panel")


def death_delay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """By how many days deaths follow cases in each country, and who lost unusually many of those cases in a quarter.

    Covers the countries of the latest ratios. Stores ``death_delays``: each country's delay and its rank correlation.
    """
    weeks = courses.clean_counts(*global_inputs(spark, data_dir), "Global")
    chosen = weeks.join(exploration.latest_ratios(spark, data_dir).select("country"), "country", "left_semi")
    quarters = materialize(courses.delayed_deaths(chosen))
    write_table(quarters.select("country", "delay_days", "correlation").distinct(), f"{_out(spark, out_dir)}/death_delays")
    flagged = flag_above_fence(quarters, "death_case_percent", by=["quarter_start"], flag="above_fence")
    columns = "country", "quarter_start", "delay_days", "cases", "deaths", "death_case_percent"
    return flagged.select(*columns, F.coalesce("above_fence", F.lit(False)).alias("above_fence"))


def ratio_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the death-ratio fence on every date, to tell lasting anomalies from one-day reporting faults.

    Stores ``daily_ratio_fences``: per date the eligible countries, quartiles and fence.
    """
    panel = materialize(global_panel_of(spark, data_dir))
    ratios = materialize(history.daily_ratios(panel))
    fences = write_table(history.daily_fences(panel, ratios), f"{_out(spark, out_dir)}/daily_ratio_fences")
    return history.flagged_days(ratios, fences)


def cluster_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every month end with the clustering of the latest data, to show when countries changed cluster.

    Saves the fitted pipeline under ``history_model``; all dates are labelled with the saved one.
    """
    panel = materialize(global_panel_of(spark, data_dir))
    path = f"{_out(spark, out_dir)}/history_model"
    modeling.Clustering(spark, data_dir, features=entity_features(panel)).model.write().overwrite().save(path)
    return history.cluster_history(history.month_end_features(panel), PipelineModel.load(path))


def report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the three questions of the analysis in one run: unusual death ratios, state spikes, countries far from their cluster.

    Stores both panels, ``dataset_summary``, ``panel_validation``,
    ``top_ratios``, ``elbow``, ``cluster_profiles`` and the ``findings``, which
    it returns: one row per finding, with the ``method`` that made it.
    """
    out = _out(spark, out_dir)
    panel, regional = global_panel_build(spark, data_dir, out), regional_panel_build(spark, data_dir, out)
    write_table(ingest.dataset_summary(spark, data_dir), f"{out}/dataset_summary")
    write_table(quality.validation_rows(panel, regional), f"{out}/panel_validation")

    ratios = materialize(exploration.eligible_ratios(latest_rows(panel)))
    top = top_k(ratios, "death_case_percent", exploration.TOP_ROWS, ties=["country"])
    write_table(top.select("country", "confirmed", "deaths", "death_case_percent"), f"{out}/top_ratios")
    clustering = modeling.Clustering(spark, data_dir, sweep=modeling.SWEEP, features=entity_features(panel))
    write_table(clustering.elbow(spark), f"{out}/elbow")
    write_table(clustering.profiles(), f"{out}/cluster_profiles")

    last = panel.agg(F.max("date")).scalar()
    found = {
        "ratio": flag_above_fence(ratios, "death_case_percent").where("is_anomaly").withColumn("date", last),
        "spike": exploration.top_spikes(exploration.daily_rates(regional)),
        "distance": clustering.target_flags().where("potential_anomaly").withColumn("date", last),
    }
    columns = {
        "country": "string", "state": "string", "date": "date",
        "death_case_percent": "double", "daily_cases_per_100k": "double", "distance_from_centre": "double",
    }
    findings = None
    for method, rows in found.items():
        filled = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        part = rows.select(F.lit(method).alias("method"), *filled)
        findings = part if findings is None else findings.unionByName(part)
    return write_table(findings, f"{out}/findings")


def csv_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The findings of :func:`report_job` from the four published CSV files, which are written first."""
    folder = f"{shared_dir(spark)}/published-{uuid.uuid4().hex}"
    write_published(load_tables(spark, data_dir), f"{folder}/csv")
    store_published(spark, f"{folder}/csv", f"{folder}/typed")
    return report_job(spark, f"{folder}/typed", out_dir)
