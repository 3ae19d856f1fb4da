"""Queries on the stored test tables: reference SQL, laws and plan shape."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from panelwatch.plans import exploration, history, ingest, jobs, modeling, quality
from panelwatch.plans.inputs import GLOBAL_PANEL_SQL, REGIONAL_PANEL_SQL, global_panel_of, regional_panel_of

TABLES = ("global_confirmed", "global_deaths", "regional_confirmed", "regional_deaths")

CHECKED = [
    (ingest.country_confirmed_series, ingest.COUNTRY_CONFIRMED_SERIES_SQL),
    (ingest.state_deaths_series, ingest.STATE_DEATHS_SERIES_SQL),
    (global_panel_of, GLOBAL_PANEL_SQL),
    (regional_panel_of, REGIONAL_PANEL_SQL),
    (ingest.dataset_summary, ingest.DATASET_SUMMARY_SQL),
    (ingest.rollup_totals, ingest.ROLLUP_TOTALS_SQL),
    (ingest.date_header_map, ingest.DATE_HEADER_MAP_SQL),
    (quality.panel_column_summary, quality.PANEL_COLUMN_SUMMARY_SQL),
    (ingest.missing_cells_by_date, ingest.MISSING_CELLS_BY_DATE_SQL),
    (ingest.one_input_entities, ingest.ONE_INPUT_ENTITIES_SQL),
    (ingest.country_missing_counts, ingest.COUNTRY_MISSING_COUNTS_SQL),
    (quality.panel_validation, quality.PANEL_VALIDATION_SQL),
    (exploration.largest_increases, exploration.LARGEST_INCREASES_SQL),
    (exploration.largest_corrections, exploration.LARGEST_CORRECTIONS_SQL),
    (exploration.state_largest_corrections, exploration.STATE_LARGEST_CORRECTIONS_SQL),
    (exploration.top_country_series, exploration.TOP_COUNTRY_SERIES_SQL),
    (exploration.country_peak_dates, exploration.COUNTRY_PEAK_DATES_SQL),
    (exploration.latest_country_rows, exploration.LATEST_COUNTRY_ROWS_SQL),
    (exploration.ratio_flags, exploration.RATIO_FLAGS_SQL),
    (exploration.ratio_fence, exploration.RATIO_FENCE_SQL),
    (exploration.regional_latest_totals, exploration.REGIONAL_LATEST_TOTALS_SQL),
    (exploration.state_ratio_flags, exploration.STATE_RATIO_FLAGS_SQL),
    (exploration.state_populations, exploration.STATE_POPULATIONS_SQL),
    (exploration.top_state_series, exploration.TOP_STATE_SERIES_SQL),
    (exploration.state_spike_dates, exploration.STATE_SPIKE_DATES_SQL),
    (exploration.state_peak_rates, exploration.STATE_PEAK_RATES_SQL),
    (exploration.county_daily_cases, exploration.COUNTY_DAILY_CASES_SQL),
    (exploration.county_negative_counts, exploration.COUNTY_NEGATIVE_COUNTS_SQL),
    (exploration.county_peak_rates, exploration.COUNTY_PEAK_RATES_SQL),
    (modeling.country_features, modeling.COUNTRY_FEATURES_SQL),
    (history.weekday_reporting_profile, history.WEEKDAY_REPORTING_PROFILE_SQL),
    (history.large_countries_left_out, history.LARGE_COUNTRIES_LEFT_OUT_SQL),
    (jobs.gap_repair_job, history.REPAIRED_GAPS_SQL),
    (jobs.ratio_history_job, history.RATIO_HISTORY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CHECKED, ids=[q.__name__ for q, _ in CHECKED])
def test_query_matches_reference_sql(spark, data_dir, duck, query, sql):
    got = query(spark, data_dir)
    expected = duck.sql(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall()
    assert _rows(got.collect()) == _rows(expected)


def test_daily_values_telescope(spark, data_dir):
    panel = global_panel_of(spark, data_dir)
    per = panel.groupBy("country").agg(
        F.sum("daily_cases").alias("s"),
        F.max_by("confirmed", "date").alias("last"),
        F.min_by("confirmed", "date").alias("first"),
        F.count_if(F.col("confirmed").isNull()).alias("nulls"),
    ).where("nulls = 0")
    for r in per.collect():
        assert (r.s or 0) == r.last - r.first


def test_rollup_keeps_totals(spark, data_dir):
    assert ingest.rollup_totals(spark, data_dir).where(~F.col("matches")).count() == 0


def test_standardized_laws(spark, data_root):
    std = modeling.standardized_features(spark, f"{data_root}/sf0.01")
    stats = std.agg(*[F.avg(c).alias(f"m_{c}") for c in std.columns[1:]], *[F.stddev_samp(c).alias(f"s_{c}") for c in std.columns[1:]]).first()
    for c in std.columns[1:]:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0) or stats[f"s_{c}"] == 0.0
    for r in std.collect():
        assert r.death_case_ratio == pytest.approx(r.death_case_percent)


def test_clustering_laws(spark, data_root):
    c = modeling.Clustering(spark, f"{data_root}/sf0.01")
    labelled = c.labelled
    z = [modeling.Z[f] for f in modeling.FEATURES]
    centres = {r.cluster: [r[f"{f}_centre"] for f in modeling.FEATURES] for r in c.centres().collect()}
    assert sorted(centres) == ["Cluster_1", "Cluster_2", "Cluster_3", "Cluster_4"]
    first = sorted(labelled.select("country", "cluster").collect())[0]
    assert first.cluster == "Cluster_1"
    total = 0.0
    for r in labelled.collect():
        point = [r[f] for f in z]
        d = {k: sum((a - b) ** 2 for a, b in zip(point, v)) for k, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
        total += d[r.cluster]
    dist = c.distances().agg(F.sum(F.col("distance_from_centre") ** 2)).first()[0]
    assert dist == pytest.approx(total)
    assert total == pytest.approx(c.model.stages[-1].getOrDefault("cost"))


def test_jobs_write_tables(spark, data_root, workdir):
    out = f"{workdir}/jobs"
    flags = jobs.ratio_outlier_job(spark, f"{data_root}/sf0.01", out)
    top = spark.read.parquet(f"{out}/top_ratios")
    assert top.count() == min(10, flags.count())
    assert spark.read.parquet(f"{out}/ratio_anomalies").count() == flags.where("is_anomaly").count()


def test_latest_queries_read_two_date_columns(spark, data_root):
    import re

    from panelwatch.operators.panel import global_panel, latest_bound
    from panelwatch.plans.inputs import global_inputs

    data_dir = f"{data_root}/sf0.01"
    # The panel the last-date rows are taken from reads two date columns per table.
    c, d = global_inputs(spark, data_dir)
    pruned = global_panel(c, d, since=latest_bound(c, d))._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", pruned)
    assert len(schemas) == 2
    for schema in schemas:
        assert len(re.findall(r"\bd\d{8}:bigint", schema)) == 2
    # The query itself then reads only the checkpointed last rows, no wide table.
    plan = exploration.latest_ratios(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "global_confirmed" not in plan and "global_deaths" not in plan


def test_panel_plan_has_no_python_and_partitioned_window(spark, data_root):
    plan = global_panel_of(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("query, kind", [(exploration.top_country_series, "global"), (exploration.top_state_series, "regional")])
def test_top_series_scan_each_table_once_and_join_nothing(spark, data_root, query, kind):
    """The top entities and their rows come from one pass, so no second scan is filtered to them."""
    plan = query(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"{kind}_{name}.parquet") for name in ("confirmed", "deaths")] == [1, 1]
    assert plan.count("FileScan") == 2 and "Join" not in plan
