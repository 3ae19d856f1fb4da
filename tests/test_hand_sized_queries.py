"""Whole queries on four hand-sized CSV files with the published headers, against expected rows."""

import datetime as dt

import pytest
from test_csv_panels import GLOBAL_CONFIRMED_CSV, GLOBAL_DEATHS_CSV, REGIONAL_CONFIRMED_CSV, REGIONAL_DEATHS_CSV

from panelwatch.plans import exploration, ingest, jobs, quality

G = [dt.date(2020, 12, 30), dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
R = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3)]
GAMMA = "Gamma, East"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv")
    (path / "global_confirmed.csv").write_text(GLOBAL_CONFIRMED_CSV)
    (path / "global_deaths.csv").write_text(GLOBAL_DEATHS_CSV)
    (path / "regional_confirmed.csv").write_text(REGIONAL_CONFIRMED_CSV)
    (path / "regional_deaths.csv").write_text(REGIONAL_DEATHS_CSV)
    return str(path)


def rows(df):
    return [tuple(r) for r in df.collect()]


def unordered(df):
    return sorted(rows(df), key=repr)


def test_rolled_up_series(spark, folder):
    deaths = {"Alpha": [1000, 1500, 1500, 4000], "Beta": [0, 2, 1, 1000], "Delta": [0, 1, 2, 3]}
    want = [(country, day, n) for country, values in deaths.items() for day, n in zip(G, values)]
    assert unordered(ingest.country_deaths_series(spark, folder).select("country", "date", "deaths")) == sorted(want, key=repr)
    cases = {"Upland": [10, 60, 110], "Lowland": [0, 900, 900], "Ship": [5, 5, 9]}
    want = [(state, "US", day, n) for state, values in cases.items() for day, n in zip(R, values)]
    got = ingest.state_confirmed_series(spark, folder).select("state", "country", "date", "confirmed")
    assert unordered(got) == sorted(want, key=repr)


def test_unpivoted_cells_keep_nulls(spark, folder):
    provinces = ingest.province_long_cells(spark, folder)
    assert provinces.count() == 16
    south = provinces.where("province_state = 'South'").orderBy("date").collect()
    assert [(r["date"], r["confirmed"]) for r in south] == list(zip(G, [5, None, None, 40000]))
    counties = ingest.county_long_cells(spark, folder)
    assert counties.count() == 12
    assert sorted((r["date"], r["deaths"]) for r in counties.where("uid = 1").collect()) == list(zip(R, [0, 1, 2]))


def test_rankings(spark, folder):
    assert rows(exploration.largest_death_increases(spark, folder)) == [
        ("Alpha", G[3], 2500),
        ("Beta", G[3], 999),
        ("Alpha", G[1], 500),
        ("Beta", G[1], 2),
        ("Delta", G[1], 1),
        ("Delta", G[2], 1),
        ("Delta", G[3], 1),
        ("Alpha", G[2], 0),
        ("Beta", G[2], -1),
    ]
    peaks = [("Beta", 100000), ("Alpha", 60000), (GAMMA, 7), ("Delta", None)]
    assert rows(exploration.top_peak_countries(spark, folder)) == peaks
    series = exploration.top_country_series(spark, folder)
    assert series.columns == ["country", "date", "confirmed", "deaths", "daily_cases", "daily_deaths"]
    assert sorted(r["date"] for r in series.where("country = 'Beta'").collect()) == G and series.count() == 16


def test_stacked_daily_values(spark, folder):
    union = exploration.tagged_daily_union(spark, folder)
    assert union.count() == 16 + 9
    upland = union.where("state = 'Upland'").orderBy("date")
    assert rows(upland) == [("United States", "US", "Upland", day, c, d) for day, c, d in zip(R, [None, 50, 50], [None, 1, 2])]
    assert rows(union.where("country = 'Alpha'").orderBy("date"))[2] == ("Global", "Alpha", None, G[2], -10000, 0)


def test_corrections(spark, folder):
    want = [("Alpha", 1, 0), ("Beta", 1, 1), ("Delta", 0, 0), (GAMMA, 0, 0)]
    assert unordered(exploration.country_negative_counts(spark, folder)) == sorted(want, key=repr)
    want = [(state, "US", 0, 0) for state in ("Lowland", "Ship", "Upland")]
    assert unordered(exploration.state_negative_counts(spark, folder)) == want


def test_latest_totals_and_ratios(spark, folder):
    want = [("Alpha", 200000, 4000), ("Beta", 100000, 1000), ("Delta", None, 3), (GAMMA, 14, None)]
    assert unordered(exploration.latest_country_totals(spark, folder)) == sorted(want, key=repr)
    assert rows(exploration.top_ratios(spark, folder)) == [("Alpha", 200000, 4000, 2.0), ("Beta", 100000, 1000, 1.0)]
    flags = {r["country"]: (r["upper_ratio_limit"], r["is_anomaly"]) for r in exploration.ratio_flags(spark, folder).collect()}
    assert flags == {"Alpha": (2.5, False), "Beta": (2.5, False)}
    assert rows(exploration.ratio_anomalies(spark, folder)) == []


def test_one_country_above_the_ratio_fence(spark, tmp_path):
    """Percentages 1, 1, 1, 1 and 9: quartiles 1 and 1, so the fence is 1."""
    head = "Province/State,Country/Region,Lat,Long,1/1/21,1/2/21\n"
    for name, latest in (("confirmed", [100000] * 5), ("deaths", [1000] * 4 + [9000])):
        lines = [f",C{i},0,0,0,{n}\n" for i, n in enumerate(latest)]
        (tmp_path / f"global_{name}.csv").write_text(head + "".join(lines))
    assert rows(exploration.ratio_anomalies(spark, str(tmp_path))) == [("C4", 100000, 9000, 9.0)]


def test_state_rates_and_spikes(spark, folder, workdir):
    rates = exploration.state_daily_rates(spark, folder).orderBy("date")
    assert [(r["state"], r["daily_cases_per_100k"]) for r in rates.collect()] == [("Upland", None), ("Upland", 10.0), ("Upland", 10.0)]
    assert rows(exploration.top_peak_states(spark, folder)) == [("Upland", 10.0)]
    spike = [("Upland", R[1], 50, 10.0)]
    assert rows(exploration.state_spike_dates(spark, folder)) == spike
    assert rows(jobs.state_spike_job(spark, folder, workdir)) == spike
    assert spark.read.parquet(f"{workdir}/state_daily_rates").count() == 3
    assert spark.read.parquet(f"{workdir}/top_state_series").count() == 3


def test_stored_panels_are_found_and_replaced_by_a_later_session(spark, folder, tmp_path):
    context = spark.sparkContext
    before = context.getCheckpointDir().rpartition("/")[0]
    try:
        for _ in range(2):
            context.setCheckpointDir(str(tmp_path))  # as each new session does
            panel = jobs.global_panel_build(spark, folder)
            assert panel.count() == 16
            assert jobs.regional_panel_build(spark, folder).count() == 9
        stored = spark.read.parquet(f"{tmp_path}/panelwatch/global_panel")
        assert unordered(stored) == unordered(panel) and stored.count() == 16
        assert spark.read.parquet(f"{tmp_path}/panelwatch/regional_panel").where("state = 'Upland'").count() == 3
    finally:
        context.setCheckpointDir(before)


def test_series_column_summary(spark, folder):
    got = {(r["dataset"], r["column_name"]): tuple(r)[2:] for r in quality.series_column_summary(spark, folder).collect()}
    assert len(got) == 15
    assert got["Global deaths", "deaths"] == (12, 0.0, 1.0, 2.5, pytest.approx(9009 / 12), 1125.0, 4000.0, 0)
    assert got["US deaths", "state"] == (9, None, None, None, None, None, None, 0)
    assert got["US deaths", "population"][:2] == (9, 0.0)
    first = (R[0] - dt.date(1970, 1, 1)).days
    assert got["US confirmed cases", "date"] == (9, first, first, first + 1, first + 1, first + 2, first + 2, 0)
