"""Hand-sized wide CSV inputs read, rolled up, aligned and differenced."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelwatch.operators.panel import full_join_series, global_panel, latest_rows, regional_panel
from panelwatch.plans.exploration import daily_rates, eligible_ratios, state_spikes
from panelwatch.plans.quality import validation_row
from panelwatch.sources.layouts import GLOBAL_CONFIRMED, GLOBAL_DEATHS, REGIONAL_CONFIRMED, REGIONAL_DEATHS
from panelwatch.sources.wide import read_wide

GLOBAL_CONFIRMED_CSV = """Province/State,Country/Region,Lat,Long,12/30/20,12/31/20,1/1/21,1/2/21
,Alpha,1.5,2.5,100000,150000,140000,200000
North,Beta,3,4,10,20,NA,60000
South,Beta,5,6,5,,,40000
,"Gamma, East",,,0,0,7,14
"""

GLOBAL_DEATHS_CSV = """Province/State,Country/Region,Lat,Long,12/30/20,12/31/20,1/1/21,1/2/21
,Alpha,1.5,2.5,1000,1500,1500,4000
North,Beta,3,4,0,1,1,600
South,Beta,5,6,0,1,0,400
,Delta,7,8,0,1,2,3
"""

REGIONAL_CONFIRMED_CSV = """UID,iso2,iso3,code3,FIPS,Admin2,Province_State,Country_Region,Lat,Long_,Combined_Key,1/1/22,1/2/22,1/3/22
1,US,USA,840,1001.0,Ash,Upland,US,1,2,"Ash, Upland, US",10,40,60
2,US,USA,840,1003.0,Birch,Upland,US,1,2,"Birch, Upland, US",0,20,50
3,US,USA,840,2001.0,Cedar,Lowland,US,3,4,"Cedar, Lowland, US",0,900,900
4,US,USA,840,,,Ship,US,0,0,"Ship, US",5,5,9
"""

REGIONAL_DEATHS_CSV = """UID,iso2,iso3,code3,FIPS,Admin2,Province_State,Country_Region,Lat,Long_,Combined_Key,Population,1/1/22,1/2/22,1/3/22
1,US,USA,840,1001.0,Ash,Upland,US,1,2,"Ash, Upland, US",300000,0,1,2
2,US,USA,840,1003.0,Birch,Upland,US,1,2,"Birch, Upland, US",200000,0,0,1
3,US,USA,840,2001.0,Cedar,Lowland,US,3,4,"Cedar, Lowland, US",499999,0,3,3
4,US,USA,840,,,Ship,US,0,0,"Ship, US",0,0,0,0
"""


def _csv(spark, workdir, name, text, layout):
    path = os.path.join(workdir, f"{name}.csv")
    with open(path, "w") as f:
        f.write(text)
    return read_wide(spark, path, layout, fmt="csv")


@pytest.fixture
def global_tables(spark, workdir):
    return (
        _csv(spark, workdir, "gc", GLOBAL_CONFIRMED_CSV, GLOBAL_CONFIRMED),
        _csv(spark, workdir, "gd", GLOBAL_DEATHS_CSV, GLOBAL_DEATHS),
    )


@pytest.fixture
def regional_tables(spark, workdir):
    return (
        _csv(spark, workdir, "rc", REGIONAL_CONFIRMED_CSV, REGIONAL_CONFIRMED),
        _csv(spark, workdir, "rd", REGIONAL_DEATHS_CSV, REGIONAL_DEATHS),
    )


def _series(panel, country, column):
    rows = panel.where(F.col("country") == country).orderBy("date").select(column).collect()
    return [r[0] for r in rows]


def test_global_panel(global_tables):
    panel = global_panel(*global_tables)
    assert panel.count() == 16
    assert _series(panel, "Alpha", "daily_cases") == [None, 50000, -10000, 60000]
    assert _series(panel, "Beta", "confirmed") == [15, 20, 0, 100000]
    assert _series(panel, "Beta", "daily_deaths") == [None, 2, -1, 999]
    assert _series(panel, "Delta", "confirmed") == [None] * 4
    assert _series(panel, "Gamma, East", "daily_cases") == [None, 0, 7, 7]
    assert _series(panel, "Gamma, East", "deaths") == [None] * 4
    dates = sorted({r.date for r in panel.select("date").collect()})
    assert dates == [dt.date(2020, 12, 30), dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 2)]


def test_validation_and_ratios(global_tables):
    panel = global_panel(*global_tables)
    v = validation_row(panel, "Global", "country").first()
    assert (v.geographic_units, v.missing_confirmed, v.missing_deaths) == (4, 4, 4)
    assert (v.negative_daily_cases, v.negative_daily_deaths) == (2, 1)
    ratios = {r.country: r.death_case_percent for r in eligible_ratios(latest_rows(panel)).collect()}
    assert ratios == pytest.approx({"Alpha": 2.0, "Beta": 1.0})


def test_latest_rows_with_pruned_dates_equal_full(global_tables):
    from panelwatch.operators.panel import latest_bound

    full = sorted(latest_rows(global_panel(*global_tables)).collect())
    pruned = sorted(latest_rows(global_panel(*global_tables, since=latest_bound(*global_tables))).collect())
    assert full == pruned


def test_regional_rates_and_spike(regional_tables):
    panel = regional_panel(*regional_tables)
    pops = {(r.state, r.population) for r in panel.select("state", "population").distinct().collect()}
    assert pops == {("Upland", 500000), ("Lowland", 499999), ("Ship", 0)}
    rates = daily_rates(panel)
    assert [r.daily_cases_per_100k for r in rates.orderBy("date").collect()] == [None, 10.0, 10.0]
    spike = state_spikes(rates).collect()
    assert [(r.state, r.date, r.daily_cases, r.daily_cases_per_100k) for r in spike] == [
        ("Upland", dt.date(2022, 1, 2), 50, 10.0)
    ]


def test_bad_headers_fail(spark, workdir):
    text = "Province/State,Country/Region,Lat,Long,1/1/21,01/01/2021\n,A,1,1,1,2\n"
    with pytest.raises(ValueError, match="same date"):
        _csv(spark, workdir, "dup", text, GLOBAL_CONFIRMED)
    text = "Province/State,Country/Region,Lat,Long,1/1/21,total\n,A,1,1,1,2\n"
    with pytest.raises(ValueError, match="not dates"):
        _csv(spark, workdir, "bad", text, GLOBAL_CONFIRMED)


def test_null_keys_match_in_series_join(spark):
    left = spark.createDataFrame([(None, 1)], "k string, a int")
    right = spark.createDataFrame([(None, 2)], "k string, b int")
    rows = full_join_series(left, right, ["k"]).collect()
    assert [tuple(r) for r in rows] == [(None, 1, 2)]
