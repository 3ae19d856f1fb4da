"""Reporting over time, on hand-sized tables with expected rows and by laws on the stored ones."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from panelwatch.plans import exploration, history, jobs, modeling, quality
from panelwatch.sources.wide import load_tables

DAYS = [dt.date(2021, 1, 29) + dt.timedelta(i) for i in range(4)]
HEAD = "Province/State,Country/Region,Lat,Long,1/29/21,1/30/21,1/31/21,2/1/21\n"


def write(folder, confirmed, deaths, head=HEAD):
    """The two global tables under their published names."""
    for name, lines in (("confirmed", confirmed), ("deaths", deaths)):
        (folder / f"time_series_covid19_{name}_global.csv").write_text(head + "".join(f"{line}\n" for line in lines))
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gaps_are_carried_forward(spark, tmp_path, workdir):
    """North misses a day and South starts late and stops; both rows of one country."""
    folder = write(tmp_path, ["North,A,0,0,100,,130,140", "South,A,0,0,,10,20,", ",B,0,0,1,2,4,3"], [",A,0,0,1,,3,4"])
    got = rows(jobs.gap_repair_job(spark, folder, workdir))
    # As reported A has 100, 10, 150, 140; repaired 100, 110, 150, 160.
    assert got == [("A", 2, 140, DAYS[2], 2, 40, DAYS[2], 0), ("B", 0, 2, DAYS[2], 1, 2, DAYS[2], 1)]
    panel = spark.read.parquet(f"{workdir}/repaired_global_panel")
    assert panel.columns == ["country", "date", "confirmed", "deaths", "daily_cases", "daily_deaths"]
    a = panel.where("country = 'A'").orderBy("date").collect()
    assert [(r["confirmed"], r["deaths"], r["daily_cases"]) for r in a] == [(100, 1, None), (110, 1, 10), (150, 3, 40), (160, 4, 10)]
    assert {r["deaths"] for r in panel.where("country = 'B'").collect()} == {None}


def test_large_countries_that_are_left_out(spark, tmp_path):
    confirmed = [",Fell,0,0,1,100000,99999,99999", ",Silent,0,0,100000,200000,,", ",Deathless,0,0,1,1,1,100000", ",Kept,0,0,1,1,1,100000"]
    folder = write(tmp_path, confirmed, [f",{name},0,0,0,0,0,5" for name in ("Fell", "Silent", "Kept")])
    assert rows(history.large_countries_left_out(spark, folder)) == [
        ("Deathless", 100000, DAYS[3], 100000, None),
        ("Fell", 100000, DAYS[1], 99999, 5),
        ("Silent", 200000, DAYS[1], 0, 5),
    ]


def test_ratio_history_stores_a_fence_for_every_date(spark, tmp_path, workdir):
    """Nobody is eligible on the first date; C4 lies above the fence on the second only."""
    confirmed = [f",C{i},0,0,0,100000,100000,100000" for i in range(5)]
    deaths = [f",C{i},0,0,0,1000,1000,1000" for i in range(4)] + [",C4,0,0,0,9000,1000,1000"]
    got = rows(jobs.ratio_history_job(spark, write(tmp_path, confirmed, deaths), workdir))
    assert got == [(f"C{i}", 3, 0, None, None, False) for i in range(4)] + [("C4", 3, 1, DAYS[1], DAYS[1], False)]
    fences = spark.read.parquet(f"{workdir}/daily_ratio_fences")
    assert rows(fences)[:2] == [(DAYS[0], 0, None, None, None), (DAYS[1], 5, 1.0, 1.0, 1.0)] and fences.count() == 4


def test_repeated_rows(spark, tmp_path):
    """A null and an empty cell in another place make rows differ; three equal rows have two extra ones."""
    confirmed = ["N,A,0,0,1,,3,4"] * 3 + ["N,A,0,0,,1,3,4", ",B,0,0,1,1,1,"] + [",C,0,0,1,1,1,"] * 2
    folder = write(tmp_path, confirmed, [",A,0,0,1,1,1,1"])
    ids = "UID,iso2,iso3,code3,FIPS,Admin2,Province_State,Country_Region,Lat,Long_,Combined_Key"
    county = "1,US,USA,840,1,Ash,Upland,US,1,2,k"
    (tmp_path / "regional_confirmed.csv").write_text(f"{ids},1/1/22\n{county},7\n{county},7\n2{county[1:]},5\n")
    (tmp_path / "regional_deaths.csv").write_text(f"{ids},Population,1/1/22\n{county},10,7\n")
    assert rows(quality.repeated_row_impact(spark, folder)) == [
        ("global_confirmed", "A", None, 2, 16, 8),
        ("global_confirmed", "C", None, 1, 0, 0),
        ("regional_confirmed", "US", "Upland", 1, 19, 7),
    ]


def test_weekdays(spark, tmp_path):
    """The four days are a Friday to a Monday; the first has no change."""
    folder = write(tmp_path, [",A,0,0,5,5,3,10"], [",A,0,0,0,0,0,0"])
    assert rows(history.weekday_reporting_profile(spark, folder)) == [("A", 1, 1, 0, 0, 7.0), ("A", 6, 1, 1, 0, 0.0), ("A", 7, 1, 0, 1, -2.0)]


def test_a_header_that_repeats_a_date_fails(spark, tmp_path):
    for second, error in (("1/29/21", AnalysisException), ("1/29/2021", ValueError), ("total", ValueError)):
        write(tmp_path, [",A,0,0,1,2"], [",A,0,0,1,2"], f"Province/State,Country/Region,Lat,Long,1/29/21,{second}\n")
        with pytest.raises(error):
            load_tables(spark, str(tmp_path), ("global_confirmed",))


def test_cluster_history_agrees_with_the_fit_on_the_last_date(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    found = jobs.cluster_history_job(spark, data_dir, workdir).toPandas().sort_values(["country", "date"])
    assert found.groupby(found["date"].map(lambda d: (d.year, d.month)))["date"].nunique().max() == 1
    last = found[found["date"] == found["date"].max()].set_index("country")
    want = modeling.Clustering(spark, data_dir).distances().toPandas().set_index("country")
    assert last["cluster"].to_dict() == want["cluster"].to_dict()
    assert last["distance_from_centre"].to_dict() == pytest.approx(want["distance_from_centre"].to_dict(), abs=1e-6)
    before = found.groupby("country")["cluster"].shift()
    first = before.isna()
    assert found["changed"][first].isna().all() and (found["changed"][~first] == (found["cluster"] != before)[~first]).all()


def test_report_findings_are_those_of_the_single_queries(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    found = jobs.report_job(spark, data_dir, workdir)
    ratio = found.where("method = 'ratio'").select("country", "death_case_percent")
    assert rows(ratio) == rows(exploration.ratio_anomalies(spark, data_dir).select("country", "death_case_percent"))
    spikes = found.where("method = 'spike'").select("state", "date", "daily_cases_per_100k")
    assert rows(spikes) == rows(exploration.state_spike_dates(spark, data_dir).select("state", "date", "daily_cases_per_100k"))
    far = found.where("method = 'distance'").select("country")
    assert rows(far) == rows(modeling.cluster_anomalies(spark, data_dir).select("country"))
    counts = {t: spark.read.parquet(f"{workdir}/{t}").count() for t in ("dataset_summary", "panel_validation", "elbow", "cluster_profiles")}
    assert counts == {"dataset_summary": 4, "panel_validation": 2, "elbow": 7, "cluster_profiles": 4}
