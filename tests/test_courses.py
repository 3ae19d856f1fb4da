"""Changes of reporting, spikes and waves, against direct versions on random series and small made-up tables."""

import datetime as dt
import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from panelwatch.operators.cells import ROWS_AT_ONCE, new_counts, with_changed_cells
from panelwatch.operators.courses import level_stretches, wave_peaks, waves
from panelwatch.plans import courses, jobs

DAYS = [dt.date(2021, 1, 1) + dt.timedelta(i) for i in range(140)]


def write(folder, confirmed, deaths=None):
    """The two global tables under their published names, from one list of cells per row."""
    head = "Province/State,Country/Region,Lat,Long," + ",".join(f"{d.month}/{d.day}/{d:%y}" for d in DAYS[: len(confirmed[0][1])])
    for name, table in (("confirmed", confirmed), ("deaths", deaths or confirmed)):
        lines = [f",{country},0,0," + ",".join("" if v is None else str(v) for v in cells) for country, cells in table]
        (folder / f"time_series_covid19_{name}_global.csv").write_text("\n".join([head, *lines]) + "\n")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def every_division(y, least, penalty):
    """The cheapest of all divisions, the earliest changes first among equals."""
    n, found = len(y), []
    for changes in range(n // least + 1):
        for cuts in combinations(range(least, n - least + 1), changes):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])) or not cuts:
                found.append((sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * changes, [*cuts, n + 1]))
    cheapest = min(cost for cost, _ in found)
    return [0, *min(cuts for cost, cuts in found if cost < cheapest + 1e-9)[:-1]]


@pytest.mark.parametrize("seed", range(3))
def test_stretches_are_the_cheapest_division(seed):
    rng = random.Random(seed)
    for _ in range(60):
        turn, n = rng.random(), rng.randrange(1, 17)
        y = np.array([float(rng.random() < (0.1 if i < n * turn else 0.9)) for i in range(n)])
        least, penalty = rng.choice([2, 3, 5]), rng.choice([0.1, 0.5, 1 / 3, 1.0])
        assert level_stretches(y, least, penalty) == every_division(y, least, penalty)


def test_series_divide_alike_alone_and_together():
    rng = np.random.default_rng(4)
    for n in (0, 1, 4, 5, 9, 13):
        y = (rng.random((20, n)) < np.where(np.arange(n) < n // 2, 0.1, 0.9)).astype(float)
        together = level_stretches(y, 3, 0.5)
        assert together == [level_stretches(row, 3, 0.5) for row in y]
        assert n == 0 or together == [every_division(row, 3, 0.5) for row in y]


def peaks_by_walking(values, least):
    def clear(i, side, higher):
        low = values[i]
        for j in side:
            if higher(values[j]):
                return 2 * low <= values[i]
            low = min(low, values[j])
        return True

    return [
        i for i, v in enumerate(values)
        if v >= least and clear(i, range(i - 1, -1, -1), lambda o: o >= v) and clear(i, range(i + 1, len(values)), lambda o: o > v)
    ]


def test_wave_peaks_stand_out_on_both_sides():
    rng = random.Random(2)
    for _ in range(2000):
        values = [rng.randrange(rng.choice([3, 12])) for _ in range(rng.randrange(15))]
        assert wave_peaks(values, 2) == peaks_by_walking(values, 2)
    # The wiggle from 9 to 8 and back is no wave of its own; the lowest value between two waves belongs to both.
    assert list(waves([1, 1, 9, 8, 9, 2, 2, 8, 0, 0], 2)) == [(1, 2, 5), (6, 7, 8)]


def test_reporting_levels(spark, tmp_path):
    """Daily reports for 40 days, weekly ones for 60, none for 40; a lone gap changes nothing."""
    total, cells = 0, []
    for i in range(140):
        total += 5 if i < 40 or (i < 100 and i % 7 == 0) else 0
        cells.append(total)
    cells[10] = None
    got = rows(courses.reporting_level_changes(spark, write(tmp_path, [("A", cells), ("Steady", list(range(140)))])))
    y = np.array([a != b for a, b in zip(cells[:10] + [cells[9]] + cells[11:], cells[1:10] + [cells[9]] + cells[11:])], dtype=float)
    firsts = level_stretches(y, 28, 5.0)
    assert 1 < len(firsts) <= 3 and all(r[0] == "A" for r in got)
    edges = [*firsts, len(y)]
    assert got == [
        ("A", DAYS[b + 1], pytest.approx(y[a:b].mean()), pytest.approx(y[b:c].mean()), c - b) for a, b, c in zip(edges, edges[1:], edges[2:])
    ]


def test_reporting_levels_of_many_countries(spark, tmp_path):
    """More countries than are searched at once, each with a change on a day of its own; repeated rows add up and an empty one stays level."""
    table = [(f"C{i:02}", [min(day, 40 + i) for day in range(140)]) for i in range(50)]
    got = rows(courses.reporting_level_changes(spark, write(tmp_path, [*table, table[7], ("Never", [None] * 140)])))
    assert got == [(f"C{i:02}", DAYS[41 + i], 1.0, 0.0, 99 - i) for i in range(50)]
    few_days = [(country, cells[:20]) for country, cells in table]
    assert rows(courses.reporting_level_changes(spark, write(tmp_path, few_days))) == []


def test_spikes_against_the_preceding_days(spark, tmp_path):
    """A spike after 28 usual days is flagged, one after 27 is not, and a correction never is."""
    steps = [10 + i % 3 for i in range(60)]
    early, late, fall = steps.copy(), steps.copy(), steps.copy()
    early[27], late[28], fall[40] = 500, 500, -200
    table = [(name, np.cumsum([1000, *s]).tolist()) for name, s in (("Early", early), ("Late", late), ("Fall", fall))]
    weekly = np.cumsum([100 if i % 7 == 0 else 0 for i in range(61)]).tolist()
    got = rows(courses.rolling_spike_flags(spark, write(tmp_path, [*table, ("Weekly", weekly)])))
    assert got == [("Late", DAYS[29], 500, 11.0, 1.0, 489.0)]


def test_spikes_need_no_list_of_preceding_days_per_day(spark, tmp_path):
    """Such lists hold 28 times the panel; also, 28 changes alone have nothing to be compared with."""
    found = courses.rolling_spike_flags(spark, write(tmp_path, [("Short", list(range(29)))]))
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 0


def test_few_wide_rows_are_changed_at_once(spark):
    """A batch of long series would otherwise be held many times over while it is worked on."""

    def how_many(cells, known):
        return np.full_like(cells, len(cells)), known

    table = spark.range(1000).coalesce(1).selectExpr("id", "array(id, null) AS cells")
    got = {r["id"]: r["cells"] for r in with_changed_cells(table, how_many).collect()}
    assert got.keys() == set(range(1000)) and all(0 < known <= ROWS_AT_ONCE and gap is None for known, gap in got.values())


def test_new_counts_of_a_row():
    cells, known = np.array([[0, 5, 9, 90, 12, 0, 11, 20]]), np.array([[False, True, True, True, True, False, True, True]])
    # Filled: -, 5, 9, 90, 12, 12, 11, 20; smoothed: -, 5, 9, 12, 12, 12, 12, 20.
    assert new_counts(cells, known)[0].tolist() == [[0, 0, 4, 3, 0, 0, 0, 8]]


def test_waves_of_a_country(spark, tmp_path):
    daily = [0] * 10 + [50] * 20 + [0] * 20 + [80] * 10 + [1] * 20
    got = rows(courses.significant_waves(spark, write(tmp_path, [("A", np.cumsum([1, *daily]).tolist()), ("Quiet", [3] * 81)])))
    assert [r[:2] + r[5:] for r in got] == [("A", 1, 350, 1000), ("A", 2, 560, 807)]
    assert got[0][4] <= got[1][2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_queries_equal_their_reference_sql(spark, data_root, workdir, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for table in ("global_confirmed", "global_deaths", "regional_confirmed", "regional_deaths"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    for found, sql in (
        (jobs.clean_panel_job(spark, folder, workdir), courses.CLEAN_PANEL_SQL),
        (courses.rolling_spike_flags(spark, folder), courses.ROLLING_SPIKE_FLAGS_SQL),
    ):
        expected = con.sql(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
        assert [re.sub(r"\.0\b", "", repr(r)) for r in rows(found)] == [re.sub(r"\.0\b", "", repr(r)) for r in sorted(expected, key=repr)]


def test_delays_between_cases_and_deaths(spark, tmp_path, workdir):
    """Deaths are a tenth of the cases nine days before; a country without deaths is left out."""
    rng = random.Random(4)
    new = [rng.randrange(5000, 9000) for _ in range(139)]
    died = [0] * 9 + [n // 10 for n in new[:-9]]
    cases, deaths = np.cumsum([200_000, *new]).tolist(), np.cumsum([0, *died]).tolist()
    folder = write(tmp_path, [("A", cases), ("None", cases), ("Small", [1] * 140)], [("A", deaths), ("None", [0] * 140), ("Small", [1] * 140)])
    got = jobs.death_delay_job(spark, folder, workdir).toPandas().sort_values("quarter_start")
    assert list(got["country"]) == ["A", "A"] and list(got["delay_days"]) == [9, 9]
    assert list(got["quarter_start"]) == [dt.date(2021, 1, 1), dt.date(2021, 4, 1)]
    clean = {r["date"]: r for r in courses.clean_counts(*courses.global_inputs(spark, folder), "Global").where("country = 'A'").collect()}
    for quarter, cases, deaths, share in zip(got["quarter_start"], got["cases"], got["deaths"], got["death_case_percent"]):
        days = [d for d in clean if (d.month - 1) // 3 == (quarter.month - 1) // 3]
        earlier = [clean.get(d - dt.timedelta(9)) for d in days]
        assert deaths == sum(clean[d]["new_deaths"] for d in days)
        assert cases == sum(r["new_cases"] for r in earlier if r)
        assert share == pytest.approx(deaths / cases * 100)
    stored = spark.read.parquet(f"{workdir}/death_delays").collect()
    assert [r["delay_days"] for r in stored] == [9] and stored[0]["correlation"] > 0.9


def test_rank_correlation():
    assert courses.rank_correlation(np.array([1, 2, 2, 5]), np.array([1, 7, 7, 9])) == pytest.approx(1)
    assert courses.rank_correlation(np.array([1, 2, 3.0]), np.array([9, 4, 5.0])) == pytest.approx(-0.5)
    assert courses.rank_correlation(np.array([1, 1.0]), np.array([1, 2.0])) is None
