"""Counties and their neighbours, against distances between all pairs, on made-up counties."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from panelwatch.operators import blocks
from panelwatch.operators.blocks import _visits, local_outlier_scores
from panelwatch.operators.cells import ROWS_AT_ONCE
from panelwatch.operators.isolation import splits_needed
from panelwatch.plans import counties

IDS = "UID,iso2,iso3,code3,FIPS,Admin2,Province_State,Country_Region,Lat,Long_,Combined_Key"


def write(folder, rows):
    """The regional tables under their published names: (uid, lat, lon, population, confirmed cells, deaths cells) per row."""
    days = [dt.date(2021, 1, 1) + dt.timedelta(i) for i in range(len(rows[0][4]))]
    dates = ",".join(f"{d.month}/{d.day}/{d:%y}" for d in days)
    text = {"confirmed": [f"{IDS},{dates}"], "deaths": [f"{IDS},Population,{dates}"]}

    def cells(values):
        return ",".join("" if v is None else str(v) for v in values)

    for uid, lat, lon, people, confirmed, deaths in rows:
        ids = f"{uid},US,USA,840,,n,s{uid % 3},US,{cells([lat, lon])},k{uid}"
        text["confirmed"].append(f"{ids},{cells(confirmed)}")
        text["deaths"].append(f"{ids},{cells([people])},{cells(deaths)}")
    for name, lines in text.items():
        (folder / f"time_series_covid19_{name}_US.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def km(a, b):
    (p, x), (q, y) = ([math.radians(v) for v in place] for place in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_hotspots_equal_a_search_of_all_pairs(spark, tmp_path):
    """Counties in dense groups, at the 180th meridian and at a pole, at the edge of 100 km, repeated and incomplete."""
    rng = random.Random(1)
    at = [(40 + rng.uniform(-2, 2), -100 + rng.uniform(-2, 2)) for _ in range(60)]
    at += [(10.0, 179.9), (10.0, -179.8), (89.9, 0.0), (89.8, 170.0), (0.0, 0.0), (0.0, 0.8993), (0.0, -0.8994), (-30.0, 50.0)]
    rows = [(i, *place, rng.randrange(1, 9) * 1000, [None, rng.randrange(100), None], [0, 0, 0]) for i, place in enumerate(at)]
    rows += [rows[3], (90, 40.0, -100.0, 0, [1, 1, 1], [0, 0, 0]), (91, None, None, 5, [1, 1, 1], [0, 0, 0]), (92, 40.0, -100.0, 5, [None] * 3, [0] * 3)]
    got = {r["uid"]: r for r in counties.county_hotspots(spark, write(tmp_path, rows)).collect()}
    areas = {}
    for uid, lat, lon, people, cells, _ in rows[: len(at)]:
        near = [r for r in rows[: len(at)] if r[0] != uid and km((lat, lon), r[1:3]) <= 100]
        if near:
            areas[uid] = (len(near), (cells[1] + sum(r[4][1] for r in near)) / (people + sum(r[3] for r in near)) * 1e5)
    assert got.keys() == areas.keys() and {60, 62, 64, 65} <= got.keys() and not {66, 67} & got.keys()
    q1, q3 = np.quantile([rate for _, rate in areas.values()], [0.25, 0.75])
    for uid, (near, rate) in areas.items():
        assert (got[uid]["neighbours"], got[uid]["hotspot"]) == (near, rate > q3 + 1.5 * (q3 - q1))
        assert got[uid]["area_cases_per_100k"] == pytest.approx(rate)


def outlier_factors(x, k):
    """From the full matrix of distances; None where a mean gap is 0."""
    n = len(x)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    others = [[j for j in range(n) if j != i] for i in range(n)]
    reach = [sorted(d[i, others[i]])[min(k, n - 1) - 1] if n > 1 else 0 for i in range(n)]
    near = [[j for j in others[i] if d[i, j] <= reach[i]] for i in range(n)]
    gap = [np.mean([max(d[i, j], reach[j]) for j in near[i]]) if near[i] else 0 for i in range(n)]
    return [None if not near[i] or not gap[i] or not all(gap[j] for j in near[i]) else np.mean([gap[i] / gap[j] for j in near[i]]) for i in range(n)]


@pytest.mark.parametrize("n, k, block_points, copies", [(120, 10, 7, 3), (120, 4, 1000, 6), (6, 10, 2, 1), (1, 3, 5, 1)])
def test_outlier_scores_equal_the_full_matrix(spark, n, k, block_points, copies):
    """Whole numbers, so that ties occur; some points have equal ones."""
    rng = np.random.default_rng(n + k)
    x = rng.integers(0, 12, (n, 2)).astype(float) if n > 50 else rng.normal(size=(n, 2))
    x = np.concatenate([x, np.repeat(x[:1] + 40, copies, axis=0), np.repeat(x[:1], copies - 1, axis=0)]) if n > 1 else x
    expected = outlier_factors(x, k)
    unique, first, inverse, counts = np.unique(x, axis=0, return_index=True, return_inverse=True, return_counts=True)
    points = spark.createDataFrame([(int(i), int(c), *map(float, at)) for i, c, at in zip(first, counts, unique)], "point long, weight long, a double, b double")
    got = {r["point"]: r["outlier_score"] for r in local_outlier_scores(points, ["a", "b"], k, block_points).collect()}
    for i, score in enumerate(expected):
        assert got.get(int(first[inverse.ravel()[i]])) == (None if score is None else pytest.approx(score))


def test_points_meet_few_blocks_however_many_there_are(spark):
    rng = np.random.default_rng(3)
    met = []
    for n in (2000, 8000):
        points = spark.createDataFrame([(i, 1, *map(float, at)) for i, at in enumerate(rng.normal(size=(n, 3)))], "point long, weight long, a double, b double, c double")
        dealt, visits = _visits(points, ["a", "b", "c"], 5, 100)
        sizes = [r["count"] for r in dealt.groupBy("_block").count().collect()]
        assert len(sizes) >= n / 100 and max(sizes) <= 250
        met.append(visits.count() / n)
    assert met[0] < 8 and met[1] < 1.3 * met[0]


@pytest.mark.parametrize("within", [np.inf, 0.01])
def test_points_are_compared_with_the_near_part_of_a_block(monkeypatch, within):
    """Neighbours, ties and weights match the full matrix, though most pairs are never looked at."""
    rng = np.random.default_rng(6)
    at = np.unique(rng.integers(0, 100, (3000, 2)) / 100, axis=0)
    block = pd.DataFrame({"point": np.arange(len(at)), "weight": rng.integers(1, 3, len(at)), "a": at[:, 0], "b": at[:, 1], "_within": within})
    pairs, measure = [], blocks._squared_distances
    monkeypatch.setattr(blocks, "_squared_distances", lambda x, y: pairs.append(len(x) * len(y)) or measure(x, y))
    found = [set() for _ in at]
    for i, j, weight, _ in blocks._near_in_block(block, block, ["a", "b"], 5):
        for point, other, w in zip(i, j, weight):
            found[point].add((other, w))
    for i, squared in enumerate(measure(at, at)):
        weight = block["weight"].to_numpy() - (np.arange(len(at)) == i)
        order = np.argsort(squared, kind="stable")
        kth = squared[order][np.searchsorted(np.cumsum(weight[order]), 5)]
        assert found[i] == {(j, weight[j]) for j in np.flatnonzero((squared <= min(kth, within)) & (weight > 0))}
    assert sum(pairs) < len(at) ** 2 / 4
    assert list(blocks._near_in_block(block[:0], block, ["a", "b"], 5)) == []


def test_local_outliers_of_counties(spark, tmp_path):
    """Features from a county's own cells; small, repeated and silent counties; one county far from all others."""
    rng = random.Random(3)
    rows = []
    for uid in range(30):
        cells = np.cumsum([1000] + [rng.randrange(40, 60) for _ in range(9)]).tolist()
        rows.append((uid, 1.0, 1.0, 10, cells, [rng.randrange(9, 12)] * 10))
    rows[4][4][5] = None
    rows[7] = (7, 1.0, 1.0, 10, [1000, 90000, 1000, 80000, 5, 99999, 10**6, 10, 10**6, 2 * 10**6], [900_000] * 10)
    rows += [rows[2], (40, 1, 1, 1, [5] * 10, [1] * 10), (41, 1, 1, 1, [5000] * 9 + [None], [1] * 10), (42, 1, 1, 1, [5000] * 10, [1] * 9 + [None])]
    folder = write(tmp_path, rows)
    got = {r["uid"]: r["outlier_score"] for r in counties.local_outliers(spark, folder).collect()}
    x = []
    for _, _, _, _, cells, deaths in rows[:30]:
        change = [b - a for a, b in zip(cells, cells[1:]) if None not in (a, b)]
        rate = deaths[-1] / cells[-1]
        x.append([math.log(cells[-1] + 1), math.log(deaths[-1] + 1), math.log(max(change) + 1), np.std(change, ddof=1), sum(c < 0 for c in change), rate, rate * 100])
    x = np.array(x)
    assert got == pytest.approx(dict(enumerate(outlier_factors((x - x.mean(0)) / x.std(0, ddof=1), 10))))
    assert max(got, key=got.get) == 7


def test_daily_figures_are_worked_out_for_few_rows_at_once():
    """A batch of long series would otherwise be held many times over."""

    class Rows:
        schema = StructType.fromDDL("uid bigint, cells array<bigint>")

        def mapInArrow(self, measure, schema):
            return list(measure(iter([pa.record_batch({"uid": list(range(1000)), "cells": [[i, 3 * i] for i in range(1000)]})])))

    found = counties.daily_statistics(Rows())
    assert max(len(batch) for batch in found) <= ROWS_AT_ONCE
    got = pa.Table.from_batches(found)
    assert got["uid"].to_pylist() == list(range(1000)) and got["max_change"].to_pylist() == list(range(0, 2000, 2))


def cuts_by_recursion(x, members, rng, cuts):
    """One random tree, group by group."""
    varying = [axis for axis in range(x.shape[1]) if np.ptp(x[members, axis]) > 0]
    if varying:
        axis = rng.choice(varying)
        values = x[members, axis]
        cut = rng.uniform(values.min(), values.max())
        cuts[members] += 1
        cuts_by_recursion(x, members[values <= cut], rng, cuts)
        cuts_by_recursion(x, members[values > cut], rng, cuts)


@pytest.mark.parametrize("group_points", [1000, 25])
def test_splits_needed_equal_trees_grown_by_recursion(spark, group_points):
    """Points with a far one, and an axis that never varies; large groups are cut by all tasks together."""
    rng = np.random.default_rng(5)
    x = np.unique(np.concatenate([rng.integers(0, 9, (40, 2)), [[60, 3]]]), axis=0)
    x = np.column_stack([x, np.ones(len(x), int)])
    cuts = np.zeros(len(x))
    for _ in range(4000):
        cuts_by_recursion(x, np.arange(len(x)), rng, cuts)
    points = spark.createDataFrame([(i, *map(int, at)) for i, at in enumerate(x)], "id long, a long, b long, c long")
    got = {r["id"]: r["splits_needed"] for r in splits_needed(points, "id", ["a", "b", "c"], group_points=group_points).collect()}
    assert got == pytest.approx(dict(enumerate(cuts / 4000)), rel=0.1)
    assert min(got, key=got.get) == len(x) - 1


def test_isolation_of_counties_that_report_oddly(spark, tmp_path):
    """Equal habits share a score; gaps, corrections, zeros, a repeated row and silent counties."""
    rng = random.Random(7)
    rows = [(uid, 1, 1, 1, np.cumsum([50] + [rng.choice([0, 9, 10, 11]) for _ in range(29)]).tolist(), [0] * 30) for uid in range(40)]
    rows[6] = (6, 1, 1, 1, [None if i % 3 == 2 else 5 * (i % 2) for i in range(30)], [0] * 30)
    rows += [(50, 1, 1, 1, [0] * 30, [0] * 30), (51, 1, 1, 1, [0] * 30, [0] * 30), rows[3]]
    rows += [(52, 1, 1, 1, [None] * 30, [0] * 30), (53, 1, 1, 1, [7, None] * 15, [0] * 30)]
    got = {r["uid"]: r for r in counties.isolation_scores(spark, write(tmp_path, rows)).collect()}
    assert got.keys() == {*range(40), 50, 51}
    odd = got[6]
    change = [b - a for a, b in zip(rows[6][4], rows[6][4][1:]) if None not in (a, b)]
    assert (odd["missing_cells"], odd["unchanged_days"], odd["negative_days"], odd["largest_change"]) == (10, 0, sum(c < 0 for c in change), 5)
    assert (got[50]["unchanged_days"], got[50]["largest_change"]) == (29, 0)
    assert got[50]["splits_needed"] == got[51]["splits_needed"]
    assert min(got, key=lambda uid: got[uid]["splits_needed"]) == 6
