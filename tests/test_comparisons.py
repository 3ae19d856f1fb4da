"""Warped distances, last digits and feature patterns, against direct calculations."""

import math
import random

import numpy as np
import pytest

from panelwatch.operators.quantiles import adjusted_p_values
from panelwatch.operators.warping import envelopes, most_similar, warped_distances
from panelwatch.plans import courses, modeling


def warped(x, y, days, shift):
    """The whole table of costs, cell by cell."""
    n = len(x)
    cost = np.full((n + 1, n + 1), np.inf)
    cost[0, 0] = 0
    for i in range(n):
        for j in range(n):
            if abs(days[i] - days[j]) <= shift:
                cost[i + 1, j + 1] = (x[i] - y[j]) ** 2 + min(cost[i, j + 1], cost[i + 1, j], cost[i, j])
    return cost[n, n]


@pytest.mark.parametrize("n, shift", [(1, 3), (2, 0), (30, 4), (30, 100), (41, 7)])
def test_warped_distances_and_their_bounds(n, shift):
    rng = np.random.default_rng(n)
    days = np.cumsum(rng.choice([1, 1, 1, 2], n))
    shift = max(shift, 2)
    series = np.cumsum(rng.normal(size=(40, n)), axis=1)
    expected = [warped(series[0], y, days, shift) for y in series[1:]]
    assert warped_distances(series[0], series[1:], days, shift) == pytest.approx(expected)
    lows, highs = envelopes(series[1:], days, shift)
    places, found = most_similar(series[0], series[1:], lows, highs, days, shift, 3)
    assert sorted(found)[:3] == pytest.approx(sorted(expected)[:3])
    assert [expected[p] for p in places] == pytest.approx(list(found))


def test_bounds_skip_series_that_are_far_off():
    days = np.arange(50)
    others = np.concatenate([np.random.default_rng(1).normal(size=(10, 50)), np.full((200, 50), 90.0)])
    places, _ = most_similar(others[0], others, *envelopes(others, days, 5), days, 5, 3)
    assert len(places) < 20


def test_similar_histories_equal_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = courses.similar_histories(spark, folder).toPandas()
    weeks = courses.clean_counts(*courses.regional_inputs(spark, folder), "").where("weekly_cases is not null").toPandas()
    series = {place: g.sort_values("date")["weekly_cases"].to_numpy(float) for place, g in weeks.groupby(["state", "country"])}
    series = {place: (v - v.mean()) / v.std() for place, v in series.items() if v.std()}
    assert len(got) == 3 * len(series)
    for place in sorted(series)[:6]:
        rest = [p for p in sorted(series) if p != place]
        squared = warped_distances(series[place], np.stack([series[p] for p in rest]), np.arange(len(series[place])), 28)
        best = sorted(zip(np.sqrt(squared), rest))[:3]
        mine = got[(got["state"] == place[0]) & (got["country"] == place[1])].sort_values("rank")
        assert list(zip(mine["similar_state"], mine["similar_country"])) == [p for _, p in best]
        assert list(mine["distance"]) == pytest.approx([d for d, _ in best])


def test_chance_of_chi_square():
    """Against the density, added up in small steps."""
    step = 0.001
    x = np.arange(step / 2, 200, step)
    density = x**3.5 * np.exp(-x / 2) / (2**4.5 * math.gamma(4.5))
    for limit in (0.0, 1.0, 9.0, 16.919, 60.0):
        assert courses.chance_of_chi_square(limit, 9) == pytest.approx(density[x > limit].sum() * step, rel=1e-5)
    assert courses.chance_of_chi_square(3.841459, 1) == pytest.approx(0.05, rel=1e-6)


def test_adjusted_p_values(spark):
    """With ties, over several partitions."""
    rng = random.Random(1)
    p = [rng.choice([rng.random(), rng.random() / 50, 0.25]) for _ in range(300)]
    expected = [min(q * len(p) / sum(o <= q for o in p) for q in p if q >= own) for own in p]
    df = spark.createDataFrame(list(enumerate(p)), "i int, p double").repartition(5)
    assert [r["a"] for r in sorted(adjusted_p_values(df, "p", "a").collect(), key=lambda r: r["i"])] == pytest.approx(expected)


def test_rounded_counts_are_unlikely(spark, tmp_path):
    """Made-up countries: one reports multiples of five, the others what comes."""
    from test_courses import write

    rng = random.Random(2)
    table = []
    for name in ("Rounds", "A", "B", "C"):
        steps = [rng.randrange(100, 900) for _ in range(120)]
        table.append((name, np.cumsum([0, *[s - s % 5 if name == "Rounds" else s for s in steps]]).tolist()))
    table += [("Few", list(range(0, 49 * 100 + 1, 100)) + [4900] * 71), ("Small", list(range(121)))]
    got = {r["country"]: r for r in courses.digit_tests(spark, write(tmp_path, table)).collect()}
    assert {country: r["unlikely"] for country, r in got.items()} == {"Rounds": True, "A": False, "B": False, "C": False}
    steps = np.diff(table[0][1])
    counts = np.bincount(steps % 10, minlength=10)
    assert got["Rounds"]["days"] == 120 and got["Rounds"]["chi_square"] == pytest.approx(((counts - 12) ** 2 / 12).sum())


@pytest.mark.parametrize("share", [0.5, 0.9, 1.0])
def test_residuals_equal_a_decomposition(spark, share):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 4)) @ rng.normal(size=(4, 4)) * [3, 1, 1, 0]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "i int, a double, b double, c double, d double")
    got = [r["residual"] for r in sorted(modeling.pattern_residuals(df, "i", list("abcd"), share).collect())]
    centred = x - x.mean(axis=0)
    _, s, directions = np.linalg.svd(centred, full_matrices=False)
    kept = int(np.argmax(np.cumsum(s**2) >= share * (s**2).sum() * (1 - 1e-12))) + 1
    rest = centred - centred @ directions[:kept].T @ directions[:kept]
    assert got == pytest.approx(list(np.sqrt((rest**2).sum(axis=1))), abs=1e-6)
    assert sum(r * r for r in got) <= (1 - share) * (centred**2).sum() + 1e-6


def test_points_without_variance_have_no_residual(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 2.0, 3.0)], "i int, a double, b double")
    assert [r["residual"] for r in modeling.pattern_residuals(df, "i", ["a", "b"]).collect()] == [0.0, 0.0]
