import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from panelwatch.operators.kmeans import MultiStartKMeans, best_runs, fit_runs
from panelwatch.operators.preprocessing import LogOffset, ZScore
from panelwatch.operators.quantiles import approx_fence, exact_quantiles, flag_above_fence, iqr_fence


def _values(spark, xs, name="v"):
    return spark.createDataFrame([(None if x is None else float(x),) for x in xs], f"{name} double")


def test_fence_flags_strictly_above(spark):
    fence = iqr_fence(_values(spark, [1, 2, 3, 4, 5, 20]), "v").first()
    assert (fence.q1, fence.q3, fence.upper_limit) == (2.25, 4.75, 8.5)
    flags = {r.v: r.is_anomaly for r in flag_above_fence(_values(spark, [1, 2, 3, 4, 5, 20]), "v").collect()}
    assert flags[20.0] and not any(v for k, v in flags.items() if k != 20.0)
    same_fence = flag_above_fence(_values(spark, [1, 2, 3, 4, 5, 8.5]), "v").collect()
    assert not any(r.is_anomaly for r in same_fence)


def test_empty_input_gives_one_row_of_nulls(spark):
    row = exact_quantiles(_values(spark, [None]), "v", [0.25, 0.75]).collect()
    assert [tuple(r) for r in row] == [(0, None, None)]


def test_quantiles_are_exact_on_large_groups(spark):
    rng = random.Random(7)
    xs = [rng.gauss(0, 1) for _ in range(45_000)] + [3.0] * 500
    df = spark.createDataFrame([(i % 2, x) for i, x in enumerate(xs)], "g int, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"]).collect()}
    for g in (0, 1):
        ref = np.array([x for i, x in enumerate(xs) if i % 2 == g])
        for i, p in enumerate([0.1, 0.5, 0.9]):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(ref, p), abs=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6)), min_size=0, max_size=40))
def test_quantiles_match_numpy(spark, xs):
    row = exact_quantiles(_values(spark, xs), "v", [0.25, 0.5, 0.75]).first()
    present = [x for x in xs if x is not None]
    assert row.n == len(present)
    for i, p in enumerate([0.25, 0.5, 0.75]):
        if present:
            assert row[f"q{i}"] == pytest.approx(np.quantile(present, p), rel=1e-9, abs=1e-9)
        else:
            assert row[f"q{i}"] is None


def test_approx_fence_rank_error_is_bounded(spark):
    xs = list(range(1000))
    f = approx_fence(_values(spark, xs), "v").first()
    assert abs(f.q1 - 249.75) <= 0.01 * 1000 and abs(f.q3 - 749.25) <= 0.01 * 1000
    few = approx_fence(_values(spark, [1, 2, 3, 4, 5, 6, 7]), "v").first()
    assert abs(few.q1 - 2.5) <= 0.01 * 7 and abs(few.q3 - 5.5) <= 0.01 * 7
    assert tuple(approx_fence(_values(spark, [None]), "v").first()) == (None, None, None)


def test_zscore_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    model = ZScore(inputCols=["a", "b"], outputCols=["za", "zb"]).fit(df)
    rows = model.transform(df).orderBy("a").collect()
    assert [r.za for r in rows] == [-1.0, 0.0, 1.0]
    assert [r.zb for r in rows] == [0.0, 0.0, 0.0]


def test_zscore_rejects_null_naming_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 1.0)], "a double, bad double")
    with pytest.raises(ValueError, match="bad"):
        ZScore(inputCols=["a", "bad"], outputCols=["za", "zb"]).fit(df)


def test_log_offset(spark):
    df = spark.createDataFrame([(0.0,), (math.e - 1,)], "x double")
    out = [r.lx for r in LogOffset(inputCols=["x"], outputCols=["lx"]).transform(df).collect()]
    assert out == pytest.approx([0.0, 1.0])


def _planted(spark, partitions=3):
    centres = [(0, 0), (100, 0), (0, 100), (100, 100)]
    offsets = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
    rows = [
        (f"p{i:02d}", float(cx + dx), float(cy + dy))
        for i, ((cx, cy), (dx, dy)) in enumerate((c, o) for c in centres for o in offsets)
    ]
    return spark.createDataFrame(rows, "id string, a double, b double").repartition(partitions)


def test_planted_groups_give_optimal_costs(spark):
    best = best_runs(fit_runs(_planted(spark), ["a", "b"], "id", [2, 3, 4], 25, 100))
    assert best[2].cost == pytest.approx(40032)
    assert best[3].cost == pytest.approx(20032)
    assert best[4].cost == pytest.approx(32)
    assert best[4].sizes == [4, 4, 4, 4]


def test_kmeans_does_not_depend_on_partitioning(spark):
    a = [r.cost for r in fit_runs(_planted(spark, 1), ["a", "b"], "id", [3], 10, 5)]
    b = [r.cost for r in fit_runs(_planted(spark, 4), ["a", "b"], "id", [3], 10, 5)]
    assert a == pytest.approx(b)


def test_fewer_distinct_points_than_k_fails(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0)], "id string, x double")
    with pytest.raises(ValueError, match="distinct points"):
        fit_runs(df, ["x"], "id", [3], 5, 1)


def test_not_worse_than_mllib(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 1.0, size=(30, 2)) for c in [(0, 0), (6, 0), (0, 6), (6, 6), (3, 3)]])
    df = spark.createDataFrame([(f"q{i:03d}", float(x), float(y)) for i, (x, y) in enumerate(pts)], "id string, a double, b double")
    ours = best_runs(fit_runs(df, ["a", "b"], "id", [4], 25, 100))[4].cost
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    theirs = min(KMeans(k=4, seed=s).fit(vec).summary.trainingCost for s in range(5))
    assert ours <= theirs + 1e-6


def test_pipeline_labels_by_smallest_id_and_round_trips(spark, workdir):
    df = _planted(spark)
    pipe = Pipeline(
        stages=[
            ZScore(inputCols=["a", "b"], outputCols=["za", "zb"]),
            MultiStartKMeans(featuresCols=["za", "zb"], idCol="id", k=4, starts=10, seed=1),
        ]
    )
    model = pipe.fit(df)
    labels = {r.id: r.cluster for r in model.transform(df).collect()}
    assert labels["p00"] == "Cluster_1" and labels["p04"] == "Cluster_2"
    assert labels["p08"] == "Cluster_3" and labels["p12"] == "Cluster_4"
    path = f"{workdir}/model"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert {r.id: r.cluster for r in again.transform(df).collect()} == labels


def test_rank_within_groups_matches_sorting(spark):
    from pyspark.sql import functions as F

    from panelwatch.operators.ranking import rank_within_groups

    rng = random.Random(11)
    rows = [(rng.choice("abc"), float(rng.randint(0, 50)), f"id{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, d double, id string").repartition(7)
    got = {r.id: r.rank for r in rank_within_groups(df, "g", [F.desc("d"), F.asc("id")]).collect()}
    expected = {}
    for g in "abc":
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_rows_of_top_groups(spark):
    from panelwatch.operators.ranking import rows_of_top_groups

    rows = [("a", 1), ("b", 5), (None, 9), ("c", 4), ("a", 4), ("d", None), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = rows_of_top_groups(df, "k", "v", 3)
    # The null group takes a place but has no rows; "a" and "c" tie, and "a" comes first.
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("a", 4), ("b", 5)]
    assert got.columns == ["k", "v"]


def test_tied_values_in_a_large_group(spark):
    """60% of 20,000 values are equal: they are counted, not gathered."""
    xs = [0.0] * 12_000 + [float(i % 977) - 300 for i in range(8_000)]
    got = exact_quantiles(_values(spark, xs).repartition(6), "v", [0.1, 0.25, 0.5, 0.9, 1.0]).first()
    assert got.n == 20_000
    assert [got[f"q{i}"] for i in range(5)] == pytest.approx(list(np.quantile(xs, [0.1, 0.25, 0.5, 0.9, 1.0])))


def _lloyd(x, k, rng):
    centres = x[rng.choice(len(x), k, replace=False)]
    while True:
        own = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        means = np.array([x[own == j].mean(0) if (own == j).any() else centres[j] for j in range(k)])
        if np.allclose(means, centres):
            return float(((x - means[own]) ** 2).sum())
        centres = means


def test_costs_are_no_worse_than_the_best_of_random_starts(spark):
    x = np.random.default_rng(1).normal(size=(70, 4)) * [1, 2, 1, 3]
    df = spark.createDataFrame([(f"p{i:02d}", *map(float, p)) for i, p in enumerate(x)], "id string, a double, b double, c double, d double")
    best = best_runs(fit_runs(df, ["a", "b", "c", "d"], "id", [2, 3, 5, 8], 25, 100))
    for k, run in best.items():
        for seed in range(4):
            rng = np.random.default_rng(seed)
            assert run.cost <= min(_lloyd(x, k, rng) for _ in range(25)) + 1e-6
    costs = [best[k].cost for k in sorted(best)]
    assert costs == sorted(costs, reverse=True)


def test_a_fit_that_cannot_settle_fails(spark):
    # Points without groups, which a single pass does not settle.
    x = np.random.default_rng(4).normal(size=(300, 2))
    df = spark.createDataFrame([(f"p{i:03d}", float(a), float(b)) for i, (a, b) in enumerate(x)], "id string, a double, b double")
    with pytest.raises(ValueError, match="settled"):
        MultiStartKMeans(featuresCols=["a", "b"], idCol="id", k=4, starts=2, seed=1, maxIter=1).fit(df)


def test_swapping_centres_leaves_a_poor_partition():
    from panelwatch.operators.kmeans_starts import settle, swap_search

    x = np.array([(gx + dx, gy + dy) for gx, gy in [(0, 0), (90, 0), (0, 80), (99, 99)] for dx in (-1, 1) for dy in (-1, 1)], dtype=float)
    # Two centres in one group and one for two groups: no single point changes sides.
    poor = settle(x, np.array([[-1, 0], [1, 0], [90, 0], [50, 90]], dtype=float), 100)
    assert poor[0] > 1000
    best = swap_search(x, *poor, 100)
    assert settle(x, best, 100)[0] == pytest.approx(32)


def test_entity_features_equal_latest_rows_joined_with_history(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from panelwatch.operators.features import FEATURES, daily_features, entity_features

    day = [dt.date(2021, 1, d) for d in (1, 2, 3)]
    rows = [
        # A regular entity, one with a downward correction, one missing its last value,
        # one that ends a day early, and one below the size threshold.
        ("a", day[0], 100_000, 10, None), ("a", day[1], 150_000, 20, 50_000), ("a", day[2], 170_000, 25, 20_000),
        ("b", day[0], 300_000, 10, None), ("b", day[1], 290_000, 30, -10_000), ("b", day[2], 400_000, 35, 110_000),
        ("c", day[0], 200_000, 1, None), ("c", day[1], 210_000, 2, 10_000), ("c", day[2], None, 3, None),
        ("d", day[0], 500_000, 5, None), ("d", day[1], 600_000, 6, 100_000),
        ("e", day[0], 10, 0, None), ("e", day[1], 20, 0, 10), ("e", day[2], 30, 1, 10),
    ]
    panel = spark.createDataFrame(rows, "country string, date date, confirmed bigint, deaths bigint, daily_cases bigint")
    last = panel.agg(F.max("date")).first()[0]
    latest = panel.where(F.col("date") == last).select("country", "confirmed", "deaths")
    expected = (
        latest.join(daily_features(panel), "country")
        .where("confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed >= 100000")
        .withColumn("death_case_ratio", F.col("deaths") / F.col("confirmed"))
        .withColumn("death_case_percent", F.col("death_case_ratio") * 100.0)
        .select("country", *FEATURES)
    )
    got = entity_features(panel)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(r.country for r in got.collect()) == ["a", "b"]
