"""Clustering and fence queries on the stored test tables, checked by brute force.

These queries have no fixed output to compare with (the clusters come from a
fit), so each test recomputes what the query promises from the rows it is
built on, with NumPy on the collected small results.
"""

import numpy as np
import pytest

from panelwatch.plans import exploration, modeling

FEATURES = list(modeling.FEATURES)


def _type7(values, p):
    """Quantile interpolated at (n - 1) * p of the sorted values."""
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


def _fence(values):
    q1, q3 = _type7(values, 0.25), _type7(values, 0.75)
    return q1, q3, q3 + 1.5 * (q3 - q1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    """The k = 4 clustering and the standardized points it was fitted on."""
    clustering = modeling.Clustering(spark, data_dir)
    std = {r.country: [r[f] for f in FEATURES] for r in modeling.standardized_features(spark, data_dir).collect()}
    labels = {r.country: r.cluster for r in clustering.assignments().collect()}
    return clustering, std, labels


def _members(labels):
    out = {}
    for country, cluster in labels.items():
        out.setdefault(cluster, []).append(country)
    return out


def test_centres_and_distances_are_member_means(fitted):
    clustering, std, labels = fitted
    members = _members(labels)
    assert sorted(members) == ["Cluster_1", "Cluster_2", "Cluster_3", "Cluster_4"]
    means = {c: np.mean([std[m] for m in ms], axis=0) for c, ms in members.items()}
    for r in clustering.centres().collect():
        assert [r[f"{f}_centre"] for f in FEATURES] == pytest.approx(list(means[r.cluster]), abs=1e-9)
    for r in clustering.distances().collect():
        expected = float(np.sqrt(((np.array(std[r.country]) - means[r.cluster]) ** 2).sum()))
        assert r.distance_from_centre == pytest.approx(expected, abs=1e-9)


def test_labels_follow_smallest_member(fitted):
    _, _, labels = fitted
    firsts = sorted((min(ms), c) for c, ms in _members(labels).items())
    assert [c for _, c in firsts] == ["Cluster_1", "Cluster_2", "Cluster_3", "Cluster_4"]


def test_profiles_are_sizes_and_medians(fitted, spark, data_dir):
    clustering, _, labels = fitted
    raw = {r.country: r for r in modeling.country_features(spark, data_dir).collect()}
    members = _members(labels)
    profiles = clustering.profiles().collect()
    assert sum(r.number_of_countries for r in profiles) == len(raw)
    for r in profiles:
        ms = members[r.cluster]
        assert r.number_of_countries == len(ms)
        for f in modeling.RAW_WITHOUT_RATIO:
            assert r[f"median_{f}"] == pytest.approx(float(np.median([float(raw[m][f]) for m in ms])))


def test_distance_fences_and_target_flags(fitted):
    clustering, _, labels = fitted
    dist = {r.country: r.distance_from_centre for r in clustering.distances().collect()}
    members = _members(labels)
    for r in clustering.fences().collect():
        ds = [dist[m] for m in members[r.cluster]]
        q1, q3, upper = _fence(ds)
        assert (r.members, r.q1, r.q3) == (len(ds), pytest.approx(q1), pytest.approx(q3))
        assert r.upper_limit == pytest.approx(upper)
        assert r.flagged == sum(d > upper for d in ds)
    target = clustering.target_flags().collect()
    assert sorted(r.country for r in target) == sorted(members["Cluster_1"])
    _, _, upper = _fence([dist[m] for m in members["Cluster_1"]])
    for r in target:
        assert r.potential_anomaly == (r.distance_from_centre > upper)


def test_distance_ranking_counts_down_from_farthest(spark, data_dir, fitted):
    _, _, labels = fitted
    ranked = modeling.distance_ranking(spark, data_dir).collect()
    assert sorted(r.country for r in ranked) == sorted(labels)
    for cluster, ms in _members(labels).items():
        rows = sorted((r for r in ranked if r.cluster == cluster), key=lambda r: r.rank_in_cluster)
        assert [r.rank_in_cluster for r in rows] == list(range(1, len(ms) + 1))
        order = sorted(rows, key=lambda r: (-r.distance_from_centre, r.country))
        assert [r.country for r in rows] == [r.country for r in order]


def test_dual_flags_agree_with_each_method(spark, data_dir, fitted):
    clustering, _, _ = fitted
    dual = {r.country: r for r in modeling.dual_method_flags(spark, data_dir).collect()}
    ratio = {r.country: r.is_anomaly for r in exploration.ratio_flags(spark, data_dir).collect()}
    distance = {r.country: r.potential_anomaly for r in clustering.target_flags().collect()}
    assert sorted(dual) == sorted(ratio)
    for country, r in dual.items():
        assert r.ratio_anomaly == ratio[country]
        assert r.distance_anomaly == distance.get(country, False)


def test_restart_costs_reach_the_fitted_cost(spark, data_dir, fitted):
    clustering, _, _ = fitted
    costs = modeling.kmeans_restart_costs(spark, data_dir).collect()
    assert sorted(r.start for r in costs) == list(range(1, 26))
    complete = [r.total_withinss for r in costs if r.smallest_cluster > 0]
    assert min(complete) == pytest.approx(clustering.model.stages[-1].getOrDefault("cost"))


def test_member_flags_use_each_clusters_own_fence(spark, data_dir, fitted):
    _, _, labels = fitted
    rows = {r.country: r for r in modeling.member_distance_flags(spark, data_dir).collect()}
    assert sorted(rows) == sorted(labels)
    for members in _members(labels).values():
        _, _, upper = _fence([rows[m].distance_from_centre for m in members])
        middle = float(np.median([rows[m].death_case_percent for m in members]))
        for m in members:
            assert rows[m].cluster == labels[m]
            assert rows[m].upper_limit == pytest.approx(upper) and rows[m].cluster_median_percent == pytest.approx(middle)
            assert rows[m].potential_anomaly == (rows[m].distance_from_centre > rows[m].upper_limit)
            assert not (len(members) == 1 and rows[m].potential_anomaly)


def test_points_and_anomalies_follow_the_clusters(spark, data_dir, fitted):
    clustering, _, labels = fitted
    points = {r.country: (r.confirmed, r.death_case_percent, r.cluster) for r in modeling.cluster_points(spark, data_dir).collect()}
    raw = {r.country: r for r in clustering.features.collect()}
    assert points == {c: (raw[c].confirmed, raw[c].death_case_percent, label) for c, label in labels.items()}
    flagged = {r.country for r in clustering.target_flags().collect() if r.potential_anomaly}
    assert {r.country for r in modeling.cluster_anomalies(spark, data_dir).collect()} == flagged


def test_outlier_job_stores_its_tables_and_all_elbow_rows(spark, data_root, workdir):
    from pyspark.ml import PipelineModel

    from panelwatch.plans import jobs

    flags = jobs.cluster_outlier_job(spark, f"{data_root}/sf0.01", workdir)
    elbow = {r.clusters: r.total_withinss for r in spark.read.parquet(f"{workdir}/elbow").collect()}
    assert sorted(elbow) == list(range(2, 9))
    # Seven countries are eligible, so eight clusters cannot be filled, and seven fit each exactly.
    assert elbow[8] is None and elbow[7] == pytest.approx(0)
    assert all(elbow[k] >= elbow[k + 1] for k in range(2, 7))
    sizes = {r.cluster: r.number_of_countries for r in spark.read.parquet(f"{workdir}/cluster_profiles").collect()}
    assert sizes["Cluster_1"] == flags.count() and sum(sizes.values()) == 7
    assert spark.read.parquet(f"{workdir}/cluster_centres").count() == 4
    assert spark.read.parquet(f"{workdir}/centre_distances").count() == 7
    assert len(PipelineModel.load(f"{workdir}/outlier_model").stages) == 3


def test_elbow_costs_are_bounded_by_one_cluster(spark, data_root):
    data_dir = f"{data_root}/odd"
    std = np.array([[r[f] for f in FEATURES] for r in modeling.standardized_features(spark, data_dir).collect()])
    elbow = {r.clusters: r.total_withinss for r in modeling.elbow_sweep(spark, data_dir).collect()}
    assert sorted(elbow) == list(range(2, 9))
    # Splitting the points and using each part's mean never costs more than one common mean.
    total = float(((std - std.mean(axis=0)) ** 2).sum())
    assert all(0 <= c <= total + 1e-9 for c in elbow.values())


def test_elbow_fails_with_fewer_distinct_points_than_k(spark, data_root):
    with pytest.raises(Exception, match="distinct points"):
        modeling.elbow_sweep(spark, f"{data_root}/sf0.01").collect()


def test_approx_fence_keeps_rank_error_bound(spark, data_dir):
    exact = sorted(r.death_case_percent for r in exploration.latest_ratios(spark, data_dir).collect())
    rows = exploration.approx_ratio_fence(spark, data_dir).collect()
    assert len(rows) == len(exact)
    n = len(exact)
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        value = rows[0][name]
        assert all(r[name] == value for r in rows)
        ranks = [i for i, v in enumerate(exact) if v == value]
        assert any(abs(i - (n - 1) * p) <= 0.01 * n for i in ranks) or value == pytest.approx(_type7(exact, p))
    for r in rows:
        assert r.is_anomaly == (r.death_case_percent > r.upper_limit)


def test_saved_model_labels_new_rows_like_the_fit(spark, data_root, workdir):
    from pyspark.ml import PipelineModel

    from panelwatch.plans import jobs

    data_dir = f"{data_root}/sf0.01"
    out = f"{workdir}/assignments"
    labels = {r.country: r.cluster for r in jobs.cluster_assignments(spark, data_dir, out).collect()}
    model = PipelineModel.load(f"{out}/assignment_model")
    again = model.transform(modeling.country_features(spark, data_dir)).select("country", "cluster").collect()
    assert {r.country: r.cluster for r in again} == labels


def test_state_cluster_outliers_by_brute_force(spark, data_dir):
    raw = {(r.state, r.country): r for r in modeling.state_features(spark, data_dir).collect()}
    keys = sorted(raw)
    x = np.array([[float(raw[k][f]) for f in FEATURES] for k in keys])
    for i, f in enumerate(FEATURES):
        if f in modeling.LOGGED:
            x[:, i] = np.log(x[:, i] + 1.0)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    rows = modeling.state_cluster_outliers(spark, data_dir).collect()
    members = [(r.state, r.country) for r in rows]
    # Cluster_1 is the cluster of the smallest (state, country).
    assert keys[0] in members and len(set(members)) == len(members)
    points = np.array([z[keys.index(m)] for m in members])
    centre = points.mean(axis=0)
    dist = np.sqrt(((points - centre) ** 2).sum(axis=1))
    _, _, upper = _fence(list(dist))
    for r, d in zip(rows, dist):
        assert r.distance_from_centre == pytest.approx(float(d), abs=1e-9)
        assert r.potential_anomaly == (float(d) > upper)
        assert r.confirmed == raw[(r.state, r.country)].confirmed
