"""Clustering of integer vectors, against a plain version on small made-up vectors."""

import hashlib
import math
import random

import pytest

from panelwatch.llm.centroids import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain_clusters(rows, dims, k=8, rounds=10):
    """Every distance written out with Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for j, group in members.items():
            centroids[j] = [sum(column) // len(group) for column in zip(*group)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def made_up(spark, seed, n, dims):
    """Coarse values, so that ties and empty clusters occur, and vectors that do not count."""
    rng = random.Random(seed)
    rows = [(i, [float(rng.choice([-2, -0.5, 0.0, 0.25, 1.001])) for _ in range(dims)]) for i in range(n)]
    rows += [(n, None), (n + 1, []), (n + 2, [0.5] * (dims - 1)), (n + 3, [None] + [0.5] * (dims - 1))]
    rows += [(n + 4, [math.nan] * dims), (n + 5, [math.inf] * dims), *rows[:5]]
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    return frame, [(i, v and [None if x is None else float(x) for x in v]) for i, v in ((r["vec_id"], r["embedding"]) for r in frame.collect())]


@pytest.mark.parametrize("seed, n, dims", [(1, 200, 3), (2, 60, 64), (3, 5, 2), (4, 40, 1)])
def test_clusters_equal_the_plain_version(spark, seed, n, dims):
    frame, rows = made_up(spark, seed, n, dims)
    got, centroids = cluster_vectors(frame.repartition(7), dims=dims)
    expected, at = plain_clusters(rows, dims)
    assert sorted(map(tuple, got.collect())) == expected
    assert centroids == at


def test_no_vectors_and_components_beyond_64_bits(spark):
    empty, centroids = cluster_vectors(spark.createDataFrame([(1, None, "", "")], SCHEMA))
    assert empty.collect() == [] and centroids == []
    with pytest.raises(Exception, match="vector 7 has a component beyond"):
        cluster_vectors(spark.createDataFrame([(7, [1e30, 0.0], "", "")], SCHEMA), dims=2)


def test_query_columns(spark, workdir):
    frame, rows = made_up(spark, 5, 100, 64)
    frame.write.parquet(f"{workdir}/embeddings.parquet")
    expected, centroids = plain_clusters(rows, 64)
    got = sorted(embedding_clusters(spark, workdir).collect())
    assert [tuple(r)[:3] for r in got] == expected
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in expected)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
