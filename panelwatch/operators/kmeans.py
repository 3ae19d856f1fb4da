"""Seeded multi-start k-means (Lloyd's algorithm) over a distributed point set.

A *run* is one (k, start) pair. Its first centres come from a bounded sample of
distinct points (see :mod:`panelwatch.operators.kmeans_starts`) that depends on
neither the partitioning nor the engine. Start 0 of each k is the outcome of a
search that swaps centres, begun at the best of the other starts. Each iteration then makes **one** pass over the
points for all unfinished runs at once: the current centres (at most
runs x k x features numbers, independent of the data size) travel with the
task, every point picks its nearest centre in each run (lowest index on
ties), and each partition emits only its per-(run, cluster) count, sums and
squared distances, which Spark adds up by (run, cluster). Only those sums
come back to the driver. The arithmetic inside a partition is vectorized
NumPy over Arrow batches. An empty cluster keeps its centre. A run settles
when no centre moves by more than ``tol`` (squared). Runs that begin at the
same centres are one run.

The settled start 0 can still be improved by moving a single point to another
cluster, because that moves both means. One more pass finds the move that
lowers the cost most; it is made, and the run settles again, until no
move helps.

The best run of each k has the lowest within-cluster sum of squares among
settled runs whose k clusters are all non-empty; ties go to the lower start.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasPredictionCol, HasSeed, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwatch.operators.kmeans_starts import refined_starts, sample_points


def _num(v: float) -> str:
    return f"{v:.17E}D"


def centres_sql(runs: list[list[list[float]]]) -> str:
    """A SQL literal ``ARRAY<ARRAY<ARRAY<DOUBLE>>>``: runs -> centres -> coordinates."""
    return (
        "array("
        + ", ".join(
            "array(" + ", ".join("array(" + ", ".join(_num(v) for v in c) + ")" for c in run) + ")" for run in runs
        )
        + ")"
    )


# Squared distances from point _kx to each centre of a run.
_DIST = "transform({C}, c -> aggregate(zip_with(_kx, c, (a, b) -> (a - b) * (a - b)), 0D, (s, v) -> s + v))"


def _nearest_sql(centres: str) -> str:
    """Per run: struct(run index, nearest centre index, squared distance), for point ``_kx``."""
    dist = _DIST.format(C="C")
    return (
        f"transform({centres}, (C, r) -> named_struct('run', r, "
        f"'j', array_position({dist}, array_min({dist})) - 1, 'd2', array_min({dist})))"
    )


#: A single-point move must lower the cost by more than this share of it.
MIN_GAIN = 1e-9


@dataclass
class Run:
    k: int
    start: int
    centres: list[list[float]]
    iterations: int = 0
    converged: bool = False
    cost: float = float("nan")
    sizes: list[int] | None = None


def _points(df: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    return df.select(
        F.col(id_col).cast("string").alias("id"),
        *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)],
    )


def _matrix(pdf: pd.DataFrame, dims: int) -> np.ndarray:
    return pdf[[f"_f{i}" for i in range(dims)]].to_numpy(dtype=np.float64)


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    j = d2.argmin(axis=1)
    return j, d2[np.arange(len(x)), j]


def _assignment_sums(points: DataFrame, runs: list[Run], dims: int) -> dict[tuple[int, int], tuple[int, list[float], float]]:
    """One pass: per (run, cluster) the count, coordinate sums and squared distances."""
    centres = [np.array(r.centres) for r in runs]
    schema = "run int, j int, n bigint, d2 double, " + ", ".join(f"s{d} double" for d in range(dims))

    def partials(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf, dims)
            out = []
            for r, c in enumerate(centres):
                j, d2 = _nearest(x, c)
                k = len(c)
                n = np.bincount(j, minlength=k)
                cost = np.bincount(j, weights=d2, minlength=k)
                sums = np.zeros((k, dims))
                np.add.at(sums, j, x)
                for q in np.nonzero(n)[0]:
                    out.append((r, int(q), int(n[q]), float(cost[q]), *sums[q].tolist()))
            yield pd.DataFrame(out, columns=["run", "j", "n", "d2", *[f"s{d}" for d in range(dims)]])

    rows = (
        points.mapInPandas(partials, schema)
        .groupBy("run", "j")
        .agg(F.sum("n").alias("n"), F.sum("d2").alias("d2"), *[F.sum(f"s{d}").alias(f"s{d}") for d in range(dims)])
        .collect()
    )
    return {(r["run"], r["j"]): (r["n"], [r[f"s{d}"] for d in range(dims)], r["d2"]) for r in rows}


def _settle(points: DataFrame, runs: list[Run], dims: int, max_iter: int, tol: float) -> None:
    """Lloyd's passes over the unsettled runs, until their centres rest or ``max_iter`` passes are made."""
    for _ in range(max_iter):
        live = [r for r in runs if not r.converged]
        if not live:
            return
        sums = _assignment_sums(points, live, dims)
        for i, run in enumerate(live):
            # Cost and sizes of the assignment to the centres this pass started from.
            run.sizes = [sums.get((i, j), (0, None, 0.0))[0] for j in range(run.k)]
            run.cost = float(sum(sums.get((i, j), (0, None, 0.0))[2] or 0.0 for j in range(run.k)))
            means = [[v / sums[i, j][0] for v in sums[i, j][1]] if (i, j) in sums else old for j, old in enumerate(run.centres)]
            moved = max(sum((a - b) ** 2 for a, b in zip(c, old)) for c, old in zip(means, run.centres))
            run.centres = means
            run.iterations += 1
            run.converged = moved <= tol


def _best_moves(points: DataFrame, runs: list[Run], dims: int) -> dict[int, tuple[list[float], int, int]]:
    """Per run, the point whose move to another cluster lowers the cost most, with both clusters; ties by id.

    Taking a point out of a cluster of n saves n / (n - 1) times its squared
    distance to the mean; adding it to one of m costs m / (m + 1) times.
    """
    state = [(np.array(r.centres), np.array(r.sizes, dtype=float), MIN_GAIN * max(r.cost, 1.0)) for r in runs]

    def propose(batches):
        best: dict[int, tuple] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x, ids = _matrix(pdf, dims), pdf["id"].astype(str).to_numpy()
            rows = np.arange(len(x))
            for r, (centres, sizes, least) in enumerate(state):
                d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
                own = d2.argmin(axis=1)
                saved = d2[rows, own] * np.where(sizes[own] > 1, sizes[own] / np.maximum(sizes[own] - 1, 1), 0.0)
                added = d2 * sizes / (sizes + 1)
                added[rows, own] = np.inf
                to = added.argmin(axis=1)
                gain = saved - added[rows, to]
                ties = np.flatnonzero(gain == gain.max())
                p = ties[ids[ties].argmin()]
                found = (-float(gain[p]), ids[p], x[p].tolist(), int(own[p]), int(to[p]))
                if gain[p] > least and (r not in best or found[:2] < best[r][:2]):
                    best[r] = found
        yield pd.DataFrame([(r, *b) for r, b in best.items()], columns=["run", "loss", "id", "x", "from", "to"])

    moves = (
        points.mapInPandas(propose, "run int, loss double, id string, x array<double>, from int, to int")
        .groupBy("run")
        .agg(F.min_by(F.struct("x", "from", "to"), F.struct("loss", "id")).alias("move"))
        .collect()
    )
    return {m["run"]: tuple(m["move"]) for m in moves}


def _move(run: Run, x: list[float], source: int, target: int) -> None:
    """Move a point between two clusters of a settled run: their means follow, and the run has to settle again."""
    for cluster, change in ((source, -1), (target, 1)):
        n = run.sizes[cluster]
        run.centres[cluster] = [(n * c + change * v) / (n + change) for c, v in zip(run.centres[cluster], x)]
        run.sizes[cluster] = n + change
    run.converged = False


def fit_runs(
    df: DataFrame,
    features: list[str],
    id_col: str,
    ks: list[int],
    starts: int,
    seed: int,
    max_iter: int = 100,
    tol: float = 1e-12,
) -> list[Run]:
    """Fit every (k, start) run; returns them with final centres, cost and sizes, start 0 among them.

    ``max_iter`` bounds the passes a run may take to settle, anew after each
    single-point move; a run that needs more stays unconverged.
    """
    points = _points(df, id_col, features)
    if df.sparkSession.sparkContext.getCheckpointDir():
        # Reliable copy in the shared folder: lineage is cut for the passes.
        points = points.checkpoint(eager=True)
    else:
        points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dims = len(features)
        sample = sample_points(points, [f"_f{i}" for i in range(dims)], seed)
        if len(sample) < max(ks):
            raise ValueError(f"{len(sample)} distinct points, fewer than k={max(ks)}")
        runs, same = [], {}
        for k in ks:
            for start, centres in enumerate(refined_starts(sample, k, starts, seed, max_iter)):
                ordered = sorted(centres.tolist())
                runs.append(Run(k, start, ordered))
                same.setdefault(tuple(round(v, 9) for centre in ordered for v in centre), []).append(runs[-1])
        _settle(points, [group[0] for group in same.values()], dims, max_iter, tol)
        for first, *others in same.values():
            for run in others:
                run.__dict__.update(first.__dict__ | {"start": run.start, "centres": [*first.centres], "sizes": [*first.sizes]})
        open_runs = [run for run in runs if run.start == 0]
        while open_runs := [run for run in open_runs if run.converged]:
            moves = _best_moves(points, open_runs, dims)
            for i, move in moves.items():
                _move(open_runs[i], *move)
            open_runs = [open_runs[i] for i in moves]
            _settle(points, open_runs, dims, max_iter, tol)
        return runs
    finally:
        points.unpersist()


def best_runs(runs: list[Run]) -> dict[int, Run]:
    """Per k, the settled run of lowest cost with no empty cluster (lowest start on ties)."""
    best: dict[int, Run] = {}
    for run in sorted(runs, key=lambda r: (r.k, round(r.cost, 9), r.start)):
        if run.converged and all(run.sizes):
            best.setdefault(run.k, run)
    missing = sorted({r.k for r in runs} - set(best))
    if missing:
        raise ValueError(f"no start for k={missing} settled with all clusters filled; raise maxIter or starts")
    return best


class _KMeansParams(HasPredictionCol, HasSeed, HasMaxIter, HasTol):
    k = Param(Params._dummy(), "k", "number of clusters", TypeConverters.toInt)
    starts = Param(Params._dummy(), "starts", "number of seeded starts", TypeConverters.toInt)
    featuresCols = Param(Params._dummy(), "featuresCols", "feature columns", TypeConverters.toListString)
    idCol = Param(Params._dummy(), "idCol", "point id column, used to seed the starts", TypeConverters.toString)
    labelPrefix = Param(Params._dummy(), "labelPrefix", "prefix of cluster labels", TypeConverters.toString)
    candidateKs = Param(
        Params._dummy(), "candidateKs", "further k values fitted in the same passes (elbow sweep)", TypeConverters.toListInt
    )


class MultiStartKMeans(Estimator, _KMeansParams, DefaultParamsReadable, DefaultParamsWritable):
    """k-means keeping the best of ``starts`` seeded runs.

    Clusters are labelled ``<labelPrefix>1`` … in the order of each
    cluster's smallest point id, so labels do not depend on the run order.
    """

    @keyword_only
    def __init__(
        self,
        *,
        featuresCols=None,
        idCol="id",
        k=4,
        starts=25,
        seed=100,
        maxIter=100,
        tol=1e-12,
        predictionCol="cluster",
        labelPrefix="Cluster_",
        candidateKs=None,
    ):
        super().__init__()
        self._setDefault(
            idCol="id",
            k=4,
            starts=25,
            seed=100,
            maxIter=100,
            tol=1e-12,
            predictionCol="cluster",
            labelPrefix="Cluster_",
            candidateKs=[],
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MultiStartKMeansModel":
        features = self.getOrDefault(self.featuresCols)
        k = self.getOrDefault(self.k)
        ks = sorted({k, *self.getOrDefault(self.candidateKs)})
        runs = fit_runs(
            dataset,
            features,
            self.getOrDefault(self.idCol),
            ks,
            self.getOrDefault(self.starts),
            self.getOrDefault(self.seed),
            self.getOrDefault(self.maxIter),
            self.getOrDefault(self.tol),
        )
        best = best_runs([r for r in runs if r.k == k])[k]
        model = MultiStartKMeansModel(
            featuresCols=features,
            predictionCol=self.getOrDefault(self.predictionCol),
            labelPrefix=self.getOrDefault(self.labelPrefix),
            centres=json.dumps(best.centres),
            cost=best.cost,
            runCosts=json.dumps([[r.k, r.start, r.cost, r.iterations, r.converged, min(r.sizes)] for r in runs]),
        )
        model = self._copyValues(model)
        return model.ordered_by_smallest_id(dataset, self.getOrDefault(self.idCol))


class MultiStartKMeansModel(Model, _KMeansParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted centres; ``transform`` labels each row with its nearest centre."""

    centres = Param(Params._dummy(), "centres", "centres as JSON", TypeConverters.toString)
    cost = Param(Params._dummy(), "cost", "within-cluster sum of squares on the fitted rows", TypeConverters.toFloat)
    runCosts = Param(
        Params._dummy(),
        "runCosts",
        "k, start, cost, iterations, converged and smallest cluster size of each run, as JSON",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        featuresCols=None,
        predictionCol="cluster",
        labelPrefix="Cluster_",
        centres=None,
        cost=None,
        runCosts=None,
        idCol="id",
        k=4,
        starts=25,
        seed=100,
        maxIter=100,
        tol=1e-12,
        candidateKs=None,
    ):
        super().__init__()
        self._setDefault(predictionCol="cluster", labelPrefix="Cluster_")
        self._set(**self._input_kwargs)

    def clusterCentres(self) -> list[list[float]]:
        return json.loads(self.getOrDefault(self.centres))

    def runCostTable(self) -> list[tuple[int, int, float, int, bool, int]]:
        """(k, start, cost, iterations, converged, smallest cluster) of every run fitted."""
        return [tuple(r) for r in json.loads(self.getOrDefault(self.runCosts))]

    def elbow(self) -> list[tuple[int, float]]:
        """Per k fitted: the lowest cost of a settled run without an empty cluster."""
        best: dict[int, float] = {}
        for k, _, cost, _, converged, smallest in self.runCostTable():
            if converged and smallest > 0:
                best[k] = min(cost, best.get(k, cost))
        return sorted(best.items())

    def _point(self) -> Column:
        return F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.featuresCols)])

    def _nearest(self) -> Column:
        """Index of the nearest centre of the point in column ``_kx`` (lowest index on ties)."""
        lit = centres_sql([self.clusterCentres()])
        return F.expr(f"element_at({_nearest_sql(lit)}, 1).j")

    def ordered_by_smallest_id(self, dataset: DataFrame, id_col: str) -> "MultiStartKMeansModel":
        """Reorder the centres so that cluster 1 holds the smallest id, cluster 2 the next, …"""
        firsts = (
            dataset.select(F.col(id_col).alias("_id"), self._point().alias("_kx"))
            .select("_id", self._nearest().alias("_j"))
            .groupBy("_j")
            .agg(F.min("_id").alias("_first"))
            .collect()
        )
        order = [row["_j"] for row in sorted(firsts, key=lambda r: r["_first"])]
        centres = self.clusterCentres()
        order += [j for j in range(len(centres)) if j not in order]
        self._set(centres=json.dumps([centres[j] for j in order]))
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prefix = self.getOrDefault(self.labelPrefix)
        out = self.getOrDefault(self.predictionCol)
        cols = [c for c in dataset.columns if c != out]
        return (
            dataset.withColumn("_kx", self._point())
            .withColumn(out, F.concat(F.lit(prefix), (self._nearest() + 1).cast("string")))
            .select(*cols, out)
        )


# The partition kernels of this module run in executors' Python workers.
# Shipping them by value means executors need NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
