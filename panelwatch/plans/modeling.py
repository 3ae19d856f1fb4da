"""Model-based detection: cluster eligible countries and flag those far from their centre.

The features are computed once per query and materialized (checkpointed to
the shared folder when one is set), since preprocessing, the k-means passes
and the scoring all read them again.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.operators.features import FEATURES, LOGGED, entity_features
from panelwatch.operators.kmeans import MultiStartKMeans, best_runs, fit_runs
from panelwatch.operators.preprocessing import LogOffset, ZScore
from panelwatch.operators.quantiles import exact_quantiles, flag_above_fence, iqr_fence
from panelwatch.operators.ranking import rank_within_groups
from panelwatch.plans.inputs import GLOBAL_PANEL_SQL, global_panel_of, materialize, regional_panel_of

K = 4
STARTS = 25
SEED = 100
SWEEP = tuple(range(2, 9))
TARGET = "Cluster_1"
#: Share of the variance that the common pattern of the features holds.
PATTERN_SHARE = 0.9
Z = {f: f"z_{f}" for f in FEATURES}
RAW_WITHOUT_RATIO = [f for f in FEATURES if f != "death_case_ratio"]


def country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven raw clustering features of each eligible country."""
    return entity_features(global_panel_of(spark, data_dir))


def country_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country over all dates: peak daily cases, their sample deviation, downward corrections."""
    from panelwatch.operators.features import daily_features

    return daily_features(global_panel_of(spark, data_dir))


def preprocessing_stages() -> list:
    logged = [f"_log_{f}" for f in LOGGED]
    scaled_inputs = [f"_log_{f}" if f in LOGGED else f for f in FEATURES]
    return [
        LogOffset(inputCols=list(LOGGED), outputCols=logged, offset=1.0),
        ZScore(inputCols=scaled_inputs, outputCols=[Z[f] for f in FEATURES]),
    ]


def cluster_pipeline(k: int = K, starts: int = STARTS, seed: int = SEED, sweep=(), id_col: str = "country") -> Pipeline:
    """ln(x + 1), z-scoring and multi-start k-means, fitted together on raw features.

    ``sweep`` lists further k values fitted in the same passes; their best
    costs are kept in the model (its elbow table).
    """
    kmeans = MultiStartKMeans(
        featuresCols=[Z[f] for f in FEATURES],
        idCol=id_col,
        k=k,
        starts=starts,
        seed=seed,
        predictionCol="cluster",
        candidateKs=list(sweep),
    )
    return Pipeline(stages=[*preprocessing_stages(), kmeans])


def _standardize(features: DataFrame) -> DataFrame:
    model = Pipeline(stages=preprocessing_stages()).fit(features)
    return model.transform(features).select("country", *[F.col(Z[f]).alias(f) for f in FEATURES])


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features after ln(x + 1) of the size features and z-scoring over eligible countries."""
    return _standardize(materialize(country_features(spark, data_dir)))


def _sweep(spark: SparkSession, data_dir: str, ks, starts: int = STARTS, seed: int = SEED):
    std = materialize(standardized_features(spark, data_dir))
    return fit_runs(std, list(FEATURES), "country", list(ks), starts, seed)


def elbow_table(spark: SparkSession, runs) -> DataFrame:
    best = best_runs(runs)
    rows = [(k, float(best[k].cost)) for k in sorted(best)]
    return spark.createDataFrame(rows, "clusters int, total_withinss double")


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best within-cluster sum of squares over 25 seeded starts and a search from the best of them, for each k from 2 to 8."""
    return elbow_table(spark, _sweep(spark, data_dir, SWEEP))


def kmeans_restart_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, passes and convergence of each of the 25 seeded starts at k = 4."""
    runs = _sweep(spark, data_dir, [K])
    rows = [(r.start, float(r.cost), r.iterations, r.converged, min(r.sizes)) for r in runs if r.start]
    return spark.createDataFrame(
        rows, "start int, total_withinss double, iterations int, converged boolean, smallest_cluster bigint"
    )


class Clustering:
    """A fitted clustering of the eligible countries and the frames derived from it."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        k: int = K,
        starts: int = STARTS,
        seed: int = SEED,
        sweep=(),
        features: DataFrame | None = None,
        key: str = "country",
    ):
        """Fit on ``features`` (one row per entity: ``key`` and the seven raw
        features), by default the eligible countries of ``data_dir``."""
        self.key = key
        if features is None:
            features = country_features(spark, data_dir)
        self.features = materialize(features)
        self.sweep = sweep
        if sweep:
            # Only k values that the distinct points can fill; log and z-score keep rows distinct.
            distinct = self.features.select(*FEATURES).distinct().count()
            sweep = [s for s in sweep if s <= distinct]
        self.model: PipelineModel = cluster_pipeline(k, starts, seed, sweep, id_col=key).fit(self.features)
        labelled = self.model.transform(self.features)
        self.labelled = materialize(labelled.select(key, *FEATURES, *[Z[f] for f in FEATURES], "cluster"))

    def elbow(self, spark: SparkSession) -> DataFrame:
        """Best cost of each k asked for; null where the distinct points cannot fill k clusters."""
        costs = dict(self.model.stages[-1].elbow())
        rows = [(k, costs.get(k)) for k in self.sweep]
        return spark.createDataFrame(rows, "clusters int, total_withinss double")

    def assignments(self) -> DataFrame:
        return self.labelled.select(self.key, *FEATURES, "cluster")

    def centres(self) -> DataFrame:
        return self.labelled.groupBy("cluster").agg(*[F.avg(Z[f]).alias(f"{f}_centre") for f in FEATURES])

    def distances(self) -> DataFrame:
        # At most k rows: the centres are broadcast to every member.
        joined = self.labelled.join(F.broadcast(self.centres()), "cluster", "left")
        total = None
        for f in FEATURES:
            d = F.col(Z[f]) - F.col(f"{f}_centre")
            total = d * d if total is None else total + d * d
        return joined.select(self.key, *FEATURES, "cluster", F.sqrt(total).alias("distance_from_centre"))

    def fences(self) -> DataFrame:
        dist = self.distances()
        fence = iqr_fence(dist, "distance_from_centre", by=["cluster"])
        flagged = dist.join(fence.select("cluster", "upper_limit"), "cluster").groupBy("cluster").agg(
            F.count_if(F.col("distance_from_centre") > F.col("upper_limit")).alias("flagged")
        )
        return fence.join(flagged, "cluster", "left").select(
            "cluster", F.col("n").alias("members"), "q1", "q3", "upper_limit", "flagged"
        )

    def target_flags(self, target: str = TARGET) -> DataFrame:
        members = self.distances().where(F.col("cluster") == target)
        flagged = flag_above_fence(members, "distance_from_centre", flag="potential_anomaly")
        return flagged.select(self.key, *RAW_WITHOUT_RATIO, "distance_from_centre", "potential_anomaly").orderBy(
            F.desc("potential_anomaly"), F.desc("distance_from_centre"), self.key
        )

    def member_flags(self) -> DataFrame:
        """Every member against the distance fence of its own cluster, with the cluster's median percentage."""
        members = self.distances()
        fences = iqr_fence(members, "distance_from_centre", by=["cluster"]).select("cluster", "upper_limit")
        medians = exact_quantiles(members, "death_case_percent", [0.5], by=["cluster"], names=["cluster_median_percent"])
        return members.join(fences, "cluster").join(medians, "cluster").select(
            self.key,
            "cluster",
            "death_case_percent",
            "cluster_median_percent",
            "distance_from_centre",
            "upper_limit",
            (F.col("distance_from_centre") > F.col("upper_limit")).alias("potential_anomaly"),
        )

    def profiles(self) -> DataFrame:
        a = self.assignments()
        sizes = a.groupBy("cluster").agg(F.count(F.lit(1)).alias("number_of_countries"))
        long = a.select(
            "cluster",
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in RAW_WITHOUT_RATIO])
            ).alias("_f"),
        ).select("cluster", "_f.feature", "_f.v")
        medians = exact_quantiles(long, "v", [0.5], by=["cluster", "feature"], names=["median"])
        wide = medians.groupBy("cluster").agg(
            *[F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f"median_{f}") for f in RAW_WITHOUT_RATIO]
        )
        return sizes.join(wide, "cluster", "left").select(
            "cluster", "number_of_countries", *[f"median_{f}" for f in RAW_WITHOUT_RATIO]
        )


def state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven raw clustering features of each eligible state, keyed by state and country.

    As for countries: latest totals on the regional panel's last date (both
    measures present, at least 100,000 cases) with the history features of
    the state's daily cases.
    """
    return entity_features(regional_panel_of(spark, data_dir), key=["state", "country"])


def state_cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster eligible states with k = 4 and flag Cluster_1 members far from its centre.

    The country method applied to states: ln(x + 1) and z-scoring of the
    seven features, best of 25 seeded k-means starts, clusters labelled by
    their smallest (state, country) member, and the upper 1.5 x IQR fence of
    Cluster_1's distances from its centre. A state name used in two
    countries is two entities.
    """
    features = state_features(spark, data_dir).select(F.struct("state", "country").alias("place"), *FEATURES)
    flags = Clustering(spark, data_dir, features=features, key="place").target_flags()
    return flags.select("place.state", "place.country", *RAW_WITHOUT_RATIO, "distance_from_centre", "potential_anomaly")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and median raw features of each cluster."""
    return Clustering(spark, data_dir).profiles()


def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, death percentage and cluster of each eligible country."""
    return Clustering(spark, data_dir).assignments().select("country", "confirmed", "death_case_percent", "cluster")


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's centre in standardized units: the mean of its members."""
    return Clustering(spark, data_dir).centres()


def centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized distance of each eligible country to its own cluster's centre."""
    return Clustering(spark, data_dir).distances().select("country", "cluster", "distance_from_centre")


def distance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with cluster, percentage and distance, ranked farthest first within each cluster."""
    dist = Clustering(spark, data_dir).distances().select("country", "cluster", "death_case_percent", "distance_from_centre")
    return rank_within_groups(
        dist, "cluster", [F.desc("distance_from_centre"), F.asc("country")], rank="rank_in_cluster"
    ).select("country", "cluster", "death_case_percent", "distance_from_centre", "rank_in_cluster").orderBy(
        "cluster", "rank_in_cluster"
    )


def cluster_distance_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: members, distance quartiles, upper fence and how many exceed it."""
    return Clustering(spark, data_dir).fences()


def cluster_distance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of Cluster_1 with their distance and whether it exceeds the cluster's fence."""
    return Clustering(spark, data_dir).target_flags()


def cluster_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the members of Cluster_1 beyond its distance fence."""
    return cluster_distance_flags(spark, data_dir).where("potential_anomaly")


def member_distance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible country with its distance from its cluster's centre and whether the cluster's fence flags it."""
    return Clustering(spark, data_dir).member_flags()


def dual_method_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible country: flagged by the ratio fence, by the Cluster_1 distance fence, or both.

    The clustering's features hold the percentages of the same countries, so
    the inputs are read once.
    """
    clustering = Clustering(spark, data_dir)
    flagged = flag_above_fence(clustering.features, "death_case_percent")
    ratios = flagged.select("country", "death_case_percent", F.col("is_anomaly").alias("ratio_anomaly"))
    distance = clustering.target_flags().select("country", F.col("potential_anomaly").alias("_d"))
    joined = ratios.join(distance, "country", "left")
    return joined.select(
        "country", "death_case_percent", "ratio_anomaly", F.coalesce(F.col("_d"), F.lit(False)).alias("distance_anomaly")
    )


def pattern_residuals(points: DataFrame, key: str, columns: list[str], share: float = PATTERN_SHARE) -> DataFrame:
    """Distance of each point from the space of the leading principal components that hold ``share`` of the variance.

    The covariance matrix is summed where the points are; only that, with one
    number per pair of columns, is taken apart here. Constant columns add nothing. ``points`` is read twice.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    row = points.agg(*[F.covar_pop(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)], *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    covariance = np.zeros((len(columns), len(columns)))
    for i, (a, b) in enumerate(pairs):
        covariance[columns.index(a), columns.index(b)] = covariance[columns.index(b), columns.index(a)] = row[f"c{i}"] or 0.0
    variance, directions = np.linalg.eigh(covariance)
    left_out = np.cumsum(np.maximum(variance, 0))  # the smallest ones come first
    beyond = directions[:, left_out <= (1 - share) * left_out[-1] * (1 + 1e-12)] if left_out[-1] > 0 else directions[:, :0]
    squares = F.lit(0.0)
    for direction in beyond.T:
        along = sum(((F.col(c) - F.lit(row[f"m{i}"])) * float(d) for i, (c, d) in enumerate(zip(columns, direction))), F.lit(0.0))
        squares = squares + along * along
    return points.select(key, F.sqrt(squares).alias("residual"))


def feature_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose features do not fit together the way they do elsewhere, such as many deaths with few cases.

    ``residual`` is the distance of the standardized features from the common
    pattern, the leading principal components with 90% of the variance; ``unusual`` ones lie above its upper fence.
    """
    residuals = materialize(pattern_residuals(materialize(standardized_features(spark, data_dir)), "country", list(FEATURES)))
    return flag_above_fence(residuals, "residual", flag="unusual").select("country", "residual", "unusual")


# Reference SQL (DuckDB) for the raw features, which are fixed by the data.
COUNTRY_DAILY_FEATURES_SQL = f"""SELECT country, max(daily_cases) AS max_daily_cases, stddev_samp(daily_cases) AS sd_daily_cases,
       count(*) FILTER (WHERE daily_cases < 0) AS negative_case_corrections
FROM ({GLOBAL_PANEL_SQL}) GROUP BY country"""

COUNTRY_FEATURES_SQL = f"""SELECT l.country, l.confirmed, l.deaths, f.max_daily_cases, f.sd_daily_cases, f.negative_case_corrections,
       l.deaths / l.confirmed AS death_case_ratio, l.deaths / l.confirmed * 100 AS death_case_percent
FROM (SELECT * FROM ({GLOBAL_PANEL_SQL}) WHERE date = (SELECT max(date) FROM ({GLOBAL_PANEL_SQL}))) l
JOIN ({COUNTRY_DAILY_FEATURES_SQL}) f ON l.country = f.country
WHERE l.confirmed IS NOT NULL AND l.deaths IS NOT NULL AND l.confirmed >= 100000"""
