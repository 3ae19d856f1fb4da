"""Counties against their surroundings, and against those most like them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.functions.measures import per_capita, ratio
from panelwatch.operators.blocks import local_outlier_scores
from panelwatch.operators.cells import matrix, pieces
from panelwatch.operators.features import FEATURES
from panelwatch.operators.isolation import splits_needed
from panelwatch.operators.quantiles import flag_above_fence
from panelwatch.plans.inputs import materialize, tables
from panelwatch.plans.modeling import Z, preprocessing_stages

EARTH_KM = 6371.0
NEAR_KM = 100.0
#: A county needs this many cases to be compared with others like it, of which so many count.
LEAST_CASES = 1000
NEIGHBOURS = 10


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Distance in km along the sphere, by the haversine formula, which is exact for near points too."""
    up, across = (F.sin(F.radians(F.col(a) - F.col(b)) / 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    h = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_pairs(places: DataFrame, key: str, km: float = NEAR_KM) -> DataFrame:
    """Pairs of different places (``key``, ``lat``, ``lon``) at most ``km`` apart, in both orders, as ``key`` and ``other``.

    The globe lies in a grid of cubes whose edge is the straight line between
    points that far apart. A place is looked for in its own cube and the 26
    around it, so neither the poles nor the 180th meridian need care, and places
    far apart never meet.
    """
    edge = 2 * EARTH_KM * np.sin(min(km / EARTH_KM, np.pi) / 2) * (1 + 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    cube = [F.floor(EARTH_KM * axis / edge).alias(f"_{i}") for i, axis in enumerate(axes)]
    located = places.select(key, "lat", "lon", *cube)
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    around = located.select(F.col(key).alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "_0", "_1", "_2")
    for i in range(3):
        around = around.withColumn("_step", F.explode(steps)).withColumn(f"_{i}", F.col(f"_{i}") + F.col("_step")).drop("_step")
    met = located.join(around, ["_0", "_1", "_2"]).where(F.col(key) != F.col("other"))
    return met.where(great_circle_km("lat", "lon", "_lat", "_lon") <= km).select(key, "other")


def county_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose surroundings within 100 km, across state borders, have unusually many cases per resident.

    Cases are the county's last reported total. A county without residents, a
    position, a report or a neighbour has no row. ``hotspot``: the rate of the
    county and its neighbours together lies above the upper fence of all such rates.
    """
    confirmed, deaths = tables(spark, data_dir, "regional_confirmed", "regional_deaths")
    last = F.try_element_at(F.filter("cells", lambda c: c.isNotNull()), F.lit(-1)).alias("cases")
    cases = confirmed.with_cells("uid").select("uid", last).where("cases is not null").dropDuplicates(["uid"])
    places = deaths.df.select("uid", "combined_key", "population", "lat", "lon").dropDuplicates(["uid"])
    placed = places.where("population > 0 and lat is not null and lon is not null")
    counties = materialize(placed.join(cases, "uid"))
    other = counties.select(F.col("uid").alias("other"), F.col("cases").alias("_cases"), F.col("population").alias("_people"))
    areas = near_pairs(counties, "uid").join(other, "other").groupBy("uid").agg(
        F.count("*").alias("neighbours"), F.sum("_cases").alias("_cases"), F.sum("_people").alias("_people")
    )
    rates = counties.join(areas, "uid").select(
        "uid",
        "combined_key",
        "neighbours",
        per_capita("cases", "population").alias("cases_per_100k"),
        per_capita(F.col("cases") + F.col("_cases"), F.col("population") + F.col("_people")).alias("area_cases_per_100k"),
    )
    return flag_above_fence(materialize(rates), "area_cases_per_100k", flag="hotspot").drop("upper_limit")


def daily_statistics(rows: DataFrame) -> DataFrame:
    """Figures of each row's daily changes, in place of its ``cells``; a change next to a missing cell is missing.

    ``last``, ``largest_cell``, ``missing_cells``, ``changes`` (how many are known), ``max_change``, ``sd_change`` (null below
    two changes), ``unchanged_days`` and ``negative_days``.
    """
    whole = ["last", "largest_cell", "missing_cells", "changes", "max_change", "unchanged_days", "negative_days"]
    kept = [field for field in rows.schema.fields if field.name != "cells"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            cells, known = matrix(batch.column("cells"))
            change, seen = np.diff(cells, axis=1), known[:, 1:] & known[:, :-1]
            n = seen.sum(axis=1)
            lowest = np.iinfo(np.int64).min
            mean = np.where(seen, change, 0).sum(axis=1) / np.maximum(n, 1)
            squares = np.where(seen, (change - mean[:, None]) ** 2, 0).sum(axis=1)
            figures = {
                "last": (cells[:, -1], known[:, -1]),
                "largest_cell": (np.where(known, cells, lowest).max(axis=1), known.any(axis=1)),
                "missing_cells": ((~known).sum(axis=1), None),
                "changes": (n, None),
                "max_change": (np.where(seen, change, lowest).max(axis=1, initial=lowest), n > 0),
                "unchanged_days": ((seen & (change == 0)).sum(axis=1), None),
                "negative_days": ((seen & (change < 0)).sum(axis=1), None),
                "sd_change": (np.sqrt(squares / np.maximum(n - 1, 1)), n > 1),
            }
            arrays = [pa.array(values, mask=None if valid is None else ~valid) for values, valid in figures.values()]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *arrays], [*[f.name for f in kept], *figures])

    ids = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return rows.mapInArrow(measure, ", ".join([*ids, *[f"{name} bigint" for name in whole], "sd_change double"]))


def county_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven clustering features of every county with at least 1,000 cases on the last date, from its own cells."""
    confirmed, deaths = tables(spark, data_dir, "regional_confirmed", "regional_deaths")
    cases = daily_statistics(confirmed.with_cells("uid", "combined_key")).where(f"last >= {LEAST_CASES} and changes >= 2")
    last = deaths.date_columns[-1]
    died = deaths.df.selectExpr("uid", f"CAST(`{last.header}` AS BIGINT) AS deaths").where("deaths is not null")
    both = cases.dropDuplicates(["uid"]).join(died.dropDuplicates(["uid"]), "uid")
    named = both.select(
        "uid",
        "combined_key",
        F.col("last").alias("confirmed"),
        "deaths",
        F.col("max_change").alias("max_daily_cases"),
        F.col("sd_change").alias("sd_daily_cases"),
        F.col("negative_days").alias("negative_case_corrections"),
        ratio("deaths", "last").alias("death_case_ratio"),
    )
    return named.withColumn("death_case_percent", F.col("death_case_ratio") * 100.0)


def local_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each county lies from even the counties most like it: about 1 is ordinary, more is unusual.

    Local outlier factor over the ten nearest counties in the standardized
    features; null where it is undefined because counties coincide, or there is only one.
    """
    counties = materialize(county_features(spark, data_dir))
    axes = [Z[f] for f in FEATURES]
    if counties.isEmpty():
        return counties.select("uid", "combined_key", F.lit(None).cast("double").alias("outlier_score"))
    scaled = materialize(Pipeline(stages=preprocessing_stages()).fit(counties).transform(counties).select("uid", "combined_key", *axes))
    points = materialize(scaled.groupBy(*axes).agg(F.min("uid").alias("point"), F.count("*").alias("weight")))
    scores = points.join(local_outlier_scores(points, axes, NEIGHBOURS), "point", "left").select(*axes, "outlier_score")
    return scaled.join(scores, axes, "left").select("uid", "combined_key", "outlier_score")


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties that report in an unusual way: with many gaps, standstills, corrections or sudden jumps.

    ``splits_needed`` says how many random cuts set a county apart from all that report differently, on average;
    the fewer, the more unusual. A jump counts relative to the county's largest cell. Counties without any known
    daily change have no row; a repeated row counts once.
    """
    (confirmed,) = tables(spark, data_dir, "regional_confirmed")
    reported = daily_statistics(confirmed.with_cells("uid", "combined_key")).where("changes > 0").dropDuplicates(["uid"])
    jump = F.coalesce(ratio("max_change", "largest_cell"), F.lit(0.0)).alias("jump")
    habits = materialize(
        reported.select("uid", "combined_key", "missing_cells", "unchanged_days", "negative_days", F.col("max_change").alias("largest_change"), jump)
    )
    axes = ["missing_cells", "unchanged_days", "negative_days", "jump"]
    points = materialize(habits.groupBy(*axes).agg(F.min("uid").alias("point")))
    scores = points.join(splits_needed(points, "point", axes), "point").select(*axes, "splits_needed")
    return habits.join(scores, axes).drop("jump").select("uid", "combined_key", *axes[:3], "largest_change", "splits_needed")
