"""k-means on integer vectors, with distances looked up in tables instead of computed.

Components are scaled to integers, of which few different ones occur. A block of
vectors is therefore stored as one sorted list of occurring integers per
dimension and, for every component, its place in that list. Each round then
tabulates, per dimension, the squared difference of every occurring integer to
every centroid; the distances of all vectors in the block are sums of rows
gathered from these tables. All sums are whole numbers, so the result depends
neither on the partitioning nor on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import stored, table

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
DIMENSIONS = 64
SEED = 3
#: Vectors per block: places in a list of occurring integers then fit 16 bits.
BLOCK = 1 << 14


def _usable(vector: str, dims: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (F.size(vector) == dims) & finite


def _encode(ids: pa.Array, x: np.ndarray) -> dict:
    """One block: the vectors' ids, per dimension the occurring integers, and each component's place among them."""
    found = [np.unique(column, return_inverse=True) for column in x.T]
    return {
        "ids": ids.to_pylist(),
        "widths": [len(values) for values, _ in found],
        "values": np.concatenate([values for values, _ in found]).tobytes(),
        "places": np.stack([places for _, places in found]).astype(np.uint16).tobytes(),
    }


def blocks_of(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Vectors (``vec_id``, ``vector``) as integers ``floor(scale * x)``, packed into blocks."""
    # Above this, a squared distance could exceed 64 bits.
    most = int((2**63 / (4 * dims)) ** 0.5)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id")
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            x = np.floor(flat.reshape(len(batch), dims) * scale)
            if len(x) and np.abs(x).max() > most:
                raise ValueError(f"vector {ids[int(np.abs(x).max(axis=1).argmax())]} has a component beyond {most / scale:.0f}")
            rows = [_encode(ids[i : i + BLOCK], x[i : i + BLOCK].astype(np.int64)) for i in range(0, len(x), BLOCK)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())), ("values", pa.binary()), ("places", pa.binary())])
    return vectors.mapInArrow(pack, "ids array<bigint>, widths array<int>, values binary, places binary")


def _nearest(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each vector's nearest centroid (the first of equally near ones), its squared distance, and the block's content."""
    values = np.split(np.frombuffer(block["values"], dtype=np.int64), np.cumsum(block["widths"])[:-1])
    places = np.frombuffer(block["places"], dtype=np.uint16).reshape(len(values), -1)
    total = np.zeros((places.shape[1], len(centroids)), dtype=np.int64)
    for d, occurring in enumerate(values):
        total += np.take((occurring[:, None] - centroids[None, :, d]) ** 2, places[d], axis=0)
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest], places, values


def _sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number and componentwise sum of the vectors nearest to each centroid."""
    k, dims = centroids.shape
    names = ["cluster", "n", *[f"s{d}" for d in range(dims)]]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                nearest, _, places, values = _nearest(block, centroids)
                n += np.bincount(nearest, minlength=k)
                for d, occurring in enumerate(values):
                    # How often each occurring integer falls to each centroid, times the integer.
                    often = np.bincount(nearest * len(occurring) + places[d], minlength=k * len(occurring))
                    sums[:, d] += often.reshape(k, -1) @ occurring
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.arange(k), n, *sums.T)], names=names)

    found = blocks.mapInArrow(add, ", ".join(f"{name} bigint" for name in names)).groupBy("cluster")
    # One row per centroid reaches the driver. Decimals, since sums over many tasks may exceed 64 bits.
    rows = found.agg(*[F.sum(F.col(name).cast("decimal(19,0)")).alias(name) for name in names[1:]]).collect()
    return {row["cluster"]: (int(row["n"]), [int(row[name]) for name in names[2:]]) for row in rows}


def first_centroids(vectors: DataFrame, k: int, scale: int, seed: int) -> np.ndarray:
    """The k vectors whose ids, with the seed, have the smallest hashes; vectors without an id come last."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.floor(np.array([row["vector"] for row in first], dtype=np.float64) * scale).astype(np.int64)


def cluster_vectors(
    vectors: DataFrame,
    vector: str = "embedding",
    dims: int = DIMENSIONS,
    k: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (``vec_id`` and an array column) around ``k`` centroids.

    Returns one row per vector (``vec_id``, ``cluster``, squared ``distance``) and
    the centroids. A vector counts if it has exactly ``dims`` components, none
    null, NaN or infinite; others have no row. Repeated rows each count. A
    centroid that is nearest to no vector stays where it is. With fewer than
    ``k`` vectors there are fewer centroids, without any none. A component too
    large for distances of 64 bits fails the run, naming its vector.
    """
    usable = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("vector")).where(_usable("vector", dims))
    blocks = stored(blocks_of(usable, dims, scale), "vector-blocks")
    centroids = first_centroids(usable, k, scale, seed)
    if not len(centroids):
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    for _ in range(rounds):
        for cluster, (n, sums) in _sums(blocks, centroids).items():
            if n:
                centroids[cluster] = [s // n for s in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                nearest, distance, _, _ = _nearest(block, centroids)
                columns = [pa.array(block["ids"], pa.int64()), pa.array(nearest.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    return stored(assigned, "vector-clusters"), centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster and squared distance, with the summed distances and a digest of the centroid."""
    assigned, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    digests = [(c, hashlib.sha256(",".join(map(str, at)).encode()).hexdigest()) for c, at in enumerate(centroids)]
    costs = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = costs.agg(F.sum("cluster_inertia")).scalar()
    # One row per centroid.
    per = costs.withColumn("inertia", total).join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(per), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
