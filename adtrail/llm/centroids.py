"""Group vectors around centroids in exact integer arithmetic.

Components become integers, so that sums, means and distances have no rounding
and the same vectors always give the same groups.  The nearest centroid is
found on Walsh-Hadamard coefficients, which keep squared distances but for one
constant factor and put the coarse shape of a vector first:

1. the first coefficients give a lower bound of the distance to every centroid;
2. the centroid with the smallest bound is measured in full;
3. further coefficients are added band by band, and a centroid leaves as soon
   as its bound is strictly above that distance, so ties stay to the end.

Vectors are read in place in every round.  A task returns one sum for each
centroid, and only these sums meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.session import ship_package, written
from adtrail.sources.cards import read_table

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
FIRST_BAND = 8
LARGEST = 2**24  # larger integers could overflow the 64-bit distance of two vectors


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, by rising number of sign changes."""
    count, size = rows.shape
    step = 1
    while step < size:
        halves = rows.reshape(count, -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    bits = size.bit_length() - 1
    order = [int(f"{i ^ i >> 1:0{bits}b}"[::-1], 2) for i in range(size)] if bits else [0]
    return rows[:, order]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid for each point; of equal ones the smallest number."""
    wanted, known = transform(points), transform(centroids)
    size = points.shape[1]
    far = lambda rows, numbers, band: ((wanted[rows, band] - known[numbers, band]) ** 2).sum(axis=1)
    band = slice(0, min(FIRST_BAND, size))
    bound = ((wanted[:, None, band] - known[None, :, band]) ** 2).sum(axis=2)
    every = np.arange(len(points))
    guess = bound.argmin(axis=1)
    reached = bound[every, guess] + far(every, guess, slice(band.stop, size))
    rows, numbers = np.nonzero(bound <= reached[:, None])
    while band.stop < size:
        band = slice(band.stop, 2 * band.stop)
        bound[rows, numbers] += far(rows, numbers, band)
        stay = bound[rows, numbers] <= reached[rows]
        rows, numbers = rows[stay], numbers[stay]
    total = np.full(bound.shape, np.iinfo(np.int64).max)
    total[rows, numbers] = bound[rows, numbers]
    best = total.argmin(axis=1)
    return best, total[every, best] // size


def integer_points(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, point) of all vectors with ``dimensions`` finite components; a point holds floor(scale * component)."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", finite))
    return whole.select(
        F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point")
    )


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The points whose id, behind the seed, has the smallest SHA-256; fewer if there are fewer points."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([row["point"] for row in chosen], dtype=np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    if len(rows) and np.abs(rows).max() > LARGEST:
        raise ValueError(f"scaled components beyond {LARGEST} would overflow; use a smaller scale")
    return rows


def next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its points' mean; one without points stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0))
            if len(rows):
                np.add.at(sums, nearest(rows, centroids)[0], np.hstack([rows, np.ones((len(rows), 1), dtype=np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums.tolist())], names=["cluster", "sums"])

    parts = points.select("point").mapInArrow(run, "cluster int, sums array<bigint>")
    totals = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for cluster, position, total in totals.collect():  # one number for each centroid and component
        sums[cluster, position] = total
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def _assigner(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch.column(1)), centroids)
                columns = [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
    dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every usable row of ``vectors``.

    ``dimensions`` is a power of two.  Vectors of another length, NULL vectors
    and those with a NULL, NaN or infinite component are left out.  Repeated
    rows count each on their own, a vector without an id is placed but is the
    last choice for a first centroid, and other columns play no part.  An empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = written(integer_points(vectors, dimensions, scale), "points")
    centroids = first_centroids(points, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = next_centroids(points, centroids)
    placed = written(points.mapInArrow(_assigner(centroids), "vec_id bigint, cluster int, distance bigint"), "placed")
    sums = {row["cluster"]: row["n"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(number, sums[number], sum(sums.values()), centroids[number].tolist()) for number in sorted(sums)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in eight groups, each with a digest of its centroid."""
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return cluster_vectors(read_table(spark, tables_dir, "embeddings")).withColumn("centroid_sha256", digest).drop("centroid")
