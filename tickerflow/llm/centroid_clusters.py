"""Clustering vectors around centroids in exact integer arithmetic, so that every run gives the same clusters.

A vector is assigned by a tournament. For every pair of centroids, the border between them is the plane of
points equally far from both: a normal and a threshold, worked out once. Starting with the first centroid,
the current winner meets the next one, and the side of their border on which the vector lies says which of
the two loses. After one test for each centroid but the first, the last winner is the nearest centroid; on
a border, the smaller number wins. Only the distance to the winner is computed.

Components are scaled and rounded down to integers. Centroids start as vectors picked by a hash of their
vec_id, and move to the mean of their vectors, rounded down, in each round. Workers send sums for each
centroid and component, so what is gathered does not grow with the table.

Vectors with another number of components, with null or non-finite ones, or with components whose squares
would not fit the arithmetic (2**24 and more before scaling) are left out. Rows without a vec_id are
clustered, but no centroid starts from them. With fewer vectors than centroids there are fewer clusters,
and an empty table has none. Repeated rows count each. Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, stored

CENTROIDS = 16
ROUNDS = 3
LENGTH = 64
SCALE = 64
LARGEST = 2.0**24


class Borders:
    """The borders between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        # A vector v is nearer to b than to a if normals[a, b] . v exceeds thresholds[a, b].
        self.normals = 2 * (centroids[None] - centroids[:, None])
        squares = (centroids**2).sum(1)
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each integer vector's nearest centroid and the squared distance to it."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(1)


def integer_vectors(vectors: DataFrame, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """The usable rows (vec_id, vector), scaled and rounded down."""
    usable = (F.size("embedding") == length) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))
    )


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(borders: Borders):
    def run(batches):
        shape = borders.centroids.shape
        count, total = np.zeros(shape[0], np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            vectors = _rows(batch.column("vector"))
            winner, _ = borders.nearest(vectors)
            count += np.bincount(winner, minlength=len(count))
            np.add.at(total, winner, vectors)
        cluster, place = np.divmod(np.arange(total.size), shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(place), pa.array(count[cluster]), pa.array(total.ravel())], ["cluster", "place", "n", "total"])

    return run


def _assign(borders: Borders):
    def run(batches):
        for batch in batches:
            winner, distance = borders.nearest(_rows(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(winner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def first_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """The vectors with the smallest hashes of their vec_id, in that order."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").orderBy(order, "vector").limit(k).collect()
    return np.array([row.vector for row in rows], np.int64)


def fit_centroids(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS) -> np.ndarray:
    """The centroids of integer vectors (vec_id, vector) after so many rounds."""
    centroids = first_centroids(vectors, k)
    for _ in range(rounds if len(centroids) else 0):
        sums = vectors.mapInArrow(_sums(Borders(centroids)), "cluster long, place long, n long, total long")
        for row in sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            if row.n:
                centroids[row.cluster, row.place] = row.total // row.n
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row (vec_id, cluster, distance) for each integer vector, the distance being squared."""
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.mapInArrow(_assign(Borders(centroids)), schema)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances and a digest of the cluster's centroid."""
    vectors = integer_vectors(read(spark, tables_dir, "embeddings"))
    centroids = fit_centroids(vectors)
    assigned = stored(assign_clusters(vectors, centroids))
    digests = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    known = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    everything = assigned.agg(F.sum("distance").alias("inertia"))
    clusters = inertia.join(known, "cluster").crossJoin(F.broadcast(everything))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
