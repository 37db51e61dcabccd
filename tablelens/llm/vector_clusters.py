"""Exact k-means over integer vectors, sparing distances that cannot matter.

Each vector remembers its nearest and second-nearest centroid, a bound above its distance to the first
and one below its distance to all others. While the bounds don't meet, it stays where it is. Otherwise
its distances to the two are taken, and the search starts from the closer one: the other centroids
follow by their distance from it and are tried only inside a ball that shrinks with every closer one
found. What is tried is compared as integers, so ties and results are exact.

A round is one pass over the stored vectors that returns the sums of each cluster. The bounds hold for
the centroids of the pass that stored them; later passes widen them by how far the centroids have
moved since, and every few rounds they are stored anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize
from tablelens.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
STORE_EVERY = 4  # rounds

#: Components up to this size give distances that fit into 64 bits; larger ones raise an error.
MAX_COMPONENT = 1 << 27

STATE = "vec_id long, vector array<int>, nearest int, second int, upper double, lower double"
_SLACK = 1e-6  # of a distance; far above the rounding of square roots


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) for the vectors of full length without null, NaN or infinity."""
    x = F.col("embedding")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    whole = F.transform(x.cast("array<double>"), lambda v: F.floor(v * scale))
    usable = (F.size(x) == dimensions) & F.forall(x, finite)
    large = F.exists(whole, lambda v: F.abs(v) > MAX_COMPONENT)
    checked = F.when(large, F.raise_error(F.concat(F.lit("a component is too large in vector "), F.col("vec_id").cast("string")))).otherwise(whole.cast("array<int>"))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), checked.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes (fewer if there are fewer vectors)."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances between rows of integers."""
    gaps = vectors - centroids
    return np.einsum("ij,ij->i", gaps, gaps)


class Search:
    """Finds the two nearest centroids of vectors, starting from a guess."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([np.sqrt(squared(centroids, c)) for c in centroids])
        self.order = np.argsort(gaps, axis=1, kind="stable")  # of each centroid: itself or a copy, then its neighbours
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest and second-nearest centroid with their squared distances; ties go to the smaller number."""
        d1, d2 = squared(vectors, self.centroids[first]), squared(vectors, self.centroids[second])
        swap = (d2 < d1) | ((d2 == d1) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
        if len(self.centroids) < 3:
            return first, second, d1, d2
        start, reach = first.copy(), np.sqrt(d1)
        seen = (first.copy(), second.copy())
        active = np.arange(len(vectors))
        for place in range(len(self.centroids)):
            ball = reach[active] + np.sqrt(d2[active])
            active = active[self.gaps[start[active], place] <= ball * (1 + _SLACK)]
            if not active.size:
                break
            candidate = self.order[start[active], place]
            fresh = (candidate != seen[0][active]) & (candidate != seen[1][active])
            rows, candidate = active[fresh], candidate[fresh]
            d = squared(vectors[rows], self.centroids[candidate])
            wins = (d < d1[rows]) | ((d == d1[rows]) & (candidate < first[rows]))
            closer = ~wins & (d < d2[rows])
            won, near = rows[wins], rows[closer]
            second[won], d2[won] = first[won], d1[won]
            first[won], d1[won] = candidate[wins], d[wins]
            second[near], d2[near] = candidate[closer], d[closer]
        return first, second, d1, d2


class Round:
    """Assigns vectors to the centroids, given bounds that held for earlier ones."""

    def __init__(self, centroids: np.ndarray, earlier: np.ndarray):
        self.centroids, self.search = centroids, Search(centroids)
        self.moved = np.sqrt(squared(centroids, earlier))

    def assign(self, vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """The new state; lower is a bound for every centroid but the nearest."""
        nearest, second = nearest.copy(), second.copy()
        upper, lower = upper + self.moved[nearest], lower - self.moved.max()
        search = np.flatnonzero(upper * (1 + _SLACK) >= lower)
        if len(self.centroids) > 1 and search.size:
            first, other, d1, d2 = self.search.nearest(vectors[search], nearest[search], second[search])
            nearest[search], second[search], upper[search], lower[search] = first, other, np.sqrt(d1), np.sqrt(d2)
        return nearest, second, upper, lower


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
    return vectors, *(batch.column(c).to_numpy() for c in ("nearest", "second", "upper", "lower"))


def _stored(work: Round):
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                state = work.assign(*_columns(batch))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), *map(pa.array, state)], batch.schema.names)

    return store


def _summed(work: Round):
    """Sums and sizes of each cluster, one row for each component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, d = work.centroids.shape
        sums, sizes = np.zeros((k, d), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, *bounds = _columns(batch)
                nearest = work.assign(vectors, *bounds)[0]
                for cluster in np.unique(nearest):
                    own = vectors[nearest == cluster]
                    sums[cluster] += own.sum(axis=0)
                    sizes[cluster] += len(own)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, d)), pa.array(np.tile(np.arange(d), used.size)), pa.array(sums[used].ravel()), pa.array(np.repeat(sizes[used], d))], ["cluster", "place", "total", "n"]
        )

    return add


def moved_centroids(state: DataFrame, work: Round) -> np.ndarray:
    """The floored means of the clusters; an empty cluster keeps its centroid."""
    parts = state.mapInArrow(_summed(work), "cluster long, place long, total long, n long")
    found = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
    centroids = work.centroids.copy()
    for cluster, place, total, n in found:
        centroids[cluster, place] = int(total) // n
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, squared distance) of every usable vector, and the final centroids.

    vectors has vec_id and embedding; unusable ones (see integer_vectors) are left out, as are other
    columns. Repeated rows count each. With fewer vectors than clusters, each starts one; an empty
    table gives no rows and no centroids.
    """
    whole = materialize(integer_vectors(vectors, dimensions, scale), "vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    unknown = [F.lit(0).alias("nearest"), F.lit(min(1, len(centroids) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state, known = whole.select("vec_id", "vector", *unknown), centroids
    for number in range(rounds):
        if number % STORE_EVERY == 0:
            state, known = materialize(state.mapInArrow(_stored(Round(centroids, known)), STATE), "vector_bounds"), centroids
        centroids = moved_centroids(state, Round(centroids, known))
    work = Round(centroids, known)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = _columns(batch)
                nearest = work.assign(*columns)[0]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(squared(columns[0], centroids[nearest]))], ["vec_id", "cluster", "distance"])

    return state.mapInArrow(finish, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how tight clusters are, and a digest of each centroid."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = materialize(found, "vector_clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in digests]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
