"""Clusters, against k-means that takes every distance."""

import hashlib
import math

import numpy as np
import pytest

from tablelens.llm import vector_clusters


def usable(vectors, dimensions):
    return [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]


def expected(vectors, clusters, rounds, dimensions):
    rows = sorted(usable(vectors, dimensions), key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    points = np.array([v for _, v in rows], np.int64)
    centroids = points[:clusters].copy()
    for number in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in range(len(centroids)):
            if number < rounds and (nearest == c).any():
                centroids[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    return [(i, int(c), int(d)) for (i, _), c, d in zip(rows, nearest, distances.min(axis=1))], centroids


ODD = [(900, None), (901, []), (902, [1.0]), (903, [None] * 3), (904, [math.nan, 0.0, 0.0]), (905, [math.inf, 0.0, 0.0]), (None, [0.25, 0.5, -0.001])]


@pytest.mark.parametrize("clusters, rounds, spread", [(1, 3, 1.0), (2, 4, 0.1), (7, 10, 0.05), (7, 10, 0.001), (40, 6, 0.3)])
def test_clusters_equal_brute_force(spark, clusters, rounds, spread):
    random = np.random.default_rng(clusters)
    centres = random.normal(size=(5, 3))
    rows = [(i, [float(x) for x in centres[i % 5] + spread * random.normal(size=3)]) for i in range(400)] + ODD
    rows += [(i + 500, rows[i][1]) for i in range(30)] + [(7, rows[7][1])]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, embedding array<double>, cluster int, vector string").repartition(3)
    found, centroids = vector_clusters.cluster_vectors(table, clusters, rounds, dimensions=3)
    want, means = expected(rows, clusters, rounds, 3)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert (centroids == means).all()


def test_the_search_resolves_ties_to_the_smaller_number():
    centroids = np.array([[4, 0], [-4, 0], [0, 4], [0, -4], [0, 4], [9, 9]])
    points = np.array([[0, 0], [0, 4], [1, 1], [9, 8]])
    for first in range(6):
        for second in range(6):
            if first != second:
                nearest, _, d, _ = vector_clusters.Search(centroids).nearest(points, np.full(4, first), np.full(4, second))
                assert nearest.tolist() == [0, 2, 0, 5] and d.tolist() == [16, 0, 10, 1]


def test_few_and_no_vectors_and_digests(spark, tmp_path):
    vectors = [(i, [i / 7.0] * 64) for i in range(3)] + [(9, [1.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/few/embeddings.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    rows = vector_clusters.embedding_clusters(spark, f"{tmp_path}/few").collect()
    assert sorted(r.vec_id for r in rows) == [0, 1, 2] and len({r.cluster for r in rows}) == 3
    assert all((r.distance, r.cluster_inertia, r.inertia) == (0, 0, 0) for r in rows)
    whole = {i: ",".join([str(math.floor(1024 * float(np.float32(i / 7.0))))] * 64) for i in range(3)}
    assert {r.vec_id: r.centroid_sha256 for r in rows} == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in whole.items()}
    empty = vector_clusters.embedding_clusters(spark, f"{tmp_path}/none")
    assert empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and empty.count() == 0


def test_too_large_components_are_reported(spark):
    with pytest.raises(Exception, match="too large in vector 5"):
        vector_clusters.cluster_vectors(spark.createDataFrame([(5, [1e30, 0.0])], "vec_id long, embedding array<double>"), dimensions=2)
