"""Clusters of points: what holds for a good split, and known splits."""

import os
from itertools import product

import numpy as np
import pytest

from tablelens.operators.clusters import _assigned, fit_clusters, nearest_centre
from tablelens.plans.projection import projection_clusters


def split(spark, points, k):
    table = spark.createDataFrame([tuple(map(float, p)) for p in points], "x double, y double").repartition(4)
    centres = fit_clusters(table, ["x", "y"], k)
    rows = table.withColumn("cluster", nearest_centre(["x", "y"], centres)["cluster"]).collect() if centres else []
    return centres, np.array([r[:2] for r in rows]), np.array([r.cluster for r in rows])


def check_split(points, clusters, k, tolerance=0.01):
    means = np.array([points[clusters == c].mean(axis=0) for c in range(k)])
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assert (distances[np.arange(len(points)), clusters] <= distances.min(axis=1) + tolerance).all()
    sizes = np.bincount(clusters, minlength=k)
    assert (sizes > 0).all() and (np.diff(sizes) <= 0).all()
    return (distances[np.arange(len(points)), clusters] ** 2).sum()


def test_separate_groups_are_found(spark):
    random = np.random.default_rng(2)
    middles = np.array(list(product([0, 50], [0, 50, 100])))
    points = np.concatenate([m + random.normal(size=(40 + 10 * i, 2)) for i, m in enumerate(middles)] + [np.tile(middles[0], (200, 1))])
    _, found, clusters = split(spark, points, 6)
    assert check_split(found, clusters, 6) < 2.5 * len(points)


def test_fewer_points_than_clusters_and_none(spark):
    centres, _, clusters = split(spark, [(1, 1)] * 5 + [(2, 2)] * 3 + [(9, 9)], 5)
    assert centres == [(1, 1), (2, 2), (9, 9)] and np.bincount(clusters).tolist() == [5, 3, 1]
    assert fit_clusters(spark.createDataFrame([], "x double"), ["x"], 3) == []


def test_rows_are_added_up_for_all_starts_at_once(spark):
    points = np.random.default_rng(3).normal(size=(500, 2)).round(1)
    starts = {0: [(0.0, 0.0), (1.0, 1.0)], 2: [(-1.0, 0.0), (9.0, 9.0), (1.0, 0.0)]}
    found = _assigned(spark.createDataFrame(points.tolist(), "x double, y double").repartition(4), starts)
    assert sorted((r["start"], r["cluster"]) for r in found) == [(0, 0), (0, 1), (2, 0), (2, 2)]
    for r in found:
        distances = ((points[:, None] - np.array(starts[r["start"]])) ** 2).sum(axis=2)
        own = distances.argmin(axis=1) == r["cluster"]
        cost = distances[own, r["cluster"]]
        assert r["n"] == own.sum() and r["cost"] == pytest.approx(cost.sum()) and r["mean"] == pytest.approx(points[own].mean(axis=0).tolist())
        assert tuple(r["far"]["far"]) == max(map(tuple, points[own][cost == cost.max()]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_films_are_split_whole(spark, data_root, scale):
    rows = projection_clusters(spark, os.path.join(data_root, scale))
    assert rows.columns == ["record_id", "pc1", "pc2", "pc3", "score_class", "cluster"]
    rows = rows.collect()
    check_split(np.array([r[1:4] for r in rows]), np.array([r.cluster for r in rows]), 5)
