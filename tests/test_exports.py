"""Jobs on the catalogue and its CSV exports, against plain Python over the same rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators.distributions import distribution_distances
from tablelens.plans.catalog import DATA_COLUMNS, NUMERIC_COLUMNS, read_catalog
from tablelens.plans.csv_jobs import catalog_csv_load
from tablelens.plans.exports import export_drift_report, film_master
from tablelens.plans.scores import fit_scores, score_prediction

SCALES = ["sf0.001", "odd"]


def clean(value):
    return None if value is None or value != value else value


def tables(spark, folder):
    films = [{k: clean(v) for k, v in r.asDict().items()} for r in read_catalog(spark, folder).collect()]
    return films, [r.asDict() for r in catalog_csv_load(spark, folder).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_drift_equals_sorting_both_sides(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    films, exports = tables(spark, folder)
    found = {r.column_name: r for r in export_drift_report(spark, folder).collect()}
    assert list(sorted(found)) == sorted(DATA_COLUMNS)
    for c in DATA_COLUMNS:
        a, b = ([r[c] for r in side if r[c] is not None] for side in (films, exports))
        assert found[c].missing_share_catalog == pytest.approx(1 - len(a) / len(films)) and found[c].missing_share_csv == pytest.approx(1 - len(b) / len(exports))
        if c not in NUMERIC_COLUMNS:
            assert found[c].mean_shift is None and found[c].distribution_distance is None
            continue
        every = np.unique(a + b)
        gap = np.abs(np.searchsorted(np.sort(a), every, "right") / len(a) - np.searchsorted(np.sort(b), every, "right") / len(b)).max()
        assert found[c].distribution_distance == pytest.approx(gap)
        assert found[c].mean_shift == pytest.approx((np.mean(b) - np.mean(a)) / np.std(a))


def test_distances_of_hot_values_and_empty_sides(spark):
    first = spark.createDataFrame([(1.0, None, 1.0)] * 90 + [(float(i), None, 2.0) for i in range(50)], "x double, y double, z double")
    second = spark.createDataFrame([(2.0, 5.0, None)] * 10, "x double, y double, z double")
    found = {r.name: r.distance for r in distribution_distances(first, second, ["x", "y", "z"]).collect()}
    assert found == {"x": pytest.approx(92 / 140)}


@pytest.mark.parametrize("scale", SCALES)
def test_one_whole_record_per_film(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    films, exports = tables(spark, folder)
    best = {}
    for r in exports:
        if r["title_link"] is not None:
            best.setdefault(r["title_link"], []).append(((0, r["file_name"].encode(), r["line_no"]), r, "csv"))
    for r in films:
        if r["title_link"] is not None:
            best.setdefault(r["title_link"], []).append(((1, r["exported_at"] is not None, r["exported_at"], r["record_id"]), r, "catalog"))
    rows = film_master(spark, folder)
    assert rows.columns == [*DATA_COLUMNS, "source", "n_records"]
    found = {r.title_link: r for r in rows.collect()}
    assert len(found) == rows.count() == len(best)
    for link, records in best.items():
        top = max(records, key=lambda x: x[0])
        copies = [r for place, r, _ in records if place == top[0]]
        assert found[link].source == top[2] and found[link].n_records == len(records)
        assert tuple(found[link])[:28] in [tuple(r[c] for c in DATA_COLUMNS) for r in copies]


def test_scores_are_predicted_better_than_by_their_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    mean = read_catalog(spark, folder).where("not isnan(imdb_score)").agg(F.avg("imdb_score")).first()[0]
    found = score_prediction(spark, folder)
    assert found.columns == ["file_name", "line_no", "imdb_score", "predicted_score"]
    rows = found.collect()
    assert len(rows) == catalog_csv_load(spark, folder).count() and all(1 <= r.predicted_score <= 10 for r in rows)
    known = np.array([(r.imdb_score, r.predicted_score) for r in rows if r.imdb_score is not None])
    error = lambda guess: np.sqrt(np.mean((known[:, 0] - guess) ** 2))
    assert error(known[:, 1]) < 0.85 * error(mean)


def test_predictions_depend_on_no_score_and_survive_gaps(spark, data_root):
    films = read_catalog(spark, os.path.join(data_root, "odd"))
    model = fit_scores(films)
    empty = films.select("record_id", *[F.lit(None).cast(films.schema[c].dataType).alias(c) for c in DATA_COLUMNS]).limit(3)
    assert len({r.predicted_score for r in model.predict(empty).collect()}) == 1
    changed = films.withColumn("imdb_score", F.lit(1.0))
    key = lambda df: sorted((r.record_id, r.predicted_score) for r in model.predict(df).collect())
    assert key(films) == key(changed)
    assert fit_scores(films.limit(0)).predict(films).first().predicted_score == 5.5
