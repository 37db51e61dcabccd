"""Gap filling under a normal distribution, against an E- and M-step that goes through single rows."""

import math
import os

import numpy as np
import pytest

from tablelens.operators.normal_fill import fill_gaps, fit_normal_fill, scaled, unlikely_values, unscaled
from tablelens.plans.imputation import numeric_gap_fill
from tablelens.plans.catalog import NUMERIC_COLUMNS, read_catalog


def brute_fill(rows: np.ndarray, steps: int) -> np.ndarray:
    x = scaled(rows)
    centre, spread = np.nanmean(x, axis=0), np.nanstd(x, axis=0)
    x = (x - centre) / spread
    mean, cov = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(steps):
        full, extra = x.copy(), np.zeros_like(cov)
        for row in full:
            gap = np.isnan(row)
            known = np.linalg.pinv(cov[np.ix_(~gap, ~gap)])
            weights = cov[np.ix_(gap, ~gap)] @ known
            row[gap] = mean[gap] + weights @ (row[~gap] - mean[~gap])
            extra[np.ix_(gap, gap)] += cov[np.ix_(gap, gap)] - weights @ cov[np.ix_(~gap, gap)]
        mean = full.mean(axis=0)
        cov = ((full - mean).T @ (full - mean) + extra) / len(full)
    return np.where(np.isnan(rows), unscaled(full * spread + centre), rows)


def test_fills_equal_a_search_row_by_row(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(300, 2)) @ random.normal(size=(2, 4)) + 0.5 * random.normal(size=(300, 4)) + [3, -2, 0, 7]
    rows = unscaled(base)
    rows[random.random(rows.shape) < 0.25] = np.nan
    rows[0] = np.nan
    values = [(i, "text", *(None if math.isnan(v) and i % 2 else float(v) for v in row)) for i, row in enumerate(rows)]
    table = spark.createDataFrame(values, "id long, note string, a double, b double, c double, d double").repartition(5)
    filled = fill_gaps(table, list("abcd"), fit_normal_fill(table, list("abcd"))).orderBy("id").collect()
    found = np.array([r[2:] for r in filled])
    assert [r.note for r in filled] == ["text"] * 300
    assert (found[~np.isnan(rows)] == rows[~np.isnan(rows)]).all()
    np.testing.assert_allclose(scaled(found), scaled(brute_fill(rows, 400)), atol=1e-5)


def test_constant_empty_and_dependent_columns(spark):
    rows = [(i, 5.0 if i % 2 else None, None, float(i) if i % 3 else None, float(i)) for i in range(60)]
    table = spark.createDataFrame(rows, "id long, constant double, empty double, copy double, source double")
    cols = ["constant", "empty", "copy", "source"]
    filled = fill_gaps(table, cols, fit_normal_fill(table, cols)).collect()
    assert all(r.constant == pytest.approx(5) and r.empty is None and r["copy"] == pytest.approx(r.source, rel=1e-3, abs=1e-3) for r in filled)
    none = table.limit(0)
    assert fill_gaps(none, cols, fit_normal_fill(none, cols)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalogue_has_no_gaps_left(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    before = {}
    for r in read_catalog(spark, folder).select("record_id", *NUMERIC_COLUMNS).collect():
        before.setdefault(r.record_id, []).append(r)
    filled = numeric_gap_fill(spark, folder)
    assert filled.columns == ["record_id", *NUMERIC_COLUMNS]
    rows = filled.collect()
    assert len(rows) == sum(map(len, before.values()))
    for r in rows:
        assert all(v is not None and math.isfinite(v) for v in r[1:])
        assert any(all(old is None or old != old or old == new for old, new in zip(was[1:], r[1:])) for was in before[r.record_id])


def test_unlikely_values_equal_a_regression_of_each_value_on_the_others(spark):
    random = np.random.default_rng(4)
    rows = unscaled(random.normal(size=(200, 2)) @ random.normal(size=(2, 3)) + 0.3 * random.normal(size=(200, 3)) + 2)
    rows[random.random(rows.shape) < 0.2] = np.nan
    rows[7] = [-900.0, 5.0, 5.0]
    table = spark.createDataFrame([(i, 1.0, None, *map(float, r)) for i, r in enumerate(rows)], "id long, constant double, empty double, a double, b double, c double")
    cols = ["constant", "empty", "a", "b", "c"]
    model = fit_normal_fill(table, cols)
    expected = {}
    for i, row in enumerate((scaled(rows) - model.centres[2:]) / model.deviations[2:]):
        for c in np.flatnonzero(~np.isnan(row)):
            others = [o for o in np.flatnonzero(~np.isnan(row)) if o != c]
            weights = model.covariance[c, others] @ np.linalg.inv(model.covariance[np.ix_(others, others)])
            mean = model.mean[c] + weights @ (row[others] - model.mean[others])
            expected[i, "abc"[c]] = (row[c] - mean) / math.sqrt(model.covariance[c, c] - weights @ model.covariance[others, c])
    found = {(r.id, r.column_name): r for r in unlikely_values(table, "id", cols, model, 1.5).collect()}
    assert (7, "a") in found and set(found) == {k for k, d in expected.items() if abs(d) >= 1.5}
    for k, r in found.items():
        assert r.deviation == pytest.approx(expected[k], abs=1e-5) and (r.value > r.expected_value) == (r.deviation > 0)
    assert unlikely_values(table.limit(0), "id", cols, model, 1.5).count() == 0
