"""Preparation, the gross tree and PCA checked against brute-force versions on small tables."""

import os

import numpy as np
import pandas as pd
import pytest
from brute import catalog, pca, predict, prepared, tree_of

from tablelens.plans import imputation, projection
from tablelens.plans.catalog import YEAR_EDGES, YEAR_EDGES_WIDE

SCALES = ["sf0.001", "odd"]


def _frame(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


@pytest.mark.parametrize("scale", SCALES)
def test_gross_tree_model_matches_row_level_tree(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    tree, ss, ys, seen = tree_of(catalog(folder), YEAR_EDGES)
    got = _frame(imputation.gross_tree_model(spark, folder))
    assert len(got) == len(ss) * len(ys)
    for r in got.itertuples():
        assert r.seen == ((r.imdb_score_bin, r.year_range) in seen)
        assert r.prediction == pytest.approx(predict(tree, (r.imdb_score_bin, r.year_range)), rel=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_gross_tree_fill_keeps_known_and_fills_all(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = _frame(imputation.gross_tree_fill(spark, folder)).set_index("record_id")
    raw = catalog(folder).set_index("record_id")
    assert got["gross"].notna().all()
    known = got[~got["gross_filled"]]
    assert np.allclose(known["gross"].to_numpy(), raw.loc[known.index, "gross"].to_numpy(), rtol=0, atol=0)
    filled = got[got["gross_filled"]]
    assert raw.loc[filled.index, "gross"].isna().all()


@pytest.mark.parametrize("scale", SCALES)
def test_prepared_features_match(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = prepared(catalog(folder), YEAR_EDGES).set_index("record_id").sort_index()
    got = _frame(projection.prepared_features(spark, folder)).set_index("record_id").sort_index()
    assert list(got.index) == list(want.index)
    assert list(got.columns) == list(want.columns)
    for col in want.columns:
        assert np.allclose(got[col].astype(float), want[col].astype(float), rtol=1e-9, atol=1e-6), col


@pytest.mark.parametrize("scale", SCALES)
def test_projection_matches_numpy(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    prep = prepared(catalog(folder), YEAR_EDGES).sort_values("record_id")
    names = sorted([c for c in prep.columns if c not in ("record_id", "score_class")], key=str.encode)
    _, values, vectors, scores = pca(prep[names].to_numpy(dtype=float), names)

    spec = _frame(projection.projection_variance_spectrum(spark, folder)).sort_values("component")
    assert np.allclose(spec["eigenvalue"], values, atol=1e-9)
    assert np.allclose(spec["ratio"], values / values.sum(), atol=1e-9)
    assert spec["cumulative_pct"].iloc[-1] == pytest.approx(100.0)
    assert spec["eigenvalue"].iloc[-1] == pytest.approx(0.0, abs=1e-9)

    loads = _frame(projection.pca_loadings(spark, folder))
    for comp in (1, 2, 3):
        got = loads[loads.component == comp].set_index("feature").loc[names, "loading"].to_numpy()
        assert np.allclose(got, vectors[:, comp - 1], atol=1e-7)

    proj = _frame(projection.labelled_projection(spark, folder)).sort_values("record_id")
    assert list(proj["record_id"]) == list(prep["record_id"])
    for i in range(3):
        assert np.allclose(proj[f"pc{i + 1}"], scores[:, i], atol=1e-6)
        assert abs(proj[f"pc{i + 1}"].mean()) < 1e-9
    assert list(proj["score_class"]) == list(prep["score_class"])


@pytest.mark.parametrize("scale", SCALES)
def test_variance_curve_matches_numpy(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    prep = prepared(catalog(folder), YEAR_EDGES_WIDE, with_pc_imdb=True)
    names = sorted([c for c in prep.columns if c not in ("record_id", "score_class")], key=str.encode)
    assert len(names) == 21
    _, values, _, _ = pca(prep[names].to_numpy(dtype=float), names)
    curve = _frame(projection.variance_curve(spark, folder)).sort_values("component")
    assert len(curve) == 20
    assert np.allclose(curve["ratio"], (values / values.sum())[:20], atol=1e-9)
    assert np.all(np.diff(curve["ratio"]) <= 1e-12)
    retained = _frame(projection.variance_retained_10(spark, folder))
    assert retained["share"].iloc[0] == pytest.approx(curve["cumulative_pct"].iloc[9] / 100, abs=1e-9)
    shape = _frame(projection.feature_matrix_shape(spark, folder))
    assert shape["n_rows"].iloc[0] == len(prep)
    assert list(shape["feature_names"].iloc[0]) == names


def test_standardized_and_correlations(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    prep = prepared(catalog(folder), YEAR_EDGES).sort_values("record_id")
    names = sorted([c for c in prep.columns if c not in ("record_id", "score_class")], key=str.encode)
    z, _, _, _ = pca(prep[names].to_numpy(dtype=float), names)
    got = _frame(projection.standardized_features(spark, folder)).sort_values("record_id")
    assert np.allclose(got[names].to_numpy(), z, atol=1e-9)
    assert np.allclose(got["title_year"], -got["age"], atol=1e-9)
    corr = _frame(projection.prepared_feature_correlations(spark, folder))
    want = np.corrcoef(prep[names].to_numpy(dtype=float).T)
    for r in corr.itertuples():
        assert r.r == pytest.approx(want[names.index(r.a), names.index(r.b)], abs=1e-9)
    cent = _frame(projection.projection_class_centroids(spark, folder))
    assert abs((cent["n"] * cent["mean_pc1"]).sum()) < 1e-6


def test_embedding_pca_matches_numpy(spark, data_root):
    from tablelens.plans import embeddings

    folder = os.path.join(data_root, "sf0.001")
    raw = pd.read_parquet(os.path.join(folder, "embeddings.parquet"))
    ok = raw["embedding"].map(lambda e: e is not None and len(e) == 64 and not np.isnan(np.asarray(e, dtype=float)).any())
    raw = raw[ok].sort_values("vec_id")
    x = np.stack(raw["embedding"].map(lambda e: np.asarray(e, dtype=np.float32).astype(float)).to_list())
    names = [f"f{i + 1}" for i in range(64)]
    _, values, _, scores = pca(x, names)
    curve = _frame(embeddings.embedding_variance_curve(spark, folder)).sort_values("component")
    assert np.allclose(curve["ratio"], values / values.sum(), atol=1e-9)
    proj = _frame(embeddings.embedding_projection(spark, folder)).sort_values("vec_id")
    assert list(proj["vec_id"]) == list(raw["vec_id"])
    for i in range(3):
        assert np.allclose(np.abs(proj[f"pc{i + 1}"]), np.abs(scores[:, i]), atol=1e-6)
