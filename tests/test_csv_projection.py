"""The CSV-based projection jobs against brute-force parsing, preparation and PCA."""

import os

import numpy as np
import pandas as pd
import pytest
from brute import catalog, pca_fit, pca_scores, prep_apply, prep_fit
from test_csv import brute_parse

from tablelens.plans import projection
from tablelens.plans.catalog import DATA_SCHEMA, YEAR_EDGES


def _csv_rows(folder: str) -> pd.DataFrame:
    lines = pd.read_parquet(os.path.join(folder, "catalog_csv_lines.parquet"))
    good, _ = brute_parse(lines)
    names = [f.name for f in DATA_SCHEMA.fields]
    rows = [dict(zip(["file_name", "line_no"] + names, list(k) + list(v))) for k, v in good.items()]
    pdf = pd.DataFrame(rows)
    for f in DATA_SCHEMA.fields:
        if f.dataType.typeName() == "double":
            pdf[f.name] = pdf[f.name].astype(float)
    return pdf


def _names(prep):
    return sorted([c for c in prep.columns if c not in ("file_name", "line_no", "record_id", "score_class")], key=str.encode)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_model_reuse_scores_new_rows_with_the_catalogue_fit(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    fit = prep_fit(catalog(folder), YEAR_EDGES)
    train = prep_apply(catalog(folder), fit)
    names = _names(train)
    mean, std, vectors = pca_fit(train[names].to_numpy(dtype=float), names)
    new = prep_apply(_csv_rows(folder), fit, keys=("file_name", "line_no")).sort_values(["file_name", "line_no"])
    want = pca_scores(new[names].to_numpy(dtype=float), mean, std, vectors, 3)
    got = projection.projection_model_reuse(spark, folder).toPandas().sort_values(["file_name", "line_no"])
    assert list(zip(got.file_name, got.line_no)) == list(zip(new.file_name, new.line_no))
    for i in range(3):
        assert np.allclose(got[f"pc{i + 1}"], want[:, i], atol=1e-6)
    assert list(got.score_class) == list(new.score_class)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_projection_fits_on_the_csv_rows(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = _csv_rows(folder)
    prep = prep_apply(rows, prep_fit(rows, YEAR_EDGES), keys=("file_name", "line_no")).sort_values(["file_name", "line_no"])
    names = _names(prep)
    x = prep[names].to_numpy(dtype=float)
    mean, std, vectors = pca_fit(x, names)
    want = pca_scores(x, mean, std, vectors, 3)
    got = projection.csv_projection(spark, folder).toPandas().sort_values(["file_name", "line_no"])
    assert len(got) == len(prep)
    for i in range(3):
        assert np.allclose(got[f"pc{i + 1}"], want[:, i], atol=1e-6)
