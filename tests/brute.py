"""Straightforward single-machine versions of the preparation, tree and PCA rules, written
row by row with pandas and NumPy, used only to check the distributed jobs on small tables."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pandas as pd

from tablelens.plans.catalog import CLASS_EDGES, DATA_COLUMNS, MONEY, SCORE_EDGES

NUMERIC = [
    "num_critic_for_reviews", "duration", "director_facebook_likes", "actor_3_facebook_likes",
    "actor_1_facebook_likes", "gross", "num_voted_users", "cast_total_facebook_likes", "facenumber_in_poster",
    "num_user_for_reviews", "title_year", "actor_2_facebook_likes", "imdb_score", "aspect_ratio", "movie_facebook_likes",
]


def catalog(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "film_catalog.parquet"))


def cleaned(pdf: pd.DataFrame) -> pd.DataFrame:
    keep = np.ones(len(pdf), dtype=bool)
    for c in DATA_COLUMNS:
        if c not in MONEY:
            keep &= pdf[c].notna().to_numpy()
    return pdf[keep].copy()


def right_bin(value, edges):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    for i in range(len(edges) - 1):
        if edges[i] < value <= edges[i + 1]:
            return i
    return None


def grow(rows: list[tuple[int, int, float]]):
    """Fully grown tree over (score code, year code, gross) rows, as nested tuples."""
    cells = {(s, y) for s, y, _ in rows}
    values = {g for _, _, g in rows}
    mean = float(np.mean([g for _, _, g in rows]))
    if len(cells) == 1 or len(values) == 1:
        return ("leaf", mean)
    best = None
    for f in (0, 1):
        codes = sorted({r[f] for r in rows})
        for a, b in zip(codes, codes[1:]):
            t = (a + b) / 2
            left = [r for r in rows if r[f] <= t]
            right = [r for r in rows if r[f] > t]
            sse = sum(float(np.sum((np.array([g for *_, g in side]) - np.mean([g for *_, g in side])) ** 2)) for side in (left, right))
            if best is None or sse < best[0] - 1e-12 * max(best[0], 1.0):
                best = (sse, f, t, left, right)
    _, f, t, left, right = best
    return ("split", f, t, grow(left), grow(right))


def predict(tree, codes):
    while tree[0] == "split":
        _, f, t, left, right = tree
        tree = left if codes[f] <= t else right
    return tree[1]


def _binned(pdf: pd.DataFrame, year_edges) -> pd.DataFrame:
    c = cleaned(pdf)
    c["y"] = [right_bin(v, year_edges) for v in c["title_year"]]
    c["s"] = [right_bin(v, SCORE_EDGES) for v in c["imdb_score"]]
    c["k"] = [right_bin(v, CLASS_EDGES) for v in c["imdb_score"]]
    return c[c["s"].notna()].copy()


def prep_fit(pdf: pd.DataFrame, year_edges, with_pc_imdb=False) -> dict:
    """Year-bin budget means, bin dictionaries and the gross tree, fitted on ``pdf``."""
    c = _binned(pdf, year_edges)
    pc_codes = sorted(set(int(v) for v in c["k"])) if with_pc_imdb else None
    c = c[c["y"].notna()]
    means = c.groupby("y")["budget"].mean().to_dict()
    codes = {col: sorted(set(int(v) for v in c[col])) for col in ("y", "s", "k")}
    train = [
        (codes["s"].index(int(s)), codes["y"].index(int(y)), float(g))
        for s, y, g in zip(c["s"], c["y"], c["gross"])
        if not pd.isna(g)
    ]
    return {"edges": year_edges, "means": means, "codes": codes, "pc": pc_codes, "tree": grow(train)}


def prep_apply(pdf: pd.DataFrame, fit: dict, keys=("record_id",), as_of_year=None) -> pd.DataFrame:
    as_of = as_of_year or datetime.date.today().year
    c = _binned(pdf, fit["edges"])
    if fit["pc"] is not None:
        c["pc_imdb"] = [fit["pc"].index(int(v)) if int(v) in fit["pc"] else None for v in c["k"]]
    c = c[c["y"].notna()].copy()
    c["budget_y"] = [fit["means"].get(v) for v in c["y"]]
    c["budget_y"] = c["budget_y"].astype(float)
    c["budget_x"] = c["budget"].where(c["budget"].notna(), c["budget_y"])
    for col, out in (("y", "year_range"), ("s", "imdb_score_bin"), ("k", "score_class")):
        c[out] = [fit["codes"][col].index(int(v)) if int(v) in fit["codes"][col] else None for v in c[col]]
    c = c[c["year_range"].notna() & c["imdb_score_bin"].notna() & c["score_class"].notna()].copy()
    for col in ("year_range", "imdb_score_bin", "score_class"):
        c[col] = c[col].astype(int)
    c["gross"] = [
        g if not pd.isna(g) else predict(fit["tree"], (int(s), int(y))) for s, y, g in zip(c["imdb_score_bin"], c["year_range"], c["gross"])
    ]
    c = c[c["budget_x"].notna()].copy()
    c["age"] = float(as_of) - c["title_year"]
    cols = list(keys) + NUMERIC + ["budget_x", "budget_y", "year_range", "imdb_score_bin", "age"]
    cols += ["pc_imdb"] if fit["pc"] is not None else []
    return c[cols + ["score_class"]].reset_index(drop=True)


def prepared(pdf: pd.DataFrame, year_edges, as_of_year=None, with_pc_imdb=False, keys=("record_id",)) -> pd.DataFrame:
    return prep_apply(pdf, prep_fit(pdf, year_edges, with_pc_imdb), keys, as_of_year)


def tree_of(pdf: pd.DataFrame, year_edges):
    c = cleaned(pdf)
    c["y"] = [right_bin(v, year_edges) for v in c["title_year"]]
    c["s"] = [right_bin(v, SCORE_EDGES) for v in c["imdb_score"]]
    c = c[c["s"].notna() & c["y"].notna()]
    ys = sorted(set(int(v) for v in c["y"]))
    ss = sorted(set(int(v) for v in c["s"]))
    train = [(ss.index(int(s)), ys.index(int(y)), float(g)) for s, y, g in zip(c["s"], c["y"], c["gross"]) if not pd.isna(g)]
    return grow(train), ss, ys, {(a, b) for a, b, _ in train}


def pca(x: np.ndarray, names: list[str]):
    """Population z-scores, eigenvalues (decreasing, >= 0), sign-ruled components, scores."""
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
    cov = z.T @ z / len(x)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.maximum(values[order], 0.0)
    vectors = vectors[:, order]
    by_name = sorted(range(len(names)), key=lambda j: names[j].encode())
    for i in range(vectors.shape[1]):
        v = vectors[:, i]
        top = np.max(np.abs(v))
        first = next(j for j in by_name if abs(v[j]) >= top - 1e-9)
        if v[first] < 0:
            vectors[:, i] = -v
    return z, values, vectors, z @ vectors


def pca_fit(x: np.ndarray, names: list[str]):
    """Means, population deviations and sign-ruled components of ``x``."""
    _, values, vectors, _ = pca(x, names)
    return x.mean(axis=0), x.std(axis=0), vectors


def pca_scores(x: np.ndarray, mean, std, vectors, k: int) -> np.ndarray:
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
    return z @ vectors[:, :k]
