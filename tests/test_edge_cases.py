"""Small hand-built inputs, odd rows included, with answers worked out by hand."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.functions.binning import right_closed_bin
from tablelens.functions.missing import nan_to_null
from tablelens.functions.tokens import split_literal
from tablelens.operators.clean import complete_except, min_present, numeric_columns
from tablelens.operators.encode import label_encode
from tablelens.operators.impute import group_mean_fill
from tablelens.operators.ordering import rank_by, row_index, running_max_before, top_k
from tablelens.operators.profile import completeness_curve, correlations, null_profile, ranked_counts, table_shape
from tablelens.operators.quantiles import box_stats, exact_quantiles, quantile_edges
from tablelens.operators.scale import fit_standardizer
from tablelens.operators.tree import cell_statistics, fit_cell_tree


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    prof = null_profile(df).first()
    assert (prof["n_missing"], prof["n_present"]) == (2, 1)
    assert nan_to_null(df).agg(F.avg("x")).first()[0] == 1.0


def test_right_closed_bins(spark):
    values = [0.0, 0.1, 4.0, 4.1, 6.0, 10.0, 10.1, None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r["b"] for r in df.select("i", right_closed_bin("x", [0, 4, 6, 7, 8, 10]).alias("b")).orderBy("i").collect()]
    assert got == [None, 0, 0, 1, 1, 4, None, None, None]


def test_exact_quantile_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "x double")
    assert quantile_edges(df, "x", 5) == pytest.approx([1, 2.8, 4.6, 6.4, 8.2, 10])


def test_label_codes_follow_natural_order(spark):
    df = spark.createDataFrame([(0, 2), (1, 10), (2, 1), (3, 10), (4, None)], "i int, x int")
    out, dicts = label_encode(df, ["x"])
    assert [r["x"] for r in out.orderBy("i").collect()] == [1, 2, 0, 2, None]
    assert dicts["x"] == [1, 2, 10]


def test_group_mean_fill_drops_null_groups(spark):
    rows = [(0, "a", 10.0), (1, "a", None), (2, "a", 20.0), (3, "b", None), (4, None, 5.0)]
    df = spark.createDataFrame(rows, "i int, g string, v double")
    out = group_mean_fill(df, ["g"], "v", "filled", "mean", max_groups=10)
    got = {r["i"]: r["filled"] for r in out.collect()}
    assert got == {0: 10.0, 1: 15.0, 2: 20.0, 3: None}


def test_tree_splits_without_gain(spark):
    rows = [(0, 0, 0.0), (0, 1, 1.0), (1, 0, 1.0), (1, 1, 0.0), (0, 1, None)]
    df = spark.createDataFrame(rows, "f1 int, f2 int, y double")
    tree = fit_cell_tree(cell_statistics(df, ["f1", "f2"], "y"), ["f1", "f2"])
    assert [tree.predict(c) for c in [(0, 0), (0, 1), (1, 0), (1, 1)]] == [0.0, 1.0, 1.0, 0.0]


def test_literal_split_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(1, "A|B"), (2, "A|A"), (3, "A||B"), (4, None), (5, "")], "id long, tags string")
    got = {r["id"]: r["t"] for r in df.select("id", split_literal("tags", "|").alias("t")).collect()}
    assert got == {1: ["A", "B"], 2: ["A", "A"], 3: ["A", "", "B"], 4: None, 5: [""]}


def test_population_standardisation(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, c double")
    sc = fit_standardizer(df, ["x", "c"])
    rows = sc.transform(df).collect()
    assert [r["x"] for r in rows] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (10.0, None, 5.0)], "a double, b double, c double")
    got = {(r["a"], r["b"]): (r["r"], r["n"]) for r in correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")][0] == pytest.approx(1.0) and got[("a", "b")][1] == 3
    assert got[("a", "a")] == (pytest.approx(1.0), 4)
    assert got[("a", "c")][0] is None


def test_box_statistics(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    for exact in (True, False):
        r = box_stats(df, "x", exact=exact).first()
        assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
        assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 4.0, 1)


def test_top_k_ties_by_value(spark):
    df = spark.createDataFrame([("c",), ("c",), ("b",), ("a",), (None,)], "v string")
    counts = ranked_counts(df, "v")
    top = top_k(counts.select("v", "n"), [F.col("n").desc(), F.col("v").asc()], 2)
    assert [r["v"] for r in top.orderBy("rank").collect()] == ["c", "a"]


def test_completeness_curve(spark):
    rows = [(1, 1, 1), (2, 2, 2), (3, None, 3), (None, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = {r["max_missing"]: r["n_rows"] for r in completeness_curve(df, ["a", "b", "c"], 3).collect()}
    assert got == {0: 2, 1: 3, 2: 3, 3: 4}
    assert min_present(df, ["a", "b", "c"], 2).count() == 3
    assert complete_except(df, ["a", "b", "c"], ["b"]).count() == 3


def test_schema_driven_features_and_shape(spark):
    df = spark.createDataFrame([(1, 2.0, "x", True)], "id long, z double, s string, flag boolean")
    assert numeric_columns(df, exclude=["id"]) == ["flag", "z"]
    shape = table_shape(df).first()
    assert (shape["n_rows"], shape["n_columns"], shape["column_names"]) == (1, 4, ["id", "z", "s", "flag"])


def test_row_index_is_dense_across_partitions(spark):
    ids = random.Random(3).sample(range(10**9), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(7)
    got = sorted((r["k"], r["row_index"]) for r in row_index(df, [F.col("k")]).collect())
    assert [ix for _, ix in got] == list(range(len(ids)))
    ranked = rank_by(df, [F.col("k").desc()])
    assert ranked.agg(F.min("rank"), F.max("rank")).first() == (1, len(ids))


def test_running_max_before(spark):
    rng = random.Random(5)
    rows = [(k, rng.randint(0, 1000)) for k in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    got = dict((r["k"], r["m"]) for r in running_max_before(df, "k", "v", "m", initial=7).collect())
    best = 7
    for k, v in rows:
        assert got[k] == best
        best = max(best, v)


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(11)
    rows = [("hot", float(v)) for v in [*rng.integers(0, 50, 3000), *rng.normal(25, 9, 3000)]]
    rows += [("warm", float(v)) for v in rng.normal(0, 1e6, 700)]
    rows += [("one", 3.5), ("odd", None), ("odd", float("nan")), ("odd", 2.0), ("odd", 2.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    assert set(got) == {"hot", "warm", "one", "odd"}
    for g in got:
        values = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        assert got[g]["n"] == len(values)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-9)


def test_genre_multi_hot_matches_token_counts(spark, data_root):
    import os

    import pandas as pd

    from tablelens.plans.genres import genre_multi_hot

    folder = os.path.join(data_root, "odd")
    vocab = pd.read_parquet(os.path.join(folder, "genre_vocabulary.parquet")).sort_values("genre_id")["genre"].tolist()
    raw = pd.read_parquet(os.path.join(folder, "film_catalog.parquet"))
    raw = raw[raw["genres"].notna()]
    got = genre_multi_hot(spark, folder).toPandas().set_index("record_id")
    assert len(got) == len(raw)
    for rid, text in zip(raw["record_id"], raw["genres"]):
        pieces = text.split("|")
        for g in vocab:
            assert got.loc[rid, g] == pieces.count(g)
        assert got.loc[rid, "n_unlisted"] == sum(1 for p in pieces if p and p not in vocab)


def test_split_on_null_treats_nan_as_missing(spark):
    from tablelens.operators.clean import split_on_null

    df = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan"))], "i int, y double")
    known, missing = split_on_null(df, "y")
    assert [r["i"] for r in known.collect()] == [1]
    assert sorted(r["i"] for r in missing.collect()) == [2, 3]


def test_running_totals_of_a_group_that_spreads_over_partitions(spark):
    from tablelens.operators.ordering import running_totals

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("hot", i, i % 7) for i in range(900)] + [("b", i, 1) for i in range(3)]
        found = running_totals(spark.createDataFrame(rows, "g string, at long, n long"), ["g"], "at", ["n"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for group in ("hot", "b"):
        own = sorted((r["at"], r["n"], r["n_total"]) for r in found if r["g"] == group)
        assert [total for _, _, total in own] == np.cumsum([n for _, n, _ in own]).tolist()


def test_a_large_dictionary_is_not_gathered(spark):
    from tablelens.operators.encode import observed_values

    assert observed_values(spark.createDataFrame([(2,), (None,), (1,), (2,)], "a int"), ["a"]) == {"a": [1, 2]}
    with pytest.raises(ValueError, match="more than 10"):
        observed_values(spark.range(11), ["id"], max_size=10)
