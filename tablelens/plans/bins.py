"""Binning jobs: fixed right-closed bins, equal-frequency bins, bin codes and per-bin means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.binning import bin_bounds
from tablelens.functions.missing import nan_to_null
from tablelens.operators.encode import code_of, observed_values
from tablelens.operators.profile import bin_summary
from tablelens.operators.quantiles import exact_quantiles, quantile_bin, quantile_edges
from tablelens.operators.relational import join_small
from tablelens.plans.catalog import (
    CLASS_EDGES,
    KEY,
    SCORE_EDGES,
    YEAR_EDGES,
    YEAR_EDGES_WIDE,
    as_of_year_col,
    cleaned,
    read_catalog,
    score_bin,
    score_class,
    sql_bin,
    sql_cleaned,
    sql_edge,
    sql_value,
    year_bin,
)
from tablelens.session import materialize
from tablelens.sources.tables import read_table


def year_range_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's right-closed five-year release bin (1925..2020) and its edges."""
    df = read_catalog(spark, data_dir).select(KEY, year_bin(YEAR_EDGES).alias("year_range"))
    lo, hi = bin_bounds("year_range", YEAR_EDGES)
    return df.select(KEY, "year_range", lo.alias("lo"), hi.alias("hi"))


def score_fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's one-point score bin and five-class score band."""
    return read_catalog(spark, data_dir).select(KEY, score_bin().alias("imdb_score_bin"), score_class().alias("score_class"))


def film_age(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Age in years relative to ``as_of_year`` (default: the run's calendar year)."""
    df = nan_to_null(read_catalog(spark, data_dir), ["title_year"])
    return df.select(KEY, (as_of_year_col(as_of_year) - F.col("title_year")).cast("double").alias("age"))


def year_bin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes of the five-year bins present among cleaned, binned rows."""
    df = cleaned(read_catalog(spark, data_dir)).withColumn("year_range", year_bin(YEAR_EDGES))
    df = df.where(F.col("year_range").isNotNull() & score_bin().isNotNull()).select(KEY, "year_range")
    codes = observed_values(df, ["year_range"])["year_range"]
    return df.select(KEY, "year_range", code_of("year_range", codes).alias("year_code"))


def _edges_or_fail(edges: Sequence[float], what: str) -> list[float]:
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError(f"equal quantile edges for {what}: {edges}")
    return list(edges)


def _with_quantile_bin(df: DataFrame, col: str, edges: Sequence[float]) -> DataFrame:
    arr = F.array(*[F.lit(float(e)) for e in edges])
    out = df.withColumn("qbin", quantile_bin(col, edges))
    return out.withColumns({"lo": F.element_at(arr, F.col("qbin") + 1), "hi": F.element_at(arr, F.col("qbin") + 2)})


def score_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-frequency score bins of cleaned rows from exact quantile edges."""
    df = cleaned(read_catalog(spark, data_dir)).select(KEY, "imdb_score")
    edges = _edges_or_fail(quantile_edges(df, "imdb_score", 5, exact=True), "imdb_score")
    return _with_quantile_bin(df, "imdb_score", edges).select(KEY, "qbin", "lo", "hi")


def approx_score_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five score bins from approximate quantile edges; empty bins from equal edges are skipped."""
    df = cleaned(read_catalog(spark, data_dir)).select(KEY, "imdb_score")
    edges = quantile_edges(df, "imdb_score", 5, exact=False)
    return _with_quantile_bin(df, "imdb_score", edges).select(KEY, "qbin", "lo", "hi")


def price_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-way equal-frequency bins of order-line prices with their row counts, 0 for an empty bin."""
    df = read_table(spark, data_dir, "lineitem").select("l_extendedprice")
    edges = _edges_or_fail(quantile_edges(df, "l_extendedprice", 5, exact=True), "l_extendedprice")
    counts = _with_quantile_bin(df.where(F.col("l_extendedprice").isNotNull() & ~F.isnan("l_extendedprice")), "l_extendedprice", edges)
    counts = counts.groupBy("qbin").agg(F.count(F.lit(1)).alias("n_rows"))
    bins = spark.createDataFrame([(i, float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))], "qbin int, lo double, hi double")
    return bins.join(counts, "qbin", "left").select("qbin", "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def year_bin_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean budget and gross for every declared five-year bin, empty bins included."""
    df = cleaned(read_catalog(spark, data_dir)).withColumn("__bin", year_bin(YEAR_EDGES))
    out = bin_summary(
        df,
        "__bin",
        YEAR_EDGES,
        {"n_rows": F.count(F.lit(1)), "mean_budget": F.avg("budget"), "mean_gross": F.avg("gross")},
        index_name="bin",
    )
    return out.select("bin", "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "mean_budget", "mean_gross")


def score_class_gross_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gross per five-class score band, all bands shown."""
    df = cleaned(read_catalog(spark, data_dir)).withColumn("__band", score_class())
    out = bin_summary(
        df,
        "__band",
        CLASS_EDGES,
        {"n_rows": F.count(F.lit(1)), "n_with_gross": F.count("gross"), "mean_gross": F.avg("gross")},
        index_name="band",
    )
    return out.select(
        "band",
        "lo",
        "hi",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_with_gross", F.lit(0)).cast("long").alias("n_with_gross"),
        "mean_gross",
    )


def budget_mean_by_year_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known budget per five-year bin of cleaned rows with a score in (1, 10]."""
    df = cleaned(read_catalog(spark, data_dir)).where(score_bin().isNotNull()).withColumn("year_range", year_bin(YEAR_EDGES))
    agg = df.where(F.col("year_range").isNotNull()).groupBy("year_range").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("budget").alias("n_budget"), F.avg("budget").alias("mean_budget")
    )
    lo, hi = bin_bounds("year_range", YEAR_EDGES)
    return agg.select("year_range", lo.alias("lo"), hi.alias("hi"), "n_rows", "n_budget", "mean_budget")


def budget_gaps_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-year period from 1900: missing budgets, and the budget total once filled."""
    df = cleaned(read_catalog(spark, data_dir)).withColumn("__p", year_bin(YEAR_EDGES_WIDE))
    agg = df.where(F.col("__p").isNotNull()).groupBy("__p").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.count_if(F.col("budget").isNull()).alias("n_missing_budget"),
        F.avg("budget").alias("mean_budget"),
        F.sum("budget").alias("__sum"),
    )
    lo, hi = bin_bounds("__p", YEAR_EDGES_WIDE)
    filled = F.col("__sum") + F.col("n_missing_budget") * F.col("mean_budget")
    return agg.select(
        lo.cast("int").alias("period_start"),
        hi.cast("int").alias("period_end"),
        "n_films",
        "n_missing_budget",
        "mean_budget",
        filled.alias("filled_budget_total"),
    )


def score_quantile_bins_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-frequency score bins within each five-year release period, to compare eras.

    Edges may be equal when many films share a score; a bin between equal edges is empty, but the
    first bin always holds the values at its edge.
    """
    films = cleaned(read_catalog(spark, data_dir)).select(year_bin(YEAR_EDGES).alias("period"), "imdb_score").where("period is not null")
    films = materialize(films, "period_scores")
    periods = len(YEAR_EDGES) - 1
    edges = exact_quantiles(films, "imdb_score", [k / 5 for k in range(6)], by=["period"], max_groups=periods)
    placed = join_small(films, edges, on="period", bounded=True)  # one row for each period
    score = F.col("imdb_score")
    inside = [score <= F.col("q1"), *[(score > F.col(f"q{k}")) & (score <= F.col(f"q{k + 1}")) for k in range(1, 5)]]
    counts = placed.groupBy("period", *[f"q{k}" for k in range(6)]).agg(*[F.count_if(c).alias(f"n{k}") for k, c in enumerate(inside)])
    rows = F.array(*[F.struct(F.lit(k).alias("qbin"), F.col(f"q{k}").alias("lo"), F.col(f"q{k + 1}").alias("hi"), F.col(f"n{k}").alias("n_rows")) for k in range(5)])
    start, end = bin_bounds("period", YEAR_EDGES)
    return counts.select(start.cast("int").alias("period_start"), end.cast("int").alias("period_end"), F.inline(rows))


_YEAR = sql_bin("title_year", YEAR_EDGES)
_YEAR_WIDE = sql_bin("title_year", YEAR_EDGES_WIDE)
_SCORE = sql_bin("imdb_score", SCORE_EDGES)
_CLASS = sql_bin("imdb_score", CLASS_EDGES)

YEAR_RANGE_BINS_SQL = f"""
WITH b AS (SELECT record_id, {_YEAR} AS year_range FROM film_catalog)
SELECT record_id, year_range, {sql_edge("year_range", YEAR_EDGES, 1)} AS lo, {sql_edge("year_range", YEAR_EDGES, 2)} AS hi FROM b"""

SCORE_FIXED_BINS_SQL = f"SELECT record_id, {_SCORE} AS imdb_score_bin, {_CLASS} AS score_class FROM film_catalog"

FILM_AGE_SQL = f"SELECT record_id, CAST(year(current_date) AS DOUBLE) - {sql_value('title_year')} AS age FROM film_catalog"

YEAR_BIN_CODES_SQL = f"""
WITH b AS (SELECT record_id, {_YEAR} AS year_range FROM ({sql_cleaned()}) c WHERE {_YEAR} IS NOT NULL AND {_SCORE} IS NOT NULL)
SELECT record_id, year_range, CAST(dense_rank() OVER (ORDER BY year_range) - 1 AS INTEGER) AS year_code FROM b"""

_QUANTILE_BINS = """
e AS (SELECT quantile_cont(v, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM src),
b AS (SELECT src.*, CAST(CASE WHEN v >= q[1] AND v <= q[2] THEN 0 WHEN v > q[2] AND v <= q[3] THEN 1
                             WHEN v > q[3] AND v <= q[4] THEN 2 WHEN v > q[4] AND v <= q[5] THEN 3
                             WHEN v > q[5] AND v <= q[6] THEN 4 END AS INTEGER) AS qbin, q FROM src, e)"""

SCORE_QUANTILE_BINS_SQL = f"""
WITH src AS (SELECT record_id, imdb_score AS v FROM ({sql_cleaned()}) c),{_QUANTILE_BINS}
SELECT record_id, qbin, q[qbin + 1] AS lo, q[qbin + 2] AS hi FROM b"""

SCORE_QUANTILE_BINS_BY_PERIOD_SQL = f"""
WITH src AS (SELECT {_YEAR} AS p, imdb_score AS v FROM ({sql_cleaned()}) c),
e AS (SELECT p, quantile_cont(v, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM src WHERE p IS NOT NULL GROUP BY p)
SELECT CAST({sql_edge("p", YEAR_EDGES, 1)} AS INTEGER) AS period_start, CAST({sql_edge("p", YEAR_EDGES, 2)} AS INTEGER) AS period_end,
       CAST(k AS INTEGER) AS qbin, q[k + 1] AS lo, q[k + 2] AS hi,
       (SELECT count(*) FROM src WHERE src.p = e.p AND v <= q[k + 2] AND (v > q[k + 1] OR k = 0)) AS n_rows
FROM e, range(5) t(k)"""

PRICE_QUANTILE_BINS_SQL = f"""
WITH src AS (SELECT l_extendedprice AS v FROM lineitem WHERE l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice)),{_QUANTILE_BINS}
SELECT qbin, q[qbin + 1] AS lo, q[qbin + 2] AS hi, CAST(count(*) AS BIGINT) AS n_rows FROM b GROUP BY qbin, q"""

YEAR_BIN_MEANS_SQL = f"""
WITH c AS (SELECT *, {_YEAR} AS bin FROM ({sql_cleaned()}) c),
a AS (SELECT bin, count(*) AS n, avg(budget) AS mb, avg(gross) AS mg FROM c WHERE bin IS NOT NULL GROUP BY bin)
SELECT CAST(t.i AS INTEGER) AS bin, {sql_edge("t.i", YEAR_EDGES, 1)} AS lo, {sql_edge("t.i", YEAR_EDGES, 2)} AS hi,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_rows, a.mb AS mean_budget, a.mg AS mean_gross
FROM range({len(YEAR_EDGES) - 1}) t(i) LEFT JOIN a ON a.bin = t.i"""

SCORE_CLASS_GROSS_MEANS_SQL = f"""
WITH c AS (SELECT *, {_CLASS} AS band FROM ({sql_cleaned()}) c),
a AS (SELECT band, count(*) AS n, count(gross) AS ng, avg(gross) AS mg FROM c WHERE band IS NOT NULL GROUP BY band)
SELECT CAST(t.i AS INTEGER) AS band, {sql_edge("t.i", CLASS_EDGES, 1)} AS lo, {sql_edge("t.i", CLASS_EDGES, 2)} AS hi,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_rows, CAST(coalesce(a.ng, 0) AS BIGINT) AS n_with_gross, a.mg AS mean_gross
FROM range({len(CLASS_EDGES) - 1}) t(i) LEFT JOIN a ON a.band = t.i"""

BUDGET_MEAN_BY_YEAR_BIN_SQL = f"""
WITH c AS (SELECT *, {_YEAR} AS year_range FROM ({sql_cleaned()}) c WHERE {_SCORE} IS NOT NULL)
SELECT year_range, {sql_edge("year_range", YEAR_EDGES, 1)} AS lo, {sql_edge("year_range", YEAR_EDGES, 2)} AS hi,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(budget) AS BIGINT) AS n_budget, avg(budget) AS mean_budget
FROM c WHERE year_range IS NOT NULL GROUP BY year_range"""

BUDGET_GAPS_BY_PERIOD_SQL = f"""
WITH c AS (SELECT *, {_YEAR_WIDE} AS p FROM ({sql_cleaned()}) c),
a AS (SELECT p, count(*) AS n, count(*) FILTER (WHERE budget IS NULL) AS nm, avg(budget) AS mb FROM c WHERE p IS NOT NULL GROUP BY p)
SELECT CAST({sql_edge("a.p", YEAR_EDGES_WIDE, 1)} AS INTEGER) AS period_start,
       CAST({sql_edge("a.p", YEAR_EDGES_WIDE, 2)} AS INTEGER) AS period_end,
       CAST(a.n AS BIGINT) AS n_films, CAST(a.nm AS BIGINT) AS n_missing_budget, a.mb AS mean_budget,
       (SELECT sum(coalesce(c.budget, a.mb)) FROM c WHERE c.p = a.p) AS filled_budget_total
FROM a"""
