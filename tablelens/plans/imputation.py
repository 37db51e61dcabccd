"""Filling gaps: budget and gross by group means and trees, all numeric columns from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.encode import code_of
from tablelens.operators.impute import group_mean_fill
from tablelens.operators.leave_out import leave_one_out_errors
from tablelens.operators.normal_fill import fill_gaps, fit_normal_fill, unlikely_values
from tablelens.plans.catalog import (
    KEY,
    MONEY,
    NUMERIC_COLUMNS,
    SCORE_EDGES,
    YEAR_EDGES,
    cleaned,
    read_catalog,
    score_bin,
    sql_bin,
    sql_cleaned,
    year_bin,
)
from tablelens.plans.preparer import _CELL_KEY, fit_preparation
from tablelens.session import materialize

N_YEAR_BINS = len(YEAR_EDGES) - 1
MIN_DEVIATION = 4.0


def budget_group_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing budgets filled with the mean budget of the film's five-year bin (kept as budget_y).

    Only cleaned rows with a score in (1, 10] and a year bin take part; the per-bin means
    are at most one row per declared bin, so they are broadcast to the rows.
    """
    df = cleaned(read_catalog(spark, data_dir)).where(score_bin().isNotNull()).withColumn("year_range", year_bin(YEAR_EDGES))
    df = df.where(F.col("year_range").isNotNull())
    out = group_mean_fill(df, ["year_range"], "budget", "budget_x", "budget_y", max_groups=N_YEAR_BINS)
    return out.select(KEY, "year_range", "budget_x", "budget_y")


def year_bin_budget_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned film with its year bin's mean budget; films outside the bins drop out."""
    df = cleaned(read_catalog(spark, data_dir)).withColumn("year_range", year_bin(YEAR_EDGES))
    out = group_mean_fill(df, ["year_range"], "budget", "__filled", "budget_y", max_groups=N_YEAR_BINS)
    return out.select(KEY, "year_range", F.col("budget").alias("budget_x"), "budget_y")


def _binned_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned(read_catalog(spark, data_dir)).withColumns({"imdb_score_bin": score_bin(), "year_range": year_bin(YEAR_EDGES)})
    return df.where(F.col("imdb_score_bin").isNotNull() & F.col("year_range").isNotNull())


def tree_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (score bin, year bin) cell: rows, known and missing gross, mean known gross."""
    df = _binned_cells(spark, data_dir)
    return df.groupBy("imdb_score_bin", "year_range").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("gross").alias("n_known_gross"),
        F.count_if(F.col("gross").isNull()).alias("n_missing_gross"),
        F.avg("gross").alias("mean_gross"),
    )


def gross_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fully grown gross tree's prediction for every pair of present bin codes."""
    fit = fit_preparation(read_catalog(spark, data_dir), YEAR_EDGES)
    rows = [(a, b, (a, b) in fit.seen_cells, v) for (a, b), v in sorted(fit.cell_predictions.items())]
    return spark.createDataFrame(rows, "imdb_score_bin int, year_range int, seen boolean, prediction double")


def gross_tree_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing gross replaced by the tree's prediction for the film's cell; known gross kept."""
    catalog = read_catalog(spark, data_dir)
    fit = fit_preparation(catalog, YEAR_EDGES)
    df = _binned_cells(spark, data_dir)
    score_code = code_of("imdb_score_bin", fit.score_codes)
    year_code = code_of("year_range", fit.year_codes)
    items = [x for (a, b), v in sorted(fit.cell_predictions.items()) for x in (F.lit(a * _CELL_KEY + b), F.lit(v))]
    pred = F.try_element_at(F.create_map(*items), score_code * _CELL_KEY + year_code)
    return df.select(
        KEY,
        F.col("gross").isNull().alias("gross_filled"),
        F.coalesce(F.col("gross"), pred).alias("gross"),
    )


def numeric_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row with the gaps of its numeric columns filled from its other values.

    The filled values are those expected under one normal distribution of the log-scaled columns, so
    incomplete records can be projected instead of dropped.
    """
    films = materialize(read_catalog(spark, data_dir).select(KEY, *NUMERIC_COLUMNS), "numeric_columns")
    return fill_gaps(films, NUMERIC_COLUMNS, fit_normal_fill(films, NUMERIC_COLUMNS))


def suspect_values(spark: SparkSession, data_dir: str, min_deviation: float = MIN_DEVIATION) -> DataFrame:
    """Recorded values that contradict the rest of their record, such as budgets in small-unit currencies.

    Judged by the distribution that fills the gaps, so that errors are found before they distort
    fills and projections.
    """
    films = materialize(read_catalog(spark, data_dir).select(KEY, *NUMERIC_COLUMNS), "numeric_columns")
    return unlikely_values(films, KEY, NUMERIC_COLUMNS, fit_normal_fill(films, NUMERIC_COLUMNS), min_deviation)


def imputation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the group means used for budget and gross miss known values of films they don't know.

    Each known value is predicted from other films of its group, and for comparison from all other
    films. Budgets are grouped by year bin, gross by score and year bin.
    """
    films = _binned_cells(spark, data_dir)
    groups = {"budget": F.col("year_range"), "gross": F.col("imdb_score_bin") * _CELL_KEY + F.col("year_range")}
    known = films.select("title_link", F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), groups[c].alias("cell"), F.col(c).alias("value")) for c in sorted(MONEY)))).alias("x"))
    errors = leave_one_out_errors(known.select("title_link", "x.*"), "column_name", "cell", "title_link", "value")
    names = spark.createDataFrame([(c,) for c in sorted(MONEY)], "column_name string")
    return names.join(errors, "column_name", "left").na.fill(0, ["n_tested", "n_untested"])


_YEAR = sql_bin("title_year", YEAR_EDGES)
_SCORE = sql_bin("imdb_score", SCORE_EDGES)

BUDGET_GROUP_MEAN_FILL_SQL = f"""
WITH c AS (SELECT *, {_YEAR} AS year_range FROM ({sql_cleaned()}) c WHERE {_SCORE} IS NOT NULL AND {_YEAR} IS NOT NULL),
m AS (SELECT year_range, avg(budget) AS budget_y FROM c GROUP BY year_range)
SELECT c.record_id, c.year_range, coalesce(c.budget, m.budget_y) AS budget_x, m.budget_y FROM c JOIN m USING (year_range)"""

YEAR_BIN_BUDGET_JOIN_SQL = f"""
WITH c AS (SELECT *, {_YEAR} AS year_range FROM ({sql_cleaned()}) c WHERE {_YEAR} IS NOT NULL),
m AS (SELECT year_range, avg(budget) AS budget_y FROM c GROUP BY year_range)
SELECT c.record_id, c.year_range, c.budget AS budget_x, m.budget_y FROM c JOIN m USING (year_range)"""

TREE_CELL_COVERAGE_SQL = f"""
WITH c AS (SELECT *, {_SCORE} AS imdb_score_bin, {_YEAR} AS year_range FROM ({sql_cleaned()}) c)
SELECT imdb_score_bin, year_range, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(gross) AS BIGINT) AS n_known_gross,
       CAST(count(*) FILTER (WHERE gross IS NULL) AS BIGINT) AS n_missing_gross, avg(gross) AS mean_gross
FROM c WHERE imdb_score_bin IS NOT NULL AND year_range IS NOT NULL GROUP BY imdb_score_bin, year_range"""


IMPUTATION_ERROR_REPORT_SQL = f"""
WITH c AS (SELECT title_link, budget, gross, {_YEAR} AS y, {_SCORE} AS s FROM ({sql_cleaned()}) c),
k AS (SELECT title_link, 'budget' AS column_name, y AS cell, budget AS v FROM c WHERE y IS NOT NULL AND s IS NOT NULL AND budget IS NOT NULL
      UNION ALL SELECT title_link, 'gross', s * 1000 + y, gross FROM c WHERE y IS NOT NULL AND s IS NOT NULL AND gross IS NOT NULL),
p AS (SELECT a.column_name, a.v,
             (SELECT avg(b.v) FROM k b WHERE b.column_name = a.column_name AND b.cell = a.cell AND b.title_link <> a.title_link) AS near,
             (SELECT avg(b.v) FROM k b WHERE b.column_name = a.column_name AND b.title_link <> a.title_link) AS far
      FROM k a)
SELECT n.column_name, count(near) AS n_tested, count(v) - count(near) AS n_untested,
       sqrt(avg((v - near) ** 2)) AS rmse, avg(abs(v - near)) AS mean_abs_error,
       sqrt(avg((v - far) ** 2) FILTER (WHERE near IS NOT NULL)) AS baseline_rmse, avg(abs(v - far)) FILTER (WHERE near IS NOT NULL) AS baseline_abs_error
FROM (VALUES ('budget'), ('gross')) n(column_name) LEFT JOIN p USING (column_name) GROUP BY n.column_name"""
