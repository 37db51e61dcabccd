"""Director reports over cleaned catalogue rows with a release year in (1900, 2020] and a
score in (1, 10]. Names compare by exact text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.missing import nan_to_null
from tablelens.operators.ordering import rank_by, top_k
from tablelens.operators.quantiles import box_stats
from tablelens.operators.relational import attach_columns, filter_in
from tablelens.plans.catalog import (
    KEY,
    SCORE_EDGES,
    TOP_DIRECTORS,
    YEAR_EDGES,
    YEAR_EDGES_WIDE,
    as_of_year_col,
    cleaned,
    read_catalog,
    score_bin,
    scored_cleaned,
    sql_bin,
    sql_box,
    sql_cleaned,
    sql_value,
    year_bin,
)
from tablelens.sources.tables import read_table


BOX_SCHEMA = (
    "rank int, director_name string, n bigint, q1 double, median double, q3 double, "
    "whisker_lo double, whisker_hi double, n_outliers bigint"
)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_cleaned(spark, data_dir, YEAR_EDGES_WIDE)


def director_profile(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Per director: films, mean director likes, total score and the oldest film's age."""
    df = _rows(spark, data_dir)
    return df.groupBy("director_name").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg("director_facebook_likes").alias("mean_director_likes"),
        F.sum("imdb_score").alias("total_score"),
        (as_of_year_col(as_of_year) - F.min("title_year")).cast("double").alias("max_age"),
    )


def _film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).groupBy("director_name").agg(F.count(F.lit(1)).alias("n"))


def top_directors(spark: SparkSession, data_dir: str, k: int = TOP_DIRECTORS) -> DataFrame:
    """The k directors with most cleaned films, ties by ascending name."""
    top = top_k(_film_counts(spark, data_dir), [F.col("n").desc(), F.col("director_name").asc()], k)
    return top.select("rank", "director_name", "n")


def directors_by_total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors ranked by the total score of their cleaned films (distributed ranking).

    Scores are added as decimals, so equal totals tie whatever the order of addition."""
    totals = _rows(spark, data_dir).groupBy("director_name").agg(
        F.sum(F.col("imdb_score").cast("decimal(20,10)")).alias("total_score"), F.count(F.lit(1)).alias("n_films")
    )
    ranked = rank_by(totals, [F.col("total_score").desc(), F.col("director_name").asc()])
    return ranked.select("director_name", F.col("total_score").cast("double").alias("total_score"), "n_films", "rank")


def top_director_score_boxes(spark: SparkSession, data_dir: str, k: int = TOP_DIRECTORS) -> DataFrame:
    """Box-plot statistics of the score for the k directors with most cleaned films."""
    rows = _rows(spark, data_dir)
    # The top list is at most k rows: gathered once, it becomes a literal filter and rank map.
    top = [(r["rank"], r["director_name"]) for r in top_directors(spark, data_dir, k).collect()]
    if not top:
        return spark.createDataFrame([], BOX_SCHEMA)
    films = rows.where(F.col("director_name").isin([name for _, name in top]))
    boxes = box_stats(films, "imdb_score", by=["director_name"], max_groups=k)
    ranks = F.create_map(*[x for rank, name in top for x in (F.lit(name), F.lit(rank))])
    out = boxes.withColumn("rank", F.try_element_at(ranks, F.col("director_name")).cast("int"))
    return out.select("rank", "director_name", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def director_group_profile_by_year_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-year release bin (1925..2020) and director: films, mean director likes and
    total score of cleaned rows with a score in (1, 10]. Shows how the busiest directors
    spread over periods; one hash aggregation with map-side partial sums, so a director
    holding a large share of the rows is merged per partition before the shuffle."""
    df = cleaned(read_catalog(spark, data_dir)).where(score_bin().isNotNull()).withColumn("year_range", year_bin(YEAR_EDGES))
    return df.where(F.col("year_range").isNotNull()).groupBy("year_range", "director_name").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg("director_facebook_likes").alias("mean_director_likes"),
        F.sum("imdb_score").alias("total_score"),
    )


def watchlist_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue films whose director is on the editors' watchlist (exact names)."""
    df = nan_to_null(read_catalog(spark, data_dir), ["imdb_score"])
    watch = read_table(spark, data_dir, "director_watchlist")
    hits = filter_in(df, "director_name", watch, value_col="director_name")
    return hits.select(KEY, "director_name", "movie_title", "imdb_score")


def watchlist_director_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist entry with its director's film count, mean likes and total score, null without a film."""
    films = _rows(spark, data_dir).groupBy("director_name").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.avg("director_facebook_likes").alias("mean_director_likes"),
        F.sum("imdb_score").alias("total_score"),
    )
    watch = read_table(spark, data_dir, "director_watchlist").select("watch_id", "director_name")
    out = attach_columns(watch, films, "director_name", ["n_films", "mean_director_likes", "total_score"])
    return out.select("watch_id", "director_name", "n_films", "mean_director_likes", "total_score")


_ROWS = (
    f"SELECT * FROM ({sql_cleaned()}) c WHERE {sql_bin('title_year', YEAR_EDGES_WIDE)} IS NOT NULL "
    f"AND {sql_bin('imdb_score', SCORE_EDGES)} IS NOT NULL"
)

DIRECTOR_PROFILE_SQL = f"""
SELECT director_name, CAST(count(*) AS BIGINT) AS n_films, avg(director_facebook_likes) AS mean_director_likes,
       sum(imdb_score) AS total_score, CAST(year(current_date) AS DOUBLE) - min(title_year) AS max_age
FROM ({_ROWS}) r GROUP BY director_name"""

TOP_DIRECTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, director_name) AS INTEGER) AS rank, director_name,
       CAST(count(*) AS BIGINT) AS n
FROM ({_ROWS}) r GROUP BY director_name ORDER BY count(*) DESC, director_name LIMIT {TOP_DIRECTORS}"""

DIRECTORS_BY_TOTAL_SCORE_SQL = f"""
SELECT director_name, CAST(sum(CAST(imdb_score AS DECIMAL(20, 10))) AS DOUBLE) AS total_score, CAST(count(*) AS BIGINT) AS n_films,
       CAST(row_number() OVER (ORDER BY sum(CAST(imdb_score AS DECIMAL(20, 10))) DESC, director_name) AS BIGINT) AS rank
FROM ({_ROWS}) r GROUP BY director_name"""

WATCHLIST_DIRECTOR_PROFILE_SQL = f"""
WITH f AS (SELECT director_name, CAST(count(*) AS BIGINT) AS n_films, avg(director_facebook_likes) AS mean_director_likes,
                  sum(imdb_score) AS total_score FROM ({_ROWS}) r GROUP BY director_name)
SELECT watch_id, w.director_name, n_films, mean_director_likes, total_score FROM director_watchlist w LEFT JOIN f USING (director_name)"""

_TOP = f"""
SELECT director_name, row_number() OVER (ORDER BY count(*) DESC, director_name) AS rank
FROM ({_ROWS}) r GROUP BY director_name ORDER BY count(*) DESC, director_name LIMIT {TOP_DIRECTORS}"""

TOP_DIRECTOR_SCORE_BOXES_SQL = f"""
WITH t AS ({_TOP}), b AS ({sql_box(f"SELECT * FROM ({_ROWS}) r WHERE director_name IN (SELECT director_name FROM t)", "director_name", "imdb_score")})
SELECT CAST(t.rank AS INTEGER) AS rank, b.* FROM b JOIN t USING (director_name)"""

WATCHLIST_FILMS_SQL = f"""
SELECT record_id, director_name, movie_title, {sql_value('imdb_score')} AS imdb_score FROM film_catalog
WHERE director_name IN (SELECT director_name FROM director_watchlist WHERE director_name IS NOT NULL)"""

DIRECTOR_GROUP_PROFILE_BY_YEAR_BIN_SQL = f"""
WITH c AS (SELECT *, {sql_bin('title_year', YEAR_EDGES)} AS year_range FROM ({sql_cleaned()}) c
           WHERE {sql_bin('imdb_score', SCORE_EDGES)} IS NOT NULL)
SELECT year_range, director_name, CAST(count(*) AS BIGINT) AS n_films, avg(director_facebook_likes) AS mean_director_likes,
       sum(imdb_score) AS total_score
FROM c WHERE year_range IS NOT NULL GROUP BY year_range, director_name"""
