"""Genre and keyword tokens: lists separated by a literal bar, split without trimming."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.missing import nan_to_null
from tablelens.functions.tokens import split_literal
from tablelens.operators.relational import join_small
from tablelens.plans.catalog import (
    KEY,
    TOKEN_SEPARATOR,
    read_catalog,
    sql_value,
)
from tablelens.session import materialize
from tablelens.sources.tables import read_table

MIN_SUPPORT = 0.01


def tokens_long(df: DataFrame, col: str, key: str = KEY) -> DataFrame:
    """One row per piece of each non-null list: key, position (from 0) and token ('' kept)."""
    return df.where(F.col(col).isNotNull()).select(key, F.posexplode(split_literal(col, TOKEN_SEPARATOR)).alias("position", "token"))


def token_totals(df: DataFrame, col: str, name: str = "token") -> DataFrame:
    """Occurrences of each non-empty token (a repeat within a row counts again).

    The count is a hash aggregation with map-side partial counts, so a token present in
    most rows is merged per partition before any shuffle.
    """
    toks = df.where(F.col(col).isNotNull()).select(F.explode(split_literal(col, TOKEN_SEPARATOR)).alias(name))
    return toks.where(F.col(name) != "").groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def _distinct_tokens(df: DataFrame, col: str, *keep: str) -> DataFrame:
    """Each row's distinct non-empty tokens, with how often each occurs in that row."""
    arr = split_literal(col, TOKEN_SEPARATOR)
    rows = df.where(F.col(col).isNotNull()).select(*keep, arr.alias("__all"))
    rows = rows.select(*keep, "__all", F.explode(F.array_distinct("__all")).alias("token")).where(F.col("token") != "")
    return rows.withColumn("occurrences", F.size(F.filter("__all", lambda x: x == F.col("token")))).drop("__all")


def _equals(value: str):
    return lambda x: x == F.lit(value)


def multi_hot(df: DataFrame, col: str, vocabulary: list[str], keep: list[str], other: str = "n_unlisted") -> DataFrame:
    """One count column per vocabulary token for each row with a list, plus ``other`` for
    non-empty tokens outside the vocabulary. A map-only pass: no shuffle."""
    toks = split_literal(col, TOKEN_SEPARATOR)
    listed = F.array(*[F.lit(v) for v in vocabulary]) if vocabulary else F.array().cast("array<string>")
    counts = [F.size(F.filter(toks, _equals(v))).alias(v) for v in vocabulary]
    rest = F.size(F.filter(toks, lambda x: (x != F.lit("")) & ~F.array_contains(listed, x))).alias(other)
    return df.where(F.col(col).isNotNull()).select(*keep, *counts, rest)


def token_rules(df: DataFrame, col: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """How strongly some tokens of a list imply another, for every set of tokens that is frequent.

    One row for each set in at least min_support of the rows with a token, and each of its tokens as
    consequent; sets may have any size. Confidence is the share of rows with the antecedent that also
    hold the consequent, lift how much more that is than among all rows.
    """
    tokens = F.array_distinct(F.filter(split_literal(col, TOKEN_SEPARATOR), lambda t: t != ""))
    baskets = materialize(df.select(F.sort_array(tokens).alias("items")).where(F.size("items") > 0), "token_sets")
    total = baskets.count()
    # The miner rounds its limit up from an inexact product, so it gets a slightly lower one.
    mined = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(baskets).freqItemsets
    frequent = materialize(mined.select(F.sort_array("items").alias("items"), F.col("freq").alias("n")).where(F.col("n") >= min_support * total), "frequent_sets")
    each = frequent.where(F.size("items") > 1).select("items", F.col("n").alias("n_rows"), F.explode("items").alias("consequent"))
    split = each.select("n_rows", "consequent", F.array_remove("items", F.col("consequent")).alias("given"))
    having = frequent.select(F.col("items").alias("given"), F.col("n").alias("n_given"))
    alone = frequent.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("n").alias("n_alone"))
    confidence = F.col("n_rows") / F.col("n_given")
    return split.join(having, "given").join(alone, "consequent").select(
        F.array_join("given", TOKEN_SEPARATOR).alias("antecedent"), "consequent", "n_rows",
        (F.col("n_rows") / F.lit(total)).alias("support"), confidence.alias("confidence"), (confidence / (F.col("n_alone") / F.lit(total))).alias("lift"),
    )


def genre_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Genres that occur together in at least one percent of the films, and how they imply each other."""
    return token_rules(read_catalog(spark, data_dir), "genres", min_support)


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film with genres: occurrences of each curated genre (one column each, in
    vocabulary order) and of unlisted tokens. The curated list has a row for each column of
    the result."""
    vocab_df = read_table(spark, data_dir, "genre_vocabulary").where(F.col("genre").isNotNull())
    rows = vocab_df.select("genre_id", "genre").orderBy("genre_id").collect()
    vocabulary = list(dict.fromkeys(r["genre"] for r in rows))
    return multi_hot(read_catalog(spark, data_dir), "genres", vocabulary, [KEY])


def genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre piece of each row with its position."""
    return tokens_long(read_catalog(spark, data_dir), "genres")


def genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each genre token."""
    return token_totals(read_catalog(spark, data_dir), "genres")


def keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each plot keyword phrase (long lists count in full)."""
    return token_totals(read_catalog(spark, data_dir), "plot_keywords", name="keyword")


def genre_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding each genre token, those with a score, and their mean score."""
    df = nan_to_null(read_catalog(spark, data_dir), ["imdb_score"])
    toks = _distinct_tokens(df, "genres", "imdb_score")
    return toks.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_films"), F.count("imdb_score").alias("n_scored"), F.avg("imdb_score").alias("mean_score")
    )


def unlisted_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens absent from the curated vocabulary, with occurrences and films."""
    vocab = read_table(spark, data_dir, "genre_vocabulary").select(F.col("genre").alias("token")).where(F.col("token").isNotNull()).distinct()
    toks = _distinct_tokens(read_catalog(spark, data_dir), "genres")
    unlisted = join_small(toks, vocab, on="token", how="left_anti")
    return unlisted.groupBy("token").agg(F.sum("occurrences").cast("long").alias("n"), F.count(F.lit(1)).alias("n_films"))


_PIECES = """
SELECT record_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS position, unnest(s) AS token
FROM (SELECT record_id, string_split({col}, '|') AS s FROM film_catalog WHERE {col} IS NOT NULL) t"""

GENRE_TOKENS_SQL = _PIECES.format(col="genres")

GENRE_TOTALS_SQL = f"""
SELECT token, CAST(count(*) AS BIGINT) AS n FROM ({_PIECES.format(col="genres")}) p WHERE token <> '' GROUP BY token"""

KEYWORD_TOTALS_SQL = f"""
SELECT token AS keyword, CAST(count(*) AS BIGINT) AS n FROM ({_PIECES.format(col="plot_keywords")}) p
WHERE token <> '' GROUP BY token"""

GENRE_SCORE_MEANS_SQL = f"""
WITH d AS (SELECT DISTINCT p.record_id, p.token FROM ({_PIECES.format(col="genres")}) p WHERE token <> '')
SELECT d.token, CAST(count(*) AS BIGINT) AS n_films, CAST(count(s.v) AS BIGINT) AS n_scored, avg(s.v) AS mean_score
FROM d JOIN (SELECT record_id, {sql_value('imdb_score')} AS v FROM film_catalog) s USING (record_id) GROUP BY d.token"""

UNLISTED_GENRE_TOKENS_SQL = f"""
SELECT token, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT record_id) AS BIGINT) AS n_films
FROM ({_PIECES.format(col="genres")}) p
WHERE token <> '' AND token NOT IN (SELECT genre FROM genre_vocabulary WHERE genre IS NOT NULL) GROUP BY token"""
