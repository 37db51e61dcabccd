"""Box-plot statistics of catalogue and order-line values, exact or approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.quantiles import box_stats
from tablelens.plans.catalog import (
    SCORE_EDGES,
    cleaned,
    read_catalog,
    score_bin,
    sql_bin,
    sql_box,
    sql_cleaned,
)
from tablelens.sources.tables import read_table

N_SCORE_BINS = len(SCORE_EDGES) - 1


def year_box_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-year box statistics per exact colour value of cleaned rows."""
    df = cleaned(read_catalog(spark, data_dir))
    return box_stats(df, "title_year", by=["color"])


def _scored_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned(read_catalog(spark, data_dir)).withColumn("score_bin", score_bin())
    return df.where(F.col("score_bin").isNotNull())


def gross_box_by_score_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact gross box statistics per one-point score bin of cleaned rows."""
    return box_stats(_scored_gross(spark, data_dir), "gross", by=["score_bin"], max_groups=N_SCORE_BINS)


def approx_gross_box_by_score_bin(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Gross box statistics per score bin with sketch quartiles (rank error at most n/accuracy)."""
    return box_stats(_scored_gross(spark, data_dir), "gross", by=["score_bin"], exact=False, accuracy=accuracy, max_groups=N_SCORE_BINS)


def price_box_by_returnflag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line-price box statistics per return flag, over all order lines."""
    df = read_table(spark, data_dir, "lineitem").select("l_returnflag", "l_extendedprice")
    return box_stats(df, "l_extendedprice", by=["l_returnflag"])


YEAR_BOX_BY_COLOR_SQL = sql_box(sql_cleaned(), "color", "title_year")

GROSS_BOX_BY_SCORE_BIN_SQL = sql_box(
    f"SELECT *, {sql_bin('imdb_score', SCORE_EDGES)} AS score_bin FROM ({sql_cleaned()}) c", "score_bin", "gross"
)

PRICE_BOX_BY_RETURNFLAG_SQL = sql_box("SELECT * FROM lineitem", "l_returnflag", "l_extendedprice")
