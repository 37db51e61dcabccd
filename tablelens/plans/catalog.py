"""The film catalogue: its columns, the analysis constants and the shared preparation steps.

A catalogue row has two bookkeeping columns (``record_id``, ``exported_at``) and 28 data
columns. "Cleaned" rows are those with no missing value (NULL, or NaN in a float) in any
data column except the two money columns, gross and budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablelens.functions.binning import right_closed_bin, step_edges
from tablelens.functions.missing import nan_to_null
from tablelens.operators.clean import complete_except
from tablelens.sources.tables import read_table

KEY = "record_id"
BOOKKEEPING = ("record_id", "exported_at")

# The 28 data columns of a catalogue export, in file order, with their types.
DATA_SCHEMA = StructType(
    [
        StructField("color", StringType()),
        StructField("director_name", StringType()),
        StructField("num_critic_for_reviews", DoubleType()),
        StructField("duration", DoubleType()),
        StructField("director_facebook_likes", DoubleType()),
        StructField("actor_3_facebook_likes", DoubleType()),
        StructField("actor_2_name", StringType()),
        StructField("actor_1_facebook_likes", DoubleType()),
        StructField("gross", DoubleType()),
        StructField("genres", StringType()),
        StructField("actor_1_name", StringType()),
        StructField("movie_title", StringType()),
        StructField("num_voted_users", LongType()),
        StructField("cast_total_facebook_likes", LongType()),
        StructField("actor_3_name", StringType()),
        StructField("facenumber_in_poster", DoubleType()),
        StructField("plot_keywords", StringType()),
        StructField("title_link", StringType()),
        StructField("num_user_for_reviews", DoubleType()),
        StructField("language", StringType()),
        StructField("country", StringType()),
        StructField("content_rating", StringType()),
        StructField("budget", DoubleType()),
        StructField("title_year", DoubleType()),
        StructField("actor_2_facebook_likes", DoubleType()),
        StructField("imdb_score", DoubleType()),
        StructField("aspect_ratio", DoubleType()),
        StructField("movie_facebook_likes", LongType()),
    ]
)
DATA_COLUMNS = tuple(f.name for f in DATA_SCHEMA.fields)
NUMERIC_COLUMNS = tuple(f.name for f in DATA_SCHEMA.fields if not isinstance(f.dataType, StringType))
MONEY = ("gross", "budget")

# Analysis constants: a row needs 22 present data values to count as not sparse; release
# years fall in five-year bins from 1925 (the projection) or 1900 (the variance curve) up
# to 2020; scores fall in one-point bins from 1 to 10 and in five classes split at 4, 6,
# 7 and 8. The projection keeps 3 components, the variance curve 20, the retained-share
# report 10, and the director report the 5 most frequent directors.
MIN_PRESENT = 22
YEAR_EDGES = step_edges(1925, 2020, 5)
YEAR_EDGES_WIDE = step_edges(1900, 2020, 5)
SCORE_EDGES = step_edges(1, 10, 1)
CLASS_EDGES = [0.0, 4.0, 6.0, 7.0, 8.0, 10.0]
PROJECTION_COMPONENTS = 3
CLUSTERS = 5
CURVE_COMPONENTS = 20
RETAINED_COMPONENTS = 10
TOP_DIRECTORS = 5
MONOCHROME = " Black and White"
TOKEN_SEPARATOR = "|"


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue table as stored (NaN kept)."""
    return read_table(spark, data_dir, "film_catalog")


def cleaned(df: DataFrame) -> DataFrame:
    """Rows complete outside gross and budget, with NaN money turned into NULL.

    The filter already excludes NaN everywhere else, so only the two money columns need
    the conversion; keeping the projection small keeps the generated code small.
    """
    return nan_to_null(complete_except(df, DATA_COLUMNS, MONEY), MONEY)


def cleaned_catalog_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(read_catalog(spark, data_dir))


def year_bin(edges: Sequence[float] = YEAR_EDGES) -> Column:
    return right_closed_bin("title_year", edges)


def score_bin() -> Column:
    return right_closed_bin("imdb_score", SCORE_EDGES)


def score_class() -> Column:
    return right_closed_bin("imdb_score", CLASS_EDGES)


def as_of_year_col(as_of_year: int | None) -> Column:
    """The reference year for film ages: the given year, else the run's calendar year."""
    return F.lit(int(as_of_year)) if as_of_year is not None else F.year(F.current_date())


def scored_cleaned(spark: SparkSession, data_dir: str, year_edges: Sequence[float] = YEAR_EDGES_WIDE) -> DataFrame:
    """Cleaned rows with a release year inside the bins and a score in (1, 10]."""
    df = cleaned_catalog_frame(spark, data_dir)
    return df.where(year_bin(year_edges).isNotNull() & score_bin().isNotNull())


# SQL text for checking the jobs in another engine (DuckDB dialect): the cleaned rows,
# right-closed bins and box statistics, written out plainly.


def _sql_is_double(name: str) -> bool:
    return any(f.name == name and isinstance(f.dataType, DoubleType) for f in DATA_SCHEMA.fields)


def sql_present(name: str) -> str:
    if _sql_is_double(name):
        return f"({name} IS NOT NULL AND NOT isnan({name}))"
    return f"({name} IS NOT NULL)"


def sql_missing(name: str) -> str:
    return f"(NOT {sql_present(name)})"


def sql_value(name: str) -> str:
    """The column with NaN read as NULL."""
    if _sql_is_double(name):
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
    return name


def sql_cleaned() -> str:
    cols = ", ".join(["record_id", "exported_at"] + [f"{sql_value(c)} AS {c}" for c in DATA_COLUMNS])
    cond = " AND ".join(sql_present(c) for c in DATA_COLUMNS if c not in MONEY)
    return f"SELECT {cols} FROM film_catalog WHERE {cond}"


def sql_bin(expr: str, edges: Sequence[float]) -> str:
    parts = " ".join(
        f"WHEN {expr} > CAST({lo!r} AS DOUBLE) AND {expr} <= CAST({hi!r} AS DOUBLE) THEN {i}" for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    )
    return f"CAST(CASE WHEN isnan({expr}) THEN NULL {parts} END AS INTEGER)"


def sql_edge(index_expr: str, edges: Sequence[float], offset: int) -> str:
    values = ", ".join(repr(float(e)) for e in edges)
    return f"CAST([{values}] AS DOUBLE[])[{index_expr} + {offset}]"


def sql_box(source: str, group: str, value: str) -> str:
    """Box statistics of ``value`` per ``group`` over the rows of ``source``."""
    return f"""
WITH src AS (SELECT {group} AS g, CAST({value} AS DOUBLE) AS v FROM ({source}) s
             WHERE {group} IS NOT NULL AND {value} IS NOT NULL AND NOT isnan(CAST({value} AS DOUBLE))),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM src GROUP BY g),
l AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.g AS {group}, CAST(l.n AS BIGINT) AS n, l.q1, l.median, l.q3,
       least(min(CASE WHEN v >= lo THEN v END), l.q1) AS whisker_lo,
       greatest(max(CASE WHEN v <= hi THEN v END), l.q3) AS whisker_hi,
       CAST(count(*) FILTER (WHERE v < lo OR v > hi) AS BIGINT) AS n_outliers
FROM l JOIN src ON src.g = l.g
GROUP BY l.g, l.n, l.q1, l.median, l.q3"""
