"""Profiles of the raw catalogue: shape, missing values, completeness, frequencies, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tablelens.functions.missing import is_missing, nan_to_null
from tablelens.operators import profile
from tablelens.operators.clean import min_present, numeric_columns
from tablelens.operators.ordering import row_index
from tablelens.plans.catalog import (
    DATA_COLUMNS,
    DATA_SCHEMA,
    KEY,
    MIN_PRESENT,
    MONEY,
    MONOCHROME,
    cleaned,
    read_catalog,
    sql_cleaned,
    sql_missing,
    sql_value,
)
from tablelens.session import job_folder


def catalog_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the catalogue."""
    return profile.table_shape(read_catalog(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) and present values in every catalogue column."""
    return profile.null_profile(read_catalog(spark, data_dir))


def null_profile_by_export_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present values per column and export day, to spot exports that break a
    column. One aggregation grouped by day (a bounded number of groups per year), then
    reshaped to one row per (day, column)."""
    df = read_catalog(spark, data_dir)
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    day = F.to_date("exported_at").alias("export_day")
    per_day = df.groupBy(day).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(is_missing(c, types[c])).alias(f"__m{i}") for i, c in enumerate(cols)]
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.col(f"__m{i}").alias("n_missing"),
            (F.col("__n") - F.col(f"__m{i}")).alias("n_present"),
        )
        for i, c in enumerate(cols)
    ]
    return per_day.select("export_day", F.explode(F.array(*structs)).alias("r")).select("export_day", "r.*")


def incomplete_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with any missing data value, with one outside gross and budget, and with both."""
    return profile.incomplete_counts(read_catalog(spark, data_dir), DATA_COLUMNS, MONEY)


def completeness_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at most m missing data values, for m = 0..15."""
    return profile.completeness_curve(read_catalog(spark, data_dir), DATA_COLUMNS, 15)


def completeness_curve_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at most m missing values outside gross and budget, for m = 0..15."""
    cols = [c for c in DATA_COLUMNS if c not in ("gross", "budget")]
    curve = profile.completeness_curve(read_catalog(spark, data_dir), cols, 15)
    return curve.select("max_missing", (F.lit(len(cols)) - F.col("max_missing")).cast("int").alias("min_present"), "n_rows")


def sparse_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at least 22 present data values, with their present count."""
    df = read_catalog(spark, data_dir)
    return min_present(df, DATA_COLUMNS, MIN_PRESENT, count_name="n_present").select(KEY, "n_present")


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows complete outside gross and budget (NaN money as NULL), written as a table."""
    out = job_folder(spark, "cleaned_catalog")
    cleaned(read_catalog(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def cleaned_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows numbered densely from 0 in record order (a distributed numbering)."""
    rows = cleaned(read_catalog(spark, data_dir)).select(KEY)
    return row_index(rows, [F.col(KEY)], name="row_index")


def monochrome_mean_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean release year of black-and-white films (exact colour text, leading blank included)."""
    df = nan_to_null(read_catalog(spark, data_dir), ["title_year"])
    out = profile.filtered_mean(df, F.col("color") == F.lit(MONOCHROME), "title_year")
    return out.select(F.col("n_rows").alias("n_films"), F.col("n_with_value").alias("n_with_year"), F.col("mean").alias("mean_title_year"))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and pair count for every ordered pair of numeric data columns."""
    df = nan_to_null(read_catalog(spark, data_dir))
    cols = [c for c in numeric_columns(df, exclude=[KEY]) if c in DATA_COLUMNS]
    cols = [c for c in DATA_COLUMNS if c in cols]
    return profile.correlations(df, cols)


def numeric_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that qualify as numeric features by type, sorted by name."""
    df = read_catalog(spark, data_dir)
    names = numeric_columns(df, exclude=[KEY])
    types = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, (NumericType, BooleanType))}
    rows = [(i + 1, n, types[n].simpleString()) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, column_name string, spark_type string")


def color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per colour value, ranked by frequency then value."""
    out = profile.ranked_counts(read_catalog(spark, data_dir), "color")
    return out.select("color", "n", F.col("rank").cast("int").alias("rank"))


def director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per director name, ranked by frequency then name."""
    return profile.ranked_counts(read_catalog(spark, data_dir), "director_name").select("director_name", "n", "rank")


def catalog_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n records by record number, unchanged."""
    return read_catalog(spark, data_dir).orderBy(KEY).limit(n)


def approx_distinct_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct director names (HyperLogLog++, 1% relative error) and the row count."""
    df = read_catalog(spark, data_dir)
    return df.agg(
        F.approx_count_distinct("director_name", rsd=0.01).cast("long").alias("n_distinct_estimate"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def director_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Directors holding at least ``share`` of the rows with a director: the hot keys.

    Counting is a hash aggregation with map-side partial counts, so even a director holding
    a third of all rows costs one counter per partition; the threshold is applied to
    the exact total of named rows.
    """
    df = read_catalog(spark, data_dir).where(F.col("director_name").isNotNull())
    total = df.count()
    counts = profile.value_counts(df, "director_name", "n_estimate")
    return counts.where(F.col("n_estimate") >= F.lit(share * total))


def catalog_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a profiling report folder: shape, null counts, completeness, correlations,
    colour and director counts and genre totals. Returns one row per section with its
    path and row count."""
    from tablelens.plans.genres import genre_totals

    folder = job_folder(spark, "catalog_profile_report")
    sections = {
        "shape": catalog_shape,
        "null_profile": null_profile,
        "completeness_curve": completeness_curve,
        "numeric_correlations": numeric_correlations,
        "color_counts": color_counts,
        "director_counts": director_counts,
        "genre_totals": genre_totals,
    }
    rows = []
    for name, job in sections.items():
        path = f"{folder}/{name}"
        job(spark, data_dir).write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "section string, path string, n_rows long")


CATALOG_SHAPE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, 30 AS n_columns,
       {['record_id', 'exported_at'] + list(DATA_COLUMNS)!r} AS column_names
FROM film_catalog"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"CAST(count(*) FILTER (WHERE {sql_missing(c) if c in DATA_COLUMNS else f'{c} IS NULL'}) AS BIGINT) AS n_missing, "
    f"CAST(count(*) FILTER (WHERE NOT {sql_missing(c) if c in DATA_COLUMNS else f'{c} IS NULL'}) AS BIGINT) AS n_present FROM film_catalog"
    for i, c in enumerate(["record_id", "exported_at"] + list(DATA_COLUMNS))
)

_ANY_MISSING = " OR ".join(sql_missing(c) for c in DATA_COLUMNS)
_OUTSIDE_MONEY = " OR ".join(sql_missing(c) for c in DATA_COLUMNS if c not in MONEY)
INCOMPLETE_ROW_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {_ANY_MISSING}) AS BIGINT) AS n_any_missing,
       CAST(count(*) FILTER (WHERE {_OUTSIDE_MONEY}) AS BIGINT) AS n_missing_outside_money,
       CAST(count(*) FILTER (WHERE ({_ANY_MISSING}) AND ({_OUTSIDE_MONEY})) AS BIGINT) AS n_both
FROM film_catalog"""

_MISSING_COUNT = " + ".join(f"CAST({sql_missing(c)} AS INTEGER)" for c in DATA_COLUMNS)
COMPLETENESS_CURVE_SQL = f"""
WITH m AS (SELECT {_MISSING_COUNT} AS k FROM film_catalog)
SELECT CAST(t.g AS INTEGER) AS max_missing, CAST((SELECT count(*) FROM m WHERE k <= t.g) AS BIGINT) AS n_rows
FROM range(16) t(g)"""

SPARSE_ROW_FILTER_SQL = f"""
SELECT record_id, CAST(28 - ({_MISSING_COUNT}) AS INTEGER) AS n_present FROM film_catalog
WHERE 28 - ({_MISSING_COUNT}) >= {MIN_PRESENT}"""

CLEANED_CATALOG_SQL = sql_cleaned()

CLEANED_ROW_NUMBERS_SQL = f"""
SELECT record_id, CAST(row_number() OVER (ORDER BY record_id) - 1 AS BIGINT) AS row_index FROM ({sql_cleaned()}) c"""

MONOCHROME_MEAN_YEAR_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_films, CAST(count({sql_value('title_year')}) AS BIGINT) AS n_with_year,
       avg({sql_value('title_year')}) AS mean_title_year
FROM film_catalog WHERE color = '{MONOCHROME}'"""

_NUMERIC = [f.name for f in DATA_SCHEMA.fields if f.dataType.typeName() in ("double", "long")]
NUMERIC_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    f"greatest(-1.0, least(1.0, regr_sxy(y, x) / NULLIF(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0))) AS r, "
    f"CAST(regr_count(y, x) AS BIGINT) AS n "
    f"FROM (SELECT CAST({sql_value(a)} AS DOUBLE) AS x, CAST({sql_value(b)} AS DOUBLE) AS y FROM film_catalog) t"
    for a in _NUMERIC
    for b in _NUMERIC
)

COLOR_COUNTS_SQL = """
SELECT color, CAST(count(*) AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, color) AS INTEGER) AS rank
FROM film_catalog WHERE color IS NOT NULL GROUP BY color"""

DIRECTOR_COUNTS_SQL = """
SELECT director_name, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, director_name) AS BIGINT) AS rank
FROM film_catalog WHERE director_name IS NOT NULL GROUP BY director_name"""

CATALOG_HEAD_SQL = "SELECT * FROM film_catalog ORDER BY record_id LIMIT 5"

DIRECTOR_HEAVY_HITTERS_SQL = """
WITH d AS (SELECT director_name FROM film_catalog WHERE director_name IS NOT NULL)
SELECT director_name, CAST(count(*) AS BIGINT) AS n_estimate FROM d GROUP BY director_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM d)"""

NULL_PROFILE_BY_EXPORT_DAY_SQL = " UNION ALL ".join(
    f"SELECT CAST(exported_at AS DATE) AS export_day, '{c}' AS column_name, {i + 1} AS position, "
    f"CAST(count(*) FILTER (WHERE {sql_missing(c) if c in DATA_COLUMNS else f'{c} IS NULL'}) AS BIGINT) AS n_missing, "
    f"CAST(count(*) FILTER (WHERE NOT {sql_missing(c) if c in DATA_COLUMNS else f'{c} IS NULL'}) AS BIGINT) AS n_present "
    f"FROM film_catalog GROUP BY CAST(exported_at AS DATE)"
    for i, c in enumerate(["record_id", "exported_at"] + list(DATA_COLUMNS))
)
