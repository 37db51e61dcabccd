"""Exports over time: how far new ones differ from the catalogue, one merged record per film, and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.missing import nan_to_null
from tablelens.operators.distributions import distribution_distances
from tablelens.operators.versions import record_versions
from tablelens.plans.catalog import DATA_COLUMNS, DATA_SCHEMA, KEY, NUMERIC_COLUMNS, read_catalog, sql_value
from tablelens.plans.csv_jobs import load_catalog_lines
from tablelens.session import job_folder, materialize
from tablelens.sources.csv_lines import parse_frame, write_parse
from tablelens.sources.tables import read_table


def _column_profile(df: DataFrame, side: str) -> DataFrame:
    """One row per data column: its share of gaps, and mean and deviation of a numeric one."""
    stats = [F.count_if(F.col(c).isNull()).alias(f"gaps_{c}") for c in DATA_COLUMNS]
    for c in NUMERIC_COLUMNS:
        stats += [F.avg(F.col(c).cast("double")).alias(f"mean_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"std_{c}")]
    row = df.agg(F.count(F.lit(1)).alias("n"), *stats).first()
    rows = [(c, row[f"gaps_{c}"] / row["n"] if row["n"] else None, *((row[f"mean_{c}"], row[f"std_{c}"]) if c in NUMERIC_COLUMNS else (None, None))) for c in DATA_COLUMNS]
    return df.sparkSession.createDataFrame(rows, f"column_name string, missing_share_{side} double, mean_{side} double, std_{side} double")


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How new CSV exports differ from the catalogue, column by column.

    Compares shares of missing values and, for numeric columns, means (in the catalogue's deviations)
    and whole distributions, to decide whether a projection fitted on the catalogue still suits them.
    """
    folder = job_folder(spark, "export_drift_report")
    exports = load_catalog_lines(spark, read_table(spark, data_dir, "catalog_csv_lines"), folder).rows
    films = nan_to_null(read_catalog(spark, data_dir).select(*DATA_COLUMNS))
    distances = distribution_distances(films, exports, NUMERIC_COLUMNS).withColumnRenamed("name", "column_name")
    both = _column_profile(films, "catalog").join(_column_profile(exports, "csv"), "column_name").join(distances, "column_name", "left")
    shift = F.when(F.col("std_catalog") > 0, (F.col("mean_csv") - F.col("mean_catalog")) / F.col("std_catalog"))
    return both.select("column_name", "missing_share_catalog", "missing_share_csv", shift.alias("mean_shift"), F.col("distance").alias("distribution_distance"))


def film_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per film from the catalogue and the CSV exports, with the number of its records.

    A film is told by its title_link. The latest catalogue record comes first, then the last line of
    the last export file. The chosen record is taken whole: values of different records never mix.
    Export lines without a title_link join the quarantine beside the merged table.
    """
    folder = job_folder(spark, "film_master")
    parsed = parse_frame(read_table(spark, data_dir, "catalog_csv_lines"), DATA_SCHEMA)
    unnamed = F.when(F.col("__row.title_link").isNull(), F.lit("no title_link"))
    exports = write_parse(parsed.withColumn("reason", F.coalesce("reason", unnamed)), DATA_SCHEMA, f"{folder}/parsed").rows
    films = nan_to_null(read_catalog(spark, data_dir)).where(F.col("title_link").isNotNull())
    nothing = lambda kind: F.lit(None).cast(kind)
    catalog_order = F.struct(F.lit(1).alias("catalog"), F.col("exported_at").alias("exported_at"), nothing("string").alias("file_name"), F.col("record_id").alias("number"))
    csv_order = F.struct(F.lit(0).alias("catalog"), nothing("timestamp_ntz" if dict(films.dtypes)["exported_at"] == "timestamp_ntz" else "timestamp").alias("exported_at"), F.col("file_name"), F.col("line_no").alias("number"))
    record = lambda source: F.struct(*DATA_COLUMNS, F.lit(source).alias("source"))
    records = films.select("title_link", catalog_order.alias("place"), record("catalog").alias("record")).unionByName(
        exports.select("title_link", csv_order.alias("place"), record("csv").alias("record"))
    )
    chosen = records.groupBy("title_link").agg(F.max_by("record", "place").alias("record"), F.count(F.lit(1)).alias("n_records"))
    merged = chosen.select("record.*", "n_records")
    return materialize(merged, "film_master")


def film_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each film's catalogue record changed over its exports, one row per version.

    Tells which values were corrected and when. Successive exports of a film that agree in all data
    columns are one version; a return to earlier values is a new one.
    """
    films = nan_to_null(read_catalog(spark, data_dir))
    return record_versions(films, "title_link", ["exported_at", KEY], "exported_at", DATA_COLUMNS)


_OTHERS = [c for c in DATA_COLUMNS if c != "title_link"]
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ("exported_at", KEY, *_OTHERS))
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _OTHERS)

FILM_HISTORY_SQL = f"""
WITH c AS (SELECT record_id, exported_at, title_link, {", ".join(f"{sql_value(c)} AS {c}" for c in _OTHERS)} FROM film_catalog WHERE title_link IS NOT NULL),
m AS (SELECT *, row_number() OVER w AS place, concat_ws(',', {_CHANGES}) AS changes FROM c WINDOW w AS (PARTITION BY title_link ORDER BY {_ORDER})),
v AS (SELECT *, count(*) FILTER (WHERE place = 1 OR changes <> '') OVER (PARTITION BY title_link ORDER BY place) AS version FROM m),
n AS (SELECT title_link, version, count(*) AS n_records FROM v GROUP BY title_link, version)
SELECT v.title_link, CAST(v.version AS INTEGER) AS version, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY v.title_link ORDER BY v.version) AS valid_to,
       n_records, CASE WHEN place > 1 THEN changes END AS changed_columns, {", ".join(_OTHERS)}
FROM v JOIN n ON n.title_link = v.title_link AND n.version = v.version WHERE place = 1 OR changes <> ''"""
