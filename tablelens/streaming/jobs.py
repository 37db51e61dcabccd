"""Catalogue jobs that run on a stream of arriving export files.

Each job reads a folder of Parquet files as a stream, keeps its progress and state in a
checkpoint folder and writes through ``foreachBatch`` sinks that are idempotent per batch
id: a batch replayed after a failure overwrites exactly what it wrote before, so restarts
neither lose nor repeat rows. The output ``folder`` given to a job is dedicated to that
stream: the job owns everything below it (progress, state and results). The registered jobs run with ``availableNow``: they process
every file present and stop; the same code runs continuously with another trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.missing import is_missing
from tablelens.functions.tokens import split_literal
from tablelens.operators.ordering import rank_by, running_max_before
from tablelens.plans.catalog import DATA_SCHEMA, KEY, SCORE_EDGES, TOKEN_SEPARATOR, YEAR_EDGES, cleaned, score_bin, sql_bin, sql_cleaned, year_bin
from tablelens.plans.genres import GENRE_TOTALS_SQL
from tablelens.plans.profiling import DIRECTOR_COUNTS_SQL, NULL_PROFILE_SQL
from tablelens.session import job_folder
from tablelens.sources.csv_lines import parse_frame

LATE_AFTER = "INTERVAL 24 HOURS"


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` (``<table>.parquet`` and ``<table>-*.parquet``) in ``folder``.

    A table may also be a folder of part files. ``max_files`` bounds the files of one batch;
    without it each batch takes all that have arrived.
    """
    schema = spark.read.parquet(os.path.join(folder, f"{table}*.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, f"{table}*.parquet"))


def run_stream(frame: DataFrame, sink: Callable[[DataFrame, int], None], folder: str, mode: str = "append") -> None:
    """Run ``frame`` into ``sink`` over everything available, with progress under ``folder``."""
    query = (
        frame.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_csv_stream(lines: DataFrame, folder: str) -> None:
    """Parse streamed export lines into ``folder/rows`` (status=loaded | quarantine).

    A (file, line) pair seen before, such as a redelivered file, is dropped by streaming
    deduplication, whose state lives in the checkpoint.
    """
    unique = lines.dropDuplicates(["file_name", "line_no"])
    parsed = parse_frame(unique, DATA_SCHEMA, deduplicate=False)

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "file_name",
            "line_no",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason",
            "__row",
            F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantine")).alias("status"),
        )
        out.write.mode("overwrite").partitionBy("status").parquet(f"{folder}/rows/batch={batch_id}")

    run_stream(parsed, sink, folder)


def _ingested(spark: SparkSession, folder: str) -> DataFrame:
    """What the ingest wrote; the schema is stated because exports of only headers leave no file."""
    row = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in DATA_SCHEMA.fields)
    schema = f"file_name string, line_no long, line string, reason string, __row struct<{row}>, batch long, status string"
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def run_csv_ingest(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Ingest every export-line file now in ``source``; rerunning with the same ``folder`` resumes."""
    ingest_csv_stream(read_stream(spark, source, "catalog_csv_lines"), folder)
    rows = _ingested(spark, folder).where(F.col("status") == "loaded")
    return rows.select("file_name", "line_no", *[F.col(f"__row.{f.name}").alias(f.name) for f in DATA_SCHEMA.fields])


def csv_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the ingest quarantined, with the reason."""
    bad = _ingested(spark, folder).where(F.col("status") == "quarantine")
    return bad.select("file_name", "line_no", "line", "reason")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows ingested from streamed CSV export lines."""
    return run_csv_ingest(spark, data_dir, job_folder(spark, "stream_csv_ingest"))


def _complete_sink(folder: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(f"{folder}/result")

    return sink


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column missing and present counts, kept current as records stream in."""
    return run_null_profile(spark, data_dir, job_folder(spark, "stream_null_profile"))


def run_null_profile(spark: SparkSession, source: str, folder: str) -> DataFrame:
    stream = read_stream(spark, source, "film_catalog")
    cols = stream.columns
    types = {f.name: f.dataType for f in stream.schema.fields}
    counts = stream.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(is_missing(c, types[c])).alias(f"__m{i}") for i, c in enumerate(cols)])

    def finish(batch: DataFrame) -> DataFrame:
        structs = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.col(f"__m{i}").alias("n_missing"),
                (F.col("__n") - F.col(f"__m{i}")).alias("n_present"),
            )
            for i, c in enumerate(cols)
        ]
        return batch.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

    run_stream(counts, _complete_sink(folder, finish), folder, mode="complete")
    return spark.read.parquet(f"{folder}/result")


def stream_budget_mean_by_year_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known budget per five-year bin of cleaned, scored rows, kept current."""
    return run_budget_mean_by_year_bin(spark, data_dir, job_folder(spark, "stream_budget_mean_by_year_bin"))


def run_budget_mean_by_year_bin(spark: SparkSession, source: str, folder: str) -> DataFrame:
    rows = cleaned(read_stream(spark, source, "film_catalog")).where(score_bin().isNotNull())
    rows = rows.withColumn("year_range", year_bin(YEAR_EDGES)).where(F.col("year_range").isNotNull())
    agg = rows.groupBy("year_range").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("budget").alias("n_budget"), F.avg("budget").alias("mean_budget")
    )
    run_stream(agg, _complete_sink(folder), folder, mode="complete")
    return spark.read.parquet(f"{folder}/result")


def stream_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-empty genre token, kept current."""
    return run_genre_totals(spark, data_dir, job_folder(spark, "stream_genre_totals"))


def run_genre_totals(spark: SparkSession, source: str, folder: str) -> DataFrame:
    stream = read_stream(spark, source, "film_catalog")
    toks = stream.where(F.col("genres").isNotNull()).select(F.explode(split_literal("genres", TOKEN_SEPARATOR)).alias("token"))
    agg = toks.where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    run_stream(agg, _complete_sink(folder), folder, mode="complete")
    return spark.read.parquet(f"{folder}/result")


def stream_director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per director and their ranks (the first five are the current top five), kept current."""
    return run_director_counts(spark, data_dir, job_folder(spark, "stream_director_counts"))


def run_director_counts(spark: SparkSession, source: str, folder: str) -> DataFrame:
    stream = read_stream(spark, source, "film_catalog")
    agg = stream.where(F.col("director_name").isNotNull()).groupBy("director_name").agg(F.count(F.lit(1)).alias("n"))

    def finish(batch: DataFrame) -> DataFrame:
        return rank_by(batch, [F.col("n").desc(), F.col("director_name").asc()]).select("director_name", "n", "rank")

    run_stream(agg, _complete_sink(folder, finish), folder, mode="complete")
    return spark.read.parquet(f"{folder}/result")


def stream_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, late records and distinct films per export day, as records stream in.

    A record is late when its export time is more than 24 hours before the latest export
    time among the records before it: those of earlier batches, and those of its own batch
    with a smaller record number.
    """
    return run_daily_exports(spark, data_dir, job_folder(spark, "stream_daily_exports"))


def _day_totals_sink(path: str, summarise: Callable[[DataFrame, DataFrame | None], DataFrame]):
    """A sink that keeps one row of running totals per export day.

    ``summarise`` gives a batch's own day rows, and may look at the totals before it. They are
    added to the totals after the batch before and written under this batch's number, so a batch
    costs its own records and one row per day, and a replayed one writes the same totals again.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.parquet(f"{path}/batch={batch_id - 1}") if batch_id else None
        days = summarise(batch, before)
        day_totals(days if before is None else days.unionByName(before)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return sink


def day_totals(days: DataFrame) -> DataFrame:
    """One row per export day, in one partition. The sums are finished before they are brought together:
    a task that merged all partitions would hold the memory of all their aggregations at once."""
    sums = [F.sum(c).alias(c) for c in days.columns if c.startswith("n_")]
    latest = [F.max(c).alias(c) for c in days.columns if c == "latest"]
    return days.groupBy("export_day").agg(*sums, *latest).repartition(1)


def _records_by_day(batch: DataFrame, before: DataFrame | None) -> DataFrame:
    latest = before.agg(F.max("latest")).first()[0] if before is not None else None
    flagged = running_max_before(batch, KEY, "exported_at", "__latest", initial=latest)
    late = F.col("exported_at") < F.col("__latest") - F.expr(LATE_AFTER)
    return flagged.groupBy("export_day").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(late).alias("n_late"), F.max("exported_at").alias("latest"))


def _films_by_day(batch: DataFrame, before: DataFrame | None) -> DataFrame:
    return batch.groupBy("export_day").agg(F.count("title_link").alias("n_films"))


def run_daily_exports(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """The totals after every record now in ``source``; rerunning with the same ``folder`` resumes.

    Old records are never read again. Which films a day has seen is state of the stream, one key
    for each day and film.
    """
    stream = read_stream(spark, source, "film_catalog").select(KEY, "exported_at", "title_link", F.to_date("exported_at").alias("export_day"))
    run_stream(stream, _day_totals_sink(f"{folder}/records/days", _records_by_day), f"{folder}/records")
    films = stream.select("export_day", "title_link").dropDuplicates()
    run_stream(films, _day_totals_sink(f"{folder}/films/days", _films_by_day), f"{folder}/films")

    def current(part: str) -> DataFrame:
        days = spark.read.parquet(f"{folder}/{part}/days")
        return days.where(F.col("batch") == (days.agg(F.max("batch")).first()[0] or 0))

    both = current("records").unionByName(current("films"), allowMissingColumns=True)
    return both.groupBy("export_day").agg(*[F.sum(c).alias(c) for c in ("n_records", "n_late", "n_films")])


# Checking SQL (DuckDB dialect): a stream's final result equals the batch answer.

STREAM_NULL_PROFILE_SQL = NULL_PROFILE_SQL
STREAM_GENRE_TOTALS_SQL = GENRE_TOTALS_SQL
STREAM_DIRECTOR_COUNTS_SQL = DIRECTOR_COUNTS_SQL

STREAM_BUDGET_MEAN_BY_YEAR_BIN_SQL = f"""
WITH c AS (SELECT *, {sql_bin("title_year", YEAR_EDGES)} AS year_range FROM ({sql_cleaned()}) c
           WHERE {sql_bin("imdb_score", SCORE_EDGES)} IS NOT NULL)
SELECT year_range, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(budget) AS BIGINT) AS n_budget, avg(budget) AS mean_budget
FROM c WHERE year_range IS NOT NULL GROUP BY year_range"""

STREAM_DAILY_EXPORTS_SQL = """
WITH o AS (SELECT *, max(exported_at) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM film_catalog)
SELECT CAST(exported_at AS DATE) AS export_day, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE exported_at < latest - INTERVAL 24 HOURS) AS BIGINT) AS n_late,
       CAST(count(DISTINCT title_link) AS BIGINT) AS n_films
FROM o GROUP BY CAST(exported_at AS DATE)"""
