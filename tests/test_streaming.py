"""Streaming jobs: the final result equals the batch answer, also across a stop and a
restart from the saved progress with more files arriving in between."""

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import diff_rows, duck

from tablelens.plans import csv_jobs, genres, profiling
from tablelens.streaming import jobs


def _split(folder: str, table: str, out: str, parts: int, sort_key: str | None = None) -> list[str]:
    """Cut a table into ``parts`` files (in key order) for a stream to pick up one by one."""
    t = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    if sort_key:
        t = t.sort_by(sort_key)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"{table}-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(src: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(src, os.path.basename(f)))


def _same(a, b):
    problems = diff_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], a.columns)
    assert not problems, problems


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalog_streams_resume(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    staged = tempfile.mkdtemp(prefix="stage-")
    files = _split(folder, "film_catalog", staged, 3, sort_key="record_id")
    src = tempfile.mkdtemp(prefix="src-")
    outs = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("nulls", "directors", "genres", "daily", "budget")}
    runs = {
        "nulls": jobs.run_null_profile,
        "directors": jobs.run_director_counts,
        "genres": jobs.run_genre_totals,
        "daily": jobs.run_daily_exports,
        "budget": jobs.run_budget_mean_by_year_bin,
    }
    _arrive(src, files[:1])
    for name, run in runs.items():
        run(spark, src, outs[name])
    _arrive(src, files[1:])
    results = {name: run(spark, src, outs[name]) for name, run in runs.items()}

    _same(results["nulls"], profiling.null_profile(spark, folder))
    _same(results["directors"], profiling.director_counts(spark, folder))
    _same(results["genres"], genres.genre_totals(spark, folder))
    con = duck(folder)
    for name, sql in (("daily", jobs.STREAM_DAILY_EXPORTS_SQL), ("budget", jobs.STREAM_BUDGET_MEAN_BY_YEAR_BIN_SQL)):
        res = con.execute(sql)
        problems = diff_rows([tuple(r) for r in results[name].collect()], res.fetchall(), results[name].columns)
        assert not problems, (name, problems)


def test_late_records_update_their_day_without_the_old_files(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="daily-")
    at = lambda day, hour: datetime(2020, 5, day, hour)

    def arrive(name, rows):  # records made up for the test
        path = os.path.join(src, f"film_catalog-{name}.parquet")
        ids, times, films = zip(*rows)
        pq.write_table(pa.table({"record_id": ids, "exported_at": pa.array(times, pa.timestamp("us")), "title_link": pa.array(films, pa.string())}), path)
        return path

    def days():
        return sorted(((r.export_day.day, r.n_records, r.n_late, r.n_films) for r in jobs.run_daily_exports(spark, src, out).collect()))

    first = arrive("a", [(1, at(1, 8), "x"), (2, at(1, 9), "y"), (3, at(3, 8), "x"), (4, at(1, 10), None)])
    assert days() == [(1, 3, 1, 2), (3, 1, 0, 1)]
    os.unlink(first)
    arrive("b", [(6, at(2, 9), "z"), (5, at(1, 11), "x"), (7, at(1, 12), "new"), (8, at(4, 1), "x")])
    assert days() == [(1, 5, 3, 3), (2, 1, 0, 1), (3, 1, 0, 1), (4, 1, 0, 1)]
    assert days() == [(1, 5, 3, 3), (2, 1, 0, 1), (3, 1, 0, 1), (4, 1, 0, 1)]


def test_csv_ingest_resumes_and_counts_redelivery_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    staged = tempfile.mkdtemp(prefix="stage-")
    files = _split(folder, "catalog_csv_lines", staged, 2)
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="ingest-")
    _arrive(src, files[:1])
    jobs.run_csv_ingest(spark, src, out)
    # The first file is delivered again under another name, together with the second.
    again = os.path.join(staged, "catalog_csv_lines-again.parquet")
    os.link(files[0], again)
    _arrive(src, [files[1], again])
    got = jobs.run_csv_ingest(spark, src, out)
    want = csv_jobs.catalog_csv_load(spark, folder)
    _same(got, want)
    assert jobs.csv_ingest_quarantine(spark, out).count() > 0


def test_day_totals_are_finished_before_they_are_brought_together(spark):
    days = spark.createDataFrame([(1, 2, 5), (1, 3, 4), (2, 1, 1)], "export_day int, n_records long, latest long").repartition(4)
    totals = jobs.day_totals(days)
    assert "Coalesce" not in totals._jdf.queryExecution().executedPlan().toString()
    assert totals.rdd.getNumPartitions() == 1 and sorted(map(tuple, totals.collect())) == [(1, 5, 5), (2, 1, 1)]
