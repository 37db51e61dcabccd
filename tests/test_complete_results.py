"""Results that must stay whole on unusual input: empty bins, header-only exports, folder tables,
records out of order, tied totals and models reused in another year."""

import os

from compare import duck

from tablelens.plans import bins, csv_jobs, directors, preparer, profiling
from tablelens.plans.catalog import DATA_COLUMNS, read_catalog
from tablelens.streaming import jobs


def test_every_price_bin_is_listed(spark, scratch):
    spark.createDataFrame([(1.0,), (2.0,), (9.0,)], "l_extendedprice double").write.parquet(f"{scratch}/lineitem.parquet")
    rows = sorted(bins.price_quantile_bins(spark, scratch).collect())
    assert [r.qbin for r in rows] == [0, 1, 2, 3, 4] and sum(r.n_rows for r in rows) == 3
    assert all(a.hi == b.lo for a, b in zip(rows, rows[1:]))


def test_exports_of_only_headers_give_no_rows(spark, scratch):
    lines = [("a.csv", 1, ",".join(DATA_COLUMNS))]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch}/catalog_csv_lines.parquet")
    assert csv_jobs.catalog_csv_load(spark, scratch).count() == 0
    assert jobs.stream_csv_ingest(spark, scratch).count() == 0


def test_streams_read_folder_tables_in_any_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    read_catalog(spark, folder).repartition(3).write.parquet(f"{scratch}/film_catalog.parquet")
    expected = sorted(duck(folder).execute(jobs.STREAM_DAILY_EXPORTS_SQL).fetchall())
    assert sorted(map(tuple, jobs.stream_daily_exports(spark, scratch).collect())) == expected
    expected = sorted(duck(folder).execute(jobs.STREAM_GENRE_TOTALS_SQL).fetchall())
    assert sorted(map(tuple, jobs.stream_genre_totals(spark, scratch).collect())) == expected


def test_directors_with_equal_tenths_are_ranked_by_name(spark, data_root):
    rows = directors.directors_by_total_score(spark, os.path.join(data_root, "sf0.01")).collect()
    wanted = sorted(rows, key=lambda r: (-round(r.total_score * 10), r.director_name.encode()))
    assert [r.director_name for r in sorted(rows, key=lambda r: r["rank"])] == [r.director_name for r in wanted]


def test_saved_fit_keeps_its_reference_year(spark, data_root):
    fit = preparer.fit_preparation(read_catalog(spark, os.path.join(data_root, "sf0.001")))
    assert isinstance(fit.as_of_year, int) and preparer.PreparedFit.from_json(fit.to_json()).as_of_year == fit.as_of_year


def test_cleaned_curve_starts_at_the_cleaned_catalogue(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    curve = {r.max_missing: r for r in profiling.completeness_curve_cleaned(spark, folder).collect()}
    whole = {r.max_missing: r.n_rows for r in profiling.completeness_curve(spark, folder).collect()}
    assert sorted(curve) == list(range(16)) and curve[3].min_present == 23
    assert curve[0].n_rows == profiling.cleaned_catalog(spark, folder).count()
    assert all(curve[m].n_rows >= whole[m] for m in whole)
