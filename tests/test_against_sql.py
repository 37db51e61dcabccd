"""Every job that has a plain-SQL statement of its result is compared with DuckDB running
that SQL over the same Parquet tables, on a regular scale and on the odd copy (nulls,
repeated rows, repeated keys)."""

import os

import pytest
from compare import diff_rows, duck

from tablelens.plans import bins, directors, distributions, exports, genres, imputation, profiling
from tablelens.streaming import jobs as stream_jobs

CASES = {
    "year_range_bins": (bins.year_range_bins, bins.YEAR_RANGE_BINS_SQL),
    "score_fixed_bins": (bins.score_fixed_bins, bins.SCORE_FIXED_BINS_SQL),
    "score_quantile_bins": (bins.score_quantile_bins, bins.SCORE_QUANTILE_BINS_SQL),
    "score_quantile_bins_by_period": (bins.score_quantile_bins_by_period, bins.SCORE_QUANTILE_BINS_BY_PERIOD_SQL),
    "film_history": (exports.film_history, exports.FILM_HISTORY_SQL),
    "price_quantile_bins": (bins.price_quantile_bins, bins.PRICE_QUANTILE_BINS_SQL),
    "year_bin_codes": (bins.year_bin_codes, bins.YEAR_BIN_CODES_SQL),
    "film_age": (bins.film_age, bins.FILM_AGE_SQL),
    "year_bin_means": (bins.year_bin_means, bins.YEAR_BIN_MEANS_SQL),
    "score_class_gross_means": (bins.score_class_gross_means, bins.SCORE_CLASS_GROSS_MEANS_SQL),
    "budget_mean_by_year_bin": (bins.budget_mean_by_year_bin, bins.BUDGET_MEAN_BY_YEAR_BIN_SQL),
    "budget_gaps_by_period": (bins.budget_gaps_by_period, bins.BUDGET_GAPS_BY_PERIOD_SQL),
    "budget_group_mean_fill": (imputation.budget_group_mean_fill, imputation.BUDGET_GROUP_MEAN_FILL_SQL),
    "year_bin_budget_join": (imputation.year_bin_budget_join, imputation.YEAR_BIN_BUDGET_JOIN_SQL),
    "imputation_error_report": (imputation.imputation_error_report, imputation.IMPUTATION_ERROR_REPORT_SQL),
    "tree_cell_coverage": (imputation.tree_cell_coverage, imputation.TREE_CELL_COVERAGE_SQL),
    "catalog_shape": (profiling.catalog_shape, profiling.CATALOG_SHAPE_SQL),
    "null_profile": (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    "incomplete_row_counts": (profiling.incomplete_row_counts, profiling.INCOMPLETE_ROW_COUNTS_SQL),
    "completeness_curve": (profiling.completeness_curve, profiling.COMPLETENESS_CURVE_SQL),
    "sparse_row_filter": (profiling.sparse_row_filter, profiling.SPARSE_ROW_FILTER_SQL),
    "cleaned_catalog": (profiling.cleaned_catalog, profiling.CLEANED_CATALOG_SQL),
    "cleaned_row_numbers": (profiling.cleaned_row_numbers, profiling.CLEANED_ROW_NUMBERS_SQL),
    "monochrome_mean_year": (profiling.monochrome_mean_year, profiling.MONOCHROME_MEAN_YEAR_SQL),
    "numeric_correlations": (profiling.numeric_correlations, profiling.NUMERIC_CORRELATIONS_SQL),
    "color_counts": (profiling.color_counts, profiling.COLOR_COUNTS_SQL),
    "director_counts": (profiling.director_counts, profiling.DIRECTOR_COUNTS_SQL),
    "catalog_head": (profiling.catalog_head, profiling.CATALOG_HEAD_SQL),
    "director_heavy_hitters": (profiling.director_heavy_hitters, profiling.DIRECTOR_HEAVY_HITTERS_SQL),
    "director_profile": (directors.director_profile, directors.DIRECTOR_PROFILE_SQL),
    "director_group_profile_by_year_bin": (directors.director_group_profile_by_year_bin, directors.DIRECTOR_GROUP_PROFILE_BY_YEAR_BIN_SQL),
    "null_profile_by_export_day": (profiling.null_profile_by_export_day, profiling.NULL_PROFILE_BY_EXPORT_DAY_SQL),
    "top_directors": (directors.top_directors, directors.TOP_DIRECTORS_SQL),
    "directors_by_total_score": (directors.directors_by_total_score, directors.DIRECTORS_BY_TOTAL_SCORE_SQL),
    "top_director_score_boxes": (directors.top_director_score_boxes, directors.TOP_DIRECTOR_SCORE_BOXES_SQL),
    "watchlist_director_profile": (directors.watchlist_director_profile, directors.WATCHLIST_DIRECTOR_PROFILE_SQL),
    "watchlist_films": (directors.watchlist_films, directors.WATCHLIST_FILMS_SQL),
    "year_box_by_color": (distributions.year_box_by_color, distributions.YEAR_BOX_BY_COLOR_SQL),
    "gross_box_by_score_bin": (distributions.gross_box_by_score_bin, distributions.GROSS_BOX_BY_SCORE_BIN_SQL),
    "price_box_by_returnflag": (distributions.price_box_by_returnflag, distributions.PRICE_BOX_BY_RETURNFLAG_SQL),
    "genre_tokens": (genres.genre_tokens, genres.GENRE_TOKENS_SQL),
    "genre_totals": (genres.genre_totals, genres.GENRE_TOTALS_SQL),
    "keyword_totals": (genres.keyword_totals, genres.KEYWORD_TOTALS_SQL),
    "genre_score_means": (genres.genre_score_means, genres.GENRE_SCORE_MEANS_SQL),
    "unlisted_genre_tokens": (genres.unlisted_genre_tokens, genres.UNLISTED_GENRE_TOKENS_SQL),
    "stream_null_profile": (stream_jobs.stream_null_profile, stream_jobs.STREAM_NULL_PROFILE_SQL),
    "stream_budget_mean_by_year_bin": (stream_jobs.stream_budget_mean_by_year_bin, stream_jobs.STREAM_BUDGET_MEAN_BY_YEAR_BIN_SQL),
    "stream_genre_totals": (stream_jobs.stream_genre_totals, stream_jobs.STREAM_GENRE_TOTALS_SQL),
    "stream_director_counts": (stream_jobs.stream_director_counts, stream_jobs.STREAM_DIRECTOR_COUNTS_SQL),
    "stream_daily_exports": (stream_jobs.stream_daily_exports, stream_jobs.STREAM_DAILY_EXPORTS_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, scale)
    df = job(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    res = duck(folder).execute(sql)
    columns = [d[0] for d in res.description]
    assert df.columns == columns
    problems = diff_rows(rows, res.fetchall(), df.columns)
    assert not problems, problems
