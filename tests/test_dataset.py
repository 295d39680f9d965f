"""Every job over the test tables against the SQL kept beside it."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from trendlens.plans import lines as L
from trendlens.plans import observations as O
from trendlens.plans import rows as R
from trendlens.plans import trends as T

TABLES = ("trending_lines", "trending_rows", "observations")

CASES = [
    (L.read_lines, L.READ_LINES_SQL),
    (L.split_records, L.SPLIT_LINES_SQL),
    (L.drop_malformed, L.WELL_FORMED_SQL),
    (L.drop_headers, L.NOT_HEADER_SQL),
    (L.project_reach, L.REACH_FIELDS_SQL),
    (L.project_reactions, L.REACTION_FIELDS_SQL),
    (L.quarantine_lines, L.QUARANTINED_LINES_SQL),
    (L.line_quality_summary, L.LINE_QUALITY_SQL),
    (L.clean_trending_lines, L.CLEAN_LINES_SQL),
    (L.controversy_scores_lines, L.LINE_SCORES_SQL),
    (L.category_reach_job, L.LINES_CATEGORY_REACH_SQL),
    (L.controversial_videos_job, L.LINES_TOP_TEN_SQL),
    (L.date_errors_lines, L.LINE_DATE_ERRORS_SQL),
    (L.ranked_scores_lines, L.LINES_RANKED_SQL),
    (R.parse_trending_dates, R.TRENDING_DATES_SQL),
    (R.cast_counters, R.COUNTERS_SQL),
    (R.mask_unusable, R.MASKED_ROWS_SQL),
    (R.date_errors, R.DATE_ERRORS_SQL),
    (R.clean_trending_rows, R.TYPED_ROWS_SQL),
    (R.controversial_videos_skip_bad_dates, R.TOP_TEN_SKIPPING_BAD_DATES_SQL),
    (R.category_reach_rows, R.ROWS_CATEGORY_REACH_SQL),
    (R.controversy_scores_rows, R.ROWS_SCORES_SQL),
    (O.controversy_scores, O.CONTROVERSY_SCORES_SQL),
    (O.controversial_videos, O.TOP_TEN_SERIES_SQL),
    (O.ranked_scores, O.RANKED_SERIES_SQL),
    (O.top_k_scores, O.TOP_THOUSAND_SERIES_SQL),
    (O.controversial_videos_by_country, O.TOP_TEN_PER_COUNTRY_SQL),
    (O.write_ranked_report, O.TOP_TEN_REPORT_SQL),
    (O.category_reach, O.CATEGORY_REACH_SQL),
    (O.country_sets, O.COUNTRY_SETS_SQL),
    (O.video_reach, O.VIDEO_REACH_SQL),
    (O.write_category_report, O.CATEGORY_REPORT_SQL),
    (O.first_per_day, O.FIRST_PER_DAY_SQL),
    (O.earliest_category, O.EARLIEST_CATEGORY_SQL),
    (O.first_two_days, O.FIRST_TWO_DAYS_SQL),
    (O.pair_first_days, O.PAIR_FIRST_DAYS_SQL),
    (O.growth_gap, O.GROWTH_GAP_SQL),
    (O.unknown_series, O.UNKNOWN_SERIES_SQL),
    (T.category_ratings, T.CATEGORY_RATINGS_SQL),
    (T.country_spread, T.COUNTRY_SPREAD_SQL),
    (T.monthly_category_charts, T.MONTHLY_CHARTS_SQL),
    (T.trending_spells, T.TRENDING_SPELLS_SQL),
    (T.daily_movers, T.DAILY_MOVERS_SQL),
    (T.upload_delays, T.UPLOAD_DELAYS_SQL),
    (T.category_titles, T.CATEGORY_TITLES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    """The smallest scale, and a copy of the tables with nulls, repeated rows and
    repeated keys."""
    from tests.conftest import data_root

    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql, TABLES)


@pytest.mark.parametrize("job,sql", [(O.category_reach_approx, O.CATEGORY_REACH_SQL), (R.category_reach_rows_approx, R.ROWS_CATEGORY_REACH_SQL)])
def test_approx_reach_is_within_five_percent(spark, sf_small, job, sql):
    from tests.compare import duckdb_rows

    approx = {r.category: r.avg_countries for r in job(spark, sf_small).collect()}
    exact = dict(duckdb_rows(sf_small, sql, TABLES)[1])
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quality_counts_add_up_and_agree_with_quarantine(spark, tables):
    from pyspark.sql import functions as F

    summary = {r.reason: r.lines for r in L.line_quality_summary(spark, tables).collect()}
    total = spark.read.parquet(os.path.join(tables, "trending_lines.parquet")).count()
    assert sum(summary.values()) == total
    quarantined = {
        r.reason: r["count"] for r in L.quarantine_lines(spark, tables).groupBy("reason").count().collect()
    }
    assert quarantined == {k: v for k, v in summary.items() if k != "ok"}
    kept = L.clean_trending_lines(spark, tables)
    assert kept.where(F.col("usable")).count() == summary.get("ok", 0)


def test_row_jobs_agree_on_the_cleaned_rows(spark, tables):
    from pyspark.sql import functions as F

    from trendlens.operators import series

    cleaned = R.clean_trending_rows(spark, tables)
    days = cleaned.select(
        F.col("seq").alias("order"),
        "video_id",
        "country",
        F.when(F.col("usable"), F.col("trending_date")).alias("day"),
        "likes",
        "dislikes",
        "category",
    )
    assert sorted(series.controversy_scores(days).collect()) == sorted(R.controversy_scores_rows(spark, tables).collect())
