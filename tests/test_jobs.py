"""The two jobs end to end on hand-derived cases, including failures."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from tests.fixtures import HEADER, REACH_CASES, SCORE_CASES, SCORE_EXPECTED, lines_frame
from trendlens.operators import series
from trendlens.plans.lines import line_days, reports_from_csv


def test_manual_trace_one_series(spark):
    # Made-up days of one series in order of arrival, and its score after each:
    # one day; 6-2 dislikes less 70-50 likes; an earlier day, 2-1 less 50-20; a day
    # too late to count; a day between the first two, 5-1 less 21-20.
    steps = [("21.05.03", 50, 2, "Music"), ("21.09.03", 70, 6, "Games"), ("21.02.03", 20, 1, "News"),
             ("21.20.03", 999, 9, "Film"), ("21.04.03", 21, 5, "Pets")]
    expected = [(0, "Music"), (-16, "Music"), (-29, "News"), (-29, "News"), (3, "News")]
    for n in range(1, 6):
        lines = [f"trace-video,{d},7,{c},,1,{lk},{dl},1,False,False,NZ" for d, lk, dl, c in steps[:n]]
        out = series.controversy_scores(line_days(lines_frame(spark, lines))).collect()
        assert [(r.score, r.category) for r in out] == [expected[n - 1]]


def test_invalid_date_fails_the_job(spark):
    for bad in ("17.31.02", "17.11.14", "2017.14.11"):
        df = lines_frame(spark, [HEADER, f"a,{bad},1,Music,,1,x,1,1,False,False,US"])
        with pytest.raises(PySparkException):
            series.controversy_scores(line_days(df)).collect()


def test_invalid_date_next_to_a_pipe_is_skipped(spark):
    df = lines_frame(spark, [f"a,17.31.02,1,A|B,,1,1,1,1,False,False,US", "a,17.01.02,1,M,,1,1,1,1,False,False,US"])
    out = series.controversy_scores(line_days(df)).collect()
    assert [(r.category, r.score) for r in out] == [("M", 0)]


def test_controversial_job_writes_nothing_on_a_bad_date(spark, tmp_path):
    from trendlens.plans import lines as plans

    folder = tmp_path / "tables"
    lines_frame(spark, [HEADER, "a,17.31.02,1,Music,,1,1,1,1,False,False,US"]).write.parquet(
        str(folder / "trending_lines.parquet")
    )
    out = tmp_path / "out"
    with pytest.raises(PySparkException):
        plans.controversial_videos_job(spark, str(folder), str(out))
    assert not (out / "report").exists()


def test_reports_are_written_in_rank_order(spark, tmp_path):
    from trendlens.plans import lines as plans

    folder = tmp_path / "tables"
    lines_frame(spark, SCORE_CASES).write.parquet(str(folder / "trending_lines.parquet"))
    out = tmp_path / "out"
    result = plans.controversial_videos_job(spark, str(folder), str(out))
    assert [r.report_line for r in result.orderBy("rank").collect()] == SCORE_EXPECTED[:10]
    parts = sorted(p for p in os.listdir(out / "report") if p.startswith("part-"))
    text = "".join((out / "report" / p).read_text(encoding="utf-8") for p in parts)
    assert text.splitlines() == SCORE_EXPECTED[:10]


def test_category_report_written(spark, tmp_path):
    from trendlens.plans import lines as plans

    folder = tmp_path / "tables"
    lines_frame(spark, REACH_CASES).write.parquet(str(folder / "trending_lines.parquet"))
    out = tmp_path / "out"
    plans.category_reach_job(spark, str(folder), str(out))
    parts = [p for p in os.listdir(out / "report") if p.startswith("part-")]
    text = "".join((out / "report" / p).read_text(encoding="utf-8") for p in parts)
    assert sorted(text.splitlines()) == ["Comedy: 1.33", "Music: 2.00"]


def test_invalid_date_can_be_skipped(spark):
    df = lines_frame(spark, [HEADER, "a,17.31.02,1,Music,,1,1,1,1,False,False,US", "b,17.01.02,1,M,,1,1,1,1,False,False,US"])
    out = series.controversy_scores(line_days(df, on_bad_date="skip")).collect()
    assert sorted((r.video_id, r.category, r.score) for r in out) == [("a", "Unknown", 0), ("b", "M", 0)]


def test_date_errors_lines_lists_what_would_fail(spark, tmp_path):
    from trendlens.plans import lines as plans

    folder = tmp_path / "tables"
    # Made-up landing: one broken date, one broken date next to a pipe, one good line.
    lines_frame(spark, [HEADER, "a,17.31.02,1,Music,,1,1,1,1,False,False,US", "b,17.31.02,1,A|B,,1,1,1,1,False,False,US",
                        "c,17.01.02,1,Music,,1,1,1,1,False,False,US"]).write.parquet(str(folder / "trending_lines.parquet"))
    got = [(r.line_no, r.line) for r in plans.date_errors_lines(spark, str(folder)).collect()]
    assert got == [(2, "a,17.31.02,1,Music,,1,1,1,1,False,False,US")]
