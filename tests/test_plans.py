"""Physical plans: shuffle counts, no Python evaluation, limits below shuffles."""

from __future__ import annotations

import os

from trendlens.plans import lines, observations, rows
from trendlens.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(text: str) -> int:
    """Key-based shuffles."""
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning") + text.count(
        "Exchange SinglePartition"
    )


def test_reach_is_two_shuffles_and_prunes_columns(spark, sf_small):
    text = plan_text(observations.category_reach(spark, sf_small))
    assert shuffles(text) == 2
    assert "ReadSchema: struct<video_id:string,category:string,country:string>" in text
    assert "partial_collect_set" in text or "collect_set" in text


def test_scores_plan_has_no_python_and_limits_before_shuffle(spark, sf_small):
    text = plan_text(observations.controversy_scores(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text
    # (series, day) collapse, then the series window; the pairing reuses it.
    assert shuffles(text) == 2
    assert "partial_min_by" in text


def test_top_ten_is_take_ordered(spark, sf_small):
    text = plan_text(observations.controversial_videos(spark, sf_small))
    assert "TakeOrderedAndProject" in text


def test_per_country_limit_is_pushed_below_the_shuffle(spark, sf_small):
    text = plan_text(observations.controversial_videos_by_country(spark, sf_small))
    assert text.count("WindowGroupLimit") >= 3


def test_cleaning_jobs_do_not_shuffle(spark, sf_small):
    for df in (
        rows.mask_unusable(spark, sf_small),
        rows.date_errors(spark, sf_small),
        lines.quarantine_lines(spark, sf_small),
        lines.split_records(spark, sf_small),
    ):
        df.collect()
        text = plan_text(df)
        assert shuffles(text) == 0
        assert "*(" in text


def test_lines_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(lines.project_reach(spark, sf_small))
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in text
    assert os.path.basename(sf_small)


def test_scores_scan_their_table_once_and_run_no_job_before(spark, sf_small):
    text = plan_text(observations.controversy_scores(spark, sf_small))
    assert text.count("FileScan") == 1
    assert "CheckpointRDD" not in text and "ExistingRDD" not in text


def test_rows_are_dealt_out_only_on_request(spark, sf_small):
    assert "RoundRobinPartitioning" not in plan_text(lines.split_records(spark, sf_small))
    assert "RoundRobinPartitioning" in plan_text(read_table(spark, sf_small, "trending_lines", partitions=4))
