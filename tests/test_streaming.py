"""Streams: final results equal the batch jobs, also across a stop and restart."""

from __future__ import annotations

import os

from tests.fixtures import HEADER, REACH_CASES, REACH_EXPECTED, lines_frame
from tests.test_properties import OBS_SCHEMA, brute_scores, random_observations
from trendlens.streaming.controversy import current_scores, current_top, start_controversy_stream
from trendlens.streaming.reach import current_reach, start_category_reach_stream

OBS_FULL = (
    "seq bigint, video_id string, trending_date date, category_id int, category string, "
    "publish_time timestamp, views bigint, likes bigint, dislikes bigint, comment_count bigint, "
    "ratings_disabled boolean, video_error_or_removed boolean, country string"
)


def land(df, folder, parts):
    for part in parts:
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def run_reach(spark, src, work):
    q = start_category_reach_stream(spark, src, os.path.join(work, "out"), os.path.join(work, "state"),
                                    files_per_batch=1, available_now=True)
    q.awaitTermination()
    return {r.category: f"{r.avg_countries:.2f}" for r in current_reach(spark, os.path.join(work, "out")).collect()}


def test_reach_stream_resumes_and_ignores_resent_lines(spark, tmp_path):
    lines = lines_frame(spark, REACH_CASES)
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    land(lines, src, ["line_no <= 4", "line_no > 4 AND line_no <= 7"])
    first = run_reach(spark, src, work)
    assert first == {"Music": "2.00", "Comedy": "1.00"}
    # The rest lands, and the first lines arrive again after the restart.
    land(lines, src, ["line_no > 7", "line_no <= 4"])
    assert run_reach(spark, src, work) == REACH_EXPECTED
    changes = os.listdir(os.path.join(work, "out", "changes"))
    assert len(changes) >= 3


def test_reach_stream_with_only_headers(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    land(lines_frame(spark, [HEADER, ""]), src, ["true"])
    assert run_reach(spark, src, work) == {}


def to_observations(spark, rows):
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    return df.selectExpr(
        "seq", "video_id", "trending_date", "1 AS category_id", "category", "CAST(NULL AS TIMESTAMP) AS publish_time",
        "CAST(1 AS BIGINT) AS views", "likes", "dislikes", "CAST(1 AS BIGINT) AS comment_count",
        "false AS ratings_disabled", "false AS video_error_or_removed", "country",
    )


def test_controversy_stream_late_rows_and_restart(spark, tmp_path):
    rows = random_observations(21, 600)
    obs = to_observations(spark, rows)
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    out, state = os.path.join(work, "out"), os.path.join(work, "state")
    # Later dates land first, earlier dates arrive late.
    land(obs, src, ["trending_date >= '2021-01-05'", "trending_date IS NULL"])
    q = start_controversy_stream(spark, src, out, state, files_per_batch=1, available_now=True, keep_top=10)
    q.awaitTermination()
    land(obs, src, ["trending_date < '2021-01-05' AND seq % 2 = 0", "trending_date < '2021-01-05' AND seq % 2 = 1"])
    q = start_controversy_stream(spark, src, out, state, files_per_batch=1, available_now=True, keep_top=10)
    q.awaitTermination()
    got = {(r.video_id, r.country): (r.category, r.score) for r in current_scores(spark, out).collect()}
    assert got == brute_scores(rows)
    want_top = sorted(((-s, v, c) for (v, c), (_, s) in got.items()))[:10]
    top = [(-r.score, r.video_id, r.country) for r in current_top(spark, out).collect()]
    assert sorted(top) == want_top


def test_controversy_stream_of_text_rows(spark, scratch_dir):
    """Made-up rows: loaded headers and keyless rows go, an invalid date is set aside."""
    rows = [(1, "video_id", "trending_date", "likes", "dislikes", "category", "country"), (2, None, "21.01.01", "1", "1", "Music", "US"),
            (3, "a", "21.05.01", "9", "99", "Music", "US"), (4, "a", "21.03.01", " 5", "+10", "Comedy", "US"),
            (5, "b", "21.31.02", "1", "1", "Music", "US"), (6, "a", "21.2.1", "1", "2", "News", "US")]
    named = spark.createDataFrame(rows, "seq bigint, video_id string, trending_date string, likes string, dislikes string, category string, country string")
    out = f"{scratch_dir}/out"
    for part, expected in (("seq <= 4", {("a", "US"): ("Comedy", 85)}), ("seq > 4", {("a", "US"): ("News", 4), ("b", "US"): ("Unknown", 0)})):
        land(named, f"{scratch_dir}/source", [part])
        start_controversy_stream(spark, f"{scratch_dir}/source", out, f"{scratch_dir}/state", available_now=True, text_rows=True).awaitTermination()
        assert {(r.video_id, r.country): (r.category, r.score) for r in current_scores(spark, out).collect()} == expected
