"""Ratings, spread, charts and spells on small tables with results worked out by hand."""

from __future__ import annotations

import datetime

from trendlens.operators import trends

SCHEMA = "seq bigint, video_id string, country string, category string, trending_date date, likes bigint, dislikes bigint"


def day(month: int, number: int) -> datetime.date:
    return datetime.date(2021, month, number)


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_results_worked_out_by_hand(spark):
    obs = spark.createDataFrame(
        [
            (1, "v", "US", "Pets", day(1, 30), 1, 1),
            (2, "v", "US", "Pets", day(1, 31), 3, 1),
            (3, "v", "US", "Pets", day(1, 31), 0, 9),
            (4, "v", "US", "Pets", day(2, 3), 0, 0),
            (5, "v", "GB", "Pets", day(2, 1), -1, 5),
            (6, "w", "GB", "Cars", day(2, 1), 0, 4),
            (7, "w", "GB", "Cars", None, 8, 0),
            (8, "x", "GB", "Pets", day(2, 2), None, 2),
        ],
        SCHEMA,
    )
    assert rows_of(trends.category_ratings(obs)) == {("Pets", 1, 0.75), ("Cars", 1, 0.0)}
    assert rows_of(trends.country_spread(obs)) == {("US", "GB", 1, 1, 2.0)}
    assert rows_of(trends.monthly_category_charts(obs)) == {
        ("US", day(1, 1), "Pets", 1, 1.0, 1, None),
        ("US", day(2, 1), "Pets", 1, 1.0, 1, 1),
        ("GB", day(2, 1), "Pets", 2, 2 / 3, 1, None),
        ("GB", day(2, 1), "Cars", 1, 1 / 3, 2, None),
    }
    assert rows_of(trends.trending_spells(obs)) == {
        ("v", "US", 1, day(1, 30), day(1, 31), 2, None),
        ("v", "US", 2, day(2, 3), day(2, 3), 1, 2),
        ("v", "GB", 1, day(2, 1), day(2, 1), 1, None),
        ("w", "GB", 1, day(2, 1), day(2, 1), 1, None),
        ("x", "GB", 1, day(2, 2), day(2, 2), 1, None),
    }


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (trends.category_ratings, trends.country_spread, trends.monthly_category_charts, trends.trending_spells):
        assert job(empty).collect() == []
