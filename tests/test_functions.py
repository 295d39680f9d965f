"""Column functions: stripping, splitting, date and counter typing, formatting."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from trendlens.functions import parse_counter, parse_trending_date, python_tuple_text, split_fields, strip_line, two_decimals


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_python_white_space_and_separators(spark):
    got = one_column(spark, [" \t a b \r", "\x1fx\x1c", "　y ", "", "\r"], strip_line)
    assert got == ["a b", "x", "y", "", ""]


def test_split_counts_empty_and_trailing_fields(spark):
    got = one_column(spark, ["", "a,,", 'x,"a, b",y'], split_fields)
    assert got == [[""], ["a", "", ""], ["x", '"a', ' b"', "y"]]


def test_trending_dates(spark):
    texts = ["21.3.5", "21.03.05", "22.28.02", "22.29.02", "21.31.02", "2021.14.11", "21.11.14",
             "14/11/2021", "21.1.", " 21.3.5", "", None, "trending_date", "21.１.5"]
    got = one_column(spark, texts, parse_trending_date)
    may3 = datetime.date(2021, 5, 3)
    assert got == [may3, may3, datetime.date(2022, 2, 28)] + [None] * 11


def test_counters(spark):
    texts = [" 12", "+12", "-12", "007", "9223372036854775807", "9223372036854775808",
             "n/a", "1.0", "1e0", "1_234", "１２", "", None, "likes", "12 3"]
    got = one_column(spark, texts, parse_counter)
    assert got == [12, 12, -12, 7, 9223372036854775807] + [None] * 10


def test_two_decimals_rounds_the_binary_value_half_even(spark):
    df = spark.createDataFrame([(9 / 8,), (43 / 40,), (203 / 200,), (2.0,), (1 / 3,)], "x double")
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert got == ["1.12", "1.07", "1.01", "2.00", "0.33"]


def test_tuple_text_quotes_like_python(spark):
    # Made-up texts covering each quoting rule.
    rows = [("up", 90, "Music", "US"), ("x", -3, "Kids' Corner", "GB"), ("a\\b", 0, 'say "hi"', "it's \"q\""),
            ("t\tn\nr\r", 1, "Ünïcode ✓", "")]
    df = spark.createDataFrame(rows, "video_id string, score bigint, category string, country string")
    line = python_tuple_text(("video_id", True), ("score", False), ("category", True), ("country", True))
    got = [r[0] for r in df.select(line).collect()]
    assert got == [repr(r) for r in rows]


def _python_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}", text):
        return None
    try:
        return datetime.datetime.strptime("20" + text, "%Y.%d.%m").date()
    except ValueError:
        return None


def _python_counter(text):
    import re

    space = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0　"
    if text is None or not re.fullmatch(f"[{space}]*[+-]?[0-9]+[{space}]*", text):
        return None
    value = int(text.strip(space))
    return value if -(2**63) <= value < 2**63 else None


def test_random_texts_parse_like_python(spark):
    import random

    rnd = random.Random(5)
    alphabet = "0123456789..+-  _e\t１a" + "　"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(3000)]
    texts += [f"{rnd.randint(0, 99):02d}.{rnd.randint(0, 40)}.{rnd.randint(0, 14)}" for _ in range(3000)]
    texts += [str(rnd.choice([1, -1]) * rnd.randint(0, 2**65)) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", parse_trending_date("v").alias("d"), parse_counter("v").alias("c")).collect()
    for r in got:
        assert r.d == _python_date(r.v), r.v
        assert r.c == _python_counter(r.v), r.v
