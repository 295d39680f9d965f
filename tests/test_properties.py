"""Operators against brute-force Python on random small inputs with odd rows."""

from __future__ import annotations

import datetime
import random

from trendlens.operators import  series
from trendlens.operators.sequence import number_rows

OBS_SCHEMA = (
    "seq bigint, video_id string, country string, trending_date date, likes bigint, dislikes bigint, category string"
)


def random_observations(seed: int, n: int = 400):
    # Made-up observations: few keys so that series repeat, odd-case countries,
    # null counters and dates, pipes in categories, same-day repeats.
    rnd = random.Random(seed)
    videos = ["v1", "v2", "v3", "V1", "v 1", "hot"]
    countries = ["US", "us", " GB", "", "DE"]
    cats = ["Music", "music ", "A|B", "", "Ünï"]
    out = []
    seqs = rnd.sample(range(1, 10 * n), n)
    for s in seqs:
        vid = "hot" if rnd.random() < 0.3 else rnd.choice(videos)
        day = None if rnd.random() < 0.05 else datetime.date(2021, 1, 1) + datetime.timedelta(days=rnd.randint(0, 6))
        likes = None if rnd.random() < 0.05 else rnd.choice([0, rnd.randint(-5, 500)])
        dislikes = None if rnd.random() < 0.05 else rnd.choice([0, rnd.randint(0, 500)])
        out.append((s, vid, rnd.choice(countries), day, likes, dislikes, rnd.choice(cats)))
    return out


def brute_scores(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault((r[1], r[2]), []).append(r)
    out = {}
    for key, rs in by_key.items():
        usable = [r for r in rs if r[3] is not None and r[4] is not None and r[5] is not None and "|" not in r[6]]
        days = {}
        for r in sorted(usable, key=lambda r: r[0]):
            days.setdefault(r[3], r)
        first_two = [days[d] for d in sorted(days)[:2]]
        if not first_two:
            out[key] = ("Unknown", 0)
            continue
        a = first_two[0]
        if len(first_two) < 2 or (first_two[1][4] == 0 and first_two[1][5] == 0):
            out[key] = (a[6], 0)
        else:
            b = first_two[1]
            out[key] = (a[6], (b[5] - a[5]) - (b[4] - a[4]))
    return out


def brute_reach(rows):
    sets = {}
    for r in rows:
        sets.setdefault(r[6], {}).setdefault(r[1], set()).add(r[2])
    return {c: sum(len(s) for s in vids.values()) / len(vids) for c, vids in sets.items()}


def test_scores_match_brute_force(spark):
    for seed in range(3):
        rows = random_observations(seed)
        df = spark.createDataFrame(rows, OBS_SCHEMA).repartition(5)
        got = {(r.video_id, r.country): (r.category, r.score) for r in series.controversy_scores(series.observation_days(df)).collect()}
        assert got == brute_scores(rows)


def test_scores_ignore_row_order_and_partitioning(spark):
    rows = random_observations(7)
    a = series.controversy_scores(series.observation_days(spark.createDataFrame(rows, OBS_SCHEMA).coalesce(1)))
    b = series.controversy_scores(series.observation_days(spark.createDataFrame(rows[::-1], OBS_SCHEMA).repartition(9)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_number_rows_is_consecutive_in_order(spark):
    rnd = random.Random(3)
    keys = [(rnd.choice(["a", "b", "hot", "hot", "hot"]), rnd.randint(0, 10**6)) for _ in range(3000)]
    keys = sorted(set(keys))
    df = spark.createDataFrame(rnd.sample(keys, len(keys)), "k string, n bigint").repartition(4)
    out = number_rows(df, ["k", "n"], "seq", partitions=6).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, len(keys) + 1))
    assert [(r.k, r.n) for r in out] == keys
