"""Ranked search, hard negatives and toxic passages, against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendlens.llm import hard_negatives, lexical_search, toxicity
from trendlens.llm.hard_negatives import mine_hard_negatives
from trendlens.llm.lexical_search import search
from trendlens.llm.toxicity import fit_toxicity, score_toxicity, segments

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{k}" for k in range(60)] + ["Ünder", "ÜNDER", "l'eau", "x_y", "日本"]


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: dict, items: list, k: int) -> list[tuple]:
    held = {d: Counter(terms(t)) for d, t in docs.items() if terms(t)}
    n_docs, n_words = len(held), sum(c.total() for c in held.values())
    df = Counter(w for c in held.values() for w in c)
    out = []
    for item, text in items:
        scores = {}
        for d, c in held.items():
            m = 75 + (25 * c.total() * n_docs) // n_words
            weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in terms(text)}
            scores[d] = sum(weight[w] * ((10**9 * c[w]) // (1000 * c[w] + 12 * m)) for w in terms(text))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("small_blocks", [False, True])
def test_search_equals_scoring_every_document(spark, monkeypatch, small_blocks):
    if small_blocks:  # several passes over the documents
        monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 100)
    draw = random.Random(3)
    docs = {k: " ".join(draw.choices(WORDS, k=draw.randint(1, 40))) for k in range(150)}
    docs |= {k: docs[7] for k in range(150, 200)} | {200: None, 201: "", 202: ".,;", 203: "W1 w1-w2 " * 3000}
    items = [(k, " ".join(draw.choices(WORDS, k=12))) for k in range(12)] + [(20, docs[7]), (21, None), (22, "absent"), (23, "w1 w1")]
    table = spark.createDataFrame([(k, t, "x", k) for k, t in docs.items()], "doc_id long, text string, id string, score long")
    queries = spark.createDataFrame(items * 2, "item_id long, text string")
    got = search(table.repartition(3), "doc_id", "text", queries, "item_id", "text", k=6)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(docs, items, 6))
    assert search(table.limit(0), "doc_id", "text", queries, "item_id", "text").count() == 0
    assert search(table, "doc_id", "text", queries.limit(0), "item_id", "text").count() == 0


def mined(rows: list, anchors: set) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in anchors & whole.keys():
        vector, label = whole[a]
        scored = [(-sum(map(int.__mul__, vector, v)), i, other) for i, (v, other) in whole.items() if i != a and len(v) == len(vector)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 3000.0])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (scale * (centres[i % 6] + 0.4 * draw.normal(size=8))).tolist(), int(draw.integers(4))) for i in range(500)]
    rows += [(i, rows[3][1], i % 3) for i in range(500, 620)]  # copies of one vector
    rows += [(620, None, 1), (621, [], 1), (622, [1.0, None] * 4, 1), (623, [math.nan] * 8, 1), (624, [1.0] * 8, None), (625, [0.0] * 8, 1), (626, [1.0] * 3, 1)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, label int").withColumn("id", F.lit("x"))
    anchor = F.col("vec_id") % 5 == 0
    got = mine_hard_negatives(table, "vec_id", "v", "label", anchor).collect()
    assert set(map(tuple, got)) == mined(rows, {r[0] for r in rows if r[0] % 5 == 0})
    assert len(got) == len(set(got)) > 100
    assert mine_hard_negatives(table.limit(0), "vec_id", "v", "label", anchor).count() == 0


def test_segments_are_the_maximal_ones():
    def maximal(scores: list[int]) -> set[tuple[int, int]]:
        """By definition: the best subrow, shortest first, then the same on either side."""
        runs = [(-sum(scores[a:b]), b - a, a, b) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
        total, _, a, b = min(runs, default=(0, 0, 0, 0))
        if total >= 0:
            return set()
        return {(a, b)} | maximal(scores[:a]) | {(x + b, y + b) for x, y in maximal(scores[b:])}

    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.choice([-37, -17, -5, 3, 11, 29]) * 1000 + draw.randint(0, 99) for _ in range(draw.randint(0, 14))]
        sums = list(itertools.accumulate(scores, initial=0))
        assert set(segments(sums, [i for i, x in enumerate(scores) if x > 0])) == maximal(scores)


def test_toxic_documents_are_found(spark):
    # Made-up prose; "vile" and its forms stand for abuse.
    draw = random.Random(2)
    rows, labels = [], []
    for k in range(1200):
        words = draw.choices([f"word{j}" for j in range(300)], k=draw.randint(10, 200))
        toxic = k % 5 == 0
        for place in draw.sample(range(len(words)), 4 if toxic else 0):
            words[place] = draw.choice(["Vileness!", "vilest", "vilely,", "vile"])
        rows.append((k, " ".join(words), "x"))
        labels.append((k, int(toxic)))
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "vilest vile " * 5000, "x"), (2003, "é " * 10 + "vile vilest", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    truth = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, "doc_id", "text", truth.where("doc_id % 4 != 2 or doc_id is null"), "doc_id", "toxic")
    got = {r.doc_id: r for r in score_toxicity(docs, "doc_id", "text", model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [(got[k].score >= 0.3) == bool(toxic) for k, toxic in labels if k % 4 == 2]
    assert sum(held_out) / len(held_out) > 0.97
    assert got[2000].score == got[2001].score < 0.1 and not got[2000].passages
    assert got[2002].score > 0.9
    assert [rows[-1][1][p.start : p.end] for p in got[2003].passages] == ["vile vilest"]
    assert score_toxicity(docs.limit(0), "doc_id", "text", model).count() == 0


def test_word_scores_are_counted_by_groups_of_documents():
    ratios = np.ones(toxicity.BUCKETS, np.float32)
    batch = pa.record_batch([[1, 0, 0, 0], ["a b c", "", "d e", "f g h"]], ["toxic", "text"])
    (rows,) = toxicity._summaries(ratios)(iter([batch]))
    assert rows.column("n_words").to_pylist() == [3, 0, 2, 3]
    assert rows.column("bins").to_pylist() == [[(10, 5)], None, None, None]


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        model = fit_toxicity(docs, "doc_id", "text", table, "doc_id", "toxic")
        assert score_toxicity(docs, "doc_id", "text", model).first().score < 0.1
    assert (toxicity.log_ratios(np.zeros(2), np.zeros(2), 0, 0) == 0).all()
