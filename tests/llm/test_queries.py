"""The operators applied to whole folders of tables, and the pipeline."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

import corpus_pipeline
from trendlens.llm import id_marks, queries

TABLES = ("documents", "labels", "pages", "benchmark", "embeddings")
QUERIES = (
    queries.page_texts,
    queries.documents_with_surrogates,
    queries.near_duplicate_embeddings,
    queries.documents_without_repeats,
    queries.mixed_documents,
    queries.packed_documents,
    queries.document_secrets,
    queries.similar_document_groups,
    queries.document_quality,
    queries.benchmark_matches,
    queries.document_toxicity,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def empty_tables(spark, sf_small, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0


def secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in a text, by Python's own expressions."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = ((re.compile(assign, re.I | re.A), 2, 8), (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32))
    return sorted((m.start(), k, m.end()) for k, (rule, group, least) in enumerate(kinds) for m in rule.finditer(text) if len(m[group]) >= least)


def test_secrets_of_all_documents(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    got = queries.document_secrets(spark, sf_small).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        found = secrets(texts[r.doc_id])
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in found)
        assert (r.spans, r.base_sha256) == (listed, hashlib.sha256(listed.encode()).hexdigest())
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f[1] == k for f in found) for k in range(3)]


def test_pipeline_stages(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    kept, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= kept
        if name in ("quality rules", "near copies"):
            assert left < kept
        else:
            assert left == kept
        if name != "packing":
            assert docs.columns == columns
        kept = left
    filled = docs.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in filled) <= 1024
    assert sum(r[1] for r in filled) > 0.9 * 1024 * len(filled)


@pytest.mark.parametrize("marks", [id_marks.MARKS, 32])
def test_near_copies_go_without_a_shuffle_of_all_texts(spark, monkeypatch, marks):
    monkeypatch.setattr(id_marks, "MARKS", marks)
    # Made-up documents: those with equal k % 40 are near copies.
    rows = [(k, " ".join(f"w{k % 40}x{i}" for i in range(60)) + f" end{k // 40}", "x") for k in range(60)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id int, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect()) == sorted([*rows[:40], rows[3]])
    plan = kept._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    assert "Join" not in plan.children().apply(0).toString()
