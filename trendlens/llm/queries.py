"""The operators applied to the tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.embedding_dedup import near_duplicate_vectors
from trendlens.llm.jaccard_join import similar_documents
from trendlens.llm.lexical_search import search
from trendlens.llm.packing import pack_documents
from trendlens.llm.page_text import extract_main_text
from trendlens.llm.pii_surrogates import replace_personal_data
from trendlens.llm.quality_rules import fit_quality, judge_quality
from trendlens.llm.repeated_passages import remove_repeats
from trendlens.llm.secret_scan import scan_versions
from trendlens.llm.source_mixing import mix_sources
from trendlens.llm.toxicity import fit_toxicity, score_toxicity
from trendlens.session import work_dir
from trendlens.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(_documents(spark, folder), "doc_id", "text", width=3, percent=90)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes found elsewhere. Where
    a cut falls within a character, its remaining bytes show as a replacement sign."""
    left = remove_repeats(_documents(spark, folder), "doc_id", "text", with_kept=True)
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, grouped."""
    return near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")), "vec_id", "embedding")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    docs = _documents(spark, folder)
    return judge_quality(docs, "doc_id", "text", fit_quality(docs, "doc_id", "text", labels, "doc_id", "quality"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the text of every document: counts per kind and their places."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = scan_versions(docs, "text", ledger=f"{work_dir(spark, 'secret_ledger')}/findings")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *kinds, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the personal data in their texts replaced."""
    return replace_personal_data(_documents(spark, folder), "text", key="trendlens")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed so that small sources count for more, in at most two passes."""
    return mix_sources(_documents(spark, folder), "source", "text", max_passes=2.0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, folder), "doc_id", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")), "html", keep=["page_id", "url"])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents most like each benchmark item by words."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return search(_documents(spark, folder), "doc_id", "text", items, "item_id", "text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A quarter of the labels is held out for measuring."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs, labels = _documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    model = fit_toxicity(docs, "doc_id", "text", labels.where(~held_out), "doc_id", "toxic")
    predicted = (F.col("score") >= 0.3).cast("int")
    return score_toxicity(docs, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "passages"
    )
