"""From raw documents to training sequences, in five stages.

Low-quality documents go, one document of each group of near copies stays, personal
data is replaced, small sources are repeated, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.id_marks import IdMarks
from trendlens.llm.jaccard_join import similar_documents
from trendlens.llm.packing import pack_documents
from trendlens.llm.pii_surrogates import replace_personal_data
from trendlens.llm.quality_rules import fit_quality, keep_quality
from trendlens.llm.source_mixing import mix_sources
from trendlens.llm.workspace import Workspace
from trendlens.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, which learn from the table ``labels``."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return keep_quality(docs, "text", fit_quality(docs, "doc_id", "text", labels, "doc_id", "quality"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares four fifths of
    its five-word shingles.

    Texts stay in place: those without the mark of a dropped document are kept as they
    are, and only the few kept ones that share such a mark are looked up by a join."""
    groups = similar_documents(docs, "doc_id", "text", width=5, percent=80)
    docs = docs.where("doc_id is not null")
    dropped = IdMarks(groups.where("doc_id > component_id").select(F.col("doc_id").alias("id")))
    unsure = dropped.named(groups.where("doc_id = component_id").select("doc_id"), id_col="doc_id")
    candidates = IdMarks(unsure.select(F.col("doc_id").alias("id"))).named(docs, id_col="doc_id")
    rest = candidates.join(unsure, "doc_id", "left_semi").select(*docs.columns)
    return dropped.named(docs, named=False, id_col="doc_id").unionByName(rest)


def replace_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data, and n_chars to fit."""
    clean = replace_personal_data(docs, "text", key="trendlens")
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with those of small sources repeated, in at most two passes."""
    return mix_sources(docs, "source", "text", max_passes=2.0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 1,024 tokens."""
    return pack_documents(docs, "doc_id", "text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("personal data", replace_personal),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder. Each stage's result is
    written to the shared checkpoint folder, and removed once the next has read it."""
    space = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        done = stage(spark, docs, folder)
        if k == len(STAGES) - 1:
            return space.finish(done)
        docs = space.store(done, f"stage_{k}")
        if k:
            space.discard(f"stage_{k - 1}")
    return docs
