"""From raw documents to packed training sequences, in five stages.

Each stage works on everything that the one before kept. Its result is written
as Parquet and read again, so a failed run resumes from whole tables and no
stage repeats the work of another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.mixing import mix_sources
from tripflow.llm.packing import pack_documents
from tripflow.llm.quality_classifier import fit_quality, score_quality
from tripflow.llm.quality_rules import clean_lines
from tripflow.llm.text_duplicates import near_duplicate_texts
from tripflow.sources.storage import workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the table ``labels``."""
    ensemble = fit_quality(docs, tables.read(spark, sf_dir, "labels"))
    return score_quality(docs, ensemble).where("predicted = 1").select(docs.columns)


def clean_by_line(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines from all texts and drop documents that fail or lose too much."""
    kept = clean_lines(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    kept = near_duplicate_texts(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source up to its share; a document taken more than once is repeated."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 1024 tokens."""
    return pack_documents(docs, tables.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", clean_by_line),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; returns the packed pieces."""
    docs = tables.read(spark, sf_dir, "documents")
    root = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
