"""From raw documents to packed training sequences: five stages over whole tables.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps, with all their columns; the last
returns where each piece of a document lies in the training sequences.  ``sf_dir`` also holds the labels and the benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontamination import drop_contaminated
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality import drop_low_quality
from shelfwise.llm.toxicity import drop_toxic, train_toxicity
from shelfwise.session import job_dir


def few_at_once(spark: SparkSession) -> None:
    """Send at most 500 rows to Python at once: texts are long, and both sides of a task hold a batch of them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    few_at_once(spark)
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't read like trusted text of their language."""
    few_at_once(spark)
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    few_at_once(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    few_at_once(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    few_at_once(spark)
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table, each from the stored result of the one before."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
