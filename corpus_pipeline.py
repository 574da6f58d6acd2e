"""From raw documents to token ids: five stages, each written as a table before the next one reads it.

Low-quality documents go first, then near copies, then documents that leak benchmark
items.  Secrets in what remains are masked, and the texts are encoded.  ``run`` applies
all stages to the documents of a folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm import bpe, decontaminate, jobs, near_dup, quality, secret_scan
from shoplake.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of the folder."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~jobs.held_out(F.col("doc_id")))
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.where(F.col("score") >= quality.ACCEPT).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least doc_id, of each class of near copies; rows without a doc_id stay.

    Of rows that share a doc_id, one stays.
    """
    copies = near_dup.near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontaminate.find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask and ``n_chars`` counted again where a text changed."""
    length = F.coalesce(F.length("text"), F.lit(0))
    masked = secret_scan.mask_secrets(docs.withColumn("n_chars", F.col("n_chars") - length))
    return masked.withColumn("n_chars", F.col("n_chars") + length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document, under the vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return bpe.encode_documents(docs, file.read())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("secret masking", mask_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``sf_dir``; stage tables go below ``spark.checkpoint.dir``."""
    folder = f"{checkpoint_root(spark)}/shoplake/pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
