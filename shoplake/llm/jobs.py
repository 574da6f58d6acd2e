"""Jobs over a folder of tables: each applies one operator to all documents and returns a row for each finding.

Texts, spans and files are the operators' own results.  The jobs reduce them to counts
and checksums, so that two runs, or two engines, can be compared row by row.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm import bpe, decontaminate, importance, licenses, line_dedup, near_dup, quality, repeats, rules, secret_scan, shards, token_files
from shoplake.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again; checksums of ids and decoded text.

    The vocabulary is in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names.
    """
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bpe.encode_documents(_table(spark, data_dir, "documents"), ranks, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate passwords, access keys, private keys and signed tokens in every document."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    of = lambda kind: F.filter("secrets", lambda x: x["kind"] == kind)
    base = F.filter("secrets", lambda x: x["kind"].isin(*secret_scan.BASE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has; what is left of each document."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it by rules that are proven to reject few good ones."""
    judged = rules.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_lines", "failed_rules")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of near equal bytes and number them within each."""
    return shards.shard_documents(_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in every document."""
    return licenses.summarized(licenses.scan_licenses(_table(spark, data_dir, "documents")))


def tokenized_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as ORC files and read back where each document lies.

    The files go to a new folder below ``spark.checkpoint.dir``.
    """
    path = f"{checkpoint_root(spark)}/shoplake/tokens/{uuid.uuid4().hex}"
    definition = _tokenizer("word_bpe_49k.json", tokenizer_dir).decode()
    token_files.write_tokens(_table(spark, data_dir, "documents"), definition, path)
    return token_files.read_checksums(spark, path)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree by 0.8 or more, exact copies included."""
    return near_dup.near_duplicates(_table(spark, data_dir, "documents"))


def held_out(doc_id):
    """Every fifth document by checksum is kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn document quality from labelled documents and score all of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    known = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.score(docs, quality.fit(docs, known)).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items inside documents, verbatim or with a few edits."""
    return decontaminate.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that several documents share from all but the last of them; what is left of each document."""
    return line_dedup.remove_common_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw a tenth of them by these weights."""
    drawn = importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
