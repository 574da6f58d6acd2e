"""Removal of lines that many documents share, such as menus, notices and footers.

Lines are exploded, reduced to a key (surrounding blanks and the case of A-Z do not
matter) and hashed.  A key that enough documents hold loses its lines everywhere but in
the document with the largest id.  What is left of a text is put together again by
position.

Only hashes, ids and positions are exchanged line by line; texts move once, whole, to meet
the positions they lose.  Documents are counted in two steps, so a line of very many
documents is spread over tasks.  All of it is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from shoplake.llm.store import stored

#: Shorter keys are never dropped.
MIN_CHARACTERS = 20

#: Keys in at least this many documents are dropped from all but one of them.
MIN_DOCUMENTS = 3

BLANKS = " \t\n\x0b\x0c\r"


def _keys(text: Column) -> Column:
    """The key of every line of ``text``."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _hash(key: Column) -> Column:
    """128 bits of SHA-256, so that no two keys, crafted ones included, are taken for one."""
    return F.unhex(F.left(F.sha2(key, 256), F.lit(32)))


def dropped_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id, text_hash and ``dropped``, the positions from 0 of the lines to drop, of every text that loses any."""
    line = F.posexplode(_keys(F.col("text"))).alias("position", "key")
    lines = stored(
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), line)
        .where(F.length("key") >= min_characters)
        .select("doc_id", "text_hash", "position", _hash(F.col("key")).alias("line"))
    )
    common = lines.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
    return (
        lines.join(common.where(F.col("documents") >= min_documents), "line")
        .where("doc_id != keeper")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )


def remove_common_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id, n_lines (before dropping), n_dropped and ``kept_text`` of every row of ``docs``.

    A null or empty text is one empty line.  Rows that share a doc_id count as one document
    and are each kept.  Rows without a doc_id keep all their lines and count for none.
    Other columns of ``docs`` are ignored.
    """
    dropped = dropped_lines(docs, min_characters, min_documents)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .join(dropped, ["doc_id", "text_hash"], "left")
        .select("doc_id", "text", "dropped", lines.alias("lines"))
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("kept_text"),
        )
    )
