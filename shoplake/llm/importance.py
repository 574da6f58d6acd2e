"""Resampling of documents towards a target text, by importance weights of hashed word n-grams.

Word n-grams fall into a fixed number of buckets.  A bucket's gain is the logarithm of how
much more frequent it is in the target than in the corpus, and a document's weight is the
sum of its gains.  Gumbel noise, drawn from the document's id, is added to the weight;
the highest sums are then a sample without replacement in proportion to the weights.

Buckets come from CRC-32 checksums, which are linear: the checksum of a span is the XOR of
one value for each byte, known from the byte and its distance to the end, and of one for the
span's length.  All n-grams of a batch are hashed at once that way.
"""

from __future__ import annotations

import math
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.llm import text as texts
from shoplake.llm.store import stored

BUCKETS = 10_000

#: N-grams have from 1 to this many words.
LONGEST = 1

#: Documents of fewer words are never drawn.
MIN_WORDS = 20

#: Percentage of the documents long enough that is drawn.
SHARE = 10

SEED = 2024

#: Rows that one task ranks at a time.
RANK_ROWS = 2_000_000

#: Spans are hashed in blocks of so many bytes.
BLOCK = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: All of ASCII but letters and digits.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@cache
def _positions() -> np.ndarray:
    """What a byte adds to a checksum, by its distance from the end (row) and its value (column)."""
    table = np.zeros((BLOCK + 1, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([value])) ^ zlib.crc32(b"\0") for value in range(256)]
    for distance in range(1, BLOCK + 1):
        before = table[distance - 1]
        table[distance] = (before >> np.uint32(8)) ^ table[0][before & np.uint32(255)]
    return table


@cache
def _moves(level: int) -> np.ndarray:
    """What each byte of a block's value adds once BLOCK * 2**level more bytes follow; a row for each of the four."""
    if level:
        return _moved(_moves(level - 1), level - 1)
    values = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for _ in range(BLOCK):
        values = (values >> np.uint32(8)) ^ _positions()[0][values & np.uint32(255)]
    return values


def _moved(value: np.ndarray, level: int) -> np.ndarray:
    table = _moves(level)
    parts = [table[k][(value >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def span_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 checksum of each span of ``data``; no span may be empty.

    Spans longer than BLOCK are cut into blocks from their end, whose values are then folded
    in pairs, so a span of any length takes a logarithmic number of steps.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    blocks = (sizes + BLOCK - 1) // BLOCK
    span = np.repeat(np.arange(len(starts)), blocks)
    # Blocks of a span stand in order of the text; ``place`` counts them from its end.
    place = np.repeat(np.cumsum(blocks), blocks) - np.arange(len(span)) - 1
    high = ends[span] - place * BLOCK
    low = np.maximum(high - BLOCK, starts[span])
    first = np.cumsum(high - low) - (high - low)
    at = np.arange(first[-1] + high[-1] - low[-1]) + np.repeat(low - first, high - low)
    value = np.bitwise_xor.reduceat(_positions()[np.repeat(high, high - low) - at - 1, data[at]], first)
    level = 0
    while len(value) > len(starts):
        value = np.where(place % 2 == 1, _moved(value, level), value)
        place, level = place // 2, level + 1
        new = np.flatnonzero(np.append(True, (span[1:] != span[:-1]) | (place[1:] != place[:-1])))
        value, span, place = np.bitwise_xor.reduceat(value, new), span[new], place[new]
    lengths, which = np.unique(sizes, return_inverse=True)
    return value ^ np.array([zlib.crc32(bytes(n)) for n in lengths.tolist()], np.uint32)[which]


def features(column: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every n-gram of a column, and the number of words of each text."""
    w = texts.words(column, _BETWEEN)
    sizes = w.ends - w.starts
    # The words again, in lower case and with one space after each, as they stand in n-grams.
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    ends = starts + sizes
    data = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    before = np.cumsum(sizes) - sizes
    letter = np.arange(int(sizes.sum()))
    data[letter + np.repeat(starts - before, sizes)] = _LOWER[w.data[letter + np.repeat(w.starts - before, sizes)]]
    owners, found = [], []
    for size in range(1, longest + 1):
        first, owner = texts.window_starts(w.first, size)
        owners.append(owner)
        found.append(span_crc32(data, starts[first], ends[first + size - 1]) % np.uint32(buckets))
    return np.concatenate(owners), np.concatenate(found), np.diff(w.first)


def bucket_counts(table: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many n-grams of all texts of ``table`` fall into each bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in texts.slices(batch, "text"):
                total += np.bincount(features(part.column("text"), buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = table.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    # One row for each bucket at most, whatever the size of the table.
    found, counts = sums.toArrow(), np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    buckets, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((target + 1.0) * (in_corpus + buckets)) / ((corpus + 1.0) * (in_target + buckets))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of standard Gumbel noise that depends on the id and the seed alone."""
    digits = F.left(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), F.lit(8))
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                owner, bucket, n_words = features(part.column("text"), len(shared.value), longest)
                weight = np.bincount(owner, shared.value[bucket], part.num_rows).astype(np.int64)
                n_features = np.bincount(owner, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, order: list[Column], count: int) -> DataFrame:
    """``rows`` with ``number``, their place from 1 in this order among all ``count`` rows.

    Rows are dealt into ranges, which are numbered side by side.  The ranges are written
    first: dealt again after a loss, they could differ.
    """
    placed = stored(rows.repartitionByRange(1 + count // RANK_ROWS, *order).withColumn("part", F.spark_partition_id()))
    # One row for each range, so one task can add them up.
    sizes = placed.groupBy("part").agg(F.count("*").alias("rows"))
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return placed.join(F.broadcast(before), "part").withColumn("number", within + F.col("before")).drop("part", "before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: int = SHARE,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    longest: int = LONGEST,
    seed: int = SEED,
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every row of ``docs``; rank is null where it is not drawn.

    Of the documents with at least ``min_words`` words, ``share`` percent (rounded down) are
    drawn, by highest score and then by least doc_id.  Null and empty texts have weight 0.
    Rows without a doc_id have no score and are never drawn.  Repeated rows are drawn one by
    one, each with a rank of its own.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = stored(weighted(docs, gain, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    long_enough = F.coalesce((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull(), F.lit(False))
    count, able = scored.agg(F.count("*"), F.count_if(long_enough)).first()
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc()]
    rank = F.when(F.col("number") <= share * able // 100, F.col("number").cast("long"))
    return numbered(scored, order, count).withColumn("rank", rank).drop("number")
