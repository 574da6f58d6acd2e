"""Document quality by logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Texts are split into runs of letters and digits and runs of other marks.  Single runs
and pairs of neighbours are hashed into a fixed number of weights; a run that repeats
its neighbour counts as a repeat, whatever the word.  A score is the logistic function of
one sparse dot product.  FTRL keeps a learning rate of its own for every weight and sets
weights of rare n-grams to zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructType

from shoplake.llm import text as texts

WEIGHTS = 1 << 18

#: Labelled documents used for training; of more, this many are drawn by a hash of their ids.
MAX_TRAINING_ROWS = 20_000

#: The training rows are learnt in so many groups side by side, whose weights are averaged.
GROUPS = 6
EPOCHS = 4
ALPHA, BETA, L1, L2 = 3.0, 1.0, 0.02, 0.1

#: Documents that score at least this are accepted.
ACCEPT = 0.3

_MARK, _WORD = 1, 2
_KIND = np.full(256, _MARK, np.uint8)
_KIND[texts.SPACE] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = _WORD

_REPEAT = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x14057B7EF767814F)


class Features(NamedTuple):
    """Sparse rows: ``text`` is sorted, values of one text have length 1."""

    text: np.ndarray
    index: np.ndarray
    value: np.ndarray


def features(column: pa.Array) -> Features:
    """Hashed n-grams of every whole text; one that has no words has the constant feature alone."""
    data, offsets = texts.raw(column)
    rows = len(offsets) - 1
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    solid = kind[starts] != 0
    starts, ends = starts[solid], ends[solid]
    one = texts.span_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    pair = np.where(one[1:] == one[:-1], _REPEAT, texts.mix(one[1:] ^ texts.mix(one[:-1] + _PAIR)))
    inner = owner[1:] == owner[:-1]
    text = np.concatenate((owner, owner[1:][inner], np.arange(rows)))
    index = np.concatenate((one % np.uint64(WEIGHTS - 1) + np.uint64(1), pair[inner] % np.uint64(WEIGHTS - 1) + np.uint64(1), np.zeros(rows, np.uint64)))
    cell, count = np.unique(text * WEIGHTS + index.astype(np.int64), return_counts=True)
    text, index = cell // WEIGHTS, cell % WEIGHTS
    value = np.sqrt(count)
    length = np.sqrt(np.bincount(text, value * value, rows))
    return Features(text, index, value / length[text])


def _chances(found: Features, weights: np.ndarray, rows: int) -> np.ndarray:
    total = np.bincount(found.text, found.value * weights[found.index], rows)
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after EPOCHS passes of FTRL-Proximal over (index, value, label) rows."""
    z, n, weights = np.zeros(WEIGHTS), np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for _ in range(EPOCHS):
        for index, value, label in rows:
            w = weights[index]
            chance = 1 / (1 + np.exp(-np.clip(value @ w, -35, 35)))
            slope = (chance - label) * value
            seen = n[index]
            more = seen + slope * slope
            total = z[index] + slope - (np.sqrt(more) - np.sqrt(seen)) / ALPHA * w
            z[index], n[index] = total, more
            active = np.abs(total) > L1
            weights[index] = np.where(active, -(total - np.sign(total) * L1) / ((BETA + np.sqrt(more)) / ALPHA + L2), 0)
    return weights


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    About ``max_rows`` labelled documents are used at most.  Labels that are null or of no
    document are left out; without any labels all weights are 0 and every score is 0.5.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    share = min(1.0, max_rows / max(labels.count(), 1))
    # The sample is bounded by max_rows, whatever the number of labels.
    drawn = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))

    def learn(batches: Iterator[pa.RecordBatch]):
        rows = []
        for batch in batches:
            for part in texts.slices(batch, "text"):
                found = features(part.column("text"))
                edges = np.searchsorted(found.text, np.arange(part.num_rows + 1))
                for label, a, b in zip(part.column("label").to_pylist(), edges, edges[1:]):
                    rows.append((found.index[a:b].astype(np.int32), found.value[a:b].astype(np.float32), label))
        if rows:
            rows = [rows[i] for i in np.random.default_rng(7).permutation(len(rows))]
            weights = train(rows)
            used = np.flatnonzero(weights)
            # The last row counts the group.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, WEIGHTS)), pa.array(np.append(weights[used], 1.0))], ["place", "weight"]
            )

    groups = (
        docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", "label")
        .repartition(GROUPS, F.xxhash64("doc_id")).sortWithinPartitions("doc_id")
        .mapInArrow(learn, "place long, weight double")
    )
    # However many groups there are, one sum for each weight reaches the Spark driver.
    total = groups.groupBy("place").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(WEIGHTS + 1)
    weights[total.column("place").to_numpy()] = total.column("weight").to_numpy()
    return (weights[:-1] / max(weights[-1], 1)).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """All rows and columns of ``docs`` with ``score``, from 0 to 1; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                chance = _chances(features(part.column("text")), shared.value, part.num_rows)
                yield part.append_column("score", pa.array(chance))

    kept = docs.drop("score")
    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("score", DoubleType()))
