"""Shards of near equal bytes by histogram sort.

Documents are ordered by a key, and the order is cut where the exact number of bytes
below the cut meets a shard's share.  The cuts are found without sorting anything:
each round counts, in all partitions at once, the bytes and rows below a few probe keys
per cut, and narrows every cut to the two probes around its target.  Once all cuts are
within tolerance, the rows are exchanged once.

The key is the text's checksum and then the low bits of the doc_id, so equal texts lie side by side and
part only where a cut falls within them.  A group of copies that holds a third of all
rows is thus spread over as many shards as its bytes need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.llm.store import stored

PROBES = 15

#: Allowed distance of a cut from its target, as a share of one shard's bytes.
TOLERANCE = 0.0005

#: Rows numbered together; a shard is numbered in as many parts as it needs.
PART_ROWS = 1_000_000


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, plus 1 for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def histogram(keys: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact bytes and rows with a key below each of the sorted ``probes``."""
    edges = np.array(probes, np.int64)

    def run(batches):
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            slot = np.searchsorted(edges, batch.column("key").to_numpy(), side="right")
            np.add.at(size, slot, batch.column("size").to_numpy())
            np.add.at(rows, slot, 1)
        met = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(size[met]), pa.array(rows[met])], ["slot", "size", "rows"])

    parts = keys.mapInArrow(run, "slot long, size long, rows long").groupBy("slot").agg(F.sum("size"), F.sum("rows"))
    size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    for slot, a, b in parts.collect():
        size[slot], rows[slot] = a, b
    return list(zip(np.cumsum(size)[:-1].tolist(), np.cumsum(rows)[:-1].tolist()))


def find_cuts(keys: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """``parts - 1`` cuts that split ``keys`` (key, size) into parts of near equal size, with the rows below each.

    A row belongs before a cut if its key is smaller.  A cut ends on a whole row, so a
    single row larger than the tolerance can move it by its own size at most.
    """
    low, high, total, rows = keys.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).first()
    if not rows:
        return [(0, 0)] * (parts - 1)
    total = int(total)
    targets = [total * i // parts for i in range(1, parts)]
    return cuts_at(keys, targets, tolerance * total / parts, (low, high, total, rows))


def cuts_at(keys: DataFrame, targets: list[int], allowed: float, bounds: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """A cut for each target size, at most ``allowed`` away where keys permit; ``bounds`` are least and largest key, size and rows."""
    low, high, total, rows = bounds
    targets = np.array(targets, np.int64)
    # All probes so far in order, with the size and rows below each.
    known = np.array([(low, 0, 0), (high + 1, total, rows)], np.int64)
    while True:
        # Each target lies between two neighbouring probes.
        above = np.clip(np.searchsorted(known[:, 1], targets, side="right"), 1, len(known) - 1)
        a, b = known[above - 1], known[above]
        off = np.abs(np.stack((a[:, 1], b[:, 1])) - targets)
        best = np.where((off[1] < off[0])[:, None], b, a)
        open_ = (b[:, 0] - a[:, 0] > 1) & (b[:, 2] - a[:, 2] > 1) & (off.min(axis=0) > allowed)
        if not open_.any():
            return [(int(key), int(below)) for key, _, below in best]
        start, width = a[open_, :1], (b - a)[open_, :1]
        # Divided before it is multiplied, as keys can take up all 63 bits.
        step = np.arange(1, PROBES + 1)
        probes = np.unique(start + width // (PROBES + 1) * step + width % (PROBES + 1) * step // (PROBES + 1))
        probes = probes[~np.isin(probes, known[:, 0])]
        found = np.column_stack((probes, np.array(histogram(keys, probes.tolist()), np.int64)))
        known = np.concatenate((known, found))
        known = known[np.argsort(known[:, 0])]


def numbered_parts(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int, int]]:
    """Shard, rows before it and least key of each part that is numbered on its own, in order.

    Shards are cut by bytes, and the parts within a shard by rows.
    """
    low, high, rows = keys.agg(F.min("key"), F.max("key"), F.count("*")).first()
    starts = [(low or 0, 0), *find_cuts(keys, shards, tolerance)]
    ends = [below for _, below in starts[1:]] + [rows]
    inner = []
    for shard, ((_, below), end) in enumerate(zip(starts, ends)):
        count = 1 + (end - below) // PART_ROWS
        inner += [(shard, below + (end - below) * i // count) for i in range(1, count)]
    found = [(shard, below, key) for shard, (key, below) in enumerate(starts)]
    if inner:
        cuts = cuts_at(keys.select("key", F.lit(1).cast("long").alias("size")), [at for _, at in inner], PART_ROWS / 100, (low, high, rows, rows))
        # Where many rows have one key, cuts can fall together or on a shard's border.
        found += {(shard, below, key) for (shard, _), (key, below) in zip(inner, cuts) if starts[shard][1] < below < ends[shard]}
    return sorted(found)


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = TOLERANCE) -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards hold near equal bytes; slots number the rows of a shard from 0 without gaps.
    Null and empty texts have size 1.  Repeated rows, and rows
    without a doc_id, get slots of their own, in no set order.  Columns of ``docs`` that
    have one of the four names are replaced.
    """
    sized = docs.withColumns({"size": text_size(F.col("text")), "text_crc32": text_crc32(F.col("text"))})
    sized = sized.withColumn("shard_key", F.expr("(text_crc32 << 30) + coalesce(doc_id & 1073741823, 0)"))
    keys = stored(sized.select(F.col("shard_key").alias("key"), "size"))
    parts = numbered_parts(keys, shards, tolerance)
    # Rows before each part, counted from the start of its shard.
    first = {}
    offsets = np.array([below - first.setdefault(shard, below) for shard, below, _ in parts])
    shard_of, _, starts = np.array(parts, np.int64).T

    @F.pandas_udf("part int, shard int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(starts[1:], key.to_numpy(), side="right")
        return pd.DataFrame({"part": part, "shard": shard_of[part], "before": offsets[part]})

    number = F.row_number().over(Window.partitionBy("shard_place.part").orderBy("shard_key", "doc_id")) - 1
    return (
        sized.withColumn("shard_place", place("shard_key"))
        .withColumns({"shard": F.col("shard_place.shard"), "slot": number + F.col("shard_place.before")})
        .drop("shard_place", "shard_key")
    )
