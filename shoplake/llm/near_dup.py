"""Near-duplicate documents by ProbMinHash sketches, banding and exact verification.

A document is its set of five-word shingles.  Every shingle is the source of random
arrivals whose rate is its weight; an arrival picks a register, and a register keeps the
shingle that arrived first.  The chance that two documents keep the same shingle is their
probability Jaccard similarity.  A shingle stops sending once its next arrival comes after
all registers are filled.  Each document has a sketch in which all shingles weigh the same,
so that similar sets meet however often their passages repeat.  Where shingles do repeat,
it has another one, weighted by how often each stands there.

Documents with equal registers in some band meet in a bucket.  A bucket is not paired
out.  Each member first draws two others in each band and is compared with them, which
joins most classes.  Buckets that still span several classes are then
searched in full: of two similar sets, the rarest shingles of one are among the rarest of
the other, so only documents that share such a shingle are compared.  No link between two
classes is lost, however large the bucket.  A pair is linked if the Jaccard similarity of
the shingle sets, computed exactly, reaches the threshold; linked documents form a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplake.llm import text as texts
from shoplake.llm.components import components
from shoplake.llm.store import stored

SHINGLE = 5
SIMILARITY = 0.8

#: Two documents whose shingle sets have similarity 0.8 share no band with a probability of 6e-5.
BANDS = 32
BAND_ROWS = 6
REGISTERS = BANDS * BAND_ROWS


def shingles(w: texts.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle; a text of fewer words is one shingle."""
    starts, text = texts.window_starts(w.first, SHINGLE)
    found = texts.window_hashes(hashes, SHINGLE)[starts]
    count = np.diff(w.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        text = np.concatenate((text, short))
        found = np.concatenate((found, texts.text_hashes(hashes, w.first)[short]))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    if not len(text):
        return text, found, text
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1])))
    return text[new], found[new], np.diff(np.append(new, len(text)))


def sketches(text: np.ndarray, found: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """The shingle that arrived first in each of the REGISTERS of each text; 0 for texts without shingles."""
    time = np.full(rows * REGISTERS, np.inf)
    kept = np.zeros(rows * REGISTERS, np.uint64)
    at, arrival = np.zeros(len(text)), 0
    while len(text):
        arrival += 1
        draw = texts.mix(found + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        at -= np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        cell = text * REGISTERS + (texts.mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(time, cell, at)
        first = at == time[cell]
        kept[cell[first]] = found[first]
        going = at < time.reshape(rows, REGISTERS).max(axis=1)[text]
        text, found, weight, at = text[going], found[going], weight[going], at[going]
    return kept.reshape(rows, REGISTERS)


def band_hashes(kept: np.ndarray) -> np.ndarray:
    """One hash for each band of each sketch."""
    band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(kept), 1))
    for k in range(BAND_ROWS):
        band = texts.mix(band + kept[:, k::BAND_ROWS])
    return band


def document_bands(text: np.ndarray, found: np.ndarray, count: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bands of both sketches of each text, and which of them count: without repeats, both sketches are the same."""
    bands = np.zeros((rows, 2 * BANDS), np.uint64)
    use = np.zeros((rows, 2 * BANDS), bool)
    bands[:, :BANDS] = band_hashes(sketches(text, found, np.ones(len(text)), rows))
    use[text, :BANDS] = True
    repeats = np.unique(text[count > 1])
    own = np.isin(text, repeats)
    weighted = sketches(np.searchsorted(repeats, text[own]), found[own], count[own], len(repeats))
    bands[repeats, BANDS:] = band_hashes(weighted)
    use[repeats, BANDS:] = bands[repeats, BANDS:] != bands[repeats, :BANDS]
    return bands, use


def _sketch_rows(batches):
    for batch in batches:
        for part in texts.slices(batch, "text"):
            w = texts.words(part.column("text"))
            hashes = [texts.span_hashes(w.data, w.starts, w.ends, family) for family in (0, 1)]
            whole = [texts.text_hashes(h, w.first, family).view(np.int64) for family, h in enumerate(hashes)]
            band, use = document_bands(*shingles(w, hashes[0]), part.num_rows)
            offsets = np.concatenate(([0], np.cumsum(use.sum(axis=1))))
            bands = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(band[use].view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, whole), bands], ["doc_id", "w1", "w2", "bands"])


def _shingle_rows(batches):
    for batch in batches:
        for part in texts.slices(batch, "text"):
            w = texts.words(part.column("text"))
            text, found, _ = shingles(w, texts.span_hashes(w.data, w.starts, w.ends))
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])


def candidate_pairs(distinct: DataFrame) -> DataFrame:
    """Pairs a < b of ``distinct`` (doc_id, bands) to compare first, with the number of bands in which they were drawn.

    In each bucket, members are ordered by a random value of their own for that band, and
    each is paired with the first and the last.  Both are found by partial aggregation and
    joined back, so a bucket of any size is spread over tasks.
    """
    rows = distinct.select("doc_id", F.explode("bands").alias("band"))
    draw = F.struct(F.xxhash64("doc_id", "band"), "doc_id")
    ends = rows.groupBy("band").agg(F.min(draw)["doc_id"].alias("low"), F.max(draw)["doc_id"].alias("high")).where("low != high")
    return (
        rows.join(ends, "band")
        .select("doc_id", F.explode(F.array("low", "high")).alias("other"))
        .where("doc_id != other")
        .groupBy(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .agg(F.count("*").alias("bands"))
    )


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose shingle sets have at least this Jaccard similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.select("a", "b").join(left, "a").join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
        .where(F.col("common") >= threshold * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def undecided(distinct: DataFrame, classes: DataFrame) -> DataFrame:
    """doc_id and class_id of the documents in buckets that span several classes."""
    named = distinct.join(classes, F.col("doc_id") == F.col("node"), "left")
    rows = named.select("doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.explode("bands").alias("band"))
    spanning = rows.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    return rows.join(spanning, "band", "left_semi").select("doc_id", "class_id").distinct()


def pairs_across_classes(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs a < b of ``members`` (doc_id, class_id) of different classes that can reach the similarity.

    Two sets that do have at least threshold * n shingles in common, for the size n of
    either.  So, with shingles in one order for all sets, the first n - threshold * n + 1
    of both share one.  Rare shingles come first, which keeps passages that many documents
    share out of the search.  At that first common shingle, what is left of either set must
    still hold all they have in common; members of a large group that differ too much fail
    there, before they are paired.
    """
    rows = stored(members.join(sets, "doc_id").select("doc_id", "class_id", F.explode("shingles").alias("shingle")))
    ranked = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
    sorted_sets = ranked.groupBy("doc_id", "class_id").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("all"))
    n = F.size("all")
    # The small term keeps rounding from shortening a list.
    first = F.slice("all", 1, n - F.ceil(threshold * n - 1e-9).cast("int") + 1)
    heads = stored(
        sorted_sets.select("doc_id", "class_id", n.alias("n"), F.posexplode(first).alias("place", "x"))
        .where("x.uses > 1")
        .select("doc_id", "class_id", "n", (F.col("n") - F.col("place")).alias("left"), "x.shingle")
    )
    # Members of a shingle's largest class are only met by those of its other classes, never by each other.
    by_class = heads.groupBy("shingle", "class_id").agg(F.count("*").alias("members"))
    largest = by_class.groupBy("shingle").agg(F.max(F.struct("members", "class_id"))["class_id"].alias("largest"), F.count("*").alias("classes"))
    outside = heads.join(largest.where("classes > 1"), "shingle").where("class_id != largest")
    # At the first shingle that two sets share, all others they share are still to come in both.
    near = F.least("left", "other_left") >= threshold / (1 + threshold) * (F.col("n") + F.col("other_n")) - 1e-9
    others = heads.select(
        "shingle", F.col("doc_id").alias("other"), F.col("class_id").alias("other_class"), F.col("n").alias("other_n"), F.col("left").alias("other_left")
    )
    return (
        outside.join(others, "shingle").where((F.col("class_id") != F.col("other_class")) & near)
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every row of ``docs``; class_id is the least doc_id of the class.

    Texts of equal words are copies, whatever stands between the words; so all null, empty
    and blank texts form one class.  Rows without a doc_id take part in no class and have
    class_id null.  Repeated rows get the same class.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(docs.mapInArrow(_sketch_rows, "doc_id long, w1 long, w2 long, bands array<long>"))
    distinct = stored(
        rows.where("doc_id is not null").groupBy("w1", "w2").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    )
    pairs = stored(candidate_pairs(distinct))
    # The ids grow with the corpus, so they are merged with the texts and never broadcast, whatever their number.
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    sets = stored(docs.join(named, "doc_id", "left_semi").mapInArrow(_shingle_rows, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))
    # Each document is first compared with the partner it met most often; that joins most classes.
    best = F.max(F.struct("bands", -F.col("other")))
    both = pairs.select(F.col("a").alias("doc_id"), F.col("b").alias("other"), "bands").union(pairs.select("b", "a", "bands"))
    first = both.groupBy("doc_id").agg(best.alias("x")).select("doc_id", (-F.col("x").getField("col2")).alias("other"))
    first = first.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    classes = components(similar(first, sets, threshold))
    # The other drawn pairs matter only where they can join two classes.
    of = lambda end: classes.select(F.col("node").alias(end), F.col("component").alias(f"{end}_class"))
    apart = (
        pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
        .where("coalesce(a_class, a) != coalesce(b_class, b)")
        .join(first, ["a", "b"], "left_anti")
    )
    classes = components(classes.union(similar(apart, sets, threshold)).toDF("a", "b"))
    rest = pairs_across_classes(stored(undecided(distinct, classes)), sets, threshold)
    classes = components(classes.union(similar(rest, sets, threshold)).toDF("a", "b"))
    named = distinct.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "w1", "w2", F.coalesce("component", "doc_id").alias("class_id")
    )
    return rows.select("doc_id", "w1", "w2").join(named, ["w1", "w2"], "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id")
    )
