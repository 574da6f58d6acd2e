"""Removal of passages that repeat an earlier document, found through difference-cover anchors.

Two equal windows of WINDOW words rarely start at the same word number in their
documents.  Among any PERIOD consecutive offsets, however, one lies at a COVER position
modulo PERIOD in both documents at once, because every difference modulo PERIOD is one
of two COVER members.  So it is enough to hash short anchors at COVER positions (three
of seven words) and to compare them across documents.  Only windows around an anchor
that another document has too are then extended to their full length and compared by a
128-bit fingerprint.

Both comparisons first settle what a task can see within its own texts and send one row
for each passage from there, so a passage that stands in a third of all documents does
not pile up in one task.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplake.llm import text as texts
from shoplake.llm.store import stored

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

#: Text bytes compared within a task before rows are sent; the more, the fewer rows for common passages.
TOGETHER_BYTES = 4 << 20

_COVERED = np.isin(np.arange(PERIOD), COVER)
_LOW = (1 << 32) - 1


def _anchors(w: texts.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word number in its text, and text of every anchor in texts that hold a whole window."""
    starts, text = texts.window_starts(w.first, ANCHOR)
    place = starts - w.first[text]
    keep = _COVERED[place % PERIOD] & (np.diff(w.first)[text] >= WINDOW)
    return texts.window_hashes(hashes, ANCHOR)[starts[keep]], place[keep], text[keep]


def _groups(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys, where each group of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _spread(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Keys of their own for rows that are already settled, so that they go to all tasks alike."""
    return texts.mix(keys ^ texts.mix(docs.astype(np.uint64)))


def _anchor_rows(batches):
    """A row for each anchor of a document: key, doc_id, and its first place with whether it is known to be shared."""
    for batch in batches:
        for part in texts.slices(batch, "text", TOGETHER_BYTES):
            w = texts.words(part.column("text"))
            keys, place, text = _anchors(w, texts.span_hashes(w.data, w.starts, w.ends))
            docs = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
            order = np.lexsort((place, docs, keys))
            keys, docs, place = keys[order], docs[order], place[order]
            if not len(keys):
                continue
            own = _groups(keys, docs)
            keys, docs, place = keys[own], docs[own], place[own]
            groups = _groups(keys)
            sizes = np.diff(np.append(groups, len(keys)))
            shared = np.repeat(sizes > 1, sizes)
            later = np.ones(len(keys), bool)
            later[groups] = False
            keys = np.where(later, _spread(keys, docs), keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(docs), pa.array(place * 2 + shared)], ["k", "doc_id", "at"]
            )


def _window_rows(batches):
    """Windows around shared anchors: one row to be compared, or one row for each stretch that is settled here."""
    for batch in batches:
        for part in texts.slices(batch, "text", TOGETHER_BYTES):
            w = texts.words(part.column("text"))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            hashes = texts.span_hashes(w.data, w.starts, w.ends)
            keys, place, text = _anchors(w, hashes)
            shared = part.column("anchors")
            owner = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
            first = w.first[owner] + shared.flatten().to_numpy()
            # Repeated rows of one doc_id may have other texts; their anchors end where the text ends.
            fits = first + ANCHOR <= w.first[owner + 1]
            at = np.full(len(hashes) + 1, -1)
            at[w.first[text] + place] = np.arange(len(keys))
            rows = at[first[fits]]
            own = _spread(keys, text)
            marked = np.isin(own, own[rows[rows >= 0]])
            count = np.zeros(len(hashes) + PERIOD + 1, np.int64)
            count[(w.first[text] + place)[marked] + 1] = 1
            count = np.cumsum(count)
            starts, text = texts.window_starts(w.first, WINDOW)
            near = count[starts + PERIOD] > count[starts]
            starts, text = starts[near], text[near]
            if not len(starts):
                continue
            first_key = texts.window_hashes(hashes, WINDOW)[starts]
            second_key = texts.window_hashes(texts.span_hashes(w.data, w.starts, w.ends, 1), WINDOW, 1)[starts]
            place, docs = starts - w.first[text], ids[text]
            order = np.lexsort((docs, second_key, first_key))
            groups = _groups(first_key[order], second_key[order])
            least = np.empty(len(order), docs.dtype)
            least[order] = np.repeat(docs[order][groups], np.diff(np.append(groups, len(order))))
            open_ = docs == least
            yield _rows(first_key[open_], second_key[open_], docs[open_], place[open_] << 32)
            done = ~open_
            docs, place, text = docs[done], place[done], text[done]
            if len(docs):
                begin = np.flatnonzero(np.append(True, (place[1:] != place[:-1] + 1) | (text[1:] != text[:-1])))
                length = np.diff(np.append(begin, len(docs)))
                docs, place = docs[begin], place[begin]
                key = _spread(place.astype(np.uint64), docs)
                yield _rows(key, texts.mix(key), docs, place << 32 | length)


def _rows(first_key, second_key, docs, at) -> pa.RecordBatch:
    columns = [first_key.view(np.int64), second_key.view(np.int64), docs, at]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["k", "k2", "doc_id", "at"])


def _kept_rows(batches):
    for batch in batches:
        for part in texts.slices(batch, "text"):
            out = []
            stretches = part.column("stretches").to_pylist()
            for text, found in zip(part.column("text").to_pylist(), stretches):
                words = text.encode().split() if text else []
                total = len(words)
                if found:
                    change = np.zeros(total + 1, np.int64)
                    for x in found:
                        start, length = x >> 32, max(x & _LOW, 1)
                        change[min(start, total)] += 1
                        change[min(start + length - 1 + WINDOW, total)] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((total, total - len(words), b" ".join(words)))
            total, removed, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word goes if a window of WINDOW words over it also starts in a document with a
    smaller doc_id; windows are judged on the texts as given.  The words that stay are
    joined by single spaces.  Null and empty texts, and texts shorter than a window, lose
    nothing.  Rows without a doc_id lose nothing and take nothing from others.  Repeated
    rows of one doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with_id = docs.where("doc_id is not null and text is not null")
    same = Window.partitionBy("k")
    anchors = (
        with_id.mapInArrow(_anchor_rows, "k long, doc_id long, at long")
        .select("doc_id", "at", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most"))
        .where("at % 2 = 1 or least < most")
        .groupBy("doc_id")
        .agg(F.collect_list(F.expr("cast(at div 2 as int)")).alias("anchors"))
    )
    same = Window.partitionBy("k", "k2")
    stretches = (
        with_id.join(stored(anchors), "doc_id")
        .mapInArrow(_window_rows, "k long, k2 long, doc_id long, at long")
        .select("doc_id", "at", F.min("doc_id").over(same).alias("least"))
        .where(f"(at & {_LOW}) > 0 or least < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("stretches"))
    )
    return docs.join(stored(stretches), "doc_id", "left").mapInArrow(
        _kept_rows, "doc_id long, n_words long, n_removed long, kept_text string"
    )
