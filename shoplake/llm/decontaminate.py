"""Passages of a benchmark inside documents, up to a few edits, by q-gram counting and banded alignment.

An occurrence of an item of m bytes with at most k edits keeps at least
m - GRAM + 1 - k * GRAM of the item's q-grams, and they all lie on k + 1 neighbouring
diagonals (place in the text less place in the item).  Diagonals are therefore counted in
bands of 2(k + 1) that overlap by half, so that one band sees the whole occurrence.  Only
bands that reach the bound are aligned, within that band.  Letter case makes no difference.

Items too short for q-grams are found only whole and unchanged, between word borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shoplake.llm import text as texts

#: Bytes of a q-gram; eight of them are one 64-bit number, so q-grams are compared exactly.
GRAM = 8

#: Edits allowed per byte of an item.
EDIT_RATE = 0.08

#: Shorter items must stand in a text unchanged, as words of their own; with edits allowed, texts hold them by chance.
MIN_BYTES = 32

#: Item bytes searched at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 4 << 20

_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def folded(column: pa.Array) -> pa.Array:
    """Texts without letter case.  Each character becomes one character, so places in characters stay the same."""
    return pc.utf8_lower(pc.utf8_upper(column))


def grams(data: np.ndarray) -> np.ndarray:
    """The GRAM bytes from each place of ``data`` as one number."""
    count = max(len(data) - GRAM + 1, 0)
    out = np.empty(count, np.uint64)
    for shift in range(min(GRAM, count)):
        part = data[shift : shift + (len(data) - shift) // GRAM * GRAM]
        out[shift::GRAM] = np.frombuffer(part.tobytes(), "<u8")
    return out


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * _SPREAD) >> np.uint64(64 - _BITS)


def align(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best occurrence of ``item`` in ``text``, or None if it takes over ``most`` edits.

    ``text`` begins at the band's first diagonal and is one band longer than the item, so
    cell (i, j) stands for the item's first i bytes ending at text byte i + j.
    """
    width = len(text) - len(item) + 1
    if width < 1:
        return None
    far = len(item) + len(text)
    steps = np.arange(width)
    cost, origin = np.zeros(width, np.int64), steps.copy()
    for i, byte in enumerate(item):
        # Diagonal: match or change; up-right: the item's byte is missing in the text.
        change = cost + (text[i : i + width] != byte)
        skip = np.append(cost[1:] + 1, far)
        skipped = skip < change
        cost, source = np.where(skipped, skip, change), np.where(skipped, np.append(origin[1:], 0), origin)
        # To the right: bytes of the text that the item lacks.
        level = (cost - steps) * width * 2 + width - 1 - steps
        best = np.minimum.accumulate(level)
        at = width - 1 - best % (width * 2)
        cost, origin = cost[at] + steps - at, source[at]
        if cost.min() > most:
            return None
    end = int(np.argmin(cost))
    return int(origin[end]), len(item) + end, int(cost[end])


class Items:
    """The q-grams of a block of benchmark items, for lookup from texts."""

    def __init__(self, ids: list[int], items: list[bytes]):
        self.ids, self.items = ids, [np.frombuffer(x, np.uint8) for x in items]
        size = np.array([len(x) for x in items], np.int64)
        # No more edits than leave one q-gram to count on.
        self.edits = np.minimum((size * EDIT_RATE).astype(np.int64), (size - GRAM) // GRAM)
        self.least = size - GRAM + 1 - self.edits * GRAM
        codes = [grams(x) for x in self.items]
        owner = np.repeat(np.arange(len(codes)), [len(x) for x in codes])
        place = np.concatenate([np.arange(len(x)) for x in codes])
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner, self.place = codes[order], owner[order], place[order]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[_slot(codes)] = True

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of every occurrence in the texts of a slice; bytes from the text's start."""
        codes = grams(data)
        at = np.flatnonzero(self.seen[_slot(codes)])
        low = np.searchsorted(self.codes, codes[at], side="left")
        count = np.searchsorted(self.codes, codes[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        at = np.repeat(at, count)
        item, place = self.owner[entry], self.place[entry]
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + GRAM <= offsets[text + 1]
        text, item, place, at = text[inside], item[inside], place[inside], at[inside]
        half = self.edits[item] + 1
        # Diagonals start below 0; lifted, those of one text and item stay apart from the next.
        lift = offsets[-1] + max(map(len, self.items)) + 1
        band = (at - offsets[text] - place) // half
        found = {}
        group = (text * len(self.items) + item) * 2 * lift + lift
        for shift in (0, 1):
            keys = group + (band + shift) // 2
            full, count = np.unique(keys, return_counts=True)
            full = full[count >= self.least[full // (2 * lift) % len(self.items)]]
            rows = np.flatnonzero(np.isin(keys, full))
            # A q-gram of the item counts once, however often the band has it.
            pairs = np.unique(np.stack((keys[rows], place[rows]), 1), axis=0)[:, 0]
            full, count = np.unique(pairs, return_counts=True)
            for key, hits in zip(full.tolist(), count.tolist()):
                owner, diagonal = divmod(key, int(2 * lift))
                if hits >= self.least[owner % len(self.items)]:
                    first = (diagonal - int(lift)) * 2 - shift
                    self._check(data, offsets, owner // len(self.items), owner % len(self.items), first, found)
        return [(*key, *value) for key, value in sorted(found.items())]

    def _check(self, data, offsets, text: int, item: int, band: int, found: dict) -> None:
        half = int(self.edits[item]) + 1
        whole, wanted = data[offsets[text] : offsets[text + 1]], self.items[item]
        start = (band - 1) * half
        end = min((band + 3) * half + len(wanted), len(whole))
        region = whole[max(start, 0) : end]
        exact = region.tobytes().find(wanted.tobytes())
        if exact >= 0:
            exact += max(-start, 0)
            match = (exact, exact + len(wanted), 0)
        else:
            # An occurrence at either end of the text may lack bytes there; zeros stand for them.
            ends = np.zeros(max(-start, 0), np.uint8), np.zeros(half, np.uint8)
            match = align(wanted, np.concatenate((ends[0], region, ends[1])), half - 1)
        if match:
            begin, stop, edits = max(start + match[0], 0), min(start + match[1], len(whole)), match[2]
            # Overlapping bands see the same occurrence; the one with fewest edits stays.
            for key in [k for k in found if k[:2] == (text, item) and k[2] < stop and begin < found[k][0]]:
                if found[key][1] <= edits:
                    return
                del found[key]
            found[text, item, begin] = (stop, edits)


class ShortItems:
    """All short items at once, for one pass over a text."""

    def __init__(self, ids: list, items: list[str]):
        self.items = ahocorasick.Automaton()
        for item_id, item in zip(ids, items):
            self.items.get(item, None) or self.items.add_word(item, (len(item), []))
            self.items.get(item)[1].append(item_id)
        self.items.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int, int]]:
        """item_id, start and end of every place of an item that does not begin or end inside a word."""
        inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
        for last, (size, ids) in self.items.iter(text):
            start, end = last + 1 - size, last + 1
            if not inside(start) and not inside(end):
                yield from ((item_id, start, end) for item_id in ids)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start, end (code points, end exclusive) and edits of each benchmark item in each document.

    Every row of ``docs`` is searched for every item of ``benchmark`` (item_id, text), in any
    letter case, in blocks of items of bounded size.  Items of blanks alone, and null and empty texts, hold
    nothing.  Repeated items and repeated rows are reported once for each item_id and row.
    """
    items = benchmark.where(r"text rlike '[^\\s]'").select("item_id", "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    results = [_search(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i)) for i in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search(docs: DataFrame, block: DataFrame) -> DataFrame:
    rows = block.orderBy("item_id", "text").collect()
    items = folded(pa.array([row.text for row in rows], pa.string())).to_pylist()
    pairs = [(row.item_id, item) for row, item in zip(rows, items)]
    split = [x for x in pairs if len(x[1].encode()) >= MIN_BYTES], [x for x in pairs if len(x[1].encode()) < MIN_BYTES]
    shared = docs.sparkSession.sparkContext.broadcast([list(zip(*x)) for x in split])
    kind = block.schema["item_id"].dataType.simpleString()
    own = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        long, short = shared.value
        items = Items(long[0], [x.encode() for x in long[1]]) if long else None
        words = ShortItems(*short) if short else None
        for batch in batches:
            for part in texts.slices(batch, "text"):
                clean = folded(part.column("text"))
                data, offsets = texts.raw(clean)
                ids, rows = part.column("doc_id").to_pylist(), []
                if items:
                    length = lambda text, byte: len(data[offsets[text] : offsets[text] + byte].tobytes().decode(errors="ignore"))
                    rows += [
                        (ids[text], items.ids[item], length(text, start), length(text, end), edits)
                        for text, item, start, end, edits in items.find(data, offsets)
                    ]
                if words:
                    rows += [(ids[i], *place, 0) for i, text in enumerate(clean.to_pylist()) for place in words.find(text or "")]
                if rows:
                    columns = [pa.array(x) for x in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "edits"])

    valid = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return valid.mapInArrow(run, f"doc_id {own}, item_id {kind}, start long, end long, edits long")
