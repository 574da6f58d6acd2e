"""Token ids of all documents as ORC files in doc_id order, for training runs that read them in parallel.

ORC stores integer lists run-length encoded in independent stripes, with minimum and
maximum of doc_id per stripe and row group, and a Bloom filter on doc_id.  A reader takes
stripes side by side, and a lookup of single documents skips all others from the file's
metadata.

Each row holds the place of its ids within its part file's ids; what stands before a
part is summed from the small columns of all parts when reading.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from shoplake.llm import text as texts

#: Closes every document.
END_ID = 1

#: Distinct words whose ids a worker keeps, at about 40 bytes each; beyond them it starts anew.
MAX_WORDS = 1_000_000

#: New words of letters go to the tokenizer in lots of this size.
LOT = 1000

# Letters and digits are 1, marks that end a word's letters are 2.  The apostrophe is neither: it can open an ending ('s).
_KIND = np.zeros(256, np.uint8)
_KIND[[x for x in range(128) if chr(x).isalnum()]] = 1
_KIND[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = 2

#: Text bytes encoded at a time; the more, the fewer words come up again.
TOGETHER_BYTES = 2 << 20

#: Parts number the square root of the text's size in these units, so that neither their number nor their size grows
#: with the whole table: 23 MB each at 0.5 GB, 10,000 parts of 10 GB at 100 TB.
PART_UNIT = 1_000_000

#: Rows of one file; a part has as many files as it needs.
FILE_ROWS = 1_000_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
}

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


class WordEncoder:
    """Ids of texts under a tokenizer that joins no characters across blanks, nor a letter or digit to a mark after it.

    Texts are cut there, and each distinct piece is given to the tokenizer once.  Pieces
    are known by a 64-bit hash: ``hashes`` is sorted, and the ids of piece i are the
    ``counts[i]`` values of ``ids`` from ``starts[i]``.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def _lot_ids(self, lot: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_ids``, for pieces of letters: each closes with a word end, so they can be encoded as one text."""
        ids, _ = self._ids([" ".join(lot)])
        ends = np.flatnonzero(self.closes[ids]) + 1
        # Some letters decompose into a letter and a mark, which is then a word of its own.
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(lot) else self._ids(lot)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        plain = np.array([x.isalpha() for x in pieces])
        letters, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        found = [self._lot_ids([pieces[i] for i in letters[k : k + LOT]]) for k in range(0, len(letters), LOT)]
        found.append(self._ids([pieces[i] for i in others]))
        ids, counts = map(np.concatenate, zip(*found))
        order = np.concatenate((letters, others))
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.hashes = np.concatenate((self.hashes, hashes[order]))
        self.starts, self.counts = np.concatenate((self.starts, starts)), np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, ids))
        order = np.argsort(self.hashes)
        self.hashes, self.starts, self.counts = self.hashes[order], self.starts[order], self.counts[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column (null: none), each closed by END_ID, and where each text's ids start and end."""
        w = texts.words(column)
        kind = _KIND[w.data]
        cut = np.zeros(len(kind) + 1, bool)
        cut[1:-1] = (kind[:-1] == 1) & (kind[1:] == 2)
        cut[w.offsets] = False
        cuts = np.flatnonzero(cut)
        starts, ends = np.sort(np.concatenate((w.starts, cuts))), np.sort(np.concatenate((w.ends, cuts)))
        hashes, example, piece = np.unique(texts.span_hashes(w.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            data = w.data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            self._learn(hashes[new], [data[a:b].decode() for a, b in spans])
        known = np.searchsorted(self.hashes, hashes)[piece]

        counts = self.counts[known]
        before = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.starts[known] - before[:-1], counts) + np.arange(before[-1])]
        offsets = before[np.searchsorted(starts, w.offsets)]
        return np.insert(ids, offsets[1:], END_ID), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The words that one task has encoded serve the next ones of the same worker."""
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, definition: str, path: str) -> None:
    """Encode every whole text of ``docs`` and write the ids below ``path``, in ascending doc_id order.

    ``definition`` is the content of the tokenizer's file.  Null and empty texts have END_ID
    alone.  Rows without a doc_id come first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def run(batches):
        encoder, before = _encoder(shared.value), 0
        for batch in batches:
            for part in texts.slices(batch, "text", TOGETHER_BYTES):
                ids, offsets = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("part"),
                        pa.array(before + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                before += int(offsets[-1])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + math.isqrt(size // PART_UNIT)
    (
        docs.select("doc_id", "text")
        .repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(run, SCHEMA)
        .write.options(**ORC_OPTIONS, maxRecordsPerFile=FILE_ROWS)
        .orc(path)
    )


def _with_start(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with ``start``, the number of ids of all documents before each, summed from the small columns of ``files``."""
    # One row for each part file, so one task can add them up.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return rows.join(before, "part").withColumn("start", F.col("before") + F.col("part_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), n_tokens and ids, from the files below ``path``."""
    files = spark.read.schema(SCHEMA).orc(path)
    return _with_start(files, files).select("doc_id", "start", "n_tokens", "ids")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with ``ids_crc32`` for ids: the checksum of the ids as little-endian unsigned 32-bit integers.

    It is taken where the ids are read, so they are never exchanged.
    """
    kept = ["doc_id", "part", "part_start", "n_tokens"]

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, offsets = ids.flatten().to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            offsets = offsets - offsets[0]
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    files = spark.read.schema(SCHEMA).orc(path)
    sums = files.mapInArrow(run, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return _with_start(sums, files).select("doc_id", "start", "n_tokens", "ids_crc32")
