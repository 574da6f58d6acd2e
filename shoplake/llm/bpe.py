"""Byte-level BPE as a lazily determinised transducer, and streaming decoding.

Which token ends at a position of a text depends only on what stands before it, and
two tokens may stand side by side exactly if merging their joined bytes gives these
two again.  So a reader that moves byte by byte only has to follow the few tokens that
may still be open.  Each set of open tokens is one state.  States and their arcs are
made when a text first needs them; an arc emits the tokens that all open readings
share, which settles them after a bounded lookahead.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shoplake.llm import text as texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What a worker keeps of states, token pairs and encoded pieces.  The most frequent ones come
#: first; once the room is full, others are worked out each time they are needed.
MAX_STATES = 100_000
MAX_PAIRS = 200_000
MAX_PIECES = 300_000

#: Rank of two parts that never merge.
UNMERGED = 1 << 62

#: Ids decoded at a time.
DECODE_IDS = 16_384


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of ``base64 id``."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file.splitlines() if line)}


class State(dict):
    """A state of the transducer: byte -> (ids that are now settled, next state)."""

    __slots__ = ("owner", "last", "open")

    def __init__(self, owner: "Encoder", last: int | None, readings: tuple):
        self.owner, self.last, self.open = owner, last, readings

    def __missing__(self, byte: int) -> tuple[tuple[int, ...], "State"]:
        arc = self.owner.step(self, byte)
        if len(self.owner.states) < MAX_STATES:
            self[byte] = arc
        return arc


class Encoder:
    """Token ids of texts, as merging the lowest-ranked pair first would give them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.ends.append(None)
            self.ends[node] = rank
        self.edges: dict[tuple[int, int], list | None] = {}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.states: dict[tuple, State] = {}
        self.start = self.state(None, ((0, ()),))

    def state(self, last: int | None, readings: tuple) -> State:
        key = (last, readings)
        state = self.states.get(key)
        if state is None:
            state = State(self, last, readings)
            if len(self.states) < MAX_STATES:
                self.states[key] = state
        return state

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``; None for one byte or a token that merging never makes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ranks.get(a + b, UNMERGED) for a, b in zip(parts, parts[1:])]
            least = min(ranked)
            if least == UNMERGED:
                return None
            at = ranked.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def edge(self, rank: int, side: int) -> list[tuple[bytes, int]] | None:
        """What stands at the first (0) or last (1) place of a token while it is merged, and the rank that ends it."""
        if (rank, side) not in self.edges:
            token, until, found = self.tokens[rank], UNMERGED, []
            while token is not None:
                found.append((token, until))
                parts = self.halves(token)
                if parts is None and len(token) > 1:
                    found = None
                    break
                token, until = (parts[side], self.ranks[token]) if parts else (None, 0)
            self.edges[rank, side] = found and found[::-1]
        return self.edges[rank, side]

    def neighbours(self, left: int | None, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two: no merge across their border comes first."""
        known = self.pairs.get((left, right))
        if known is None:
            after = self.edge(right, 0)
            before = self.edge(left, 1) if left is not None else None
            if left is None or not after or not before:
                known = bool(after) and left is None
            else:
                known, i, j = True, 0, 0
                while i < len(before) and j < len(after):
                    (a, a_until), (b, b_until) = before[i], after[j]
                    across = self.ranks.get(a + b, UNMERGED)
                    # Equal ranks merge from left to right.
                    if across < a_until and across <= b_until and across != UNMERGED:
                        known = False
                        break
                    if a_until <= b_until:
                        i += 1
                    else:
                        j += 1
            if len(self.pairs) < MAX_PAIRS:
                self.pairs[left, right] = known
        return known

    def step(self, state: State, byte: int) -> tuple[tuple[int, ...], State]:
        readings, whole = [], None
        for node, pending in state.open:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.ends[node]
            if whole is None and token is not None and self.neighbours(pending[-1] if pending else state.last, token):
                whole = (*pending, token)
            if self.children[node]:
                readings.append((node, pending))
        readings.append((0, whole))
        settled = 0
        shortest = min(len(pending) for _, pending in readings)
        while settled < shortest and len({pending[settled] for _, pending in readings}) == 1:
            settled += 1
        ids = whole[:settled]
        readings = tuple((node, pending[settled:]) for node, pending in readings)
        return ids, self.state(ids[-1] if ids else state.last, readings)

    def close(self, state: State, byte: int) -> tuple[int, ...]:
        """The ids still open in ``state`` when ``byte`` is the last one; it needs no further state."""
        for node, pending in state.open:
            node = self.children[node].get(byte)
            token = None if node is None else self.ends[node]
            if token is not None and self.neighbours(pending[-1] if pending else state.last, token):
                return (*pending, token)
        raise ValueError("the vocabulary lacks a single byte")

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one match of the split pattern, as little-endian unsigned 32-bit integers."""
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return whole.to_bytes(4, "little")
        ids: list[int] = []
        state = self.start
        for byte in data[:-1]:
            settled, state = state[byte]
            if settled:
                ids += settled
        ids += self.close(state, data[-1])
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        known, out = self.pieces, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(known) < MAX_PIECES and len(piece) <= 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)


class Decoder:
    """Text from token ids; characters split between tokens or blocks are put together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of consecutive blocks of ids, as it becomes complete; broken UTF-8 gives U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids.tolist())))
        yield machine.decode(b"", True)

    def decode(self, ids: bytes) -> Iterator[str]:
        ids = np.frombuffer(ids, "<u4")
        return self.stream(ids[i : i + DECODE_IDS] for i in range(0, len(ids), DECODE_IDS))


@lru_cache(maxsize=1)
def _codec(ranks_file: bytes) -> tuple[Encoder, Decoder]:
    """The states that one task has made serve the next ones of the same worker."""
    # The many small, lasting states would be walked again and again by cycle collection.
    gc.disable()
    ranks = parse_ranks(ranks_file)
    return Encoder(ranks), Decoder(ranks)


def encode_documents(docs: DataFrame, ranks_file: bytes, decode: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    With ``decode``, also ``decoded``: the text read back from the ids alone.  A null text
    counts as empty and has no ids.  Repeated rows give repeated results; other columns of
    ``docs`` are left out.  ``ranks_file`` is the content of the vocabulary file, whose size
    is that of the vocabulary and not of the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def run(batches):
        encoder, decoder = _codec(shared.value)
        for batch in batches:
            for part in texts.slices(batch, "text"):
                ids = [encoder.encode(x or "") for x in part.column("text").to_pylist()]
                out = {"doc_id": part.column("doc_id"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
                if decode:
                    out["decoded"] = pa.array(["".join(decoder.decode(x)) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id`` and the decoded ``text`` of every row of ``ids`` (null: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks_file)

    def run(batches):
        _, decoder = _codec(shared.value)
        for batch in batches:
            for part in texts.slices(batch, "ids"):
                text = ["".join(decoder.decode(x or b"")) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text": pa.array(text, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
