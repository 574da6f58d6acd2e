"""Secrets in texts: patterns for the common forms, and decoded structure for keys and signed tokens.

Three kinds are read off the text alone: ``assign`` (a value given to a password-like
name), ``access`` (cloud access key ids) and ``hex`` (long hexadecimal strings).  The
others are reported only once a candidate has been decoded and its inner structure
holds: ``key`` is base64 (with or without PEM lines) whose bytes are a DER sequence of
big integers or algorithm and key fields with matching nested lengths, or an OpenSSH
key whose length-prefixed fields fill it; ``hexkey`` is the same in hexadecimal;
``jwt`` is a signed token whose header decodes to JSON that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm import text as texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")

#: A run of hexadecimal digits that is shorter than this is no secret.
LONG_HEX = re.compile(r"[0-9a-f]{32,}")

#: A line break, also one that is escaped as in JSON strings.
BREAK = re.compile(r"\r?\n|(?:\\+r)?\\+n")

#: Base64 in one run or in lines, as PEM files wrap it, from a letter with which keys begin.
BASE64 = re.compile(
    rf"[MAb](?:(?<=\\n.)|(?<![A-Za-z0-9+/].))[A-Za-z0-9+/]{{39,}}(?:(?:{BREAK.pattern})[A-Za-z0-9+/]+)*={{0,2}}"
)
SSH_TYPES = (b"ssh-", b"ecdsa-", b"sk-")
HEX_BYTES = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "hexkey", "jwt")

SSH_MAGIC = b"openssh-key-v1\0"

#: No OpenSSH key or certificate has more fields.
SSH_FIELDS = 20

INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30

Span = tuple[str, int, int]


class Decoded:
    """The bytes that base64 letters stand for from the ``first`` on, decoded only where they are read."""

    def __init__(self, letters: str, first: int):
        self.letters, self.first = letters, first

    def __len__(self) -> int:
        return (len(self.letters) - self.first) * 3 // 4

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(len(self))
        before = start // 3
        data = decode_base64(self.letters[self.first + before * 4 : self.first + letters_of(stop)])
        return data[start - before * 3 : stop - before * 3]


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER values that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            count = size & 0x7F
            if not 1 <= count <= 4 or at + count > len(data):
                return None
            size, at = int.from_bytes(data[at : at + count], "big"), at + count
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_der_key(data: bytes) -> bool:
    """One DER sequence whose fields are those of a private or public key."""
    outer = der_fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    fields = der_fields(outer[0][1])
    if not fields or len(fields) < 2:
        return False
    tags = [tag for tag, _ in fields]
    if tags[0] == INTEGER and len(fields[0][1]) == 1:
        # A version, then the integers of an RSA or DSA key, an elliptic curve secret, or a wrapped key.
        if len(tags) >= 6 and all(tag == INTEGER for tag in tags[:6]):
            return len(fields[1][1]) >= 32
        if tags[1] == OCTET_STRING:
            return len(fields[1][1]) >= 16
        return len(tags) >= 3 and tags[1] == SEQUENCE and tags[2] == OCTET_STRING and names_algorithm(fields[1][1])
    if tags == [INTEGER, INTEGER]:
        return len(fields[0][1]) >= 64
    return tags == [SEQUENCE, BIT_STRING] and names_algorithm(fields[0][1])


def names_algorithm(data: bytes) -> bool:
    fields = der_fields(data)
    return bool(fields) and fields[0][0] == OBJECT_ID


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH key: a private key file, or a public key whose length-prefixed fields fill it."""
    if data.startswith(SSH_MAGIC):
        return len(ssh_ends(data, len(SSH_MAGIC), 3)) == 3
    ends = ssh_ends(data, 0)
    return len(ends) >= 2 and ends[-1] == len(data) and data[4:].startswith(SSH_TYPES)


def ssh_ends(data: bytes | Decoded, at: int, count: int = SSH_FIELDS) -> list[int]:
    """Where each of the ``count`` length-prefixed fields from ``at`` on ends, up to the first that does not fit."""
    ends = []
    while at < len(data) and len(ends) < count:
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at > len(data):
            break
        ends.append(at)
    return ends


def der_size(data: bytes) -> int:
    """Bytes of the DER value that ``data`` begins with, by its length field."""
    count = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + count + (int.from_bytes(data[2 : 2 + count], "big") if count else data[1])


def ssh_sizes(data: Decoded) -> list[int]:
    """Sizes that an OpenSSH key at the start of ``data`` can have by its length fields."""
    if data[: len(SSH_MAGIC)] != SSH_MAGIC:
        return ssh_ends(data, 0)
    # Cipher and key derivation, the number of keys, each public key, and all private ones in one field.
    head = ssh_ends(data, len(SSH_MAGIC), 3)
    if len(head) < 3:
        return []
    keys = int.from_bytes(data[head[-1] : head[-1] + 4], "big")
    # Without its end, the start of a private key is secret as well.
    return [len(data), *(ssh_ends(data, head[-1] + 4, keys + 1)[keys:] if keys else [])]


def is_key(data: bytes) -> bool:
    return is_der_key(data) or is_ssh_key(data)


def decode_base64(letters: str) -> bytes:
    """The whole bytes in ``letters``, which have no padding."""
    spare = len(letters) % 4
    return base64.b64decode(letters[:-1] if spare == 1 else letters + "=" * (-spare % 4))


def letters_of(size: int) -> int:
    """Base64 letters that hold so many bytes, without padding."""
    return -(-size * 4 // 3)


def keys_in(value: str) -> list[tuple[int, int]]:
    """Start and end of the keys in a match of BASE64.

    A key begins and ends with a line.  The lines around it can be other text that looks like
    base64, so the key's own length fields tell which line is its last.
    """
    letters = BREAK.sub("", value).rstrip("=")
    breaks = [(0, 0), *(m.span() for m in BREAK.finditer(value)), (len(value), len(value))]
    begins, ends, count = {}, {}, 0
    for (_, start), (end, _) in zip(breaks, breaks[1:]):
        begins[count] = start
        count = min(count + end - start, len(letters))
        ends[count] = end
    found, done = [], 0
    for first, start in begins.items():
        if first < done or letters[first : first + 1] not in ("M", "A", "b"):
            continue
        head = decode_base64(letters[first : first + 40])
        if len(head) < 30:
            break
        if head[0] == SEQUENCE:
            sizes = [der_size(head)]
            last = first + letters_of(sizes[0])
            data = decode_base64(letters[first:last]) if last in ends else b""
        elif head.startswith(SSH_MAGIC) or head[4:].startswith(SSH_TYPES):
            data = Decoded(letters, first)
            sizes = ssh_sizes(data)
        else:
            continue
        for size in reversed(sizes):
            last = first + letters_of(size)
            if last in ends and size <= len(data) and is_key(data[:size]):
                found.append((start, ends[last]))
                done = last
                break
    return found


def is_signed_token(value: str) -> bool:
    """Whether the first part decodes to a JSON object that names an algorithm, and the second to an object."""
    try:
        head, body = (
            json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))) for part in value.split(".")[:2]
        )
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str | None) -> list[Span]:
    """(kind, start, end) of all secrets by start, then kind as listed; code points, end exclusive.  Null: none."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in LONG_HEX.finditer(text)]
    for m in BASE64.finditer(text):
        found += [("key", m.start() + start, m.start() + end) for start, end in keys_in(m[0])]
    found += [("hexkey", *m.span()) for m in HEX_BYTES.finditer(text) if is_key(bytes.fromhex(m[0]))]
    found += [("jwt", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def masked(text: str | None, spans: list[Span], mask: str) -> str | None:
    """``text`` with every stretch covered by spans replaced by ``mask``, overlapping spans as one."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += (text[at:start], mask)
        at = max(at, end)
    return "".join((*out, text[at:])) if spans else text


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end) of every row; null and empty texts have an empty list."""

    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                spans = [
                    [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text)]
                    for text in part.column("text").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, secrets array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """All rows and columns of ``docs``, with every secret in ``text`` replaced by ``mask``."""

    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                clean = [masked(x, find_secrets(x), mask) for x in part.column("text").to_pylist()]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
