"""Shared lines, spelling variants and importance samples against brute force.  All texts are made up for the tests."""

import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import importance, line_dedup, spelling

SCHEMA = "doc_id long, text string, n_lines int, score double, rank string, part int, word string, n int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MENU = "Home | About us | Contact | Imprint"


def made_up(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcde") for _ in range(draw.randint(4, 8))) for _ in range(words))


def rows():
    texts = [
        None, "", "\n", " \n\t\n", MENU, f"{MENU}\n{made_up(1, 30)}\n\x0b {MENU.lower()} \r", f"first\n{MENU.upper()}\n", f"{MENU}\n" * 50,
        "nineteen characters\n" * 2, "nineteen characters", "nineteen characters", "twenty characters ok", "twenty characters ok", "twenty characters ok ",
        "ÄPFEL UND BIRNEN HIER", "äpfel und birnen hier", "Äpfel und Birnen hier", made_up(2, 20_000), made_up(3, 25), made_up(3, 25), "a" * 5000 + " é中😀 ſ K",
    ]
    found = [(i, text, 1, 0.5, "x", 1, "y", 2) for i, text in enumerate(texts)]
    return [*found, found[5], found[18], (5, f"other text of five\n{MENU}", 1, 0.5, "x", 1, "y", 2), (None, f"{MENU}\nno id", 1, 0.5, "x", 1, "y", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines_equal_brute_force(docs, empty):
    key = lambda line: line.translate(LOWER).strip(" \t\n\x0b\x0c\r")
    holders = defaultdict(set)
    for doc_id, text, *_ in rows():
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    expected = []
    for doc_id, text, *_ in rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = [tuple(row) for row in line_dedup.remove_common_lines(docs).collect()]
    assert Counter(got) == Counter(expected)
    assert sum(row[2] for row in got) > 0
    assert line_dedup.remove_common_lines(empty).count() == 0


def test_span_checksums_equal_zlib():
    draw = np.random.default_rng(3)
    data = draw.integers(0, 256, 100_000, dtype=np.uint8)
    sizes = np.array([1, 63, 64, 65, 127, 128, 129, 4096, 70_001, *draw.integers(1, 500, 200)])
    starts = draw.integers(0, 100_000 - sizes)
    expected = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert importance.span_crc32(data, starts, starts + sizes).tolist() == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_sample_equals_brute_force(spark, docs, longest, monkeypatch):
    monkeypatch.setattr(importance, "RANK_ROWS", 4)
    target = spark.createDataFrame([("Home contact abcde",), (None,), (made_up(3, 12),)], "text string")

    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        spans = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 50 for x in spans]

    corpus = Counter(b for row in rows() for b in found(row[1])[1])
    wanted = Counter(b for row in target.collect() for b in found(row.text)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50))))
    expected = []
    for doc_id, text, *_ in rows():
        n_words, buckets = found(text)
        weight = sum(map(gain, buckets))
        h = int(sha256(f"9:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((doc_id, n_words, len(buckets), weight, score))
    able = sorted((x for x in expected if x[0] is not None and x[1] >= 5), key=lambda x: (-x[4], x[0]))
    drawn = [(*x, i + 1) for i, x in enumerate(able[: 60 * len(able) // 100])]
    got = [tuple(row) for row in importance.resample(docs, target, share=60, min_words=5, buckets=50, longest=longest, seed=9).collect()]
    assert Counter(row[:5] for row in got) == Counter(expected)
    assert sorted((row for row in got if row[5]), key=lambda row: row[5]) == drawn


def test_importance_sample_without_rows_or_target(docs, empty):
    assert importance.resample(empty, docs).count() == 0
    assert importance.resample(docs, empty).count() == len(rows())


def test_words_are_counted_in_whole_texts(spark):
    text = "Apfel apfel APFEL2apfel Äpfel äpfel äpfel äpfel-äpfel four four four four nächte×nächte"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "n int, text string")
    assert {tuple(x) for x in spelling.vocabulary(docs).collect()} == {("apfel", 4), ("äpfel", 4)}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("symbols", ["abcd", "ab"])
def test_spelling_variants_equal_brute_force(spark, symbols):
    draw = random.Random(5)
    counts = {x: draw.choice((3, 5, 6, 12, 30, 30, 200)) for x in made_up(6, 500).split()}
    # A chain of forms, a tie, accents, and a letter outside the alphabet.
    counts |= {"colour": 64, "color": 32, "colr": 16, "clr": 8, "cr": 4, "naïve": 9, "naive": 4, "naivé": 9, "wörd": 3, "wørd": 7, "w中rd": 20}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {x: [y for y in counts if one_edit(x, y)] for x in counts}
    form = {}
    for x, others in near.items():
        best = min(others, key=lambda y: (-counts[y], y), default=None)
        form[x] = best if best and counts[best] >= 2 * counts[x] else None

    def root(x):
        return root(form[x]) if form[x] else x

    expected = {(x, form[x], root(x), counts[x], len(near[x]), counts.get(form[x])) for x in counts}
    assert {tuple(row) for row in spelling.group_variants(words, symbols=symbols).collect()} == expected
    assert root("cr") == "colour" and form["naive"] == "naivé"


def test_spelling_variants_of_no_words(spark, empty):
    assert spelling.group_variants(spelling.vocabulary(empty)).count() == 0
    alone = spelling.group_variants(spark.createDataFrame([("alone", 3)], "word string, n long")).collect()
    assert [tuple(x) for x in alone] == [("alone", None, "alone", 3, 0, None)]
