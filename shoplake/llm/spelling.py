"""Groups of spelling variants among all words of a corpus.

Two words are near if one edit, an inserted, deleted or replaced character, turns one into
the other.  To find such pairs without comparing all words, letters are hashed to a few
symbols.  Near words then have reduced words that are equal or near as well, so each word
is sent to every reduced word within one edit of its own, of which there are few, and
meets there the words that have it.  Each meeting is checked on the words themselves.

The frequent one of two near words is the form that the rare one is a variant of.  Forms can
have forms in turn; a chain is short, as counts at least double with each step.
"""

from __future__ import annotations

import string
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplake.llm.store import stored

LETTERS = string.ascii_letters + "".join(map(chr, range(0xC0, 0x100)))

#: Shorter and rarer words are left out.
MIN_CHARACTERS = 5
MIN_COUNT = 3

#: A word's form is at least this many times as frequent.
RATIO = 2

#: Letters are hashed to these.  More symbols make fewer wrong meetings, but more reduced words.
SYMBOLS = "abcd"


def vocabulary(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its number of uses in all whole texts; A-Z count as a-z, other letters as they are."""
    runs = docs.select(F.explode(F.split("text", f"[^{LETTERS}]+")).alias("run"))
    # Most runs repeat, so only the distinct ones are lower-cased.
    distinct = runs.where(F.length("run") >= min_characters).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return distinct.groupBy(word).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Symbols(dict):
    """The symbol of every letter, for ``str.translate``."""

    def __init__(self, symbols: str):
        self.symbols = symbols

    def __missing__(self, letter: int) -> str:
        self[letter] = self.symbols[zlib.crc32(chr(letter).encode()) % len(self.symbols)]
        return self[letter]


def neighbourhood(code: str, symbols: str) -> set[str]:
    """``code`` and all words over ``symbols`` within one edit of it."""
    cuts = [(code[:i], code[i:]) for i in range(len(code) + 1)]
    found = {before + after[1:] for before, after in cuts}
    for x in symbols:
        found.update([before + x + after for before, after in cuts])
        found.update([before + x + after[1:] for before, after in cuts])
    return found


def _codes(words: DataFrame, symbols: str, near: bool) -> DataFrame:
    """word, a set of its letters as bits, and its reduced word, or instead all ``near`` that one."""

    def run(batches):
        table = Symbols(symbols)
        for batch in batches:
            found = batch.column("word").to_pylist()
            codes = [x.translate(table) for x in found]
            codes = [neighbourhood(x, symbols) for x in codes] if near else [[x] for x in codes]
            of = np.repeat(np.arange(len(found)), [len(x) for x in codes])
            letters = pa.array([sum({1 << ord(letter) % 63 for letter in x}) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(pa.array(of)), letters.take(pa.array(of)), pa.array(chain.from_iterable(codes), pa.string())],
                ["word", "letters", "code"],
            )

    return words.select("word").mapInArrow(run, "word string, letters long, code string")


def near_words(words: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """word and other for every ordered pair of near words."""
    sent = _codes(words, symbols, near=True)
    there = _codes(words, symbols, near=False).toDF("other", "other_letters", "code")
    # One edit takes one letter away and adds one at most; that rules out most pairs at little cost.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    return (
        sent.join(there.hint("shuffle_hash"), "code")
        .where(alike & (F.levenshtein("word", "other", 1) == 1))
        .select("word", "other")
    )


def roots(forms: DataFrame) -> DataFrame:
    """word and root of every word of ``forms`` (word, form): the last form of its chain.

    Every round doubles the steps taken, so a few rounds reach the end of any chain.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left"))
        reached = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return reached


def group_variants(words: DataFrame, ratio: float = RATIO, symbols: str = SYMBOLS) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of ``words`` (word, n), whose words are distinct.

    ``form`` is the most frequent near word (of equal ones the first in code-point order),
    if it is at least ``ratio`` times as frequent, else null.  ``root`` is the last word
    reached by following forms, or the word itself.
    """
    words = stored(words)
    others = words.select(F.col("word").alias("other"), (-F.col("n")).alias("n"))
    near = near_words(words, symbols).join(others, "other").groupBy("word")
    near = near.agg(F.count("*").alias("n_near"), F.min(F.struct("n", "other")).alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    named = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.other")).alias("form"),
            F.when(has_form, -F.col("best.n")).alias("form_n"),
        )
    )
    ends = roots(named.where("form is not null").select("word", "form"))
    return named.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
