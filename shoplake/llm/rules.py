"""Quality rules whose cutoffs are chosen so that few good documents are rejected, with stated certainty.

Every rule compares one measure of a text with a cutoff.  Cutoffs are not set by hand.
Each language has a ladder of steps, each of which tightens one rule.  After every step, all
rules together are tested on the language's documents labelled good, against the hypothesis
that they reject more than ``risk`` of them, with the exact binomial distribution.  The first
failure ends the climb.  Testing in a fixed order costs no certainty, however long the ladder
is, so only the languages share it (Bonferroni): with probability ``1 - error`` the rules
reject no more than ``risk`` of the good documents in any language.

The order of the steps must not depend on the documents they are tested on.  It comes from the
good documents of all other languages: steps that reject fewest of them come first.  A
language with too few labels for any proof gets no rule and loses nothing.

All of it is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.llm.store import stored

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

#: Candidate cutoffs per rule, from strict to lenient; a text is rejected above the cutoff.
CUTOFFS = {
    "symbols_per_word": (0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.8),
    "repeat_word_share": (0.02, 0.05, 0.1, 0.15, 0.2),
    "dup_line_share": (0.05, 0.1, 0.2, 0.3, 0.5),
    "chars_per_word": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
}

#: Texts of fewer than 10 words, and those of which repeated windows cover over a fifth.
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"

RISK = 0.01
ERROR = 0.05


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words covered by windows of REPEAT_WINDOW words that stand at two or more places of the text."""

    def covered(starts):
        gaps = F.transform(
            starts, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(REPEAT_WINDOW)))
        )
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    def twice(ordered):
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | ((i > 0) & same(x, F.get(ordered, F.greatest(i - 1, F.lit(0))))))
        return _let(F.sort_array(F.transform(found, lambda x: x["i"])), covered)

    def of(windows):
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(F.sort_array(pairs), twice)).otherwise(0)

    def windows(hashes):
        starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW)
        return _let(F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(REPEAT_WINDOW)))), of)

    return F.when(F.size(words) > REPEAT_WINDOW, _let(F.transform(words, lambda w: F.xxhash64(w)), windows)).otherwise(0)


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, stratum (the language) and the measures of every row; a null text counts as empty.

    ``n_lines`` counts lines that hold a word, ``n_dup_lines`` those equal to an earlier one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(
        "doc_id",
        F.coalesce(F.col("lang"), F.lit("")).alias("stratum"),
        F.array_remove(F.split(text, BLANK + "+"), "").alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).alias("n_symbols"),
        F.length(_without(text, " \t\n\x0b\f\r")).alias("word_chars"),
    )
    return parts.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def _log_factorial(x: Column) -> Column:
    """ln(x!), exact up to 20 and by Stirling's series, right to twelve digits, beyond."""
    y = F.greatest(x, F.lit(20.0))
    series = (y + 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return F.when(x <= 20, F.log(F.factorial(F.least(x, F.lit(20.0)).cast("int")))).otherwise(series)


def binomial_tail(found: Column, count: Column, rate: float) -> Column:
    """Probability of at most ``found`` hits in ``count`` trials of chance ``rate``; 1 where ``found`` reaches the mean.

    The terms are summed downwards from the largest one, until what remains is below e**-40 of it.
    """
    k, n = found.cast("double"), count.cast("double")
    odds = (1 - rate) / rate
    first = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log(1 - rate)
    )
    ratio = k * odds / (n - k + 1)
    terms = F.least(k, F.ceil(-40 / F.log(F.least(F.greatest(ratio, F.lit(1e-9)), F.lit(1 - 1e-9))))).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc, i):
        term = acc["term"] * (k - i + 1) * odds / (n - k + i)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>")), start, add)
    return F.when(k >= n * rate, 1.0).otherwise(first * total["total"])


def _values(table: DataFrame) -> DataFrame:
    """The measures that the rules compare; 0 for a text without words."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return table.withColumns(
        {
            "symbols_per_word": share("n_symbols", "n_words"),
            "repeat_word_share": share("n_repeat_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "chars_per_word": share("word_chars", "n_words"),
        }
    )


#: All steps, the lenient cutoffs of every rule first.
STEPS = [
    (rule, cutoff)
    for _, rule, cutoff in sorted((len(cutoffs) - i, rule, cutoff) for rule, cutoffs in CUTOFFS.items() for i, cutoff in enumerate(cutoffs))
]


def _ladders(good: DataFrame) -> DataFrame:
    """stratum and ``ladder``: the numbers of all steps, those first that reject fewest good documents of other strata."""
    counts = good.groupBy("stratum").agg(
        F.count("*").alias("n"), F.array(*(F.count_if(F.array_contains("broken", i)) for i in range(len(STEPS)))).alias("found")
    )
    every = counts.agg(F.sum("n").alias("all_n"), F.array(*(F.sum(F.col("found")[i]) for i in range(len(STEPS)))).alias("all_found"))
    others = lambda i: F.coalesce(F.try_divide(F.col("all_found")[i] - F.col("found")[i], F.col("all_n") - F.col("n")), F.lit(0.0))
    steps = F.sort_array(F.array(*(F.struct(others(i).alias("rejected"), F.lit(i).alias("step")) for i in range(len(STEPS)))))
    return counts.crossJoin(F.broadcast(every)).select("stratum", steps["step"].alias("ladder"))


def select_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """A row for each stratum and a column for each rule: the cutoff that the climb reached, or null.

    ``labels`` has doc_id and quality; rows with quality 1 are the good documents.  Those that
    fail the base rule are left out, as no cutoff decides on them.
    """
    broken = F.array_compact(F.array(*(F.when(F.col(rule) > cutoff, F.lit(i)) for i, (rule, cutoff) in enumerate(STEPS))))
    good = stored(
        _values(measures.where(f"not ({BASE_FAILED})"))
        .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
        .select("stratum", broken.alias("broken"))
    )
    # The step of its ladder, from 1, at which a document is first rejected.
    first = F.array_min(F.transform("broken", lambda i: F.array_position("ladder", i)))
    climbs = (
        good.join(_ladders(good), "stratum")
        .select("stratum", "ladder", first.alias("first"))
        .groupBy("stratum", "ladder")
        .agg(F.count("*").alias("n"), F.array(*(F.count_if(F.col("first") <= i + 1) for i in range(len(STEPS)))).alias("found"))
    )
    # Strata in which not even rules that reject nothing can be proven take no share of the certainty.
    able = climbs.select(F.count_if(F.col("n") >= math.log(error) / math.log(1 - risk)).alias("able"))
    tested = (
        climbs.crossJoin(F.broadcast(able))
        .select("stratum", "ladder", "n", "able", F.posexplode("found").alias("place", "rejected"))
        .withColumn("proven", binomial_tail(F.col("rejected"), F.col("n"), risk) * F.col("able") <= error)
    )
    end = F.min(F.when(~F.col("proven"), F.col("place"))).over(Window.partitionBy("stratum"))
    step = F.get("ladder", F.col("place"))
    return (
        tested.select("stratum", "place", step.alias("step"), F.coalesce(end, F.lit(len(STEPS))).alias("end"))
        .groupBy("stratum")
        .agg(*(F.min(F.when(F.col("place") < F.col("end"), _cutoff_of(rule))).alias(f"{rule}_cutoff") for rule in CUTOFFS))
    )


def _cutoff_of(rule: str) -> Column:
    """The cutoff that ``step`` sets for ``rule``; null for a step of another rule."""
    return F.get(F.array(*(F.lit(cutoff if name == rule else None).cast("double") for name, cutoff in STEPS)), F.col("step"))


def judge(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``base_failed`` marks texts of fewer than 10 words and texts of which over a fifth
    are repeated windows; ``failed_rules`` names the learned rules that a text breaks.
    ``kept`` is true where neither holds.  Without labels only the base rule applies.
    """
    measures = stored(measured(docs))
    cutoffs = stored(select_cutoffs(measures, labels, risk, error))
    failed = F.array_compact(F.array(*(F.when(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(rule)) for rule in CUTOFFS)))
    return (
        _values(measures)
        .join(cutoffs, "stratum", "left")
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(*measures.columns, "base_failed", "failed_rules", "kept")
    )
