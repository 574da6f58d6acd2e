"""License detection in texts by ordered signature rules.

A text is reduced to lower-case words.  Each rule is a regular expression over these
words with a keyword that must be there first, a label, a priority and a confidence.
Rules are built from a table of license names and a table of the forms in which texts
refer to a license.  Where detections overlap, one that lies inside another of equal or
higher priority is dropped, so "apache license version 2 0" is not also reported as a
license of some other version.

All of it is DataFrame functions; texts without any license keyword are only counted.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

#: What stands between words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: The words before the name of a license in a notice that need not say "license".
OPENING = "(?:released|distributed|published|available|dedicated) (?:under|to|into)"

#: Every form, notice and phrase below has one of these, so a text without any holds no detection.
NEEDED = ("licen[cs]", "cc by", "gpl", "permission (?:is|to)", "redistribution and use", "unencumbered", "creativecommons", OPENING)
PREFILTER = "(?i)" + "|".join(NEEDED).replace(" ", BETWEEN)

#: Phrases that are always reported, at every place, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, keyword, name and versions of license families; a name is found with and without a version.
FAMILIES = (
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ("1.0", "2.0", "3.0")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", ("2.0", "2.1", "3.0")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("3.0",)),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("3.0",)),
    ("gfdl", "fdl", r"(?:gnu )?g?fdl", ("1.2", "1.3")),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", ("1.2", "1.3")),
    ("mpl", "mpl", r"mpl", ("1.1", "2.0")),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e", ("1.1", "2.0")),
    ("epl", "epl", r"epl", ("1.0", "2.0")),
    ("epl", "eclipse public", r"eclipse public licen[cs]e", ("1.0", "2.0")),
    ("eupl", "eupl", r"eupl", ("1.2",)),
    ("eupl", "european union public", r"european union public licen[cs]e", ("1.2",)),
    ("cddl", "cddl", r"cddl", ("1.0",)),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ("1.0",)),
    ("cpl", "cpl", r"cpl", ("1.0",)),
    ("cpl", "common public", r"common public licen[cs]e", ("1.0",)),
    ("apache", "apache", r"apache(?: software)?", ()),
    ("bsd", "bsd", r"bsd", ()),
    ("artistic", "artistic", r"artistic", ()),
    ("php", "php", r"php", ()),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ()),
    ("cc", "creative commons", r"creative commons", ()),
)

#: What stands between the name of a family and its version, and after the version.
TO_VERSION = r"(?: licen[cs]e)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
AFTER_VERSION = r"(?: only| or (?:any )?later)?"

#: Label, keyword and wording of notices that do not follow the forms, and of the first words of license texts.
NOTICES = (
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "free of charge", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "with or without fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "granted to anyone", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("apache-2.0", "apache org", r"apache org licenses license 2 0"),
    ("mit", "opensource org", r"opensource org licenses? mit"),
    ("cc0-1.0", "creativecommons org", r"creativecommons org publicdomain zero 1 0"),
    *((f"cc-{x}", "creativecommons org", f"creativecommons org licenses {x.replace('-', ' ')}(?: [1-4] [05])?") for x in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")),
)

#: Label, keyword and name of each other license, as lower-case words.
NAMES = (
    ("apache-1.1", "apache", r"apache ?(?:software )?(?:licen[cs]e )?(?:version |v)?1 1"),
    ("apache-2.0", "apache", r"apache ?(?:software )?(?:licen[cs]e )?(?:version |v)?2(?: 0)?"),
    ("mit", "mit", r"mit"),
    ("mit-0", "mit", r"mit (?:0|no attribution)"),
    ("x11", "x11", r"x11"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original|four clause) bsd|bsd 4 clause"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised|three clause) bsd|bsd 3 clause"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd|two clause) bsd|bsd 2 clause"),
    ("0bsd", "bsd", r"0bsd|zero clause bsd|bsd zero clause"),
    ("isc", "isc", r"isc"),
    ("artistic-1.0", "artistic", r"artistic ?(?:licen[cs]e )?(?:version )?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic ?(?:licen[cs]e )?(?:version )?2(?: 0)?"),
    ("bsl-1.0", "boost", r"boost(?: software)?(?: licen[cs]e)?(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", r"business source(?: licen[cs]e)?(?: version)?(?: 1 1)?"),
    ("sspl-1.0", "server side", r"server side public(?: licen[cs]e)?(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("libpng", "libpng", r"libpng"),
    ("openssl", "openssl", r"openssl"),
    ("php-3.01", "php", r"php(?: licen[cs]e)?(?: version)? 3 01"),
    ("python-2.0", "python", r"python(?: software foundation)?(?: licen[cs]e)?(?: version)?(?: 2(?: 0)?)?"),
    ("python-2.0", "psf", r"psf"),
    ("ruby", "ruby", r"ruby"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: (?:version )?1 1)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e (?:version )?1 1"),
    ("odbl-1.0", "odbl", r"odbl(?: 1 0)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database"),
    ("cc0-1.0", "cc", r"(?:cc0|cc zero)(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "attribution", r"creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "attribution", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "attribution", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("public-domain", "domain", r"(?:the )?public domain"),
)

#: Priority, confidence and wording of each way to refer to a license.
FORMS = (
    (4, 1.0, r"spdx licen[cs]e identifier (?:{name})"),
    (3, 0.95, r"(?:dual |re)?licen[cs]ed under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?"),
    (3, 0.9, OPENING + r" (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?"),
    (2, 0.8, r"(?:{name}) (?:software )?licen[cs]e(?: agreement| terms)?"),
    (1, 0.7, r"licen[cs]e (?:is |type )?(?:the )?(?:{name})"),
)


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def rules() -> list[Rule]:
    """Every name in every form, notices, families without a version, and the plain phrases, which have the lowest priority."""
    names, families = list(NAMES), []
    for label, keyword, name, versions in FAMILIES:
        families.append((label, keyword, name))
        for version in versions:
            number = version.replace(".0", "(?: 0)?").replace(".", " ")
            names.append((f"{label}-{version}", keyword, name + TO_VERSION + number + AFTER_VERSION))
    found = [Rule(label, keyword, form.format(name=name), priority, confidence) for label, keyword, name in names for priority, confidence, form in FORMS]
    found += [Rule(*notice, 3, 0.9) for notice in NOTICES]
    # An exact version is always longer or of higher priority than its family.
    found += [Rule(label, keyword, form.format(name=name), 1, 0.65) for label, keyword, name in families for _, _, form in FORMS]
    # Names that say what they are need no form.
    own = [x for x in (*names, *families) if re.search(r"public licen|documentation licen|distribution licen|font licen|gpl", x[2])]
    found += [Rule(label, keyword, name, 1, 0.6) for label, keyword, name in own]
    return found + [Rule(label, phrase, phrase, 0, 0.6) for phrase, label in PHRASES.items()]


def _literal(found: list[Rule]) -> Column:
    # One expression in SQL; thousands of single columns take long to build.
    rows = (
        f"named_struct('label', '{r.label}', 'keyword', '{r.keyword}', 'pattern', '(?<= )(?:{r.pattern})(?= )', "
        f"'priority', {r.priority}, 'confidence', {r.confidence}D)"
        for r in found
    )
    return F.expr(f"array({', '.join(rows)})")


def _let(value: Column, body) -> Column:
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(text: Column, rule: Column) -> Column:
    """Every place of one rule in the words of ``text``, which are parted and enclosed by single spaces."""

    def of(between, found):
        # Words before a match: the spaces in all that precedes it, but for the leading one.
        before = F.transform(found, lambda x, i: _spaces(x) + _spaces(F.get(between, i)))
        start = F.struct(F.lit(0).alias("words"), F.array().cast("array<int>").alias("starts"))

        def add(acc, i):
            return F.struct(
                (acc["words"] + F.get(before, i)).alias("words"),
                F.array_append(acc["starts"], acc["words"] + _spaces(F.get(between, i)) - 1).alias("starts"),
            )

        starts = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add)["starts"]
        return F.zip_with(
            starts,
            found,
            lambda at, x: F.struct(
                at.alias("start"), (at + _spaces(x) + 1).alias("end"), rule["label"].alias("label"), rule["priority"].alias("priority"), rule["confidence"].alias("confidence")
            ),
        )

    empty = F.array().cast("array<struct<start:int,end:int,label:string,priority:int,confidence:double>>")
    split = F.split(text, rule["pattern"], -1)
    return _let(
        F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
        lambda found: F.when(F.size(found) > 0, _let(split, lambda between: of(between, found))).otherwise(empty),
    )


def _all_places(text: Column, found: list[Rule]) -> Column:
    near = F.filter(_literal(found), lambda r: F.contains(text, r["keyword"]))
    return F.flatten(F.transform(near, lambda r: _places(text, r)))


def _outermost(places: Column) -> Column:
    """Places that lie in no other one of higher priority, nor in a longer one of equal priority."""

    def hidden(x):
        return F.exists(
            places,
            lambda y: (y["start"] <= x["start"])
            & (y["end"] >= x["end"])
            & ((y["priority"] > x["priority"]) | ((y["priority"] == x["priority"]) & (y["end"] - y["start"] > x["end"] - x["start"]))),
        )

    return F.filter(places, lambda x: ~hidden(x))


def _labels(places: Column) -> Column:
    return F.transform(places, lambda x: x["label"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``phrases`` and ``licenses`` (start, end, label, priority, confidence) of every row.

    ``phrases`` has every place of the plain phrases, ``licenses`` the detections that
    remain after suppression; word numbers start at 0 and ends are exclusive.  Both are
    empty for null and empty texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, BETWEEN), "")
    plain = [r for r in rules() if r.priority == 0]
    empty = F.array().cast("array<struct<start:int,end:int,label:string,priority:int,confidence:double>>")
    norm = F.concat(F.lit(" "), F.lower(F.array_join("words", " ")), F.lit(" "))
    parts = docs.select("doc_id", words.alias("words"), text.rlike(PREFILTER).alias("near"))
    found = _let(norm, lambda x: F.struct(_all_places(x, plain).alias("phrases"), _outermost_of(x).alias("licenses")))
    none = F.struct(empty.alias("phrases"), empty.alias("licenses"))
    return parts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("near"), found).otherwise(none).alias("found")
    ).select("doc_id", "n_words", "found.*")


def _outermost_of(text: Column) -> Column:
    return _let(_all_places(text, rules()), _outermost)


def summarized(found: DataFrame) -> DataFrame:
    """One line per document: counts and places of the phrases, their labels, all labels, and the highest confidence."""
    starts = F.transform("phrases", lambda x: x["start"].cast("long"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(_labels(F.col("phrases"))).alias("base_labels"),
        joined(F.concat(_labels(F.col("phrases")), _labels(F.col("licenses")))).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
    )
