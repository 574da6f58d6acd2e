"""Text normalization.  Spark's ``trim`` removes only the space character
(U+0020), so tabs and other white space stay part of a value on purpose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schema import UNKNOWN


def clean_text(col: Column | str) -> Column:
    """Trim spaces and lower-case, as the Silver layer stores event_type, brand and category."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def is_missing_text(col: Column | str) -> Column:
    """True when a value is null, or its text form (spaces trimmed) is empty or ``null`` in any case.

    Numbers are judged by their text form, so NaN is a value, not a gap.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.trim(c.cast("string")))
    return c.isNull() | (text == "") | (text == "null")


def fill_unknown(col: Column | str) -> Column:
    """Replace a missing value by ``unknown``; keep the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_missing_text(c), F.lit(UNKNOWN)).otherwise(c)


def clean_or_unknown(col: Column | str) -> Column:
    """Trimmed, lower-cased text, or ``unknown`` when that is null, empty or ``null``.

    Equal to ``fill_unknown(clean_text(col))`` with the normalization done once.
    """
    v = clean_text(col)
    return F.when(v.isNull() | v.isin("", "null"), F.lit(UNKNOWN)).otherwise(v)
