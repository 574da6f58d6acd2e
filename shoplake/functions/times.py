"""Parsing of event times delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schema import EVENT_TIME_PATTERN


def parse_event_time(col: Column | str) -> Column:
    """Timestamp of text laid out exactly as ``yyyy-MM-dd HH:mm:ss``; null otherwise.

    The layout check rejects padded text, other layouts and epoch digits; the
    cast (Spark's fast built-in parser) then rejects impossible dates and times
    such as 31 November or 25:61.  Text is read in the session time zone, which
    the jobs pin to UTC.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp"))
