"""Column expressions shared by the operators: text cleaning, time parsing and measures."""

from shoplake.functions.measures import (
    base_measures,
    count_type,
    money_sum,
    ratio,
    revenue_sum,
)
from shoplake.functions.text import clean_text, fill_unknown, is_missing_text
from shoplake.functions.times import parse_event_time

__all__ = [
    "base_measures",
    "clean_text",
    "count_type",
    "fill_unknown",
    "is_missing_text",
    "money_sum",
    "parse_event_time",
    "ratio",
    "revenue_sum",
]
