"""Base measures of every Gold table: views, carts, purchases and revenue.

Each is a plain aggregate expression, so all measures of a grain are computed
in one hash aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Money is summed exactly as decimal, so the result does not depend on how rows
# are split over partitions; it is turned back into a double at the end.  What this
# type does not hold (fractions below a millionth, absurdly large prices) is summed
# beside it as a double, which is 0 for ordinary prices.
MONEY_TYPE = "decimal(28,6)"


def count_type(event_type: str, type_col: str = "event_type") -> Column:
    """Rows of one event type, as BIGINT."""
    return F.count_if(F.col(type_col) == F.lit(event_type))


def money_sum(col: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of a money column, as double; exact to a millionth, and 0 when there is nothing to sum.

    With ``window``, the sum over each row's window instead of the group.
    """
    over = (lambda total: total.over(window)) if window is not None else (lambda total: total)
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    held = c.try_cast(MONEY_TYPE)
    rest = c - F.coalesce(held.cast("double"), F.lit(0.0))
    return F.coalesce(over(F.sum(held)).cast("double"), F.lit(0.0)) + F.coalesce(over(F.sum(rest)), F.lit(0.0))


def revenue_sum(price_col: str = "price", type_col: str = "event_type") -> Column:
    """Sum of price over purchases only, 0 without purchases."""
    return money_sum(F.when(F.col(type_col) == "purchase", F.col(price_col)))


def base_measures() -> list[Column]:
    """views, carts, purchases and revenue of a Silver group."""
    return [
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
        revenue_sum().alias("revenue"),
    ]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double fraction, null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), F.nullif(d.cast("double"), F.lit(0.0)))
