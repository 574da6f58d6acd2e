"""Which categories lead sessions to a purchase, directly or through other categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

# Chances are summed until what can still be added is below this.
TOLERANCE = 1e-10


def session_moves(silver: DataFrame) -> DataFrame:
    """category_code, ``to`` (the next category; null where the session leaves or buys), ``buys`` and how often.

    Sessions are ordered hour by hour, and an hour's last row takes its successor from a table
    of one row per session and hour, so a session id that many shoppers share is spread over tasks.
    """
    rank = F.when(F.col("event_type") == "view", 0).when(F.col("event_type") == "cart", 1).otherwise(2)
    event = F.struct((rank == 2).alias("buys"), F.col("category_code").alias("category"))
    place = F.struct("event_time", rank.alias("rank"), "product_id", "user_id")
    rows = silver.select("user_session", F.date_trunc("hour", "event_time").alias("hour"), place.alias("place"), event.alias("event"))

    by_hour = Window.partitionBy("user_session").orderBy("hour")
    hours = rows.groupBy("user_session", "hour").agg(F.min(F.struct("place", "event"))["event"].alias("first"), F.bool_or("event.buys").alias("buys"))
    hours = hours.select(
        "user_session",
        "hour",
        F.lead("first").over(by_hour).alias("next_hour"),
        F.coalesce(F.bool_or("buys").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("bought_before"),
    )
    in_hour = Window.partitionBy("user_session", "hour").orderBy("place")
    path = (
        rows.join(hours, ["user_session", "hour"])
        .select(
            "event.category",
            "bought_before",
            F.coalesce(F.lead("event").over(in_hour), "next_hour").alias("next"),
            F.bool_or("event.buys").over(in_hour).alias("bought"),
        )
        .where(~F.col("bought_before") & ~F.col("bought"))
    )
    buys = F.coalesce("next.buys", F.lit(False))
    return path.groupBy(F.col("category").alias("category_code"), F.when(~buys, F.col("next.category")).alias("to"), buys.alias("buys")).agg(
        F.count(F.lit(1)).alias("moves")
    )


def purchase_chances(chances: DataFrame, direct: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """category_code and the chance to end in a purchase from there.

    ``chances`` (category_code, to, chance) are those of moving on, ``direct`` (category_code,
    bought) those of buying at once.  Every round joins the table of moves with itself and so
    doubles the moves looked ahead.  Both tables are bounded by the category list.
    """
    chances, bought = materialize(chances), materialize(direct)
    # The tables are small and the work on them is not, so Spark is told how far to spread it.
    tasks = chances.sparkSession.sparkContext.defaultParallelism
    while True:
        later = chances.join(bought.select(F.col("category_code").alias("to"), F.col("bought").alias("then")), "to")
        later = later.select("category_code", (F.col("chance") * F.col("then")).alias("bought"))
        bought = materialize(bought.unionByName(later).groupBy("category_code").agg(F.sum("bought").alias("bought")))
        further = chances.select(F.col("category_code").alias("to"), F.col("to").alias("after"), F.col("chance").alias("then"))
        chances = materialize(
            chances.repartition(tasks, "category_code").join(F.broadcast(further), "to")
            .groupBy("category_code", F.col("after").alias("to"))
            .agg(F.sum(F.col("chance") * F.col("then")).alias("chance"))
        )
        open_share = chances.groupBy("category_code").agg(F.sum("chance").alias("open")).agg(F.max("open")).first()[0]
        if (open_share or 0) < tolerance:
            return bought


def purchase_path_value(silver: DataFrame) -> DataFrame:
    """Per category on any path to a purchase or exit: moves from it, direct purchases, and the chance to end in a purchase."""
    moves = materialize(session_moves(silver))
    totals = moves.groupBy("category_code").agg(
        F.sum("moves").alias("moves"), F.coalesce(F.sum(F.when(F.col("buys"), F.col("moves"))), F.lit(0)).alias("direct_purchases")
    )
    total = totals.select("category_code", F.col("moves").alias("total"))
    chances = moves.where(F.col("to").isNotNull()).join(total, "category_code").select("category_code", "to", (F.col("moves") / F.col("total")).alias("chance"))
    direct = totals.select("category_code", (F.col("direct_purchases") / F.col("moves")).alias("bought"))
    return totals.join(purchase_chances(chances, direct), "category_code").select(
        "category_code", "moves", "direct_purchases", F.least("bought", F.lit(1.0)).alias("purchase_probability")
    )
