"""Which shoppers will buy in the coming week, learnt from the weeks before it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import count_type
from shoplake.session import materialize

WEEK = dt.timedelta(days=7)

# Past weeks that serve as examples.
WEEKS = 3

MEASURES = ["views", "carts", "purchases"]

# Days after which a past event counts a third as much.
FADE_DAYS = [3.0, 21.0]


def behaviour(daily: DataFrame, start: dt.date) -> DataFrame:
    """Per user seen before ``start``: how much they did, lately and over all, and how long ago they came and bought."""
    age = F.date_diff(F.lit(start), "event_date")
    faded = [
        F.log1p(F.sum(F.col(c) * F.exp(-age / days))).alias(f"{c}_{int(days)}") for c in MEASURES for days in FADE_DAYS
    ]
    return (
        daily.where(F.col("event_date") < F.lit(start))
        .groupBy("user_id")
        .agg(
            *faded,
            F.log1p(F.count(F.lit(1))).alias("days_seen"),
            F.log(F.min(age)).alias("last_seen"),
            (1 / F.coalesce(F.min(F.when(F.col("purchases") > 0, age)), F.lit(1000))).alias("last_bought"),
        )
    )


def with_outcome(users: DataFrame, daily: DataFrame, start: dt.date) -> DataFrame:
    """``users`` with ``purchased``: whether they bought in the week from ``start`` on."""
    week = daily.where(F.col("event_date").between(F.lit(start), F.lit(start + WEEK - dt.timedelta(days=1))))
    buyers = week.where(F.col("purchases") > 0).select("user_id", F.lit(True).alias("purchased")).distinct()
    return users.join(buyers, "user_id", "left").withColumn("purchased", F.coalesce("purchased", F.lit(False)))


def next_week_buyers(silver: DataFrame) -> DataFrame:
    """user_id, purchase_probability and purchased for the seven days up to the latest event_date of ``silver``.

    Every user seen before that week has a row.  A logistic regression is fitted, on the
    executors, to what users had done before each of the weeks preceding it and whether they
    then bought; nothing of the scored week enters a probability.  Without any past week to
    learn from, every probability is 0.
    """
    daily = materialize(
        silver.groupBy("user_id", "event_date").agg(*(count_type(c.removesuffix("s")).alias(c) for c in MEASURES))
    )
    latest = daily.agg(F.max("event_date")).first()[0]
    start = (latest or dt.date(1970, 1, 1)) - WEEK + dt.timedelta(days=1)
    users = with_outcome(behaviour(daily, start), daily, start)
    features = [c for c in users.columns if c not in ("user_id", "purchased")]
    past = [with_outcome(behaviour(daily, start - i * WEEK), daily, start - i * WEEK) for i in range(1, WEEKS + 1)]
    examples = past[0]
    for week in past[1:]:
        examples = examples.unionByName(week)
    examples = materialize(examples.withColumn("label", F.col("purchased").cast("double")))
    if examples.select("label").distinct().count() < 2:
        return users.select("user_id", F.lit(0.0).alias("purchase_probability"), "purchased")
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(examples)
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(vectors)
    total = F.lit(float(model.intercept))
    for name, weight in zip(features, model.coefficients):
        total = total + F.col(name) * float(weight)
    return users.select("user_id", (1 / (1 + F.exp(-total))).alias("purchase_probability"), "purchased")
