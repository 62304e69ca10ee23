"""Forecast day-ahead prices from what was known on the day before.

A linear model weighs a few predictors: yesterday's price at the same time, the same time over the last week, the
price level of yesterday and of the last week, and how much more of its demand than usual a zone left to
dispatchable plants yesterday.  All are prices or shares, so one model serves every zone.  Spark ML fits it from the
sums of products of the training rows, which one aggregation yields.

Every predictor of a day uses earlier days only, and the model only days before `train_until`: rows of later days
change no forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREDICTORS = ("yesterday", "week", "yesterday_level", "week_level", "residual_surplus", "weekend", "monday")
_EPOCH = "1970-01-01"


def _days_before(partition: list[str], first: int, last: int):
    """The window from `first` to `last` days before a row's own day."""
    return Window.partitionBy(*partition).orderBy("day").rangeBetween(-first, -last)


def _with_day(df: DataFrame) -> DataFrame:
    """`day` counts days since 1970 in UTC, `at` is the second of the day."""
    return df.withColumns({"day": F.datediff(F.to_date("timestamp"), F.lit(_EPOCH).cast("date")),
                           "at": F.pmod(F.unix_seconds("timestamp"), F.lit(86_400))})


def price_predictors(prices: DataFrame, residual: DataFrame) -> DataFrame:
    """The rows of `prices` (timestamp, zone, price_eur_mwh) with the predictors of each.

    `residual` holds timestamp, zone, total_renewable_mw and residual_load_mw.  Where a zone lacks the hour, the next wider average
    stands in; without any earlier price of the zone, the predictors are null.
    """
    price, same_time = F.col("price_eur_mwh"), ["zone", "at"]
    # a partition holds one value for each day of a zone and time of day
    rows = _with_day(prices).withColumns({
        "_yesterday": F.avg(price).over(_days_before(same_time, 1, 1)),
        "_week": F.avg(price).over(_days_before(same_time, 7, 1))})
    levels = rows.groupBy("zone", "day").agg(F.avg(price).alias("_mean"))
    levels = levels.select("zone", "day", *[
        F.avg("_mean").over(_days_before(["zone"], n, 1)).alias(name)
        for name, n in (("_yesterday_level", 1), ("_week_level", 7), ("_level", 1 << 20))])

    load = F.col("residual_load_mw") + F.col("total_renewable_mw")
    share = _with_day(residual).withColumn("_share", F.when(load > 0, F.col("residual_load_mw") / load))
    surplus = share.select("zone", "at", (F.col("day") + 1).alias("day"), (
        F.col("_share") - F.avg("_share").over(_days_before(same_time, 7, 1))).alias("_surplus"))

    known = F.coalesce("_week_level", "_level")
    week = F.coalesce(F.col("_week"), known)
    weekday = F.weekday("timestamp")
    return (rows.join(levels, ["zone", "day"], "left").join(surplus, ["zone", "day", "at"], "left").select(
        "timestamp", "zone", "price_eur_mwh", F.coalesce(F.col("_yesterday"), week).alias("yesterday"), week.alias("week"),
        F.coalesce(F.col("_yesterday_level"), known).alias("yesterday_level"), known.alias("week_level"),
        (F.coalesce(F.col("_surplus"), F.lit(0.0)) * F.abs(known)).alias("residual_surplus"),
        (F.when(weekday >= 5, known).otherwise(0.0)).alias("weekend"), (F.when(weekday == 0, known).otherwise(0.0)).alias("monday")))


def _before(day: date) -> Column:
    return F.col("timestamp") < F.lit(day).cast("timestamp")


def forecast_prices(prices: DataFrame, residual: DataFrame, train_until: date) -> DataFrame:
    """(timestamp, zone, price_eur_mwh, forecast_eur_mwh) of every price from midnight UTC of `train_until` on.

    A zone without earlier prices gets the mean of all training prices.  With nothing to learn from, the forecast is
    yesterday's price or its stand-in, and 0 where there is none.
    """
    rows = price_predictors(prices, residual)
    training = rows.where(_before(train_until) & F.col("week_level").isNotNull())
    count, mean = rows.where(_before(train_until)).agg(F.count(F.when(F.col("week_level").isNotNull(), 1)), F.avg("price_eur_mwh")).first()
    forecast = F.col("yesterday")
    if count:
        assembled = VectorAssembler(inputCols=list(PREDICTORS), outputCol="predictors").transform(training)
        model = LinearRegression(featuresCol="predictors", labelCol="price_eur_mwh", solver="normal", regParam=1e-6).fit(assembled)
        weighted = (F.lit(float(w)) * F.col(name) for name, w in zip(PREDICTORS, model.coefficients, strict=True))
        forecast = sum(weighted, F.lit(float(model.intercept)))
    return rows.where(~_before(train_until)).select(
        "timestamp", "zone", "price_eur_mwh", F.coalesce(forecast, F.lit(float(mean or 0.0))).alias("forecast_eur_mwh"))
