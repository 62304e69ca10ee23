"""What a battery could have earned on the day-ahead market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_profit(prices: Column, capacity_mwh: int, efficiency: float) -> Column:
    """Highest earnings over an array of hourly prices in time order.

    For every amount that can be in store, the best result so far is carried from hour to hour; null marks an amount
    that no schedule reaches.  What is bought must be sold again, so a day never fills more than half its hours."""
    levels = F.array(F.lit(0.0), *[F.lit(None).cast("double")] * min(capacity_mwh, 12))

    def next_hour(best: Column, price: Column) -> Column:
        return F.transform(best, lambda rest, level: F.greatest(
            rest, F.get(best, level - 1) - price, F.get(best, level + 1) + F.lit(float(efficiency)) * price))

    return F.get(F.aggregate(prices, levels, next_hour), F.lit(0))


def storage_arbitrage(prices: DataFrame, capacity_mwh: int = 4, efficiency: float = 0.85) -> DataFrame:
    """Per zone and UTC day: hours with a price and the most that a battery could have earned.

    It starts and ends the day empty.  In an hour it buys and stores 1 MWh, takes 1 MWh out and sells `efficiency`
    MWh of it, or rests.  An hour's price is the mean of its prices; hours without one are passed over."""
    if capacity_mwh < 0 or capacity_mwh != int(capacity_mwh):
        raise ValueError("capacity_mwh must be a whole number, 0 or more")
    hourly = (prices.groupBy("zone", F.date_trunc("hour", "timestamp").alias("hour"))
              .agg(F.avg("price_eur_mwh").alias("price")))
    days = hourly.groupBy("zone", F.to_date("hour").alias("date")).agg(
        F.array_sort(F.collect_list(F.struct("hour", "price"))).alias("curve"))
    return days.select("zone", "date", F.size("curve").cast("long").alias("hours"),
                       best_profit(F.col("curve.price"), int(capacity_mwh), efficiency).alias("profit_eur"))
