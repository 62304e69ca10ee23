"""When thermal plants would run at a profit, from prices and fuel quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.dedup import latest_per_key
from wattlake.operators.dimension import bounded_broadcast
from wattlake.operators.ingest import add_partition_columns
from wattlake.operators.spreads import MAX_FUEL_DAYS

COMMODITIES = ("gas", "coal", "carbon")
#: Plant: (efficiency, tonnes of CO2 per MWh of electricity).
PLANTS = {"gas": (0.50, 0.202), "coal": (0.38, 0.340)}


def fuel_prices_by_day(quotes: DataFrame, hubs: DataFrame) -> DataFrame:
    """Price of each commodity on every day from its first quote to the last quoted day.

    The mean over hubs of the latest quoted day counts, so weekends carry
    Friday's price.  Coal, quoted per tonne, is converted to EUR/MWh by the
    energy content of its hub; hubs without one do not count."""
    quotes = latest_per_key(quotes.where(F.col("price").isNotNull() & ~F.isnan("price")),
                            ["trade_date", "commodity", "hub"], ["price"], order=F.struct("published_at", "quote_id"))
    content = hubs.select("hub", "mwh_per_t").where((F.col("mwh_per_t") > 0) & ~F.isnan("mwh_per_t"))
    per_mwh = F.when(F.col("commodity") == "coal", F.col("price") / F.col("mwh_per_t")).otherwise(F.col("price"))
    daily = (quotes.join(content, "hub", "left").withColumn("price", per_mwh)
             .where(F.col("price").isNotNull() & F.col("commodity").isin(*COMMODITIES))
             .groupBy("commodity", "trade_date").agg(F.avg("price").alias("price")))
    last = daily.agg(F.max("trade_date")).first()[0]
    following = F.lead("trade_date").over(Window.partitionBy("commodity").orderBy("trade_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date"))
    days = daily.withColumn("until", until).select(
        "commodity", "price", F.explode(F.sequence("trade_date", "until")).alias("day"))
    return days.groupBy("day").agg(*[F.max(F.when(F.col("commodity") == c, F.col("price"))).alias(c) for c in COMMODITIES])


def plant_dispatch(prices: DataFrame, fuels: DataFrame) -> DataFrame:
    """Profitable hours and margin of a gas and a coal plant, per zone and month.

    Counts the price rows that have all three fuel prices; days after the last
    quoted one use its prices."""
    last = fuels.agg(F.max("day")).first()[0]
    rows = (prices.withColumn("day", F.least(F.to_date("timestamp"), F.lit(last).cast("date")))
            .join(bounded_broadcast(fuels.dropna(), MAX_FUEL_DAYS), "day"))
    totals = [F.count(F.lit(1)).alias("hours")]
    for plant, (efficiency, emission) in PLANTS.items():
        margin = F.col("price_eur_mwh") - F.col(plant) / efficiency - F.col("carbon") * emission
        totals += [F.count_if(margin > 0).alias(f"{plant}_hours"),
                   F.sum(F.greatest(margin, F.lit(0.0))).alias(f"{plant}_margin_eur_per_mw")]
    return add_partition_columns(rows).groupBy("zone", "year", "month").agg(*totals)
