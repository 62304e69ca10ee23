"""Exchange between neighbouring zones, set against their prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.parsing import normalize_zone, parse_utc_timestamp
from wattlake.operators.dedup import latest_per_key
from wattlake.operators.dimension import flag_known_zone
from wattlake.operators.ingest import add_partition_columns

FLOWS = ("scheduled_mw", "physical_mw")


def clean_flows(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """The latest delivery per (timestamp, from_zone, to_zone) with both flows.

    Rows with an unreadable time, an unknown zone, equal zones or a missing or
    negative flow do not count."""
    rows = feed.withColumn("timestamp", parse_utc_timestamp("ts_text")).where(F.col("timestamp").isNotNull())
    for side in ("from_zone", "to_zone"):
        rows = rows.withColumn(side, normalize_zone(side))
        rows = flag_known_zone(rows, zones, side).where("zone_known").drop("zone_known")
    rows = rows.where(F.col("from_zone") != F.col("to_zone"))
    for flow in FLOWS:
        rows = rows.where((F.col(flow) >= 0) & ~F.isnan(flow))
    return latest_per_key(rows, ["timestamp", "from_zone", "to_zone"], FLOWS, order=F.struct("ingested_at", "flow_id"))


def net_exchange(flows: DataFrame) -> DataFrame:
    """Net flow from zone_a to zone_b (zone_a < zone_b) per timestamp; a missing direction is 0."""
    sign = F.when(F.col("from_zone") < F.col("to_zone"), 1).otherwise(-1)
    return flows.groupBy("timestamp", F.least("from_zone", "to_zone").alias("zone_a"),
                         F.greatest("from_zone", "to_zone").alias("zone_b")).agg(
        *[F.sum(sign * F.col(flow)).alias(flow) for flow in FLOWS])


def border_congestion(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Congestion rent and hours of flow against the spread, per border and month.

    Counts the hours with a flow and a price on both sides.  An adverse hour
    moves power from the dearer to the cheaper zone."""
    hours = net_exchange(flows)
    for side in ("a", "b"):
        price = prices.select("timestamp", F.col("zone").alias(f"zone_{side}"), F.col("price_eur_mwh").alias(f"price_{side}"))
        hours = hours.join(price, ["timestamp", f"zone_{side}"])
    spread = F.col("price_b") - F.col("price_a")
    return add_partition_columns(hours).groupBy("zone_a", "zone_b", "year", "month").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("scheduled_mw").alias("net_scheduled_mwh"),
        F.sum(F.col("scheduled_mw") * spread).alias("congestion_rent_eur"),
        F.count_if(F.signum("physical_mw") * F.signum(spread) < 0).alias("adverse_hours"))
