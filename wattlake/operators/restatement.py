"""Monthly figures as they were known at month close, beside the final ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.functions.parsing import normalize_zone
from wattlake.operators import ingest
from wattlake.operators.dimension import bounded_broadcast

_COMPARED = ("price_eur_mwh", "load_mw", *S.FUEL_COLUMNS)


def month_close(timestamp: str, close_days: int) -> Column:
    """The instant at which the month of a time closes: `close_days` days after its end, UTC."""
    return F.date_add(F.add_months(F.trunc(timestamp, "month"), 1), close_days).cast("timestamp")


def known_at_close(checked: ingest.Checked, close_days: int) -> ingest.Checked:
    """The rows that had been delivered when their month closed."""
    return ingest.Checked(checked.dataset, checked.rows.where(F.col("ingested_at") < month_close("timestamp", close_days)))


def load_known_at_close(feed: DataFrame, zones: DataFrame, close_days: int) -> ingest.Checked:
    """The load rows delivered before their month closed, of the series that counted then.

    A zone that named its actual series only later still went by its unnamed one."""
    actual = F.coalesce(F.col("series") == S.ACTUAL_LOAD_SERIES, F.lit(False))
    named = (feed.where(actual).groupBy(normalize_zone("bidding_zone").alias("_named_zone"))
             .agg(F.min("ingested_at").alias("_named_at")))
    nobody = feed.sparkSession.createDataFrame([], "zone string")
    rows = ingest.check_load(feed, zones, actual_zones=nobody).rows
    rows = rows.join(bounded_broadcast(named), F.col("zone") == F.col("_named_zone"), "left")
    by_name = F.coalesce(F.col("_named_at") < month_close("timestamp", close_days), F.lit(False))
    chosen = F.when(by_name, actual).otherwise(F.col("series").isNull())
    return known_at_close(ingest.Checked(S.LOAD, rows.withColumn("usable", chosen & F.col("load_mw").isNotNull())), close_days)


def _figures(state: str) -> list[Column]:
    """The monthly figures of one state, null if it has no hours."""
    price, solar = F.col(f"{state}.price_eur_mwh"), F.col(f"{state}.solar_mw")
    hours, sold = F.count(price), F.sum(solar)
    return [F.when(hours > 0, hours).alias(f"hours_{state}"), F.avg(price).alias(f"base_price_{state}"),
            F.when(hours > 0, F.count_if(price < 0)).alias(f"neg_hours_{state}"),
            F.when(sold > 0, F.sum(solar * price) / sold).alias(f"solar_capture_price_{state}"),
            F.avg(f"{state}.renewable_penetration_pct").alias(f"avg_penetration_pct_{state}")]


def restated_months(closed: DataFrame, final: DataFrame) -> DataFrame:
    """Monthly figures of two states of the joined market hours, side by side, and the hours that differ."""
    def state(market: DataFrame, name: str) -> DataFrame:
        return market.select("timestamp", "zone", F.struct(*_COMPARED, "renewable_penetration_pct").alias(name))

    both = state(closed, "closed").join(state(final, "final"), ["timestamp", "zone"], "full")
    same = F.lit(True)
    for column in _COMPARED:
        same = same & F.col(f"closed.{column}").eqNullSafe(F.col(f"final.{column}"))
    months = ingest.add_partition_columns(both).groupBy("zone", "year", "month").agg(
        *_figures("closed"), *_figures("final"), F.count_if(~same).alias("restated_hours"))
    pairs = [c.removesuffix("_closed") for c in months.columns if c.endswith("_closed")]
    return months.select("zone", "year", "month", *[f"{c}_{s}" for c in pairs for s in ("closed", "final")], "restated_hours")
