"""Joins of the clean tables on ``(timestamp, zone)`` and per-hour fundamentals.

The clean tables are aggregation outputs hash-partitioned on
``(timestamp, zone)``, so these equi-joins run as sort-merge joins without a
further exchange of their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.operators.series import previous_in_zone

KEY = ["timestamp", "zone"]


def renewable_total() -> F.Column:
    """solar + wind onshore + wind offshore (NULL propagates)."""
    return F.col("solar_mw") + F.col("wind_onshore_mw") + F.col("wind_offshore_mw")


def penetration_pct(renewables: str = "renewable_total_mw", load: str = "load_mw") -> F.Column:
    """100 * renewables / load where load > 0, else 0.0."""
    return F.when(F.col(load) > 0, F.lit(100.0) * F.col(renewables) / F.col(load)).otherwise(F.lit(0.0))


def with_fundamentals(df: DataFrame) -> DataFrame:
    """Add renewable_total_mw, residual_load_mw, renewable_penetration_pct."""
    df = df.withColumn("renewable_total_mw", renewable_total())
    return df.withColumns({
        "residual_load_mw": F.col("load_mw") - F.col("renewable_total_mw"),
        "renewable_penetration_pct": penetration_pct(),
    })


def generation_with_load(generation: DataFrame, load: DataFrame) -> DataFrame:
    """Inner join of generation and load per zone-hour."""
    return generation.select(*KEY, *S.FUEL_COLUMNS).join(load.select(*KEY, "load_mw"), KEY)


def zone_metrics(generation: DataFrame, load: DataFrame) -> DataFrame:
    """Generation joined with load plus renewables, residual load,
    penetration and the load ramp against the zone's previous joined hour."""
    df = with_fundamentals(generation_with_load(generation, load))
    df = previous_in_zone(df, "load_mw", "_prev_load")
    df = df.withColumn("load_mw_ramp_mw_h",
                       F.coalesce(F.col("load_mw") - F.col("_prev_load"), F.lit(0.0)))
    return df.select(*KEY, *S.FUEL_COLUMNS, "load_mw", "renewable_total_mw",
                     "residual_load_mw", "renewable_penetration_pct", "load_mw_ramp_mw_h")


def residual_load(generation: DataFrame, load: DataFrame) -> DataFrame:
    """Residual load = load - (solar + wind) per zone-hour in both tables."""
    df = generation_with_load(generation, load).withColumn("total_renewable_mw", renewable_total())
    return df.select(*KEY, "total_renewable_mw",
                     (F.col("load_mw") - F.col("total_renewable_mw")).alias("residual_load_mw"))


def market_join(prices: DataFrame, generation: DataFrame, load: DataFrame) -> DataFrame:
    """Zone-hours present in prices, generation and load, with fundamentals."""
    df = (prices.select(*KEY, "price_eur_mwh")
          .join(generation.select(*KEY, *S.FUEL_COLUMNS), KEY)
          .join(load.select(*KEY, "load_mw"), KEY))
    df = with_fundamentals(df)
    return df.select(*KEY, "price_eur_mwh", *S.FUEL_COLUMNS, "load_mw", "renewable_total_mw",
                     "residual_load_mw", "renewable_penetration_pct")


def price_generation_join(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """Each zone-hour's price beside its generation mix."""
    df = prices.select(*KEY, "price_eur_mwh").join(generation.select(*KEY, *S.FUEL_COLUMNS), KEY)
    return df.select(*KEY, "price_eur_mwh", "solar_mw",
                     (F.col("wind_onshore_mw") + F.col("wind_offshore_mw")).alias("total_wind_mw"),
                     "gas_mw", "hard_coal_mw", "nuclear_mw")


def consolidated_snapshot(prices: DataFrame, intraday: DataFrame, load: DataFrame,
                          generation: DataFrame) -> DataFrame:
    """One record per zone-hour present in any table.

    Built as a union of the four tables followed by one aggregation on the
    key, instead of a chain of full outer joins: one shuffle, combined
    map-side, and no coalesced join keys to re-partition on.
    """
    null = F.lit(None).cast("double")
    cols = ["day_ahead_price", "intraday_vwap", "total_load", "solar", "wind_onshore",
            "wind_offshore", "gas", "coal"]

    def part(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
        return df.select(*KEY, *[F.col(mapping[c]).alias(c) if c in mapping else null.alias(c)
                                 for c in cols])

    stacked = (part(prices, {"day_ahead_price": "price_eur_mwh"})
               .unionByName(part(intraday, {"intraday_vwap": "vwap_eur_mwh"}))
               .unionByName(part(load, {"total_load": "load_mw"}))
               .unionByName(part(generation, {"solar": "solar_mw", "wind_onshore": "wind_onshore_mw",
                                              "wind_offshore": "wind_offshore_mw", "gas": "gas_mw",
                                              "coal": "hard_coal_mw"})))
    out = stacked.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in cols])
    fuels = ["solar", "wind_onshore", "wind_offshore", "gas", "coal"]
    return out.select(*KEY, "day_ahead_price", "intraday_vwap", "total_load",
                      *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in fuels])
