"""Energy by production type, for zones that report at different intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake import schemas as S
from wattlake.operators.dedup import LINEAGE, latest_per_key
from wattlake.operators.ingest import add_partition_columns, normalized

#: Words in the labels of renewable production types.
RENEWABLE_WORDS = ("solar", "wind onshore", "wind offshore", "hydro", "biomass", "geothermal")
CONSUMPTION_MEASURE = "Actual Consumption"
_SERIES = ["zone", "psr_type", "measure"]
_DAY_OF_SERIES = [*_SERIES, "_day"]


def day_ends(rows: DataFrame) -> DataFrame:
    """One row for each `_day` of a (zone, psr_type, measure) series: the last time before it and the first one after it.

    Repeated deliveries don't matter, so the raw rows serve, and are summed up before they are shuffled."""
    by_day = Window.partitionBy(*_SERIES).orderBy("_day")
    return (rows.groupBy(*_DAY_OF_SERIES).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
            .select(*_DAY_OF_SERIES, F.lead("_first").over(by_day).alias("_after"), F.lag("_last").over(by_day).alias("_before")))


def with_duration(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """Add `hours`, how long each row of a (zone, psr_type, measure) series holds: until the next one, at most 1.

    The last row lasts as long as the one before it, a single row 1 hour.  Neighbours are looked up within a day
    (`_day`, UTC); what lies beyond its ends comes from `ends` (`day_ends`), so no task orders a whole series."""
    in_day = Window.partitionBy(*_DAY_OF_SERIES).orderBy("timestamp")
    rows = (rows.withColumns({"_next": F.lead("timestamp").over(in_day), "_previous": F.lag("timestamp").over(in_day)})
            .join(ends, _DAY_OF_SERIES))
    at, following, previous = (F.unix_micros(c) for c in (
        F.col("timestamp"), F.coalesce("_next", "_after"), F.coalesce("_previous", "_before")))
    hours = F.least(F.lit(1.0), F.coalesce(following - at, at - previous, F.lit(3_600_000_000)) / 3_600_000_000)
    return rows.withColumn("hours", hours).drop("_day", "_next", "_previous", "_after", "_before")


def generation_mix(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone, month and production type: energy produced and consumed, and shares of the zone's output.

    Counts the latest delivery of every row with a readable time, a known zone and an output that is not negative."""
    rows = normalized(feed, zones).where(
        F.col("timestamp").isNotNull() & F.col("zone_known") & (F.col("mw") >= 0) & ~F.isnan("mw"))
    rows = rows.select("timestamp", *_SERIES, "mw", *LINEAGE, F.to_date("timestamp").alias("_day"))
    # one shuffle by the day of a series serves both the choice of deliveries and the neighbours in time
    latest = latest_per_key(rows.repartition(*_DAY_OF_SERIES), [*_DAY_OF_SERIES, "timestamp"], ["mw"])
    energy = with_duration(latest, day_ends(rows)).withColumn("mwh", F.col("mw") * F.col("hours"))

    def total(measure: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col("mwh"))), F.lit(0.0))

    month = ["zone", "year", "month"]
    mix = add_partition_columns(energy).groupBy(*month, "psr_type").agg(
        total(S.GENERATION_MEASURE).alias("output_mwh"), total(CONSUMPTION_MEASURE).alias("consumption_mwh"))
    label = F.lower("psr_type")
    renewable = F.lit(False)
    for word in RENEWABLE_WORDS:
        renewable = renewable | label.contains(word)
    # a few rows for each zone and month
    within = Window.partitionBy(*month)
    whole = F.sum("output_mwh").over(within)
    share = F.when(whole > 0, 100.0 * F.col("output_mwh") / whole).otherwise(0.0)
    return (mix.withColumns({"renewable": renewable, "share_pct": share})
            .withColumn("renewable_share_pct", F.coalesce(F.sum(F.when(F.col("renewable"), F.col("share_pct"))).over(within), F.lit(0.0)))
            .select(*month, "psr_type", "output_mwh", "consumption_mwh", "renewable", "share_pct", "renewable_share_pct"))
