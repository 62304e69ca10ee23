"""Table names, lake schemas and the market constants the rules depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# Dataset (lake table) names, also used as the dataset label in reports.
DAY_AHEAD = "day_ahead_prices"
INTRADAY = "intraday_prices"
LOAD = "total_load"
GENERATION = "generation"
DATASETS = (DAY_AHEAD, INTRADAY, LOAD, GENERATION)

# Raw landing feed per dataset.
FEED_OF = {
    DAY_AHEAD: "dayahead_feed",
    INTRADAY: "intraday_feed",
    LOAD: "load_feed",
    GENERATION: "generation_feed",
}

# Valid price band in EUR/MWh, both ends inclusive.
PRICE_MIN = -500.0
PRICE_MAX = 4000.0

# Texts that mark a missing number (compared trimmed and lower-cased).
MISSING_MARKERS = ("nan", "null", "none", "")

# Generation: the wide fuel columns and the word a production-type label must
# contain (case-insensitively) to fill it.  When several labels contain the
# word, the first label in code-point order wins.
FUEL_WORDS = (
    ("solar_mw", "solar"),
    ("wind_onshore_mw", "wind onshore"),
    ("wind_offshore_mw", "wind offshore"),
    ("gas_mw", "gas"),
    ("hard_coal_mw", "coal"),
    ("nuclear_mw", "nuclear"),
)
FUEL_COLUMNS = tuple(c for c, _ in FUEL_WORDS)
RENEWABLE_COLUMNS = ("solar_mw", "wind_onshore_mw", "wind_offshore_mw")
GENERATION_MEASURE = "Actual Aggregated"
ACTUAL_LOAD_SERIES = "Actual Load"

# Peak block: UTC (or local) hours 8 <= h < 20.
PEAK_START_HOUR = 8
PEAK_END_HOUR = 20

# Thermal plant parameters: efficiency and emission factor (t CO2 / MWh).
GAS_EFFICIENCY = 0.50
GAS_EMISSION_FACTOR = 0.202
COAL_EFFICIENCY = 0.38
COAL_EMISSION_FACTOR = 0.340

LINEAGE_FIELDS = [
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("record_id", T.LongType(), True),
]
PARTITION_FIELDS = [
    T.StructField("zone", T.StringType(), True),
    T.StructField("year", T.StringType(), True),
    T.StructField("month", T.StringType(), True),
]
PARTITION_COLUMNS = ["zone", "year", "month"]


def _table(value_fields):
    return T.StructType(
        [T.StructField("timestamp", T.TimestampType(), True)]
        + value_fields + LINEAGE_FIELDS + PARTITION_FIELDS)


# Stored lake tables: payload, lineage of the surviving delivery, partitions.
LAKE_SCHEMAS = {
    DAY_AHEAD: _table([T.StructField("price_eur_mwh", T.DoubleType(), True)]),
    INTRADAY: _table([T.StructField("vwap_eur_mwh", T.DoubleType(), True),
                      T.StructField("volume_mw", T.DoubleType(), True)]),
    LOAD: _table([T.StructField("load_mw", T.DoubleType(), True)]),
    GENERATION: _table([T.StructField(c, T.DoubleType(), True) for c in FUEL_COLUMNS]),
}

# Long generation rows kept for incremental rebuilds of the wide table:
# the latest delivery per (timestamp, zone, psr_type) of aggregated output.
GENERATION_LONG = "generation_long"
LAKE_SCHEMAS[GENERATION_LONG] = _table([T.StructField("psr_type", T.StringType(), True),
                                        T.StructField("mw", T.DoubleType(), True)])

# Load rows of every series kept for incremental rebuilds of the load table:
# the latest valid delivery per (timestamp, zone, series).
LOAD_LONG = "total_load_long"
LAKE_SCHEMAS[LOAD_LONG] = _table([T.StructField("series", T.StringType(), True),
                                  T.StructField("load_mw", T.DoubleType(), True)])

# Prices, generation and load joined per zone-hour.
MARKET_HOURS = "market_hours"
MARKET_VALUES = ("price_eur_mwh", *FUEL_COLUMNS, "load_mw", "renewable_total_mw", "residual_load_mw", "renewable_penetration_pct")
LAKE_SCHEMAS[MARKET_HOURS] = T.StructType([
    T.StructField("timestamp", T.TimestampType(), True),
    *[T.StructField(c, T.DoubleType(), True) for c in MARKET_VALUES], *PARTITION_FIELDS])

# Mergeable summaries of a zone's market hours, a row for each UTC day.  x is the residual load, y the price.
MARKET_DAYS = "market_days"
LAKE_SCHEMAS[MARKET_DAYS] = T.StructType([
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("neg_hours", T.LongType(), True), T.StructField("total_hours", T.LongType(), True),
    *[T.StructField(c, T.DoubleType(), True) for c in (
        "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy", "min_x", "max_x", "min_y", "max_y",
        *[f"{c[:-3]}_{unit}" for c in RENEWABLE_COLUMNS for unit in ("mwh", "eur")])],
    T.StructField("prices", T.BinaryType(), True), *PARTITION_FIELDS])

# Columns a clean table exposes to readers (lineage stays in storage).
VALUE_COLUMNS = {
    DAY_AHEAD: ["price_eur_mwh"],
    INTRADAY: ["vwap_eur_mwh", "volume_mw"],
    LOAD: ["load_mw"],
    GENERATION: list(FUEL_COLUMNS),
}


def public_columns(dataset: str) -> list[str]:
    return ["timestamp", "zone", *VALUE_COLUMNS[dataset], "year", "month"]


def stored_columns(dataset: str) -> list[str]:
    return [f.name for f in LAKE_SCHEMAS[dataset].fields]


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), False),
    T.StructField("record_id", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("reasons", T.ArrayType(T.StringType(), False), True),
])
