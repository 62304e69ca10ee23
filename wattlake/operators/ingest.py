"""Ingest rules: raw landing feed -> clean table rows + quarantined rows.

Every raw row gets its parsed ``timestamp``, canonical ``zone``, an ``ok`` flag and
the sorted reason codes (``reasons``).  Rows with no reason are valid; valid rows collapse
to one row per key, latest delivery wins.  Rejected rows keep
``dataset, record_id, batch_id, reasons`` for the quarantine table.

All rules are column expressions plus one broadcast dimension join, so the
whole check runs in one whole-stage-codegen span per feed partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.functions.parsing import (
    normalize_zone,
    number_status,
    parse_plain_number,
    parse_utc_timestamp,
)
from wattlake.operators.dedup import latest_per_key
from wattlake.operators.dimension import code_set, flag_known_zone

LINEAGE_COLS = ["ingested_at", "batch_id", "record_id"]


@dataclass(frozen=True)
class Checked:
    """A raw feed with parsed columns, per-row ``ok``/``reasons`` and ``usable``.

    ``usable`` is false for rows a feed drops silently (an unused load series,
    a missing load value); such rows are neither valid nor quarantined.
    """

    dataset: str
    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        """Rows with no reason; the reason array itself is never built here."""
        return self.rows.where(F.col("ok") & F.col("usable"))

    @property
    def rejected(self) -> DataFrame:
        """Quarantine rows: dataset, record_id, batch_id, reasons."""
        return self.rejected_deliveries.select(F.lit(self.dataset).alias("dataset"), "record_id", "batch_id", "reasons")

    @property
    def rejected_deliveries(self) -> DataFrame:
        """Rejected rows with the time they were delivered, as the stored quarantine takes them."""
        return (self.rows.where(~F.col("ok") & F.col("usable"))
                .select("record_id", "batch_id", "reasons", "ingested_at"))


def reason_array(*pairs: tuple[Column, str]) -> Column:
    """Sorted array of the codes whose condition is true (never NULL)."""
    codes = [F.when(cond, F.lit(code)) for cond, code in pairs]
    return F.array_sort(F.array_compact(F.array(*codes)))


def no_reason(*pairs: tuple[Column, str]) -> Column:
    """True when no condition holds (a NULL condition does not hold)."""
    hit = F.lit(False)
    for cond, _ in pairs:
        hit = hit | F.coalesce(cond, F.lit(False))
    return ~hit


def with_reasons(rows: DataFrame, *pairs: tuple[Column, str]) -> DataFrame:
    """Add ``ok`` (no reason applies) and ``reasons`` (sorted codes)."""
    return rows.withColumns({"ok": no_reason(*pairs), "reasons": reason_array(*pairs)})


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are costly to compute, each computed once per row.

    Spark copies the expression of a plain column into every filter that reads
    it, so a text would be parsed again for each rule.  It never does so with
    the output of a generator."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_number(rows: DataFrame, text: str, value: str, status: str) -> DataFrame:
    """Parse ``text`` once into ``value`` and ``status`` ('ok'/'missing'/'bad')."""
    rows = with_parsed(rows, **{value: parse_plain_number(text)})
    return rows.withColumn(status, F.when(F.col(value).isNotNull(), F.lit("ok")).otherwise(number_status(text)))


def add_partition_columns(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """``year`` (4-digit text) and ``month`` (2-digit text) of the UTC time."""
    return df.withColumns({"year": F.date_format(ts, "yyyy"), "month": F.date_format(ts, "MM")})


def normalized(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw feed + ``timestamp`` (UTC), ``zone`` (canonical), ``zone_known``."""
    base = with_parsed(feed, timestamp=parse_utc_timestamp("ts_text"), zone=normalize_zone("bidding_zone"))
    return flag_known_zone(base, zones)


def _key_reasons() -> list[tuple[Column, str]]:
    return [(F.col("timestamp").isNull(), "bad_timestamp"),
            (~F.col("zone_known"), "unknown_zone")]


def _price_reasons(status_col: str, value: str) -> list[tuple[Column, str]]:
    status = F.col(status_col)
    return [(status == "missing", "missing_price"),
            (status == "bad", "bad_price"),
            ((status == "ok") & ~F.col(value).between(S.PRICE_MIN, S.PRICE_MAX), "out_of_range")]


# ---------------------------------------------------------------- day-ahead

def check_day_ahead(feed: DataFrame, zones: DataFrame) -> Checked:
    rows = with_number(normalized(feed, zones), "price_text", "price_eur_mwh", "_price_status")
    rows = with_reasons(rows, *_key_reasons(), *_price_reasons("_price_status", "price_eur_mwh"))
    return Checked(S.DAY_AHEAD, rows.withColumn("usable", F.lit(True)))


def clean_day_ahead(checked: Checked) -> DataFrame:
    out = latest_per_key(checked.valid, ["timestamp", "zone"], ["price_eur_mwh", *LINEAGE_COLS])
    return add_partition_columns(out)


# ----------------------------------------------------------------- intraday

def check_intraday(feed: DataFrame, zones: DataFrame) -> Checked:
    rows = with_number(normalized(feed, zones), "vwap_text", "vwap_eur_mwh", "_vwap_status")
    rows = with_number(rows, "volume_text", "_volume", "_volume_status")
    vol_status = F.col("_volume_status")
    rows = rows.withColumn("volume_mw", F.when(vol_status == "missing", F.lit(0.0)).otherwise(F.col("_volume")))
    rows = with_reasons(rows, *_key_reasons(), *_price_reasons("_vwap_status", "vwap_eur_mwh"),
                        (vol_status == "bad", "bad_volume"),
                        ((vol_status == "ok") & (F.col("volume_mw") < 0), "negative_volume"))
    return Checked(S.INTRADAY, rows.withColumn("usable", F.lit(True)))


def clean_intraday(checked: Checked) -> DataFrame:
    out = latest_per_key(checked.valid, ["timestamp", "zone"],
                         ["vwap_eur_mwh", "volume_mw", *LINEAGE_COLS])
    return add_partition_columns(out)


# --------------------------------------------------------------------- load

def actual_load_zones(feed: DataFrame) -> DataFrame:
    """Distinct canonical zones (``zone``) with a row of the 'Actual Load' series."""
    return (feed.where(F.col("series") == F.lit(S.ACTUAL_LOAD_SERIES))
            .select(normalize_zone("bidding_zone").alias("zone")).distinct())


def check_load(feed: DataFrame, zones: DataFrame, actual_zones: DataFrame | None = None) -> Checked:
    """Load rows of the chosen series with a present value.

    Per zone: if any row carries the 'Actual Load' series only those rows are
    used, otherwise only the rows without a series name.  Rows of other series
    and rows with a NULL/NaN value are dropped silently (never quarantined).
    ``actual_zones`` (column ``zone``) overrides the zones taken to send the
    actual series, for callers that see the feed in parts.
    """
    rows = normalized(feed, zones).withColumn(
        "load_mw", F.nanvl(F.col("load_mw"), F.lit(None).cast("double")))
    actual = F.col("series") == F.lit(S.ACTUAL_LOAD_SERIES)
    # A join on the zone alone must not shuffle the feed: few zones hold all
    # of it.  The codes are few, so they are broadcast after a check.
    if actual_zones is None:
        actual_zones = actual_load_zones(feed)
    with_actual = code_set(actual_zones, "_has_actual").withColumnRenamed("zone", "_az")
    rows = (rows.join(with_actual, F.col("zone") == F.col("_az"), "left").drop("_az")
            .withColumn("_has_actual", F.coalesce(F.col("_has_actual"), F.lit(False))))
    chosen = F.when(F.col("_has_actual"), F.coalesce(actual, F.lit(False))).otherwise(F.col("series").isNull())
    usable = chosen & F.col("load_mw").isNotNull()
    rows = rows.withColumn("usable", usable).drop("_has_actual")
    rows = with_reasons(rows, *_key_reasons(), (F.col("load_mw") < 0, "negative_load"))
    return Checked(S.LOAD, rows)


def clean_load(checked: Checked) -> DataFrame:
    out = latest_per_key(checked.valid, ["timestamp", "zone"], ["load_mw", *LINEAGE_COLS])
    return add_partition_columns(out)


# --------------------------------------------------------------- generation

def check_generation(feed: DataFrame, zones: DataFrame) -> Checked:
    """Per raw long row: bad time, unknown zone, negative aggregated output."""
    rows = normalized(feed, zones).withColumn("mw", F.nanvl(F.col("mw"), F.lit(None).cast("double")))
    negative = (F.col("measure") == F.lit(S.GENERATION_MEASURE)) & (F.col("mw") < 0)
    rows = with_reasons(rows, *_key_reasons(), (negative, "negative_generation"))
    return Checked(S.GENERATION, rows.withColumn("usable", F.lit(True)))


def fuel_choice_order(word: str) -> Column:
    """Ordering for one fuel column, smallest first: the first matching label
    in code-point order, and within that label the latest delivery.  NULL for
    labels that do not contain ``word``, so they never take part.  Expects
    the lower-cased label in ``_psr_lower``."""
    matches = F.col("_psr_lower").contains(word)
    return F.when(matches, F.struct(
        F.col("psr_type"), -F.unix_micros("ingested_at"), -F.col("batch_id"), -F.col("record_id")))


def wide_generation(long_rows: DataFrame) -> DataFrame:
    """Long generation rows -> one row per (timestamp, zone), six fuel columns.

    ``long_rows`` are rows with a valid key and measure 'Actual Aggregated'
    (repeated deliveries allowed).  One aggregation does both the per-label
    latest-delivery choice and the pivot, so the feed shuffles once, after a
    map-side partial aggregation.  A zone-hour whose chosen value is negative
    is dropped (it is quarantined per raw row).
    """
    aggs = [F.min_by(F.col("mw"), fuel_choice_order(word)).alias(col) for col, word in S.FUEL_WORDS]
    aggs += [F.max(c).alias(c) for c in LINEAGE_COLS]
    # lower-case the label once per row, not once per fuel column
    long_rows = long_rows.withColumn("_psr_lower", F.lower(F.col("psr_type")))
    wide = long_rows.groupBy("timestamp", "zone").agg(*aggs)
    negative = F.lit(False)
    for col in S.FUEL_COLUMNS:
        negative = negative | F.coalesce(F.col(col) < 0, F.lit(False))
    wide = wide.where(~negative).withColumns(
        {c: F.coalesce(F.col(c), F.lit(0.0)) for c in S.FUEL_COLUMNS})
    return add_partition_columns(wide)


def generation_candidates(checked: Checked) -> DataFrame:
    """Rows that may fill a fuel column: valid key, aggregated output."""
    r = checked.rows
    return r.where(F.col("timestamp").isNotNull() & F.col("zone_known")
                   & (F.col("measure") == F.lit(S.GENERATION_MEASURE)))


def clean_generation(checked: Checked) -> DataFrame:
    return wide_generation(generation_candidates(checked))


CHECKS = {
    S.DAY_AHEAD: check_day_ahead,
    S.INTRADAY: check_intraday,
    S.LOAD: check_load,
    S.GENERATION: check_generation,
}
CLEANERS = {
    S.DAY_AHEAD: clean_day_ahead,
    S.INTRADAY: clean_intraday,
    S.LOAD: clean_load,
    S.GENERATION: clean_generation,
}


def stored_rows(dataset: str, clean: DataFrame) -> DataFrame:
    """Clean rows in lake column order (payload, lineage, partitions)."""
    return clean.select(*S.stored_columns(dataset))


def public_rows(dataset: str, clean: DataFrame) -> DataFrame:
    """Clean rows with the reader-facing columns."""
    return clean.select(*S.public_columns(dataset))
