"""Jobs that load the lake: full ingest, scheduled windows, backfills,
incremental look-back upserts, delivery merges and reloads of windows whose
ingest never completed.

Every job applies the same ingest rules (``operators.ingest``) to a slice of
the raw feeds and stores the result in ``<lake_root>/<dataset>`` partitioned
by ``zone/year/month``; rejected rows go to ``<lake_root>/_quarantine``.
``lake_root`` defaults to a new folder under the session's lake root.

Readers (``scan_zone``, ``range_*``) only read the ``lake_root`` they are given;
without one they first ingest the feed into a new lake.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.functions.parsing import normalize_zone
from wattlake.operators import ingest
from wattlake.operators.audit import open_ingest_windows
from wattlake.plans.inputs import MarketInputs
from wattlake.settings import for_each_table, join_path, new_run_folder, use_utc, utc_instant
from wattlake.sources import lake

log = logging.getLogger(__name__)

# Tables whose stored row depends on several raw rows: all fuels of an hour, or
# the series that a zone sends.  A single new row can change or remove it.
COMPOSED = (S.LOAD, S.GENERATION)

BATCH_COLUMNS = ["batch_id", "dataset", "zone_requested", "window_start", "window_end", "status"]


def _root(spark: SparkSession, lake_root: str | None, name: str) -> str:
    return lake_root or new_run_folder(spark, name)


def _ts(value) -> F.Column:
    return F.lit(utc_instant(value)).cast("timestamp")


def _sliced(checked: ingest.Checked, start=None, end=None) -> ingest.Checked:
    """Checked rows with ``start <= timestamp < end``.  Rows whose time cannot be
    read stay, so that they reach the quarantine."""
    rows = checked.rows
    untimed = F.col("timestamp").isNull()
    if start is not None:
        rows = rows.where(untimed | (F.col("timestamp") >= _ts(start)))
    if end is not None:
        rows = rows.where(untimed | (F.col("timestamp") < _ts(end)))
    return ingest.Checked(checked.dataset, rows)


def _clean(checked: ingest.Checked) -> DataFrame:
    return ingest.stored_rows(checked.dataset, ingest.CLEANERS[checked.dataset](checked))


def read_public(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return lake.read_table(spark, root, dataset).select(*S.public_columns(dataset))


# ------------------------------------------------------------- full ingest

class RejectedRowsError(ValueError):
    """A strict ingest found rows that fail the rules."""


def ingest_tables(spark: SparkSession, source_dir: str, lake_root: str,
                  datasets: Iterable[str] = S.DATASETS, strict: bool = False) -> dict[str, DataFrame]:
    """Rebuild lake tables from the whole raw feeds (overwrite) and replace
    their quarantine partitions.  Re-running on the same input rewrites the
    same rows, so the tables end unchanged.

    ``strict`` makes a delivery all-or-nothing: any rejected row fails the
    job before anything is written."""
    m = MarketInputs(spark, source_dir)
    datasets = list(datasets)
    if strict:
        for ds in datasets:
            bad = m.checked(ds).rejected.limit(1).count()
            if bad:
                raise RejectedRowsError(f"{ds}: rows fail the ingest rules; see quarantine_report")
    checked = {ds: m.checked(ds) for ds in datasets}

    def store(ds: str) -> DataFrame:
        lake.write_table(_clean(checked[ds]), lake_root, ds)
        lake.write_quarantine(checked[ds].rejected_deliveries, lake_root, ds)
        return read_public(spark, lake_root, ds)

    return dict(zip(datasets, for_each_table(spark, datasets, store), strict=True))


def ingest_day_ahead_prices(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw day-ahead feed -> clean, deduplicated, partitioned price table."""
    root = _root(spark, lake_root, "ingest_day_ahead_prices")
    return ingest_tables(spark, source_dir, root, [S.DAY_AHEAD])[S.DAY_AHEAD]


def ingest_intraday_prices(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw intraday feed -> clean VWAP and volume table."""
    root = _root(spark, lake_root, "ingest_intraday_prices")
    return ingest_tables(spark, source_dir, root, [S.INTRADAY])[S.INTRADAY]


def ingest_total_load(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw load feed -> clean actual total load table."""
    root = _root(spark, lake_root, "ingest_total_load")
    return ingest_tables(spark, source_dir, root, [S.LOAD])[S.LOAD]


def ingest_generation(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Long raw generation feed -> wide table with six fuel columns."""
    root = _root(spark, lake_root, "ingest_generation")
    return ingest_tables(spark, source_dir, root, [S.GENERATION])[S.GENERATION]


# --------------------------------------------------------- lake readers

def _price_lake(spark: SparkSession, source_dir: str, lake_root: str | None, name: str) -> tuple[str, DataFrame]:
    """The lake to read and its stored day-ahead prices.  A given lake is only
    read; without one, the feed is ingested into a new lake."""
    if lake_root is None:
        lake_root = new_run_folder(spark, name)
        ingest_tables(spark, source_dir, lake_root, [S.DAY_AHEAD])
    return lake_root, read_public(use_utc(spark), lake_root, S.DAY_AHEAD)


def scan_zone(spark: SparkSession, source_dir: str, zone: str | None = None,
              lake_root: str | None = None) -> DataFrame:
    """Read one zone's stored day-ahead prices in time order (partition-pruned).
    Default zone: the smallest stored zone code."""
    root, prices = _price_lake(spark, source_dir, lake_root, "scan_zone")
    if zone is None:
        zone = prices.agg(F.min("zone")).first()[0] or ""
    return lake.scan_zone(spark, root, S.DAY_AHEAD, zone)


def _zone_span(prices: DataFrame, zone: str):
    row = prices.where(F.col("zone") == zone).agg(F.min("timestamp"), F.max("timestamp")).first()
    # collected instants carry the driver's clock zone
    return tuple(t and t.astimezone(timezone.utc) for t in row)


def range_half_open(spark: SparkSession, source_dir: str, zone: str | None = None,
                    start_date=None, end_date=None, lake_root: str | None = None) -> DataFrame:
    """A zone's stored prices from ``start_date`` 00:00 UTC up to, but not
    including, ``end_date + 1 day`` 00:00 UTC.  Defaults: smallest zone code,
    its first and last stored day."""
    root, prices = _price_lake(spark, source_dir, lake_root, "range_half_open")
    if zone is None:
        zone = prices.agg(F.min("zone")).first()[0] or ""
    if start_date is None or end_date is None:
        first, last = _zone_span(prices, zone)
        start_date = start_date or (first.date() if first else None)
        end_date = end_date or (last.date() if last else None)
    start = datetime.combine(start_date, datetime.min.time()) if start_date else None
    end = datetime.combine(end_date, datetime.min.time()) + timedelta(days=1) if end_date else None
    out = lake.read_range(spark, root, S.DAY_AHEAD, zone, start, end, closed="left")
    return out.select("timestamp", "zone", "price_eur_mwh")


def range_closed(spark: SparkSession, source_dir: str, zone: str | None = None,
                 start=None, end=None, lake_root: str | None = None) -> DataFrame:
    """A zone's stored prices with ``start <= timestamp <= end``.  Defaults:
    smallest zone code, its first and last stored instant."""
    root, prices = _price_lake(spark, source_dir, lake_root, "range_closed")
    if zone is None:
        zone = prices.agg(F.min("zone")).first()[0] or ""
    if start is None or end is None:
        first, last = _zone_span(prices, zone)
        start, end = start or first, end or last
    out = lake.read_range(spark, root, S.DAY_AHEAD, zone, start, end, closed="both")
    return out.select("timestamp", "zone", "price_eur_mwh")


# ------------------------------------------------------- scheduled window

def covered_until(m: MarketInputs) -> datetime:
    """End of the covered period: the first full hour after the latest timestamp
    of the four clean tables.

    Repeated deliveries don't move the last hour of prices and load, so their valid rows tell it.  A revision can take
    an hour of generation away; only hours from there on need to be built to see which of them stay."""
    valid = None
    for ds in (S.DAY_AHEAD, S.INTRADAY, S.LOAD):
        part = m.checked(ds).valid.agg(F.max("timestamp").alias("t"))
        valid = part if valid is None else valid.unionByName(part)
    last = valid.agg(F.max("t")).first()[0]
    later = _clean(_sliced(m.checked(S.GENERATION), last and last.astimezone(timezone.utc)))
    last = later.agg(F.max("timestamp")).first()[0] or last
    if last is None:
        return datetime.now(timezone.utc)
    # a collected instant carries the clock zone of this machine
    return last.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)


def window_ingest(spark: SparkSession, m: MarketInputs, lake_root: str, start, end) -> DataFrame:
    """Append ``[start, end)`` of every feed for all zones to the lake.

    One plan per dataset covers every zone; valid rows are deduplicated within
    the run.  Returns, per (dataset, zone) written: rows, min/max timestamp,
    and logs one audit line for each of them."""
    sliced = {ds: _sliced(m.checked(ds), start, end) for ds in S.DATASETS}

    def load(ds: str) -> list[Row]:
        checked = sliced[ds]
        # the run's own copy of what it appends: the append and the audit
        # read it instead of recomputing the ingest plan
        path = join_path(lake_root, "_runs", f"{ds}-{uuid.uuid4().hex}")
        _clean(checked).write.parquet(path)
        written = spark.read.schema(S.LAKE_SCHEMAS[ds]).parquet(path)
        lake.append_table(written, lake_root, ds)
        lake.upsert_quarantine(spark, checked.rejected_deliveries, lake_root, ds)
        summary = written.groupBy("zone").agg(
            F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp")).select(F.lit(ds).alias("dataset"), "*").collect()
        lake.remove_own_folder(spark, path)
        return summary

    # one audit line per dataset and zone (a handful of summary rows)
    written_rows = [row for rows in for_each_table(spark, S.DATASETS, load) for row in rows]
    for row in written_rows:
        log.info("ingest dataset=%s zone=%s rows=%d min=%s max=%s", row.dataset, row.zone, row.rows,
                 row.min_timestamp, row.max_timestamp)
    return spark.createDataFrame(written_rows, "dataset string, zone string, rows bigint, "
                                               "min_timestamp timestamp, max_timestamp timestamp")


def window_ingest_all_zones(spark: SparkSession, source_dir: str, start=None, end=None,
                            lake_root: str | None = None, days: int = 3) -> DataFrame:
    """Scheduled run: ingest one window for every zone and all four datasets.
    Default window: the last ``days`` days of the covered period."""
    root = _root(spark, lake_root, "window_ingest_all_zones")
    m = MarketInputs(spark, source_dir)
    if end is None:
        end = covered_until(m)
    if start is None:
        start = utc_instant(end) - timedelta(days=days)
    return window_ingest(spark, m, root, start, end)


# ---------------------------------------------------------------- backfill

def backfill(spark: SparkSession, m: MarketInputs, lake_root: str, start=None, end=None,
             now: datetime | None = None) -> DataFrame:
    """Load ``[start, min(end, now))`` of all feeds in one run per dataset.

    Month splitting is the lake's ``year/month`` partitioning: one job writes
    every month, merging into the touched partitions (idempotent).  Returns
    per (dataset, zone, year, month) that received rows the number of
    distinct stored zone-hours."""
    now = utc_instant(now or datetime.now(timezone.utc))
    eff_end = now if end is None else min(utc_instant(end), now)
    counts = None
    for ds in S.DATASETS:
        checked = _sliced(m.checked(ds), start, eff_end)
        touched = lake.upsert_table(spark, _clean(checked), lake_root, ds, prefer_new=False)
        lake.upsert_quarantine(spark, checked.rejected_deliveries, lake_root, ds)
        c = (lake.read_table(spark, lake_root, ds, touched).groupBy(*S.PARTITION_COLUMNS)
             .agg(F.count_distinct("timestamp").alias("rows"))
             .select(F.lit(ds).alias("dataset"), "zone", "year", "month", "rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def backfill_by_month(spark: SparkSession, source_dir: str, start=None, end=None, now=None,
                      lake_root: str | None = None) -> DataFrame:
    """Backfill a historical range of all feeds, never past ``now``.
    Defaults: the whole history up to the current time."""
    root = _root(spark, lake_root, "backfill_by_month")
    return backfill(spark, MarketInputs(spark, source_dir), root, start, end, now)


# ------------------------------------------------------ incremental merge

def look_back_start(as_of: datetime, days_back: int) -> datetime:
    """Midnight UTC ``days_back`` days before ``as_of``."""
    day = (utc_instant(as_of) - timedelta(days=days_back)).date()
    return datetime.combine(day, datetime.min.time(), timezone.utc)


def latest_delivery(m: MarketInputs) -> datetime:
    """The latest delivery time of the four feeds."""
    latest = [m.feed(ds).agg(F.max("ingested_at")).first()[0] for ds in S.DATASETS]
    return max((t.astimezone(timezone.utc) for t in latest if t), default=datetime.now(timezone.utc))


def rebuilt_partitions(visible: ingest.Checked, is_new: F.Column) -> tuple[list[Row], DataFrame]:
    """The partitions that a new row touches, and their rows built anew from all visible rows.

    Stored keys that no longer qualify go with the old partition: an hour whose
    generation was revised to a negative value, or the rows of a load series
    that its zone has stopped to use."""
    rows = ingest.add_partition_columns(
        visible.rows.where(F.col("timestamp").isNotNull() & F.col("zone_known")))
    changed = is_new
    if visible.dataset == S.LOAD:
        # a zone that names its actual series for the first time changes in full
        actual = F.col("series") == F.lit(S.ACTUAL_LOAD_SERIES)
        switched = (visible.rows.where(actual).groupBy("zone").agg(F.every(is_new).alias("first_sent"))
                    .where("first_sent").select("zone").collect())
        changed = is_new | F.col("zone").isin([r[0] for r in switched])
    touched = lake.touched_partitions(rows.where(changed))
    return touched, _clean(ingest.Checked(visible.dataset, rows.where(lake.in_partitions(touched))))


def incremental_ingest(spark: SparkSession, source_dir: str, lake_root: str, as_of: datetime | None = None,
                       days_back: int = 2) -> DataFrame:
    """Take every row delivered since midnight UTC ``days_back`` days before
    ``as_of`` into existing tables, whatever hour it describes.

    Only rows delivered by ``as_of`` (default: the latest delivery) are visible.
    If the tables held all earlier deliveries, they end equal to a full ingest
    of the visible rows; a second run with the same ``as_of`` changes nothing.
    Prices merge latest-delivery-wins; load and generation partitions are
    rebuilt.  Returns rows per dataset and zone in the tables after the run."""
    m = MarketInputs(spark, source_dir)
    as_of = as_of or latest_delivery(m)
    is_new = F.col("ingested_at") >= _ts(look_back_start(as_of, days_back))
    feeds = {ds: m.checked(ds, m.feed(ds).where(F.col("ingested_at") <= _ts(as_of))) for ds in S.DATASETS}

    def take(ds: str) -> DataFrame:
        visible = feeds[ds]
        arrived = ingest.Checked(ds, visible.rows.where(is_new))
        if ds in COMPOSED:
            touched, rebuilt = rebuilt_partitions(visible, is_new)
            lake.replace_partitions(spark, rebuilt, lake_root, ds, touched)
        else:
            lake.upsert_table(spark, _clean(arrived), lake_root, ds, prefer_new=False)
        lake.upsert_quarantine(spark, arrived.rejected_deliveries, lake_root, ds)
        return (lake.read_table(spark, lake_root, ds).groupBy("zone").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(ds).alias("dataset"), "zone", "rows"))

    return reduce(DataFrame.unionByName, for_each_table(spark, S.DATASETS, take))


def merge_delivery(spark: SparkSession, delivered: DataFrame, lake_root: str,
                   dataset: str = S.DAY_AHEAD) -> DataFrame:
    """Merge newly delivered clean rows into a stored table: per key the new
    row wins; only partitions with new rows are rewritten (staged first)."""
    lake.upsert_table(spark, delivered, lake_root, dataset, prefer_new=True)
    return read_public(spark, lake_root, dataset)


# ------------------------------------------------------------- compaction

def compact_lake(spark: SparkSession, lake_root: str, datasets: Iterable[str] = S.DATASETS) -> DataFrame:
    """Store every key of the tables once, and each partition in few files.

    Of repeated keys the latest delivery stays.  Only partitions that need it are rewritten, so a second run
    changes nothing.  Returns per (dataset, zone, year, month) the rows before and after, and the sum of the
    values kept (all fuels for generation)."""
    use_utc(spark)
    datasets, report = list(datasets), None
    compacted = for_each_table(spark, datasets, lambda ds: lake.compact_table(spark, lake_root, ds))
    for ds, before in zip(datasets, compacted, strict=True):
        value = sum((F.col(c) for c in S.VALUE_COLUMNS[ds][1:] if ds == S.GENERATION), F.col(S.VALUE_COLUMNS[ds][0]))
        after = (lake.read_table(spark, lake_root, ds).groupBy(*S.PARTITION_COLUMNS)
                 .agg(F.count(F.lit(1)).alias("rows_after"), F.sum(value).alias("value_sum")))
        part = after.join(before, S.PARTITION_COLUMNS, "left").select(
            F.lit(ds).alias("dataset"), *S.PARTITION_COLUMNS, F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            "rows_after", "value_sum")
        report = part if report is None else report.unionByName(part)
    return report


# ---------------------------------------------------------- restart / reload

def restart_unfinished_windows(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                               reload: bool = True) -> DataFrame:
    """Ingest windows whose load never completed; reload them.

    Returns the open batches.  With ``reload`` the matching feed rows (same
    dataset, zone and window) go through the ingest rules into the lake, and
    one new 'retry' batch row per reloaded window is recorded in
    ``<lake_root>/_batches``: 'succeeded' if the feed held rows to store,
    else 'failed'.  Later runs on the same lake read these records, so a
    window that has been reloaded is closed."""
    m = MarketInputs(spark, source_dir)
    root = _root(spark, lake_root, "restart_unfinished_windows")
    batches = m.ingest_batches.select(*BATCH_COLUMNS)
    recorded = join_path(root, "_batches")
    if lake.path_exists(spark, recorded):
        # retries that failed are told by the window they belong to, which is still open
        done = spark.read.parquet(recorded).where(F.col("status") == "succeeded")
        batches = batches.unionByName(done.select(*BATCH_COLUMNS))
    open_windows = open_ingest_windows(batches)
    if reload:
        # fixed before the reload records new batches
        found = join_path(root, "_open", uuid.uuid4().hex)
        open_windows.write.parquet(found)
        open_windows = spark.read.parquet(found)
        reload_windows(spark, m, root, open_windows)
    return open_windows


def _window_days(windows: DataFrame) -> DataFrame:
    """One row per window and UTC day that it overlaps, to join rows by zone and
    day: a zone that holds much of the feed is spread over its days."""
    last = F.col("window_end") - F.expr("interval 1 microsecond")
    return (windows.where(F.col("window_start") < F.col("window_end"))
            .select("batch_id", normalize_zone("zone_requested").alias("_zone"), "window_start", "window_end",
                    F.explode(F.sequence(F.to_date("window_start"), F.to_date(last))).alias("_day")))


def _in_window(rows: DataFrame, days: DataFrame) -> F.Column:
    return ((rows["zone"] == days["_zone"]) & (F.to_date(rows["timestamp"]) == days["_day"])
            & (rows["timestamp"] >= days["window_start"]) & (rows["timestamp"] < days["window_end"]))


def reload_windows(spark: SparkSession, m: MarketInputs, lake_root: str, windows: DataFrame) -> None:
    """Load the feed rows of ``windows`` and record one retry batch for each."""
    started = datetime.now(timezone.utc)
    feeds = {ds: m.checked(ds).rows for ds in S.DATASETS}

    def load(ds: str) -> DataFrame:
        days = _window_days(windows.where(F.col("dataset") == ds))
        rows = feeds[ds]
        checked = ingest.Checked(ds, rows.join(days, _in_window(rows, days), "left_semi"))
        touched = lake.upsert_table(spark, _clean(checked), lake_root, ds, prefer_new=False)
        lake.upsert_quarantine(spark, checked.rejected_deliveries, lake_root, ds)
        stored = lake.read_table(spark, lake_root, ds, touched)
        return days.join(stored, _in_window(stored, days), "left_semi").select("batch_id").distinct()

    loaded = reduce(DataFrame.unionByName, for_each_table(spark, S.DATASETS, load))
    recorded = join_path(lake_root, "_batches")
    ids = m.ingest_batches.select("batch_id")
    if lake.path_exists(spark, recorded):
        ids = ids.unionByName(spark.read.parquet(recorded).select("batch_id"))
    first_new = (ids.agg(F.max("batch_id")).first()[0] or 0) + 1
    has_rows = F.col("_loaded").isNotNull()
    record = windows.join(loaded.withColumn("_loaded", F.lit(True)), "batch_id", "left").select(
        (F.lit(first_new) + F.col("batch_id")).alias("batch_id"), "dataset", "zone_requested",
        "window_start", "window_end", F.lit("retry").alias("run_kind"),
        _ts(started).alias("started_at"), _ts(datetime.now(timezone.utc)).alias("finished_at"),
        F.when(has_rows, "succeeded").otherwise("failed").alias("status"), F.lit(1).alias("attempts"),
        F.when(~has_rows, "no rows to store").alias("message"), F.col("batch_id").alias("retry_of"))
    record.write.mode("append").parquet(recorded)
