"""Lake storage: partition layout, typed reads, upserts, exports and reloads."""

from __future__ import annotations

import os
import threading
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feeds import (DAY_AHEAD_SCHEMA, GENERATION_SCHEMA, INTRADAY_SCHEMA, LOAD_SCHEMA, T0, frame,
                   write_folder, zone_master)
from wattlake import schemas as S
from wattlake.operators import ingest
from wattlake.plans import exports, lake_jobs
from wattlake.plans.inputs import MarketInputs
from wattlake.sources import lake

BATCHES_SCHEMA = ("batch_id bigint, dataset string, zone_requested string, window_start timestamp, "
                  "window_end timestamp, run_kind string, started_at timestamp, finished_at timestamp, "
                  "status string, attempts int, message string")


@pytest.fixture()
def landing(spark, scratch):
    """A tiny landing folder: a zone whose last hour belongs to March only in UTC and whose first hour is sent
    twice, a second zone, and a row without a readable time."""
    later = T0 + timedelta(days=3)
    da = [(6, 2, later, "soon", "KEL_1", "1"),
          (5, 2, later, "2026-04-01T00:00:00+02:00", "KEL_1", "40"),
          (4, 2, later, "2026-03-01 10:00:00", "KEL_1", "53"),
          (3, 1, T0, "2026-03-01T15:30:00+05:30", "KEL_1", "52.5"),
          (2, 1, T0, "2026-03-01T11:00:00Z", "kel_1", "-8.25"),
          (1, 1, T0, "2026-03-01T00:00:00+00:00", "OST", "0")]
    idp = [(1, 3, T0, "2026-03-01T10:00:00Z", "KEL_1", "60", "nan")]
    ld = [(1, 4, T0, "2026-03-01T10:00:00Z", "KEL_1", None, 100.0)]
    gen = [(1, 5, T0, "2026-03-01T10:00:00Z", "KEL_1", "Solar", "Actual Aggregated", 5.0)]
    batches = [(1, "day_ahead_prices", "KEL_1", datetime(2026, 3, 1), datetime(2026, 3, 2), "daily",
                T0, T0, "succeeded", 1, None),
               (7, "day_ahead_prices", "KEL_1", datetime(2026, 3, 1, 6), datetime(2026, 3, 1, 12), "daily",
                T0, None, "running", 1, "stopped"),
               (8, "day_ahead_prices", "OST", datetime(2026, 3, 1), datetime(2026, 3, 2), "daily",
                T0, T0, "failed", 3, "boom\ntrace"),
               (9, "total_load", "OST", datetime(2026, 3, 1), datetime(2026, 3, 2), "daily",
                T0, T0, None, 1, None)]
    return write_folder(spark, os.path.join(scratch, "landing"), {
        "dayahead_feed": frame(spark, da, DAY_AHEAD_SCHEMA),
        "intraday_feed": frame(spark, idp, INTRADAY_SCHEMA),
        "load_feed": frame(spark, ld, LOAD_SCHEMA),
        "generation_feed": frame(spark, gen, GENERATION_SCHEMA),
        "zone_master": zone_master(spark),
        "ingest_batches": frame(spark, batches, BATCHES_SCHEMA),
        "fuel_quotes": spark.createDataFrame([], "quote_id bigint, trade_date date, commodity string, "
                                                 "hub string, price double, unit string, published_at timestamp"),
    })


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_layout_and_rerun_unchanged(spark, landing, scratch):
    root = os.path.join(scratch, "lake")
    first = _rows(lake_jobs.ingest_day_ahead_prices(spark, landing, lake_root=root))
    assert os.path.isdir(os.path.join(root, "day_ahead_prices", "zone=KEL_1", "year=2026", "month=03"))
    assert os.path.isdir(os.path.join(root, "day_ahead_prices", "zone=KEL_1", "year=2026", "month=03"))
    again = _rows(lake_jobs.ingest_day_ahead_prices(spark, landing, lake_root=root))
    assert first == again and len(first) == 4
    q = lake.read_quarantine(spark, root).collect()
    assert [(r["record_id"], list(r["reasons"])) for r in q] == [(6, ["bad_timestamp"])]


def test_scan_zone_order_and_empty(spark, landing, scratch):
    root = os.path.join(scratch, "lake")
    lake_jobs.ingest_day_ahead_prices(spark, landing, lake_root=root)
    out = lake_jobs.scan_zone(spark, landing, " kel_1\t", lake_root=root).collect()
    assert [r["price_eur_mwh"] for r in out] == [53.0, -8.25, 40.0]
    assert [r["month"] for r in out] == ["03", "03", "03"]
    assert lake.scan_zone(spark, root, S.DAY_AHEAD, "XX").count() == 0
    empty = lake.scan_zone(spark, os.path.join(scratch, "absent"), S.DAY_AHEAD, "KEL_1")
    assert empty.count() == 0 and empty.columns == S.public_columns(S.DAY_AHEAD)


def test_range_ends(spark, landing, scratch):
    root = os.path.join(scratch, "lake")
    lake_jobs.ingest_day_ahead_prices(spark, landing, lake_root=root)
    half = lake_jobs.range_half_open(spark, landing, "KEL_1", date(2026, 3, 1), date(2026, 3, 1), lake_root=root)
    assert len(half.collect()) == 2
    closed = lake.read_range(spark, root, S.DAY_AHEAD, "KEL_1", datetime(2026, 3, 1, 10),
                             datetime(2026, 3, 31, 22), closed="both")
    assert len(closed.collect()) == 3
    left = lake.read_range(spark, root, S.DAY_AHEAD, "KEL_1", datetime(2026, 3, 1, 10),
                           datetime(2026, 3, 31, 22), closed="left")
    assert len(left.collect()) == 2
    plan = closed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "zone" in plan


def test_readers_leave_a_given_lake_as_it_is(spark, landing, scratch):
    root = os.path.join(scratch, "lake")
    only = spark.createDataFrame([(datetime(2025, 5, 1, 3), 7.5, T0, 1, 1, "VAR", "2025", "05")],
                                 S.LAKE_SCHEMAS[S.DAY_AHEAD])
    lake.write_table(only, root, S.DAY_AHEAD)
    assert [r["price_eur_mwh"] for r in lake_jobs.scan_zone(spark, landing, lake_root=root).collect()] == [7.5]
    assert lake_jobs.range_closed(spark, landing, lake_root=root).count() == 1
    assert lake_jobs.range_half_open(spark, landing, "KEL_1", lake_root=root).count() == 0
    assert lake.read_table(spark, root, S.DAY_AHEAD).count() == 1
    absent = os.path.join(scratch, "absent")
    assert lake_jobs.scan_zone(spark, landing, "KEL_1", lake_root=absent).count() == 0
    assert not os.path.exists(absent)


def test_rebuild_clears_old_rejects(spark, landing, scratch):
    root = os.path.join(scratch, "lake")
    lake_jobs.ingest_day_ahead_prices(spark, landing, lake_root=root)
    lake.upsert_quarantine(spark, spark.createDataFrame(
        [(8, 3, ["bad_price"], T0), (8, 3, ["bad_price"], T0), (9, 3, ["bad_price"], None)],
        "record_id bigint, batch_id bigint, reasons array<string>, ingested_at timestamp"), root, S.DAY_AHEAD)
    assert sorted(r["record_id"] for r in lake.read_quarantine(spark, root).collect()) == [6, 8, 9]
    none = MarketInputs(spark, landing).checked(S.DAY_AHEAD).rejected_deliveries.where("false")
    lake.write_quarantine(none, root, S.DAY_AHEAD)
    assert lake.read_quarantine(spark, root).count() == 0


def test_reads_of_listed_partitions_open_only_their_files(spark, landing, scratch):
    root = os.path.join(scratch, "lake")
    lake_jobs.ingest_day_ahead_prices(spark, landing, lake_root=root)
    touched = lake.touched_partitions(lake.read_table(spark, root, S.DAY_AHEAD).where("zone = 'OST'"))
    rows = lake.read_table(spark, root, S.DAY_AHEAD, touched)
    assert [tuple(p) for p in touched] == [("OST", "2026", "03")] and rows.count() == 1
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 0         # planned, not run yet
    rows._jdf.queryExecution().executedPlan().executeCollect()
    assert scan.metrics().apply("numFiles").value() == 1
    assert scan.metrics().apply("numPartitions").value() == 1


def test_many_listed_partitions_stay_a_short_condition(spark):
    """Zones with the same months share one list; other partitions of these zones and months do not match."""
    listed = [(f"Z{z:02d}", str(2000 + y), "05") for z in range(20) for y in range(20)] + [("OST", "2001", "06")]
    condition = lake.in_partitions(listed)
    assert str(condition).count("Z07") == 1
    stored = spark.createDataFrame([*listed, ("OST", "2001", "05"), ("Z07", "2001", "06")], "zone string, year string, month string")
    assert sorted(tuple(r) for r in stored.where(condition).collect()) == sorted(listed)
    assert stored.where(lake.in_partitions([])).count() == 0


def test_listed_partitions_stay_a_short_condition_when_all_zones_differ(spark):
    """Each of 60 zones lacks another month.  Quotes in a zone are plain text."""
    months = [(str(2000 + n // 12), f"{n % 12 + 1:02d}") for n in range(60)]
    zones = [*[f"Z{z:02d}" for z in range(59)], "O'S\\T"]
    listed = [(zone, *month) for z, zone in enumerate(zones) for m, month in enumerate(months) if m != z]
    condition = lake.in_partitions(listed)
    assert str(condition).count("Z07") == 1
    everything = [(zone, *month) for zone in [*zones, "OST", None] for month in months]
    stored = spark.createDataFrame(everything, "zone string, year string, month string")
    assert sorted(tuple(r) for r in stored.where(condition).collect()) == sorted(listed)
    assert stored.where(~condition).count() == len(everything) - len(listed)


def test_upsert_touches_only_new_partitions_and_is_idempotent(spark, landing, scratch):
    root = os.path.join(scratch, "lake")
    m = MarketInputs(spark, landing)
    lake_jobs.ingest_tables(spark, landing, root, [S.DAY_AHEAD])
    fr_dir = os.path.join(root, "day_ahead_prices", "zone=OST", "year=2026", "month=03")
    fr_files = sorted(os.listdir(fr_dir))
    new = spark.createDataFrame(
        [(datetime(2026, 3, 1, 11), 1.0, T0, 99, 1, "KEL_1", "2026", "03"),
         (datetime(2026, 3, 1, 12), 2.0, T0, 99, 2, "KEL_1", "2026", "03")],
        S.LAKE_SCHEMAS[S.DAY_AHEAD])
    lake.upsert_table(spark, new, root, S.DAY_AHEAD, prefer_new=True)
    once = _rows(lake.read_table(spark, root, S.DAY_AHEAD))
    lake.upsert_table(spark, new, root, S.DAY_AHEAD, prefer_new=True)
    assert _rows(lake.read_table(spark, root, S.DAY_AHEAD)) == once
    assert sorted(os.listdir(fr_dir)) == fr_files          # untouched partition
    de = {r["timestamp"].hour: r["price_eur_mwh"] for r in
          lake.scan_zone(spark, root, S.DAY_AHEAD, "KEL_1").collect() if r["month"] == "03"}
    assert de == {10: 53.0, 11: 1.0, 12: 2.0, 22: 40.0}   # 04-01 00:00+02:00 is 03-31 22:00 UTC
    assert m.day_ahead.count() == 4


def test_incremental_and_backfill_match_full_ingest(spark, landing, scratch):
    full = _rows(ingest.public_rows(S.DAY_AHEAD, MarketInputs(spark, landing).clean(S.DAY_AHEAD)))
    root = os.path.join(scratch, "inc")
    as_of = datetime(2026, 4, 2)          # every delivery visible, window covers every hour
    lake_jobs.incremental_ingest(spark, landing, root, as_of, days_back=60)
    lake_jobs.incremental_ingest(spark, landing, root, as_of, days_back=60)
    assert _rows(lake_jobs.read_public(spark, root, S.DAY_AHEAD)) == full
    counts = lake_jobs.backfill_by_month(spark, landing, lake_root=os.path.join(scratch, "bf"))
    got = {(r["dataset"], r["zone"], r["month"]): r["rows"] for r in counts.collect()}
    assert got[("day_ahead_prices", "KEL_1", "03")] == 3
    capped = lake_jobs.backfill_by_month(spark, landing, now=datetime(2026, 3, 1, 10, 30),
                                         lake_root=os.path.join(scratch, "bf2"))
    assert {(r["dataset"], r["zone"], r["rows"]) for r in capped.collect()} >= {("day_ahead_prices", "KEL_1", 1)}


def test_incremental_ingest_takes_every_new_delivery(spark, landing, scratch):
    """Old hours sent again, output revised to a negative value and a zone that starts to name its load
    series all end as in a full ingest.  The lake holds earlier deliveries only."""
    new, old_hour, old_month = T0 + timedelta(days=40), "2026-03-01T10:00:00Z", "2026-01-05T10:00:00Z"
    da = [(1, 1, T0, old_hour, "KEL_1", "50"), (2, 1, T0, old_month, "OST", "31"),
          (3, 2, new, old_hour, "KEL_1", "60"), (4, 2, new, "never", "KEL_1", "60")]
    idp = [(1, 3, T0, old_hour, "KEL_1", "61", "5"), (2, 4, new, old_hour, "KEL_1", "62", "-5")]
    load = [(1, 5, T0, old_month, "OST", None, 70.0), (2, 5, T0, old_hour, "OST", None, 71.0),
            (3, 5, T0, old_hour, "KEL_1", None, 72.0), (4, 6, new, old_hour, "OST", "Actual Load", 73.0)]
    gen = [(1, 7, T0, old_hour, "KEL_1", "Solar", "Actual Aggregated", 5.0),
           (2, 7, T0, old_hour, "OST", "Solar", "Actual Aggregated", 6.0),
           (3, 7, T0, old_hour, "OST", "Nuclear", "Actual Aggregated", 8.0),
           (4, 8, new, old_hour, "KEL_1", "Solar", "Actual Aggregated", -5.0),
           (5, 8, new, old_hour, "OST", "Solar", "Actual Aggregated", 7.0)]
    feeds = {"dayahead_feed": (da, DAY_AHEAD_SCHEMA), "intraday_feed": (idp, INTRADAY_SCHEMA),
             "load_feed": (load, LOAD_SCHEMA), "generation_feed": (gen, GENERATION_SCHEMA)}
    before, after = (write_folder(spark, os.path.join(scratch, name), {
        "zone_master": zone_master(spark),
        **{feed: frame(spark, [r for r in rows if r[2] <= until], schema) for feed, (rows, schema) in feeds.items()},
    }) for name, until in (("before", T0), ("after", new)))
    root, full = os.path.join(scratch, "lake"), os.path.join(scratch, "full")
    lake_jobs.ingest_tables(spark, before, root)
    lake_jobs.ingest_tables(spark, after, full)
    for _ in range(2):                                           # a second run changes nothing
        lake_jobs.incremental_ingest(spark, after, root)
        for ds in S.DATASETS:
            assert _rows(lake_jobs.read_public(spark, root, ds)) == _rows(lake_jobs.read_public(spark, full, ds)), ds
        assert _rows(lake.read_quarantine(spark, root)) == _rows(lake.read_quarantine(spark, full))
    assert [(r["zone"], r["load_mw"]) for r in lake.read_table(spark, root, S.LOAD).orderBy("zone").collect()] == [
        ("KEL_1", 72.0), ("OST", 73.0)]
    assert [(r["zone"], r["solar_mw"], r["nuclear_mw"]) for r in lake.read_table(spark, root, S.GENERATION).collect()
            ] == [("OST", 7.0, 8.0)]


def test_window_ingest_appends_and_audits(spark, landing, scratch, caplog):
    caplog.set_level("INFO", logger="wattlake")
    root = os.path.join(scratch, "win")
    out = lake_jobs.window_ingest_all_zones(spark, landing, datetime(2026, 3, 1), datetime(2026, 3, 2),
                                            lake_root=root)
    got = {(r["dataset"], r["zone"]): r["rows"] for r in out.collect()}
    assert got[("day_ahead_prices", "KEL_1")] == 2 and got[("day_ahead_prices", "OST")] == 1
    assert ("day_ahead_prices", "VAR") not in got
    lake_jobs.window_ingest_all_zones(spark, landing, datetime(2026, 3, 1), datetime(2026, 3, 2), lake_root=root)
    assert lake.read_table(spark, root, S.DAY_AHEAD).count() == 6           # appended twice ...
    assert MarketInputs.from_lake(spark, landing, root).day_ahead.count() == 3          # ... and read once
    assert any("dataset=day_ahead_prices zone=KEL_1 rows=2" in m for m in caplog.messages)
    assert [r["record_id"] for r in lake.read_quarantine(spark, root).collect()] == [6]    # no readable time


def test_restart_finds_uncovered_windows_and_reloads(spark, landing, scratch):
    root = os.path.join(scratch, "restart")
    open_w = lake_jobs.restart_unfinished_windows(spark, landing, lake_root=root)
    assert sorted(r["batch_id"] for r in open_w.collect()) == [8, 9]
    fr = lake.scan_zone(spark, root, S.DAY_AHEAD, "OST").collect()
    assert [r["price_eur_mwh"] for r in fr] == [0.0]
    recorded = spark.read.parquet(os.path.join(root, "_batches")).collect()
    assert sorted(r["retry_of"] for r in recorded) == [8, 9]
    assert all(r["batch_id"] > 9 for r in recorded)
    # the load window has no feed rows: its retry must not count as a success
    assert {r["retry_of"]: r["status"] for r in recorded} == {8: "succeeded", 9: "failed"}
    again = lake_jobs.restart_unfinished_windows(spark, landing, lake_root=root)
    assert [r["batch_id"] for r in again.collect()] == [9]
    ids = [r["batch_id"] for r in spark.read.parquet(os.path.join(root, "_batches")).collect()]
    assert len(ids) == len(set(ids)) == 3


def test_csv_and_table_exports_round_trip(spark, landing, scratch):
    out = os.path.join(scratch, "exports", "nested")
    back = exports.csv_export(spark, landing, "KEL_1", out_dir=out)
    want = _rows(MarketInputs(spark, landing).day_ahead.where(F.col("zone") == "KEL_1")
                 .select("timestamp", "zone", "price_eur_mwh"))
    assert _rows(back) == want
    again = exports.csv_export(spark, landing, "KEL_1", out_dir=out)
    assert _rows(again) == want                        # replaced, not appended
    text = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(out) for f in fs
                     if f.endswith(".csv") and os.path.getsize(os.path.join(dp, f)) > 40)).read()
    assert text.splitlines()[0] == "timestamp,zone,price_eur_mwh" and "2026-03-01 10:00:00" in text
    table = exports.export_table(spark, landing, out_dir=os.path.join(scratch, "tbl"))
    assert dict(table.dtypes)["timestamp"] == "timestamp_ntz"
    assert _rows(table.select(F.col("timestamp").cast("timestamp"), "zone", "price_eur_mwh")) == _rows(
        MarketInputs(spark, landing).day_ahead.select("timestamp", "zone", "price_eur_mwh"))


def test_export_bundle_skips_empty(spark, landing, scratch):
    out = os.path.join(scratch, "bundle")
    got = exports.export_bundle(spark, landing, "OST", date(2026, 3, 1), date(2026, 3, 1), out_dir=out)
    assert [(r["dataset"], r["rows"]) for r in got.collect()] == [("day_ahead_prices", 1)]
    assert os.listdir(out) == ["day_ahead_prices"]
    de = exports.export_bundle(spark, landing, "KEL_1", date(2026, 3, 1), date(2026, 3, 1),
                               out_dir=os.path.join(scratch, "bundle2"))
    assert {r["dataset"]: r["rows"] for r in de.collect()} == {
        "day_ahead_prices": 2, "intraday_prices": 1, "total_load": 1, "generation": 1}


def test_strict_ingest_is_all_or_nothing(spark, landing, scratch):
    root = os.path.join(scratch, "strict")
    with pytest.raises(lake_jobs.RejectedRowsError):
        lake_jobs.ingest_tables(spark, landing, root, [S.DAY_AHEAD], strict=True)
    assert not os.path.exists(os.path.join(root, "day_ahead_prices"))
    lake_jobs.ingest_tables(spark, landing, root, [S.LOAD], strict=True)
    assert os.path.isdir(os.path.join(root, "total_load"))


def test_analyses_from_the_stored_lake_match_recomputed(spark, landing, scratch):
    from wattlake.operators import kpis, market
    root = os.path.join(scratch, "stored")
    lake_jobs.ingest_tables(spark, landing, root)
    fresh = MarketInputs(spark, landing)
    stored = MarketInputs.from_lake(spark, landing, root)
    for m_in in (fresh, stored):
        assert m_in.day_ahead.columns == S.public_columns(S.DAY_AHEAD)

    def report(m_in):
        return _rows(kpis.trading_kpi_report(market.market_join(m_in.day_ahead, m_in.generation, m_in.load)))

    assert report(fresh) == report(stored)
    assert _rows(stored.generation) == _rows(fresh.generation)


def _stored(spark, root):
    rows = lake.read_table(spark, root, S.DAY_AHEAD)
    return sorted((r.zone, r.timestamp, r.price_eur_mwh) for r in rows.collect())


def test_compaction_keeps_the_latest_delivery_of_every_key(spark, scratch, monkeypatch):
    hours = [datetime(2025, 1, 31, 22) + timedelta(hours=h) for h in range(4)]
    for batch in (3, 1, 2):  # appended out of order; the last delivery is not the latest
        rows = [(t, 100.0 * batch + h, T0 + timedelta(days=batch), batch, h, zone, "2025", t.strftime("%m"))
                for h, t in enumerate(hours) for zone in ("KEL_1", "OST") if h != batch]
        lake.append_table(spark.createDataFrame(rows, S.LAKE_SCHEMAS[S.DAY_AHEAD]), scratch, S.DAY_AHEAD)
    expected = [(zone, t, price) for zone in ("KEL_1", "OST") for t, price in zip(hours, (300.0, 301.0, 302.0, 203.0))]

    # the run stops after it has emptied one partition and rewritten another
    replace = lake._replace_staged

    def stopped(spark, staged, root, dataset):
        rows = spark.read.schema(S.LAKE_SCHEMAS[dataset]).parquet(staged)
        rows.where("zone = 'OST'").write.parquet(f"{scratch}/part")
        replace(spark, f"{scratch}/part", root, dataset)
        os.rename(f"{root}/{dataset}/zone=KEL_1/year=2025/month=01", f"{scratch}/lost")
        raise RuntimeError("stopped")

    monkeypatch.setattr(lake, "_replace_staged", stopped)
    with pytest.raises(RuntimeError):
        lake_jobs.compact_lake(spark, scratch, [S.DAY_AHEAD])
    monkeypatch.undo()
    assert len(_stored(spark, scratch)) < 18
    new = [(hours[0], 7.0, T0 + timedelta(days=9), 9, 1, "OST", "2025", "01")]
    lake.append_table(spark.createDataFrame(new, S.LAKE_SCHEMAS[S.DAY_AHEAD]), scratch, S.DAY_AHEAD)

    expected[4] = ("OST", hours[0], 7.0)
    lake_jobs.compact_lake(spark, scratch, [S.DAY_AHEAD])
    assert _stored(spark, scratch) == expected
    files = sorted(spark.read.parquet(f"{scratch}/{S.DAY_AHEAD}").inputFiles())
    assert len(files) == 4
    again = lake_jobs.compact_lake(spark, scratch, [S.DAY_AHEAD]).collect()
    assert {(r.zone, r.month, r.rows_before, r.rows_after, r.value_sum) for r in again} == {
        ("KEL_1", "01", 2, 2, 601.0), ("KEL_1", "02", 2, 2, 505.0), ("OST", "01", 2, 2, 308.0), ("OST", "02", 2, 2, 505.0)}
    assert sorted(spark.read.parquet(f"{scratch}/{S.DAY_AHEAD}").inputFiles()) == files
    assert lake_jobs.compact_lake(spark, f"{scratch}/absent").count() == 0


def test_default_window_ends_at_the_next_full_hour(spark, scratch):
    """The latest clean time is 19:25; a rejected later row does not count."""
    sent = [(1, 1, T0, "2026-03-04T19:25:00Z", "KEL_1", "5"), (2, 1, T0, "2026-03-01T20:00:00Z", "KEL_1", "6"),
            (3, 1, T0, "2026-03-01T19:59:00Z", "KEL_1", "7"), (4, 1, T0, "2026-03-09T00:00:00Z", "KEL_1", "99999")]
    folder = write_folder(spark, os.path.join(scratch, "landing"), {
        "dayahead_feed": frame(spark, sent, DAY_AHEAD_SCHEMA), "intraday_feed": frame(spark, [], INTRADAY_SCHEMA),
        "load_feed": frame(spark, [], LOAD_SCHEMA), "generation_feed": frame(spark, [], GENERATION_SCHEMA),
        "zone_master": zone_master(spark)})
    written = lake_jobs.window_ingest_all_zones(spark, folder, lake_root=f"{scratch}/lake").collect()
    assert [(r.dataset, r.zone, r.rows) for r in written] == [(S.DAY_AHEAD, "KEL_1", 2)]


def test_tables_are_compacted_at_the_same_time(spark, scratch, monkeypatch):
    """Each table waits until the work on the others has begun."""
    all_begun, compact = threading.Barrier(len(S.DATASETS), timeout=60), lake.compact_table

    def waiting(*args):
        all_begun.wait()
        return compact(*args)

    monkeypatch.setattr(lake, "compact_table", waiting)
    assert lake_jobs.compact_lake(spark, f"{scratch}/absent").count() == 0
