"""Physical plans: pruning reaches the scan, no Python in the hot path, and the
trading report is one aggregation."""

from __future__ import annotations

import os

from wattlake.plans import analytics, lake_jobs
from wattlake.plans.inputs import MarketInputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_any_job(spark, small_dir):
    for name in ["trading_kpi_report", "features_report", "consolidated_snapshot", "zone_metrics",
                 "quarantine_report", "daily_thermal_spreads", "coverage_gaps", "ingest_audit"]:
        plan = _plan(getattr(analytics, name)(spark, small_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan, name


def test_trading_report_is_a_single_aggregation(spark, small_dir):
    df = analytics.trading_kpi_report(spark, small_dir)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    top = logical.split("Join")[0]
    assert top.count("Aggregate") == 1


def test_scan_prunes_partitions_and_columns(spark, small_dir):
    df = lake_jobs.scan_zone(spark, small_dir)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(zone" in plan
    numbers_plan = _plan(analytics.parse_market_numbers(spark, small_dir))
    assert "ReadSchema: struct<record_id:bigint,vwap_text:string,volume_text:string>" in numbers_plan
    feed_plan = _plan(analytics.base_peak_prices(spark, small_dir))
    assert "BroadcastHashJoin" in feed_plan and "SortMergeJoin" not in feed_plan


def test_load_rows_are_never_shuffled_by_zone_alone(spark, small_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")          # as if every table had outgrown the limit
    try:
        plan = _plan(MarketInputs(spark, small_dir).load)
    finally:
        spark.conf.set(limit, before)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(") == 1


def test_row_to_row_windows_are_bucketed_by_day(spark, small_dir):
    plan = _plan(analytics.ramp_rate(spark, small_dir))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    # the window over raw rows is keyed by zone and day; only the small
    # per-day carry table is windowed by zone alone
    assert len(windows) == 2
    assert sum("_day" in w.split("], [")[-1] for w in windows) >= 1


def test_dedup_is_an_aggregation_not_a_window(spark, small_dir):
    plan = _plan(analytics.price_volatility(spark, small_dir))
    assert "max_by" in plan and "row_number" not in plan


def test_command_line_runner_writes_a_job_result(spark, small_dir, scratch):
    from wattlake.__main__ import jobs, main
    assert {"trading_kpi_report", "ingest_day_ahead_prices", "csv_export"} <= set(jobs())
    out = os.path.join(scratch, "cli")
    main(["price_summary", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == analytics.price_summary(spark, small_dir).count()


def test_large_feeds_are_read_in_small_parts(spark, tmp_path):
    """The rows that a task sorts stay few, unless the session has its own setting."""
    size = "spark.sql.files.maxPartitionBytes"
    fresh, tuned = spark.newSession(), spark.newSession()
    fresh.conf.unset(size)
    tuned.conf.set(size, "64m")
    for session in (fresh, tuned):
        MarketInputs(session, str(tmp_path))
    assert int(fresh.conf.get(size)) == 16 << 20
    assert tuned.conf.get(size) == "64m"
