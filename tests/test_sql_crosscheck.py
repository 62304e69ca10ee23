"""Jobs against their DuckDB formulations on the smallest tables and on the
table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from wattlake.plans import analytics, exports, lake_jobs
from wattlake.plans.sql import available, duckdb_sql

LANDING = ["zone_master", "dayahead_feed", "intraday_feed", "load_feed", "generation_feed",
           "ingest_batches", "fuel_quotes"]
FAST = [n for n in available() if hasattr(analytics, n)]
WRITES = ["ingest_day_ahead_prices", "ingest_generation", "ingest_total_load", "ingest_intraday_prices",
          "backfill_by_month", "export_table", "csv_export", "scan_zone", "range_half_open", "range_closed",
          "restart_unfinished_windows"]


def job(name):
    for module in (analytics, lake_jobs, exports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    keys = list(df.columns)
    return df.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = _norm(got), _norm(want)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (a[c].astype(str).to_numpy() == b[c].astype(str).to_numpy()).all(), c


@pytest.mark.parametrize("name", FAST)
def test_job_matches_sql_small(spark, small_dir, name):
    assert_same(job(name)(spark, small_dir).toPandas(), duck(small_dir, duckdb_sql(name)))


@pytest.mark.parametrize("name", ["quarantine_report", "trading_kpi_report", "consolidated_snapshot",
                                  "ingest_audit", "coverage_gaps", "revision_report", "market_join",
                                  "features_report", "generation_fuel_mapping", "zone_lookup"])
def test_job_matches_sql_odd(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if name not in available():
        pytest.skip("no SQL formulation")
    assert_same(job(name)(spark, odd).toPandas(), duck(odd, duckdb_sql(name)))
