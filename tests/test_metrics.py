"""Fundamentals, KPIs and spreads against hand-computed values and brute force."""

from __future__ import annotations

import contextlib
import io
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from wattlake.operators import kpis, market

FUELS = "solar_mw double, wind_onshore_mw double, wind_offshore_mw double, gas_mw double, " \
        "hard_coal_mw double, nuclear_mw double"


def _gen(spark, rows):
    return spark.createDataFrame(rows, f"timestamp timestamp, zone string, {FUELS}")


def _load(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, zone string, load_mw double")


def _prices(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp, zone string, price_eur_mwh double")


def test_residual_load_and_penetration_hand_values(spark):
    t = [datetime(2025, 11, 8, h) for h in (4, 5, 6)]
    gen = _gen(spark, [(t[0], "KEL_1", 0.0, 150.0, 50.0, 90.0, 0.0, 0.0),
                       (t[1], "KEL_1", 35.0, 240.0, 25.0, 0.0, 0.0, 0.0),
                       (t[2], "KEL_1", 80.0, 10.0, 0.0, 0.0, 0.0, 0.0)])
    load = _load(spark, [(t[0], "KEL_1", 640.0), (t[1], "KEL_1", 750.0), (t[2], "KEL_1", 0.0)])
    zm = {r["timestamp"]: r for r in market.zone_metrics(gen, load).collect()}
    assert [zm[x]["residual_load_mw"] for x in t] == [440.0, 450.0, -90.0]
    assert zm[t[0]]["renewable_penetration_pct"] == pytest.approx(31.25, abs=0.01)
    assert zm[t[1]]["renewable_penetration_pct"] == pytest.approx(40.0, abs=0.01)
    assert zm[t[2]]["renewable_penetration_pct"] == 0.0          # zero load guard
    assert [zm[x]["load_mw_ramp_mw_h"] for x in t] == [0.0, 110.0, -750.0]


def _market(spark, rows):
    df = spark.createDataFrame(rows, f"timestamp timestamp, zone string, price_eur_mwh double, {FUELS}, "
                                     "load_mw double")
    return market.with_fundamentals(df)


def _random_market(seed, zone, n, const_price=None):
    rnd = random.Random(seed)
    t0 = datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        price = const_price if const_price is not None else round(rnd.uniform(-50, 200), 2)
        rows.append((t0 + timedelta(hours=i), zone, price, rnd.choice([0.0, round(rnd.uniform(0, 500), 1)]),
                     round(rnd.uniform(0, 900), 1), round(rnd.uniform(0, 300), 1), 100.0, 50.0, 0.0,
                     round(rnd.uniform(500, 2000), 1)))
    return rows


def _brute_trading(rows):
    price = np.array([r[2] for r in rows])
    out = {"neg_hours": int((price < 0).sum()), "total_hours": len(rows)}
    out["neg_frequency_pct"] = round(100.0 * out["neg_hours"] / len(rows) + 1e-12, 2)
    base = price.mean()
    out["baseload_price_eur"] = round(base + 1e-12, 2)
    for i, tech in [(3, "solar"), (4, "wind_onshore"), (5, "wind_offshore")]:
        g = np.array([r[i] for r in rows])
        if g.sum() > 0:
            vw = (g * price).sum() / g.sum()
            out[f"{tech}_capture_price"] = round(vw, 2)
            out[f"{tech}_capture_factor"] = round(vw / base, 3) if base != 0 else 0.0
        else:
            out[f"{tech}_capture_price"] = out[f"{tech}_capture_factor"] = 0.0
    res = np.array([r[9] - (r[3] + r[4] + r[5]) for r in rows])
    if len(rows) < 2 or res.std() == 0 or price.std() == 0:
        out["correlation"] = 0.0
    else:
        out["correlation"] = round(float(np.corrcoef(res, price)[0, 1]), 3)
    return out


def test_trading_kpis_match_brute_force(spark):
    rows = _random_market(1, "KEL_1", 200) + _random_market(2, "OST", 1) + \
        _random_market(3, "VAR", 30, const_price=42.0)
    got = {r["zone"]: r.asDict() for r in kpis.trading_kpi_report(_market(spark, rows)).collect()}
    for zone in ("KEL_1", "OST", "VAR"):
        want = _brute_trading([r for r in rows if r[1] == zone])
        for k, v in want.items():
            assert got[zone][k] == pytest.approx(v, abs=1e-9), (zone, k)
    assert got["OST"]["correlation"] == 0.0 and got["VAR"]["correlation"] == 0.0
    separate = kpis.capture_prices(_market(spark, rows)).join(
        kpis.negative_price_stats(_market(spark, rows)), "zone").join(
        kpis.residual_price_correlation(_market(spark, rows)), "zone")
    for r in separate.collect():
        for k, v in r.asDict().items():
            assert got[r["zone"]][k] == v


def test_kpi_range_is_half_open(spark):
    rows = _random_market(4, "KEL_1", 48)
    m = _market(spark, rows)
    got = kpis.negative_price_stats(m, datetime(2026, 3, 1, 0), datetime(2026, 3, 2, 0)).first()
    assert got["total_hours"] == 24


def test_volatility_and_base_peak(spark):
    t0 = datetime(2026, 3, 1)
    vals = [10.0, 20.0, 15.0, 40.0, -5.0, 7.5]
    p = _prices(spark, [(t0 + timedelta(hours=i), "KEL_1", v) for i, v in enumerate(vals)]
                + [(t0, "OST", 30.0)])
    vol = {r["zone"]: r for r in kpis.price_volatility(p).collect()}
    arr = np.array(vals)
    assert vol["KEL_1"]["std_dev"] == pytest.approx(arr.std(ddof=1))
    assert vol["KEL_1"]["price_spread"] == 45.0
    assert vol["KEL_1"]["iqr"] == pytest.approx(np.quantile(arr, 0.75) - np.quantile(arr, 0.25))
    assert vol["OST"]["std_dev"] is None and vol["OST"]["iqr"] == 0.0
    bp = {r["zone"]: r for r in kpis.base_peak_prices(p).collect()}
    assert bp["KEL_1"]["base_price"] == pytest.approx(arr.mean())
    assert bp["KEL_1"]["peak_price"] == 0.0          # night-only hours: no peak rows


def test_daily_base_peak_night_only_day_is_null(spark):
    night = [(datetime(2026, 3, 1, h), "KEL_1", float(h)) for h in range(0, 6)]
    day = [(datetime(2026, 3, 2, h), "KEL_1", float(h)) for h in (7, 8, 19, 20)]
    out = {r["date"].day: r for r in kpis.daily_base_peak(_prices(spark, night + day)).collect()}
    assert out[1]["peak_price"] is None and out[1]["base_price"] == 2.5
    assert out[2]["peak_price"] == 13.5


def test_local_peak_prices_counts_dst_days(spark):
    # 2024-03-31: Europe/Berlin has 23 local hours; 2024-10-27: 25.
    spring = [(datetime(2024, 3, 30, 23) + timedelta(hours=i), "KEL_1", 1.0) for i in range(23)]
    autumn = [(datetime(2024, 10, 26, 22) + timedelta(hours=i), "KEL_1", 1.0) for i in range(25)]
    zones = spark.createDataFrame([("KEL_1", "Europe/Berlin")], "zone string, timezone string")
    out = {r["local_date"].month: r["hours"] for r in
           kpis.local_peak_prices(_prices(spark, spring + autumn), zones).collect()}
    assert out == {3: 23, 10: 25}


def test_renewable_share_and_energy_totals(spark):
    t0 = datetime(2026, 3, 1)
    gen = _gen(spark, [(t0, "KEL_1", 10.0, 20.0, 30.0, 40.0, 0.0, 0.0),
                       (t0, "OST", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)])
    load = _load(spark, [(t0, "KEL_1", 5.0), (t0, "VAR", 7.0)])
    share = {r["zone"]: r["renewable_share_pct"] for r in kpis.renewable_share(gen).collect()}
    assert share == {"KEL_1": 60.0, "OST": 0.0}
    tot = {r["zone"]: r for r in kpis.energy_totals(gen, load, interval_hours=0.25).collect()}
    assert tot["KEL_1"]["total_wind_mwh"] == 12.5 and tot["KEL_1"]["total_volume_mwh"] == 1.25
    assert tot["VAR"]["total_solar_mwh"] == 0.0 and tot["OST"]["total_volume_mwh"] == 0.0


def test_empty_inputs_give_no_rows(spark):
    m = _market(spark, [])
    assert kpis.trading_kpi_report(m).count() == 0
    assert kpis.monthly_zone_kpis(m).count() == 0


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(7)
    vals = [round(rnd.uniform(-100, 300), 2) for _ in range(5000)]
    t0 = datetime(2026, 1, 1)
    p = _prices(spark, [(t0 + timedelta(hours=i), "KEL_1", v) for i, v in enumerate(vals)])
    got = kpis.approx_price_quantiles(p).first()
    s = sorted(vals)
    n = len(s)
    for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
        lo, hi = s[max(0, math.floor((q - 0.01) * n))], s[min(n - 1, math.ceil((q + 0.01) * n))]
        assert lo <= got[name] <= hi
    assert got["iqr"] == pytest.approx(got["q75"] - got["q25"])


def test_kpis_group_by_period_and_default_columns(spark):
    rows = _random_market(8, "KEL_1", 72)
    m = _market(spark, rows).withColumn("day", F.to_date("timestamp"))
    per_day = kpis.trading_kpi_report(m, by=["zone", "day"]).collect()
    assert len(per_day) == 3 and sum(r["total_hours"] for r in per_day) == 72
    overall = kpis.trading_kpi_report(m, by=[]).first()
    assert overall["total_hours"] == 72
    only_solar = spark.createDataFrame([(datetime(2026, 3, 1), "OST", 5.0)],
                                       "timestamp timestamp, zone string, solar_mw double")
    assert kpis.renewable_share(only_solar).first()["renewable_share_pct"] == 100.0


def test_global_kpis_over_empty_input_are_zeros(spark):
    row = kpis.trading_kpi_report(_market(spark, []), by=[]).first()
    assert row["total_hours"] == 0 and row["neg_frequency_pct"] == 0.0
    assert row["baseload_price_eur"] == 0.0 and row["solar_capture_factor"] == 0.0
    assert row["correlation"] == 0.0


def test_global_price_statistics_over_empty_input(spark):
    empty = _prices(spark, [])
    vol = kpis.price_volatility(empty, by=[]).first()
    assert (vol["std_dev"], vol["price_spread"], vol["iqr"]) == (0.0, 0.0, 0.0)
    bp = kpis.base_peak_prices(empty, by=[]).first()
    assert (bp["base_price"], bp["peak_price"]) == (0.0, 0.0)
    assert kpis.price_volatility(empty).count() == 0


def test_residual_load_duration_curve(spark):
    t0 = datetime(2026, 3, 1)
    vals = [float(v) for v in range(0, 101)]          # residual 0..100 MW
    df = spark.createDataFrame([(t0 + timedelta(hours=i), "KEL_1", v) for i, v in enumerate(vals)],
                               "timestamp timestamp, zone string, residual_load_mw double")
    curve = {r["exceed_pct"]: r["residual_load_mw"] for r in kpis.residual_load_duration(df).collect()}
    assert curve[0] == 100.0 and curve[100] == 0.0 and curve[25] == 75.0
    assert list(curve.values()) == sorted(curve.values(), reverse=True)


def _priced_hours(spark, zones, hours):
    return (spark.range(hours).select((F.lit("2026-01-31 12:00:00").cast("timestamp") + F.make_dt_interval(hours="id")).alias("timestamp"), "id")
            .select("timestamp", F.explode(F.sequence(F.lit(1), F.lit(zones))).alias("n"), "id")
            .select("timestamp", F.concat(F.lit("Z"), "n").alias("zone"), (F.col("n") * (F.col("id") % 2)).cast("double").alias("price_eur_mwh")))
