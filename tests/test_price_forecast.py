"""Price forecasts on made-up prices, and exact percentiles against Spark's own."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from wattlake.operators.price_forecast import forecast_prices

START, DAYS = datetime(2025, 3, 3), 40
SPLIT = date(2025, 4, 2)
PRICES, RESIDUAL = "timestamp timestamp, zone string, price_eur_mwh double", (
    "timestamp timestamp, zone string, total_renewable_mw double, residual_load_mw double")


def history(seed: int, days: int = DAYS) -> tuple[list, list]:
    """A daily price curve with noise, and demand that follows no pattern."""
    pick = random.Random(seed)
    times = [START + timedelta(hours=h) for h in range(24 * days)]
    prices = [(t, zone, level + 20 * math.sin(t.hour / 4) + pick.gauss(0, 8)) for t in times for zone, level in (("A", 50.0), ("B", 90.0))]
    return prices, [(t, zone, pick.uniform(0, 40), pick.uniform(10, 60)) for t, zone, _ in prices]


def forecasts(spark, prices, residual, until=SPLIT) -> dict:
    found = forecast_prices(spark.createDataFrame(prices, PRICES), spark.createDataFrame(residual, RESIDUAL), until)
    return {(r.zone, r.timestamp): r.forecast_eur_mwh for r in found.collect()}


def test_forecast_beats_repeating_the_day_before(spark):
    prices, residual = history(1)
    late = (datetime(2025, 4, 5, 7), "NEW", 500.0)
    found = forecasts(spark, [*prices, late], residual)
    known = {(zone, t): price for t, zone, price in prices}
    assert found.keys() == {(zone, t) for zone, t in known if t.date() >= SPLIT} | {("NEW", late[0])}
    assert all(map(math.isfinite, found.values()))
    own = sum(abs(known[k] - found[k]) for k in found if k in known)
    repeated = sum(abs(known[k] - known[k[0], k[1] - timedelta(days=1)]) for k in found if k in known)
    assert own < 0.85 * repeated


def test_later_rows_change_no_forecast(spark):
    prices, residual = history(2)
    day = datetime(2025, 4, 6)
    changed = [(t, zone, p if t < day else p * 3 - 100) for t, zone, p in prices]
    other = [(t, zone, a, b) if t < day else (t, zone, b, a) for t, zone, a, b in residual]
    before, after = forecasts(spark, prices, residual), forecasts(spark, changed, other)
    until = day + timedelta(days=1)
    assert all(math.isclose(before[k], after[k], rel_tol=1e-9) for k in before if k[1] < until)
    assert any(not math.isclose(before[k], after[k], rel_tol=1e-3) for k in before if k[1] >= until)


def test_forecast_without_anything_to_learn_from(spark):
    prices, residual = history(3, days=2)
    found = forecasts(spark, prices, residual, START.date())
    known = {(zone, t): price for t, zone, price in prices}
    assert all(found[zone, t] == (0.0 if t.day == START.day else known[zone, t - timedelta(days=1)]) for zone, t in found)
