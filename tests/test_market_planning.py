"""Storage profits, generation mix, carbon intensity, typical days and restated months, against plain calculations.

All rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from feeds import DAY_AHEAD_SCHEMA, GENERATION_SCHEMA, LOAD_SCHEMA, frame, zone_master
from wattlake.operators import ingest, market
from wattlake.operators.carbon import carbon_intensity
from wattlake.operators.dimension import known_zones
from wattlake.operators.production import generation_mix
from wattlake.operators.restatement import known_at_close, load_known_at_close, restated_months
from wattlake.operators.storage import storage_arbitrage
from wattlake.operators.typical_days import typical_days

DAY = datetime(2025, 5, 4)


def _every_schedule(prices, capacity, efficiency):
    """The best of all sequences of buying, resting and selling."""
    best = 0.0
    for steps in itertools.product((-1, 0, 1), repeat=len(prices)):
        held = list(itertools.accumulate(steps))
        if held[-1] == 0 and min(held) >= 0 and max(held) <= capacity:
            best = max(best, sum(-p if s == 1 else efficiency * p if s == -1 else 0 for s, p in zip(steps, prices)))
    return best


@pytest.mark.parametrize("capacity", [0, 1, 2, 4])
def test_storage_profit_is_that_of_the_best_schedule(spark, capacity):
    dice = random.Random(7)
    days = {DAY.date() + timedelta(days=d): [round(dice.uniform(-40, 120), 1) for _ in range(d)] for d in range(1, 8)}
    rows = [(datetime.combine(day, datetime.min.time()) + timedelta(hours=3 * h), "OST", price)
            for day, prices in days.items() for h, price in enumerate(prices)]
    # an hour with two prices counts with their mean
    first = rows[0]
    rows[0] = (first[0], "OST", first[2] - 5)
    rows.append((first[0] + timedelta(minutes=30), "OST", first[2] + 5))
    found = storage_arbitrage(spark.createDataFrame(rows, "timestamp timestamp, zone string, price_eur_mwh double"), capacity, 0.8)
    assert {r.date: r.hours for r in found.collect()} == {day: len(prices) for day, prices in days.items()}
    for row in found.collect():
        assert row.profit_eur == pytest.approx(_every_schedule(days[row.date], capacity, 0.8))


def test_energy_lasts_until_the_next_row(spark):
    def row(n, text, mw, psr="Solar", measure="Actual Aggregated", zone="OST"):
        return (n, 1, DAY, text, zone, psr, measure, mw)

    rows = [row(1, "2025-05-31T23:45:00Z", 40.0), row(2, "2025-06-01T00:00:00Z", 80.0), row(3, "2025-06-01T00:30:00Z", 10.0),
            row(4, "2025-06-01T00:30:00Z", 20.0), row(5, "2025-06-01T00:40:00Z", None), row(6, "never", 5.0), row(7, "2025-06-01T01:00:00Z", -1.0),
            row(8, "2025-06-01T09:00:00Z", 7.0, "Nuclear"), row(9, "2025-06-01T12:00:00Z", 7.0, "Nuclear"),
            row(10, "2025-06-01T09:00:00Z", 3.0, "Hydro Pumped Storage", "Actual Consumption"), row(11, "2025-06-01T09:00:00Z", 3.0, zone="XX")]
    found = generation_mix(frame(spark, rows, GENERATION_SCHEMA), known_zones(zone_master(spark)))
    got = {(r.month, r.psr_type): (r.output_mwh, r.consumption_mwh, r.renewable) for r in found.collect()}
    # a quarter hour; half an hour and, as long as before, half an hour of the later delivery
    assert got == {("05", "Solar"): (10.0, 0.0, True), ("06", "Solar"): (50.0, 0.0, True), ("06", "Nuclear"): (14.0, 0.0, False),
                   ("06", "Hydro Pumped Storage"): (0.0, 3.0, True)}
    assert [r.renewable_share_pct for r in found.where("month = '06'").collect()] == [pytest.approx(100 * 50 / 64)] * 3


def test_generation_mix_shuffles_whole_rows_once(spark):
    """Only sums, one row for each day or month, are shuffled beside them."""
    rows = [(1, 1, DAY, "2025-05-04T00:00", "OST", "Solar", "Actual Aggregated", 10.0)]
    mix = generation_mix(frame(spark, rows, GENERATION_SCHEMA), known_zones(zone_master(spark)))
    plan = mix._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len([line for line in shuffles if "timestamp" in line or "REPARTITION" in line]) == 1


def test_imports_carry_the_mix_of_their_origin(spark):
    """A loop of three zones, one outside it, and a zone without output."""
    fuels = "solar_mw double, wind_onshore_mw double, wind_offshore_mw double, gas_mw double, hard_coal_mw double, nuclear_mw double"
    rows = [(DAY, "A", 0.0, 0.0, 0.0, 0.0, 100.0, 0.0), (DAY, "B", 50.0, 0.0, 0.0, 50.0, 0.0, 0.0), (DAY, "C", 0.0, 0.0, 0.0, 0.0, 0.0, 80.0),
            (DAY, "D", 0.0, 0.0, 0.0, 10.0, 0.0, 0.0), (DAY, "E", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (DAY + timedelta(hours=1), "A", 0.0, 0.0, 0.0, 9.0, 0.0, 0.0)]
    flows = [(DAY, "A", "B", 60.0), (DAY, "B", "A", 20.0), (DAY, "B", "C", 30.0), (DAY, "C", "A", 10.0), (DAY, "E", "D", 90.0)]
    found = carbon_intensity(spark.createDataFrame(rows, f"timestamp timestamp, zone string, {fuels}"),
                             spark.createDataFrame([(*f, f[3]) for f in flows], "timestamp timestamp, from_zone string, to_zone string, physical_mw double, scheduled_mw double"))
    got = {(r.timestamp, r.zone): r for r in found.collect()}
    assert len(got) == 5
    a, b, c = np.linalg.solve([[110, 0, -10], [-40, 140, 0], [0, -30, 110]], [34.0, 10.1, 0.0])
    for zone, imported, expected in (("A", 10, a), ("B", 40, b), ("C", 30, c), ("D", 0, 0.202)):
        assert got[DAY, zone].import_mw == imported
        assert got[DAY, zone].consumed_t_per_mwh == pytest.approx(expected)
    assert got[DAY + timedelta(hours=1), "A"].consumed_t_per_mwh == pytest.approx(0.202)


def test_days_of_one_shape_share_a_type(spark):
    def day(zone, number, shape, scale):
        return [(DAY + timedelta(days=number, hours=h), zone, scale * shape(h)) for h in range(24)]

    noon, evening = (lambda h: abs(12 - h)), (lambda h: math.sin(h / 4) + 0.01 * h)
    rows = [r for n in range(5) for r in day("A", n, noon, n + 1.0) + day("B", n, lambda h, n=n: evening(h) + 0.001 * n * h, 3.0)]
    rows += day("C", 0, lambda h: 5.0, 1.0) + day("C", 1, noon, 1.0)[:-1]            # no shape, an hour short
    residual = spark.createDataFrame(rows, "timestamp timestamp, zone string, residual_load_mw double")
    found = typical_days(residual, 2).collect()
    assert len(found) == 10
    assert len({r.day_type for r in found if r.zone == "A"}) == len({r.day_type for r in found if r.zone == "B"}) == 1
    assert {r.day_type for r in found} == {1, 2} and sum(r.typical for r in found) == 2
    assert all(r.distance < 1e-6 for r in found if r.zone == "A")
    # no more types than shapes
    assert {r.day_type for r in typical_days(residual, 50).collect()} == set(range(1, 7))
    assert typical_days(residual.where("zone = 'C'")).count() == 0


def test_closed_months_ignore_later_deliveries(spark):
    """April closes on May 4.  A revised price, a late hour and a series named later all come after it."""
    early, late = datetime(2025, 4, 20), datetime(2025, 5, 4)
    ten, eleven, may = (f"2025-{t}:00:00Z" for t in ("04-10T10", "04-10T11", "05-02T10"))
    zones = known_zones(zone_master(spark))
    prices = [(1, 1, early, ten, "OST", "50"), (2, 2, late, ten, "OST", "-60"), (3, 2, late, eleven, "OST", "70"), (4, 2, late, may, "OST", "80")]
    generation = [(n, 1, early, t, "OST", "Solar", "Actual Aggregated", 5.0) for n, t in enumerate((ten, eleven, may))]
    load = [(n, 1, early, t, "OST", None, 10.0) for n, t in enumerate((ten, eleven))] + [
        (n + 5, 2, late, t, "OST", "Actual Load", 20.0) for n, t in enumerate((ten, eleven, may))]
    p = ingest.check_day_ahead(frame(spark, prices, DAY_AHEAD_SCHEMA), zones)
    g = ingest.check_generation(frame(spark, generation, GENERATION_SCHEMA), zones)
    load_feed = frame(spark, load, LOAD_SCHEMA)
    closed = market.market_join(ingest.clean_day_ahead(known_at_close(p, 3)), ingest.clean_generation(known_at_close(g, 3)),
                                ingest.clean_load(load_known_at_close(load_feed, zones, 3)))
    final = market.market_join(ingest.clean_day_ahead(p), ingest.clean_generation(g), ingest.clean_load(ingest.check_load(load_feed, zones)))
    april, after = restated_months(closed, final).orderBy("month").collect()
    assert (april.hours_closed, april.base_price_closed, april.neg_hours_closed, april.avg_penetration_pct_closed) == (1, 50.0, 0, 50.0)
    assert (april.hours_final, april.base_price_final, april.neg_hours_final, april.avg_penetration_pct_final) == (2, 5.0, 1, 25.0)
    assert april.restated_hours == 2
    # May is still open on May 4
    assert (after.hours_closed, after.hours_final, after.restated_hours) == (1, 1, 0)
    assert restated_months(final, final).agg({"restated_hours": "sum"}).first()[0] == 0
