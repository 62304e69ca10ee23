"""Reports on borders, plants, forecasts and the stored lake, against values worked out by hand.

All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import feeds
import pytest

from wattlake.operators import borders, dispatch
from wattlake.operators.dimension import known_zones
from wattlake.operators.load_forecast import load_forecast_accuracy
from wattlake.plans.provider_files import ingest_intraday_files

T0 = datetime(2026, 3, 2, 6)
NAN = float("nan")


def prices(spark, *rows):
    return (spark.createDataFrame(rows, "t string, zone string, price_eur_mwh double")
            .selectExpr("CAST(t AS timestamp) AS timestamp", "zone", "price_eur_mwh"))


def test_border_congestion(spark):
    flows = spark.createDataFrame([
        (1, T0, "2026-03-02T06:00:00Z", "KEL_1", "OST", 100.0, 80.0),
        (2, T0, "2026-03-02T06:00:00Z", " ost ", "kel_1", 30.0, 100.0),
        (3, T0, "2026-03-02T06:00:00Z", "OST", "KEL_1", 40.0, 100.0),   # same delivery, later row
        (4, T0, "2026-03-02T07:00:00Z", "OST", "KEL_1", 10.0, 5.0),
        (5, T0, "2026-03-02T08:00:00Z", "OST", "KEL_1", 10.0, NAN),     # counts for nothing, like the next ones
        (6, T0, "2026-03-02T08:00:00Z", "OST", "KEL_1", -1.0, 5.0),
        (7, T0, "24:00", "OST", "KEL_1", 1.0, 5.0),
        (8, T0, "2026-03-02T08:00:00Z", "OST", "OST", 1.0, 5.0),
        (9, T0, "2026-03-02T08:00:00Z", "OST", "NONE", 1.0, 5.0),
    ], "flow_id long, ingested_at timestamp, ts_text string, from_zone string, to_zone string, "
       "scheduled_mw double, physical_mw double")
    p = prices(spark, *[(f"2026-03-02 {h}:00:00", z, v) for h, a, b in (("06", 50.0, 60.0), ("07", 20.0, 20.0), ("08", 1.0, 2.0))
                        for z, v in (("KEL_1", a), ("OST", b))])
    found = borders.border_congestion(borders.clean_flows(flows, known_zones(feeds.zone_master(spark))), p).collect()
    # hour 6: net 60 scheduled towards the dearer zone, net -20 physical against it; hour 7: equal prices
    assert [tuple(r) for r in found] == [("KEL_1", "OST", "2026", "03", 2, 50.0, 600.0, 1)]


def test_plant_dispatch_carries_quotes_over_days_without_any(spark):
    friday, at = date(2026, 3, 6), datetime(2026, 3, 6, 18)
    quotes = spark.createDataFrame([
        (1, friday, "gas", "G1", 10.0, at), (2, friday, "gas", "G2", 30.0, at), (3, friday, "gas", "G2", 20.0, at),
        (4, friday, "gas", "G3", NAN, at), (5, friday, "coal", "C1", 76.0, at), (6, friday, "coal", "C2", 9.0, at),
        (7, friday, "carbon", "E", 100.0, at), (8, date(2026, 3, 9), "carbon", "E", 0.0, at),
    ], "quote_id long, trade_date date, commodity string, hub string, price double, published_at timestamp")
    hubs = spark.createDataFrame([("C1", 8.0), ("C2", None), ("G1", None)], "hub string, mwh_per_t double")
    p = prices(spark, ("2026-03-05 12:00:00", "OST", 500.0), ("2026-03-08 12:00:00", "OST", 51.2),
               ("2026-03-08 13:00:00", "OST", 60.0), ("2026-03-20 12:00:00", "OST", 30.0))
    row, = dispatch.plant_dispatch(p, dispatch.fuel_prices_by_day(quotes, hubs)).collect()
    # Sunday: gas costs 30 + 20.2, coal 25 + 34; the 20th: 30 and 25 without a carbon price
    assert (row.hours, row.gas_hours, row.coal_hours) == (3, 2, 2)
    assert (row.gas_margin_eur_per_mw, row.coal_margin_eur_per_mw) == pytest.approx((10.8, 6.0))


def test_load_forecast_accuracy(spark):
    forecast, actual = "Day-ahead Total Load Forecast", "Actual Load"
    rows = [("06", forecast, 110.0), ("06", actual, 90.0), ("06", actual, 100.0), ("07", forecast, 30.0), ("07", actual, 0.0),
            ("08", forecast, 5.0), ("09", forecast, 5.0), ("09", actual, NAN), ("10", None, 5.0), ("10", forecast, 5.0)]
    feed = feeds.frame(spark, [(n, 1, T0, f"2026-03-02T{h}:00:00Z", "ost", s, v) for n, (h, s, v) in enumerate(rows)],
                       feeds.LOAD_SCHEMA)
    row, = load_forecast_accuracy(feed, known_zones(feeds.zone_master(spark))).collect()
    assert row[:4] == ("OST", "2026", "03", 2)
    assert row[4:] == pytest.approx((20.0, 20.0, 500 ** 0.5, 10.0))


def test_provider_files_with_their_own_columns(spark, tmp_path):
    source = feeds.write_folder(spark, str(tmp_path / "in"), {"zone_master": feeds.zone_master(spark)})
    delivery = "RECORD_ID long, batch_id long, ingested_at timestamp, ts_text string, bidding_zone string"
    files = [(("6", "11", "50"), "`TRADED volume` string, `Last Price` string"), (("7", "51"), "`EUR/MWh` string"),
             (("8", "bad"), "vWap string")]
    paths = []
    for n, (values, columns) in enumerate(files):
        paths.append(str(tmp_path / f"file{n}"))
        spark.createDataFrame([(n, 1, T0, f"2026-03-02T0{values[0]}:00:00Z", "OST", *values[1:])],
                              f"{delivery}, {columns}").write.parquet(paths[-1])
    found = ingest_intraday_files(spark, source, paths, str(tmp_path / "lake")).orderBy("timestamp")
    assert [(r.vwap_eur_mwh, r.volume_mw) for r in found.collect()] == [(50.0, 11.0), (51.0, 0.0)]
