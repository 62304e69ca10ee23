"""Ingest rules on hand-built feeds with repeated, revised and bad rows.

All rows are made up for the tests; the corrupted texts are deliberate.
"""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from feeds import (DAY_AHEAD_SCHEMA, GENERATION_SCHEMA, INTRADAY_SCHEMA, LOAD_SCHEMA, T0, frame,
                   zone_master)
from wattlake import schemas as S
from wattlake.operators import ingest
from wattlake.operators.dimension import known_zones


@pytest.fixture()
def zones(spark):
    return known_zones(zone_master(spark))


def _by_record(df):
    return {r["record_id"]: r for r in df.collect()}


def test_day_ahead_bounds_reasons_and_latest_wins(spark, zones):
    later = T0 + timedelta(days=1)
    rows = [
        (1, 10, T0, "2026-03-01T11:00:00+01:00", "\tkel_1 ", "47.15"),
        (2, 10, T0, "2026-03-01T11:00:00Z", "KEL_1", "-8.25"),
        (3, 11, later, "2026-03-01 10:00:00", "kel_1", "55.00"),     # revision of record 1
        (4, 11, later, "2026-03-01T10:00:00Z", "KEL_1", "56.00"),    # same batch, later record
        (5, 12, T0, "2026-03-01T12:00:00Z", "OST", "-500"),
        (6, 12, T0, "2026-03-01T13:00:00Z", "OST", "4000"),
        (7, 12, T0, "2026-03-01T14:00:00Z", "OST", "-500.01"),
        (8, 12, T0, "2026-03-01T15:00:00Z", "OST", "4000.01"),
        (9, 12, T0, "2026-03-01T16:00:00Z", "OST", " NaN "),
        (10, 12, T0, "2026-03-01T17:00:00Z", "OST", "13,75"),
        (11, 12, T0, "24:00", "XX", None),
        (12, 12, T0, "2026-03-01T18:00:00Z", None, "1"),
        (13, 13, later, "2026-03-01T11:00:00Z", "KEL_1", "n/a"),      # later but invalid
        (14, 12, T0, "2026-03-01T12:00:00Z", "OST", "-500"),           # exact repeat
    ]
    checked = ingest.check_day_ahead(frame(spark, rows, DAY_AHEAD_SCHEMA), zones)
    rejected = _by_record(checked.rejected)
    assert {k: list(v["reasons"]) for k, v in rejected.items()} == {
        7: ["out_of_range"], 8: ["out_of_range"], 9: ["missing_price"], 10: ["bad_price"],
        11: ["bad_timestamp", "missing_price", "unknown_zone"], 12: ["unknown_zone"], 13: ["bad_price"],
    }
    clean = {(r["timestamp"], r["zone"]): r for r in ingest.clean_day_ahead(checked).collect()}
    assert clean[(datetime(2026, 3, 1, 10), "KEL_1")]["price_eur_mwh"] == 56.0
    assert clean[(datetime(2026, 3, 1, 11), "KEL_1")]["price_eur_mwh"] == -8.25
    assert clean[(datetime(2026, 3, 1, 12), "OST")]["price_eur_mwh"] == -500.0
    assert clean[(datetime(2026, 3, 1, 13), "OST")]["price_eur_mwh"] == 4000.0
    assert len(clean) == 4
    r = clean[(datetime(2026, 3, 1, 10), "KEL_1")]
    assert (r["year"], r["month"]) == ("2026", "03")


def test_survivor_tie_breaks_on_batch_then_record(spark, zones):
    rows = [
        (1, 20, T0, "2026-03-01T00:00:00Z", "VAR", "1"),
        (2, 21, T0, "2026-03-01T00:00:00Z", "VAR", "2"),   # same instant, higher batch
        (3, 21, T0, "2026-03-01T01:00:00Z", "VAR", "3"),
        (4, 21, T0, "2026-03-01T01:00:00Z", "VAR", "4"),   # same batch, higher record
    ]
    clean = ingest.clean_day_ahead(ingest.check_day_ahead(frame(spark, rows, DAY_AHEAD_SCHEMA), zones))
    got = sorted((r["timestamp"].hour, r["price_eur_mwh"], r["record_id"]) for r in clean.collect())
    assert got == [(0, 2.0, 2), (1, 4.0, 4)]


def test_intraday_volume_rules(spark, zones):
    rows = [
        (1, 1, T0, "2026-03-01T00:00:00Z", "OST", "65.20", "nan"),
        (2, 1, T0, "2026-03-01T01:00:00Z", "OST", "65.20", "-1"),
        (3, 1, T0, "2026-03-01T02:00:00Z", "OST", "65.20", "lots"),
        (4, 1, T0, "2026-03-01T03:00:00Z", "OST", "", "10"),
        (5, 1, T0, "2026-03-01T04:00:00Z", "OST", "70", " 12.5 "),
    ]
    checked = ingest.check_intraday(frame(spark, rows, INTRADAY_SCHEMA), zones)
    rejected = {k: list(v["reasons"]) for k, v in _by_record(checked.rejected).items()}
    assert rejected == {2: ["negative_volume"], 3: ["bad_volume"], 4: ["missing_price"]}
    clean = {r["record_id"]: r for r in ingest.clean_intraday(checked).collect()}
    assert clean[1]["volume_mw"] == 0.0 and clean[5]["volume_mw"] == 12.5


def test_load_series_choice_and_missing_values(spark, zones):
    nan = float("nan")
    rows = [
        (1, 1, T0, "2026-03-01T00:00:00Z", "KEL_1", "Actual Load", 100.0),
        (2, 1, T0, "2026-03-01T00:00:00Z", "KEL_1", "Day-ahead Total Load Forecast", 999.0),
        (3, 1, T0, "2026-03-01T01:00:00Z", "KEL_1", None, 5.0),           # unnamed: not used here
        (4, 1, T0, "2026-03-01T02:00:00Z", "KEL_1", "Actual Load", nan),   # dropped silently
        (5, 1, T0, "2026-03-01T03:00:00Z", "KEL_1", "Actual Load", -1.0),
        (6, 1, T0, "2026-03-01T00:00:00Z", "OST", None, 0.0),               # zone sends one series
        (7, 1, T0, "2026-03-01T01:00:00Z", "OST", None, None),
        (8, 1, T0, "2026-03-01T02:00:00Z", "OST", "Day-ahead Total Load Forecast", 7.0),
    ]
    checked = ingest.check_load(frame(spark, rows, LOAD_SCHEMA), zones)
    rejected = {k: list(v["reasons"]) for k, v in _by_record(checked.rejected).items()}
    assert rejected == {5: ["negative_load"]}
    clean = sorted((r["zone"], r["record_id"], r["load_mw"]) for r in ingest.clean_load(checked).collect())
    assert clean == [("KEL_1", 1, 100.0), ("OST", 6, 0.0)]


def test_generation_first_match_pivot(spark, zones):
    ts = "2026-03-01T10:00:00Z"
    later = T0 + timedelta(hours=5)
    rows = [
        (1, 1, T0, ts, "KEL_1", "Solar", "Actual Aggregated", 2000.0),
        (2, 1, T0, ts, "KEL_1", "Solar", "Actual Consumption", 50.0),
        (3, 1, T0, ts, "KEL_1", "Fossil Hard coal", "Actual Aggregated", 700.0),
        (4, 1, T0, ts, "KEL_1", "Fossil Brown coal/Lignite", "Actual Aggregated", 2900.0),
        (5, 1, T0, ts, "KEL_1", "Fossil Gas", "Actual Aggregated", 400.0),
        (6, 1, T0, ts, "KEL_1", "Fossil Coal-derived gas", "Actual Aggregated", 80.0),
        (7, 1, T0, ts, "KEL_1", "Wind Onshore", "Actual Aggregated", 3000.0),
        (8, 2, later, ts, "KEL_1", "Wind Onshore", "Actual Aggregated", 3100.0),   # re-delivery
        (9, 1, T0, ts, "KEL_1", "Wind Offshore", "Actual Aggregated", None),
        (10, 1, T0, ts, "KEL_1", "Nuclear", "Actual Aggregated", float("nan")),
        (11, 1, T0, "2026-03-01T11:00:00Z", "OST", "Solar", "Actual Aggregated", -3.0),
        (12, 1, T0, "2026-03-01T12:00:00Z", "OST", "Biomass", "Actual Aggregated", 10.0),
    ]
    checked = ingest.check_generation(frame(spark, rows, GENERATION_SCHEMA), zones)
    rejected = {k: list(v["reasons"]) for k, v in _by_record(checked.rejected).items()}
    assert rejected == {11: ["negative_generation"]}
    wide = {r["zone"]: r for r in ingest.clean_generation(checked).collect()}
    de = wide["KEL_1"]
    assert de["solar_mw"] == 2000.0
    assert de["hard_coal_mw"] == 2900.0          # 'Fossil Brown coal/Lignite' sorts first
    assert de["gas_mw"] == 80.0                  # 'Fossil Coal-derived gas' sorts first
    assert de["wind_onshore_mw"] == 3100.0       # latest delivery of the label
    assert de["wind_offshore_mw"] == 0.0 and de["nuclear_mw"] == 0.0
    fr = wide["OST"]                               # the negative hour is dropped
    assert fr["timestamp"] == datetime(2026, 3, 1, 12) and fr["solar_mw"] == 0.0


@pytest.mark.parametrize(("dataset", "schema", "texts"), [
    (S.DAY_AHEAD, DAY_AHEAD_SCHEMA, ["ts_text", "price_text"]), (S.INTRADAY, INTRADAY_SCHEMA, ["ts_text", "vwap_text", "volume_text"]),
    (S.LOAD, LOAD_SCHEMA, ["ts_text"]), (S.GENERATION, GENERATION_SCHEMA, ["ts_text"])])
def test_valid_rows_parse_each_text_once(spark, zones, dataset, schema, texts):
    checked = ingest.CHECKS[dataset](frame(spark, [], schema), zones)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        ingest.CLEANERS[dataset](checked).explain()
    target = {"ts_text": "timestamp", "price_text": "double", "vwap_text": "double", "volume_text": "double"}
    casts = Counter(target[text] for text in texts)
    assert {kind: len(re.findall(rf"try_cast\(.*? as {kind}\)", plan.getvalue(), re.DOTALL)) for kind in casts} == casts
