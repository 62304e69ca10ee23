"""Parsing and normalisation of raw landing text (inputs made up for the tests,
including deliberately corrupted texts)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from wattlake.functions import normalize_zone, number_status, parse_number, parse_utc_timestamp


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_timestamp_offsets_convert_to_utc(spark):
    got = _one_col(spark, [
        "2024-03-31T03:00:00+02:00",   # local summer time
        "2024-03-31T01:00:00Z",
        "2024-03-31T01:00:00+00:00",
        "2024-03-31T01:00:00",          # no offset means UTC
        "2024-03-31 01:00:00",          # space separator
        "2024-03-30T20:00:00-05:00",
    ], parse_utc_timestamp)
    assert got == [datetime(2024, 3, 31, 1)] * 6


def test_timestamp_junk_is_null(spark):
    junk = [None, "", "n/a", "yesterday", "24:00", "12:00", "2024-13-01T00:00:00",
            "2024-02-30T00:00:00", "2024-03-31T24:00:00", "2024-03-31"]
    assert _one_col(spark, junk, parse_utc_timestamp) == [None] * len(junk)


def test_zone_normalisation_is_idempotent(spark):
    raw = ["\tkel_1 ", " KEL_1\n", "kel_1\r\n", "ADQ-1", "adq_1", None]
    once = _one_col(spark, raw, normalize_zone)
    assert once == ["KEL_1", "KEL_1", "KEL_1", "ADQ-1", "ADQ_1", None]
    twice = _one_col(spark, once, normalize_zone)
    assert twice == once


def test_number_status_and_value(spark):
    texts = ["45.5", " 45.50 ", "-500", "4000", "1e3", "-1.5E-2", ".5",
             "nan", "NaN", "None", "null", "NULL", "", "   ", None,
             "13,75", "EUR 45", "inf", "Infinity", "1.2.3", "1e9x", "--"]
    status = _one_col(spark, texts, number_status)
    value = _one_col(spark, texts, parse_number)
    assert status == ["ok"] * 7 + ["missing"] * 8 + ["bad"] * 7
    assert value[:7] == [45.5, 45.5, -500.0, 4000.0, 1000.0, -0.015, 0.5]
    assert value[7:] == [None] * 15
