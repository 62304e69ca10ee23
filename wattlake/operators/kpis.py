"""Per-zone (or per-group) KPIs as single aggregations.

Every KPI family is one ``groupBy(...).agg(...)`` with partial aggregation
before the shuffle; nothing is computed on the driver.  ``by`` defaults to
``["zone"]``; callers may add period columns.  Undefined ratios are guarded
(``try_divide`` / ``when``) because ANSI mode raises on division by zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.functions.market import is_peak_hour, round_half_away, safe_ratio
from wattlake.operators.quantiles import exact_percentiles

CAPTURE_TECHS = ("solar", "wind_onshore", "wind_offshore")


def in_range(df: DataFrame, start: datetime | str | None, end: datetime | str | None,
             ts: str = "timestamp", closed: str = "left") -> DataFrame:
    """Rows with ``start <= ts < end`` (``closed='left'``) or ``<= end`` ('both')."""
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start).cast("timestamp"))
    if end is not None:
        e = F.lit(end).cast("timestamp")
        df = df.where(F.col(ts) <= e if closed == "both" else F.col(ts) < e)
    return df


# ------------------------------------------------------------ energy / mix

def with_default_columns(df: DataFrame, columns: Sequence[str], default: float = 0.0) -> DataFrame:
    """Add each absent column as the constant ``default`` (decided at plan
    time from the schema; no data is read)."""
    missing = {c: F.lit(default) for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def energy_totals(generation: DataFrame, load: DataFrame, interval_hours: float = 1.0) -> DataFrame:
    """Total solar, wind and load energy per zone (each row = interval_hours)."""
    h = F.lit(float(interval_hours))
    generation = with_default_columns(generation, S.FUEL_COLUMNS)
    gen = generation.groupBy("zone").agg(
        F.sum("solar_mw").alias("_solar"), F.sum("wind_onshore_mw").alias("_on"),
        F.sum("wind_offshore_mw").alias("_off"))
    vol = load.groupBy("zone").agg(F.sum("load_mw").alias("_load"))
    df = gen.join(vol, "zone", "full")

    def total(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) * h

    return df.select(
        "zone", total("_solar").alias("total_solar_mwh"), total("_on").alias("wind_onshore_mwh"),
        total("_off").alias("wind_offshore_mwh"),
        (total("_on") + total("_off")).alias("total_wind_mwh"),
        total("_load").alias("total_volume_mwh"))


def renewable_share(generation: DataFrame, by: Sequence[str] = ("zone",)) -> DataFrame:
    """100 * solar+wind energy / all six fuels' energy (0.0 if no output)."""
    generation = with_default_columns(generation, S.FUEL_COLUMNS)
    ren = sum((F.col(c) for c in S.RENEWABLE_COLUMNS[1:]), F.col(S.RENEWABLE_COLUMNS[0]))
    tot = sum((F.col(c) for c in S.FUEL_COLUMNS[1:]), F.col(S.FUEL_COLUMNS[0]))
    df = generation.groupBy(*by).agg(F.sum(ren).alias("_ren"), F.sum(tot).alias("_tot"))
    share = F.when(F.col("_tot") > 0, F.lit(100.0) * F.col("_ren") / F.col("_tot")).otherwise(F.lit(0.0))
    return df.select(*by, share.alias("renewable_share_pct"))


# ------------------------------------------------------------------ prices

def base_peak_prices(prices: DataFrame, by: Sequence[str] = ("zone",), price: str = "price_eur_mwh",
                     peak: Column | None = None, peak_default: float | None = 0.0) -> DataFrame:
    """base = mean price; peak = mean over peak hours (``peak_default`` if none).
    A global (``by=[]``) result over an empty input has base 0.0."""
    peak = is_peak_hour("timestamp") if peak is None else peak
    p = F.avg(F.when(peak, F.col(price)))
    if peak_default is not None:
        p = F.coalesce(p, F.lit(peak_default))
    base = F.avg(price) if by else F.coalesce(F.avg(price), F.lit(0.0))
    return prices.groupBy(*by).agg(base.alias("base_price"), p.alias("peak_price"))


def daily_base_peak(prices: DataFrame) -> DataFrame:
    """Base and peak price per zone and UTC day; peak NULL for a day without peak hours."""
    df = prices.withColumn("date", F.to_date("timestamp"))
    return base_peak_prices(df, ["zone", "date"], peak_default=None)


def local_peak_prices(prices: DataFrame, zone_attrs: DataFrame) -> DataFrame:
    """Base/peak per zone and *local* day, peak hours on the zone's own clock."""
    local = F.from_utc_timestamp("timestamp", F.col("timezone"))
    df = (prices.join(zone_attrs.select("zone", "timezone"), "zone")
          .withColumns({"_local": local}).withColumn("local_date", F.to_date("_local")))
    h = F.hour("_local")
    peak = (h >= S.PEAK_START_HOUR) & (h < S.PEAK_END_HOUR)
    return df.groupBy("zone", "local_date").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("price_eur_mwh").alias("base_price"),
        F.avg(F.when(peak, F.col("price_eur_mwh"))).alias("peak_price"))


def price_volatility(prices: DataFrame, by: Sequence[str] = ("zone",),
                     price: str = "price_eur_mwh") -> DataFrame:
    """Sample std, max - min and exact IQR (linear interpolation).

    Quartiles come from running counts over ranges of prices, so no task holds all prices of a zone."""
    spread = prices.groupBy(*by).agg(F.count(price).alias("_n"), F.stddev_samp(price).alias("std_dev"),
                                     (F.max(price) - F.min(price)).alias("price_spread"))
    if by:
        df = spread.join(exact_percentiles(prices, by, price, (0.25, 0.75), "_q"), list(by), "left")
    else:
        whole = exact_percentiles(prices.withColumn("_all", F.lit(0)), ["_all"], price, (0.25, 0.75), "_q")
        df = spread.withColumn("_all", F.lit(0)).join(whole, "_all", "left")
    empty = F.col("_n") == 0          # only a global result over no prices

    def zero_if_empty(c: Column) -> Column:
        return F.when(empty, F.lit(0.0)).otherwise(c)

    return df.select(*by, zero_if_empty(F.col("std_dev")).alias("std_dev"),
                     zero_if_empty(F.col("price_spread")).alias("price_spread"),
                     zero_if_empty(F.col("_q")[1] - F.col("_q")[0]).alias("iqr"))


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000,
                           by: Sequence[str] = ("zone",), price: str = "price_eur_mwh") -> DataFrame:
    """Approximate quartiles and q95 per zone (Greenwald-Khanna sketch,
    rank error about 1/accuracy of the zone's row count)."""
    q = F.percentile_approx(price, [0.25, 0.5, 0.75, 0.95], accuracy)
    df = prices.groupBy(*by).agg(q.alias("_q"))
    return df.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])],
                     (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"))


def price_summary(prices: DataFrame, intraday: DataFrame) -> DataFrame:
    """Mean/min/max day-ahead and mean intraday VWAP per zone in ``prices``."""
    da = prices.groupBy("zone").agg(
        F.avg("price_eur_mwh").alias("avg_day_ahead"), F.min("price_eur_mwh").alias("min_day_ahead"),
        F.max("price_eur_mwh").alias("max_day_ahead"))
    idp = intraday.groupBy("zone").agg(F.avg("vwap_eur_mwh").alias("avg_intraday"))
    return da.join(idp, "zone", "left")


def intraday_premium(prices: DataFrame, intraday: DataFrame) -> DataFrame:
    """Intraday VWAP minus day-ahead price, per zone over shared hours."""
    df = prices.select("timestamp", "zone", "price_eur_mwh").join(
        intraday.select("timestamp", "zone", "vwap_eur_mwh"), ["timestamp", "zone"])
    d = F.col("vwap_eur_mwh") - F.col("price_eur_mwh")
    return df.groupBy("zone").agg(F.count(F.lit(1)).alias("hours"), F.avg(d).alias("avg_premium"),
                                  F.max(F.abs(d)).alias("max_abs_premium"))


# ----------------------------------------------------------- trading KPIs

def negative_price_aggs(price: str = "price_eur_mwh") -> list[Column]:
    return [F.count_if(F.col(price) < 0).alias("neg_hours"), F.count(F.lit(1)).alias("total_hours")]


def negative_price_columns() -> list[Column]:
    pct = round_half_away(safe_ratio(F.lit(100.0) * F.col("neg_hours"), F.col("total_hours")), 2)
    return [F.col("neg_hours"), F.col("total_hours"), pct.alias("neg_frequency_pct")]


def capture_aggs(price: str = "price_eur_mwh") -> list[Column]:
    aggs = [F.avg(price).alias("_base")]
    for t in CAPTURE_TECHS:
        g = F.col(f"{t}_mw")
        aggs += [F.sum(g * F.col(price)).alias(f"_{t}_gp"), F.sum(g).alias(f"_{t}_g")]
    return aggs


def capture_columns() -> list[Column]:
    """Capture KPIs; an empty global input (no grouping keys) gives zeros."""
    cols = [F.coalesce(round_half_away(F.col("_base"), 2), F.lit(0.0)).alias("baseload_price_eur")]
    for t in CAPTURE_TECHS:
        has = F.col(f"_{t}_g") > 0
        vwap = F.col(f"_{t}_gp") / F.col(f"_{t}_g")
        factor = F.when(F.col("_base") != 0, round_half_away(vwap / F.col("_base"), 3)).otherwise(F.lit(0.0))
        has = F.coalesce(has, F.lit(False))
        cols += [F.when(has, round_half_away(vwap, 2)).otherwise(F.lit(0.0)).alias(f"{t}_capture_price"),
                 F.when(has, factor).otherwise(F.lit(0.0)).alias(f"{t}_capture_factor")]
    return cols


def correlation_aggs(x: str = "residual_load_mw", y: str = "price_eur_mwh") -> list[Column]:
    return [F.covar_samp(x, y).alias("_cov"), F.stddev_samp(x).alias("_sx"),
            F.stddev_samp(y).alias("_sy")]


def correlation_column() -> Column:
    """Pearson r rounded to 3 places; 0.0 for one row or a constant side."""
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return F.coalesce(round_half_away(r, 3), F.lit(0.0)).alias("correlation")


def negative_price_stats(market: DataFrame, start=None, end=None,
                         by: Sequence[str] = ("zone",)) -> DataFrame:
    """Negative-price hours, all hours and their share (rounded to 2 places)."""
    df = in_range(market, start, end).groupBy(*by).agg(*negative_price_aggs())
    return df.select(*by, *negative_price_columns())


def capture_prices(market: DataFrame, start=None, end=None, by: Sequence[str] = ("zone",)) -> DataFrame:
    """Baseload price and generation-weighted solar/wind prices and factors."""
    df = in_range(market, start, end).groupBy(*by).agg(*capture_aggs())
    return df.select(*by, *capture_columns())


def residual_price_correlation(market: DataFrame, start=None, end=None,
                               by: Sequence[str] = ("zone",)) -> DataFrame:
    """Pearson correlation of residual load and price."""
    df = in_range(market, start, end).groupBy(*by).agg(*correlation_aggs())
    return df.select(*by, correlation_column())


def trading_kpi_report(market: DataFrame, start=None, end=None, by: Sequence[str] = ("zone",)) -> DataFrame:
    """Negative-price, capture-price and correlation KPIs in one aggregation.
    ``by=[]`` gives one global row; over an empty input that row is zeros."""
    df = in_range(market, start, end).groupBy(*by).agg(
        *negative_price_aggs(), *capture_aggs(), *correlation_aggs())
    return df.select(*by, *negative_price_columns(), *capture_columns(), correlation_column())


def monthly_zone_kpis(market: DataFrame) -> DataFrame:
    """Hours, base price, negative hours, solar capture and penetration per zone-month."""
    df = market.withColumns({"year": F.date_format("timestamp", "yyyy"),
                             "month": F.date_format("timestamp", "MM")})
    agg = df.groupBy("zone", "year", "month").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("price_eur_mwh").alias("base_price"),
        F.count_if(F.col("price_eur_mwh") < 0).alias("neg_hours"),
        F.sum(F.col("solar_mw") * F.col("price_eur_mwh")).alias("_gp"), F.sum("solar_mw").alias("_g"),
        F.avg("renewable_penetration_pct").alias("avg_penetration_pct"))
    capture = F.when(F.col("_g") > 0, F.col("_gp") / F.col("_g"))
    return agg.select("zone", "year", "month", "hours", "base_price", "neg_hours",
                      capture.alias("solar_capture_price"), "avg_penetration_pct")


def features_report(prices: DataFrame, generation: DataFrame, load: DataFrame) -> DataFrame:
    """Energy totals, renewable share, base/peak and volatility per zone."""
    energy = energy_totals(generation, load).select(
        "zone", "total_solar_mwh", "total_wind_mwh", "total_volume_mwh")
    share = renewable_share(generation)
    bp = base_peak_prices(prices)
    vol = price_volatility(prices)
    out = energy.join(share, "zone", "full").join(bp, "zone", "full").join(vol, "zone", "full")
    return out.select("zone", "total_solar_mwh", "total_wind_mwh", "total_volume_mwh",
                      "renewable_share_pct", "base_price", "peak_price", "std_dev", "price_spread", "iqr")




def hourly_price_profile(prices: DataFrame) -> DataFrame:
    """Per zone and UTC hour of day: count, mean, min and max day-ahead price
    (the shape of the daily price curve)."""
    df = prices.withColumn("hour", F.hour("timestamp"))
    return df.groupBy("zone", "hour").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("price_eur_mwh").alias("avg_price"),
        F.min("price_eur_mwh").alias("min_price"), F.max("price_eur_mwh").alias("max_price"))


def capture_price_trend(market: DataFrame) -> DataFrame:
    """Capture prices and factors of solar and wind per zone and UTC month:
    how the value of renewable output develops as more of it is built."""
    df = market.withColumns({"year": F.date_format("timestamp", "yyyy"),
                             "month": F.date_format("timestamp", "MM")})
    by = ["zone", "year", "month"]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("hours"), *capture_aggs()).select(
        *by, "hours", *capture_columns())


def intraday_volume_profile(intraday: DataFrame) -> DataFrame:
    """Per zone and UTC hour of day: traded intraday volume, its share of the
    zone's total volume, and the volume-weighted average VWAP.

    The share divides by a per-zone total taken from the 24-row-per-zone
    hourly aggregate, so no window spans the raw rows of a zone."""
    hourly = intraday.withColumn("hour", F.hour("timestamp")).groupBy("zone", "hour").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("volume_mw").alias("volume_mwh"),
        F.sum(F.col("volume_mw") * F.col("vwap_eur_mwh")).alias("_turnover"))
    totals = hourly.groupBy("zone").agg(F.sum("volume_mwh").alias("_zone_volume"))
    df = hourly.join(totals, "zone")
    share = F.when(F.col("_zone_volume") > 0, F.lit(100.0) * F.col("volume_mwh") / F.col("_zone_volume"))
    vw = F.when(F.col("volume_mwh") > 0, F.col("_turnover") / F.col("volume_mwh"))
    return df.select("zone", "hour", "hours", "volume_mwh", share.alias("volume_share_pct"),
                     vw.alias("volume_weighted_vwap"))


def peak_offpeak_spread(prices: DataFrame) -> DataFrame:
    """Per zone and UTC month: mean peak-hour price (08-20 UTC), mean off-peak
    price and their difference, the value of moving demand out of the peak.
    A side without hours is NULL, and so is the spread."""
    df = prices.withColumns({"year": F.date_format("timestamp", "yyyy"),
                             "month": F.date_format("timestamp", "MM"),
                             "_peak": is_peak_hour("timestamp")})
    p = F.col("price_eur_mwh")
    out = df.groupBy("zone", "year", "month").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.when(F.col("_peak"), p)).alias("peak_price"),
        F.avg(F.when(~F.col("_peak"), p)).alias("offpeak_price"))
    return out.withColumn("peak_offpeak_spread", F.col("peak_price") - F.col("offpeak_price"))


def residual_load_duration(residual: DataFrame, step_pct: int = 5) -> DataFrame:
    """Residual-load duration curve per zone: for exceed_pct = 0, step, ..., 100
    the residual load exceeded in that share of the zone's hours (the
    (100 - exceed_pct) percentile, linear interpolation), the capacity
    dispatchable plants must cover."""
    shares = [(100 - p) / 100.0 for p in range(0, 100 + 1, step_pct)]
    curve = exact_percentiles(residual, ["zone"], "residual_load_mw", shares, "_curve")
    return curve.select("zone", F.posexplode("_curve").alias("_i", "residual_load_mw")).select(
        "zone", (F.col("_i") * F.lit(step_pct)).cast("int").alias("exceed_pct"), "residual_load_mw")


def solar_hourly_profile(generation: DataFrame, zone_attrs: DataFrame) -> DataFrame:
    """Per zone and *local* hour of day: hours, mean solar output and mean
    solar share of the six fuels' output (hours with no output count as 0 %),
    for sizing midday storage on the zone's own clock."""
    local_hour = F.hour(F.from_utc_timestamp("timestamp", F.col("timezone")))
    total = sum((F.col(c) for c in S.FUEL_COLUMNS[1:]), F.col(S.FUEL_COLUMNS[0]))
    share = F.when(total > 0, F.lit(100.0) * F.col("solar_mw") / total).otherwise(F.lit(0.0))
    df = generation.join(zone_attrs.select("zone", "timezone"), "zone").withColumn("local_hour", local_hour)
    return df.groupBy("zone", "local_hour").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("solar_mw").alias("avg_solar_mw"),
        F.avg(share).alias("avg_solar_share_pct"))
