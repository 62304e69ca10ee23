"""Read-only analytics jobs over a folder of raw landing feeds.

Each job is ``name(spark, source_dir, **params) -> DataFrame``: it builds the
clean tables lazily (``MarketInputs``) and returns one plan; nothing is
collected.  Optional parameters default to the whole stored history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.operators import (audit, borders, carbon, dispatch, ingest, kpis, load_forecast, market, production, restatement,
                                series, spreads, storage)
from wattlake.operators.price_forecast import forecast_prices
from wattlake.operators.typical_days import typical_days as group_days
from wattlake.operators.dimension import zone_attributes, zone_lookup as lookup_zones
from wattlake.plans.inputs import MarketInputs
from wattlake.sources.feeds import read_table


def _all_checked(m: MarketInputs):
    return {ds: m.checked(ds) for ds in S.DATASETS}


def _feeds(m: MarketInputs):
    return {ds: m.feed(ds) for ds in S.DATASETS}


def smallest_zones(prices: DataFrame, n: int) -> list[str]:
    """The ``n`` smallest zone codes with prices (a bounded, n-row action)."""
    rows = prices.select("zone").distinct().orderBy("zone").limit(n).collect()
    return [r[0] for r in rows]


# ---------------------------------------------------------------- energy

def energy_totals(spark: SparkSession, source_dir: str, interval_hours: float = 1.0) -> DataFrame:
    """Per zone: total solar, wind and load energy over the stored period."""
    m = MarketInputs(spark, source_dir)
    return kpis.energy_totals(m.generation, m.load, interval_hours)


def renewable_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone: share of all stored generation that came from solar and wind."""
    m = MarketInputs(spark, source_dir)
    return kpis.renewable_share(m.generation)


def features_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fundamentals dashboard: energy totals, renewable share, base/peak, volatility."""
    m = MarketInputs(spark, source_dir)
    return kpis.features_report(m.day_ahead, m.generation, m.load)


def solar_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and local hour of day: mean solar output and solar share."""
    m = MarketInputs(spark, source_dir)
    return kpis.solar_hourly_profile(m.generation, zone_attributes(m.zone_master))


def fuel_stack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored generation as one row per fuel (stacked-area chart data)."""
    return series.fuel_stack(MarketInputs(spark, source_dir).generation)


# ---------------------------------------------------------- fundamentals

def zone_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation joined with load: renewables, residual, penetration, ramp."""
    m = MarketInputs(spark, source_dir)
    return market.zone_metrics(m.generation, m.load)


def residual_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residual load per zone-hour: load minus solar and wind."""
    m = MarketInputs(spark, source_dir)
    return market.residual_load(m.generation, m.load)


def residual_load_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone: residual load exceeded in 0, 5, ..., 100 % of hours."""
    m = MarketInputs(spark, source_dir)
    return kpis.residual_load_duration(market.residual_load(m.generation, m.load))


def ramp_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-to-hour change of stored load per zone."""
    return series.ramp_rate(MarketInputs(spark, source_dir).load)


def ramp_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and month: largest up and down load ramps and when."""
    return series.ramp_extremes(MarketInputs(spark, source_dir).load)


def load_residual_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and residual load as a long series for the demand chart."""
    return series.load_residual_series(zone_metrics(spark, source_dir))


def latest_n(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The latest ``n`` zone-metric hours of every zone, in time order."""
    zm = zone_metrics(spark, source_dir).select(
        "timestamp", "zone", "load_mw", "residual_load_mw", "renewable_penetration_pct", "load_mw_ramp_mw_h")
    return series.latest_n(zm, n)


def market_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-hours with price, generation and load, plus fundamentals."""
    m = MarketInputs(spark, source_dir)
    return market.market_join(m.day_ahead, m.generation, m.load)


def merit_order_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residual load against price, coloured by renewable penetration."""
    return market_join(spark, source_dir).select(
        "timestamp", "zone", "residual_load_mw", "price_eur_mwh", "renewable_penetration_pct")


def price_generation_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each zone-hour's day-ahead price beside its generation mix."""
    m = MarketInputs(spark, source_dir)
    return market.price_generation_join(m.day_ahead, m.generation)


def consolidated_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One hourly market record per zone-hour across all four datasets."""
    m = MarketInputs(spark, source_dir)
    return market.consolidated_snapshot(m.day_ahead, m.intraday, m.load, m.generation)


# ---------------------------------------------------------------- prices

def price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone mean/min/max day-ahead price and mean intraday VWAP."""
    m = MarketInputs(spark, source_dir)
    return kpis.price_summary(m.day_ahead, m.intraday)


def base_peak_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone base price (all hours) and peak price (08-20 UTC)."""
    return kpis.base_peak_prices(MarketInputs(spark, source_dir).day_ahead)


def daily_base_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and UTC day: base and peak price."""
    return kpis.daily_base_peak(MarketInputs(spark, source_dir).day_ahead)


def local_peak_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and local day: base and peak price on the zone's own clock."""
    m = MarketInputs(spark, source_dir)
    return kpis.local_peak_prices(m.day_ahead, zone_attributes(m.zone_master))


def peak_offpeak_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and month: peak and off-peak mean prices and their spread."""
    return kpis.peak_offpeak_spread(MarketInputs(spark, source_dir).day_ahead)


def price_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone sample std, max - min and exact IQR of day-ahead prices."""
    return kpis.price_volatility(MarketInputs(spark, source_dir).day_ahead)


def approx_price_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per zone approximate price quartiles and q95."""
    return kpis.approx_price_quantiles(MarketInputs(spark, source_dir).day_ahead, accuracy)


def hourly_price_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and UTC hour of day: mean, min and max day-ahead price."""
    return kpis.hourly_price_profile(MarketInputs(spark, source_dir).day_ahead)


def price_overlay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-ahead and intraday prices as one long series."""
    m = MarketInputs(spark, source_dir)
    return series.price_overlay(m.day_ahead, m.intraday)


def intraday_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone: intraday VWAP minus day-ahead price over shared hours."""
    m = MarketInputs(spark, source_dir)
    return kpis.intraday_premium(m.day_ahead, m.intraday)


def negative_price_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive negative-price hours per hourly zone."""
    return series.negative_price_runs(MarketInputs(spark, source_dir).day_ahead)


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing hours of each hourly zone between its first and last price."""
    return series.coverage_gaps(MarketInputs(spark, source_dir).day_ahead)


def localize_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored UTC instants as each zone's local wall-clock time."""
    m = MarketInputs(spark, source_dir)
    return series.localize_time(m.day_ahead, zone_attributes(m.zone_master))


# --------------------------------------------------------------- spreads

def cross_border_spread(spark: SparkSession, source_dir: str, zone_a: str | None = None,
                        zone_b: str | None = None) -> DataFrame:
    """Hourly spread between two distinct zones; a zone not given is the smallest other code with prices."""
    p = MarketInputs(spark, source_dir).day_ahead
    zone_a, zone_b = (z and z.strip().upper() for z in (zone_a, zone_b))
    if zone_a is not None and zone_a == zone_b:
        raise ValueError(f"a spread needs two distinct zones, not {zone_a} twice")
    if zone_a is None or zone_b is None:
        others = [z for z in smallest_zones(p, 2) if z not in (zone_a, zone_b)] + ["", ""]
        zone_a = zone_a or others.pop(0)
        zone_b = zone_b or others.pop(0)
    return spreads.cross_border_spread(p, zone_a, zone_b)


def all_pairs_spreads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly spread for every zone pair sharing a timestamp."""
    return spreads.all_pairs_spreads(MarketInputs(spark, source_dir).day_ahead)


def price_convergence(spark: SparkSession, source_dir: str, tolerance_eur_mwh: float = 0.01) -> DataFrame:
    """Per zone pair and month: hours with (nearly) equal prices and their share."""
    return spreads.price_convergence(MarketInputs(spark, source_dir).day_ahead, tolerance_eur_mwh)


def zone_price_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone pair: correlation of hourly day-ahead prices over shared hours."""
    return spreads.zone_price_correlation(MarketInputs(spark, source_dir).day_ahead)


def clean_spark_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly clean spark spread per zone."""
    m = MarketInputs(spark, source_dir)
    return spreads.clean_spark_spreads(m.day_ahead, m.fuel_quotes)


def clean_dark_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly clean dark spread per zone."""
    m = MarketInputs(spark, source_dir)
    return spreads.clean_dark_spreads(m.day_ahead, m.fuel_quotes)


def daily_thermal_spreads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and day: base/peak averages of clean spark and dark spreads."""
    m = MarketInputs(spark, source_dir)
    return spreads.daily_thermal_spreads(m.day_ahead, m.fuel_quotes)


def plant_dispatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and month: hours and margin at which a gas and a coal plant would run."""
    m = MarketInputs(spark, source_dir)
    fuels = dispatch.fuel_prices_by_day(m.fuel_quotes, read_table(spark, source_dir, "fuel_hubs"))
    return dispatch.plant_dispatch(m.day_ahead, fuels)


def border_congestion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per border and month: congestion rent and hours of flow against the price spread."""
    m = MarketInputs(spark, source_dir)
    flows = borders.clean_flows(read_table(spark, source_dir, "cross_border_flows"), m.zones)
    return borders.border_congestion(flows, m.day_ahead)


def load_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and month: how far the day-ahead load forecast missed the actual load."""
    m = MarketInputs(spark, source_dir)
    return load_forecast.load_forecast_accuracy(m.feed(S.LOAD), m.zones)


# ----------------------------------------------------------- trading KPIs

def negative_price_stats(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per zone: negative-price hours among joined market hours."""
    return kpis.negative_price_stats(market_join(spark, source_dir), start, end)


def capture_prices(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per zone: generation-weighted solar/wind prices against baseload."""
    return kpis.capture_prices(market_join(spark, source_dir), start, end)


def residual_price_correlation(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per zone: Pearson correlation of residual load and price."""
    return kpis.residual_price_correlation(market_join(spark, source_dir), start, end)


def trading_kpi_report(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Trading dashboard: negative-price, capture and correlation KPIs in one pass."""
    return kpis.trading_kpi_report(market_join(spark, source_dir), start, end)


def capture_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and month: solar and wind capture prices and factors."""
    return kpis.capture_price_trend(market_join(spark, source_dir))


def intraday_volume_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and hour of day: intraday volume, its share and weighted VWAP."""
    return kpis.intraday_volume_profile(MarketInputs(spark, source_dir).intraday)


def monthly_zone_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and month: hours, base price, negative hours, capture, penetration."""
    return kpis.monthly_zone_kpis(market_join(spark, source_dir))


# ----------------------------------------------------- normalise / audit

def normalize_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC instant parsed from every raw landing time text."""
    return audit.normalize_timestamps(_feeds(MarketInputs(spark, source_dir)))


def normalize_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw zone text with its canonical code."""
    return audit.normalize_zones(_feeds(MarketInputs(spark, source_dir)))


def parse_market_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intraday VWAP and volume texts parsed, with missing vs bad status."""
    return audit.parse_market_numbers(MarketInputs(spark, source_dir).feed(S.INTRADAY))


def zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone attributes for each raw day-ahead record; ``known`` flags hits."""
    m = MarketInputs(spark, source_dir)
    return lookup_zones(m.feed(S.DAY_AHEAD), m.zone_master)


def dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivery per (timestamp, zone) of the raw day-ahead feed."""
    return audit.dedup_latest(MarketInputs(spark, source_dir).feed(S.DAY_AHEAD))


def dedup_keep_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last arriving row per batch and (timestamp, zone)."""
    return audit.dedup_keep_last(MarketInputs(spark, source_dir).feed(S.DAY_AHEAD))


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected raw row with all of its reason codes."""
    return audit.quarantine_report(_all_checked(MarketInputs(spark, source_dir)))


def ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each feed carried per dataset and zone, with rejection counts."""
    return audit.ingest_audit(_all_checked(MarketInputs(spark, source_dir)))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late deliveries land relative to the hours they describe."""
    return audit.late_arrival_report(_all_checked(MarketInputs(spark, source_dir)))


def revision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-hours whose day-ahead price was delivered with different values."""
    return audit.revision_report(MarketInputs(spark, source_dir).checked(S.DAY_AHEAD))


def dataset_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset, zone and UTC day: rows, hours covered and completeness."""
    m = MarketInputs(spark, source_dir)
    return audit.dataset_completeness({ds: m.public(ds) for ds in S.DATASETS})


def generation_fuel_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which raw production type fills each fuel column, per zone."""
    return audit.generation_fuel_mapping(MarketInputs(spark, source_dir).checked(S.GENERATION))


def price_forecast(spark: SparkSession, source_dir: str, train_share: float = 0.75) -> DataFrame:
    """Day-ahead prices of the last days beside their forecast, made from what was known on the day before.

    The model learns from the first `train_share` of the days that the prices cover."""
    m = MarketInputs(spark, source_dir)
    first, last = m.day_ahead.agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    if first is None:
        return m.day_ahead.select("timestamp", "zone", "price_eur_mwh", F.lit(0.0).alias("forecast_eur_mwh"))
    train_until = first + timedelta(days=int(train_share * ((last - first).days + 1)))
    return forecast_prices(m.day_ahead, market.residual_load(m.generation, m.load), train_until)


def storage_arbitrage(spark: SparkSession, source_dir: str, capacity_mwh: int = 4, efficiency: float = 0.85) -> DataFrame:
    """Per zone and day: the most a battery could have earned on the day-ahead market."""
    return storage.storage_arbitrage(MarketInputs(spark, source_dir).day_ahead, capacity_mwh, efficiency)


def generation_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone, month and production type: energy, and its share of the zone's output."""
    m = MarketInputs(spark, source_dir)
    return production.generation_mix(m.feed(S.GENERATION), m.zones)


def carbon_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone-hour: carbon intensity of the power produced and of the power used, imports included."""
    m = MarketInputs(spark, source_dir)
    flows = borders.clean_flows(read_table(spark, source_dir, "cross_border_flows"), m.zones)
    return carbon.carbon_intensity(m.generation, flows)


def typical_days(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Every full day with its type by the shape of the residual load, and one typical day of each type."""
    m = MarketInputs(spark, source_dir)
    return group_days(market.residual_load(m.generation, m.load), k)


def month_close_restatement(spark: SparkSession, source_dir: str, close_days: int = 3) -> DataFrame:
    """Per zone and month: figures as known at month close, the final ones, and the hours that changed since."""
    m = MarketInputs(spark, source_dir)
    prices, generation = (ingest.CLEANERS[ds](restatement.known_at_close(m.checked(ds), close_days))
                          for ds in (S.DAY_AHEAD, S.GENERATION))
    load = ingest.clean_load(restatement.load_known_at_close(m.feed(S.LOAD), m.zones, close_days))
    return restatement.restated_months(market.market_join(prices, generation, load),
                                       market.market_join(m.day_ahead, m.generation, m.load))
