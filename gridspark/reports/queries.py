"""Report entry points that read their input tables from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.models.inputs import (
    read_full_history,
    read_current_intervals,
    read_valid_intervals,
)
from gridspark.reports import (
    daily,
    demand,
    hedging,
    prices,
    procurement,
    resample,
    revisions,
    seasons,
    sketches,
    spikes,
    trends,
    zones,
)
from gridspark.sources.tables import read_table
from gridspark.storage.scratch import scratch_folder
from gridspark.storage.table import by_month, save_table


def price_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize monthly wholesale prices across regions."""
    return daily.price_overview(
        daily.aggregate_daily_totals(read_valid_intervals(spark, sf_dir))
    )


def peak_offpeak_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily spread between peak and off-peak prices and its change over time."""
    return daily.peak_offpeak_spread(
        daily.aggregate_daily_totals(read_valid_intervals(spark, sf_dir))
    )


def spike_risk_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank regions by price spike frequency."""
    return daily.spike_risk_ranking(
        daily.aggregate_daily_totals(read_valid_intervals(spark, sf_dir))
    )


def procurement_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cost of each load plan at its region's current market prices."""
    daily_totals = daily.aggregate_daily_totals(read_valid_intervals(spark, sf_dir))
    return procurement.estimate_current_cost(
        read_table(spark, sf_dir, "load_plans"), daily_totals
    )


def procurement_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each plan's estimate and fixed offer against subsequent spot prices."""
    daily_totals = daily.aggregate_daily_totals(read_current_intervals(spark, sf_dir))
    return procurement.backtest(read_table(spark, sf_dir, "load_plans"), daily_totals)


def buyer_cost_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily cost of each buyer's total load on typical and high-cost days."""
    daily_totals = daily.aggregate_daily_totals(read_current_intervals(spark, sf_dir))
    return procurement.compute_cost_at_risk(
        read_table(spark, sf_dir, "load_plans"), daily_totals
    )


def hedge_settlement_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute settlement prices for each region's quarterly base, peak and cap contracts."""
    return hedging.compute_contract_settlements(read_current_intervals(spark, sf_dir))


def storage_arbitrage_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum arbitrage value of 1 MWh of storage per region and day."""
    return hedging.compute_storage_arbitrage(read_current_intervals(spark, sf_dir))


def trading_price_30min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample five-minute prices to half-hourly averages."""
    return resample.resample_half_hourly(read_valid_intervals(spark, sf_dir))


def interval_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each region's series to a five-minute grid, forward-filling short gaps."""
    return resample.forward_fill_grid(read_valid_intervals(spark, sf_dir))


def spike_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive price spikes."""
    return spikes.find_spike_episodes(read_current_intervals(spark, sf_dir))


def top_price_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-priced intervals per region and month."""
    return prices.get_top_price_intervals(read_current_intervals(spark, sf_dir))


def price_duration_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact price and load duration curves, per region and across all regions."""
    return prices.compute_duration_curves(read_current_intervals(spark, sf_dir))


def price_band_contribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down monthly cost and mean price by negative, normal and spike price bands."""
    return prices.compute_band_contribution(read_current_intervals(spark, sf_dir))


def intraday_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate price, demand and spikes by hour of day, for weekdays and weekends."""
    return prices.compute_intraday_profile(read_current_intervals(spark, sf_dir))


def rolling_price_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling seven-day mean price, max price and spike count per region and interval."""
    return trends.compute_rolling_week_stats(read_current_intervals(spark, sf_dir))


def price_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute price volatility statistics per region and month."""
    return trends.compute_volatility(read_current_intervals(spark, sf_dir))


def underlying_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each region's monthly mean price after removing outliers."""
    return trends.underlying_price(read_current_intervals(spark, sf_dir))


def smoothed_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exponentially smoothed daily price per region and time-of-use band."""
    return trends.smoothed_price(read_current_intervals(spark, sf_dir))


def seasonal_price_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each region's full daily price history into trend, season, weekday and residual."""
    return seasons.decompose_daily_prices(read_full_history(spark, sf_dir))


def demand_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each region's monthly energy, peak demand, load factor and steepest hourly ramp."""
    return demand.summarize_monthly_demand(read_current_intervals(spark, sf_dir))


def price_demand_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress non-spike prices on demand, per region and band."""
    return demand.fit_price_demand_regression(read_current_intervals(spark, sf_dir))


def market_cost_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up monthly energy and market cost by region, zone, market and overall."""
    catalog = read_table(spark, sf_dir, "region_catalog")
    return zones.compute_cost_rollup(read_current_intervals(spark, sf_dir), catalog)


def zone_coincident_peak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each zone's monthly coincident peak demand and each region's share of it."""
    catalog = read_table(spark, sf_dir, "region_catalog")
    return zones.find_coincident_peaks(read_valid_intervals(spark, sf_dir), catalog)


def region_price_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute price spread statistics for each pair of regions in a zone."""
    catalog = read_table(spark, sf_dir, "region_catalog")
    return zones.compute_price_spreads(read_valid_intervals(spark, sf_dir), catalog)


def price_coupling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the groups of price-coupled regions in each month."""
    catalog = read_table(spark, sf_dir, "region_catalog")
    return zones.find_coupling_groups(read_valid_intervals(spark, sf_dir), catalog)


def price_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the version history of every revised price and return the saved rows."""
    history = revisions.price_history(read_valid_intervals(spark, sf_dir))
    return save_table(
        history, scratch_folder(spark, "history"), by_month("settlement_ts")
    ).read()


def fact_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how later downloads restated each day's market cost and spike count."""
    return revisions.compute_restatements(read_valid_intervals(spark, sf_dir))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price quantiles at three rollup levels from saved monthly sketches."""
    monthly = sketches.build_price_sketches(read_valid_intervals(spark, sf_dir))
    table = save_table(
        monthly, scratch_folder(spark, "sketches"), by_month("settlement_month")
    )
    return sketches.estimate_price_quantiles(table.read())


def approx_distinct_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the archive's distinct interval count from saved monthly sketches."""
    monthly = sketches.build_interval_sketches(
        read_table(spark, sf_dir, "price_and_demand")
    )
    table = save_table(monthly, scratch_folder(spark, "sketches"))
    return sketches.distinct_intervals(table.read())


def approx_frequent_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each region's most frequent clearing prices."""
    return sketches.find_frequent_prices(read_valid_intervals(spark, sf_dir))
