"""Time-of-use bands, price spikes and energy costs."""

from pyspark.sql import Column

from gridspark import market


def band_sql(timestamp: str) -> str:
    """Build SQL for the time-of-use band of a timestamp. A null timestamp is off-peak."""
    return (
        f"CASE WHEN hour({timestamp}) BETWEEN {market.FIRST_PEAK_HOUR} AND {market.LAST_PEAK_HOUR} "
        f"THEN '{market.PEAK}' ELSE '{market.OFF_PEAK}' END"
    )


def spike_sql(price: str) -> str:
    """Build a SQL predicate for prices above the spike threshold."""
    return f"{price} > {market.SPIKE_PRICE}"


def is_spike(price: Column) -> Column:
    """Check whether a price exceeds the spike threshold."""
    return price > market.SPIKE_PRICE


def per_interval(hourly_rate: Column) -> Column:
    """Convert an hourly rate to a per-interval amount: MW to MWh, or AUD per hour to AUD."""
    return hourly_rate * market.INTERVAL_MINUTES / 60


def flat_day_cost(peak_price: Column, off_peak_price: Column) -> Column:
    """Return the daily cost in AUD of a constant 1 MW load."""
    return market.PEAK_HOURS * peak_price + market.OFF_PEAK_HOURS * off_peak_price
