"""The half-hourly wholesale feed, cleaned and deduplicated by region and half hour."""

from pyspark.sql import DataFrame

from gridspark.models.silver import (
    INTERVAL_KEY,
    PRICE,
    extract_valid_prices,
    with_derived_columns,
)
from gridspark.operators.latest import top_n_per_key

NAME = "stg_trading_price"
VERSION_ORDER = ["ingested_at", PRICE]


def get_latest_trading_prices(trading_prices_df: DataFrame) -> DataFrame:
    """Return the latest ingested price per region and timestamp (the end of the half hour)."""
    latest_df = top_n_per_key(
        extract_valid_prices(trading_prices_df), INTERVAL_KEY, VERSION_ORDER
    )
    return with_derived_columns(latest_df).select(
        *INTERVAL_KEY,
        "settlement_date",
        "time_of_use_band",
        PRICE,
        "is_price_spike",
        "ingested_at"
    )
