"""Explicit schemas for the input tables. Schema inference is never used."""

# Feed file columns. The names are upper-case in the CSV header.
FEED_COLUMNS = {
    "region": "string",
    "settlementdate": "string",
    "totaldemand": "double",
    "rrp": "double",
    "periodtype": "string",
}
_FEED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEED_COLUMNS.items()
)

# A feed record with lineage columns. `region_id` is the region that was requested.
PRICE_AND_DEMAND = f"{_FEED_SCHEMA}, region_id string, _source_url string, _ingested_at string, source_month string"

# The bronze table also preserves any source columns that are not in the feed schema.
EXTRA_COLUMNS_TYPE = "array<struct<name: string, value: string>>"
BRONZE = f"{PRICE_AND_DEMAND}, extra_columns {EXTRA_COLUMNS_TYPE}"

FEED_RESPONSES = (
    "fetch_id bigint, region_id string, source_month string, source_url string, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

DISPATCH_PRICES = f"message_id bigint, {_FEED_SCHEMA}, published_at timestamp_ntz"

TRADING_PRICES = "region string, settlementdate string, rrp double, _ingested_at string"

# Hourly history for the years that predate the archive.
PRICE_HISTORY = "region string, settlementdate string, totaldemand double, rrp double, _ingested_at string"

LOAD_PLANS = (
    "plan_id bigint, buyer_id bigint, region_id string, quoted_on date, load_mw double, "
    "horizon_days int, trailing_days int, offer_aud_mwh double"
)

REGION_CATALOG = (
    "region_id string, region_name string, interconnect_zone string, market string"
)

TABLE_SCHEMAS = {
    "price_and_demand": PRICE_AND_DEMAND,
    "feed_responses": FEED_RESPONSES,
    "dispatch_prices": DISPATCH_PRICES,
    "trading_prices": TRADING_PRICES,
    "price_history": PRICE_HISTORY,
    "load_plans": LOAD_PLANS,
    "region_catalog": REGION_CATALOG,
}
