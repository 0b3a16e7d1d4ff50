"""Live dispatch messages. A revision is a new message for the same region and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.numbers import is_finite
from gridspark.functions.stamps import parse_timestamp
from gridspark.models.silver import INTERVAL_KEY, extract_valid_prices
from gridspark.operators.latest import top_n_per_key

VERSION_ORDER = ["published_at", "message_id"]


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return messages with a region, a valid timestamp and both measures, with silver column names."""
    return extract_valid_prices(messages.filter(is_finite(F.col("totaldemand"))))


def rejection_reason() -> Column:
    """Return the reason `filter_valid_messages` rejects a raw message, or null if it is valid."""
    return (
        F.when(~is_finite(F.col("rrp"), F.col("totaldemand")), "bad_measure")
        .when(parse_timestamp("settlementdate").isNull(), "bad_stamp")
        .when(F.col("region").isNull(), "bad_region")
    )


def get_latest_versions(valid_messages: DataFrame) -> DataFrame:
    """Deduplicate by region and timestamp, keeping the most recently published message."""
    return top_n_per_key(valid_messages, INTERVAL_KEY, VERSION_ORDER)
