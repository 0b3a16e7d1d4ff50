"""Freshness and schema drift monitors for the source feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import csv_text
from gridspark.functions.numbers import is_finite
from gridspark.functions.stamps import epoch_seconds, parse_timestamp
from gridspark.operators.joins import lookup_join
from gridspark.sources.feed import HEADER_NAMES, HTTP_OK
from gridspark.storage.scratch import materialize

STALE_AFTER_MINUTES = 24 * 60


def compute_freshness(
    bronze_df: DataFrame,
    responses_df: DataFrame,
    stale_after_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Compute each requested region's lag behind the freshest region, with download statistics."""
    valid_ts = F.when(
        is_finite(F.col("rrp"), F.col("totaldemand")), parse_timestamp("settlementdate")
    )
    latest_df = materialize(
        bronze_df.groupBy("region_id").agg(F.max(valid_ts).alias("last_stamp"))
    )
    last_seconds = epoch_seconds(F.col("last_stamp"))
    max_seconds = latest_df.agg(F.max(last_seconds)).first()[0]
    lag_minutes = F.floor((F.lit(max_seconds).cast("long") - last_seconds) / 60)
    return (
        latest_df.join(_compute_download_stats(responses_df), "region_id", "full")
        .fillna(0, ["requests", "failed_requests", "failures_since_success"])
        .select(
            "region_id",
            "last_stamp",
            lag_minutes.alias("lag_minutes"),
            F.coalesce(lag_minutes > stale_after_minutes, F.lit(True)).alias(
                "is_stale"
            ),
            "requests",
            "failed_requests",
            "last_success_at",
            "failures_since_success",
        )
    )


def _compute_download_stats(responses_df: DataFrame) -> DataFrame:
    is_failure = ~F.col("http_status").eqNullSafe(HTTP_OK)
    successes_by_region = responses_df.filter(~is_failure).groupBy("region_id")
    last_success_df = materialize(
        successes_by_region.agg(F.max("fetched_at").alias("success_at"))
    )
    is_after_last_success = F.coalesce(
        F.col("fetched_at") > F.col("success_at"), F.lit(True)
    )
    return (
        lookup_join(responses_df, last_success_df, ["region_id"], "left")
        .groupBy("region_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_failure).alias("failed_requests"),
            F.max("success_at").alias("last_success_at"),
            F.count_if(is_failure & is_after_last_success).alias(
                "failures_since_success"
            ),
        )
    )


def detect_schema_drift(responses_df: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns per distinct header in successful responses."""
    successful_df = responses_df.filter(
        (F.col("http_status") == HTTP_OK) & F.col("body").isNotNull()
    )
    headers_df = successful_df.groupBy(
        csv_text.header_line(F.col("body")).alias("header")
    ).agg(
        F.count("*").alias("responses"),
        F.count_distinct("region_id").alias("regions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    actual = F.col("names")
    expected = F.lit(list(HEADER_NAMES))
    extra = F.filter(actual, lambda name: ~name.isin("", *HEADER_NAMES))
    in_order = F.array_intersect(actual, expected) == F.array_intersect(
        expected, actual
    )
    return headers_df.withColumn(
        "names", csv_text.split_fields(F.col("header"))
    ).select(
        "header",
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        (~in_order).alias("is_reordered"),
        "responses",
        "regions",
        "first_seen",
        "last_seen",
    )
