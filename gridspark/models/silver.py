"""Silver layer: the typed five-minute series and the derived views used by reports.

`clean_bronze` keeps rows that can be priced, including duplicates. `drop_null_keys` also requires
a region and a timestamp, and `current` deduplicates to the latest version of each interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.numbers import finite_sql, is_finite
from gridspark.functions.stamps import (
    parse_timestamp,
    parse_timestamp_once,
    parse_timestamp_once_sql,
)
from gridspark.functions.tariff import band_sql, spike_sql
from gridspark.models.regions import with_catalog_flag
from gridspark.operators.crowding import SKEW_THRESHOLD_ROWS, split_skewed_groups
from gridspark.operators.latest import top_n_per_key

NAME = "stg_price_and_demand"
PRICE = "rrp_aud_mwh"
DEMAND = "total_demand_mw"
INTERVAL_KEY = ["region_id", "settlement_ts"]
INTERVAL_SCHEMA = (
    f"region_id string, settlement_ts timestamp_ntz, {PRICE} double, {DEMAND} double"
)
VERSION_ORDER = ["ingested_at", PRICE, DEMAND]

_DERIVED_COLUMNS = {
    "settlement_date": "CAST(settlement_ts AS DATE)",
    "settlement_month": "trunc(CAST(settlement_ts AS DATE), 'month')",
    "hour_of_day": "CAST(hour(settlement_ts) AS BIGINT)",
    "time_of_use_band": band_sql("settlement_ts"),
}
_SELECT_EXPRS = (
    "region AS region_id",
    "settlement_ts",
    *(f"{expr} AS {name}" for name, expr in _DERIVED_COLUMNS.items()),
    f"rrp AS {PRICE}",
    f"totaldemand AS {DEMAND}",
    "periodtype AS period_type",
    f"{spike_sql('rrp')} AS is_price_spike",
    "_ingested_at AS ingested_at",
)
_FINITE_MEASURES_SQL = f"{finite_sql('rrp')} AND {finite_sql('totaldemand')}"
_TIMESTAMP_SQL = f"{parse_timestamp_once_sql('settlementdate')} AS settlement_ts"


def clean_bronze(bronze_df: DataFrame, strict: bool = False) -> DataFrame:
    """Convert bronze rows with finite measures and a null or valid timestamp to the silver schema.

    `region_id` comes from the record itself, not the requested region. Rows with an invalid
    timestamp are dropped, or fail the job in `strict` mode. No shuffle is required.
    """
    parsed_df = bronze_df.filter(_FINITE_MEASURES_SQL).selectExpr("*", _TIMESTAMP_SQL)
    return parsed_df.filter(_timestamp_filter_sql(strict)).selectExpr(*_SELECT_EXPRS)


def clean_bronze_sql(bronze_table: str, strict: bool = False) -> str:
    """Return the SQL equivalent of `clean_bronze` over a catalog table, to publish as a view."""
    parsed_sql = (
        f"SELECT *, {_TIMESTAMP_SQL} FROM {bronze_table} WHERE {_FINITE_MEASURES_SQL}"
    )
    return f"SELECT {', '.join(_SELECT_EXPRS)} FROM ({parsed_sql}) WHERE {_timestamp_filter_sql(strict)}"


def _timestamp_filter_sql(strict: bool) -> str:
    predicate = "settlement_ts IS NOT NULL OR settlementdate IS NULL"
    error_sql = "raise_error(concat('invalid settlement stamp: ', settlementdate))"
    return f"IF({predicate}, true, {error_sql})" if strict else predicate


def get_rejected_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the rows `clean_bronze` drops, with all columns and the first rejection `reason`."""
    is_invalid_ts = (
        F.col("settlementdate").isNotNull() & parse_timestamp("settlementdate").isNull()
    )
    reason = (
        F.when(~is_finite(F.col("rrp")), "missing_price")
        .when(~is_finite(F.col("totaldemand")), "missing_demand")
        .when(is_invalid_ts, "bad_stamp")
    )
    return bronze_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def split_valid_and_rejected(
    bronze_df: DataFrame, catalog_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into valid silver rows and rejected rows with a `reason`.

    This is stricter than `clean_bronze`: it also rejects rows with a null timestamp or a region
    that is not in the catalog.
    """
    flagged_df = with_catalog_flag(bronze_df, catalog_df, "region")
    reason = (
        F.when(~is_finite(F.col("rrp"), F.col("totaldemand")), "bad_measure")
        .when(parse_timestamp("settlementdate").isNull(), "bad_stamp")
        .when(~F.col("in_catalog"), "bad_region")
    )
    rejected_df = flagged_df.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return drop_null_keys(
        clean_bronze(flagged_df.filter("in_catalog"))
    ), rejected_df.drop("in_catalog")


def drop_null_keys(silver_df: DataFrame) -> DataFrame:
    """Drop silver rows with a null region or timestamp. Duplicates are kept."""
    return silver_df.filter(
        F.col("region_id").isNotNull() & F.col("settlement_ts").isNotNull()
    )


def current(silver_df: DataFrame) -> DataFrame:
    """Deduplicate by region and timestamp, keeping the most recently ingested row.

    Ties are broken by highest price, then highest demand. Timestamps have second precision, so the
    result has at most 86,400 rows per region per day, however often its files were downloaded.
    This bounds the size of any window over a region's day, week or month.
    """
    return with_derived_columns(
        top_n_per_key(_versions(silver_df), INTERVAL_KEY, VERSION_ORDER)
    )


def deduplicate_and_sort(
    silver_df: DataFrame, skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Deduplicate like `current` and sort by date, region and timestamp, sharing one shuffle.

    The shuffle sends all versions of an interval to one task, so region-day groups with more than
    `skew_threshold` rows are first reduced map-side.
    """
    day_cols = ["settlement_date", "region_id"]
    key_cols = [*day_cols, "settlement_ts"]
    versions_df = _versions(silver_df).withColumn(
        "settlement_date", F.to_date("settlement_ts")
    )
    unskewed_df, skewed_df = split_skewed_groups(versions_df, day_cols, skew_threshold)
    versions_df = unskewed_df.unionByName(
        top_n_per_key(skewed_df, key_cols, VERSION_ORDER)
    )
    return with_derived_columns(
        top_n_per_key(
            versions_df.repartitionByRange(*key_cols), key_cols, VERSION_ORDER
        )
    )


def _versions(silver_df: DataFrame) -> DataFrame:
    return drop_null_keys(silver_df).select(*INTERVAL_KEY, PRICE, DEMAND, "ingested_at")


def with_derived_columns(intervals_df: DataFrame) -> DataFrame:
    """Add calendar columns, the time-of-use band and the spike flag from timestamp and price."""
    exprs = {**_DERIVED_COLUMNS, "is_price_spike": spike_sql(PRICE)}
    return intervals_df.withColumns(
        {name: F.expr(expr) for name, expr in exprs.items()}
    )


def extract_valid_prices(feed_df: DataFrame) -> DataFrame:
    """Return feed rows with a region, valid timestamp and finite price, using silver names."""
    return (
        feed_df.filter(F.col("region").isNotNull() & is_finite(F.col("rrp")))
        .withColumn("settlement_ts", parse_timestamp_once("settlementdate"))
        .filter(F.col("settlement_ts").isNotNull())
        .drop("settlementdate")
        .withColumnsRenamed(
            {
                "region": "region_id",
                "rrp": PRICE,
                "totaldemand": DEMAND,
                "periodtype": "period_type",
                "_ingested_at": "ingested_at",
            }
        )
    )
