"""Monthly CSV feed ingestion: list expected files, validate responses and parse them into rows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions import csv_text
from gridspark.functions.stamps import format_iso
from gridspark.operators.joins import lookup_join
from gridspark.operators.latest import top_n_per_key
from gridspark.sources.bronze import FILE_KEY
from gridspark.sources.schemas import FEED_COLUMNS
from gridspark.storage.scratch import materialize

# File name used by the portal, formatted with the month and region.
FILE_NAME_TEMPLATE = "PRICE_AND_DEMAND_%s_%s.csv"
# Matches the end of a feed file URL. Group 1 is the month and group 2 is the region.
SOURCE_URL_PATTERN = r"/PRICE_AND_DEMAND_(\d{6})_([^/]+)\.csv\z"
HEADER_NAMES = tuple(name.upper() for name in FEED_COLUMNS)
RESPONSE_ORDER = ["fetched_at", "fetch_id"]
HTTP_OK = 200

LOADED = "loaded"
MISSING = "missing"
UNAVAILABLE = "unavailable"
UNREADABLE = "unreadable"


def get_lookback_months(as_of: date, lookback_days: int) -> list[str]:
    """Return the `YYYYMM` months from `lookback_days` before `as_of` through `as_of`, inclusive."""
    if lookback_days < 0:
        raise ValueError(f"the lookback must not be negative: {lookback_days}")
    start = as_of - timedelta(days=lookback_days)
    first, last = (day.year * 12 + day.month - 1 for day in (start, as_of))
    return [
        f"{month // 12:04d}{month % 12 + 1:02d}" for month in range(first, last + 1)
    ]


def get_months_to_load(
    responses: DataFrame, lookback_days: int, as_of: date | None
) -> list[str]:
    """Return the lookback months, defaulting `as_of` to the date of the latest response."""
    as_of = as_of or responses.agg(F.to_date(F.max("fetched_at"))).first()[0]
    return get_lookback_months(as_of, lookback_days) if as_of else []


def list_expected_files(regions: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return one row per distinct `region_id` and month, with the expected file name."""
    return (
        regions.select("region_id")
        .distinct()
        .withColumn(
            "source_month", F.explode(F.lit(list(months)).cast("array<string>"))
        )
        .withColumn(
            "file_name",
            F.format_string(FILE_NAME_TEMPLATE, "source_month", "region_id"),
        )
    )


def get_latest_responses(
    responses: DataFrame, key_cols: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Return the latest response per file, regardless of status. Ranking does not read `body`."""
    latest_ids = top_n_per_key(responses.drop("body"), key_cols, RESPONSE_ORDER).select(
        "fetch_id"
    )
    return lookup_join(responses, materialize(latest_ids), ["fetch_id"], "left_semi")


def select_responses_by_id(
    responses: DataFrame, ids_df: DataFrame, partition_key: Column
) -> DataFrame:
    """Select the responses whose `fetch_id` is in the materialized `ids_df`, ready for parsing.

    A small Parquet split can hold a large amount of text. If there are too few splits to keep the
    cores busy, the selected responses are repartitioned by `partition_key`.
    """
    selected_df = lookup_join(
        responses, ids_df.select("fetch_id"), ["fetch_id"], "left_semi"
    )
    cores = responses.sparkSession.sparkContext.defaultParallelism
    has_few_splits = responses.rdd.getNumPartitions() < 2 * cores
    return (
        selected_df.repartition(2 * cores, partition_key)
        if has_few_splits
        else selected_df
    )


def with_status(responses: DataFrame) -> DataFrame:
    """Add a `status` column that classifies each response as loaded, unavailable or unreadable.

    A body is readable if its header includes `REGION` and `SETTLEMENTDATE` and no line has more
    fields than the header.
    """
    body, names = F.col("body"), F.col("names")
    has_valid_header = F.array_contains(names, "REGION") & F.array_contains(
        names, "SETTLEMENTDATE"
    )
    status = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), UNAVAILABLE)
        .when(body.isNull() | ~has_valid_header, UNREADABLE)
        .when(csv_text.has_line_wider_than(body, F.size(names)), UNREADABLE)
        .otherwise(LOADED)
    )
    return _with_header_names(responses).withColumn("status", status).drop("names")


def build_manifest(expected_files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each expected file with the `status` and data row count of its response."""
    row_count = F.when(
        F.col("status") == LOADED, F.size(csv_text.data_lines(F.col("body")))
    )
    fetched_files = responses.select(
        *FILE_KEY, "fetch_id", "status", row_count.alias("data_rows")
    )
    return expected_files.join(fetched_files, FILE_KEY, "left").select(
        "region_id",
        "source_month",
        "file_name",
        "fetch_id",
        F.coalesce("status", F.lit(MISSING)).alias("status"),
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each CSV data line into a bronze row. All responses must be readable.

    Fields are mapped by name using each file's own header. Lineage columns come from the request,
    regardless of the file contents.
    """
    positions = {
        name: F.array_position("names", name.upper()) - 1 for name in FEED_COLUMNS
    }
    indexed_df = _with_header_names(responses).select(
        "region_id",
        F.col("source_url").alias("_source_url"),
        format_iso(F.col("fetched_at")).alias("_ingested_at"),
        "source_month",
        "body",
        F.struct(
            *(pos.cast("int").alias(name) for name, pos in positions.items())
        ).alias("at"),
        _get_extra_columns(F.col("names"), list(positions.values())).alias("others"),
    )
    lines_df = indexed_df.withColumn(
        "line", F.explode(csv_text.data_lines(F.col("body")))
    )
    extra_columns = F.transform(
        "others",
        lambda extra: F.struct(
            extra["name"].alias("name"), _get_field(extra["at"]).alias("value")
        ),
    )
    return lines_df.withColumn("fields", csv_text.split_fields(F.col("line"))).select(
        *(_parse_field(name, data_type) for name, data_type in FEED_COLUMNS.items()),
        "region_id",
        "_source_url",
        "_ingested_at",
        "source_month",
        F.when(F.size("others") > 0, extra_columns).alias("extra_columns"),
    )


def _with_header_names(responses: DataFrame) -> DataFrame:
    header_df = responses.withColumn("header", csv_text.header_line(F.col("body")))
    return header_df.withColumn("names", csv_text.split_fields(F.col("header"))).drop(
        "header"
    )


def _get_extra_columns(names: Column, known_positions: list[Column]) -> Column:
    columns = F.transform(
        names, lambda name, pos: F.struct(name.alias("name"), pos.alias("at"))
    )
    return F.filter(columns, lambda column: ~column["at"].isin(*known_positions))


def _get_field(position: Column) -> Column:
    return F.nullif(F.get("fields", position), F.lit(""))


def _parse_field(name: str, data_type: str) -> Column:
    text = _get_field(F.col("at")[name])
    return (
        csv_text.parse_finite_number(text) if data_type == "double" else text
    ).alias(name)
