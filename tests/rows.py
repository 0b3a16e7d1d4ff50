"""Helpers for building and inspecting small test DataFrames. All URLs are fictitious."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspark.models import silver
from gridspark.sources import schemas

HEADER = "REGION,SETTLEMENTDATE,TOTALDEMAND,RRP,PERIODTYPE"


def create_dataframe(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def line(
    region,
    timestamp,
    price,
    demand=1200.0,
    downloaded="2024-02-02T20:00:00",
    month="202401",
):
    """Build a bronze row whose source file region matches `region` (NSW1 if missing)."""
    timestamp_str = (
        f"{timestamp:%Y/%m/%d %H:%M:%S}"
        if isinstance(timestamp, datetime)
        else timestamp
    )
    lineage = (region or "NSW1", "https://feed.example/file.csv", downloaded, month)
    return (region, timestamp_str, demand, price, "TRADE", *lineage)


def bronze(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, schemas.PRICE_AND_DEMAND)


def create_usable_silver_df(spark: SparkSession, bronze_rows: list[tuple]) -> DataFrame:
    return silver.drop_null_keys(silver.clean_bronze(bronze(spark, bronze_rows)))


def current(spark: SparkSession, bronze_rows: list[tuple]) -> DataFrame:
    return silver.current(create_usable_silver_df(spark, bronze_rows))


def catalog(spark: SparkSession, zones_by_region: dict[str, str | None]) -> DataFrame:
    rows = [
        (region, f"Region {region}", zone, "Pool")
        for region, zone in zones_by_region.items()
    ]
    return create_dataframe(spark, rows, schemas.REGION_CATALOG)


def build_feed_csv(region: str, month: str, *prices: float) -> str:
    """Return CSV text with one row per price, on consecutive days of the month."""
    lines = (
        f"{region},{month[:4]}/{month[4:]}/{day:02d} 08:00:00,1200,{price},TRADE"
        for day, price in enumerate(prices, start=1)
    )
    return "\n".join([HEADER, *lines, ""])


def responses(
    spark: SparkSession, *downloads: tuple, fetched=datetime(2024, 2, 1, 20)
) -> DataFrame:
    """Build a download log from (region, month, status, body) tuples, ordered oldest to newest."""
    rows = [
        (
            response_id,
            region,
            month,
            f"https://feed.example/{month}/{region}",
            fetched,
            status,
            body,
        )
        for response_id, (region, month, status, body) in enumerate(downloads)
    ]
    return create_dataframe(spark, rows, schemas.FEED_RESPONSES)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if one column is requested. Nulls sort last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
