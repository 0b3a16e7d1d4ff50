"""Small literal DataFrames, built in the JVM so that they need no Python worker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    empty_df = spark.range(1).filter(F.lit(False))
    return empty_df.select(F.lit(None).cast(schema).alias("row")).select("row.*")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    if not rows:
        return create_empty_df(spark, schema)
    values = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*values)))
