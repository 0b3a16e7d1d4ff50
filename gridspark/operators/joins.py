"""Null-safe joins that handle skewed keys by broadcasting or salting."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

BROADCAST_LIMIT_SETTING = "spark.gridspark.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Keys with more than 1 / _SALT_FACTOR of the rows are salted across multiple tasks.
_SALT_FACTOR = 1024
_HASH_BUCKETS = 16 * _SALT_FACTOR


class LookupTable:
    """A table with at most one row per join key, for null-safe many-to-one joins.

    Its size is computed once, eagerly, so it should be stored or materialized. It is broadcast
    only if it fits within `spark.gridspark.broadcast.maxBytes`. Larger tables use a shuffle join,
    with the other side's skewed keys salted.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self._table = table
        self._key = list(key)
        self._is_small = can_broadcast(table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. `how` must be inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined with {how!r}")
        if self._is_small:
            return null_safe_join(df, F.broadcast(self._table), self._key, how)
        num_salts = _salt_count(df, self._key)
        # Derive the salt from the input partition ID so it is stable across task retries.
        salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated_df = self._table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return null_safe_join(
            salted_df, replicated_df, [*self._key, "_salt"], how
        ).drop("_salt")


def lookup_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a single-use `LookupTable`."""
    return LookupTable(table, key).join(df, how)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def can_broadcast(table: DataFrame) -> bool:
    """Eagerly check whether the table fits within `spark.gridspark.broadcast.maxBytes`."""
    max_bytes = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return size_in_bytes(table) <= int(max_bytes)


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of `df` from its values."""
    column_sizes = [
        _value_size(F.col(field.name), field.dataType) for field in df.schema
    ]
    return df.agg(F.sum(reduce(add, column_sizes))).first()[0] or 0


def _value_size(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(16).cast("long")
    if isinstance(data_type, StringType):
        return F.coalesce(base_size + F.octet_length(value), base_size)
    if isinstance(data_type, StructType):
        return reduce(
            add, (_value_size(value[field.name], field.dataType) for field in data_type)
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value, base_size, lambda acc, x: acc + _value_size(x, data_type.elementType)
        )
        return F.coalesce(total, base_size)
    return base_size


def _salt_count(df: DataFrame, key: Sequence[str]) -> Column:
    """Return an expression for each key's number of salts, based on its share of the rows.

    Keys are counted in a fixed number of hash buckets to bound the data collected to the driver.
    """
    bucket = F.pmod(
        F.hash(*(F.col(name).cast("string") for name in key)), _HASH_BUCKETS
    )
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = math.ceil(sum(counts.values()) / _SALT_FACTOR)
    salt_counts = {
        bucket_id: math.ceil(n / rows_per_salt)
        for bucket_id, n in counts.items()
        if n > rows_per_salt
    }
    if not salt_counts:
        return F.lit(1)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.coalesce(F.try_element_at(salt_count_map, bucket), F.lit(1))
