"""Isolate skewed groups that are too large to shuffle to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.joins import LookupTable
from gridspark.storage.scratch import materialize

SKEW_THRESHOLD_ROWS = 100_000


def split_skewed_groups(
    df: DataFrame, key_cols: Sequence[str], skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (unskewed, skewed) rows, where skewed groups exceed `skew_threshold` rows.

    Unskewed rows can be shuffled by key directly. Skewed rows should be reduced map-side first.
    Group sizes are computed eagerly, which costs an extra scan of the input.
    """
    counts_df = df.groupBy(*key_cols).count()
    skewed_keys_df = materialize(
        counts_df.filter(F.col("count") > skew_threshold).select(*key_cols)
    )
    if skewed_keys_df.isEmpty():
        return df, df.limit(0)
    skewed_lookup = LookupTable(skewed_keys_df, key_cols)
    return skewed_lookup.join(df, "left_anti"), skewed_lookup.join(df, "left_semi")
