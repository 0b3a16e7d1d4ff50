"""Top-N selection per key, used to deduplicate versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top `count` rows per key, ranked by the `order` columns in descending order.

    Spark applies a rank limit in every map task before the shuffle (`WindowGroupLimit`, partial),
    so each task emits at most `count` rows per key regardless of the number of duplicates.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order))
    ranked_df = df.withColumn("_place", F.row_number().over(window))
    return ranked_df.filter(F.col("_place") <= count).drop("_place")
