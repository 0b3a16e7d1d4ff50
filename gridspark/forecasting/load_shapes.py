"""K-means clustering of daily load shapes across all regions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.models.silver import DEMAND
from gridspark.operators.joins import lookup_join
from gridspark.storage.scratch import materialize
from gridspark.storage.table import save_table

_DAY_KEY = ["region_id", "settlement_date"]
_HOURS = range(24)
# Each k-means iteration lowers the cost, so without an iteration limit it runs to convergence.
_UNLIMITED = 2**31 - 1


def daily_shapes(intervals: DataFrame) -> DataFrame:
    """Return each day's hourly mean demands, normalized by their average.

    Only days with a positive mean for all 24 hours are included.
    """
    hourly_df = intervals.groupBy(*_DAY_KEY, "hour_of_day").agg(
        F.avg(DEMAND).alias("mean")
    )
    hourly_means = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"]
    return (
        hourly_df.filter(F.col("mean") > 0)
        .groupBy(*_DAY_KEY)
        .agg(hourly_means.alias("means"), F.avg("mean").alias("average"))
        .filter(F.size("means") == len(_HOURS))
        .select(
            *_DAY_KEY,
            F.transform("means", lambda mean: mean / F.col("average")).alias("shape")
        )
    )


def cluster_days(
    intervals: DataFrame, centroids_path: str, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster daily shapes with k-means and return each day's cluster and centroid distance.

    The centroids, each the mean of its cluster's shapes, are written to `centroids_path`.
    """
    shapes = materialize(daily_shapes(intervals)).withColumn(
        "features", array_to_vector("shape")
    )
    # Spark's k-means fails unless there are at least two distinct points.
    if shapes.agg(F.min("shape") < F.max("shape")).first()[0]:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=_UNLIMITED, predictionCol="cluster_id"
        )
        assignments = kmeans.fit(shapes).transform(shapes)
    else:
        assignments = shapes.withColumn("cluster_id", F.lit(0))

    centroid = F.array(*(F.avg(F.col("shape")[hour]) for hour in _HOURS))
    centroids = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("days"), centroid.alias("centre")
    )
    saved_centroids = save_table(centroids, centroids_path).read()
    diffs = F.zip_with("shape", "centre", lambda x, y: x - y)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    joined_df = lookup_join(assignments, saved_centroids, ["cluster_id"])
    return joined_df.select(*_DAY_KEY, "cluster_id", distance.alias("distance"))
