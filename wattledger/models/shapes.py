"""Cluster daily price curves into a few typical shapes."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    avg,
    col,
    lit,
    map_from_arrays,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from wattledger.functions.clock import MARKET_ZONE, local_hour
from wattledger.functions.measures import to_millionths
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS, daily_price_figures
from wattledger.sources.scratch import materialize
from wattledger.sources.tables import TableReader

_AREA_DAY_KEYS = [*DELIVERY_DAY_COLUMNS, "area_code"]


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def _l2_norm(vector: Column) -> Column:
    return sqrt(_array_sum(transform(vector, lambda x: x * x)))


def daily_shapes(tables: TableReader, time_zone: str = MARKET_ZONE) -> DataFrame:
    """Compute a ``shape`` of 24 standardised hourly mean prices per area and day, skipping flat and partial days."""
    delivery_hour = local_hour("delivery_start", time_zone)
    hourly_means = array(
        *(
            avg(when(delivery_hour == hour, to_millionths("price")))
            for hour in range(24)
        )
    )
    day_mean = _array_sum(col("curve")) / 24
    day_std = _l2_norm(col("centred")) / math.sqrt(24)
    return (
        daily_price_figures(tables, array_compact(hourly_means).alias("curve"))
        .where((size("curve") == 24) & (array_min("curve") < array_max("curve")))
        .withColumn(
            "centred",
            zip_with("curve", array_repeat(day_mean, 24), lambda x, mean: x - mean),
        )
        .withColumn(
            "shape",
            zip_with("centred", array_repeat(day_std, 24), lambda x, std: x / std),
        )
        .select(*_AREA_DAY_KEYS, "shape")
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int = 4, seed: int = 7) -> DataFrame:
    """Assign each shape a k-means ``cluster_id`` and its Euclidean ``distance`` from the cluster centroid."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        return shapes.select(
            *_AREA_DAY_KEYS, lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    points = shapes.withColumn("features", array_to_vector("shape"))
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_id"
    )
    assignments = k_means.fit(points).transform(points)
    # Recompute the centroids, because the fitted ones lag the final assignments by one iteration.
    means = dict(
        assignments.groupBy("cluster_id")
        .agg(Summarizer.mean(col("features")))
        .collect()
    )
    centroids = map_from_arrays(
        lit(list(means)), array(*(lit(mean.tolist()) for mean in means.values()))
    )
    distance = _l2_norm(
        zip_with("shape", centroids[col("cluster_id")], lambda x, mean: x - mean)
    )
    return assignments.select(*_AREA_DAY_KEYS, "cluster_id", distance.alias("distance"))
