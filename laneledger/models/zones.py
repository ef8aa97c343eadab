"""Cluster vendor pickup points into zones whose centroids are candidate consolidation sites."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_distinct,
    hypot,
    lit,
    struct,
)

from laneledger.functions.columns import alias_columns
from laneledger.operators.addresses import is_endpoint
from laneledger.session import checkpoint
from laneledger.sources.schemas import LOAD_ID

# Bounding box of the contiguous United States. Points outside it are sign errors or placeholders.
LATITUDES, LONGITUDES = (24, 50), (-125, -66)

MICRODEGREES_PER_DEGREE = 1_000_000


def get_pickup_points(endpoints: DataFrame) -> DataFrame:
    """Return the distinct vendor pickup coordinates, in microdegrees, with the load count at each."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        endpoints.where(
            is_endpoint("origin")
            & (col("addr_type") == "Vendor")
            & latitude.between(*LATITUDES)
            & longitude.between(*LONGITUDES)
        )
        .groupBy(
            F.round(latitude * MICRODEGREES_PER_DEGREE)
            .cast("bigint")
            .alias("lat_micro"),
            F.round(longitude * MICRODEGREES_PER_DEGREE)
            .cast("bigint")
            .alias("lng_micro"),
        )
        .agg(count_distinct(LOAD_ID).alias("load_count"))
    )


def cluster_points(points: DataFrame, max_zones: int, seed: int = 1) -> DataFrame:
    """Assign each point to the nearest of at most ``max_zones`` centroids, using k-means weighted by load count.

    If there are no more than ``max_zones`` points, each point is its own centroid.
    """
    points = checkpoint(points)
    latitude = col("lat_micro") / MICRODEGREES_PER_DEGREE
    longitude = col("lng_micro") / MICRODEGREES_PER_DEGREE
    centers = sorted(points.select(latitude, longitude).take(max_zones + 1)) or [
        (0.0, 0.0)
    ]
    if len(centers) > max_zones:
        k_means = KMeans(
            k=max_zones, weightCol="load_count", seed=seed, maxIter=200, tol=0.002
        )
        features_df = points.withColumn(
            "features", array_to_vector(array(latitude, longitude))
        )
        centers = sorted(
            {
                tuple(center.tolist())
                for center in k_means.fit(features_df).clusterCenters()
            }
        )

    distances = [
        struct(
            *alias_columns(
                distance=hypot(latitude - center_lat, longitude - center_lng),
                zone_id=lit(zone_id),
                center_lat=lit(center_lat),
                center_lng=lit(center_lng),
            )
        )
        for zone_id, (center_lat, center_lng) in enumerate(centers)
    ]
    return points.withColumn("nearest", array_min(array(*distances))).select(
        *points.columns, "nearest.zone_id", "nearest.center_lat", "nearest.center_lng"
    )
