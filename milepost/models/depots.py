"""Roadside assistance depot placement using k-means on planar vehicle coordinates."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import (
    MILES_PER_DEGREE_LATITUDE,
    MILES_PER_DEGREE_LONGITUDE,
    Point,
    planar_distance_miles,
    is_valid_position,
    point_from_columns,
)
from milepost.storage.scratch import pin

DEFAULT_NUM_DEPOTS = 12

LatLon = tuple[float, float]

_CONVERGENCE_TOLERANCE_MILES = 1.5
_MILES_PER_DEGREE = (MILES_PER_DEGREE_LATITUDE, MILES_PER_DEGREE_LONGITUDE)


def place_depots(
    entries: DataFrame, num_depots: int = DEFAULT_NUM_DEPOTS, seed: int = 1
) -> DataFrame:
    """Return the nearest depot and planar distance in miles for each vehicle with a position.

    Fewer than ``num_depots`` are placed only if there are fewer distinct positions.
    """
    vehicles = pin(
        entries.filter(is_valid_position(point_from_columns())).select(
            "vin", "latitude", "longitude"
        )
    )
    num_clusters = (
        vehicles.select("latitude", "longitude").distinct().limit(num_depots).count()
    )
    centroids = _settle(
        vehicles, _initial_centroids(vehicles, num_clusters, seed), num_clusters
    )
    return _assign_nearest_depot(vehicles, centroids).drop("latitude", "longitude")


def _initial_centroids(
    vehicles: DataFrame, num_clusters: int, seed: int
) -> list[LatLon]:
    if num_clusters < 2:
        return [(0.0, 0.0)]
    planar_coords = F.array(
        *[
            degrees * miles
            for degrees, miles in zip(point_from_columns(), _MILES_PER_DEGREE)
        ]
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, tol=_CONVERGENCE_TOLERANCE_MILES / 2, maxIter=100
    )
    centroids = kmeans.fit(
        vehicles.select(array_to_vector(planar_coords).alias("features"))
    ).clusterCenters()
    return [tuple((centroid / _MILES_PER_DEGREE).tolist()) for centroid in centroids]


def _settle(
    vehicles: DataFrame, centroids: list[LatLon], num_clusters: int
) -> list[LatLon]:
    """Refine centroids until they converge with no empty cluster; KMeans guarantees neither."""
    while num_clusters:
        furthest = F.max(F.struct("miles", "latitude", "longitude")).alias("furthest")
        by_depot = _assign_nearest_depot(vehicles, centroids).groupBy("depot_no")
        clusters = sorted(
            by_depot.agg(F.avg("latitude"), F.avg("longitude"), furthest).collect()
        )
        new_centroids = [cluster[1:3] for cluster in clusters]
        if len(clusters) < num_clusters:
            new_centroids.append(max(cluster.furthest for cluster in clusters)[1:])
        elif (
            max(map(_planar_distance_miles, centroids, new_centroids))
            <= _CONVERGENCE_TOLERANCE_MILES
        ):
            break
        centroids = new_centroids
    return centroids


def _assign_nearest_depot(vehicles: DataFrame, depots: list[LatLon]) -> DataFrame:
    candidates = F.transform(
        F.lit([list(depot) for depot in depots]),
        lambda depot, index: F.struct(
            planar_distance_miles(
                point_from_columns(), Point(depot[0], depot[1])
            ).alias("miles"),
            (index + 1).alias("depot_no"),
            depot[0].alias("depot_latitude"),
            depot[1].alias("depot_longitude"),
        ),
    )
    depot_cols = [
        f"best.{name}"
        for name in ("depot_no", "depot_latitude", "depot_longitude", "miles")
    ]
    return vehicles.withColumn("best", F.array_min(candidates)).select(
        *vehicles.columns, *depot_cols
    )


def _planar_distance_miles(one: LatLon, other: LatLon) -> float:
    return math.hypot(
        *[(a - b) * miles for a, b, miles in zip(one, other, _MILES_PER_DEGREE)]
    )
