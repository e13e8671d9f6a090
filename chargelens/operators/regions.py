"""Service regions derived by k-means clustering of operational station locations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.geo import Position, squared_length
from chargelens.operators.proximity import get_operational_positions
from chargelens.sources.scratch import checkpoint_with_metrics

SOUTH_WEST = Position(16.1, 45.7)
NORTH_EAST = Position(22.9, 48.6)
KM_PER_DEGREE = Position(longitude=75.6, latitude=111.2)

CELL_KM = 1.0

# Maximum distance between a centroid and the mean position of its assigned stations.
TOLERANCE_KM = 0.9

# K-means samples per partition, so reproducible results require fixed partitioning.
_CELL_PARTITIONS = 4

Centre = tuple[float, float]


def service_regions(stations: DataFrame, max_regions: int = 20) -> DataFrame:
    """Assign each operational station in the country to the nearest region centroid.

    K-means fits at most ``max_regions`` centroids. It iterates over weighted grid cells, whose
    count is bounded by the area. The stations are rescanned only to ensure that each centroid is
    within tolerance of its stations' mean position.
    """
    latitude = F.col("latitude").cast("double")
    longitude = F.col("longitude").cast("double")
    points = (
        get_operational_positions(stations)
        .filter(latitude.between(SOUTH_WEST.latitude, NORTH_EAST.latitude))
        .filter(longitude.between(SOUTH_WEST.longitude, NORTH_EAST.longitude))
        .select(
            "station_id",
            (longitude * KM_PER_DEGREE.longitude).alias("x"),
            (latitude * KM_PER_DEGREE.latitude).alias("y"),
        )
    )
    centroids = _refine_centroids(points, _cluster_cells(points, max_regions))
    latitudes = F.lit([y / KM_PER_DEGREE.latitude for _, y in centroids])
    longitudes = F.lit([x / KM_PER_DEGREE.longitude for x, _ in centroids])
    return _assign_regions(points, centroids).select(
        "station_id",
        "region_no",
        F.element_at(latitudes, F.col("region_no")).alias("centre_latitude"),
        F.element_at(longitudes, F.col("region_no")).alias("centre_longitude"),
    )


def _compute_centroids(points: DataFrame, *keys: str) -> DataFrame:
    """Compute the count and mean position of each group.

    Coordinates are rounded to whole metres so the result does not depend on summation order.
    """
    means = ((F.avg(F.rint(F.col(axis) * 1000)) / 1000).alias(axis) for axis in "xy")
    return points.groupBy(*keys).agg(F.count("*").alias("stations"), *means)


def _cluster_cells(points: DataFrame, k: int) -> list[Centre]:
    cell_keys = {
        "row": F.floor(F.col("y") / CELL_KM),
        "column": F.floor(F.col("x") / CELL_KM),
    }
    cells, metrics = checkpoint_with_metrics(
        _compute_centroids(points.withColumns(cell_keys), *cell_keys)
        .repartition(_CELL_PARTITIONS, "row")
        .sortWithinPartitions(*cell_keys)
    )
    if not metrics["rows"]:
        return [(0.0, 0.0)]
    k_means = KMeans(
        k=k, weightCol="stations", seed=1, tol=TOLERANCE_KM / 3, maxIter=100
    )
    model = k_means.fit(
        cells.withColumn("features", array_to_vector(F.array("x", "y")))
    )
    return sorted(
        (round(float(x), 6), round(float(y), 6)) for x, y in model.clusterCenters()
    )


def _refine_centroids(points: DataFrame, centroids: list[Centre]) -> list[Centre]:
    """Update centroids to their stations' means until none moves by more than the tolerance."""
    while True:
        rows = _compute_centroids(
            _assign_regions(points, centroids), "region_no"
        ).collect()
        means = {row.region_no: (row.x, row.y) for row in rows}
        updated = [
            means.get(i, centroid) for i, centroid in enumerate(centroids, start=1)
        ]
        if max(map(math.dist, centroids, updated)) <= TOLERANCE_KM:
            return centroids
        centroids = updated


def _assign_regions(points: DataFrame, centroids: Sequence[Centre]) -> DataFrame:
    sq_dists = F.array(
        *(squared_length([F.col("x") - x, F.col("y") - y]) for x, y in centroids)
    )
    nearest = F.array_position("gaps", F.array_min("gaps")).cast("int")
    return (
        points.withColumn("gaps", sq_dists)
        .withColumn("region_no", nearest)
        .drop("gaps")
    )
