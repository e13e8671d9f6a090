"""Spatial analysis of station locations and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargelens.functions.geo import CAPITAL, Position
from chargelens.operators import hulls, planning, proximity, sites
from chargelens.sources.tables import read_table


def nearest_stations(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[Position] = proximity.DEFAULT_ORIGINS,
    metric: proximity.Metric = "degrees",
) -> DataFrame:
    """Find the ten nearest operational stations with a tariff for each of a few origins."""
    stations = read_table(spark, data_dir, "stations")
    return proximity.nearest_stations(stations, origins, metric=metric)


def nearest_stations_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest operational stations within 50 km of each user location.

    Uses great-circle distance. Locations with no station in range are omitted.
    """
    return proximity.find_nearest_stations_per_user(
        read_table(spark, data_dir, "user_locations"),
        read_table(spark, data_dir, "stations"),
    )


def projected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each station to Web Mercator and compute its projected distance from the capital."""
    stations = read_table(spark, data_dir, "stations")
    projected = proximity.with_distance_km(
        proximity.with_web_mercator(stations), CAPITAL
    )
    return projected.select("station_id", "mercator_x", "mercator_y", "distance_km")


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of each city's operational stations.

    Hulls are returned as well-known text (WKT), which mapping tools read directly.
    """
    return hulls.city_coverage(read_table(spark, data_dir, "stations"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells more than 50 km from any operational station.

    Uses a 0.05-degree grid over the country and reports the nearest station for each gap.
    """
    return proximity.find_coverage_gaps(read_table(spark, data_dir, "stations"))


def station_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stations by map tile at three zoom levels.

    A web map can render these aggregates where there are too many stations to draw individually.
    """
    return proximity.station_map_tiles(read_table(spark, data_dir, "stations"))


def local_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's AC price with those of its five nearest competitors.

    Competitors are other operators' operational, paid stations within 10 km.
    """
    return proximity.benchmark_local_prices(read_table(spark, data_dir, "stations"))


def duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of the same physical site and flag the canonical record.

    A site is a connected component of same-operator stations, linked when at most 30 m apart.
    Unmerged duplicates inflate every station count.
    """
    return sites.find_duplicate_sites(read_table(spark, data_dir, "stations"))


def underserved_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties by operational stations and installed power per unit area.

    Rank 1 has the lowest density. Counties with no stations are included.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("counties", "stations", "connectors")
    )
    return planning.underserved_counties(*tables)


def charging_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of fast-charger hops from the capital to each grid cell.

    Cells span 0.05 degrees and a hop is at most 50 km. The hop count is null for cells that are
    unreachable with that range.
    """
    return planning.compute_charging_hops(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "connectors"),
    )


def expansion_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose twenty new station sites that cover the most users with no station within 5 km.

    Selection is greedy: each site is scored only on users not covered by earlier sites.
    """
    names = ("user_locations", "stations", "gazetteer")
    return planning.expansion_sites(
        *(read_table(spark, data_dir, name) for name in names)
    )
