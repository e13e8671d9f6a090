"""Network expansion planning: underserved counties, reachability and site selection."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from chargelens.functions import geo
from chargelens.functions.categories import valid_power_or_null
from chargelens.functions.geo import Position
from chargelens.operators.joins import count_and_broadcast_if_small
from chargelens.operators.neighbours import find_nearest_neighbours
from chargelens.operators.proximity import get_operational_positions
from chargelens.schemas import INT, LONG, build_schema
from chargelens.sources.scratch import checkpoint, materialize, materialize_with_metrics
from chargelens.sources.tables import create_local_dataframe

CELLS_PER_DEGREE = 20
SPOTS_PER_TASK = 100_000

_CELL_KEYS = ["cell_row", "cell_col"]
_AXES = "xyz"
_CUBE_KEYS = [f"cube_{axis}" for axis in _AXES]
_PICKS_SCHEMA = build_schema(
    pick_no=INT, place_id=LONG, newly_served=LONG, still_unserved=LONG
)


def underserved_counties(
    counties: DataFrame, stations: DataFrame, connectors: DataFrame
) -> DataFrame:
    """Compute operational station and power density per county, ranked by lowest station density."""
    is_usable = ~F.col("is_operational").eqNullSafe(False)
    installed_power = (
        connectors.filter(
            is_usable & valid_power_or_null(F.col("power_kw")).isNotNull()
        )
        .distinct()
        .groupBy("station_id")
        .agg(F.sum(F.col("power_kw") * F.coalesce("quantity", F.lit(1))).alias("kw"))
    )
    county_supply = (
        stations.filter("is_operational")
        .join(installed_power, "station_id", "left")
        .groupBy("county")
        .agg(F.count("*").alias("stations"), F.sum("kw").alias("kw"))
    )
    area = F.col("area_km2")
    thousands_of_km2 = F.when((area > 0) & (area < math.inf), area / 1000)
    rank_order = [F.asc_nulls_last("stations_per_1000_km2"), "county"]
    return (
        counties.join(county_supply, "county", "left")
        .select(
            "county",
            F.zeroifnull("stations").alias("station_count"),
            F.zeroifnull("kw").alias("installed_kw"),
            (F.zeroifnull("stations") / thousands_of_km2).alias(
                "stations_per_1000_km2"
            ),
            (F.zeroifnull("kw") / thousands_of_km2).alias("kw_per_1000_km2"),
        )
        .withColumn("need_rank", F.row_number().over(Window.orderBy(*rank_order)))
    )


def compute_charging_hops(
    stations: DataFrame,
    connectors: DataFrame,
    origin: Position = geo.CAPITAL,
    leg_km: float = 50.0,
) -> DataFrame:
    """Compute the minimum hops from the origin to each grid cell with a fast charger.

    Unreachable cells have null ``hops``. The breadth-first search runs over grid cells, so its
    size is bounded regardless of the station count. Each iteration only checks whether an
    unvisited cell is within range of the frontier, so no edge list is materialized.
    """
    fast_station_ids = (
        connectors.filter("is_fast_charge_capable").select("station_id").distinct()
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    centre = [(F.col(key) + 0.5) / CELLS_PER_DEGREE for key in _CELL_KEYS]
    origin_distance_km = geo.great_circle_km(
        F.lit(origin.latitude), F.lit(origin.longitude), *centre
    )
    max_chord_km = geo.chord_km(leg_km)
    cells = (
        get_operational_positions(stations)
        .filter(geo.is_valid_position(latitude, longitude))
        .join(fast_station_ids, "station_id", "left_semi")
        .groupBy(
            F.floor(latitude * CELLS_PER_DEGREE).cast("int").alias("cell_row"),
            F.floor(longitude * CELLS_PER_DEGREE).cast("int").alias("cell_col"),
        )
        .agg(F.count("*").alias("fast_stations"))
        .withColumn("hops", F.when(origin_distance_km <= leg_km, 1))
        .transform(_with_cube_keys, *centre, max_chord_km)
    )
    is_in_range = _distance_join_condition(
        max_chord_km, lambda name: F.col(f"waiting.{name}").outer()
    )
    visited = []
    for hops in count(2):
        cells, metrics = materialize_with_metrics(
            cells, "hops", reached=F.count("hops")
        )
        if metrics["reached"] in (0, metrics["rows"]):
            return reduce(DataFrame.union, visited, cells).select(
                *_CELL_KEYS, "fast_stations", "hops"
            )
        visited.append(cells.filter(F.isnotnull("hops")))
        frontier = _explode_neighbouring_cubes(visited[-1].select(*_AXES, *_CUBE_KEYS))
        unvisited = cells.filter(F.isnull("hops")).alias("waiting")
        cells = unvisited.withColumn(
            "hops", F.when(frontier.filter(is_in_range).exists(), hops)
        )


def expansion_sites(
    locations: DataFrame,
    stations: DataFrame,
    gazetteer: DataFrame,
    max_sites: int = 20,
    radius_km: float = 5.0,
) -> DataFrame:
    """Greedily select the sites that cover the most unserved users within ``radius_km``."""
    has_valid_position = geo.is_valid_position(F.col("latitude"), F.col("longitude"))
    demand_points = checkpoint(
        locations.filter(has_valid_position)
        .groupBy("latitude", "longitude")
        .agg(F.min("location_id").alias("spot_id"), F.count("*").alias("users"))
    )
    served = find_nearest_neighbours(
        demand_points.drop("users"),
        get_operational_positions(stations),
        "spot_id",
        "station_id",
        max_km=radius_km,
    )
    places = (
        gazetteer.filter(has_valid_position)
        .groupBy("latitude", "longitude")
        .agg(F.min("place_id").alias("place_id"))
    )
    demand_points, metrics = materialize_with_metrics(
        demand_points.join(served, "spot_id", "left_anti"),
        "unserved-spots",
        unserved=F.sum("users"),
    )
    demand = materialize(
        _aggregate_demand(demand_points, places, geo.chord_km(radius_km)), "demand"
    )
    rows, unserved = [], metrics["unserved"]
    for rank, site in enumerate(_select_sites_greedily(demand, max_sites), start=1):
        unserved -= site.users
        rows.append(
            dict(zip(_PICKS_SCHEMA.names, (rank, site.place_id, site.users, unserved)))
        )
    return create_local_dataframe(locations.sparkSession, rows, _PICKS_SCHEMA)


def _aggregate_demand(
    demand_points: DataFrame, places: DataFrame, max_chord_km: float
) -> DataFrame:
    """Sum ``users`` over demand points covered by the same places, then join to those places.

    This bounds the output size by the gazetteer rather than the user count. Each set of places is
    identified by a 128-bit hash, so it is never collected into a list, even in dense areas.
    """
    signature = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "place_id")) for seed in range(2))
    )
    point = F.struct("spot_id", "latitude", "longitude")
    aggregated = (
        _join_places_within_radius(demand_points, places, max_chord_km)
        .groupBy(demand_points.columns)
        .agg(signature.alias("signature"))
        .groupBy("signature")
        .agg(F.min(point).alias("spot"), F.sum("users").alias("users"))
    )
    aggregated = materialize(aggregated.select("spot.*", "users"), "pooled-spots")
    return _join_places_within_radius(aggregated, places, max_chord_km).select(
        "spot_id", "users", "place_id"
    )


def _join_places_within_radius(
    demand_points: DataFrame, places: DataFrame, max_chord_km: float
) -> DataFrame:
    """Return one row per demand point and ``place_id`` within ``max_chord_km`` of it."""
    position = F.col("latitude"), F.col("longitude")
    candidates = _explode_neighbouring_cubes(
        _with_cube_keys(places, *position, max_chord_km).drop("latitude", "longitude")
    )
    demand_points = _with_cube_keys(demand_points, *position, max_chord_km)
    # Salt the demand points in skewed cubes and replicate the candidate places for each salt.
    skewed_cubes = count_and_broadcast_if_small(
        demand_points.groupBy(*_CUBE_KEYS)
        .agg(F.ceil(F.count("*") / SPOTS_PER_TASK).alias("shares"))
        .filter("shares > 1")
    )
    other_cube_keys = [f"other_{key}" for key in _CUBE_KEYS]
    salt_count = F.coalesce("shares", F.lit(1))
    candidates = (
        candidates.join(
            skewed_cubes.toDF(*other_cube_keys, "shares"), other_cube_keys, "left"
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .drop("shares")
    )
    same_salt = F.pmod(F.xxhash64("spot_id"), salt_count) == F.col("share")
    return demand_points.join(skewed_cubes, _CUBE_KEYS, "left").join(
        candidates, _distance_join_condition(max_chord_km) & same_salt
    )


def _select_sites_greedily(demand: DataFrame, max_sites: int) -> list[Row]:
    """Select up to ``max_sites`` places using a batched greedy maximum coverage algorithm.

    Each iteration selects the places that rank first for every user they cover. No higher-ranked
    place covers those users, so the sequential algorithm would select them with the same gain.
    """

    def sort_key(site: Row) -> tuple[int, int]:
        return -site.users, site.place_id

    selected: list[Row] = []
    while True:
        served = demand.filter(
            F.col("place_id").isin([site.place_id for site in selected])
        )
        remaining_demand = demand.join(served.select("spot_id"), "spot_id", "left_anti")
        gains = remaining_demand.groupBy("place_id").agg(
            (-F.sum("users")).alias("minus_gain")
        )
        dominant_sites = (
            remaining_demand.join(gains, "place_id")
            .groupBy("spot_id", "users")
            .agg(F.min(F.struct("minus_gain", "place_id")).alias("best"))
            .groupBy("best.place_id", "best.minus_gain")
            .agg(F.sum("users").alias("users"))
            .filter(F.col("users") == -F.col("minus_gain"))
            .orderBy("minus_gain", "place_id")
            .limit(max_sites)
            .collect()
        )
        selected = sorted(selected + dominant_sites, key=sort_key)
        # Stopping early is safe: later iterations only find sites ranked below this one's best.
        if not dominant_sites or selected.index(dominant_sites[0]) + 1 >= max_sites:
            return selected[:max_sites]


def _with_cube_keys(
    df: DataFrame, latitude: Column, longitude: Column, edge_km: float
) -> DataFrame:
    """Add ECEF coordinates and the keys of the grid cube that contains them."""
    return df.withColumns(geo.to_ecef(latitude, longitude)).withColumns(
        {key: F.floor(F.col(axis) / edge_km) for axis, key in zip(_AXES, _CUBE_KEYS)}
    )


def _explode_neighbouring_cubes(df: DataFrame) -> DataFrame:
    """Replicate rows to their cube and its 26 neighbours; prefix spatial columns with ``other_``."""
    for key in _CUBE_KEYS:
        df = df.withColumn(key, F.explode(F.sequence(F.col(key) - 1, F.col(key) + 1)))
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in (*_AXES, *_CUBE_KEYS)}
    )


def _distance_join_condition(
    max_chord_km: float, left_col: Callable[[str], Column] = F.col
) -> Column:
    """Build an equi-join condition on the cube keys, limited to pairs within ``max_chord_km``."""
    same_cube = (left_col(key) == F.col(f"other_{key}") for key in _CUBE_KEYS)
    offsets = [left_col(axis) - F.col(f"other_{axis}") for axis in _AXES]
    return reduce(and_, same_cube) & (geo.squared_length(offsets) <= max_chord_km**2)
