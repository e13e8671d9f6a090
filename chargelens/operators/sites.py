"""Detect duplicate listings of a physical site by transitively linking nearby stations.

Stations are linked if they share an operator and are within the link distance. To avoid pairwise
comparison in dense areas, space is divided into cubes small enough that all of an operator's
stations in one cube are linked. The problem then reduces to deciding which neighbouring cubes are
linked and finding the connected components.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.geo import (
    chord_km,
    to_ecef,
    is_valid_position,
    squared_length,
)
from chargelens.operators.components import connected_components
from chargelens.session import get_shuffle_partitions
from chargelens.sources.scratch import checkpoint, materialize, materialize_with_metrics

# Coordinates are measured in cube edges. The link distance just exceeds a cube's diagonal.
_LINK_RADIUS = math.sqrt(3) * (1 + 1e-6)

# Neighbouring cubes are joined on blocks with this many cubes per edge.
_BLOCK_SIZE = 16

# Each level divides an edge in four. At the finest level, a cube holds one distinct position.
_DIVISIONS, _FINEST_LEVEL = 4, 18

_AXES = "xyz"
_SIDES = ("side_a", "side_b")


def find_duplicate_sites(stations: DataFrame, link_metres: float = 30.0) -> DataFrame:
    """Return one row per station that belongs to a site with two or more stations.

    ``is_keeper`` marks the most recently verified station of each site.
    """
    position = F.col("latitude"), F.col("longitude")
    edge_km = chord_km(link_metres / 1000) / _LINK_RADIUS
    points = stations.filter(
        F.isnotnull("operator") & is_valid_position(*position)
    ).select(
        "station_id",
        "operator",
        "last_verified_date",
        *((km / edge_km).alias(axis) for axis, km in to_ecef(*position).items()),
    )
    cubes = points.groupBy(_cube_key(0).alias("cube")).agg(
        F.min("station_id").alias("node"), _extent_aggregate()
    )
    cubes = materialize(cubes, "cubes")
    site_cubes = (
        cubes.join(
            connected_components(_find_linked_cubes(cubes, points)), "node", "left"
        )
        .filter(F.isnotnull("component") | (F.col("extent.points") > 1))
        .select("cube", F.coalesce("component", "node").alias("component"))
    )
    keyed_points = points.select(
        "station_id", "last_verified_date", _cube_key(0).alias("cube")
    )
    members = keyed_points.join(materialize(site_cubes, "shared-cubes"), "cube").drop(
        "cube"
    )
    return _describe_sites(checkpoint(members))


def _describe_sites(members: DataFrame) -> DataFrame:
    # Prefer the latest date, with nulls last. Inverting the ID breaks ties towards the lowest ID.
    priority = F.struct("last_verified_date", F.bitwise_not("station_id"))
    sites = members.groupBy("component").agg(
        F.min("station_id").alias("site_id"),
        F.count("*").alias("site_size"),
        F.max_by("station_id", priority).alias("keeper_id"),
    )
    return (
        members.join(materialize(sites, "sites"), "component")
        .withColumn("is_keeper", F.col("station_id") == F.col("keeper_id"))
        .select("station_id", "site_id", "site_size", "is_keeper")
    )


def _find_linked_cubes(cubes: DataFrame, points: DataFrame) -> DataFrame:
    """Return the cube node pairs ``a``, ``b`` that have a station pair within the link distance.

    A pair is unlinked if its bounding boxes are too far apart, and linked if the representative
    stations of its two sides are close enough. Otherwise, both cubes are subdivided and their
    subcubes are checked the same way. Subcubes with one distinct position are always conclusive.
    """
    pairs, links = _join_neighbouring_cubes(cubes), []
    for level in range(_FINEST_LEVEL + 1):
        candidates, metrics = materialize_with_metrics(
            _prune_pairs(pairs), "cube-pairs", undecided=F.count_if(~F.col("linked"))
        )
        links.append(candidates.filter("linked").select("a", "b"))
        if not metrics["undecided"]:
            break
        undecided = candidates.filter(~F.col("linked")).join(
            links[-1], ["a", "b"], "left_anti"
        )
        pairs = _subdivide_pairs(undecided, points, level)
    return reduce(DataFrame.union, links)


def _subdivide_pairs(pairs: DataFrame, points: DataFrame, level: int) -> DataFrame:
    """Expand each cube pair into pairs of non-empty subcubes.

    A sparse cube is split directly to the finest level. A side already at that level is unchanged.
    """
    sides = pairs.select(F.inline(F.array(*_SIDES)))
    parents = sides.select(F.col("cube").alias("parent"), "extent.points").distinct()
    is_sparse = F.col("points") <= _DIVISIONS ** len(_AXES)
    subcube_key = F.when(is_sparse, _cube_key(_FINEST_LEVEL)).otherwise(
        _cube_key(level + 1)
    )
    subcubes = materialize(
        points.withColumn("parent", _cube_key(level))
        .join(materialize(parents, "undecided-cubes"), "parent")
        .groupBy(F.struct("parent", subcube_key.alias("cube")).alias("place"))
        .agg(_extent_aggregate())
        .select("place.parent", F.struct("place.cube", "extent").alias("part")),
        "cube-parts",
    )
    # Repartition to avoid skew: pairs from a dense area are co-located and fan out in the joins.
    pairs = pairs.repartition(get_shuffle_partitions(pairs.sparkSession))
    for side in _SIDES:
        pairs = (
            pairs.join(subcubes, F.col(side)["cube"] == F.col("parent"), "left")
            .withColumn(side, F.coalesce("part", side))
            .drop("parent", "part")
        )
    return pairs


def _cube_key(level: int) -> Column:
    indices = (F.floor(F.col(axis) * _DIVISIONS**level).alias(axis) for axis in _AXES)
    return F.struct("operator", *indices)


def _extent_aggregate() -> Column:
    """Aggregate points into a struct of their count, bounding box and a representative point."""
    bounds = [
        F.struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(axis)
        for axis in _AXES
    ]
    example = F.struct(*(F.min_by(axis, "station_id").alias(axis) for axis in _AXES))
    return F.struct(
        F.count("*").alias("points"), *bounds, example.alias("example")
    ).alias("extent")


def _join_neighbouring_cubes(cubes: DataFrame) -> DataFrame:
    """Pair each cube with the same operator's cubes in blocks within the link distance.

    A block holds a bounded number of cubes, which limits the join fan-out.
    """
    operator = F.col("cube.operator").alias("operator")
    probes = cubes.withColumn("operator", operator)
    for axis in _AXES:
        first_block = F.floor(
            (F.col("extent")[axis]["low"] - _LINK_RADIUS) / _BLOCK_SIZE
        )
        last_block = F.floor(
            (F.col("extent")[axis]["high"] + _LINK_RADIUS) / _BLOCK_SIZE
        )
        probes = probes.withColumn(axis, F.explode(F.sequence(first_block, last_block)))
    targets = cubes.select(
        "*",
        operator,
        *(F.floor(F.col("cube")[axis] / _BLOCK_SIZE).alias(axis) for axis in _AXES),
    )
    join_keys = ["operator", *_AXES]

    def as_side(df: DataFrame, label: str) -> DataFrame:
        side_struct = F.struct("cube", "extent").alias(f"side_{label}")
        return df.select(*join_keys, F.col("node").alias(label), side_struct)

    return (
        as_side(probes, "a")
        .join(as_side(targets, "b"), join_keys)
        .filter(F.col("a") < F.col("b"))
    )


def _prune_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart, and flag confirmed links."""
    a = F.col("side_a.extent")
    b = F.col("side_b.extent")
    gaps = [
        F.greatest(
            a[axis]["low"] - b[axis]["high"],
            b[axis]["low"] - a[axis]["high"],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    offsets = [a["example"][axis] - b["example"][axis] for axis in _AXES]
    is_linked = squared_length(offsets) <= _LINK_RADIUS**2
    undecided_sides = (F.when(~is_linked, F.col(side)).alias(side) for side in _SIDES)
    candidates = pairs.filter(squared_length(gaps) <= _LINK_RADIUS**2)
    return candidates.select("a", "b", *undecided_sides, is_linked.alias("linked"))
