"""Exact k-nearest-neighbour (kNN) join that scales to large, spatially skewed tables.

A fixed grid joins each origin to every target in the adjacent cells, which grows quadratically in
dense areas. This join bounds the work per origin instead:

1. A small random sample of targets, the *landmarks*, defines spatial partitions (tiles) with
   balanced target counts: small tiles in dense areas and large tiles in sparse ones.
2. The distance to an origin's k-th nearest landmark is an upper bound on the distance to its k-th
   nearest target. The origin is routed only to the few tiles within that radius.
3. If there are too many tiles to broadcast, the first two steps start with coarse tiles and are
   repeated within each tile on the executors.
4. Each tile is searched in one task; a tile with many origins is salted across several tasks.
5. A top-k per origin merges the per-tile results.

All targets are included in the search. The landmarks only affect how the work is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelens.functions.geo import to_ecef, is_valid_position, z_order
from chargelens.operators import point_search
from chargelens.operators.joins import broadcast_keys_if_small
from chargelens.operators.point_search import Points
from chargelens.schemas import DOUBLE, LONG
from chargelens.sources.scratch import checkpoint, checkpoint_with_metrics

# Pickle the search module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(point_search)

TARGETS_PER_TILE = 4096
LANDMARKS_PER_TILE = 64
ORIGINS_PER_TASK = 25_000

# Limits the number of landmarks collected to the driver and broadcast.
MAX_TILES = 1 << 15

# Maximum number of subtiles an oversized tile is split into per iteration.
MAX_PARTS = 64

_SEARCH_COLUMNS = ("_latitude", "_longitude", "_group")


def find_nearest_neighbours(
    origins: DataFrame,
    targets: DataFrame,
    origin_id: str,
    target_id: str,
    k: int = 1,
    max_km: float = math.inf,
    differing_in: str | None = None,
) -> DataFrame:
    """Join each origin to its ``k`` nearest targets within ``max_km``, one row per pair.

    Both tables need a unique id, ``latitude`` and ``longitude``; rows without a valid position are
    dropped. If ``differing_in`` names a column in both tables, pairs with the same value in it are
    excluded. The result has the remaining columns of both tables, the great-circle ``distance_km``
    and a 1-based ``nearness_rank``, with ties broken by ascending ``target_id``.
    """
    origins = _sort_spatially(_prepare_search_points(origins, differing_in), origin_id)
    targets, metrics = checkpoint_with_metrics(
        _prune_colocated_targets(
            _prepare_search_points(targets, differing_in), target_id, k
        )
    )
    target_count = metrics["rows"]
    required_tiles = 1 << (target_count // TARGETS_PER_TILE).bit_length()
    tiles = min(required_tiles, MAX_TILES)
    sample = _sample_landmarks(targets, target_count, tiles).limit(
        2 * tiles * LANDMARKS_PER_TILE
    )
    landmarks = Points.at(*sample.select(_search_columns(targets)).toArrow())
    tiled = targets.withColumn("_tile", _tile_column(landmarks, tiles))
    visits = checkpoint(
        _route_origins_to_tiles(origins, tiled, landmarks, tiles, k, max_km)
    )
    while tiles < required_tiles:
        subtiles = min(required_tiles // tiles, MAX_PARTS)
        positions = tiled.select("_tile", *_search_columns(tiled))
        tile_landmarks = checkpoint(
            _sample_landmarks(positions, target_count, tiles * subtiles)
        )
        tiled = checkpoint(
            _assign_targets_to_subtiles(
                tiled, tile_landmarks, target_id, tiles, subtiles
            )
        )
        visits = checkpoint(
            _route_origins_to_subtiles(
                visits, tiled, tile_landmarks, origin_id, tiles, subtiles, k
            )
        )
        tiles *= subtiles
    candidates = _search_tiles(
        visits.drop("_reach_km"), tiled, origin_id, target_id, tiles, k, max_km
    )

    distance_window = Window.partitionBy(origin_id).orderBy("distance_km", target_id)
    ranked = candidates.withColumn(
        "nearness_rank", F.row_number().over(distance_window)
    )
    return ranked.filter(F.col("nearness_rank") <= k)


def _prepare_search_points(df: DataFrame, differing_in: str | None) -> DataFrame:
    """Filter to valid positions and replace the source columns with the internal search columns."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    search_exprs = {
        "_latitude": latitude.cast("double"),
        "_longitude": longitude.cast("double"),
    }
    source_columns = ["latitude", "longitude"]
    if differing_in:
        search_exprs["_group"] = F.xxhash64(differing_in)
        source_columns.append(differing_in)
    return (
        df.filter(is_valid_position(latitude, longitude))
        .withColumns(search_exprs)
        .drop(*source_columns)
    )


def _search_columns(df: DataFrame) -> list[str]:
    return [name for name in _SEARCH_COLUMNS if name in df.columns]


def _sort_spatially(origins: DataFrame, origin_id: str) -> DataFrame:
    """Cluster origins by Z-order so each batch is compared with only a few landmarks."""
    return (
        origins.withColumn("_curve", z_order(F.col("_latitude"), F.col("_longitude")))
        .repartitionByRange("_curve", origin_id)
        .sortWithinPartitions("_curve")
        .drop("_curve")
    )


def _prune_colocated_targets(targets: DataFrame, target_id: str, k: int) -> DataFrame:
    """Drop colocated targets that can never rank in the top k, as tiling cannot separate them."""

    def top_n_per_position(df: DataFrame, n: int, *extra_keys: str) -> DataFrame:
        position_window = Window.partitionBy(
            "_latitude", "_longitude", *extra_keys
        ).orderBy(target_id)
        ranked = df.withColumn("_rank", F.row_number().over(position_window))
        return ranked.filter(F.col("_rank") <= n).drop("_rank")

    if "_group" not in targets.columns:
        return top_n_per_position(targets, k)
    # With at most k targets per group, any 2k still leave k after excluding the origin's group.
    return top_n_per_position(top_n_per_position(targets, k, "_group"), 2 * k)


def _sample_landmarks(targets: DataFrame, rows: int, tiles: int) -> DataFrame:
    sample_size = tiles * LANDMARKS_PER_TILE
    return targets.sample(sample_size / max(rows, sample_size), seed=tiles)


def _tile_column(landmarks: Points, tiles: int) -> Column:
    axes, splits = point_search.compute_median_splits(landmarks.xyz, tiles)

    @F.arrow_udf(LONG)
    def assign_tile(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        return pa.array(
            point_search.assign_tiles(Points.at(latitude, longitude).xyz, axes, splits)
        )

    # Make the column non-nullable so joins do not add a null filter that re-evaluates the UDF.
    return F.zeroifnull(assign_tile("_latitude", "_longitude"))


def _compute_tile_extents(tiled: DataFrame) -> DataFrame:
    """Compute the min and max of each ECEF axis, and of the group if present, per tile."""
    dimensions = to_ecef(F.col("_latitude"), F.col("_longitude"))
    if "_group" in tiled.columns:
        dimensions["group"] = F.col("_group")
    return tiled.groupBy("_tile").agg(
        *(F.min(value).alias(f"min_{name}") for name, value in dimensions.items()),
        *(F.max(value).alias(f"max_{name}") for name, value in dimensions.items()),
    )


def _route_origins_to_tiles(
    origins: DataFrame,
    tiled: DataFrame,
    landmarks: Points,
    tiles: int,
    k: int,
    max_km: float,
) -> DataFrame:
    """Replicate each origin to every ``_tile`` within its search radius, ``_reach_km``."""
    extents = _compute_tile_extents(tiled).toArrow()
    origins = origins.withColumns(
        {"_tile": F.lit(1).cast(LONG), "_reach_km": F.lit(float(max_km))}
    )
    if not len(extents):
        return origins.limit(0)
    broadcast_index = origins.sparkSession.sparkContext.broadcast(
        (
            tuple(landmarks),
            *point_search.build_bounding_boxes(extents["_tile"], extents, tiles),
        )
    )
    search_columns = _search_columns(origins)

    def route_origins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmark_arrays, boxes, group_bounds = broadcast_index.value
        for batch in batches:
            yield point_search.visit(
                batch, search_columns, Points(*landmark_arrays), boxes, group_bounds, k
            )

    return origins.mapInArrow(route_origins, origins.schema.toNullable())


def _assign_targets_to_subtiles(
    tiled: DataFrame, landmarks: DataFrame, target_id: str, tiles: int, subtiles: int
) -> DataFrame:
    """Assign each target to a subtile, using splits computed from its tile's landmarks."""

    def split_tile(targets: pa.Table, tile_landmarks: pa.Table) -> pa.Table:
        # Sort so that every replica of a tile computes identical splits.
        tile_landmarks = tile_landmarks.sort_by(
            [("_latitude", "ascending"), ("_longitude", "ascending")]
        )
        sample, points = (
            Points.at(table["_latitude"], table["_longitude"])
            for table in (tile_landmarks, targets)
        )
        subtile_ids = point_search.assign_tiles(
            points.xyz, *point_search.compute_median_splits(sample.xyz, subtiles)
        )
        return point_search.assign_subtiles(targets, subtile_ids, subtiles)

    return _apply_per_tile(tiled, landmarks, target_id, tiles, split_tile, tiled.schema)


def _route_origins_to_subtiles(
    visits: DataFrame,
    subtiled_targets: DataFrame,
    landmarks: DataFrame,
    origin_id: str,
    tiles: int,
    subtiles: int,
    k: int,
) -> DataFrame:
    """Replace each origin-tile row with one row per subtile within the origin's search radius."""
    extents = _compute_tile_extents(subtiled_targets).withColumns(
        {
            "_part": F.col("_tile") % subtiles + subtiles,
            "_tile": F.floor(F.col("_tile") / subtiles),
        }
    )
    search_columns = _search_columns(visits)

    def route_within_tile(origins: pa.Table, tile_index: pa.Table) -> pa.Table:
        subtile_extents = tile_index.filter(tile_index["_part"].is_valid())
        if not len(subtile_extents):
            return origins.slice(0, 0)
        tile_landmarks = Points.at(
            *tile_index.filter(tile_index["_part"].is_null()).select(search_columns)
        )
        boxes, group_bounds = point_search.build_bounding_boxes(
            subtile_extents["_part"], subtile_extents, subtiles
        )
        return point_search.visit(
            origins, search_columns, tile_landmarks, boxes, group_bounds, k
        )

    spatial_index = extents.unionByName(landmarks, allowMissingColumns=True)
    return _apply_per_tile(
        visits, spatial_index, origin_id, tiles, route_within_tile, visits.schema
    )


def _search_tiles(
    visits: DataFrame,
    tiled: DataFrame,
    origin_id: str,
    target_id: str,
    tiles: int,
    k: int,
    max_km: float,
) -> DataFrame:
    """Find each origin's ``k`` nearest targets in every tile it was routed to."""
    search_columns = _search_columns(visits)
    origin_fields, target_fields = (
        list(df.drop("_tile", *search_columns).schema) for df in (visits, tiled)
    )

    def search_tile(origins: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by(target_id)
        points = (
            Points.at(*table.select(search_columns)) for table in (origins, targets)
        )
        matches = point_search.nearest(*points, k, max_km)
        return pa.table(
            {
                **{
                    field.name: origins[field.name].take(matches.origin)
                    for field in origin_fields
                },
                **{
                    field.name: targets[field.name].take(matches.target)
                    for field in target_fields
                },
                "distance_km": matches.distance_km,
            }
        )

    output_schema = StructType(origin_fields + target_fields).add("distance_km", DOUBLE)
    return _apply_per_tile(visits, tiled, origin_id, tiles, search_tile, output_schema)


def _apply_per_tile(
    rows: DataFrame,
    shared: DataFrame,
    row_id: str,
    tiles: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup by tile and apply ``func``, salting ``rows`` and replicating ``shared`` per salt."""
    salt_counts = broadcast_keys_if_small(
        rows.groupBy("_tile").agg(
            F.ceil(F.count("*") / ORIGINS_PER_TASK).alias("_copies")
        ),
        tiles,
    )

    def group_by_salted_tile(df: DataFrame, salt: Column) -> GroupedData:
        with_salt = df.join(salt_counts, "_tile").withColumn("_copy", salt)
        # Both sides may share lineage; aliasing avoids ambiguous self-join column references.
        aliased_columns = (F.col(name).alias(name) for name in (*df.columns, "_copy"))
        return with_salt.select(*aliased_columns).groupBy("_tile", "_copy")

    salted = group_by_salted_tile(rows, F.pmod(F.xxhash64(row_id), "_copies"))
    replicated = group_by_salted_tile(
        shared, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    )
    return salted.cogroup(replicated).applyInArrow(
        lambda left, right: func(left.drop_columns("_copy"), right), schema.toNullable()
    )
