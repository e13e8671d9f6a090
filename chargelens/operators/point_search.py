"""NumPy routines that each task of the nearest-neighbour join runs on its batch of points.

Pruning uses Euclidean distances between earth-centred (ECEF) coordinates, which are a lower bound
on the great-circle distance. The final ranking uses the haversine distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chargelens.functions.geo import EARTH_RADIUS_KM

# Tolerance added to every bound so floating-point error cannot prune a true neighbour.
SLACK_KM = 1e-8

# Conservative bound on the relative error of a sum of squares.
ROUNDING = 1e-14

# Maximum distance matrix size at which origins and targets are compared by brute force.
MATRIX_CELLS = 1 << 16

Indexes = np.ndarray
ArrowData = pa.Table | pa.RecordBatch


class Points(NamedTuple):
    """Point coordinates with an optional ``group``; points in the same group are never matched."""

    latitude: np.ndarray
    longitude: np.ndarray
    xyz: np.ndarray
    group: np.ndarray | None

    @classmethod
    def at(cls, latitude, longitude, group=None) -> Points:
        """Build points from array-likes of degrees; ``xyz`` has one row per axis."""
        latitude = np.asarray(latitude, float)
        longitude = np.asarray(longitude, float)
        lat_rad = np.radians(latitude)
        lon_rad = np.radians(longitude)
        unit_xyz = [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
        groups = None if group is None else np.asarray(group)
        return cls(latitude, longitude, EARTH_RADIUS_KM * np.array(unit_xyz), groups)


class Matches(NamedTuple):
    """Matched origin and target indexes, with their distance and the target's 0-based rank."""

    origin: np.ndarray
    target: np.ndarray
    distance_km: np.ndarray
    rank: np.ndarray


def nearest(origins: Points, targets: Points, k: int, max_km: float) -> Matches:
    """Find each origin's ``k`` nearest targets within ``max_km``, breaking ties by lowest index.

    Origins are recursively bisected, and each half keeps only the targets that could still be
    among the nearest neighbours of one of its points.
    """
    pairs = [np.empty((2, 0), int)]
    stack = [(np.arange(len(origins.latitude)), np.arange(len(targets.latitude)))]
    while stack:
        rows, candidates = stack.pop()
        if not len(rows):
            continue
        candidates = _prune_candidates(origins, rows, targets, candidates, k, max_km)
        if len(rows) > 1 and len(rows) * len(candidates) > MATRIX_CELLS:
            stack += [(half, candidates) for half in _bisect_origins(origins, rows)]
        elif len(candidates):
            pairs.append(
                _find_candidate_pairs(origins, rows, targets, candidates, k, max_km)
            )

    origin_idx, target_idx = np.concatenate(pairs, axis=1)
    distance = _haversine_km(origins, origin_idx, targets, target_idx)
    order = np.lexsort((target_idx, distance, origin_idx))
    origin_idx = origin_idx[order]
    target_idx = target_idx[order]
    distance = distance[order]
    rank = np.arange(len(origin_idx)) - np.searchsorted(origin_idx, origin_idx)
    mask = (rank < k) & (distance <= max_km)
    return Matches(origin_idx[mask], target_idx[mask], distance[mask], rank[mask])


def _prune_candidates(
    origins: Points,
    rows: Indexes,
    targets: Points,
    candidates: Indexes,
    k: int,
    max_km: float,
) -> Indexes:
    """Prune candidate targets using the bounding sphere of the selected origins."""
    groups = () if origins.group is None else np.unique(origins.group[rows])
    if len(groups) == 1:
        candidates = candidates[targets.group[candidates] != groups[0]]
    xyz = origins.xyz.take(rows, axis=1)
    low = xyz.min(axis=1, keepdims=True)
    high = xyz.max(axis=1, keepdims=True)
    radius = np.linalg.norm(high - low) / 2
    distances = np.sqrt(
        _squared_norms(targets.xyz.take(candidates, axis=1) - (low + high) / 2)
    )
    kth_distance = _kth_smallest(distances, k)
    if len(groups) > 1:
        # Origins that share a group with any of these k targets need a larger search radius.
        target_groups = targets.group[candidates]
        for group in np.intersect1d(groups, target_groups[distances <= kth_distance]):
            kth_distance = max(
                kth_distance, _kth_smallest(distances[target_groups != group], k)
            )
    return candidates[
        distances <= min(kth_distance + radius, max_km) + radius + SLACK_KM
    ]


def _bisect_origins(origins: Points, rows: Indexes) -> list[Indexes]:
    xyz = origins.xyz.take(rows, axis=1)
    extent = np.ptp(xyz, axis=1)
    split_by_group = origins.group is not None and not extent.any()
    split_key = origins.group[rows] if split_by_group else xyz[extent.argmax()]
    middle = len(rows) // 2
    partitioned = rows[np.argpartition(split_key, middle)]
    return [partitioned[:middle], partitioned[middle:]]


def _find_candidate_pairs(
    origins: Points,
    rows: Indexes,
    targets: Points,
    candidates: Indexes,
    k: int,
    max_km: float,
) -> np.ndarray:
    """Return the origin-target index pairs that may rank in the top k, including near ties."""
    centre = origins.xyz[:, rows[:1]]
    origin_xyz = origins.xyz.take(rows, axis=1) - centre
    target_xyz = targets.xyz.take(candidates, axis=1) - centre
    origin_sq_norms = _squared_norms(origin_xyz)
    target_sq_norms = _squared_norms(target_xyz)
    # Scores are squared distances minus the origin's squared norm, which is constant per row.
    scores = (-2 * origin_xyz.T) @ target_xyz
    scores += target_sq_norms
    if origins.group is not None:
        scores[np.equal.outer(origins.group[rows], targets.group[candidates])] = np.inf
    tolerance = ROUNDING * (origin_sq_norms.max() + target_sq_norms.max())
    radius_km = (
        np.minimum(
            np.sqrt(_kth_smallest(scores, k) + origin_sq_norms + tolerance), max_km
        )
        + SLACK_KM
    )
    thresholds = radius_km**2 - origin_sq_norms + tolerance
    row, column = np.divmod(
        np.flatnonzero(scores < thresholds[:, None]), len(candidates)
    )
    return np.array([rows[row], candidates[column]])


def _squared_norms(xyz: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", xyz, xyz)


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    if values.shape[-1] < k:
        return np.full(values.shape[:-1], np.inf)
    return values.min(axis=-1) if k == 1 else np.partition(values, k - 1)[..., k - 1]


def _haversine_km(
    origins: Points, origin_idx: Indexes, targets: Points, target_idx: Indexes
) -> np.ndarray:
    lat1 = origins.latitude[origin_idx]
    lat2 = targets.latitude[target_idx]
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        np.sin(
            np.radians(targets.longitude[target_idx] - origins.longitude[origin_idx])
            / 2
        )
        ** 2
    )
    haversine = (
        lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


# Tiles are the leaves of a complete, array-backed k-d tree: node 1 is the root, node n has
# children 2n and 2n + 1, and a tree with t tiles has tile ids from t to 2t - 1.


def compute_median_splits(xyz: np.ndarray, tiles: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute each internal node's split axis and value, balancing the points across tiles."""
    axes = np.zeros(tiles, int)
    splits = np.zeros(tiles)
    points_by_node = {1: xyz}
    for node in range(1, tiles):
        points = points_by_node.pop(node)
        if points.size:
            axes[node] = points.var(axis=1).argmax()
            splits[node] = np.median(points[axes[node]])
        is_right = points[axes[node]] > splits[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[:, ~is_right],
            points[:, is_right],
        )
    return axes, splits


def assign_tiles(xyz: np.ndarray, axes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the id of the tile containing each point."""
    point_idx = np.arange(xyz.shape[1])
    nodes = np.ones(len(point_idx), int)
    for _ in range(len(axes).bit_length() - 1):
        nodes = 2 * nodes + (xyz[axes[nodes], point_idx] > splits[nodes])
    return nodes


def assign_subtiles(
    rows: ArrowData, subtile_ids: np.ndarray, subtiles: int
) -> ArrowData:
    """Replace each row's ``_tile`` with the global id of the given leaf in that tile's subtree."""
    tile_ids = (np.asarray(rows["_tile"]) - 1) * subtiles + subtile_ids
    return rows.set_column(
        rows.schema.get_field_index("_tile"), "_tile", pa.array(tile_ids)
    )


def visit(
    origins: ArrowData,
    search_columns: list[str],
    landmarks: Points,
    boxes: np.ndarray,
    group_bounds: np.ndarray | None,
    k: int,
) -> ArrowData:
    """Cap ``_reach_km`` at the k-th landmark distance and replicate origins to tiles in range."""
    points = Points.at(*origins.select(search_columns))
    radius_km = np.array(origins["_reach_km"])
    matches = nearest(points, landmarks, k, radius_km.max(initial=0))
    is_kth = matches.rank == k - 1
    np.minimum.at(radius_km, matches.origin[is_kth], matches.distance_km[is_kth])
    column_idx = origins.schema.get_field_index("_reach_km")
    origins = origins.set_column(column_idx, "_reach_km", pa.array(radius_km))
    rows, tile_ids = _find_candidate_tiles(points, radius_km, boxes, group_bounds)
    return assign_subtiles(origins.take(rows), tile_ids, boxes.shape[-1] // 2)


def build_bounding_boxes(
    tile_ids, extents: pa.Table, tiles: int
) -> tuple[np.ndarray, np.ndarray | None]:
    """Build each node's bounding box and group bounds from the extents of the non-empty tiles."""

    def compute_bounds(dimension: str) -> np.ndarray:
        columns = tile_ids, extents[f"min_{dimension}"], extents[f"max_{dimension}"]
        return _compute_node_bounds(*map(np.asarray, columns), tiles)

    group_bounds = (
        compute_bounds("group") if "min_group" in extents.column_names else None
    )
    return np.array([compute_bounds(axis) for axis in "xyz"]), group_bounds


def _compute_node_bounds(
    tile_ids: Indexes, low: np.ndarray, high: np.ndarray, tiles: int
) -> np.ndarray:
    bounds = np.array([np.full(2 * tiles, high.max()), np.full(2 * tiles, low.min())])
    for level in range(tiles.bit_length()):
        np.minimum.at(bounds[0], tile_ids >> level, low)
        np.maximum.at(bounds[1], tile_ids >> level, high)
    return bounds


def _find_candidate_tiles(
    origins: Points,
    radius_km: np.ndarray,
    boxes: np.ndarray,
    group_bounds: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (origin index, tile) pairs in range, skipping tiles with only the origin's group."""
    rows = np.arange(len(radius_km))
    nodes = np.ones(len(rows), int)
    for level in range((boxes.shape[-1] // 2).bit_length()):
        if level:
            rows = np.tile(rows, 2)
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
        xyz = origins.xyz.take(rows, axis=1)
        box = boxes.take(nodes, axis=2)
        axis_distances = np.maximum(box[:, 0] - xyz, xyz - box[:, 1]).clip(min=0)
        is_candidate = (
            np.sqrt(_squared_norms(axis_distances)) <= radius_km[rows] + SLACK_KM
        )
        if group_bounds is not None:
            is_candidate &= (group_bounds[:, nodes] != origins.group[rows]).any(axis=0)
        rows = rows[is_candidate]
        nodes = nodes[is_candidate]
    return rows, nodes
