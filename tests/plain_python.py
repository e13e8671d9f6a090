"""Naive pure Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import ast
import math
from collections.abc import Iterable

Point = tuple[int, int]


def is_valid(row: dict) -> bool:
    latitude = row["latitude"]
    longitude = row["longitude"]
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def haversine_km(a: dict, b: dict) -> float:
    lat1, lon1, lat2, lon2 = (
        math.radians(row[axis]) for row in (a, b) for axis in ("latitude", "longitude")
    )
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def parse_dict_list(text: str | None) -> list[dict] | None:
    try:
        value = ast.literal_eval(text or "")
    except (SyntaxError, ValueError):
        return None
    is_list_of_dicts = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return value if is_list_of_dicts else None


def get_nested_value(document: dict | None, path: str) -> object:
    for key in path.split("."):
        document = (document or {}).get(key)
    return document


def compute_convex_hull(points: Iterable[Point]) -> list[Point]:
    """Compute the convex hull by gift wrapping, counter-clockwise from the smallest point."""
    points = set(points)
    hull = [min(points)]
    while True:
        current = candidate = hull[-1]
        for point in points:
            (ax, ay), (bx, by) = (
                (p[0] - current[0], p[1] - current[1]) for p in (candidate, point)
            )
            cross_product = ax * by - ay * bx
            if cross_product < 0 or (
                cross_product == 0 and bx**2 + by**2 > ax**2 + ay**2
            ):
                candidate = point
        if candidate == hull[0]:
            return hull
        hull.append(candidate)


def select_sites_greedily(
    locations: list[dict], stations: list[dict], places: list[dict], max_sites: int = 20
) -> list[tuple]:
    def is_within_radius(a: dict, b: dict) -> bool:
        return (
            abs(float(a["latitude"]) - float(b["latitude"])) < 0.05
            and haversine_km(a, b) <= 5
        )

    operational_stations = [
        row for row in stations if row["is_operational"] and is_valid(row)
    ]
    users = [
        u
        for u in locations
        if is_valid(u) and not any(is_within_radius(u, s) for s in operational_stations)
    ]
    coverage = {
        place["place_id"]: {
            user["location_id"] for user in users if is_within_radius(user, place)
        }
        for place in filter(is_valid, places)
    }
    unserved, selected_sites = {user["location_id"] for user in users}, []
    while len(selected_sites) < max_sites and any(
        location_ids & unserved for location_ids in coverage.values()
    ):
        best_place_id = max(
            sorted(coverage), key=lambda place_id: len(coverage[place_id] & unserved)
        )
        served = coverage[best_place_id] & unserved
        unserved -= served
        selected_sites.append(
            (len(selected_sites) + 1, best_place_id, len(served), len(unserved))
        )
    return selected_sites
