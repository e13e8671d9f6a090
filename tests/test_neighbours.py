"""Tests for the nearest-neighbour join and the geocoder against a brute-force search."""

from __future__ import annotations

import math
from random import Random
from unittest.mock import Mock

import pytest

from chargelens.functions.geo import Position
from chargelens.operators import cleaning, neighbours, point_search
from chargelens.operators.geocoding import Geocoder
from chargelens.operators.proximity import nearest_stations
from chargelens.plans import cleaning_sql
from chargelens.schemas import DOUBLE, LONG, TEXT, build_schema
from chargelens.sources.tables import read_table, create_local_dataframe
from tests.builders import create_df, place, station
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plain_python import haversine_km, is_valid

POINT_SCHEMA = build_schema(id=LONG, latitude=DOUBLE, longitude=DOUBLE, owner=TEXT)

# Centre and spread in degrees: a point, a block, a city, a country, the antimeridian and the pole.
CLUSTERS = [
    (47.5, 19.05, 0),
    (47.5, 19.05, 0.0005),
    (47.5, 19.05, 0.05),
    (47.0, 19.5, 2),
    (-16.5, 179.99, 0.02),
    (-16.5, -179.99, 0.02),
    (89.99, 0, 0.02),
]


def generate_points(count, seed):
    rng, points = Random(seed), []
    for point_id in rng.sample(range(10 * count), count):
        *centre, spread = rng.choice(CLUSTERS)
        latitude, longitude = (
            degrees + rng.uniform(-spread, spread) for degrees in centre
        )
        owner = (
            "large" if spread == 0.0005 else rng.choice(["large", "large", "b", "c"])
        )
        points.append(
            {
                "id": point_id,
                "latitude": latitude,
                "longitude": longitude,
                "owner": owner,
            }
        )
    return points


@pytest.mark.parametrize(
    ("k", "max_km", "differing_in", "max_tiles"),
    [
        (1, math.inf, None, 1024),
        (10, 50, None, 1024),
        (5, 10, "owner", 1024),
        (1, math.inf, None, 1),
        (5, 10, "owner", 8),
    ],
)
def test_join_is_exact_across_many_tiles(
    spark, monkeypatch, k, max_km, differing_in, max_tiles
):
    search_spy = Mock(wraps=neighbours._search_tiles)
    monkeypatch.setattr(neighbours, "_search_tiles", search_spy)
    monkeypatch.setattr(neighbours, "MAX_TILES", max_tiles)
    monkeypatch.setattr(neighbours, "MAX_PARTS", 8)
    monkeypatch.setattr(neighbours, "TARGETS_PER_TILE", 40)
    monkeypatch.setattr(neighbours, "LANDMARKS_PER_TILE", 4)
    monkeypatch.setattr(neighbours, "ORIGINS_PER_TASK", 50)
    origins = generate_points(500, seed=1)
    targets = generate_points(1500, seed=2)

    expected = []
    for origin in filter(is_valid, origins):
        distances = sorted(
            (haversine_km(origin, target), target["id"])
            for target in filter(is_valid, targets)
            if not differing_in or target["owner"] != origin["owner"]
        )
        for rank, (distance_km, target_id) in enumerate(distances[:k], start=1):
            if distance_km <= max_km:
                expected.append((origin["id"], rank, target_id, distance_km))

    def create_points_df(points, id_column):
        df = create_local_dataframe(spark, points, POINT_SCHEMA).withColumnRenamed(
            "id", id_column
        )
        return df if differing_in else df.drop("owner")

    result_df = neighbours.find_nearest_neighbours(
        create_points_df(origins, "a"),
        create_points_df(targets, "b"),
        "a",
        "b",
        k,
        max_km,
        differing_in,
    )
    assert_same_rows(
        result_df.select("a", "nearness_rank", "b", "distance_km").collect(), expected
    )
    _, tiled_targets_df, *_ = search_spy.call_args.args
    assert (
        max(row["count"] for row in tiled_targets_df.groupBy("_tile").count().collect())
        < 5 * 40
    )


def test_coincident_places_are_deduplicated_before_search(spark, monkeypatch):
    original_nearest = point_search.nearest

    def check_and_find_nearest(origins, targets, *limits):
        if len(targets.latitude) != 2:
            raise AssertionError("Coincident places reached the search")
        return original_nearest(origins, targets, *limits)

    monkeypatch.setattr(point_search, "nearest", check_and_find_nearest)
    places = [
        *(place(place_id, 47.5, 19.0) for place_id in range(6000, 6, -1)),
        place(1, 47.6, 19.0),
    ]
    stations_df = create_df(
        spark, "stations", [station(station_id) for station_id in range(3000)]
    )
    geocoded_df = Geocoder(create_df(spark, "gazetteer", places)).locate(
        stations_df, "station_id"
    )
    assert geocoded_df.select("place_id").distinct().collect() == [(7,)]


def test_cleaning_matches_sql_when_gazetteer_exceeds_broadcast_limit(
    spark, awkward_dir
):
    raw_df, aliases_df, gazetteer_df = (
        read_table(spark, awkward_dir, name)
        for name in ("poi_raw", "county_aliases", "gazetteer")
    )
    cleaned_df = cleaning.clean_stations(
        raw_df, aliases_df, Geocoder(gazetteer_df, max_broadcast_places=5)
    )
    assert_matches_sql(cleaned_df, cleaning_sql.CLEAN_STATIONS, awkward_dir)


@pytest.mark.parametrize(
    ("metric", "expected"),
    [("degrees", [(1, 16.49), (2, 13.36)]), ("haversine", [(2, 9.01), (1, 11.12)])],
)
def test_degree_and_haversine_metrics_rank_differently(spark, metric, expected):
    stations_df = create_df(
        spark, "stations", [station(1, 47.6, 19), station(2, 47.5, 19.12)]
    )
    nearest = nearest_stations(
        stations_df, [Position(19, 47.5)], metric=metric
    ).collect()
    assert [(row.station_id, row.distance_km) for row in nearest] == expected
