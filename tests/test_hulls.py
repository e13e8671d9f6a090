"""Tests for city convex hulls against a gift-wrapping reference using exact integer arithmetic."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from chargelens.operators.hulls import city_coverage
from chargelens.plans import spatial
from chargelens.sources.tables import read_table
from tests.builders import create_df, read_rows, station
from tests.comparison import assert_same_rows
from tests.plain_python import compute_convex_hull


def compute_expected_hulls(data_dir):
    points_by_city = defaultdict(list)
    for row in read_rows(data_dir, "stations"):
        if row["is_operational"]:
            point = int(row["longitude"] * 10**8), int(row["latitude"] * 10**8)
            points_by_city[row["city"]].append(point)
    for city, points in points_by_city.items():
        if len(points) < 2:
            continue
        vertices = [
            " ".join(
                f"{Decimal(scaled_coord).scaleb(-8):.8f}" for scaled_coord in vertex
            )
            for vertex in compute_convex_hull(points)
        ]
        path = ",".join(vertices)
        degenerate_wkts = {1: f"POINT({path})", 2: f"LINESTRING({path})"}
        wkt = degenerate_wkts.get(len(vertices), f"POLYGON(({path},{vertices[0]}))")
        yield city, len(points), len(vertices), wkt


def test_hulls_match_reference(spark, data_dir):
    assert_same_rows(
        spatial.city_coverage(spark, data_dir).collect(),
        compute_expected_hulls(data_dir),
    )


def test_hulls_are_independent_of_partitioning_and_batch_size(
    spark, settings, awkward_dir
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    stations_df = read_table(spark, awkward_dir, "stations").repartition(7)
    assert_same_rows(
        city_coverage(stations_df).collect(), compute_expected_hulls(awkward_dir)
    )


def test_handles_degenerate_geometries(spark):
    points_by_city = {
        "alone": [(0, 0)],
        "spot": [(1, -2), (1, -2)],
        "line": [(0, 0), (2, 2), (1, 1)],
        "square": [(0, 0), (2, 0), (1, 0), (2, 2), (0, 2), (1, 1)],
        "sliver": [(-9000, -9000), (9000, 9000), (0.00000001, 0)],
    }
    rows = [
        station(0, y, x, city=city)
        for city, points in points_by_city.items()
        for x, y in points
    ]
    hulls = {
        row.city: row
        for row in city_coverage(create_df(spark, "stations", rows)).collect()
    }
    vertex_counts = {city: row.corner_count for city, row in hulls.items()}
    assert vertex_counts == {"spot": 1, "line": 2, "square": 4, "sliver": 3}
    assert hulls["spot"].city_coverage_area == "POINT(1.00000000 -2.00000000)"
