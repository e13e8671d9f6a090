"""Station coverage area per city, computed as an exact convex hull.

Merging partial hulls gives the hull of all their points. Each partition is therefore reduced to a
few vertices per city before the shuffle, and no task has to hold all of a city's points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Coordinates have eight decimal places, so this scale allows exact integer arithmetic.
UNITS_PER_DEGREE = 10**8

# Number of salt buckets used to merge a city's partial hulls before the final merge.
MERGE_SALTS = 64

_HULL_SCHEMA = "city string, stations long, corners array<struct<x: long, y: long>>"
_HULLS_PER_BATCH = 10_000

Point = tuple[int, int]


def city_coverage(stations: DataFrame) -> DataFrame:
    """Return the convex hull, as WKT, of each city with at least two operational stations."""
    points = stations.filter(
        F.col("is_operational") & F.isnotnull("longitude") & F.isnotnull("latitude")
    ).select(
        "city",
        F.lit(1).cast("long").alias("stations"),
        F.rint(F.col("longitude").cast("double") * UNITS_PER_DEGREE)
        .cast("long")
        .alias("x"),
        F.rint(F.col("latitude").cast("double") * UNITS_PER_DEGREE)
        .cast("long")
        .alias("y"),
    )
    hulls = _hulls_per_partition(points)
    for partition_keys in (
        ["city", F.pmod(F.hash("x", "y"), F.lit(MERGE_SALTS))],
        ["city"],
    ):
        hulls = _hulls_per_partition(
            _explode_vertices(hulls).repartition(*partition_keys)
        )
    return hulls.filter(F.col("stations") >= 2).select(
        "city",
        F.col("stations").alias("stations_in_city"),
        F.array_size("corners").alias("corner_count"),
        _to_wkt(F.col("corners")).alias("city_coverage_area"),
    )


def convex_hull(points: Iterable[Point]) -> list[Point]:
    """Return the hull vertices counter-clockwise from the lexicographically smallest point.

    Uses the monotone chain algorithm (Andrew, 1979).
    """
    sorted_points = sorted(set(points))
    if len(sorted_points) <= 2:
        return sorted_points
    vertices: list[Point] = []
    for sweep in (sorted_points, reversed(sorted_points)):
        chain: list[Point] = []
        for x, y in sweep:
            while len(chain) >= 2:
                (x0, y0), (x1, y1) = chain[-2:]
                if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                    break
                chain.pop()
            chain.append((x, y))
        vertices += chain[:-1]
    return vertices


def _candidate_vertices(x: np.ndarray, y: np.ndarray) -> Iterator[Point]:
    """Return possible hull vertices: points with a running min or max y from the left or right."""
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    mask = np.zeros(len(y), bool)
    for ufunc in (np.minimum, np.maximum):
        mask |= (y == ufunc.accumulate(y)) | (y == ufunc.accumulate(y[::-1])[::-1])
    return zip(x[mask].tolist(), y[mask].tolist())


def _iter_city_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield city, station count and candidate vertices for each run of rows with the same city."""
    for batch in batches:
        counts, x, y = (np.asarray(batch[name]) for name in ("stations", "x", "y"))
        cities = pc.run_end_encode(batch["city"])
        run_ends = cities.run_ends.to_pylist()
        for city, start, end in zip(
            cities.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield city, int(counts[start:end].sum()), _candidate_vertices(
                x[start:end], y[start:end]
            )


def _iter_city_hulls(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for city, chunks in groupby(_iter_city_outlines(batches), key=itemgetter(0)):
        total, vertices = 0, []
        for _, station_count, candidates in chunks:
            total = total + station_count
            vertices = convex_hull([*vertices, *candidates])
        yield {"city": city, "stations": total, "corners": vertices}


def _iter_hull_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vertices_type = pa.list_(pa.struct({"x": pa.int64(), "y": pa.int64()}))
    schema = pa.schema(
        {"city": pa.string(), "stations": pa.int64(), "corners": vertices_type}
    )
    for hulls in batched(_iter_city_hulls(batches), _HULLS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(hulls, schema)


def _hulls_per_partition(points: DataFrame) -> DataFrame:
    return points.sortWithinPartitions("city").mapInArrow(
        _iter_hull_batches, _HULL_SCHEMA
    )


def _explode_vertices(hulls: DataFrame) -> DataFrame:
    """Return one row per vertex. Only the first vertex of a hull holds its station count."""
    return hulls.select(
        "*", F.posexplode("corners").alias("corner_no", "corner")
    ).select(
        "city",
        F.when(F.col("corner_no") == 0, F.col("stations"))
        .otherwise(0)
        .alias("stations"),
        "corner.*",
    )


def _to_wkt(vertices: Column) -> Column:
    def format_vertex(vertex: Column) -> Column:
        return F.format_string(
            "%.8f %.8f", *(vertex[axis] / UNITS_PER_DEGREE for axis in "xy")
        )

    coords = F.array_join(F.transform(vertices, format_vertex), ",")
    return (
        F.when(F.array_size(vertices) == 1, F.format_string("POINT(%s)", coords))
        .when(F.array_size(vertices) == 2, F.format_string("LINESTRING(%s)", coords))
        .otherwise(
            F.format_string("POLYGON((%s,%s))", coords, format_vertex(vertices[0]))
        )
    )
