"""Proximity analysis: nearest stations, coverage gaps, local price benchmarks and map tiles."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import starmap
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions import geo
from chargelens.functions.arithmetic import sum_or_zero
from chargelens.functions.geo import Position
from chargelens.operators.neighbours import find_nearest_neighbours

# The centres of Budapest and Hódmezővásárhely.
DEFAULT_ORIGINS = (geo.CAPITAL, Position(20.3188, 46.4303))

Metric = Literal["degrees", "haversine"]


class Grid(NamedTuple):
    """A grid of square ``step``-degree cells, anchored at the centre of the south-western cell."""

    first_centre: Position
    step: float
    rows: int
    columns: int


COUNTRY_GRID = Grid(Position(16.125, 45.725), step=0.05, rows=58, columns=136)


def with_web_mercator(df: DataFrame) -> DataFrame:
    """Add ``mercator_x`` and ``mercator_y``, the position in EPSG:3857 metres."""
    return df.withColumns(
        {
            "mercator_x": geo.mercator_x(F.col("longitude")),
            "mercator_y": geo.mercator_y(F.col("latitude")),
        }
    )


def with_distance_km(df: DataFrame, origin: Position) -> DataFrame:
    """Add ``distance_km`` from the origin on the Web Mercator plane, rounded to two decimals."""
    distance = geo.mercator_km(
        F.lit(origin.latitude),
        F.lit(origin.longitude),
        F.col("latitude"),
        F.col("longitude"),
    )
    return df.withColumn("distance_km", F.round(distance, 2))


def nearest_stations(
    stations: DataFrame,
    origins: Sequence[Position] = DEFAULT_ORIGINS,
    k: int = 10,
    metric: Metric = "degrees",
) -> DataFrame:
    """Return the ``k`` nearest operational stations with a tariff for each of a few origins.

    With ``degrees``, stations are ranked by exact planar distance in degrees while ``distance_km``
    is measured on the Web Mercator plane, so it may not increase with rank. ``haversine`` uses the
    great-circle distance for both. For a table of origins, see ``find_nearest_stations_per_user``.
    """
    if metric not in ("degrees", "haversine"):
        raise ValueError(f"Unknown metric: {metric}")
    eligible = _filter_operational_with_tariff(stations)
    station_coords = (F.col("latitude"), F.col("longitude"))
    output_columns = (
        "station_id",
        "city",
        "operator",
        "num_charging_points",
        "usage_cost",
    )
    order_by = ("nearness", "station_id")

    def find_nearest(origin_no: int, origin: Position) -> DataFrame:
        origin_coords = [
            F.lit(Decimal(str(deg))) for deg in (origin.latitude, origin.longitude)
        ]
        if metric == "degrees":
            sort_key = geo.squared_length(
                [a - b for a, b in zip(origin_coords, station_coords)]
            )
            candidates = eligible
            distance = geo.mercator_km(*origin_coords, *station_coords)
        else:
            candidates = eligible.filter(geo.is_valid_position(*station_coords))
            sort_key = distance = geo.great_circle_km(*origin_coords, *station_coords)
        # Each task keeps only its local top k rows, which avoids a full sort and shuffle.
        top_k = candidates.withColumn("nearness", sort_key).orderBy(*order_by).limit(k)
        return top_k.select(
            F.lit(origin_no).alias("origin_no"),
            F.row_number().over(Window.orderBy(*order_by)).alias("nearness_rank"),
            *output_columns,
            F.round(distance, 2).alias("distance_km"),
        )

    return reduce(DataFrame.union, starmap(find_nearest, enumerate(origins, start=1)))


def find_nearest_stations_per_user(
    locations: DataFrame, stations: DataFrame, k: int = 10, max_km: float = 50.0
) -> DataFrame:
    """Return each location's ``k`` nearest operational stations with a tariff (great-circle)."""
    return find_nearest_neighbours(
        locations.select("location_id", "latitude", "longitude"),
        _filter_operational_with_tariff(stations).select(
            "station_id", "latitude", "longitude"
        ),
        "location_id",
        "station_id",
        k,
        max_km,
    ).select("location_id", "nearness_rank", "station_id", "distance_km")


def get_operational_positions(stations: DataFrame) -> DataFrame:
    """Return the ID and coordinates of each station known to be operational."""
    return stations.filter("is_operational").select(
        "station_id", "latitude", "longitude"
    )


def find_coverage_gaps(
    stations: DataFrame, grid: Grid = COUNTRY_GRID, gap_km: float = 50.0
) -> DataFrame:
    """Return grid cells whose centre is more than ``gap_km`` from every operational station.

    Each cell includes its nearest operational station, if there is one.
    """

    def compute_centre(start: float, index: str) -> Column:
        return (
            F.lit(Decimal(str(start))) + F.col(index) * Decimal(str(grid.step))
        ).cast("double")

    cells = (
        stations.sparkSession.range(grid.rows * grid.columns)
        .select(
            F.col("id").alias("cell_no"),
            F.floor(F.col("id") / grid.columns).cast("int").alias("cell_row"),
            (F.col("id") % grid.columns).cast("int").alias("cell_col"),
        )
        .withColumn("latitude", compute_centre(grid.first_centre.latitude, "cell_row"))
        .withColumn(
            "longitude", compute_centre(grid.first_centre.longitude, "cell_col")
        )
    )
    nearest = find_nearest_neighbours(
        cells.select("cell_no", "latitude", "longitude"),
        get_operational_positions(stations),
        "cell_no",
        "station_id",
    )
    return (
        cells.join(nearest, "cell_no", "left")
        .filter(F.isnull("station_id") | (F.col("distance_km") > gap_km))
        .withColumnRenamed("station_id", "nearest_station_id")
        .drop("cell_no", "nearness_rank")
    )


def benchmark_local_prices(
    stations: DataFrame, k: int = 5, max_km: float = 10.0
) -> DataFrame:
    """Compare each operational, paid station's AC price with those of its nearest competitors."""
    price = F.col("ac_price_huf_kwh")
    priced = stations.filter(
        F.col("is_operational")
        & ~F.col("is_free")
        & price.isNotNull()
        & F.isnotnull("operator")
        & geo.is_valid_position(F.col("latitude"), F.col("longitude"))
    ).select("station_id", "operator", price.cast("double"), "latitude", "longitude")
    competitors = priced.toDF(
        "rival_id", "operator", "rival_price", "latitude", "longitude"
    )
    competitor_stats = (
        find_nearest_neighbours(
            priced, competitors, "station_id", "rival_id", k, max_km, "operator"
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("rivals"),
            F.min_by("rival_id", "nearness_rank").alias("nearest_rival_id"),
            F.avg("rival_price").alias("rival_mean_price"),
            F.count_if(F.col("rival_price") < price).alias("cheaper"),
        )
    )
    return priced.join(competitor_stats, "station_id", "left").select(
        "station_id",
        "operator",
        price,
        F.zeroifnull("rivals").cast("int").alias("rival_count"),
        "nearest_rival_id",
        "rival_mean_price",
        F.zeroifnull("cheaper").cast("int").alias("cheaper_rivals"),
    )


def station_map_tiles(
    stations: DataFrame, zooms: Sequence[int] = (6, 9, 12)
) -> DataFrame:
    """Aggregate stations by web map tile, rolling up lower zoom levels from the highest one."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    max_zoom = max(zooms)
    base_tiles = (
        stations.filter(
            (F.abs(latitude) < 85) & (longitude >= -180) & (longitude < 180)
        )
        .groupBy(
            geo.tile_x(longitude, max_zoom).alias("tile_x"),
            geo.tile_y(latitude, max_zoom).alias("tile_y"),
        )
        .agg(
            F.count("*").alias("station_count"),
            F.count_if("is_operational").alias("operational_count"),
            sum_or_zero("num_charging_points").alias("charging_points"),
        )
    )
    axes = base_tiles.columns[:2]
    measures = base_tiles.columns[2:]
    zoom_delta = max_zoom - F.col("zoom")
    return (
        base_tiles.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            *(
                F.call_function("shiftright", F.col(axis), zoom_delta).alias(axis)
                for axis in axes
            ),
        )
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def _filter_operational_with_tariff(stations: DataFrame) -> DataFrame:
    return stations.filter(F.col("is_operational") & F.isnotnull("usage_cost"))
