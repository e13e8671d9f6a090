"""Offline reverse geocoding against a gazetteer table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.addresses import (
    address_city,
    address_county,
    address_postcode,
)
from chargelens.functions.geo import is_valid_position
from chargelens.operators import point_search
from chargelens.operators.neighbours import find_nearest_neighbours
from chargelens.operators.point_search import Points
from chargelens.schemas import DOUBLE, LONG, TEXT, build_schema

ADDRESS_RADIUS_KM = 5.0

# Gazetteers up to this size are broadcast, so geocoding needs no shuffle.
MAX_BROADCAST_PLACES = 250_000

_PLACE_SCHEMA = build_schema(county=TEXT, city=TEXT, postal_code=TEXT)


def extract_addresses(gazetteer: DataFrame) -> DataFrame:
    """Extract ``county``, ``city`` and ``postal_code`` from each place's address."""
    return gazetteer.select("place_id", *_address_parts())


class Geocoder:
    """Finds the nearest gazetteer place. Build it once and reuse it across DataFrames.

    A small gazetteer is broadcast and searched in each task; a larger one uses a spatial join.
    """

    def __init__(
        self, gazetteer: DataFrame, max_broadcast_places: int = MAX_BROADCAST_PLACES
    ):
        self._places = gazetteer.filter(
            is_valid_position(F.col("latitude"), F.col("longitude"))
        ).select(
            "place_id",
            F.struct(*_address_parts()).alias("place"),
            "latitude",
            "longitude",
        )
        self._shared = None
        places = self._places.limit(max_broadcast_places + 1).toArrow()
        if len(places) <= max_broadcast_places:
            self._shared = gazetteer.sparkSession.sparkContext.broadcast(
                _deduplicate_places_by_position(places)
            )

    def locate(
        self,
        df: DataFrame,
        key: str,
        condition: Column | None = None,
        max_km: float = ADDRESS_RADIUS_KM,
    ) -> DataFrame:
        """Add ``place_id``, ``distance_km`` and ``place`` (county, city, postal_code).

        They are null where ``condition`` is not met, the position is invalid or no place is within
        ``max_km``. Ties go to the smallest place id. Rows with equal ``key`` must share a position.
        """
        should_geocode = is_valid_position(F.col("latitude"), F.col("longitude"))
        if condition is not None:
            should_geocode &= condition
        if self._shared is not None:
            return self._locate_in_place(df, should_geocode, max_km)
        origins = df.filter(should_geocode).select(key, "latitude", "longitude")
        matches = find_nearest_neighbours(
            origins.distinct(), self._places, key, "place_id", 1, max_km
        )
        return df.join(matches.drop("nearness_rank"), key, "left")

    def _locate_in_place(
        self, df: DataFrame, should_geocode: Column, max_km: float
    ) -> DataFrame:
        places_bc = self._shared

        @F.arrow_udf(
            build_schema(place_id=LONG, place=_PLACE_SCHEMA, distance_km=DOUBLE)
        )
        def nearest_place(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            places = Points.at(
                places_bc.value["latitude"], places_bc.value["longitude"]
            )
            place_cols = [
                places_bc.value[name].combine_chunks() for name in ("place_id", "place")
            ]
            for latitude, longitude in batches:
                valid_indices = np.flatnonzero(np.asarray(latitude.is_valid()))
                origins = Points.at(
                    latitude.take(valid_indices), longitude.take(valid_indices)
                )
                matches = point_search.nearest(origins, places, 1, max_km)
                results = pa.StructArray.from_arrays(
                    [
                        *(column.take(matches.target) for column in place_cols),
                        matches.distance_km,
                    ],
                    ["place_id", "place", "distance_km"],
                )
                result_indices = np.full(len(latitude), -1)
                result_indices[valid_indices[matches.origin]] = np.arange(len(results))
                yield results.take(pa.array(result_indices, mask=result_indices < 0))

        latitude = F.when(should_geocode, F.col("latitude").cast("double"))
        match = nearest_place(latitude, F.col("longitude").cast("double"))
        return df.withColumn("_match", match).select("*", "_match.*").drop("_match")


def _deduplicate_places_by_position(places: pa.Table) -> pa.Table:
    """Keep the place with the smallest id at each position, sorted by id.

    The duplicates can never win a tie, but would still be paired with every nearby row.
    """
    places = places.sort_by("place_id")
    coords = np.column_stack(
        [np.asarray(places[axis], float) for axis in ("latitude", "longitude")]
    )
    return places.take(np.sort(np.unique(coords, axis=0, return_index=True)[1]))


@cache
def _address_parts() -> list[Column]:
    address = F.col("address")
    return [
        address_county(address).alias("county"),
        address_city(address).alias("city"),
        address_postcode(address).alias("postal_code"),
    ]
