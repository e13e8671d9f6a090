"""County standardisation and reverse geocoding of missing address fields.

These transforms take the core table (``cleaning.build_core_table``), keyed by ``row_no``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.geo import is_valid_position
from chargelens.functions.text import any_of
from chargelens.operators.geocoding import ADDRESS_RADIUS_KM, Geocoder

UNKNOWN_STATE = "Unknown"
GEOGRAPHY_COLUMNS = ("county", "city", "postal_code")


def is_incomplete() -> Column:
    """Return whether a row is missing its county, city or postcode."""
    return any_of(F.col(name).isNull() for name in GEOGRAPHY_COLUMNS)


def standardize_county(core: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``county`` from an exact alias match on ``state``, and the lookup's ``outcome``."""
    state_filled = core.fillna({"state": UNKNOWN_STATE})
    county = F.col("_alias.county")
    outcome = (
        F.when(county.isNotNull(), "mapped")
        .when(F.col("_alias").isNotNull(), "vague")
        .otherwise("unlisted")
    )
    joined = _with_alias(state_filled, F.col("state"), aliases)
    return joined.withColumns({"county": county, "outcome": outcome}).drop("_alias")


def count_geocoding_backlog(standardized: DataFrame) -> DataFrame:
    """Count the rows that need geocoding, by missing field."""
    return standardized.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("county")).alias("missing_county"),
        F.count_if(F.isnull("city")).alias("missing_city"),
        F.count_if(F.isnull("postal_code")).alias("missing_postcode"),
        F.count_if(is_incomplete()).alias("missing_any"),
    )


def reverse_geocode(standardized: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return the nearest gazetteer address for each incomplete row, without standardising it."""
    geocoded = geocoder.locate(standardized.filter(is_incomplete()), "row_no")
    return geocoded.select("row_no", "station_id", "place_id", "distance_km", "place.*")


def fill_geography(
    core: DataFrame, aliases: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Standardise the county, then fill the remaining nulls from the nearest address.

    ``county_source`` records where the county came from. Unresolved rows are retained.
    """
    standardized = standardize_county(core, aliases).drop("state", "outcome")
    geocoded = _with_geocoded_county(
        geocoder.locate(standardized, "row_no", is_incomplete()), aliases
    )
    source = F.when(F.isnotnull("county"), "alias").when(
        F.isnotnull("map_county"), "geocoded"
    )
    filled = geocoded.withColumns(
        {
            "county": F.coalesce("county", "map_county"),
            "city": F.coalesce("city", "place.city"),
            "postal_code": F.coalesce("postal_code", "place.postal_code"),
            "county_source": source,
        }
    )
    return filled.select(*standardized.columns, "county_source")


def drop_unresolved(filled: DataFrame) -> DataFrame:
    """Drop the rows that have no county even after geocoding."""
    return filled.filter(F.isnotnull("county"))


def suggest_aliases(
    core: DataFrame,
    aliases: DataFrame,
    geocoder: Geocoder,
    counties: DataFrame,
    min_votes: int = 3,
    min_percent: float = 90,
) -> DataFrame:
    """Return the most frequent geocoded county for each ``state`` missing from the alias table.

    ``is_proposed`` is true if it is a standard county and meets ``min_votes`` and ``min_percent``.
    """
    joined = _with_alias(core.dropna(subset="state"), F.col("state"), aliases)
    unmatched = joined.filter(F.isnull("_alias")).drop("_alias")
    geocoded = fill_geography(
        unmatched.withColumn("spelling", F.col("state")), aliases, geocoder
    )
    top_candidate = F.min(F.struct((-F.col("votes")).alias("minus_votes"), "county"))
    votes = F.col("leading_votes")
    threshold = F.col("vote_count") * Decimal(str(min_percent))
    meets_thresholds = (votes >= min_votes) & (votes * 100 >= threshold)
    standard_counties = counties.select(F.col("county").alias("standard"))
    return (
        geocoded.groupBy(F.col("spelling").alias("state"), "county")
        .agg(F.count("*").alias("rows"), F.count("county").alias("votes"))
        .groupBy("state")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("votes").alias("vote_count"),
            top_candidate["county"].alias("leading_county"),
            F.max("votes").alias("leading_votes"),
        )
        .join(standard_counties, F.col("leading_county") == F.col("standard"), "left")
        .withColumn("is_proposed", F.isnotnull("standard") & meets_thresholds)
        .drop("standard")
    )


def misplaced_stations(
    stations: DataFrame, aliases: DataFrame, geocoder: Geocoder, max_km: float = 50.0
) -> DataFrame:
    """Return stations whose position is invalid, far from any known place, or in another county."""
    positions = stations.select("station_id", "county", "latitude", "longitude")
    geocoded = geocoder.locate(positions, "station_id", max_km=max_km).withColumn(
        "place", F.when(F.col("distance_km") <= ADDRESS_RADIUS_KM, F.col("place"))
    )
    problem = (
        F.when(
            ~is_valid_position(F.col("latitude"), F.col("longitude")),
            "invalid_position",
        )
        .when(F.isnull("place_id"), "no_place_nearby")
        .when(F.col("county") != F.col("map_county"), "county_mismatch")
    )
    return (
        _with_geocoded_county(geocoded, aliases)
        .select("station_id", problem.alias("problem"), "county", "map_county")
        .filter(F.isnotnull("problem"))
    )


def _with_geocoded_county(geocoded: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the place's county as ``map_county``, standardised if it has an alias, else unchanged."""
    raw_county = F.col("place.county")
    map_county = F.when(F.col("_alias").isNotNull(), F.col("_alias.county")).otherwise(
        raw_county
    )
    joined = _with_alias(geocoded, raw_county, aliases)
    return joined.withColumn("map_county", map_county).drop("_alias")


def _with_alias(df: DataFrame, join_key: Column, aliases: DataFrame) -> DataFrame:
    """Left join the alias row for ``join_key`` as ``_alias``, null if there is no match."""
    lookup = aliases.select("alias_name", F.struct("county").alias("_alias"))
    return df.join(lookup, join_key == F.col("alias_name"), "left").drop("alias_name")
