"""Extract county, city and postcode from a sparse geocoder address (a struct or a map)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelens.functions.text import empty_to_null, strip

# Address fields in priority order, and the suffixes to strip from county names.
COUNTY_FIELDS = ("county", "state", "state_district", "iso3166_2_lvl6")
CITY_FIELDS = ("city", "town", "village", "municipality", "hamlet")
COUNTY_SUFFIXES = (" megye", " vármegye", " County", " Province")


def address_county(address: Column) -> Column:
    """Return the county name with suffixes stripped; each suffix is tried once, in order."""
    name = _first_non_empty(address, COUNTY_FIELDS)
    for suffix in COUNTY_SUFFIXES:
        name = strip(F.regexp_replace(name, rf"{suffix}\z", ""))
    return name


def address_city(address: Column) -> Column:
    """Return the settlement name, preferring the largest settlement type in the address."""
    return _first_non_empty(address, CITY_FIELDS)


def address_postcode(address: Column) -> Column:
    """Return the trimmed postcode."""
    return _first_non_empty(address, ("postcode",))


def _first_non_empty(address: Column, fields: Sequence[str]) -> Column:
    """Return the first non-empty field, trimmed, or null if that field is only whitespace."""
    return empty_to_null(
        strip(F.coalesce(*(empty_to_null(address[field]) for field in fields)))
    )
