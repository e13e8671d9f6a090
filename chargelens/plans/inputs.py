"""Input readers and initial cleaning steps shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import geography
from chargelens.operators.cleaning import build_core_table
from chargelens.operators.geocoding import Geocoder
from chargelens.sources.county_names import read_county_aliases
from chargelens.sources.registry_files import RAW_TABLE, read_raw
from chargelens.sources.tables import read_table, spread


def read_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Build a geocoder from the gazetteer table in ``data_dir``."""
    return Geocoder(read_table(spark, data_dir, "gazetteer"))


def read_core_rows(
    spark: SparkSession, data_dir: str, source: str = RAW_TABLE
) -> DataFrame:
    """Read all raw rows and select the core columns."""
    return build_core_table(read_raw(spark, data_dir, source))


def read_standardized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw rows and derive the county from the state field where possible."""
    aliases = read_county_aliases(spark, data_dir)
    return geography.standardize_county(read_core_rows(spark, data_dir), aliases)


def read_geocoded_rows(
    spark: SparkSession, data_dir: str, source: str = RAW_TABLE
) -> DataFrame:
    """Read all raw rows and fill in missing geography; unresolved counties are null."""
    return geography.fill_geography(
        spread(read_core_rows(spark, data_dir, source)),
        read_county_aliases(spark, data_dir),
        read_geocoder(spark, data_dir),
    )
