"""Reports on connectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import equipment
from chargelens.sources.tables import read_table


def connection_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connector totals, operational and fast-charge rates, and quantity statistics."""
    return equipment.connection_overview(read_table(spark, data_dir, "connectors"))


def connection_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of connectors by plug type, charging level and current type.

    Only the top ten plug types are listed, but shares are relative to all connectors.
    """
    return equipment.connection_mix(read_table(spark, data_dir, "connectors"))


def power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of connector power, with exact quartiles."""
    return equipment.power_stats(read_table(spark, data_dir, "connectors"))


def connector_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate connector counts, quantities and power by plug type and charging level."""
    return equipment.connector_type_summary(read_table(spark, data_dir, "connectors"))


def station_connector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate connectors to one row per station, listing plug types in source order."""
    return equipment.station_connector_summary(
        read_table(spark, data_dir, "connectors")
    )


def power_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate connector counts, quantities and power into five charging-speed bands.

    Connectors whose power is missing, non-positive or above 1000 kW are excluded.
    """
    return equipment.power_band_summary(read_table(spark, data_dir, "connectors"))
