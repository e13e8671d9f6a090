"""Reports on prices and pricing strategies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import charge_costs, pricing
from chargelens.sources.tables import read_table

log = logging.getLogger(__name__)


def operator_avg_ac_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's average AC price per kWh, excluding free stations."""
    return pricing.operator_avg_ac_price(read_table(spark, data_dir, "stations"))


def pricing_model_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pricing models across major cities, towns and rural areas.

    Operational stations are classified as per-kWh, per-minute, hybrid, free or unknown. DC prices
    are ignored.
    """
    return pricing.pricing_model_mix(read_table(spark, data_dir, "stations"))


def operator_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the pricing of every operator with at least five operational stations.

    Reports the share of each pricing model and the mean and standard deviation of AC prices.
    """
    return pricing.operator_strategy(read_table(spark, data_dir, "stations"))


def city_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify price competition in each city by operator count and AC price spread.

    A city needs at least three operational stations with an AC price to be included.
    """
    return pricing.city_competition(read_table(spark, data_dir, "stations"))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and median of AC, DC and per-minute prices.

    Medians are exact and are reported only for per-kWh prices.
    """
    return pricing.price_stats(read_table(spark, data_dir, "stations"))


def priced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tariff text and parsed prices of ten stations for a manual spot check."""
    return pricing.sample_priced_stations(read_table(spark, data_dir, "stations"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among each operator's prices.

    Outliers lie more than 1.5 * IQR below Q1 or above Q3 and often indicate tariff parsing errors.
    """
    return pricing.price_outliers(read_table(spark, data_dir, "stations"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for budget, typical and premium prices in each county.

    Each estimate is an observed price whose rank is within 0.1% of the target rank.
    """
    return pricing.approx_price_quantiles(read_table(spark, data_dir, "stations"))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free, restricted, unspecified and priced stations, and log a sample of tariffs."""
    stations = read_table(spark, data_dir, "stations")
    for station in pricing.sample_priced_stations(stations).collect():
        log.info("Tariff sample: %s", station.asDict())
    return pricing.summarize_pricing(stations)


def price_by_power_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark operators' prices within each power band.

    Fast charging costs more, so overall averages would be biased toward slow-charger operators.
    """
    return pricing.price_by_power_band(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "connectors"),
    )


def standard_charge_cost(
    spark: SparkSession, data_dir: str, energy_kwh: float = charge_costs.STANDARD_KWH
) -> DataFrame:
    """Compute the cost of a standard charge at each operational station, with the county median.

    This makes tariffs comparable, since per-minute pricing costs less on a fast connector than on
    a slow one.
    """
    return charge_costs.standard_charge_cost(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "connectors"),
        energy_kwh,
    )
