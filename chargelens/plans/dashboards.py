"""Dashboard datasets computed over all stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import dashboards
from chargelens.sources.tables import read_table


def classify_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station by payment method, accessibility, availability and price category.

    These are the fields that the dashboards group and filter by.
    """
    return dashboards.classify_stations(read_table(spark, data_dir, "stations"))


def capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and charging points added per year and fit a linear trend to each.

    The slopes indicate whether expansion is speeding up or slowing down.
    """
    return dashboards.capacity_trend(read_table(spark, data_dir, "stations"))


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count and mean number of charging points by operator and status."""
    return dashboards.operator_scorecard(read_table(spark, data_dir, "stations"))


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stations added per month and the running total.

    Undated stations are counted before the first month, so the final total includes all stations.
    """
    return dashboards.cumulative_growth(read_table(spark, data_dir, "stations"))


def postal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count, centroid and county for each postcode and city.

    Each row is one marker on the coverage map.
    """
    return dashboards.postal_coverage(read_table(spark, data_dir, "stations"))


def accessibility_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station count, mean accessibility score and membership share, overall and per county.

    A station scores 5 if free, 4 if open to non-members, 3 if it takes payment on site, else 2.
    """
    return dashboards.accessibility_kpis(read_table(spark, data_dir, "stations"))


def payment_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each operator's stations by payment method."""
    return dashboards.payment_by_operator(read_table(spark, data_dir, "stations"))


def availability_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count and centroid for each availability class.

    The class is derived from the access comments: always open, time restricted or unknown.
    """
    return dashboards.availability_centroids(read_table(spark, data_dir, "stations"))


def accessibility_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station accessibility, opening hours and prices by county and creation year.

    Each row also includes the previous year's score and the county's cumulative average score.
    """
    return dashboards.accessibility_over_time(read_table(spark, data_dir, "stations"))


def membership_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each operator's stations that require a membership."""
    return dashboards.membership_share(
        read_table(spark, data_dir, "stations"), by=["operator"]
    )
