"""Reports on the size and ownership of the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import market
from chargelens.sources.tables import read_table


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by operational status, with labels and shares.

    Stations with an unknown status form a separate group, so the shares sum to 100%.
    """
    return market.status_counts(read_table(spark, data_dir, "stations"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five cities by station count.

    Names are matched exactly, and stations with a null city are ranked as one group.
    """
    return market.top_cities(read_table(spark, data_dir, "stations"))


def operator_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's station count and share of the network.

    The total includes stations without an operator, so the shares can sum to less than 100%.
    """
    return market.operator_share(read_table(spark, data_dir, "stations"))


def monthly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations added in each month.

    Stations without a creation date and months without additions are excluded.
    """
    return market.monthly_additions(read_table(spark, data_dir, "stations"))


def points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by their number of charging points."""
    return market.points_distribution(read_table(spark, data_dir, "stations"))


def county_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's station count and per-mille share of the network.

    The result is not normalized by county area; see ``underserved_counties`` for that.
    """
    return market.county_density(read_table(spark, data_dir, "stations"))


def county_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration and identify the leading operator in each county.

    Only operational stations are included. The Herfindahl-Hirschman index (HHI) reaches its
    maximum of 10,000 for a monopoly.
    """
    return market.county_market_share(read_table(spark, data_dir, "stations"))
