"""Historical trends computed over the full poll feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import daily_network, history, stale_tariffs
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, spread


def station_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each station's version history (SCD Type 2), preserving changes that a merge overwrites.

    A new version starts whenever the operator, status, size or tariff differs from the previous poll.
    """
    versions_df = history.station_history(read_table(spark, data_dir, "poi_feed"))
    with Store(spark, output_dir).transaction() as txn:
        txn.replace("station_history", versions_df)
    return txn.read("station_history")


def tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and magnitude of AC price changes by operator and month.

    A change is a price difference between two consecutive polls of a station that both have a price.
    """
    return history.tariff_changes(spread(read_table(spark, data_dir, "poi_feed")))


def operator_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted uptime of each operator's stations.

    Weighting by time avoids bias towards stations that are polled more often.
    """
    return history.operator_uptime(
        read_table(spark, data_dir, "poi_feed"), read_table(spark, data_dir, "stations")
    )


def connector_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted uptime of each plug type.

    ``station_down_hours`` is the time a connector was reported operational while its station was not.
    """
    return history.connector_uptime(read_table(spark, data_dir, "poi_feed"))


def audit_stale_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored prices and usage terms that differ from the poll feed, and when they became stale.

    Merges never update these columns, so they drift until the station is reloaded.
    """
    feed_df = spread(read_table(spark, data_dir, "poi_feed"))
    return stale_tariffs.find_stale_tariffs(
        read_table(spark, data_dir, "stations"), feed_df
    )


def backfill_daily_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill each operator's daily network size, market share and price level for a date range.

    Writes ``daily_network`` partitioned by day, leaves partitions outside the range unchanged, and
    returns the rows within the range.
    """
    feed_df = read_table(spark, data_dir, "poi_feed")
    table_name = "daily_network"
    polled_days = daily_network.get_polled_days(feed_df, first_day, last_day)
    metrics_df = daily_network.daily_network(feed_df, polled_days).hint(
        "rebalance", "snapshot_date"
    )
    with Store(spark, output_dir).transaction() as txn:
        if table_name in txn:
            existing_days = map(date.fromisoformat, txn.partitions(table_name))
            stale_days = {day for day in existing_days if first_day <= day <= last_day}
            txn.replace_partitions(
                table_name, metrics_df, stale_days.union(polled_days)
            )
        else:
            txn.replace(table_name, metrics_df, partition_by=["snapshot_date"])
    return txn.read(table_name, polled_days)
