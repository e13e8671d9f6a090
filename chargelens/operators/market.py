"""Station counts and market share by operator, location and creation date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import percent, ratio, rounded_ratio
from chargelens.operators.shares import grand_total


def count_stations(stations: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``station_count`` per group. Null keys form their own group."""
    return stations.groupBy(*keys).agg(F.count("*").alias("station_count"))


def status_counts(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count stations by operational status, with the label and share for the status chart."""
    status = F.col("is_operational")
    count = F.col("station_count")
    return count_stations(stations, *by, status).select(
        *by,
        status,
        F.when(status, "Operational")
        .when(~status, "Non-Operational")
        .alias("status_label"),
        count,
        percent(count, F.sum(count).over(Window.partitionBy(*by))).alias("share_pct"),
    )


def top_cities(stations: DataFrame, limit: int = 5) -> DataFrame:
    """Return the cities with the most stations, breaking ties by name with nulls last."""
    counts = stations.groupBy("city").agg(F.count("*").alias("no_of_charging_stations"))
    order = [F.desc("no_of_charging_stations"), F.asc_nulls_last("city")]
    top = counts.orderBy(order).limit(limit)
    return top.withColumn("city_rank", F.row_number().over(Window.orderBy(order)))


def operator_share(stations: DataFrame) -> DataFrame:
    """Return each operator's share of all stations. Null operators count only in the total."""
    counts = count_stations(stations, "operator")
    share = rounded_ratio(
        F.col("station_count") * 100, stations.agg(F.count("*")).scalar(), 2
    )
    return (
        counts.filter(F.isnotnull("operator"))
        .withColumn("percentage_of_total_stations", share)
        .orderBy(F.desc("station_count"), "operator")
    )


def growth_timeline(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count stations by creation month. Stations without a creation date have a null month."""
    month = F.trunc("creation_date", "month").alias("month")
    return stations.groupBy(*by, month).agg(F.count("*").alias("stations_added"))


def monthly_additions(stations: DataFrame) -> DataFrame:
    """Return the growth timeline for stations with a creation date, ordered by month."""
    return growth_timeline(stations.filter(F.isnotnull("creation_date"))).orderBy(
        "month"
    )


def points_distribution(stations: DataFrame) -> DataFrame:
    """Count stations by number of charging points, excluding nulls."""
    non_null = stations.filter(F.isnotnull("num_charging_points"))
    return count_stations(non_null, "num_charging_points").orderBy(
        "num_charging_points"
    )


def county_density(stations: DataFrame) -> DataFrame:
    """Count stations per county. ``stations_per_1000_km2`` is a per-mille share and ignores area.

    See ``planning.underserved_counties`` for the true density.
    """
    counts = count_stations(stations, "county")
    total = grand_total(counts, "station_count")
    per_mille = rounded_ratio(F.col("station_count") * 1000, total, 0)
    return counts.withColumn("stations_per_1000_km2", per_mille.cast("long")).orderBy(
        F.desc("station_count"), F.asc_nulls_last("county")
    )


def data_issues(stations: DataFrame) -> DataFrame:
    """Return stations with missing or inconsistent data, each with the first issue that applies."""
    verified_before_creation = F.col("last_verified_date") < F.col("creation_date")
    issue = (
        F.when(~F.col("is_free") & F.isnull("ac_price_huf_kwh"), "Missing price")
        .when(F.isnull("is_operational"), "Missing operational status")
        .when(F.isnull("num_charging_points"), "Missing charging points count")
        .when(verified_before_creation, "Verification before creation")
    )
    return stations.select(
        "station_id", "city", "operator", issue.alias("data_issue")
    ).filter(F.isnotnull("data_issue"))


def county_market_share(stations: DataFrame) -> DataFrame:
    """Return each county's leading operator and Herfindahl-Hirschman concentration index."""
    active = stations.filter("is_operational").filter(
        F.isnotnull("county") & F.isnotnull("operator")
    )
    operator_counts = active.groupBy("county", "operator").agg(
        F.count("*").alias("size")
    )
    totals = operator_counts.groupBy("county").agg(
        F.sum("size").alias("station_count"),
        F.count("*").alias("operator_count"),
        F.sum(F.pow("size", 2)).alias("squares"),
    )
    rank_window = Window.partitionBy("county").orderBy(F.desc("size"), "operator")
    top_operators = (
        operator_counts.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= 3)
        .groupBy("county")
        .agg(
            F.min_by("operator", "rank").alias("leading_operator"),
            F.max("size").alias("leader"),
            F.sum("size").alias("top_three"),
        )
    )
    total = F.col("station_count")
    return totals.join(top_operators, "county").select(
        "county",
        total,
        "operator_count",
        "leading_operator",
        percent(F.col("leader"), total).alias("leader_share_pct"),
        percent(F.col("top_three"), total).alias("top_three_share_pct"),
        ratio(F.col("squares") * 100**2, F.pow(total, 2)).alias("concentration_index"),
    )
