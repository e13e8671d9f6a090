"""Connector aggregations by type and power, and reconciliation against the station table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import (
    histogram_quantile,
    percent,
    ratio,
    round_half_even,
    sum_or_zero,
)
from chargelens.functions.categories import POWER_BANDS, power_band_label, power_band_no
from chargelens.functions.coercion import nan_to_null
from chargelens.operators.sequences import with_running_total
from chargelens.operators.shares import grand_total

MIX_DIMENSIONS = {
    "type": "connection_type_title",
    "level": "level_title",
    "current": "current_type_title",
}


def connection_overview(connectors: DataFrame) -> DataFrame:
    """Return one row of totals, rates and quantities. A null status counts as non-operational."""
    row_count = F.count("*")
    station_count = F.count_distinct("station_id")
    operational = F.count_if("is_operational")
    fast_charge = F.count_if("is_fast_charge_capable")
    return connectors.agg(
        row_count.alias("connection_count"),
        station_count.alias("station_count"),
        ratio(row_count, station_count).alias("connections_per_station"),
        operational.alias("operational_count"),
        (row_count - operational).alias("non_operational_count"),
        percent(operational, row_count).alias("operational_pct"),
        percent(row_count - operational, row_count).alias("non_operational_pct"),
        fast_charge.alias("fast_charge_count"),
        percent(fast_charge, F.count("is_fast_charge_capable")).alias(
            "fast_charge_pct"
        ),
        F.avg("quantity").alias("mean_quantity"),
        F.max("quantity").alias("max_quantity"),
        sum_or_zero("quantity").alias("total_quantity"),
    )


def connection_mix(connectors: DataFrame, top_types: int = 10) -> DataFrame:
    """Rank connector shares by type, level and current. Null titles count only in the total."""
    titles = [
        F.col(column).alias(dimension) for dimension, column in MIX_DIMENSIONS.items()
    ]
    count = F.col("connection_count")
    counts = (
        connectors.unpivot([], titles, "dimension", "title")
        .groupBy("dimension", "title")
        .agg(F.count("*").alias("connection_count"))
        .withColumn("rarity", -count)
    )
    has_title = F.isnotnull("title")
    ranked = with_running_total(
        counts, ["dimension"], ["rarity", "title"], has_title.cast("int")
    )
    total_count = grand_total(ranked, "connection_count") / len(MIX_DIMENSIONS)
    return (
        ranked.filter(has_title)
        .select(
            "dimension",
            "title",
            count,
            percent(count, total_count).alias("share_pct"),
            (F.col("total_before") + 1).cast("int").alias("title_rank"),
        )
        .filter((F.col("dimension") != "type") | (F.col("title_rank") <= top_types))
    )


def power_stats(connectors: DataFrame) -> DataFrame:
    """Return one row with the count, mean, stddev, range and exact quartiles of connector power."""
    non_null = connectors.select(_power().alias("power")).filter(F.isnotnull("power"))
    power, count = F.col("power"), F.col("count")
    frequencies = with_running_total(
        non_null.groupBy(power).count(), [], ["power"], count
    )
    mean = ratio(F.sum(power * count), F.sum(count))
    variance = ratio(F.sum(count * (power - F.col("mean")) ** 2), F.sum(count) - 1)

    def quantile(probability: float) -> Column:
        return histogram_quantile(
            power, F.col("total_before"), F.col("key_total"), probability
        )

    return frequencies.withColumn("mean", frequencies.agg(mean).scalar()).agg(
        sum_or_zero(count).alias("value_count"),
        mean.alias("mean_kw"),
        F.sqrt(variance).alias("stddev_kw"),
        F.min(power).alias("min_kw"),
        quantile(0.25).alias("p25_kw"),
        quantile(0.5).alias("median_kw"),
        quantile(0.75).alias("p75_kw"),
        F.max(power).alias("max_kw"),
    )


def connector_type_summary(connectors: DataFrame) -> DataFrame:
    """Aggregate counts, quantities and power by non-null connector type and level."""
    return (
        connectors.filter(
            F.isnotnull("connection_type_title") & F.isnotnull("level_title")
        )
        .groupBy("connection_type_title", "level_title")
        .agg(
            F.count("connection_id").alias("connection_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            round_half_even(F.avg(_power()), 2).alias("mean_power_kw"),
            round_half_even(F.max(_power()), 2).alias("max_power_kw"),
            round_half_even(F.min(_power()), 2).alias("min_power_kw"),
            F.count_if("is_operational").alias("operational_count"),
        )
    )


def station_connector_summary(connectors: DataFrame) -> DataFrame:
    """Return one row per station, with its connector types in order of first occurrence.

    Aggregating by type first deduplicates the titles in each station's list.
    """
    per_type = connectors.groupBy(
        "station_id", F.col("connection_type_title").alias("title")
    ).agg(
        F.min("pos").alias("pos"),
        F.count("connection_id").alias("connections"),
        F.sum("quantity").alias("quantity"),
        F.max(_power()).alias("power"),
        F.bool_and("is_operational").alias("working"),
    )
    ordered_titles = F.sort_array(F.collect_list(F.struct("pos", "title")))["title"]
    return per_type.groupBy("station_id").agg(
        F.sum("connections").alias("connection_count"),
        sum_or_zero("quantity").alias("total_quantity"),
        F.max("power").alias("max_power_kw"),
        F.array_join(ordered_titles, ", ").alias("connection_types"),
        F.coalesce(F.bool_and("working"), F.lit(True)).alias("all_operational"),
    )


def power_band_summary(connectors: DataFrame) -> DataFrame:
    """Aggregate counts, quantities and power by power band, including empty bands."""
    metric_columns = ["connection_id", "quantity", "power_kw", "is_fast_charge_capable"]
    banded = connectors.select(
        power_band_no(F.col("power_kw")).alias("band_no"), *metric_columns
    )
    # One all-null row per band keeps empty bands in the result without affecting the aggregates.
    placeholders = connectors.sparkSession.range(
        1, len(POWER_BANDS) + 1, numPartitions=1
    ).select(F.col("id").cast("int").alias("band_no"))
    return (
        banded.filter(F.isnotnull("band_no"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("band_no")
        .agg(
            power_band_label(F.col("band_no")).alias("power_category"),
            F.count("connection_id").alias("connection_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            round_half_even(F.avg("power_kw"), 2).alias("mean_power_kw"),
            round_half_even(F.max("power_kw"), 2).alias("max_power_kw"),
            F.count_if("is_fast_charge_capable").alias("fast_charge_count"),
        )
    )


def reconcile_connectors(stations: DataFrame, connectors: DataFrame) -> DataFrame:
    """Return one row per station and reconciliation issue, ignoring duplicate connector rows."""
    connector_stats = (
        connectors.distinct()
        .groupBy("station_id")
        .agg(
            F.count("*").alias("connector_count"),
            F.count_distinct("pos").alias("positions"),
            F.sum("quantity").alias("total_quantity"),
            F.bool_or("is_operational").alias("any_working"),
            F.bool_and("is_operational").alias("all_working"),
        )
    )
    known_stations = stations.select(
        "station_id",
        "num_charging_points",
        "is_operational",
        F.lit(True).alias("is_listed"),
    )
    status = F.col("is_operational")
    checks = {
        "unknown_station": F.isnull("is_listed"),
        "no_connectors": F.isnull("connector_count"),
        "conflicting_rows": F.col("connector_count") > F.col("positions"),
        "points_mismatch": F.col("num_charging_points") != F.col("total_quantity"),
        "status_mismatch": (status != F.col("any_working"))
        & (status != F.col("all_working")),
    }
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    return (
        known_stations.join(connector_stats, "station_id", "full")
        .select(
            "station_id",
            F.explode(issues).alias("issue"),
            F.zeroifnull("connector_count").alias("connector_count"),
            "total_quantity",
            "num_charging_points",
        )
        .filter(F.isnotnull("issue"))
    )


def _power() -> Column:
    return nan_to_null(F.col("power_kw"))
