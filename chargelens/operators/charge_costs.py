"""Cost of a standard charge, used to compare per-kWh, per-minute and free tariffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import histogram_quantile
from chargelens.functions.categories import power_band_no
from chargelens.operators.joins import count_and_broadcast_if_small
from chargelens.operators.sequences import with_running_total
from chargelens.schemas import PRICE_COLUMNS
from chargelens.sources.scratch import materialize

STANDARD_KWH = 30.0


def standard_charge_cost(
    stations: DataFrame, connectors: DataFrame, energy_kwh: float = STANDARD_KWH
) -> DataFrame:
    """Compute the cost at the fastest usable connector per operational station and current type.

    The cost is null if the tariff does not cover that current type. Each row also includes the
    exact median cost for its county and current type.
    """
    costs = materialize(
        _compute_costs(stations, _max_usable_power(connectors), energy_kwh),
        "charge-costs",
    )
    market_keys = ["county", "current_kind"]
    cost = F.col("cost_huf")
    frequencies = costs.filter(cost.isNotNull()).groupBy(*market_keys, cost).count()
    median = histogram_quantile(cost, F.col("total_before"), F.col("key_total"), 0.5)
    medians = (
        with_running_total(frequencies, market_keys, ["cost_huf"], F.col("count"))
        .groupBy(F.struct(*market_keys).alias("market"))
        .agg(median.alias("county_median_huf"))
    )
    join_condition = F.struct(*market_keys) == F.col("market")
    return costs.join(
        count_and_broadcast_if_small(medians), join_condition, "left"
    ).drop("market")


def _max_usable_power(connectors: DataFrame) -> DataFrame:
    current_type = F.substring("current_type_title", 1, 2)
    has_power = F.isnotnull(power_band_no(F.col("power_kw")))
    is_usable = has_power & ~F.col("is_operational").eqNullSafe(False)
    return (
        connectors.filter(is_usable & current_type.isin("AC", "DC"))
        .groupBy("station_id", current_type.alias("current_kind"))
        .agg(F.max("power_kw").alias("power_kw"))
    )


def _compute_costs(
    stations: DataFrame, max_power: DataFrame, energy_kwh: float
) -> DataFrame:
    ac, dc, per_minute = (F.col(name).cast("double") for name in PRICE_COLUMNS.values())
    per_kwh = F.when(F.col("current_kind") == "AC", ac).otherwise(dc)
    minutes = 60 * energy_kwh / F.col("power_kw")
    cost = (
        F.when(
            per_kwh.isNotNull(),
            energy_kwh * per_kwh + F.zeroifnull(minutes * per_minute),
        )
        .when(ac.isNotNull() | dc.isNotNull(), None)
        .when(per_minute.isNotNull(), minutes * per_minute)
        .when(F.col("is_free"), 0.0)
    )
    return (
        stations.filter("is_operational")
        .join(max_power, "station_id")
        .select(
            "station_id",
            "current_kind",
            "county",
            "power_kw",
            minutes.alias("charge_minutes"),
            cost.alias("cost_huf"),
        )
    )
