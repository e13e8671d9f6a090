"""Station history from repeated registry polls: versions, price changes and downtime.

A station's deliveries are ordered by ``fetched_at``, then ``delivery_id``. Redeliveries are
deduplicated, and results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import percent, sum_or_zero
from chargelens.functions.operator_names import operator_name
from chargelens.operators.cleaning import parse_tariffs
from chargelens.operators.sequences import runs, with_previous
from chargelens.sources.scratch import checkpoint

STATION_KEY = ["station_id"]
POLL_ORDER = ["fetched_at", "delivery_id"]
TRACKED_COLUMNS = ["operator_title", "is_operational", "number_of_points", "usage_cost"]


def station_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station history, with a new version whenever a tracked value changes."""
    deliveries = feed.select(
        *STATION_KEY,
        *POLL_ORDER,
        F.col("operator_info.title").alias("operator_title"),
        "status_type.is_operational",
        "number_of_points",
        "usage_cost",
    )
    return runs(deliveries, STATION_KEY, POLL_ORDER, TRACKED_COLUMNS).select(
        "station_id",
        F.col("run_no").cast("int").alias("version_no"),
        F.col("fetched_at").alias("valid_from"),
        F.col("next_run.fetched_at").alias("valid_to"),
        *TRACKED_COLUMNS,
        F.col("run_length").alias("delivery_count"),
    )


def tariff_changes(feed: DataFrame) -> DataFrame:
    """Aggregate the count and magnitude of AC price changes by month and operator."""
    parsed = parse_tariffs(feed).select(
        *STATION_KEY,
        *POLL_ORDER,
        F.col("operator_info.title").alias("title"),
        F.col("ac_price_huf_kwh").alias("price"),
    )
    prices = checkpoint(parsed).filter(F.isnotnull("price"))
    change = F.col("price") - F.col("previous.price")
    return (
        with_previous(prices, STATION_KEY, POLL_ORDER, ["price"])
        .filter(F.col("price") != F.col("previous.price"))
        .groupBy(
            F.trunc(F.col("fetched_at").cast("date"), "month").alias("month"),
            operator_name(F.col("title")).alias("operator"),
        )
        .agg(
            F.count_if(change > 0).alias("rise_count"),
            F.count_if(change < 0).alias("cut_count"),
            F.count_distinct("station_id").alias("stations_changed"),
            F.avg(F.abs(change)).alias("mean_abs_change"),
        )
    )


def status_polls(feed: DataFrame) -> DataFrame:
    """Return the deliveries with a non-null operational status."""
    polls = feed.select(*STATION_KEY, *POLL_ORDER, "status_type.is_operational")
    return polls.filter(F.isnotnull("is_operational"))


def operator_uptime(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute time-weighted uptime per operator. Each status is valid until the next poll."""
    hours = _hours_since_previous()
    per_station = (
        with_previous(
            status_polls(feed),
            STATION_KEY,
            POLL_ORDER,
            ["fetched_at", "is_operational"],
        )
        .groupBy("station_id")
        .agg(
            sum_or_zero(hours).alias("observed"),
            sum_or_zero(F.when(~F.col("previous.is_operational"), hours)).alias("down"),
        )
    )
    observed_hours = F.sum("observed")
    down_hours = F.sum("down")
    return (
        per_station.join(
            stations.select("station_id", "operator"), "station_id", "left"
        )
        .groupBy("operator")
        .agg(
            F.count("*").alias("station_count"),
            observed_hours.alias("observed_hours"),
            down_hours.alias("down_hours"),
            percent(observed_hours - down_hours, observed_hours).alias("uptime_pct"),
        )
    )


def connector_uptime(feed: DataFrame) -> DataFrame:
    """Compute time-weighted uptime per connector type. Each snapshot is valid until the next."""

    def to_status_struct(connector: Column) -> Column:
        return F.struct(
            connector["connection_type"]["title"].alias("title"),
            connector["status_type"]["is_operational"].alias("works"),
        )

    snapshots = feed.filter(F.isnotnull("connections")).select(
        *STATION_KEY,
        *POLL_ORDER,
        F.transform("connections", to_status_struct).alias("plugs"),
        "status_type.is_operational",
    )
    # Elapsed time is attributed to the previous snapshot's connectors. The current snapshot's
    # connectors contribute only to the station count.
    hours = F.when(F.col("place") >= F.size("plugs"), _hours_since_previous())
    current_and_previous = F.concat("plugs", F.coalesce("previous.plugs", F.array()))
    is_operational = F.col("plug.works")
    conditions = {
        "up_hours": is_operational,
        "down_hours": ~is_operational,
        "unknown_hours": is_operational.isNull(),
        "station_down_hours": is_operational & ~F.col("previous.is_operational"),
    }
    observed_hours = F.col("up_hours") + F.col("down_hours") + F.col("unknown_hours")
    return (
        with_previous(
            snapshots,
            STATION_KEY,
            POLL_ORDER,
            ["fetched_at", "plugs", "is_operational"],
        )
        .select("*", F.posexplode(current_and_previous).alias("place", "plug"))
        .groupBy(F.col("plug.title").alias("connection_type_title"))
        .agg(
            F.count_distinct("station_id").alias("station_count"),
            *(
                sum_or_zero(F.when(cond, hours)).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .withColumn("operational_pct", percent(F.col("up_hours"), observed_hours))
    )


def outages(polls: DataFrame) -> DataFrame:
    """Return one row per run of consecutive non-operational ``status_polls``.

    ``ended_at`` is null while the outage is ongoing.
    """
    return (
        runs(polls, STATION_KEY, POLL_ORDER, ["is_operational"])
        .filter(~F.col("is_operational"))
        .select(
            "station_id",
            F.col("delivery_id").alias("first_delivery_id"),
            F.col("fetched_at").alias("started_at"),
            F.col("next_run.fetched_at").alias("ended_at"),
            F.col("run_length").alias("down_polls"),
        )
    )


def get_latest_state(feed: DataFrame) -> DataFrame:
    """Return each station's state from its latest delivery. Supports batch and streaming input."""
    power_values = F.filter(
        F.col("connections.power_kw"), lambda power: ~F.isnan(power)
    )
    state = F.struct(
        "delivery_id",
        "fetched_at",
        F.col("address_info.town").alias("city"),
        F.col("operator_info.title").alias("operator_title"),
        F.col("status_type.is_operational").alias("is_operational"),
        "usage_cost",
        "number_of_points",
        F.array_size("connections.power_kw").alias("connection_count"),
        F.array_max(power_values).alias("max_power_kw"),
    )
    return (
        feed.select(*STATION_KEY, *POLL_ORDER, state.alias("state"))
        .groupBy("station_id")
        .agg(F.max_by("state", F.struct(*POLL_ORDER)).alias("state"))
        .select("station_id", "state.*")
    )


def _hours_since_previous() -> Column:
    seconds = (F.col("fetched_at") - F.col("previous.fetched_at")).cast("decimal(18,6)")
    return seconds.cast("double") / 3600
