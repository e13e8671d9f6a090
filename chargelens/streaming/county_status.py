"""Daily operational metrics per county from the poll feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens.functions.text import empty_to_null
from chargelens.operators.geography import standardize_county
from chargelens.sources.store import Store, Transaction
from chargelens.streaming.counting import add_counts, fetch_date, filter_new_facts
from chargelens.streaming.runner import start_stream

DAILY_STATUS = "daily_county_status"

_COUNTED_FACTS_LOG = "counted_facts"
_GROUP_KEYS = ["fetch_date", "county"]

# Each metric counts the distinct facts of the listed kinds.
_FACT_KINDS_BY_METRIC = {
    "delivery_count": ["up", "down", "unknown"],
    "up_count": ["up"],
    "down_count": ["down"],
    "unknown_count": ["unknown"],
    "station_count": ["station"],
    "stations_down": ["station_down"],
}


def track_county_status(
    feed_df: DataFrame,
    store: Store,
    aliases_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count distinct deliveries and stations per day and county."""
    metric_cols = {
        name: F.col("kind").isin(kinds).cast("long")
        for name, kinds in _FACT_KINDS_BY_METRIC.items()
    }

    def count_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        increments_df = filter_new_facts(
            transaction, _COUNTED_FACTS_LOG, batch_df
        ).withColumns(metric_cols)
        add_counts(
            transaction, DAILY_STATUS, increments_df.drop("kind", "id"), _GROUP_KEYS
        )

    return start_stream(
        _extract_facts(feed_df, aliases_df),
        store,
        DAILY_STATUS,
        count_batch,
        trigger_interval,
    )


def _extract_facts(feed_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Explode each delivery into status, station and (if applicable) station-down facts."""

    def build_fact(kind: Column, id_col: str) -> Column:
        return F.struct(kind.alias("kind"), F.col(id_col).alias("id"))

    is_operational = F.col("status_type.is_operational")
    facts = F.array(
        build_fact(
            F.when(is_operational, "up")
            .when(~is_operational, "down")
            .otherwise("unknown"),
            "delivery_id",
        ),
        build_fact(F.lit("station"), "station_id"),
        build_fact(F.when(~is_operational, "station_down"), "station_id"),
    )
    with_state_df = feed_df.withColumn(
        "state", empty_to_null(F.col("address_info.state_or_province"))
    )
    return (
        standardize_county(with_state_df, aliases_df)
        .select(fetch_date(), "county", F.inline(facts))
        .filter(F.isnotnull("kind"))
    )
