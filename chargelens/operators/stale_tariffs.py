"""Detect stale prices and usage terms by reconciling the station table with the poll feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.operators.cleaning import parse_tariffs
from chargelens.operators.history import POLL_ORDER, STATION_KEY
from chargelens.operators.sequences import with_previous
from chargelens.schemas import PRICE_COLUMNS
from chargelens.sources.scratch import materialize

FLAG_COLUMNS = (
    "is_free",
    "is_paid_unspecified",
    "is_inaccessible",
    "is_pay_at_location",
    "is_membership_required",
)
AUDITED_COLUMNS = [*PRICE_COLUMNS.values(), *FLAG_COLUMNS]


def find_stale_tariffs(stations: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per station and column whose stored value differs from the latest poll.

    ``stale_since`` records when the value went stale. The feed is first aggregated to the last time
    each value of a station was superseded, so the joins do not fan out with the number of polls.
    """
    parsed = parse_tariffs(
        feed.select(*STATION_KEY, *POLL_ORDER, "usage_cost", "usage_type.*")
    )
    polls = materialize(
        parsed.select(
            *STATION_KEY, *POLL_ORDER, _encode_audited_values().alias("polled")
        ),
        "tariffs",
    )
    latest_polls = polls.groupBy("station_id").agg(
        F.max(F.struct(*POLL_ORDER, "polled")).alias("last"),
        F.min("fetched_at").alias("first_poll"),
    )
    mismatches = (
        stations.select("station_id", _encode_audited_values().alias("stored"))
        .join(latest_polls, "station_id")
        .select("*", F.posexplode("stored").alias("column_no", "stored_value"))
        .withColumn("polled_value", F.get("last.polled", "column_no"))
        .filter(~F.col("stored_value").eqNullSafe(F.col("polled_value")))
        .withColumn("value", F.array("stored_value"))
    )
    superseded_values = (
        with_previous(polls, STATION_KEY, POLL_ORDER, ["polled"])
        .select("*", F.posexplode("previous.polled").alias("column_no", "before"))
        .filter(~F.col("before").eqNullSafe(F.get("polled", "column_no")))
        .groupBy("station_id", "column_no", F.array("before").alias("value"))
        .agg(F.max("fetched_at").alias("ended_at"))
    )
    return mismatches.join(
        superseded_values, ["station_id", "column_no", "value"], "left"
    ).select(
        "station_id",
        F.get(F.lit(AUDITED_COLUMNS), "column_no").alias("column_name"),
        "stored_value",
        "polled_value",
        "last.delivery_id",
        F.coalesce("ended_at", "first_poll").alias("stale_since"),
    )


def _encode_audited_values() -> Column:
    """Encode the audited columns as doubles: prices to two decimals, flags as 1 if true, else 0."""
    prices = (F.round(name, 2) for name in PRICE_COLUMNS.values())
    flags = (F.col(name).eqNullSafe(True) for name in FLAG_COLUMNS)
    return F.array(*(value.cast("double") for value in (*prices, *flags)))
