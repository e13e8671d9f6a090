"""Detect outages from the poll feed and recompute them when late deliveries arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens.operators.history import outages, status_polls
from chargelens.operators.joins import (
    broadcast_keys_if_small,
    count_and_broadcast_if_small,
)
from chargelens.session import run_concurrently
from chargelens.sources.keyed_tables import KeyedTable
from chargelens.sources.scratch import checkpoint, checkpoint_with_metrics
from chargelens.sources.store import Snapshot, Store, Transaction
from chargelens.streaming.counting import append_by_day, fetch_date
from chargelens.streaming.runner import start_stream

OUTAGES = "outages"

_POLLS_LOG = "status_polls"
_OUTAGE_KEY = ["station_id", "first_delivery_id"]

# Partition by end date, since a poll cannot affect outages that ended before it.
_OUTAGES_TABLE = KeyedTable(
    OUTAGES, _OUTAGE_KEY, {"ended_on": "coalesce(string(date(ended_at)), 'open')"}
)


def track_outages(
    feed_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of all open and closed outages.

    Each batch replays only stations with a new or affected outage, starting from each station's
    earliest new poll. With in-order deliveries, only their polls from that batch are replayed.
    """
    return start_stream(
        status_polls(feed_df), store, OUTAGES, _apply_polls, trigger_interval
    )


def _apply_polls(batch: DataFrame, transaction: Transaction) -> None:
    incoming_df, metrics = checkpoint_with_metrics(
        batch, first_day=_min_partition_day()
    )
    polls_df = _filter_polls_to_replay(transaction, incoming_df, metrics["first_day"])
    if _POLLS_LOG in transaction:
        affected_df, poll_history_df = _read_overlapping_history(transaction, polls_df)
        # Checkpoint first so that no task holds both the joins and a shuffle buffer in memory.
        recomputed_df = checkpoint(
            _recompute_outages(affected_df, poll_history_df, polls_df)
        )
        _OUTAGES_TABLE.upsert(
            transaction, _repartition_by_day(recomputed_df), outdated=affected_df
        )
    else:
        _OUTAGES_TABLE.replace(transaction, _repartition_by_day(outages(polls_df)))
    append_by_day(transaction, _POLLS_LOG, incoming_df.select("*", fetch_date()))


def _filter_polls_to_replay(
    snapshot: Snapshot, polls_df: DataFrame, first_day: str
) -> DataFrame:
    """Return polls for stations that are down in this batch or have an overlapping stored outage.

    All other stations stayed operational, so their polls cannot start or change an outage.
    """
    # Map null IDs to 0 so that they match each other; also matching station 0 is harmless.
    join_key = F.zeroifnull("station_id")
    stations_df = polls_df.filter(~F.col("is_operational")).select(
        join_key.alias("troubled")
    )
    if OUTAGES in snapshot:
        stations_df = stations_df.union(
            _read_partitions_since(snapshot, OUTAGES, first_day).select(join_key)
        )
    keys_df = count_and_broadcast_if_small(stations_df.distinct())
    return checkpoint(polls_df.join(keys_df, join_key == F.col("troubled"), "semi"))


def _min_partition_day() -> Column:
    """Return an aggregate for the earliest affected partition. ``open`` sorts after all dates."""
    return F.coalesce(F.min(fetch_date()).cast("string"), F.lit("open"))


def _read_partitions_since(snapshot: Snapshot, name: str, first_day: str) -> DataFrame:
    return snapshot.read(
        name, [day for day in snapshot.partitions(name) if day >= first_day]
    )


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance outages by output partition to avoid writing a small file per task and day."""
    partition_cols = {
        name: F.expr(sql) for name, sql in _OUTAGES_TABLE.partition_by.items()
    }
    return (
        df.withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
        .drop(*partition_cols)
    )


def _read_overlapping_history(
    snapshot: Snapshot, polls_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read outages active and polls fetched at or after each station's earliest new poll."""
    earliest_df, metrics = checkpoint_with_metrics(
        polls_df.groupBy("station_id").agg(F.min("fetched_at").alias("fetched_at")),
        first_day=_min_partition_day(),
    )
    outages_df, logged_df = (
        _read_partitions_since(snapshot, name, metrics["first_day"])
        for name in (OUTAGES, _POLLS_LOG)
    )
    replay_starts_df = broadcast_keys_if_small(
        earliest_df.toDF("station_id", "since"), metrics["rows"]
    )
    since = F.col("since")
    affected_df = outages_df.join(replay_starts_df, "station_id").filter(
        F.coalesce("ended_at", since) >= since
    )
    poll_history_df = (
        logged_df.join(replay_starts_df, "station_id")
        .filter(F.col("fetched_at") >= since)
        .select(polls_df.columns)
        .distinct()
    )
    writes = (partial(checkpoint, df) for df in (affected_df, poll_history_df))
    return tuple(run_concurrently(polls_df.sparkSession, writes))


def _recompute_outages(
    affected_df: DataFrame, poll_history_df: DataFrame, polls_df: DataFrame
) -> DataFrame:
    """Recompute the affected outages from the overlapping poll history and the new polls.

    For an outage that began before the replay window, its first poll represents the entire earlier
    period. The down polls skipped this way are added back to ``down_polls`` afterwards.
    """
    started_before_replay = F.col("started_at") < F.col("since")
    first_polls_df = affected_df.filter(started_before_replay).select(
        "station_id",
        F.col("started_at").alias("fetched_at"),
        F.col("first_delivery_id").alias("delivery_id"),
        F.lit(False).alias("is_operational"),
    )
    replayed_df = poll_history_df.unionByName(first_polls_df)
    previous_counts_df = affected_df.select(
        "station_id",
        F.when(started_before_replay, F.col("first_delivery_id")).alias(
            "first_delivery_id"
        ),
        F.col("down_polls").alias("polls"),
    )
    decrements_df = replayed_df.filter(~F.col("is_operational")).select(
        "station_id", F.lit(-1).alias("polls")
    )
    skipped_counts_df = (
        previous_counts_df.unionByName(decrements_df, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            F.max("first_delivery_id").alias("first_delivery_id"),
            F.sum("polls").alias("skipped"),
        )
    )
    return (
        outages(polls_df.unionByName(replayed_df))
        .join(skipped_counts_df, _OUTAGE_KEY, "left")
        .withColumn("down_polls", F.col("down_polls") + F.zeroifnull("skipped"))
        .drop("skipped")
    )
