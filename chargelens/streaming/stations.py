"""Keep station tables up to date from the poll feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens.operators import loading
from chargelens.operators.cleaning import build_core_table, finalize_stations
from chargelens.operators.documents import flatten_deliveries
from chargelens.operators.geocoding import Geocoder
from chargelens.operators.geography import fill_geography
from chargelens.operators.history import POLL_ORDER, get_latest_state
from chargelens.operators.merging import resolve_merged_rows, with_stored_row
from chargelens.schemas import LONG, REQUIRED_COLUMNS, TIMESTAMP
from chargelens.session import run_concurrently
from chargelens.sources.keyed_tables import STATION_ID_PARTITIONING, KeyedTable
from chargelens.sources.scratch import checkpoint
from chargelens.sources.store import Store, Transaction
from chargelens.sources.tables import spread
from chargelens.streaming.runner import start_stream

LATEST_STATIONS = "latest_stations"
STATIONS = "stations"
REJECTED = "rejected_deliveries"

_LATEST = KeyedTable(LATEST_STATIONS, ["station_id"], STATION_ID_PARTITIONING)
_STATIONS = KeyedTable(STATIONS, ["station_id"], STATION_ID_PARTITIONING)


def track_latest_stations(
    feed: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest delivery per station. Late-arriving data never overwrites a newer row."""

    def upsert_batch(updates_df: DataFrame, transaction: Transaction) -> None:
        _LATEST.upsert(transaction, updates_df)

    return start_stream(
        get_latest_state(feed),
        store,
        LATEST_STATIONS,
        upsert_batch,
        trigger_interval,
        "update",
    )


def seed_stations(store: Store, stations: DataFrame) -> None:
    """Add the metadata columns that ``merge_deliveries`` maintains to the store's station table.

    If the table does not exist yet, it is initialized from ``stations``.
    """
    if STATIONS in store.snapshot():
        stations = store.read(STATIONS)
        if "last_delivery_id" in stations.columns:
            return
    metadata_columns = {
        "last_fetched_at": F.lit(None).cast(TIMESTAMP),
        "last_delivery_id": F.lit(None).cast(LONG),
        "came_from_feed": F.lit(False),
    }
    with store.transaction() as transaction:
        _STATIONS.replace(
            transaction, loading.as_loaded(stations).withColumns(metadata_columns)
        )


def merge_deliveries(
    feed: DataFrame,
    store: Store,
    aliases: DataFrame,
    geocoder: Geocoder,
    loaded_at: datetime,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean and validate deliveries, upserting each station's latest valid one into the seeded table."""

    def merge_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        cleaned_df = finalize_stations(
            fill_geography(spread(batch_df), aliases, geocoder)
        ).drop("row_no")
        checked_df = checkpoint(
            loading.check_lines(cleaned_df, required=(*REQUIRED_COLUMNS, "county"))
        )
        valid_df = loading.sound_rows(checked_df, loaded_at)
        updates_df = _get_station_updates(
            _STATIONS.lookup(transaction, valid_df), valid_df
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: _STATIONS.upsert(transaction, updates_df),
                lambda: transaction.append(
                    REJECTED, loading.rejected_lines(checked_df)
                ),
            ],
        )

    core_df = build_core_table(flatten_deliveries(feed), keep=POLL_ORDER).drop(
        "connections"
    )
    numbered_df = core_df.withColumn("row_no", F.col("delivery_id"))
    return start_stream(numbered_df, store, STATIONS, merge_batch, trigger_interval)


def _get_station_updates(stations: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return rows to upsert for stations with a delivery newer than the last one applied."""
    latest_df = (
        valid_df.groupBy("station_id")
        .agg(
            F.max_by(F.struct(*valid_df.columns), F.struct(*POLL_ORDER)).alias("winner")
        )
        .select("winner.*")
    )
    last_applied = F.struct(
        *(F.col(f"stored.last_{name}").alias(name) for name in POLL_ORDER)
    )
    # Fully overwrite stations that originated in the feed. Otherwise their prices would depend on
    # the order in which deliveries arrive.
    came_from_feed = F.col("stored.came_from_feed").eqNullSafe(True)
    joined_df = (
        with_stored_row(latest_df, stations)
        .filter(F.struct(*POLL_ORDER) > last_applied)
        .withColumn("stored", F.when(~came_from_feed, F.col("stored")))
    )
    metadata_columns = [
        F.col("fetched_at").alias("last_fetched_at"),
        F.col("delivery_id").alias("last_delivery_id"),
        F.isnull("stored").alias("came_from_feed"),
    ]
    return resolve_merged_rows(joined_df, metadata_columns)
