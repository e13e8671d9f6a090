"""Incremental streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chargelens.plans.inputs import read_geocoder
from chargelens.plans.loading import LOAD_TIME
from chargelens.schemas import (
    FEED_SCHEMA,
    UPDATE_COLUMNS,
    RESPONSES_SCHEMA,
    prune_schema,
)
from chargelens.sources.county_names import read_county_aliases
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, table_path
from chargelens.streaming import county_status, outages, responses, stations
from chargelens.streaming.runner import stream_table

BATCHES = 3

# Feed fields read by every poll feed job.
_POLL_FIELDS = ("delivery_id", "fetched_at", "station_id", "status_type")


def stream_landed_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest landed responses into the raw table and return the daily ingestion metrics.

    Publishes ``raw_stations``, ``bad_responses`` and ``daily_intake``.
    """
    store = Store(spark, output_dir)
    path = table_path(data_dir, "poi_responses")
    landed = stream_table(
        store, responses.RAW_STATIONS, path, RESPONSES_SCHEMA, "response_id", batches
    )
    responses.ingest_responses(landed, store).awaitTermination()
    return store.read(responses.DAILY_INTAKE)


def stream_latest_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the latest state of each polled station, handling late and duplicate deliveries.

    Publishes ``latest_stations``. All values in a row come from the station's latest poll.
    """
    store = Store(spark, output_dir)
    fields = (
        "address_info.town",
        "operator_info",
        "usage_cost",
        "number_of_points",
        "connections",
    )
    feed = _read_feed_stream(
        store, stations.LATEST_STATIONS, data_dir, batches, *fields
    )
    stations.track_latest_stations(feed, store).awaitTermination()
    return store.read(stations.LATEST_STATIONS)


def stream_upsert_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Clean polled documents and upsert them into a copy of the station table.

    Publishes ``stations``, and ``rejected_deliveries`` for polls that have no county or violate
    the table's schema or constraints.
    """
    store = Store(spark, output_dir)
    stations.seed_stations(store, read_table(spark, data_dir, "stations"))
    stations.merge_deliveries(
        _read_feed_stream(
            store, stations.STATIONS, data_dir, batches, *FEED_SCHEMA.names
        ),
        store,
        read_county_aliases(spark, data_dir),
        read_geocoder(spark, data_dir),
        loaded_at,
    ).awaitTermination()
    return store.read(stations.STATIONS).select(
        "station_id", *UPDATE_COLUMNS, "ac_price_huf_kwh", "last_delivery_id"
    )


def stream_daily_county_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily operational status counts per county from the poll feed.

    Publishes ``daily_county_status``. Late-arriving polls count toward their fetch date.
    """
    store = Store(spark, output_dir)
    state_field = "address_info.state_or_province"
    feed = _read_feed_stream(
        store, county_status.DAILY_STATUS, data_dir, batches, state_field
    )
    aliases = read_county_aliases(spark, data_dir)
    county_status.track_county_status(feed, store, aliases).awaitTermination()
    return store.read(county_status.DAILY_STATUS)


def stream_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Detect the start and end of each station outage.

    Publishes ``outages``. A late-arriving poll can split, extend or close an existing outage.
    """
    store = Store(spark, output_dir)
    feed = _read_feed_stream(store, outages.OUTAGES, data_dir, batches)
    outages.track_outages(feed, store).awaitTermination()
    return store.read(outages.OUTAGES)


def _read_feed_stream(
    store: Store, name: str, data_dir: str, batches: int, *fields: str
) -> DataFrame:
    schema = prune_schema(FEED_SCHEMA, [*_POLL_FIELDS, *fields])
    path = table_path(data_dir, "poi_feed")
    return stream_table(store, name, path, schema, "delivery_id", batches)
