"""Ingest registry responses as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens.operators.documents import (
    bad_responses,
    parse_responses,
    explode_station_documents,
)
from chargelens.session import run_concurrently
from chargelens.sources.scratch import checkpoint
from chargelens.sources.store import Store, Transaction
from chargelens.sources.tables import spread
from chargelens.streaming.counting import add_counts, fetch_date, filter_new_facts
from chargelens.streaming.runner import start_stream

RAW_STATIONS = "raw_stations"
BAD_RESPONSES = "bad_responses"
DAILY_INTAKE = "daily_intake"

_SIGHTINGS = "sightings"


def ingest_responses(
    responses_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid responses' stations to the raw table, quarantine the rest, and count both."""
    return start_stream(
        responses_df, store, RAW_STATIONS, _ingest_batch, trigger_interval
    )


def _ingest_batch(batch: DataFrame, transaction: Transaction) -> None:
    parsed_df = checkpoint(parse_responses(spread(batch)))
    run_concurrently(
        batch.sparkSession,
        [
            lambda: transaction.append(
                RAW_STATIONS, explode_station_documents(parsed_df)
            ),
            lambda: transaction.append(BAD_RESPONSES, bad_responses(parsed_df)),
            lambda: _update_daily_intake(parsed_df, transaction),
        ],
    )


def _update_daily_intake(parsed_df: DataFrame, transaction: Transaction) -> None:
    connection_count = F.aggregate(
        "documents.Connections",
        F.lit(0),
        lambda acc, connections: acc + F.zeroifnull(F.array_size(connections)),
    )
    response_counts_df = parsed_df.select(
        fetch_date(),
        F.lit(1).alias("response_count"),
        F.isnotnull("reason").cast("int").alias("bad_count"),
        F.array_size("documents").alias("document_count"),
        F.lit(0).alias("station_count"),
        connection_count.alias("connection_count"),
    )
    station_ids_df = parsed_df.select(
        fetch_date(), F.explode("documents.ID").alias("id")
    ).dropna()
    station_counts_df = filter_new_facts(
        transaction, _SIGHTINGS, station_ids_df
    ).select("fetch_date", F.lit(1).alias("station_count"))
    increments_df = response_counts_df.unionByName(
        station_counts_df, allowMissingColumns=True
    )
    add_counts(transaction, DAILY_INTAKE, increments_df, ["fetch_date"])
