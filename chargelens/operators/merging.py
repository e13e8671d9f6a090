"""Upserts into the station table, keyed by ``station_id``.

New stations are inserted with all columns. For existing stations only ``UPDATE_COLUMNS`` are
overwritten, even when the new value is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.operators.joins import fits_broadcast
from chargelens.operators.loading import as_loaded, with_point
from chargelens.schemas import LOADED_STATIONS_SCHEMA, UPDATE_COLUMNS, STATIONS_SCHEMA
from chargelens.sources.scratch import checkpoint_with_metrics

INSERT_ONLY_COLUMNS = (
    *(name for name in STATIONS_SCHEMA.names[1:] if name not in UPDATE_COLUMNS),
    "created_at",
)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Return one row per station, equivalent to upserting its rows in ``export_no`` order."""
    return (
        updates.groupBy("station_id")
        .agg(
            F.min_by(F.struct(*INSERT_ONLY_COLUMNS), "export_no").alias("first"),
            F.max_by(F.struct(*UPDATE_COLUMNS), "export_no").alias("last"),
        )
        .select("station_id", "first.*", "last.*")
    )


def with_stored_row(
    updates: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each station's existing row as the ``stored`` struct, null for new stations."""
    stored = stations.select("station_id", F.struct(*stations.columns).alias("stored"))
    return updates.join(stored, "station_id", how)


def resolve_merged_rows(
    joined: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Resolve ``with_stored_row`` output into merged station rows, appending ``extra_columns``."""
    existing = F.struct(*(f"stored.{name}" for name in INSERT_ONLY_COLUMNS))
    insert_only = F.when(F.isnotnull("stored"), existing).otherwise(
        F.struct(*INSERT_ONLY_COLUMNS)
    )
    merged = (
        joined.withColumn("kept", insert_only)
        .drop(*INSERT_ONLY_COLUMNS)
        .select("*", "kept.*")
    )
    return with_point(merged).select(*LOADED_STATIONS_SCHEMA.names, *extra_columns)


def upsert_stations(stations: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert validated rows in ``export_no`` order and return the full station table.

    If the incoming ids fit the broadcast threshold, unchanged stations are not shuffled. Otherwise
    the table is scanned and shuffled once.
    """
    updates, metrics = checkpoint_with_metrics(deduplicate_updates(incoming))
    if fits_broadcast(metrics["rows"]):
        ids = F.broadcast(updates.select("station_id"))
        matched = stations.join(ids, "station_id", "left_semi")
        unchanged = as_loaded(stations.join(ids, "station_id", "left_anti"))
        return unchanged.unionByName(
            resolve_merged_rows(with_stored_row(updates, matched))
        )

    joined = with_stored_row(
        updates.withColumn("is_revised", F.lit(True)), stations, "full"
    )
    update_exprs = {
        name: F.when(F.col("is_revised"), F.col(name)).otherwise(
            F.col(f"stored.{name}")
        )
        for name in UPDATE_COLUMNS
    }
    return resolve_merged_rows(joined.withColumns(update_exprs))


def filter_existing_stations(stations: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows whose ``station_id`` already exists in ``stations``."""
    return incoming.join(stations.select("station_id"), "station_id")
