"""From registry responses and nested station documents to flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.decoding import parse_json_objects
from chargelens.operators.columns import (
    flatten_structs,
    nullify_empty_values,
    select_core_columns,
)
from chargelens.schemas import CORE_FIELDS, STATION_DOCUMENT_SCHEMA


def parse_responses(responses: DataFrame) -> DataFrame:
    """Give each response its ``documents``, or a ``reason`` why it has none.

    A body counts only if it is a complete JSON array of objects. Only bad bodies are kept.
    """
    body = F.col("body")
    is_bad = F.col("documents").isNull()
    reason = (
        F.when(body.isNull() | ~body.rlike(r"\S"), "empty")
        .when(~body.rlike(r"^\s*\["), "not_an_array")
        .otherwise("malformed_array")
    )
    return responses.withColumn(
        "documents", parse_json_objects(body, STATION_DOCUMENT_SCHEMA)
    ).withColumns({"reason": F.when(is_bad, reason), "body": F.when(is_bad, body)})


def bad_responses(parsed: DataFrame) -> DataFrame:
    """The responses to quarantine, with their reason and their body."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "response_id", "fetched_at", "reason", "body"
    )


def explode_station_documents(parsed: DataFrame) -> DataFrame:
    """The raw station table: one row per document, ``pos`` being its place in the response."""
    documents = parsed.select(
        "response_id",
        "fetched_at",
        F.posexplode_outer("documents").alias("pos", "document"),
    ).filter(F.col("pos").isNotNull())
    origin = ("response_id", "fetched_at", "pos")
    return raw_stations(documents.select(*origin, "document.*"), keep=origin)


def raw_stations(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten registry documents to the raw table's columns; empty text becomes null."""
    renames = {field.document_path: field.raw_column for field in CORE_FIELDS}
    flat = select_core_columns(
        flatten_structs(documents), {**{name: name for name in keep}, **renames}
    )
    return nullify_empty_values(flat)


def get_latest_documents(raw: DataFrame) -> DataFrame:
    """The most recently fetched document of each station; documents without an id are dropped."""
    arrival = F.struct("fetched_at", "response_id", "pos")
    return (
        raw.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*raw.columns), arrival).alias("latest"))
        .select("latest.*")
    )


def flatten_deliveries(feed: DataFrame) -> DataFrame:
    """Polled documents under the core column names, with every value unchanged."""
    renames = {field.feed_path: field.name for field in CORE_FIELDS}
    delivery = {"delivery_id": "delivery_id", "fetched_at": "fetched_at"}
    return select_core_columns(flatten_structs(feed), {**delivery, **renames})


def count_connections(df: DataFrame) -> DataFrame:
    """Replace the ``connections`` list, if there is one, by its length ``connection_count``."""
    # Counting one field's values spares the scan all the others.
    length = F.array_size("connections.id").alias("connection_count")
    return df.select([length if name == "connections" else name for name in df.columns])
