"""Jobs that ingest registry documents into flat tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import documents
from chargelens.sources.scratch import materialize
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, spread

log = logging.getLogger(__name__)


def acquire_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse landed responses into the flat raw station table and quarantine malformed ones.

    Publishes ``raw_stations`` and ``bad_responses`` as CSV, then reads back and returns the former.
    """
    responses = spread(read_table(spark, data_dir, "poi_responses"))
    parsed = materialize(documents.parse_responses(responses), "parsed-responses")
    tables = {
        "raw_stations": documents.explode_station_documents(parsed),
        "bad_responses": documents.bad_responses(parsed),
    }
    with Store(spark, output_dir).transaction() as output:
        counts = output.replace_all(tables, file_format="csv")
    log.info(
        "Acquired %(raw_stations)d stations; quarantined %(bad_responses)d responses",
        counts,
    )
    raw = (
        output.read("raw_stations")
        .drop("fetched_at")
        .withColumnRenamed("id", "station_id")
    )
    return documents.count_connections(raw)


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested documents of the poll feed to the core columns.

    Values are unchanged and redeliveries are not deduplicated, so the output shows exactly what the
    registry sent.
    """
    flattened = documents.flatten_deliveries(read_table(spark, data_dir, "poi_feed"))
    return documents.count_connections(flattened)
