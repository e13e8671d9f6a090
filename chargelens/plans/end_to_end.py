"""Resumable end-to-end pipeline from landed responses to the operator pricing report."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.operators import (
    cleaning,
    connectors,
    documents,
    geography,
    loading,
    pricing,
)
from chargelens.plans.inputs import read_geocoder
from chargelens.plans.loading import LOAD_TIME
from chargelens.sources.county_names import read_county_aliases
from chargelens.sources.scratch import checkpoint
from chargelens.sources.store import Snapshot, Store
from chargelens.sources.tables import read_table, spread

log = logging.getLogger(__name__)

# A stage's input DataFrame and its output tables by name.
StageResult = tuple[DataFrame, dict[str, DataFrame]]


def responses_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the acquire, clean, load and report stages, and return the operator pricing report.

    Each stage commits its tables together with its row counts. If the last run into ``output_dir``
    was interrupted, this one resumes at the first incomplete stage; otherwise all stages run.
    """
    store = Store(spark, output_dir)
    stages = PipelineStages(data_dir, loaded_at)
    last_run = store.snapshot().notes.get("stages", {})
    completed_stages = {} if stages.report.__name__ in last_run else last_run
    for stage in (stages.acquire, stages.clean, stages.load, stages.report):
        name = stage.__name__
        if name in completed_stages:
            log.info("Stage %s is already done", name)
            continue
        with store.transaction() as txn:
            input_df, tables = stage(txn)
            completed_stages[name] = {
                "rows_in": input_df.count(),
                "rows_out": txn.replace_all(tables),
            }
            txn.notes["stages"] = completed_stages
        log.info("Stage %s: %s", name, completed_stages[name])
    return store.read("operator_strategy")


@dataclass(frozen=True)
class PipelineStages:
    """The four pipeline stages. Each reads only persisted tables, so a run can resume at any stage."""

    data_dir: str
    loaded_at: datetime

    def acquire(self, snapshot: Snapshot) -> StageResult:
        """Parse the responses into the raw station table."""
        responses_df = read_table(snapshot.spark, self.data_dir, "poi_responses")
        parsed_df = checkpoint(documents.parse_responses(spread(responses_df)))
        return responses_df, {
            "raw_stations": documents.explode_station_documents(parsed_df),
            "bad_responses": documents.bad_responses(parsed_df),
        }

    def clean(self, snapshot: Snapshot) -> StageResult:
        """Build the cleaned station and connector tables from each station's latest document."""
        raw_df = snapshot.read("raw_stations")
        latest_df = documents.get_latest_documents(raw_df).withColumn(
            "row_no", F.col("id")
        )
        geocoded_df = checkpoint(
            geography.fill_geography(
                cleaning.build_core_table(latest_df),
                read_county_aliases(snapshot.spark, self.data_dir),
                read_geocoder(snapshot.spark, self.data_dir),
            ).drop("row_no")
        )
        resolved_df = geography.drop_unresolved(geocoded_df)
        return raw_df, {
            "cleaned_stations": cleaning.finalize_stations(resolved_df),
            "connectors": connectors.explode_connections(
                connectors.decode_connections(resolved_df), []
            ),
            "documents_without_id": _with_rejection_reason(
                raw_df.filter(F.isnull("id")), "no_id"
            ),
            "unresolved_stations": _with_rejection_reason(
                geocoded_df.filter(F.isnull("county")), "no_county"
            ),
        }

    def load(self, snapshot: Snapshot) -> StageResult:
        """Validate the cleaned stations, already deduplicated by id, and build the typed station table."""
        cleaned_df = snapshot.read("cleaned_stations")
        validated_df = loading.check_lines(cleaned_df)
        return cleaned_df, {
            "stations": loading.sound_rows(validated_df, self.loaded_at),
            "quarantine": loading.rejected_lines(validated_df),
        }

    def report(self, snapshot: Snapshot) -> StageResult:
        """Build the pricing report from the station table."""
        stations_df = snapshot.read("stations")
        return stations_df, {
            "operator_strategy": pricing.operator_strategy(stations_df)
        }


def _with_rejection_reason(rows: DataFrame, reason: str) -> DataFrame:
    return rows.withColumn("reason", F.lit(reason))
