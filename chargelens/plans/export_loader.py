"""Incremental loading of exports into the station table, with one transaction per export."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.operators import loading, merging
from chargelens.operators.joins import broadcast_keys_if_small
from chargelens.schemas import INT, LOADED_STATIONS_SCHEMA, LONG, TEXT, build_schema
from chargelens.sources.keyed_tables import STATION_ID_PARTITIONING, KeyedTable
from chargelens.sources.scratch import observe_metrics
from chargelens.sources.store import Store, Transaction

log = logging.getLogger(__name__)

APPEND_OUTCOMES_SCHEMA = build_schema(
    export_no=INT,
    line_count=LONG,
    sound_count=LONG,
    conflict_count=LONG,
    outcome=TEXT,
    table_rows=LONG,
)
LEDGER_SCHEMA = build_schema(
    export_no=INT,
    rejected_count=LONG,
    inserted_count=LONG,
    updated_count=LONG,
    table_rows=LONG,
    operational_rows=LONG,
)

STATIONS_TABLE = KeyedTable("stations", ["station_id"], STATION_ID_PARTITIONING)
_QUARANTINE_TABLE = KeyedTable(
    "quarantine", ["export_no", "line_no"], {"export": "export_no"}
)
_REFUSED_KEYS_TABLE = KeyedTable(
    "refused_keys", ["export_no", "line_no"], {"export": "export_no"}
)


def read_ledger(store: Store) -> list[dict]:
    """Return one entry per merged export, stored in ``notes`` to commit atomically with the table."""
    return store.snapshot().notes.get("ledger", [])


class ExportLoader:
    """Validates export lines once, quarantines the invalid ones and loads the rest per export.

    The store must contain a ``stations`` table. An export rewrites only the affected id-range partitions.
    """

    def __init__(self, store: Store, lines_df: DataFrame, loaded_at: datetime):
        validated_df = loading.check_exports(lines_df)
        with store.transaction() as txn:
            _QUARANTINE_TABLE.upsert(txn, loading.rejected_lines(validated_df))
        counts_df = validated_df.groupBy("export_no").agg(
            F.count("*").alias("lines"), F.count_if(loading.is_sound()).alias("sound")
        )
        self.exports = sorted(counts_df.collect())
        self._store = store
        self._sound = loading.sound_rows(validated_df, loaded_at)

    def append_all(self) -> list[dict]:
        """Append each export unless it contains an existing station id, and return the outcomes."""
        table_rows = self._store.read("stations").count()
        outcomes = []
        for export_no, line_count, valid_count in self.exports:
            export_df = self._rows_of(export_no)
            keys_df = broadcast_keys_if_small(
                export_df.select("export_no", "line_no", "station_id"), valid_count
            )
            with self._store.transaction() as txn:
                conflicts_df = merging.filter_existing_stations(
                    txn.read("stations"), keys_df
                )
                conflict_count = _REFUSED_KEYS_TABLE.upsert(txn, conflicts_df)
                if conflict_count:
                    log.warning(
                        "Refused export %d for %d known stations",
                        export_no,
                        conflict_count,
                    )
                else:
                    table_rows += txn.append(
                        "stations", export_df.select(LOADED_STATIONS_SCHEMA.names)
                    )
            outcomes.append(
                {
                    "export_no": export_no,
                    "line_count": line_count,
                    "sound_count": valid_count,
                    "conflict_count": conflict_count,
                    "outcome": "refused" if conflict_count else "appended",
                    "table_rows": table_rows,
                }
            )
        return outcomes

    def staged_merges(self) -> Iterator[Transaction]:
        """Stage each export's upsert and ledger entry, and yield the uncommitted transaction.

        The caller must commit each transaction before requesting the next.
        """
        totals_df = self._store.read("stations").agg(
            F.count("*"), F.count_if("is_operational")
        )
        table_rows, operational_rows = totals_df.first()
        for export_no, line_count, valid_count in self.exports:
            txn = self._store.begin()
            export_df = self._rows_of(export_no)
            joined_df, observation = observe_metrics(
                merging.with_stored_row(
                    export_df, STATIONS_TABLE.lookup(txn, export_df)
                ),
                updated=F.count("stored"),
                worked=F.count_if("stored.is_operational"),
                working=F.count_if("is_operational"),
            )
            STATIONS_TABLE.upsert(txn, merging.resolve_merged_rows(joined_df))
            inserted_count = valid_count - observation.get["updated"]
            table_rows += inserted_count
            operational_rows += observation.get["working"] - observation.get["worked"]
            txn.notes.setdefault("ledger", []).append(
                {
                    "export_no": export_no,
                    "rejected_count": line_count - valid_count,
                    "inserted_count": inserted_count,
                    "updated_count": valid_count - inserted_count,
                    "table_rows": table_rows,
                    "operational_rows": operational_rows,
                }
            )
            yield txn

    def _rows_of(self, export_no: int) -> DataFrame:
        return self._sound.filter(F.col("export_no") == export_no)
