"""Keyed tables that support upserts by rewriting only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.operators.joins import broadcast_keys_if_small
from chargelens.sources.scratch import checkpoint_with_metrics
from chargelens.sources.store import Snapshot, Transaction

# Ranges of about four million IDs share a partition. The modulo caps the partition count even if
# IDs span the full 64-bit range.
STATION_ID_PARTITIONING = {"id_range": "pmod(shiftright(station_id, 22), 1024)"}


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per non-null ``key``, partitioned by one SQL expression.

    Existing rows are not shuffled as long as the incoming keys are small enough to broadcast.
    """

    name: str
    key: list[str]
    partition_by: dict[str, str]

    def replace(self, transaction: Transaction, df: DataFrame) -> int:
        """Overwrite the table with ``df``."""
        return transaction.replace(self.name, df, partition_by=self.partition_by)

    def lookup(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Return stored rows whose key appears in ``df``. The key must determine the partition."""
        keys_df = df.select(self.key).distinct()
        keys_df, metrics = checkpoint_with_metrics(keys_df, touched=self._touched())
        existing_df = snapshot.read(
            self.name, metrics["touched"] if self._is_arranged(snapshot) else None
        )
        return existing_df.join(
            broadcast_keys_if_small(keys_df, metrics["rows"]), self.key, "left_semi"
        )

    def upsert(
        self, transaction: Transaction, df: DataFrame, outdated: DataFrame | None = None
    ) -> int:
        """Upsert ``df`` by key and return the number of rows upserted.

        Existing rows passed as ``outdated`` are deleted. These must include any row whose
        replacement belongs in a different partition.
        """
        if self.name not in transaction:
            return self.replace(transaction, df)
        changes_df = df.withColumn("_is_new", F.lit(True))
        if outdated is not None:
            changes_df = changes_df.union(outdated.select(*df.columns, F.lit(False)))
        changes_df, metrics = checkpoint_with_metrics(
            changes_df, touched=self._touched(), new=F.count_if("_is_new")
        )

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            keys_df = broadcast_keys_if_small(
                changes_df.select(self.key), metrics["rows"]
            )
            unchanged_df = existing_df.join(keys_df, self.key, "left_anti").select(
                existing_df.columns
            )
            new_df = changes_df.filter("_is_new").drop("_is_new")
            return unchanged_df.unionByName(new_df, allowMissingColumns=True)

        if not self._is_arranged(transaction):
            self.replace(transaction, apply_changes(transaction.read(self.name)))
        elif affected_partitions := metrics["touched"]:
            merged_df = apply_changes(transaction.read(self.name, affected_partitions))
            transaction.replace_partitions(self.name, merged_df, affected_partitions)
        return metrics["new"]

    def _touched(self) -> Column:
        (partition_expr,) = self.partition_by.values()
        return F.collect_set(F.expr(partition_expr).cast("string"))

    def _is_arranged(self, snapshot: Snapshot) -> bool:
        """Return whether the stored partitioning matches; false for unpartitioned batch output."""
        return snapshot.layout(self.name).partition_by == self.partition_by
