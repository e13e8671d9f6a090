"""Exact daily counts, including distinct counts, updated incrementally for each micro-batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import sum_or_zero
from chargelens.operators.joins import broadcast_keys_if_small, fits_broadcast
from chargelens.sources.scratch import checkpoint, checkpoint_with_metrics
from chargelens.sources.store import Transaction


def fetch_date() -> Column:
    """Return the UTC date of ``fetched_at``, a timezone-naive timestamp already in UTC."""
    return F.col("fetched_at").cast("date").alias("fetch_date")


def append_by_day(transaction: Transaction, log_name: str, df: DataFrame) -> None:
    """Append ``df`` to a log table partitioned by ``fetch_date``."""
    transaction.append(log_name, df.hint("rebalance", "fetch_date"), ["fetch_date"])


def filter_new_facts(
    transaction: Transaction, log_name: str, facts_df: DataFrame
) -> DataFrame:
    """Deduplicate facts within and across batches, then log and return the new ones.

    Duplicates can arrive at any time, so seen facts are kept in a log table rather than streaming
    state. Each fact needs a ``fetch_date``; a batch reads only the log partitions for its dates.
    """
    new_df, metrics = checkpoint_with_metrics(
        facts_df.distinct(), days=F.collect_set("fetch_date")
    )
    if log_name in transaction:
        known_df = _prefilter_logged_facts(
            transaction.read(log_name, metrics["days"]), new_df, metrics["rows"]
        )
        join_condition = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"known.{name}"))
            for name in facts_df.columns
        ]
        new_df = checkpoint(
            new_df.alias("new").join(known_df.alias("known"), join_condition, "anti")
        )
    append_by_day(transaction, log_name, new_df)
    return new_df


def _prefilter_logged_facts(
    logged_df: DataFrame, batch_df: DataFrame, batch_size: int
) -> DataFrame:
    """Return a superset of the logged facts that also appear in ``batch_df``.

    The result is usually small, so deduplication shuffles neither the log nor the batch. For large
    batches, prefiltering would itself shuffle, so the log is returned unfiltered with a merge hint.
    """
    if not fits_broadcast(batch_size):
        return logged_df.hint("merge")
    # Hash collisions are harmless: candidates are compared on all columns afterwards.
    row_hash = F.xxhash64(*batch_df.columns)
    hashes_df = F.broadcast(batch_df.select(row_hash.alias("_digest")))
    candidates_df, metrics = checkpoint_with_metrics(
        logged_df.join(hashes_df, row_hash == F.col("_digest"), "semi")
    )
    # The broadcast threshold assumes narrow keys, so scale the row count by the number of columns.
    return broadcast_keys_if_small(
        candidates_df, metrics["rows"] * len(candidates_df.columns)
    )


def add_counts(
    transaction: Transaction, name: str, increments_df: DataFrame, group_keys: list[str]
) -> None:
    """Sum a batch's increments by ``group_keys`` and add them to a table of daily totals."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        aggregates = (
            sum_or_zero(column).alias(column)
            for column in increments_df.drop(*group_keys).columns
        )
        return df.groupBy(group_keys).agg(*aggregates)

    totals_df = sum_by_key(increments_df)
    if name in transaction:
        batch_totals_df, metrics = checkpoint_with_metrics(
            totals_df, days=F.collect_set("fetch_date")
        )
        existing_df = transaction.read(name)
        is_affected = F.col("fetch_date").isin(metrics["days"])
        updated_df = sum_by_key(
            batch_totals_df.unionByName(existing_df.filter(is_affected))
        )
        totals_df = updated_df.unionByName(existing_df.filter(~is_affected))
    transaction.replace(name, totals_df)
