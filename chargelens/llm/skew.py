"""Join and grouping helpers that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.sources.scratch import materialize_with_metrics

# Counted in rows or array elements, assuming at most about 100 bytes each.
MAX_BROADCAST_ITEMS = 500_000

# Only the most frequent keys are salted; any key past this limit has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 100_000


def broadcast_if_small(table: DataFrame, n_items: int | None) -> DataFrame:
    """Add a broadcast hint if ``n_items`` is within the limit; otherwise let the join shuffle."""
    return F.broadcast(table) if (n_items or 0) <= MAX_BROADCAST_ITEMS else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    table_rows: int | None = None,
) -> DataFrame:
    """Left-join a lookup table, broadcasting it if small and using ``salted_join`` otherwise.

    The table is materialized and counted unless ``table_rows`` gives an upper bound on its size.
    """
    if table_rows is None:
        table, metrics = materialize_with_metrics(table, "lookup")
        table_rows = metrics["rows"]
    if table_rows <= MAX_BROADCAST_ITEMS:
        return rows.join(F.broadcast(table.drop("key_rows")), list(keys), "left")
    return salted_join(rows, table, keys, salt_by)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left-join a table that has one row per key and the key's frequency as ``key_rows``.

    Rows with a hot key are salted by the hash of ``salt_by``, and the matching table row is
    replicated for each salt value.
    """
    hot_keys = F.broadcast(
        table.filter(F.col("key_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("key_rows"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, F.ceil(F.col("key_rows") / ROWS_PER_SALT).alias("__salts"))
    )
    n_salts = F.coalesce("__salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("__salt", salt)
            .drop("__salts")
        )

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(salt_by), n_salts))
    salted_table = add_salt(
        table.drop("key_rows"), F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_table, [*keys, "__salt"], "left").drop("__salt")


def assign_blocks(
    rows: DataFrame, keys: Sequence[str], salt_by: Column, block_rows: int
) -> DataFrame:
    """Hash-partition each group into blocks of about ``block_rows`` rows.

    Adds the row's block index as ``block`` and its group's block count as ``blocks``.
    """
    large_groups = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("key_rows"))
        .filter(F.col("key_rows") > block_rows)
        .withColumn("blocks", F.ceil(F.col("key_rows") / block_rows))
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return lookup_join(rows, large_groups, keys, salt_by).withColumns(
        {"blocks": n_blocks, "block": F.pmod(F.xxhash64(salt_by), n_blocks)}
    )


def replicate_to_tiles(blocked: DataFrame) -> DataFrame:
    """Replicate rows to tiles (``low_block``, ``high_block``), one per pair of blocks in a group.

    A single-block group has one tile, so only rows in large groups are replicated.
    """
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tile = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return (
        blocked.withColumn("partner", other_block)
        .withColumns(tile)
        .drop("partner", "blocks")
    )


def row_key() -> Column:
    """Return a join key for text-derived results that works even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def join_array_column(documents: DataFrame, lists: DataFrame, column: str) -> DataFrame:
    """Left-join ``column`` from ``lists`` on its ``row`` key, defaulting to an empty array."""
    keyed = lists.select(F.col("row").alias("__row"), column)
    joined = documents.drop(column).join(keyed, row_key() == F.col("__row"), "left")
    return joined.withColumn(column, F.coalesce(column, F.array())).drop("__row")
