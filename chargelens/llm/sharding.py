"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Splitters are computed before any text is shuffled. Each round counts the exact bytes and rows
between candidate key boundaries, using a materialized copy of just the keys and sizes. The next
round refines the histogram wherever a splitter is still too far from its target. The full rows are
then shuffled once.

Additional splitters divide each shard into *parts*, so no task has to hold a whole shard. The same
counts give each part's row offset, so a shard's rows can be numbered without another pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.llm.expressions import WORD_PATTERN, extract_matches, text_or_empty
from chargelens.sources.scratch import materialize_with_metrics

KEY_BITS = 64
COPY_BITS = 24

# These limits bound the histogram size per round. Once MAX_PARTS is reached, parts get larger.
MAX_PARTS = 1 << 18
PROBES_PER_ROUND = 1 << 20
MAX_BITS_PER_ROUND = 12

# Splitters within a shard only balance tasks, so they may be off by this fraction of a part.
PART_TOLERANCE = 0.25


@dataclass(frozen=True)
class Splitters:
    """Inclusive upper key bound and cumulative row count for each part except the last."""

    last_keys: np.ndarray
    rows: np.ndarray


def content_key(seed: int = 0) -> Column:
    """Return a pseudo-random sort key that keeps identical texts adjacent."""
    text_prefix = F.shiftleft(F.xxhash64(text_or_empty(), F.lit(seed)), COPY_BITS)
    return text_prefix.bitwiseOR(F.pmod(F.xxhash64("doc_id"), F.lit(1 << COPY_BITS)))


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    part_bytes: int = 32 << 20,
) -> DataFrame:
    """Range-partition documents into shards by ``key``, adding ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one; null text has size 1. ``slot`` is the zero-based
    row number within a shard, ordered by key and then id. ``key`` is a long and defaults to
    ``content_key()``; null is treated as 0. Each boundary is within ``tolerance`` times the shard
    size in bytes of its target, or as close as row boundaries allow. Identical texts are split up
    only if their combined size exceeds that of the largest row.

    Returns one row per input row. Rows with equal keys, such as duplicates, get the same shard and
    consecutive slots. With fewer rows than shards, some shards are empty. Other columns pass
    through, but existing ``size``, ``shard`` and ``slot`` columns are replaced.
    """
    if not 1 <= n_shards <= MAX_PARTS:
        raise ValueError(f"shards must be between 1 and {MAX_PARTS}")
    copy_bits = COPY_BITS if key is None else 0
    keyed = documents.select(
        F.coalesce(
            (content_key() if key is None else key).cast("long"), F.lit(0)
        ).alias("key"),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.struct("*").dropFields("size", "shard", "slot").alias("document"),
    )
    sizes, metrics = materialize_with_metrics(
        keyed.select("key", "size"),
        "shard-keys",
        bytes=F.sum("size"),
        largest=F.max("size"),
    )
    total_bytes = metrics["bytes"] or 0
    parts_per_shard = max(
        1, min(ceil(total_bytes / n_shards / part_bytes), MAX_PARTS // n_shards)
    )
    n_parts = n_shards * parts_per_shard if total_bytes else 1
    split_idx = np.arange(1, n_parts)
    tolerances = np.where(
        split_idx % parts_per_shard,
        PART_TOLERANCE * total_bytes / n_parts,
        tolerance * total_bytes / n_shards,
    )
    splitters = find_splitters(
        sizes,
        split_idx * (total_bytes / n_parts),
        tolerances,
        copy_bits,
        metrics["largest"],
    )

    row_offsets = np.concatenate([[0], splitters.rows])
    slot_offsets = (
        row_offsets
        - row_offsets[np.arange(n_parts) // parts_per_shard * parts_per_shard]
    )
    part_window = Window.partitionBy("part").orderBy(
        "key", "document.doc_id", "text_hash"
    )
    slot = (
        F.get(_long_array(slot_offsets), F.col("part"))
        + F.row_number().over(part_window)
        - 1
    )
    return (
        keyed.withColumn("part", _count_below(splitters.last_keys, F.col("key")))
        .withColumn("text_hash", F.xxhash64("document.text"))
        .repartitionById(n_parts, "part")
        .select(
            "document.*",
            "size",
            F.floor(F.col("part") / parts_per_shard).cast("int").alias("shard"),
            slot.alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame,
    targets: np.ndarray,
    tolerances: np.ndarray,
    copy_bits: int,
    max_group_bytes: int,
) -> Splitters:
    """Find key boundaries where the cumulative ``size`` matches each target within its tolerance.

    Keys that differ only in their lowest ``copy_bits`` bits stay together if their combined size is
    at most ``max_group_bytes``.
    """
    last_keys, cumulative_rows = np.zeros((2, len(targets)), np.int64)
    # For each pending target, track its bin (a key prefix) and the bytes and rows below that bin.
    pending = np.arange(len(targets))
    prefixes, bytes_below, rows_below = np.zeros((3, len(targets)), np.int64)
    shift = KEY_BITS
    while len(pending):
        active_prefixes = np.unique(prefixes)
        bit_budget = (PROBES_PER_ROUND // len(active_prefixes)).bit_length() - 1
        bits = min(bit_budget, MAX_BITS_PER_ROUND, shift)
        bins = _compute_histogram(sizes, active_prefixes, shift, bits)
        shift -= bits

        byte_offsets = np.cumsum(bins["bytes"]) - bins["bytes"]
        row_offsets = np.cumsum(bins["rows"]) - bins["rows"]
        first_bin = np.searchsorted(bins["parent"], prefixes)
        target_bytes = targets[pending]
        bin_idx = (
            np.searchsorted(
                byte_offsets,
                target_bytes - bytes_below + byte_offsets[first_bin],
                "right",
            )
            - 1
        )
        bytes_below = bytes_below + byte_offsets[bin_idx] - byte_offsets[first_bin]
        rows_below = rows_below + row_offsets[bin_idx] - row_offsets[first_bin]
        low = bins["low"][bin_idx]
        high = bins["high"][bin_idx]
        bin_bytes = bins["bytes"][bin_idx]

        undershoot = target_bytes - bytes_below
        overshoot = bytes_below + bin_bytes - target_bytes
        include_bin = (overshoot < undershoot) | (low == np.iinfo(np.int64).min)
        last_keys[pending] = np.where(include_bin, high, low - 1)
        cumulative_rows[pending] = rows_below + include_bin * bins["rows"][bin_idx]

        is_small_group = (low >> copy_bits == high >> copy_bits) & (
            bin_bytes <= max_group_bytes
        )
        refine = (
            (np.minimum(undershoot, overshoot) > tolerances[pending])
            & (low != high)
            & ~is_small_group
        )
        pending = pending[refine]
        prefixes = bins["prefix"][bin_idx][refine]
        bytes_below = bytes_below[refine]
        rows_below = rows_below[refine]
    return Splitters(np.sort(last_keys), np.sort(cumulative_rows))


def _compute_histogram(
    sizes: DataFrame, prefixes: np.ndarray, shift: int, bits: int
) -> dict[str, np.ndarray]:
    """Return exact counts for ``2 ** bits`` equal-width bins under each prefix, in key order."""
    parent = F.shiftright("key", shift) if shift < KEY_BITS else F.lit(0).cast("long")
    prefixes_df = sizes.sparkSession.createDataFrame(pa.table({"parent": prefixes}))
    histogram = (
        sizes.withColumn("parent", parent)
        .join(F.broadcast(prefixes_df), "parent", "left_semi")
        .groupBy("parent", F.shiftright("key", shift - bits).alias("prefix"))
        .agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        .toArrow()
        .sort_by("prefix")
    )
    return {name: histogram[name].to_numpy() for name in histogram.column_names}


def _long_array(values: Sequence[int]) -> Column:
    """Build a constant array that adds a single literal to the query plan, regardless of length."""
    return extract_matches(F.lit(" ".join(map(str, values))), WORD_PATTERN).cast(
        "array<long>"
    )


def _count_below(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than ``key`` using binary search."""
    values = _long_array(sorted_values)
    strides = [
        1 << power for power in reversed(range(len(sorted_values).bit_length() + 1))
    ]

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(values, count + stride - 1) < key, count + stride
        ).otherwise(count)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
