"""Near-duplicate detection using SimHash (Charikar, 2002) and an index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints gives the number of matching bytes per pair.
Candidate pairs that reach this minimum are verified by their exact Hamming distance.

A single index would put 1/256 of the corpus in every posting list, so it is partitioned by blocking
keys called *anchors*: the first two or three bytes that a qualifying pair can share. Each anchor
has its own small index over the later positions, and match counts start at the anchor's length.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm.batches import offsets, concat_ranges, run_bounds, rebatch_by_group
from chargelens.llm.components import (
    merge_local_components,
    min_id_per_component,
    label_components,
)
from chargelens.llm.expressions import join_token_range, words
from chargelens.llm.skew import (
    broadcast_if_small,
    assign_blocks,
    replicate_to_tiles,
    lookup_join,
    row_key,
)
from chargelens.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BYTES = 8

# Beyond this many fingerprints, two-byte anchors leave more than one entry per posting list.
TWO_BYTE_ANCHOR_LIMIT = 256**3

# Anchors with more fingerprints than this are split across tasks.
BLOCK_ROWS = 4096

INDEX_ROWS = 50_000
POSTINGS_AT_ONCE = 1_000_000

_TILE = ("anchor", "low_block", "high_block")


def near_duplicate_groups(
    documents: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Two documents share an edge when their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component. No matching pair is missed.

    Null and empty texts have fingerprint zero and are matched normally. Rows that share an id are
    treated as one document with the edges of all its texts. Rows with a null id are never matched
    and have a null component. Other columns are ignored.
    """
    if shingle_size < 1 or not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 7"
        )
    simhashes = materialize(fingerprints(documents, shingle_size), "fingerprints")
    with_ids = simhashes.filter(F.col("doc_id").isNotNull())
    unique_hashes = with_ids.groupBy("fingerprint").agg(
        F.min("doc_id").alias("parent"), F.count("*").alias("key_rows")
    )
    unique_hashes, metrics = materialize_with_metrics(
        unique_hashes, "distinct-fingerprints"
    )
    with_parents = lookup_join(
        with_ids, unique_hashes.filter("key_rows > 1"), ["fingerprint"], F.col("doc_id")
    )
    edges = (
        with_parents.filter(F.col("doc_id") > F.col("parent"))
        .select(F.col("doc_id").alias("node"), "parent")
        .unionByName(
            _find_near_duplicate_edges(unique_hashes, metrics["rows"], max_distance)
        )
    )
    return simhashes.join(
        label_components(edges), F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are
    always kept.
    """
    groups = near_duplicate_groups(documents, shingle_size, max_distance)
    affected_ids, metrics = materialize_with_metrics(
        groups.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1)),
        "near-duplicates",
        repeated=F.count_if("stays"),
    )
    deduplicated = documents.join(
        broadcast_if_small(affected_ids, metrics["rows"]), "doc_id", "left_anti"
    )
    if metrics["repeated"]:
        repeated_ids = broadcast_if_small(
            affected_ids.filter("stays"), metrics["repeated"]
        )
        first_rows = (
            documents.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.min_by(F.struct("*"), F.struct("text")).alias("first"))
        )
        deduplicated = deduplicated.unionByName(first_rows.select("first.*"))
    return deduplicated


def fingerprints(documents: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    ASCII letters are lowercased and each shingle of ``shingle_size`` words is hashed with XXH64; a
    shorter text forms a single shingle. A bit is set if it is set in more than half of the hashes.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_size, F.lit(0)))
    shingle_hashes = F.transform(
        starts,
        lambda start: F.xxhash64(join_token_range(F.col("words"), start, shingle_size)),
    )
    hashes_or_zero = F.when(F.size("words") > 0, shingle_hashes).otherwise(F.lit([0]))
    hashes = documents.select(
        row_key().alias("row"), words(lowercased).alias("words")
    ).select("row.*", F.posexplode_outer(hashes_or_zero).alias("start", "bits"))
    # A document's shingles share a partition, so they are aggregated map-side before the shuffle.
    bit_sums = [
        F.sum(F.getbit("bits", F.lit(bit))).alias(f"votes_{bit}") for bit in range(64)
    ]
    bit_counts = hashes.groupBy("doc_id", "hash").agg(
        F.count("*").alias("shingles"),
        F.count_if(F.col("start") == 0).alias("rows"),
        *bit_sums,
    )
    majority_bits = (
        F.shiftleft((F.col(f"votes_{bit}") * 2 > F.col("shingles")).cast("long"), bit)
        for bit in range(64)
    )
    fingerprint = reduce(lambda left, right: left.bitwiseOR(right), majority_bits)
    row_fingerprint = F.explode(F.array_repeat(fingerprint, F.col("rows").cast("int")))
    return bit_counts.select("doc_id", row_fingerprint.alias("fingerprint"))


def _find_near_duplicate_edges(
    unique_hashes: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return star edges (``node``, ``parent``) that preserve the near-duplicate components."""
    min_matches = FINGERPRINT_BYTES - max_distance
    anchor_bytes = min(2 if count <= TWO_BYTE_ANCHOR_LIMIT else 3, min_matches - 1)
    anchor_positions = combinations(range(max_distance + anchor_bytes), anchor_bytes)
    entries = unique_hashes.select(
        "fingerprint",
        F.col("parent").alias("node"),
        F.explode(F.array(*map(_blocking_key, anchor_positions))).alias("anchor"),
    )
    search = partial(
        _search_tiles, anchor_bytes=anchor_bytes, max_distance=max_distance
    )
    return (
        replicate_to_tiles(
            assign_blocks(entries, ["anchor"], F.col("fingerprint"), BLOCK_ROWS)
        )
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(search, "node long, parent long")
    )


def _blocking_key(positions: tuple[int, ...]) -> Column:
    """Pack the fingerprint bytes at ``positions`` into a long, with a position mask in byte 0."""
    anchor = F.lit(sum(1 << position for position in positions)).cast("long")
    for idx, position in enumerate(positions, 1):
        byte = F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255)
        anchor += F.shiftleft(byte, 8 * idx)
    return anchor


def _search_tiles(
    batches: Iterable[pa.RecordBatch], anchor_bytes: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE, INDEX_ROWS):
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        simhashes = columns["fingerprint"].view(np.uint64)
        nodes = columns["node"]
        roots = np.arange(len(nodes))
        for left, right in _co_occurrences(columns):
            # Skip pairs that are already in the same component.
            disconnected = roots[left] != roots[right]
            pairs, match_counts = np.unique(
                left[disconnected] * len(nodes) + right[disconnected],
                return_counts=True,
            )
            is_candidate = (
                anchor_bytes + match_counts >= FINGERPRINT_BYTES - max_distance
            )
            left, right = np.divmod(pairs[is_candidate], len(nodes))
            is_match = (
                np.bitwise_count(simhashes[left] ^ simhashes[right]) <= max_distance
            )
            roots = merge_local_components(roots, left[is_match], right[is_match])
        parents = min_id_per_component(nodes, roots)
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )


def _co_occurrences(
    column: dict[str, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs once per shared posting list, keeping a pair's occurrences in one chunk."""
    tile_sizes = np.diff(run_bounds(*(column[name] for name in _TILE)))
    tile = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    after_anchor = (column["anchor"][:, None] & 255) >> np.arange(
        FINGERPRINT_BYTES
    ) == 0
    row, position = np.nonzero(after_anchor)
    byte = column["fingerprint"][row] >> 8 * position & 255
    term = (tile[row] * FINGERPRINT_BYTES + position) * 256 + byte

    sort_order = np.argsort(term, kind="stable")
    postings = row[sort_order]
    bounds = run_bounds(term[sort_order])
    posting_idx = np.empty_like(sort_order)
    posting_idx[sort_order] = np.arange(len(sort_order))
    n_following = np.repeat(bounds[1:], np.diff(bounds))[posting_idx] - posting_idx - 1

    pair_offsets = offsets(n_following)[np.searchsorted(row, row)]
    for start, end in pairwise(run_bounds(pair_offsets // POSTINGS_AT_ONCE)):
        counts = n_following[start:end]
        yield np.repeat(row[start:end], counts), postings[
            concat_ranges(posting_idx[start:end] + 1, counts)
        ]
