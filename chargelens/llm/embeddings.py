"""Find near-duplicate embeddings by comparing vectors within overlapping clusters.

1. Deduplicate identical vectors into a single node with a copy count.
2. Assign each node to its nearest cells. Each (label, cell) pair is a shard, and oversized shards
   are split into blocks.
3. Each pair of blocks in a shard forms a tile. All vector pairs in a tile are compared in double
   precision, so no link within a shard is missed. Tasks emit only link counts and one parent edge
   per node, never the matching pairs.
4. Audit recall by comparing sampled nodes against all nodes by brute force. If too many of their
   neighbours share no cell with them, rebuild the index with more overlap. Recall is also measured
   separately for low-degree nodes, because easy matches in large groups would mask their misses.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.errors import ChargelensError
from chargelens.llm.components import (
    merge_local_components,
    min_id_per_component,
    label_components,
)
from chargelens.llm.skew import assign_blocks, replicate_to_tiles, lookup_join
from chargelens.llm.vector_cells import (
    BRANCHING_FACTOR,
    MAX_DEPTH,
    fit_codebooks,
    nearest_cells,
    normalize_vectors,
)
from chargelens.session import get_shuffle_partitions
from chargelens.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Batch size, in vectors, for matrix multiplication.
ROWS_AT_ONCE = 2048

# A node is sparsely linked if it has between one and this many neighbours.
SPARSE_NEIGHBOUR_THRESHOLD = 4
AUDIT_GROWTH_FACTOR = 4

_SHARD_KEYS = ("family", "cell")


class LowRecallError(ChargelensError):
    """Raised when index recall is still below the minimum after the last attempt."""


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index and auditing its recall.

    Each node is assigned to at least ``overlap`` shards, which average up to ``shard_rows`` nodes.
    Shards larger than ``block_rows`` are split. Centroids are fitted on ``sample_rows`` nodes, but
    every node is indexed. The audit samples about ``audit_rows`` nodes, held out where possible,
    and allows ``attempts`` builds to reach ``min_recall``. The sample grows until it contains
    ``audit_sparse_rows`` sparsely linked nodes, all nodes, or about ``max_audit_rows`` nodes.
    """

    overlap: int = 3
    shard_rows: int = 1024
    block_rows: int = 1536
    sample_rows: int = 10_000
    audit_rows: int = 1_000
    min_recall: float = 0.95
    attempts: int = 3
    audit_sparse_rows: int = 200
    max_audit_rows: int = 64_000

    def overlap_at(self, depth: int) -> int:
        """Return cells per node. It grows with depth, as finer cells split more close pairs."""
        return self.overlap * max(depth - 1, 1)


def find_near_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    Two rows are linked if they share a ``label`` and the search finds their ``embedding`` cosine
    similarity to be at least ``threshold``. There are no false positives and no cap on links per
    row. ``component_id`` is the smallest id in the connected component, and the row with that id is
    marked ``kept``. ``audited_recall`` is null if no audited row has a link.

    A row has no links if its id or label is null, or its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different lengths never link. Duplicate rows link to each
    other, and rows with the same id belong to the same component. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    keyed_rows = _add_node_keys(embeddings)
    nodes, metrics = materialize_with_metrics(
        keyed_rows.filter(F.col("node").isNotNull())
        .groupBy("node", "family", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "vector-nodes",
    )
    search_results, recall = _search_with_recall_audit(
        nodes, metrics["rows"], threshold, settings
    )

    link_counts = search_results.groupBy(
        "node", "first_id", F.col("copies").alias("key_rows")
    ).agg((F.sum("links") + F.first("copies") - 1).alias("n_links"))
    members = materialize(
        lookup_join(
            keyed_rows.select("vec_id", "node"), link_counts, ["node"], F.col("vec_id")
        ),
        "vector-members",
    )
    edges = (
        members.select("vec_id", "first_id")
        .union(search_results.select("first_id", "parent"))
        .toDF("node", "parent")
        .filter("node > parent")
    )
    components = label_components(edges).withColumnRenamed("node", "vec_id")
    return members.join(components, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _add_node_keys(embeddings: DataFrame) -> DataFrame:
    """Add the ``family`` blocking key and the ``node`` hash, which is null for invalid rows."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    is_valid &= F.exists("vector", lambda value: value != 0)
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
    return embeddings.select(
        "vec_id", "label", F.col("embedding").alias("vector")
    ).select(
        F.col("vec_id").cast("long"),
        "vector",
        F.to_json(F.struct("label", F.size("vector").alias("length"))).alias("family"),
        F.when(is_valid, digest).alias("node"),
    )


def _search_with_recall_audit(
    nodes: DataFrame, num_nodes: int, threshold: float, settings: IndexSettings
) -> tuple[DataFrame, float | None]:
    # Node keys are hashes, so taking the smallest ones gives a random sample.
    training_sample = (
        nodes.select("node", "vector")
        .orderBy("node")
        .limit(settings.sample_rows)
        .toArrow()
    )
    ground_truth = _build_audit_sample(nodes, num_nodes, threshold, settings)
    recall = 0.0
    for _ in range(settings.attempts):
        sharded_nodes = _shard_nodes(nodes, training_sample, settings)
        search_results = materialize(
            _search_shards(sharded_nodes, threshold), "vector-links"
        )
        recall = _compute_recall(search_results, ground_truth)
        if recall is None or recall >= settings.min_recall:
            return search_results, recall
        settings = replace(settings, overlap=2 * settings.overlap)
    raise LowRecallError(f"Recall is {recall:.3f} after {settings.attempts} attempts.")


def _shard_nodes(
    nodes: DataFrame, training_sample: pa.Table, settings: IndexSettings
) -> DataFrame:
    """Return one row per node and ``cell``, with all of the node's ``cells`` and its ``block``."""
    capacities = [
        settings.shard_rows * BRANCHING_FACTOR**depth / settings.overlap_at(depth)
        for depth in range(MAX_DEPTH)
    ]
    exceeded = F.filter(
        F.lit(capacities), lambda capacity: F.col("key_rows") > capacity
    )
    family_sizes, metrics = materialize_with_metrics(
        nodes.groupBy("family")
        .agg(F.count("*").alias("key_rows"))
        .withColumn("depth", F.size(exceeded)),
        "vector-families",
        depth=F.max("depth"),
    )
    codebooks = fit_codebooks(
        _to_normalized_matrix(training_sample["vector"]), metrics["depth"] or 0
    )

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            for depth in batch["depth"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["depth"], depth))
                vectors = normalize_vectors(group["vector"], codebooks.shape[2])
                cells = nearest_cells(
                    vectors, codebooks[:depth], settings.overlap_at(depth)
                )
                yield group.append_column(
                    "cells", pa.array(cells.tolist(), pa.list_(pa.int64()))
                )

    with_depth = lookup_join(nodes, family_sizes, ["family"], F.col("node"))
    with_cells = with_depth.mapInArrow(
        assign_cells, f"{with_depth.schema.toDDL()}, cells array<long>"
    )
    sharded_nodes = materialize(with_cells, "vector-cells").withColumn(
        "cell", F.explode("cells")
    )
    return assign_blocks(sharded_nodes, _SHARD_KEYS, F.col("node"), settings.block_rows)


def _search_shards(sharded_nodes: DataFrame, threshold: float) -> DataFrame:
    """Return ``partners`` (neighbours), ``links`` (their rows) and ``parent`` per node and tile."""
    # This stage is CPU-bound, so set the partition count to stop AQE from coalescing by size.
    num_partitions = get_shuffle_partitions(sharded_nodes.sparkSession)
    tile_keys = (*_SHARD_KEYS, "low_block", "high_block")
    return (
        replicate_to_tiles(sharded_nodes)
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, threshold),
            "node binary, first_id long, copies long, partners long, links long, parent long",
        )
    )


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = _to_normalized_matrix(tile["vector"])
    low_idx, high_idx = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("low_block", "high_block")
    )
    is_match = vectors[low_idx] @ vectors[high_idx].T >= threshold
    if np.array_equal(low_idx, high_idx):
        is_match = np.triu(is_match, 1)

    # A pair matches in every cell it shares, so deduplicate by counting it only in the lowest.
    cells = np.array(tile["cells"].to_pylist())
    for left_cells in cells[low_idx].T:
        earlier_cells = np.where(left_cells < tile["cell"][0].as_py(), left_cells, -1)
        rows = np.flatnonzero(is_match.any(axis=1) & (earlier_cells >= 0))
        for right_cells in cells[high_idx].T:
            is_match[rows] &= earlier_cells[rows, None] != right_cells

    row_idx, col_idx = np.nonzero(is_match)
    left, right = low_idx[row_idx], high_idx[col_idx]
    sources = np.r_[left, right]
    targets = np.r_[right, left]
    weights = tile["copies"].to_numpy()[targets]
    roots = merge_local_components(np.arange(len(tile)), left, right)
    return pa.table(
        {
            **{name: tile[name] for name in ("node", "first_id", "copies")},
            "partners": np.bincount(sources, minlength=len(tile)),
            "links": np.bincount(sources, weights, len(tile)).astype(np.int64),
            "parent": min_id_per_component(tile["first_id"].to_numpy(), roots),
        }
    )


def _build_local_graph(block: pa.Table) -> np.ndarray:
    """Return the union of the edges that have both endpoints in the block."""
    neighbour_lists = block["neighbours"].combine_chunks()
    targets = pc.index_in(neighbour_lists.flatten(), block["address"].combine_chunks())
    sources = pc.list_parent_indices(neighbour_lists).filter(targets.is_valid())
    return adjacency(sources.to_numpy(), targets.drop_null().to_numpy(), len(block))


def _build_audit_sample(
    nodes: DataFrame, num_nodes: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Run ``_count_exact_neighbours`` on a sample, growing it until enough are sparsely linked."""
    # Rank from the largest key, because the centroids are fitted on the smallest keys.
    quantile = (
        1 - (F.conv(F.hex(F.substring("node", 1, 6)), 16, 10).cast("long") + 1) / 2**48
    )
    approx_rank = F.floor(quantile * num_nodes)
    samples = []
    num_sparse = 0
    start = 0
    end = max(settings.audit_rows, 1)
    while start < end:
        queries = nodes.filter(approx_rank.between(start, end - 1)).select(
            "node", "family", "vector"
        )
        sample, metrics = materialize_with_metrics(
            _count_exact_neighbours(nodes, queries.toArrow(), threshold),
            "vector-audit",
            sparse=F.count_if(F.col("expected") <= SPARSE_NEIGHBOUR_THRESHOLD),
        )
        samples.append(sample)
        num_sparse += metrics["sparse"]
        if num_sparse >= settings.audit_sparse_rows or end >= num_nodes:
            break
        start = end
        end = min(AUDIT_GROWTH_FACTOR * end, settings.max_audit_rows)
    else:
        log.warning(
            "Only %d of about %d audited vectors are sparsely linked", num_sparse, start
        )
    return reduce(DataFrame.union, samples)


def _count_exact_neighbours(
    nodes: DataFrame, queries: pa.Table, threshold: float
) -> DataFrame:
    """Count each query's neighbours by brute force. Omit self-matches and unmatched queries."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_vectors = _to_normalized_matrix(queries["vector"])
        queries_by_family = _group_indices_by_family(queries)
        counts = np.zeros(len(queries), np.int64)
        for batch in _split_batches(batches):
            vectors = normalize_vectors(batch["vector"], query_vectors.shape[1])
            self_idx = (
                pc.index_in(batch["node"], queries["node"]).fill_null(-1).to_numpy()
            )
            for family, rows in _group_indices_by_family(batch).items():
                for query_idx in map(
                    list, batched(queries_by_family.get(family, ()), ROWS_AT_ONCE)
                ):
                    is_match = vectors[rows] @ query_vectors[query_idx].T >= threshold
                    counts[query_idx] += (
                        is_match & (self_idx[rows, None] != query_idx)
                    ).sum(axis=0)
        result = pa.table({"node": queries["node"], "count": counts})
        yield from result.filter(counts > 0).to_batches()

    partial_counts = nodes.select("node", "family", "vector").mapInArrow(
        count_partition, "node binary, count long"
    )
    return partial_counts.groupBy("node").agg(F.sum("count").alias("expected"))


def _compute_recall(search_results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the minimum of overall recall, mean per-node recall and mean sparse-node recall."""
    audit_counts = (
        search_results.join(F.broadcast(ground_truth), "node")
        .groupBy("node", "expected")
        .agg(F.sum("partners").alias("found"))
    )
    overall_recall = F.sum("found") / F.sum("expected")
    node_recall = F.col("found") / F.col("expected")
    sparse_recall = F.when(F.col("expected") <= SPARSE_NEIGHBOUR_THRESHOLD, node_recall)
    return audit_counts.select(
        F.least(overall_recall, F.avg(node_recall), F.avg(sparse_recall))
    ).first()[0]


def _group_indices_by_family(batch: pa.RecordBatch | pa.Table) -> dict[str, list[int]]:
    """Map each family to its row indices."""
    indices = {}
    for i, family in enumerate(batch["family"].to_pylist()):
        indices.setdefault(family, []).append(i)
    return indices


def _to_normalized_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(
        vectors.combine_chunks(), pc.max(pc.list_value_length(vectors)).as_py() or 0
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
