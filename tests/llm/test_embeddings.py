"""Tests for near-duplicate embedding clustering against a brute-force pairwise reference."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from chargelens.llm import embeddings, jobs, proximity_graph
from chargelens.llm.embeddings import IndexSettings, LowRecallError
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_df,
    find_connected_components,
    with_conflicting_columns,
)

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def generate_clustered_vectors(num_singletons, num_pairs, cluster_sizes, cosine):
    """Generate pairs, then singletons, then clusters whose centroids are not included."""
    rng = np.random.default_rng(2)
    base_vectors = normalise(rng.normal(size=(num_pairs + num_singletons, 64)))
    centroids = np.repeat(
        normalise(rng.normal(size=(len(cluster_sizes), 64))), cluster_sizes, axis=0
    )
    vectors = [
        rotate_vectors(rng, base_vectors[:num_pairs], cosine),
        base_vectors,
        rotate_vectors(rng, centroids, 0.99),
    ]
    return np.vstack(vectors).astype(np.float32)


def cluster_vectors(spark, vectors, index_settings):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": 1}
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    groups_df = embeddings.find_near_duplicate_groups(
        create_df(spark, rows, VECTOR_SCHEMA), settings=index_settings
    )
    return groups_df.orderBy("vec_id").toPandas()


def assert_expected_components(actual, num_singletons, num_pairs, cluster_sizes):
    assert actual.n_links[:num_pairs].sum() == num_pairs
    cluster_sizes = np.array([1] * num_singletons + cluster_sizes)
    first_ids = 2 * num_pairs + np.cumsum(cluster_sizes) - cluster_sizes
    assert actual.n_links.tolist() == [
        *[1] * 2 * num_pairs,
        *np.repeat(cluster_sizes - 1, cluster_sizes),
    ]
    assert actual.component_id.tolist() == [
        *range(num_pairs),
        *range(num_pairs),
        *np.repeat(first_ids, cluster_sizes),
    ]


@pytest.fixture(scope="module")
def planted():
    """Return synthetic vector rows and their ground-truth adjacency matrix.

    Covers pairs on either side of the threshold, dense and loose clusters, duplicates and a chain.
    """
    rng = np.random.default_rng(1)
    base_vectors = normalise(rng.normal(size=(900, 64)))
    chain = [base_vectors[0]]
    for _ in range(10):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[100:250], 0.931),
            rotate_vectors(rng, base_vectors[300:350], 0.929),
            rotate_vectors(rng, base_vectors[[1] * 400], 0.995),
            rotate_vectors(rng, base_vectors[[2] * 60], 0.965),
            base_vectors[[3] * 40] * 4,
            chain[1:],
        ]
    ).astype(np.float32)
    labels = np.where(np.arange(len(vectors)) % 10, 1, 2)
    unit_vectors = normalise(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, (vector, label) in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]
    return rows, adjacency


@pytest.mark.parametrize(
    "index", [IndexSettings(), IndexSettings(shard_rows=300, block_rows=200)]
)
def test_high_recall_with_no_false_positives(spark, planted, index):
    rows, adjacency = planted
    groups_df = embeddings.find_near_duplicate_groups(
        create_df(spark, rows, VECTOR_SCHEMA), settings=index
    )
    actual = groups_df.orderBy("vec_id").toPandas()
    expected = adjacency.sum(axis=1)
    assert (actual.n_links <= expected).all()
    assert (actual.n_links == expected)[expected > 0].mean() >= 0.98
    assert actual.audited_recall[0] >= 0.98

    components = find_connected_components(
        range(len(rows)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert all(
        components[row.vec_id] == components[row.component_id]
        for row in actual.itertuples()
    )
    assert (actual.component_id == actual.vec_id.map(components)).mean() >= 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_pair_in_multiple_cells_is_counted_once(spark):
    cluster_spec = 1700, 150, [40, 60, 100, 800]
    actual = cluster_vectors(
        spark,
        generate_clustered_vectors(*cluster_spec, 0.98),
        IndexSettings(min_recall=0),
    )
    assert_expected_components(actual, *cluster_spec)


@pytest.mark.parametrize("block_rows", [1536, 400])
def test_finds_pairs_in_same_cell_as_clusters_without_centroids(spark, block_rows):
    cluster_spec = 500, 100, [40, 100, 300]
    single_cell = IndexSettings(shard_rows=4000, block_rows=block_rows, min_recall=0)
    assert_expected_components(
        cluster_vectors(
            spark, generate_clustered_vectors(*cluster_spec, 0.94), single_cell
        ),
        *cluster_spec,
    )


def test_audit_measures_recall_and_rebuilds_or_rejects_low_recall_index(spark, planted):
    rows, adjacency = planted
    input_df = create_df(spark, rows[:1050], VECTOR_SCHEMA)
    low_recall_settings = IndexSettings(
        overlap=1, shard_rows=99, sample_rows=99, audit_rows=1050, min_recall=0.9
    )
    lenient_settings = replace(low_recall_settings, min_recall=0)
    actual = embeddings.find_near_duplicate_groups(
        input_df, settings=lenient_settings
    ).collect()
    true_recall = sum(row.n_links for row in actual) / adjacency[:1050, :1050].sum()
    assert actual[0].audited_recall == pytest.approx(true_recall)
    with pytest.raises(LowRecallError):
        embeddings.find_near_duplicate_groups(
            input_df, settings=replace(low_recall_settings, attempts=1)
        )
    assert (
        embeddings.find_near_duplicate_groups(input_df, settings=low_recall_settings)
        .first()
        .audited_recall
        >= 0.9
    )


def test_large_cluster_does_not_inflate_audited_recall(spark):
    neighbour_counts = [(999, 999)] * 1000 + [(1, 1)] * 54 + [(0, 1)] * 26
    rows = [(node, *counts) for node, counts in enumerate(neighbour_counts)]
    nodes_df = spark.createDataFrame(rows, "node long, partners long, expected long")
    recall = embeddings._compute_recall(
        nodes_df.drop("expected"), nodes_df.drop("partners")
    )
    assert recall == pytest.approx(54 / 80)


def test_audit_expands_sample_until_it_has_enough_pairs(spark):
    low_recall_settings = IndexSettings(
        overlap=1, shard_rows=99, sample_rows=99, audit_rows=100, min_recall=0
    )
    actual = cluster_vectors(
        spark, generate_clustered_vectors(1400, 40, [2], 0.931), low_recall_settings
    )
    true_recall = actual.n_links.sum() / 82
    assert true_recall < 0.9
    assert actual.audited_recall[0] == pytest.approx(true_recall)


def test_audited_recall_is_null_when_sample_has_no_pairs(spark, caplog):
    vectors = np.random.default_rng(3).normal(size=(200, 64))
    actual = cluster_vectors(
        spark, vectors, IndexSettings(audit_rows=1, max_audit_rows=10)
    )
    assert actual.audited_recall.isna().all()
    assert "Only 0 of about 10 audited vectors" in caplog.text


def test_robust_prune_drops_occluded_neighbour():
    angles = np.radians([0, 10, 12, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = proximity_graph.robust_prune(
        vectors, np.array([0]), np.array([[3, 2, 1, 1, 0]]), 1.2, 3
    )
    assert neighbours.tolist() == [[1, 3, proximity_graph.NO_NODE]]


@pytest.mark.usefixtures("salted_joins")
def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ] * 2
    inputs = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    inputs += [(20, [1, 1], None), (21, [1, 1], None), (None, [1, 1], 1)]
    inputs += [(22, [1, 1, 0], 1), (23, [1, 1], 2), (24, [2], 1), (25, [-2], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in inputs]
    inputs += [
        (31, [1, 1], 1),
        (31, [1, 1], 1),
        (30, [3e38, 3e38], 1),
        (32, [1e-40, 1e-40], 1),
    ]
    expected += [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (32, 3, 30, False),
    ]
    rows = [dict(zip(VECTOR_SCHEMA.names, row)) for row in inputs]
    groups_df = embeddings.find_near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    )
    assert_same_rows(groups_df.drop("audited_recall").collect(), expected)


def test_sample_vectors_have_no_near_duplicates(spark, sample_dir):
    actual = jobs.embedding_groups(spark, sample_dir).drop("audited_recall").collect()
    assert sorted(actual) == [(vec_id, 0, vec_id, True) for vec_id in range(500)]


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.find_near_duplicate_groups(
            create_df(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )
