"""Test shard assignment against a pure Python sort."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from chargelens.llm import jobs, sharding
from tests.builders import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    document,
    create_df,
    build_edge_case_documents,
    with_conflicting_columns,
)


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def compute_max_boundary_error(rows, n_shards):
    cumulative_sizes = [
        sum(row.size for row in rows if row.shard <= n) for n in range(n_shards)
    ]
    return max(
        abs(size - cumulative_sizes[-1] * n / n_shards)
        for n, size in enumerate(cumulative_sizes, 1)
    )


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir):
    rows = jobs.shard_assignments(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert compute_max_boundary_error(rows, 16) <= max(row.size for row in rows) / 2


@pytest.mark.parametrize("tolerance", [0, 0.05])
def test_range_partitions_skewed_keys_into_balanced_shards(spark, tolerance):
    rng = Random(1)
    ids = [-(2**63), *range(-400, 400), *range(10**15, 10**15 + 400), 2**63 - 1]
    input_df = create_df(
        spark, [document(doc_id, "é" * rng.randrange(50)) for doc_id in ids]
    )
    rows = sharding.assign_shards(
        input_df, 7, F.col("doc_id"), tolerance, part_bytes=3000
    ).collect()
    assert [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ] == ids
    assert_contiguous_slots(rows)
    assert compute_max_boundary_error(rows, 7) <= max(
        50, tolerance * sum(row.size for row in rows) / 7
    )


def test_splits_large_duplicate_group_and_shuffles_text_once(spark, capsys, tmp_path):
    texts = [f"{doc_id if doc_id % 2 else 0:09d}" for doc_id in range(800)]
    sharded_df = sharding.assign_shards(
        create_df(spark, list(map(document, range(800), texts))), 8
    )
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.shard for row in written_rows) == dict.fromkeys(range(8), 100)


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    rows = sharding.assign_shards(
        with_conflicting_columns(create_df(spark, build_edge_case_documents())), 16
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.size, row.key) for row in rows],
        [
            (row["doc_id"], row["text"], len((row["text"] or "").encode()) + 1, "given")
            for row in build_edge_case_documents()
        ],
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} <= set(range(16))


def test_handles_single_shard_and_empty_input(spark):
    assert_contiguous_slots(
        sharding.assign_shards(
            create_df(spark, build_edge_case_documents()), 1
        ).collect()
    )
    assert sharding.assign_shards(create_df(spark, []), 16).collect() == []
