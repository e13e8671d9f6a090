"""Tests for the shared expression, batching, salting and connected-component helpers."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations_with_replacement, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargelens.llm.batches import rebatch_by_group
from chargelens.llm.components import label_components
from chargelens.llm.expressions import merged_spans, running_totals
from chargelens.llm.skew import assign_blocks, replicate_to_tiles, lookup_join
from tests.builders import evaluate
from tests.llm.corpus import find_connected_components


def test_running_totals_across_array_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in range(1, 35)]
    assert evaluate(spark, running_totals, arrays) == [
        list(accumulate(array)) for array in arrays
    ]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [(0, 10), (2, 3), (5, 12), (12, 13), (14, 15), (20, 30), (20, 31)]
    (merged,) = evaluate(
        spark, merged_spans, [[{"start": start, "end": end} for start, end in spans]]
    )
    assert [(span.start, span.end) for span in merged] == [(0, 13), (14, 15), (20, 31)]


def test_rebatch_does_not_split_groups():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 4, 5, 6, 6]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=4)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], 2)
    ]
    assert sum(keys_per_batch, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(keys_per_batch)
    )


@pytest.mark.usefixtures("salted_joins")
def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(300).withColumn("key", F.greatest("id", F.lit(200)))
    lookup_df = (
        df.filter("id < 290")
        .groupBy("key")
        .agg(F.count("*").alias("key_rows"), F.min("id"))
    )
    joined_df = lookup_join(df, lookup_df, ["key"], F.col("id")).withColumn(
        "task", F.spark_partition_id()
    )
    rows_by_id = {row.id: row for row in joined_df.collect()}
    assert [rows_by_id[n]["min(id)"] for n in range(300)] == [0] * 201 + [
        *range(201, 290)
    ] + [None] * 10
    assert len({row.task for row in rows_by_id.values() if row.key == 200}) == 4


def test_skewed_group_gets_one_bounded_tile_per_block_pair(spark):
    df = spark.range(205).withColumn("key", F.floor(F.col("id") / 200))
    tiled_rows = replicate_to_tiles(
        assign_blocks(df, ["key"], F.col("id"), 50)
    ).collect()
    tile_sizes = Counter((row.key, row.low_block, row.high_block) for row in tiled_rows)
    assert tile_sizes.pop((1, 0, 0)) == 5
    assert {tile[1:] for tile in tile_sizes} == set(
        combinations_with_replacement(range(4), 2)
    )
    assert max(tile_sizes.values()) < 130


def test_labels_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = Random(1)
    edges = [*pairwise(range(40)), *pairwise(rng.sample(range(100, 160), 60))]
    edges += [(299, leaf) for leaf in range(200, 299)]
    edges += [tuple(rng.sample(range(-90, 0), 2)) for _ in range(60)]
    table = pa.table({"node": list(map(max, edges)), "parent": list(map(min, edges))})
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = label_components(spark.createDataFrame(table)).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
