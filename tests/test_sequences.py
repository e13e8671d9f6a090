"""Tests that sliced windows match a full per-key sort and distribute skewed keys across tasks."""

from __future__ import annotations

from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from chargelens.operators import sequences
from chargelens.schemas import LONG, TEXT, TIMESTAMP, build_schema
from chargelens.sources.tables import create_local_dataframe
from tests.builders import FIRST_POLL_TIME
from tests.comparison import assert_same_rows

SCHEMA = build_schema(key=LONG, time=TIMESTAMP, number=LONG, value=TEXT)
KEY, ORDER = ["key"], ["time", "number"]


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 16)
    monkeypatch.setattr(sequences, "SLICES_PER_SHUFFLE_PARTITION", 50)


@pytest.fixture(scope="module")
def histories():
    """Return ordered rows by key, covering short runs, multi-slice runs and many small groups."""
    rng, by_key = Random(5), {}
    specs = {1: (900, 0.5), 2: (900, 0.01), None: (200, 0)} | dict.fromkeys(
        range(3, 90), (4, 0.5)
    )
    for key, (row_count, change_probability) in specs.items():
        time, value, by_key[key] = FIRST_POLL_TIME, None, []
        for number in range(row_count):
            time += timedelta(microseconds=rng.choice([0, 1, 10**9]))
            if rng.random() < change_probability:
                value = rng.choice([None, "", "a"])
            by_key[key].append(
                {"key": key, "time": time, "number": number, "value": value}
            )
    return by_key


@pytest.fixture(scope="module")
def with_copies(spark, histories):
    """Return all rows in random order with duplicates; one row makes up a third of the data."""
    rng = Random(6)
    rows = [row for history in histories.values() for row in history]
    rows += rng.sample(rows, 200) + [histories[1][400]] * 1200
    rng.shuffle(rows)
    return create_local_dataframe(spark, rows, SCHEMA).checkpoint()


def test_previous_rows(with_copies, histories):
    result = sequences.with_previous(with_copies, KEY, ORDER, ["number"])
    expected = [
        (key, row["number"], row["number"] - 1 if row["number"] else None)
        for key, history in histories.items()
        for row in history
    ]
    assert_same_rows(
        result.select("key", "number", "previous.number").collect(), expected
    )


def test_runs_group_consecutive_equal_values(with_copies, histories):
    expected = []
    for key, history in histories.items():
        for run_no, (value, run) in enumerate(
            groupby(history, itemgetter("value")), start=1
        ):
            numbers = [row["number"] for row in run]
            next_start = numbers[-1] + 1 if numbers[-1] + 1 < len(history) else None
            expected.append((key, run_no, value, numbers[0], len(numbers), next_start))
    result = sequences.runs(with_copies, KEY, ORDER, ["value"])
    columns = ("key", "run_no", "value", "number", "run_length", "next_run.number")
    assert_same_rows(result.select(*columns).collect(), expected)


def test_running_totals(with_copies, histories):
    result = sequences.with_running_total(
        with_copies.distinct(), KEY, ORDER, F.col("number")
    )
    expected = [
        (key, number, sum(range(number)), sum(range(len(history))))
        for key, history in histories.items()
        for number in range(len(history))
    ]
    columns = ("key", "number", "total_before", "key_total")
    assert_same_rows(result.select(*columns).collect(), expected)


def test_slice_boundary_row_values_are_not_inlined_in_plan(spark, capsys):
    df = spark.range(2000).select(
        "id", F.lit(1).alias("key"), F.lit("long text").alias("value")
    )
    result = sequences.with_previous(df.checkpoint(), KEY, ["id"], ["value"])
    result.explain("extended")
    assert "long text" not in capsys.readouterr().out
    assert result.filter("previous.value = 'long text'").count() == 1999


def test_skewed_key_is_distributed_across_tasks(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    )
    skewed_df = spark.range(40_000).withColumn("key", F.col("id") * 0)
    result = sequences.with_previous(skewed_df, KEY, ["id"], ["id"])
    row_counts = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 40_000
    assert max(row_counts) < 40_000 / 4
