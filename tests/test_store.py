"""Tests that outputs are committed atomically and scratch data uses the shared directory."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from chargelens.errors import ConfigurationError, MissingInputError, WriteError
from chargelens.schemas import LONG, TEXT, build_schema
from chargelens.sources.filesystem import HadoopDirectory
from chargelens.sources.keyed_tables import KeyedTable
from chargelens.sources.scratch import new_scratch_path, get_scratch_dir
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, create_local_dataframe
from tests.builders import list_data_files
from tests.task_metrics import recording_tasks


@pytest.fixture
def store(spark, output_dir):
    return Store(spark, output_dir)


@pytest.fixture
def table(spark):
    def build_df(values_by_id):
        rows = [{"value": value, "id": key} for key, value in values_by_id.items()]
        return create_local_dataframe(
            spark, rows, build_schema(value=TEXT, id=LONG)
        ).coalesce(1)

    return build_df


def collect_sorted_rows(df):
    return sorted((row.id, row.value) for row in df.collect())


def test_readers_see_only_last_successful_commit(spark, store, table):
    for rows in ({1: "first"}, {2: "second", 3: "second"}):
        with store.transaction() as txn:
            assert txn.replace("t", table(rows)) == len(rows)
    failing_df = spark.range(1).select(
        F.raise_error("on purpose").cast("string").alias("value")
    )
    with pytest.raises(WriteError), store.transaction() as txn:
        txn.notes["done"] = True
        txn.replace_all({"t": table({1: "third"}), "u": failing_df})

    expected = [(2, "second"), (3, "second")]
    assert collect_sorted_rows(spark.read.parquet(f"{store.root}/t")) == expected
    assert collect_sorted_rows(read_table(spark, store.root, "t")) == expected
    assert (list(store.snapshot()), store.snapshot().notes) == (["t"], {})
    assert [path.name for path in Path(store.root).glob("[!_]*")] == ["t"]
    assert len(list(Path(store.root, "_commits").glob("*.json"))) == 1


@pytest.mark.parametrize("renames_done", range(6))
def test_interrupted_commit_is_recovered_on_read(
    store, table, monkeypatch, renames_done
):
    monkeypatch.setattr("chargelens.sources.tables.COMMIT_WAIT_SECONDS", 0.1)
    original_move = HadoopDirectory.move
    call_counter = count()

    def move_or_fail(*args):
        if next(call_counter) == renames_done:
            raise RuntimeError("Stopped by the test")
        original_move(*args)

    with store.transaction() as txn:
        txn.replace_all({"t": table({1: "old"}), "log": table({1: "old"})})
    with patch.object(HadoopDirectory, "move", move_or_fail), pytest.raises(
        RuntimeError
    ):
        with store.transaction() as txn:
            txn.replace("t", table({2: "new"}))
            txn.append("log", table({2: "new"}))
    assert collect_sorted_rows(read_table(store.spark, store.root, "t")) == [(2, "new")]
    assert collect_sorted_rows(store.read("log")) == [(1, "old"), (2, "new")]


def test_unmanaged_directory_is_not_overwritten(store, table):
    Path(store.root, "t").mkdir(parents=True)
    with pytest.raises(WriteError, match="left alone"), store.transaction() as txn:
        txn.replace("t", table({1: "new"}))


def test_second_concurrent_commit_is_rejected(store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.commit()
    with pytest.raises(WriteError, match="Another writer"):
        second_txn.commit()


def test_upsert_rewrites_only_affected_partitions(spark, store, table):
    keyed_table = KeyedTable("t", ["id"], {"tens": "id div 10"})
    with store.transaction() as txn:
        txn.replace("t", table({1: "a", 2: "a", 11: "a", 21: "a"}))
    with store.transaction() as txn:
        assert keyed_table.upsert(txn, table({1: "b", 12: "b"})) == 2
    with store.transaction() as txn:
        txn.append("t", table({13: "c", 31: "c"}))
    files_before = list_data_files(store.root, "t/tens=1")
    with store.transaction() as txn:
        keyed_table.upsert(
            txn, table({1: None, 41: "d"}), outdated=table({2: "a", 21: "a"})
        )

    expected = [(1, None), (11, "a"), (12, "b"), (13, "c"), (31, "c"), (41, "d")]
    assert collect_sorted_rows(spark.read.parquet(f"{store.root}/t")) == expected
    assert store.read("t").columns == ["value", "id"]
    assert list_data_files(store.root, "t/tens=1") == files_before
    result = keyed_table.lookup(store.snapshot(), table(dict.fromkeys([11, 19, 99])))
    assert collect_sorted_rows(result) == [(11, "a")] and len(
        result.inputFiles()
    ) == len(files_before)


def test_partition_writes_and_rewrites_do_not_buffer_rows(
    spark, store, table, tmp_path
):
    keyed_table = KeyedTable("t", ["id"], {"parity": "id % 2"})
    row_count = 100_000
    width = 1000
    wide_df = spark.range(row_count, numPartitions=1).withColumn(
        "value", F.rpad("id", width, ".")
    )
    with recording_tasks(spark, tmp_path / "events") as tasks:
        with store.transaction() as txn:
            keyed_table.replace(txn, wide_df)
        with store.transaction() as txn:
            keyed_table.upsert(txn, table({1: "new", 2: "new"}))

    assert max(task["Peak Execution Memory"] for task in tasks) < row_count * width / 10
    assert store.read("t").count() == row_count
    assert collect_sorted_rows(store.read("t").filter(F.length("value") != width)) == [
        (1, "new"),
        (2, "new"),
    ]


def test_single_task_writes_unsorted_rows_to_many_partitions(store, table):
    rows = dict.fromkeys(range(120), "a")
    with store.transaction() as txn:
        txn.replace("t", table(rows), partition_by={"rest": "id % 40"})
    assert len(txn.partitions("t")) == 40
    assert collect_sorted_rows(txn.read("t")) == list(rows.items())
    assert collect_sorted_rows(txn.read("t", [7])) == [(7, "a"), (47, "a"), (87, "a")]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="stations.parquet"):
        read_table(spark, str(tmp_path), "stations")


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = Path(new_scratch_path(spark, "trial").removeprefix("file:"))
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
