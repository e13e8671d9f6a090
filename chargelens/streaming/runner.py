"""Streaming file sources and exactly-once micro-batch commits to a store."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from chargelens.errors import ConfigurationError, expecting_input
from chargelens.operators.columns import require_columns
from chargelens.sources.filesystem import HadoopDirectory
from chargelens.sources.scratch import materialize
from chargelens.sources.store import Store, Transaction

# Split a large backlog into more micro-batches to limit the work lost when a query stops.
MAX_FILES_PER_BATCH = 10_000

# By default Spark ignores files whose modification time is over a week older than the newest.
MAX_FILE_AGE = "36500d"


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    with expecting_input(landing_dir):
        return reader.schema(schema).parquet(landing_dir)


def stream_table(
    store: Store, name: str, path: str, schema: StructType, key: str, num_batches: int
) -> DataFrame:
    """Stream a Parquet table, splitting its current data into about ``num_batches`` micro-batches.

    A directory is streamed in place, including files added later. A single file cannot be split
    across batches, so its rows are copied to multiple landing files in the store. If that file has
    changed since the last run, rows with a new ``key`` are appended.
    """
    spark = store.spark
    source = HadoopDirectory(store.spark, path)
    with expecting_input(path):
        require_columns(spark.read.parquet(path), schema.names, path)
    landing_table = f"_streams/{name}_input"
    fingerprint = source.file_stamp()
    stream_location = landing_table if fingerprint else source.location()
    with store.transaction() as transaction:
        last_run = transaction.notes.setdefault("sources", {}).setdefault(name, {})
        if last_run.setdefault("followed", stream_location) != stream_location:
            raise ConfigurationError(
                f"{store.root} has been following {last_run['followed']}; "
                f"{path} needs an output location of its own."
            )
        if fingerprint and last_run.get("file") != [source.location(), *fingerprint]:
            _write_landing_files(
                transaction,
                landing_table,
                spark.read.schema(schema).parquet(path),
                key,
                num_batches,
            )
            last_run["file"] = [source.location(), *fingerprint]
    input_dir = transaction.path(landing_table) if fingerprint else path
    num_files = len(spark.read.schema(schema).parquet(input_dir).inputFiles())
    return read_landing(
        spark,
        input_dir,
        schema,
        min(math.ceil(num_files / num_batches), MAX_FILES_PER_BATCH),
    )


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each micro-batch and its batch ID in one transaction.

    On restart Spark replays the unfinished batch, which is skipped if its ID was already committed.
    The query stops after processing all available data, unless ``trigger_interval`` is set.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        transaction = store.begin()
        last_batch_ids = transaction.notes.setdefault("last_batches", {})
        if batch_id <= last_batch_ids.get(name, -1):
            # Upstream stateful operators still need the batch to be fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(batch_df, transaction)
        last_batch_ids[name] = batch_id
        transaction.commit()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def _write_landing_files(
    transaction: Transaction, name: str, df: DataFrame, key: str, num_files: int
) -> None:
    if name in transaction:
        df = materialize(
            df.join(transaction.read(name), key, "left_anti"), "unseen-rows"
        )
    options = {"maxRecordsPerFile": str(math.ceil(df.count() / num_files))}
    transaction.append(name, df, parquet_options=options)
