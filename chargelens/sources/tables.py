"""List and read the tables in a data directory.

A table is either a Parquet file or directory named ``<table>.parquet``, or a table that a job has
committed there. One job's output location can therefore be the next job's data directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chargelens.errors import MissingInputError, expecting_input
from chargelens.sources.filesystem import HadoopDirectory
from chargelens.sources.store import Store

# A commit still pending after this timeout is considered abandoned.
COMMIT_WAIT_SECONDS = 60

_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}{_SUFFIX}"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of all tables in ``data_dir``."""
    parquet_tables = (
        name.removesuffix(_SUFFIX)
        for name in HadoopDirectory(spark, data_dir).names(f"*{_SUFFIX}")
    )
    return sorted(
        {*parquet_tables, *Store(spark, data_dir).snapshot(COMMIT_WAIT_SECONDS)}
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Files are listed eagerly, so later actions never see a different version."""
    snapshot = Store(spark, data_dir).snapshot(COMMIT_WAIT_SECONDS)
    if name in snapshot:
        return snapshot.read(name)
    path = table_path(data_dir, name)
    if not HadoopDirectory(spark, str(data_dir)).exists(name + _SUFFIX):
        raise MissingInputError(f"No input found at {path}")
    with expecting_input(path):
        return spark.read.parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small local relation via Arrow; a plain list would be read through Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores to parallelize expensive parsing.

    A large input has more splits than the cluster has cores and is returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism)
