"""Readers for file-based inputs: saved API responses, raw CSV files and cleaned exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.errors import expecting_input
from chargelens.operators.columns import (
    find_missing_columns,
    flatten_structs,
    require_columns,
)
from chargelens.schemas import (
    COLUMN_DEFAULTS,
    REQUIRED_COLUMNS,
    STATION_DOCUMENT_SCHEMA,
    STATIONS_SCHEMA,
    TEXT,
)
from chargelens.sources.csv_files import read_csv
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_TABLE = "poi_raw"
EXPORT_ARCHIVE = "station_exports"


def read_poi_json(
    spark: SparkSession, path: str, country: str | None = None
) -> DataFrame:
    """Read station documents from files of one JSON array each, failing on malformed input.

    ``country`` applies the same filter as the registry API's request parameter.
    """
    with expecting_input(path):
        documents_df = spark.read.json(
            path, STATION_DOCUMENT_SCHEMA, multiLine=True, mode="FAILFAST"
        )
    if country is not None:
        documents_df = documents_df.filter(
            F.col("AddressInfo.Country.Title") == country
        )
    return documents_df


def read_raw(spark: SparkSession, data_dir: str, source: str = RAW_TABLE) -> DataFrame:
    """Read flattened raw station rows from a table, ``.csv`` or ``.json`` files in ``data_dir``.

    If ``row_no`` is missing, it is added as an ID that increases monotonically within each file.
    """
    if source.endswith(".csv"):
        raw_df = read_csv(spark, f"{data_dir}/{source}")
    elif source.endswith(".json"):
        raw_df = flatten_structs(read_poi_json(spark, f"{data_dir}/{source}"))
    else:
        raw_df = read_table(spark, data_dir, source)
    if "row_no" in raw_df.columns:
        return raw_df
    return raw_df.withColumn("row_no", F.monotonically_increasing_id())


def read_exports(
    spark: SparkSession,
    data_dir: str,
    exports: Sequence[str] = (),
    export_numbers: Mapping[str, int] | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read cleaned exports as string columns, keyed by ``export_no`` and ``line_no``.

    ``exports`` lists CSV files or published CSV tables in ``data_dir``, which may have reordered or
    missing columns. They are numbered in the order given unless ``export_numbers`` is provided.
    If ``exports`` is empty, the archive table is read instead.
    """
    if not exports:
        return read_table(spark, data_dir, EXPORT_ARCHIVE)
    snapshot = Store(spark, data_dir).snapshot()
    line_no = (F.monotonically_increasing_id() + 1).alias("line_no")
    export_dfs = []
    for position, name in enumerate(dict.fromkeys(exports), start=1):
        raw_df = read_csv(
            spark, snapshot.path(name), missing_marks=False, splittable=splittable
        )
        stations_df = _select_station_columns(raw_df, name)
        export_no = F.lit(export_numbers[name] if export_numbers else position).alias(
            "export_no"
        )
        export_dfs.append(stations_df.select(line_no, export_no, "*"))
    return reduce(DataFrame.union, export_dfs)


def _select_station_columns(df: DataFrame, export_name: str) -> DataFrame:
    """Select the station schema's columns as strings, filling missing columns with defaults."""
    df = df.toDF(*map(str.lower, df.columns)).withColumnRenamed("id", "station_id")
    require_columns(df, REQUIRED_COLUMNS, export_name)
    missing_columns = find_missing_columns(df, STATIONS_SCHEMA.names)
    if missing_columns:
        log.warning(
            "Columns absent from %s take their defaults: %s",
            export_name,
            ", ".join(missing_columns),
        )
    defaults = {
        name: F.lit(COLUMN_DEFAULTS.get(name)).cast(TEXT) for name in missing_columns
    }
    return df.withColumns(defaults).select(STATIONS_SCHEMA.names)
