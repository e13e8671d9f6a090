"""Builders for synthetic test rows and tables. Unspecified columns default to null."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "poi_responses",
    "poi_raw",
    "poi_feed",
    "station_exports",
    "stations",
    "connectors",
    "user_locations",
    "gazetteer",
    "county_aliases",
    "counties",
)

FIRST_POLL_TIME = datetime(2025, 3, 8)

COUNTY_ALIASES = [
    {"alias_name": name, "county": "Pest"} for name in ("Pest", "Pest megye")
]


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def create_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the named sample table."""
    schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{table}.parquet")
    scales = {
        field.name: field.type.scale
        for field in schema
        if pa.types.is_decimal(field.type)
    }

    def coerce_value(name: str, value: object) -> object:
        assert name in schema.names, f"{table} has no column {name}"
        is_decimal = name in scales and value is not None
        return round(Decimal(str(value)), scales[name]) if is_decimal else value

    typed_rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write one Parquet file per table to ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_files(data_dir: Path, table: str, *files: Sequence[dict]) -> str:
    """Append part files with increasing modification times to a table directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for rows in files:
        part_index = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{part_index:03d}.parquet"
        pq.write_table(create_arrow_table(table, rows), path)
        modified_at = FIRST_POLL_TIME.timestamp() + part_index
        os.utime(path, (modified_at, modified_at))
    return str(data_dir)


def list_data_files(output_dir: str, table: str) -> set[Path]:
    """Return the part files of a published table. Every write generates new file names."""
    return set(Path(output_dir, table).rglob("part-*"))


def evaluate(
    spark: SparkSession, expression: Callable[..., Column], *inputs: Sequence
) -> list:
    """Evaluate the expression for each row of the input columns."""
    names = [f"input_{i}" for i in range(len(inputs))]
    df = spark.createDataFrame(pa.table(dict(zip(names, map(list, inputs)))))
    return [row[0] for row in df.select(expression(*map(F.col, names))).collect()]


def station(
    station_id: int, latitude: float = 47.5, longitude: float = 19.0, **columns
) -> dict:
    """Build a row for an operational station with a tariff."""
    position = {"station_id": station_id, "latitude": latitude, "longitude": longitude}
    return {**position, "is_operational": True, "usage_cost": "99 Ft/kWh", **columns}


def place(place_id: int, latitude: float, longitude: float, **address: str) -> dict:
    return {
        "place_id": place_id,
        "latitude": latitude,
        "longitude": longitude,
        "address": address,
    }


def build_export_lines(*exports: Sequence[dict]) -> list[dict]:
    """Build numbered lines for the given exports, with valid coordinates by default."""
    lines = [
        {"export_no": export_no, "latitude": "47.5", "longitude": "19.0", **line}
        for export_no, export in enumerate(exports, start=1)
        for line in export
    ]
    return [{"line_no": line_no, **line} for line_no, line in enumerate(lines, start=1)]


def delivery(
    delivery_id: int,
    station_id: int,
    hour_offset: float,
    is_operational: bool | None,
    **columns,
) -> dict:
    """Build a feed row for a station, fetched ``hour_offset`` hours after the first poll."""
    return {
        "delivery_id": delivery_id,
        "station_id": station_id,
        "fetched_at": FIRST_POLL_TIME + timedelta(hours=hour_offset),
        "status_type": {"is_operational": is_operational},
        **columns,
    }
