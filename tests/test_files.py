"""Tests for CSV and JSON I/O and the clustered layout. All file content is synthetic."""

from __future__ import annotations

import csv
import json
from itertools import product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from chargelens.errors import MissingInputError, SchemaError
from chargelens.operators.cleaning import build_core_table
from chargelens.operators.columns import flatten_structs, select_core_columns
from chargelens.plans import cleaning
from chargelens.schemas import LONG, TEXT, build_schema
from chargelens.sources.county_names import build_hungarian_aliases
from chargelens.sources.csv_files import read_csv, write_csv
from chargelens.sources.registry_files import read_exports, read_poi_json
from chargelens.sources.tables import create_local_dataframe
from tests.awkward import TEXTS
from tests.builders import COUNTY_ALIASES, place, station, write_tables

DOCUMENTS = [
    {
        "ID": 2,
        "AddressInfo": {
            "StateOrProvince": "Pest megye",
            "Country": {"Title": "Hungary"},
        },
        "UsageCost": "AC: 115 Ft/kWh",
        "NumberOfPoints": 2,
        "StatusType": {"IsOperational": True},
        "Connections": [
            {"ID": 20, "Comments": 'says "None",\nit\'s fine', "Level": None}
        ],
    },
    {
        "ID": 1,
        "AddressInfo": {
            "Latitude": 47.9,
            "Longitude": 20.37,
            "Country": {"Title": "Hungary"},
        },
    },
    {"AddressInfo": {"StateOrProvince": "Wien", "Country": {"Title": "Austria"}}},
]


def test_csv_text_round_trips_with_spark_and_python_readers(spark, tmp_path):
    short_texts = (
        "".join(chars)
        for size in range(1, 5)
        for chars in product('"\\,\r\n a', repeat=size)
    )
    texts = dict(enumerate([*filter(None, TEXTS), *short_texts]))
    schema = build_schema(first=TEXT, number=LONG, last=TEXT)
    rows = [
        {"first": text, "number": number, "last": text}
        for number, text in texts.items()
    ]
    write_csv(create_local_dataframe(spark, rows, schema), str(tmp_path / "out"))

    round_trip_df = read_csv(spark, str(tmp_path / "out"), schema, missing_marks=False)
    assert [row.asDict() for row in round_trip_df.orderBy("number").collect()] == rows
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            for record in csv.DictReader(file):
                assert record["first"] == record["last"] == texts[int(record["number"])]


@pytest.fixture
def loose_files(tmp_path):
    (tmp_path / "saved.json").write_text(json.dumps(DOCUMENTS, indent=1))
    pd.json_normalize(DOCUMENTS).to_csv(tmp_path / "raw.csv", index=False)
    eger = place(1, 47.9, 20.38, county="Heves vármegye", town="Eger", postcode="3300")
    return write_tables(tmp_path, gazetteer=[eger], county_aliases=COUNTY_ALIASES)


@pytest.mark.parametrize("source", ["saved.json", "raw.csv"])
def test_cleaning_reads_json_and_csv_sources(spark, loose_files, source):
    columns = (
        "station_id",
        "county",
        "postal_code",
        "num_charging_points",
        "ac_price_huf_kwh",
    )
    stations_df = cleaning.clean_stations(spark, loose_files, source=source).select(
        *columns
    )
    assert sorted(stations_df.collect()) == [
        (1, "Heves", 3300, None, None),
        (2, "Pest", None, 2, 115),
    ]
    (connector,) = cleaning.clean_connections(
        spark, loose_files, source=source
    ).collect()
    assert (connector.station_id, connector.comments) == (2, 'says "None",\nit\'s fine')


def test_read_poi_json_filters_by_country(spark, loose_files):
    path = f"{loose_files}/saved.json"
    assert [row.ID for row in read_poi_json(spark, path, "Hungary").collect()] == [2, 1]
    assert [row.ID for row in read_poi_json(spark, path, "Austria").collect()] == [None]


def test_invalid_or_missing_exports_raise_with_file_name(spark, tmp_path):
    (tmp_path / "flat.csv").write_text("ID,latitude\n1,47.5\n")
    with pytest.raises(SchemaError, match="flat.csv lacks longitude"):
        read_exports(spark, str(tmp_path), ["flat.csv"])
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_exports(spark, str(tmp_path), ["absent.csv"])


def test_flatten_structs_recurses_and_preserves_arrays(spark, caplog):
    nested_df = spark.sql(
        "SELECT struct(struct(struct(7 AS d) AS c, array(1, 2) AS list) AS b) AS a"
    )
    flat_df = flatten_structs(nested_df)
    assert flat_df.first().asDict() == {"a.b.c.d": 7, "a.b.list": [1, 2]}
    assert select_core_columns(flat_df, {"a.b.c.d": "d", "a.gone": "gone"}).columns == [
        "d"
    ]
    assert "a.gone" in caplog.text


def test_missing_core_columns_are_logged_and_set_to_null(spark, caplog):
    row = build_core_table(spark.sql("SELECT 1L AS row_no, 7L AS id")).first()
    assert (row.station_id, row.usage_cost) == (7, None)
    assert "usage_cost" in caplog.text


def test_built_in_aliases_cover_all_twenty_counties(spark):
    aliases = dict(build_hungarian_aliases(spark).collect())
    assert len(set(aliases.values()) - {None}) == 20
    assert (aliases["Csongrád megye"], aliases["Hungary"]) == ("Csongrád-Csanád", None)
