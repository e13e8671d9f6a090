"""Tests for job side effects: persisted outputs and log messages."""

from __future__ import annotations

import logging
from datetime import date
from pathlib import Path

import pytest

from chargelens.errors import MissingInputError
from chargelens.plans import acquisition, cleaning, history, loading, pricing
from chargelens.sources.store import Store
from tests.builders import (
    COUNTY_ALIASES,
    FIRST_POLL_TIME,
    delivery,
    build_export_lines,
    place,
    station,
    write_tables,
)

RAW_ROWS = [
    {
        "row_no": 1,
        "state_or_province": "Pest",
        "operator_title": "Amper.hu",
        "postcode": "2000",
    },
    {"row_no": 2, "state_or_province": "Atlantis"},
]


@pytest.fixture(autouse=True)
def info_is_logged(caplog):
    caplog.set_level(logging.INFO, "chargelens")


def test_cleaning_exports_tables_and_reports_dropped_rows(
    spark, tmp_path, output_dir, caplog
):
    data_dir = write_tables(
        tmp_path, poi_raw=RAW_ROWS, gazetteer=[], county_aliases=COUNTY_ALIASES
    )
    cleaning.clean_stations(spark, data_dir, output_dir)
    for table, operator in (
        ("priced_stations", "Amper.hu"),
        ("cleaned_stations", "Amperhu"),
    ):
        exported_df = spark.read.csv(str(Path(output_dir, table)), header=True)
        assert exported_df.select("operator", "notes").collect() == [
            (operator, "Missing data")
        ]
    assert Store(spark, output_dir).snapshot().notes["rows_without_county"] == 1
    assert "Dropped 1 of 2 rows for lack of a county" in caplog.messages

    cleaning.clean_geography(spark, data_dir)
    assert caplog.messages[-1].endswith("of the rest, 1 lack a city and 0 a postcode")


def test_cleaning_raises_when_alias_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="county_aliases"):
        cleaning.clean_stations(
            spark, write_tables(tmp_path, poi_raw=RAW_ROWS, gazetteer=[])
        )


def test_invalid_responses_are_quarantined_with_a_reason(spark, tmp_path, output_dir):
    # The last three bodies are intentionally invalid.
    bodies = enumerate(['[{"ID": 1}]', '[{"ID": 2}', "<html>", None])
    responses = [
        {"response_id": n, "fetched_at": FIRST_POLL_TIME, "body": body}
        for n, body in bodies
    ]
    acquisition.acquire_stations(
        spark, write_tables(tmp_path, poi_responses=responses), output_dir
    )
    quarantine_df = Store(spark, output_dir).read("bad_responses").drop("fetched_at")
    assert sorted(quarantine_df.collect()) == [
        (1, "malformed_array", '[{"ID": 2}'),
        (2, "not_an_array", "<html>"),
        (3, "empty", None),
    ]


def test_loader_logs_row_counts_and_post_load_checks(spark, tmp_path, caplog):
    lines = build_export_lines([{"id": text} for text in "123456x"])
    data_dir = write_tables(tmp_path, station_exports=lines)
    loading.prepare_load(spark, data_dir)
    assert caplog.messages == ["Read 7 export lines and kept 6"]

    loading.load_stations(spark, data_dir)
    assert (
        "The table holds 6 stations, 0 of them without a coordinate" in caplog.messages
    )
    assert sum(message.startswith("Sample") for message in caplog.messages) == 5


def test_excluded_columns_are_logged_and_set_to_defaults(spark, tmp_path, caplog):
    lines = build_export_lines(
        [{"id": "1", "is_operational": "False", "city": "Eger"}, {"id": "x"}]
    )
    data_dir = write_tables(tmp_path, station_exports=lines)
    output_columns = ("station_id", "is_operational", "city")
    full_df = loading.conform_stations(spark, data_dir)
    assert full_df.select(*output_columns).collect() == [(1, False, "Eger")]
    subset_df = loading.conform_stations(
        spark, data_dir, columns=["id", "latitude", "longitude"]
    )
    assert subset_df.select(*output_columns).collect() == [(1, True, None)]
    assert "is_operational" in caplog.text


def test_pricing_summary_logs_tariff_samples(spark, tmp_path, caplog):
    flags = dict.fromkeys(["is_free", "is_paid_unspecified", "is_inaccessible"], False)
    stations = [station(station_id, **flags) for station_id in range(12)]
    pricing.pricing_summary(spark, write_tables(tmp_path, stations=stations))
    assert sum(message.startswith("Tariff sample") for message in caplog.messages) == 10


def test_backfill_overwrites_only_its_date_range(spark, tmp_path, output_dir):
    def run_backfill(polls, **date_range):
        feed = [
            delivery(
                hour,
                1,
                hour,
                True,
                number_of_points=points,
                usage_cost=f"{price} Ft/kWh",
            )
            for hour, points, price in polls
        ]
        data_dir = write_tables(tmp_path, poi_feed=feed)
        history.backfill_daily_network(spark, data_dir, output_dir, **date_range)
        stored = spark.read.parquet(f"{output_dir}/daily_network").collect()
        return {
            row.snapshot_date.day: (row.charging_points, row.avg_ac_price)
            for row in stored
        }

    extreme_price = "9" * 30
    polls = [(0, 1, extreme_price), (24, 2, "95"), (48, 3, "95"), (72, 4, "95")]
    assert run_backfill(polls) == {8: (1, 1e30), 9: (2, 95), 10: (3, 95), 11: (4, 95)}
    subrange = {"first_day": date(2025, 3, 9), "last_day": date(2025, 3, 10)}
    assert run_backfill([(0, 7, "11"), (48, 8, "12")], **subrange) == {
        8: (1, 1e30),
        10: (8, 12),
        11: (4, 95),
    }


def test_alias_requires_three_matches_and_90_percent_agreement(
    spark, tmp_path, output_dir
):
    latitudes = {
        "Nine": [47] * 9 + [48, None],
        "Eight": [47] * 8 + [48],
        "Two": [47] * 2,
    }
    rows = [
        (state, latitude) for state, values in latitudes.items() for latitude in values
    ]
    data_dir = write_tables(
        tmp_path,
        poi_raw=[
            {
                "row_no": row_no,
                "state_or_province": state,
                "latitude": latitude,
                "longitude": 19,
            }
            for row_no, (state, latitude) in enumerate(rows)
        ],
        gazetteer=[place(1, 47, 19, county="Vas"), place(2, 48, 19, county="Zala")],
        county_aliases=COUNTY_ALIASES,
        counties=[{"county": "Vas", "area_km2": 3336}],
    )
    cleaning.suggest_county_aliases(spark, data_dir, output_dir)
    aliases = dict(Store(spark, output_dir).read("county_aliases").collect())
    assert aliases == {"Pest": "Pest", "Pest megye": "Pest", "Nine": "Vas"}
