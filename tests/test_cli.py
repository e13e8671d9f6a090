"""End-to-end CLI tests, from raw API responses to a report in a single working directory."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from chargelens.cli import main
from chargelens.plans.catalog import JOBS
from chargelens.sources.tables import read_table
from tests.builders import FIRST_POLL_TIME, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_each_job_reads_upstream_job_output(spark, tmp_path, capsys):
    documents = [
        {
            "ID": station_id,
            "AddressInfo": {
                "StateOrProvince": "HU-HE",
                "Latitude": 47.9,
                "Longitude": 20 + station_id,
            },
            "OperatorInfo": {"Title": "Voltra (HU)"},
            "StatusType": {"IsOperational": True},
            "UsageCost": f"1{station_id}0 Ft/kWh",
            "Connections": [{"ID": station_id, "PowerKW": 22}],
        }
        for station_id in (1, 2)
    ]
    response = {
        "response_id": 1,
        "fetched_at": FIRST_POLL_TIME,
        "body": json.dumps(documents),
    }
    data_dir = write_tables(tmp_path, poi_responses=[response], gazetteer=[])

    def run_cli(command, *options):
        assert main([command, data_dir, *options]) == 0
        return capsys.readouterr().out

    run_cli("add_county_aliases")
    assert main(["add_county_aliases", data_dir]) == 1
    run_cli("acquire_stations", "--output-dir", data_dir)
    run_cli(
        "clean_stations",
        "--output-dir",
        data_dir,
        "--source",
        "raw_stations",
        "--strict",
    )
    run_cli("clean_connections", "--output-dir", data_dir, "--source", "raw_stations")
    run_cli("load_stations", "--output-dir", data_dir, "--exports", "cleaned_stations")
    run_cli("operator_avg_ac_price", "--save-to", data_dir)
    assert read_table(spark, data_dir, "operator_avg_ac_price").collect() == [
        ("Voltra", 115)
    ]

    run_cli(
        "nearest_stations",
        "--origins",
        "22.1,47.9",
        "--metric",
        "haversine",
        "--save-to",
        data_dir,
    )
    statement = """SELECT concat(station_id, ' has ', power_kw) FROM nearest_stations
        JOIN connectors USING (station_id) WHERE nearness_rank = 1"""
    assert "2 has 22.0" in run_cli("sql", "--statement", statement)
    assert run_cli("compact", "--table", "stations").count("Voltra") == 2


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"**`{name}`**" not in guide] == []


def test_missing_input_logs_error_and_returns_nonzero_exit_code(tmp_path, caplog):
    assert main(["top_cities", str(tmp_path)]) == 1
    assert "No input found" in caplog.text


def test_publishing_job_requires_output_dir(tmp_path):
    with pytest.raises(SystemExit):
        main(["load_stations", str(tmp_path)])
