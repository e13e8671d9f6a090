"""Test the validation report against expected counts computed in plain Python."""

from __future__ import annotations

from collections import Counter
from functools import cache
from statistics import median

import pytest

from chargelens.plans import cleaning_sql, quality
from chargelens.schemas import PRICE_COLUMNS
from chargelens.sources.store import Store
from tests.builders import read_rows
from tests.comparison import fetch_sql_rows
from tests.plain_python import get_nested_value, parse_dict_list


@cache
def cleaned_tables(data_dir):
    raw_rows = read_rows(data_dir, "poi_raw")
    stations = fetch_sql_rows(cleaning_sql.CLEAN_STATIONS, data_dir)
    connectors = {
        row["row_no"]: parse_dict_list(row["connections"]) or [] for row in raw_rows
    }
    return (
        raw_rows,
        stations,
        [item for row in stations for item in connectors[row["row_no"]]],
    )


def compute_expected_counts(data_dir):
    def has_coordinates(row):
        return all(
            str(row[axis]) not in ("None", "nan") for axis in ("latitude", "longitude")
        )

    def has_price(row):
        return any(row[column] is not None for column in PRICE_COLUMNS.values())

    raw_rows, stations, connectors = cleaned_tables(data_dir)
    statuses = Counter(
        get_nested_value(item, "StatusType.IsOperational") for item in connectors
    )
    return {
        "raw_count": len(raw_rows),
        "clean_count": len(stations),
        "raw_with_coords": sum(map(has_coordinates, raw_rows)),
        "clean_with_coords": sum(map(has_coordinates, stations)),
        "county_count": len({row["county"] for row in stations}),
        "free_count": sum(row["is_free"] for row in stations),
        "paid_count": sum(not row["is_free"] for row in stations),
        "restricted_count": sum(row["is_inaccessible"] for row in stations),
        "priced_count": sum(map(has_price, stations)),
        "unknown_operator_count": sum(row["operator"] == "Unknown" for row in stations),
        "connector_count": len(connectors),
        "operational_connector_count": statuses[True],
    }


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_report_matches_expected_metrics(spark, data_dir, output_dir):
    counts = compute_expected_counts(data_dir)
    score = (
        20 * counts["clean_with_coords"] / counts["clean_count"]
        + 30 * counts["priced_count"] / counts["paid_count"]
        + 20 * (1 - counts["unknown_operator_count"] / counts["clean_count"])
        + 30 * counts["operational_connector_count"] / counts["connector_count"]
    )
    kept_pct = 100 * counts["clean_count"] / counts["raw_count"]
    (actual,) = quality.validate_cleaning(spark, data_dir, output_dir).collect()
    assert actual.asDict() == pytest.approx(
        counts | {"kept_pct": kept_pct, "quality_score": score}
    )

    _, stations, connectors = cleaned_tables(data_dir)
    report = Store(spark, output_dir).snapshot()
    operators = {
        row.operator: row.station_count for row in report.read("operators").collect()
    }
    assert operators == Counter(row["operator"] for row in stations)

    titles = Counter(
        get_nested_value(item, "ConnectionType.Title") for item in connectors
    )
    top_titles = sorted(
        titles.keys() - {None}, key=lambda title: (-titles[title], title)
    )[:5]
    connector_types = report.read("connector_types").orderBy("title_rank").collect()
    assert [row.title for row in connector_types] == top_titles

    powers_kw = [
        item["PowerKW"] for item in connectors if item.get("PowerKW") is not None
    ]
    assert report.read("connector_power").first().median_kw == pytest.approx(
        median(powers_kw)
    )


def test_empty_input_has_zero_counts_and_null_score(spark, empty_dir):
    (actual,) = quality.validate_cleaning(spark, empty_dir).collect()
    null_metrics = {"kept_pct": None, "quality_score": None}
    assert actual.asDict() == compute_expected_counts(empty_dir) | null_metrics


def test_stage_counts(spark, awkward_dir):
    n_raw, n_clean, n_connectors = map(len, cleaned_tables(awkward_dir))
    stages = quality.stage_counts(spark, awkward_dir).orderBy("stage_no").collect()
    assert [row.row_count for row in stages] == [
        n_raw,
        n_clean,
        n_clean,
        n_clean,
        n_connectors,
    ]


def test_stage_counts_show_which_stage_dropped_rows(spark, awkward_dir, monkeypatch):
    parse_tariffs = quality.parse_tariffs
    monkeypatch.setattr(
        quality, "parse_tariffs", lambda df: parse_tariffs(df).filter("NOT is_free")
    )
    counts = compute_expected_counts(awkward_dir)
    stages = dict(
        quality.stage_counts(spark, awkward_dir).select("stage", "row_count").collect()
    )
    assert stages["geography"] == counts["clean_count"] > counts["paid_count"]
    assert stages["prices"] == stages["operators"] == counts["paid_count"]


def test_completeness(spark, awkward_dir):
    counts = compute_expected_counts(awkward_dir)
    rows = {
        row.measure: row
        for row in quality.cleaning_completeness(spark, awkward_dir).collect()
    }
    assert all(row.row_count == counts[measure] for measure, row in rows.items())
    share_of_paid = 100 * counts["priced_count"] / counts["paid_count"]
    assert rows["priced_count"].share_pct == pytest.approx(share_of_paid)
