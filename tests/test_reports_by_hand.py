"""Tests that compare reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from chargelens.plans.catalog import JOBS
from tests.builders import delivery, place, station, write_tables
from tests.comparison import assert_same_rows

AC = "ac_price_huf_kwh"
DC = "dc_price_huf_kwh"
MINUTE = "time_based_price_huf_min"
NAN = float("nan")


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job, rows, **tables):
        assert_same_rows(
            JOBS[job](spark, write_tables(tmp_path / job, **tables)).collect(), rows
        )

    return assert_job_output


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def stations(columns, *rows):
    """Build station rows, operational by default, with sequential IDs starting at 1."""
    return [station(i, **row) for i, row in enumerate(table(columns, *rows), start=1)]


def test_operator_strategy_requires_five_operational_stations_and_rounds_half_up(
    expect,
):
    rows = stations(
        f"operator {AC} {MINUTE} is_free is_operational",
        (None, 100, 5, True, True),
        (None, 101, None, None, True),
        *[(None, None, None, False, True)] * 3,
        ("Large", 80, None, False, True),
        *[("Large", None, None, False, True)] * 15,
        *[("Small", 90, None, False, True)] * 4,
        ("Small", 90, None, False, None),
    )
    expected = [
        (None, 5, 40.0, 20.0, 20.0, 101.0, 0.7),
        ("Large", 16, 6.3, 0.0, 0.0, 80.0, None),
    ]
    expect("operator_strategy", expected, stations=rows)


def test_high_competition_requires_price_spread_above_fifty(expect):
    prices = {
        "Edge": [("a", 100.1), ("b", 125.1), ("c", 150.1)],
        "Over": [("a", 100), ("b", 109.99), ("c", 150.01)],
        "": [("a", 0), ("A", 90), (None, 90)],
        "Pair": [("a", 1), ("b", 200), ("c", None)],
        None: [("a", 1), ("b", 200), ("c", 300)],
    }
    rows = [(city, *offer) for city, offers in prices.items() for offer in offers]
    expected = [
        ("Edge", 3, 3, 125.1, 100.1, 150.1, 50.0, "Low Competition"),
        ("Over", 3, 3, 120.0, 100.0, 150.01, 50.01, "High Competition"),
        ("", 3, 2, 60.0, 0.0, 90.0, 90.0, "Moderate Competition"),
    ]
    expect(
        "city_competition", expected, stations=stations(f"city operator {AC}", *rows)
    )


def test_pricing_model_mix(expect):
    rows = stations(
        f"city {AC} {MINUTE} is_free num_charging_points",
        ("Pécs", 0, None, True, 1),
        ("Szeged", 1, None, False, 2),
        ("Eger", None, 0.1, False, None),
        ("PÉCS", None, 0.2, False, 3),
        ("Érd", 99, 9, False, None),
        (None, None, None, True, 4),
        ("eger", None, None, None, 1),
        ("", None, None, False, 1),
    )
    expected = [
        ("Per kWh Only", "Major City", 2, 1.5, 1.0, None, 25.0),
        ("Per Minute Only", "Town/City", 2, 3.0, None, 0.2, 25.0),
        ("Hybrid Pricing", "Rural/Other", 1, None, 99.0, 9.0, 12.5),
        ("Free", "Rural/Other", 1, 4.0, None, None, 12.5),
        ("Unknown/Other", "Rural/Other", 2, 1.0, None, None, 25.0),
    ]
    expect(
        "pricing_model_mix",
        expected,
        stations=[*rows, station(9, is_operational=False)],
    )


def test_top_cities_breaks_ties_by_code_point_with_nulls_last(expect):
    rows = stations("city", *zip([None, None, "z", "z", "", "Eger", "eger", "Érd"]))
    expected = [("z", 2, 1), (None, 2, 2), ("", 1, 3), ("Eger", 1, 4), ("eger", 1, 5)]
    expect("top_cities", expected, stations=rows)


def test_shares_include_null_groups_in_total_and_round_half_up(expect):
    rows = stations(
        "operator county", ("a", "Vas"), ("", "Vas"), ("", None), *[(None, None)] * 29
    )
    expect("operator_share", [("a", 1, 3.13), ("", 2, 6.25)], stations=rows)
    expect("county_density", [("Vas", 2, 63), (None, 30, 938)], stations=rows)


def test_growth_by_month_and_year(expect):
    jan_2020 = date(2020, 1, 1)
    mar_2021 = date(2021, 3, 1)
    dec_2023 = date(2023, 12, 1)
    rows = stations(
        "creation_date num_charging_points",
        (date(2020, 1, 31), 2),
        *[(mar_2021, None)] * 2,
        *[(dec_2023, 3)] * 3,
        (date(2023, 12, 31), -1),
        (None, 0),
    )
    expect(
        "monthly_additions",
        [(jan_2020, 1), (mar_2021, 2), (dec_2023, 4)],
        stations=rows,
    )
    running_totals = [
        (None, 1, 1),
        (jan_2020, 1, 2),
        (mar_2021, 2, 4),
        (dec_2023, 4, 8),
    ]
    expect("cumulative_growth", running_totals, stations=rows)
    expect("points_distribution", [(-1, 1), (0, 1), (2, 1), (3, 3)], stations=rows)
    trends = [
        (None, 1, 0, None, None, None, None),
        (2020, 1, 2, 1.0, 1.0, 2.0, 2.0),
        (2021, 2, None, 1.0, 2.0, 2.0, 4.0),
        (2023, 4, 8, 1.0, 4.0, 2.0, 8.0),
    ]
    expect("capacity_trend", trends, stations=rows)


def test_data_issues_reports_only_first_issue_per_station(expect):
    early, late = date(2020, 1, 1), date(2020, 1, 2)
    rows = stations(
        f"is_free {DC} is_operational num_charging_points last_verified_date creation_date",
        (False, 150, None, None, early, late),
        (None, None, None, None, early, late),
        (True, None, False, None, early, late),
        (True, None, True, 0, early, late),
        (True, None, True, 1, early, early),
        (None, None, True, 1, None, late),
    )
    issues = [
        "Missing price",
        "Missing operational status",
        "Missing charging points count",
        "Verification before creation",
    ]
    expected = [
        (station_id, None, None, issue)
        for station_id, issue in enumerate(issues, start=1)
    ]
    expect("data_issues", expected, stations=rows)


def test_county_market_share(expect):
    vas_rows = [("Vas", operator) for operator in [*"bbbbBBBBcd", None]]
    rows = stations("county operator", *vas_rows, ("Zala", "Unknown"), (None, "b"))
    expected = [
        ("Vas", 10, 4, "B", 40.0, 90.0, 3400.0),
        ("Zala", 1, 1, "Unknown", 100.0, 100.0, 1e4),
    ]
    expect("county_market_share", expected, stations=rows)


def test_price_stats(expect):
    rows = stations(f"{AC} {MINUTE}", (0, 2), (10, None), (15.01, None), (100, 5))
    expected = [
        ("ac", 4, 0.0, 100.0, 31.2525, 12.505),
        ("dc", 0, None, None, None, None),
        ("minute", 2, 2.0, 5.0, 3.5, None),
    ]
    expect("price_stats", expected, stations=rows)


def test_price_at_iqr_bound_is_not_an_outlier(expect):
    rows = stations(
        f"{AC} {DC}", (70, 1), (100, 1), (110, 1), (120, 999), (150.01, None)
    )
    expect("price_outliers", [(5, "ac", None, 150.01, 70.0, 150.0)], stations=rows)


def test_price_by_power_band_counts_each_station_once(expect):
    rows = stations(
        f"is_free {AC}", (False, 100), (False, 51), (False, 7), (None, 7), (False, None)
    )
    powers = [
        (1, 22),
        (1, 22),
        (1, 1001),
        (2, 7.01),
        (2, NAN),
        (3, 0),
        (4, 22),
        (5, 1000),
    ]
    connectors = table("station_id power_kw pos", *[(*power, 0) for power in powers])
    expected = [
        (None, "Medium (7-22kW)", 2, 75.5, None),
        (None, "Ultra-rapid (>150kW)", 1, None, None),
    ]
    expect("price_by_power_band", expected, stations=rows, connectors=connectors)


def test_connector_summaries(expect):
    connectors = table(
        "station_id pos connection_id connection_type_title level_title power_kw quantity"
        " is_operational is_fast_charge_capable",
        (1, 0, 10, "B", "L", 7, 2, True, False),
        (1, 1, None, "A", "L", NAN, None, None, None),
        (1, 2, 12, "B", "L", 0.125, 5, True, True),
        (2, 0, 20, None, "L", 150, 2, False, None),
    )
    overview = (4, 2, 2.0, 2, 2, 50.0, 50.0, 1, 50.0, 3.0, 5, 9)
    expect("connection_overview", [overview], connectors=connectors)
    by_type = [
        ("B", "L", 2, 7, 3.56, 7.0, 0.12, 2),
        ("A", "L", 0, 0, None, None, None, 0),
    ]
    expect("connector_type_summary", by_type, connectors=connectors)
    by_station = [(1, 2, 7, 7.0, "B, A", True), (2, 1, 2, 150.0, "", False)]
    expect("station_connector_summary", by_station, connectors=connectors)
    by_band = [
        (1, "Slow (≤7kW)", 2, 7, 3.56, 7.0, 1),
        (2, "Medium (7-22kW)", 0, 0, None, None, 0),
        (3, "Fast (22-50kW)", 0, 0, None, None, 0),
        (4, "Rapid (50-150kW)", 1, 2, 150.0, 150.0, 0),
        (5, "Ultra-rapid (>150kW)", 0, 0, None, None, 0),
    ]
    expect("power_band_summary", by_band, connectors=connectors)


def test_reconcile_connectors(expect):
    connectors = table(
        "station_id pos quantity is_operational power_kw",
        *[(1, 0, 2, None, NAN)] * 2,
        (2, 0, 1, False, 7),
        (2, 0, None, None, 7),
        (9, 0, None, True, 7),
    )
    expected = [
        (2, "conflicting_rows", 2, 1, 2),
        (2, "points_mismatch", 2, 1, 2),
        (2, "status_mismatch", 2, 1, 2),
        (3, "no_connectors", 0, None, 2),
        (9, "unknown_station", 1, None, None),
    ]
    rows = stations("num_charging_points", *[(2,)] * 3)
    expect("reconcile_connectors", expected, stations=rows, connectors=connectors)


def test_misplaced_stations(expect):
    # 0.01 degrees of latitude is 1.11 km.
    rows = stations(
        "latitude county",
        (91, "Vas"),
        (47.45, "Vas"),
        (47.44, "Vas"),
        (47.04, "Vas"),
        (47, "Pest"),
    )
    expected = [
        (1, "invalid_position", "Vas", None),
        (2, "no_place_nearby", "Vas", None),
        (4, "county_mismatch", "Vas", "Pest"),
    ]
    places = [place(1, 47, 19, state="HU-PE"), place(2, 47, 19, county="Vas")]
    aliases = table("alias_name county", ("HU-PE", "Pest"))
    expect(
        "misplaced_stations",
        expected,
        stations=rows,
        gazetteer=places,
        county_aliases=aliases,
    )


def test_underserved_counties(expect):
    connectors = table(
        "station_id pos power_kw quantity is_operational",
        *[(1, 0, 22, 2, None)] * 2,
        (1, 1, 6, None, True),
        (2, 0, 50, 1, False),
        (2, 1, 1001, 1, True),
    )
    counties = table("county area_km2", ("Vas", 4000), ("Zala", 1000), ("Nowhere", 0))
    expected = [
        ("Zala", 0, 0.0, 0.0, 0.0, 1),
        ("Vas", 2, 50.0, 0.5, 12.5, 2),
        ("Nowhere", 0, 0.0, None, None, 3),
    ]
    rows = stations("county", ("Vas",), ("Vas",), ("zala",))
    expect(
        "underserved_counties",
        expected,
        stations=rows,
        connectors=connectors,
        counties=counties,
    )


def test_station_map_tiles(expect):
    rows = stations(
        "latitude longitude is_operational num_charging_points",
        (0, -180, True, 2),
        (0, -180, None, None),
        (0, 180, True, 1),
        (85, 0, True, 1),
    )
    expected = [(6, 0, 32, 2, 1, 2), (9, 0, 256, 2, 1, 2), (12, 0, 2048, 2, 1, 2)]
    expect("station_map_tiles", expected, stations=rows)


def test_tariff_changes_and_uptime_order_polls_by_event_time(expect):
    polls = [(4, 1, 8, True, "95"), (1, 1, 0, True, "99"), (3, 1, 6, False, "111")]
    polls += [(2, 1, 3, None, ""), polls[2], (5, 2, 0, False, "99")]
    feed = [delivery(*poll, usage_cost=f"{price} Ft/kWh") for *poll, price in polls]
    expect(
        "tariff_changes", [(date(2025, 3, 1), "Unknown", 1, 1, 1, 14.0)], poi_feed=feed
    )
    expected = [("a", 1, 8.0, 2.0, 75.0), (None, 1, 0.0, 0.0, None)]
    expect(
        "operator_uptime",
        expected,
        poi_feed=feed,
        stations=stations("operator", ("a",)),
    )


def test_name_variants_match_within_edit_distance_one_at_any_length(expect):
    long_name = "Volta " * 17_000
    names = ["Volta"] * 3 + ["Volt"] * 2 + [" VOLTA ", "Vólta", "Vol", "Vlota"]
    raw = table(
        "row_no operator_title",
        *enumerate([*names, long_name, long_name, "x" + long_name]),
    )
    expected = [
        ("Volt", 2, "Volta", 3, 1),
        (" VOLTA ", 1, "Volta", 3, 0),
        ("Vólta", 1, "Volta", 3, 1),
        ("Vol", 1, "Volt", 2, 1),
        ("x" + long_name, 1, long_name, 2, 1),
    ]
    expect("operator_name_variants", expected, poi_raw=raw)


def test_operations_dashboard_sheets(expect):
    rows = stations(
        "operator county city latitude is_free is_membership_required is_pay_at_location"
        f" access_comments creation_date {AC} num_charging_points",
        (
            "a",
            "Vas",
            "x",
            46,
            True,
            True,
            None,
            "ÉJJEL-NAPPAL",
            date(2020, 1, 1),
            10,
            1,
        ),
        ("a", "Vas", "x", 47, False, False, True, "10-24", date(2021, 1, 1), 80, 2),
        ("a", "Vas", None, 48, False, None, True, " ", date(2023, 1, 1), None, None),
        (None, "Zala", "x", 48, None, None, None, "", None, None, None),
    )
    expected_by_sheet = {
        "operator_scorecard": [(True, "a", 3, 1.5), (True, None, 1, None)],
        "postal_coverage": [
            (None, "x", "*", 3, 47.0, 19.0),
            (None, None, "Vas", 1, 48.0, 19.0),
        ],
        "accessibility_kpis": [
            (False, "Vas", 3, 4.0, 1 / 3),
            (False, "Zala", 1, 2.0, 0.0),
            (True, None, 4, 3.5, 0.25),
        ],
        "payment_by_operator": [
            ("a", "Pay at Location", 2, 3),
            ("a", "Membership Required", 1, 3),
            (None, "Unknown", 1, 1),
        ],
        "availability_centroids": [
            ("24/7 Available", 2, 46.5, 19.0),
            ("Time Restricted", 1, 48.0, 19.0),
            ("Unknown", 1, 48.0, 19.0),
        ],
        "accessibility_over_time": [
            ("Vas", 2020, 1, 5.0, 100.0, None, None, 5.0),
            ("Vas", 2021, 1, 4.0, 100.0, 80.0, 5.0, 4.5),
            ("Vas", 2023, 1, 3.0, 0.0, None, None, 4.0),
        ],
    }
    for sheet, expected in expected_by_sheet.items():
        expect(sheet, expected, stations=rows)
