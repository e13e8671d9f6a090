"""Table-driven tests for column expressions."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from chargelens.functions import categories, coercion, geo
from chargelens.functions.addresses import COUNTY_FIELDS, address_county
from chargelens.functions.arithmetic import round_half_even, rounded_ratio
from chargelens.functions.operator_names import operator_name, tesla_type
from chargelens.schemas import INT, LONG, PRICE
from tests.builders import evaluate


@pytest.fixture
def check(spark):
    def check_cases(expression, cases):
        arguments = [key if isinstance(key, tuple) else (key,) for key in cases]
        assert dict(zip(cases, evaluate(spark, expression, *zip(*arguments)))) == cases

    return check_cases


def test_parse_number_accepts_only_finite_decimal_strings(check):
    invalid = (None, "", "nan", "Infinity", "1e400", "12,5", "0x10", "1d", "\t5", "5\n")
    valid = {" 12 ": 12, "+.5": 0.5, "5.": 5, "-1.2E1": -12}
    check(coercion.parse_number, valid | dict.fromkeys(invalid))


def test_parse_decimal_rounds_from_exact_input_digits(check):
    rounded = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "9999.99499999999999999999": "9999.99",
        "0." + "3" * 60: "0.33",
        "1e-999999999": "0.00",
    }
    cases = {text: Decimal(value) for text, value in rounded.items()}
    overflows = dict.fromkeys(("9999.995", "-10000", "1e999999999"))
    check(lambda text: coercion.parse_decimal(text, PRICE), cases | overflows)


def test_parse_integer_preserves_64_bit_precision(check):
    valid = {"12.0": 12, "1.2e1": 12, " -0 ": 0, "9007199254740993.0": 2**53 + 1}
    limits = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "0" * 30 + "7": 7}
    invalid = dict.fromkeys(
        (str(2**63), "12.5", "12.000000000000000000001", "1e-400", "#17")
    )
    check(lambda text: coercion.parse_integer(text, LONG), valid | limits | invalid)


def test_postcode_parsing_rejects_exponents(check):
    cases = {
        " 1234 ": 1234,
        "1234.0": 1234,
        "1e3": None,
        "H-1234": None,
        str(2**31): None,
    }
    check(lambda text: coercion.parse_integer(text, INT, allow_exponent=False), cases)


def test_counts_must_be_integers(check):
    check(
        coercion.whole_count, {2.0: 2, 0.0: 0, 2.5: None, math.nan: None, 2.0**31: None}
    )


def test_parse_date_requires_valid_iso_date_prefix(check):
    valid = {
        "2019-05-14T23:59:59-08:00": date(2019, 5, 14),
        "2020-02-29": date(2020, 2, 29),
    }
    check(
        coercion.parse_date,
        valid | dict.fromkeys(("2021-02-29", "2019-5-4", "today", "2019")),
    )


def test_flags_are_never_null(check):
    check(coercion.parse_flag, {"TRUE": True, "true ": False, "1": False, None: False})


def test_operator_names_are_normalized(check):
    names = {
        None: "Unknown",
        "": "Unknown",
        "(Business Owner at Location)": "Business Owner",
        "Tesla (Tesla-only charging)": "Tesla",
        "V.O.L.T (HU) Zrt.": "VOLT Zrt",
        "Amper.hu": "Amperhu",
        "(Unknown Operator) (HU)": "(Unknown Operator)",
    }
    check(operator_name, names)
    check(lambda title: operator_name(title, strict=True), {"Amper.hu": "Amper"})
    check(tesla_type, {"Tesla (including non-tesla)": "Multi-brand", "Tesla": None})


def test_county_suffixes_are_stripped_once_each_in_order(spark):
    cases = {
        ("X County megye", None): "X",
        ("X megye County", None): "X megye",
        ("", "\xa0Pest  vármegye\n"): "Pest",
        (" ", "Pest"): None,
    }
    addresses = [dict(zip(COUNTY_FIELDS, (*fields, "", ""))) for fields in cases]
    assert evaluate(spark, address_county, addresses) == list(cases.values())


def test_ratios_round_half_away_from_zero(check):
    cases = {(201, 200): 1.01, (-201, 200): -1.01, (1, 3): 0.33, (1, 0): None}
    check(
        lambda numerator, denominator: rounded_ratio(numerator, denominator, 2), cases
    )


def test_round_half_even_tolerates_floating_point_error(check):
    near_ties = {math.nextafter(289.225, toward): 289.22 for toward in (0, math.inf)}
    check(
        lambda value: round_half_even(value, 2),
        near_ties | {2.675: 2.68, math.inf: math.inf},
    )


def test_power_bands_include_upper_bound(check):
    bands = {7.0: 1, 7.4: 2, 22.0: 2, 50.0: 3, 150.0: 4, 1000.0: 5}
    check(
        categories.power_band_no, bands | dict.fromkeys((None, 0.0, 1000.5, math.nan))
    )
    check(categories.power_category, {7.0: "Slow (≤7kW)", -1.0: None})


def test_price_bins_include_lower_bound(check):
    check(categories.price_bin, {28.29: 0, 28.3: 1, 84.9: 3, -0.01: -1})


def test_unknown_membership_adds_no_accessibility_points(check):
    scores = {(True, True, False): 5, (False, False, False): 4, (False, True, True): 3}
    check(categories.accessibility_score, scores | {(None, None, None): 2})


def test_classifies_location_type_and_availability(check):
    places = {
        "Pécs": "Major City",
        "Eger": "Town/City",
        "Érd": "Rural/Other",
        None: "Rural/Other",
    }
    check(categories.location_type, places)
    hours = {"ÉJJEL-NAPPAL": "24/7 Available", " ": "Time Restricted", "": "Unknown"}
    check(categories.availability_class, hours)


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    starts = ([0.0, 30.0], [179.5, 10.0])
    ends = ([0.0, -30.0], [-179.5, -170.0])
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    distances = evaluate(spark, geo.great_circle_km, *starts, *ends)
    assert distances == pytest.approx([half_circumference / 180, half_circumference])
