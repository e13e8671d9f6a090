"""Tests for parsing free-text tariffs."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest

from chargelens.operators.cleaning import parse_tariffs
from chargelens.schemas import PRICE_COLUMNS

# Tariff text -> expected (AC price, DC price, per-minute price).
PRICE_CASES = {
    "99 Ft/kWh": (99, None, None),
    "89,5 HUF/kWh": (89.5, None, None),
    "95,- Ft/kWh": (95, None, None),
    "95.- Ft/kWh": (None, None, None),
    "100\xa0Ft/kWh": (100, None, None),
    "AC: 115 Ft/kWh, DC: 149 Ft/kWh": (115, 149, None),
    "AC/DC: 315 Ft/kWh": (315, 315, None),
    "DC: 199 Ft/kWh": (None, 199, None),
    "DC 149 Ft/kWh": (149, None, None),
    "25 Ft/perc": (None, None, 25),
    "79 Ft/kWh + 15 Ft/min after 2h": (79, None, 15),
    "AC: 0 HUF/kWh": (0, None, None),
    "55 Ft/kWh, DC: 0 HUF/kWh": (55, 0, None),
    "Paid, 99 Ft/kWh": (None, None, None),
}

# Tariff text -> expected (flag set to true, has additional fees, note).
CLASSIFICATION_CASES = {
    None: (None, False, "Missing data"),
    "": (None, False, "Missing data"),
    "INGYENES": ("is_free", False, "Free charging"),
    "120 Ft/kWh": ("is_free", False, "Free charging"),
    "Free for hotel guests + parking": ("is_free", False, "Free charging"),
    "Hotel guests, paid": (
        "is_inaccessible",
        False,
        "Restricted access or special conditions",
    ),
    "Paid": ("is_paid_unspecified", False, "Paid service - price not specified"),
    "PARKOLÁSI DÍJ": (None, True, None),
    "Day: 135 Ft/kWh, less after 22h": (None, True, "Time-of-use-pricing"),
    "15 Ft/min after 2h": (None, True, "Time-based additional charges apply"),
    "DC 75kW: 325 Ft/kWh": (None, False, "Power-level specific pricing"),
}


def parse(spark, texts, **options):
    tariffs = spark.createDataFrame(pa.table({"usage_cost": list(texts)}))
    return {row.usage_cost: row for row in parse_tariffs(tariffs, **options).collect()}


def get_prices(row):
    return tuple(row[name] for name in PRICE_COLUMNS.values())


@pytest.fixture(scope="module")
def parsed(spark):
    return parse(spark, [*PRICE_CASES, *CLASSIFICATION_CASES])


@pytest.mark.parametrize("text", PRICE_CASES)
def test_parses_prices(parsed, text):
    assert get_prices(parsed[text]) == PRICE_CASES[text]


@pytest.mark.parametrize("text", CLASSIFICATION_CASES)
def test_parses_flags_fees_and_notes(parsed, text):
    row, (flag, has_fees, note) = parsed[text], CLASSIFICATION_CASES[text]
    for name in ("is_free", "is_inaccessible", "is_paid_unspecified"):
        assert row[name] is (name == flag)
    assert (row.additional_fees is not None, row.notes) == (has_fees, note)


def test_strict_mode_treats_only_standalone_zero_as_free(spark):
    rows = parse(spark, ["120 Ft/kWh", "0.00 Ft", "120 Ft/kWh, 0 Ft/perc"], strict=True)
    assert [row.is_free for row in rows.values()] == [False, True, True]
    assert rows["120 Ft/kWh"].ac_price_huf_kwh == 120


def test_parses_price_at_end_of_very_long_text(spark):
    prefixes = ("ac " * 100_000, "7" * 300_000, " " * 300_000)
    rows = parse(spark, [f"{prefix}; then 45 Ft/kWh" for prefix in prefixes])
    assert [get_prices(row) for row in rows.values()] == [(45, None, None)] * 3


def test_linear_time_regexes_match_reference_regexes(spark):
    tokens = [*":: \n1,.-", "25", "ac", "dc", "ft/kwh", "huf/kwh", "ft/min"]
    rng = Random(3)
    texts = {"".join(rng.choices(tokens, k=12)) for _ in range(4000)}

    def extract_price(text, pattern):
        pattern = pattern.replace("NUM", r"(\d+(?:[,.]\d+)?)").replace(
            "CUR", "(?:ft|huf)"
        )
        match = re.search(pattern, text)
        return float(match[1].replace(",", ".")) if match else None

    for text, row in parse(spark, texts).items():
        ac, dc = (
            extract_price(text, rf"{label}[^:]*:\s*NUM\s*CUR/kwh")
            for label in ("ac", "dc")
        )
        if not ac and not dc:
            ac = extract_price(text, r"NUM\s*[,-]*\s*CUR/kwh")
        assert get_prices(row) == (
            ac,
            dc,
            extract_price(text, r"NUM\s*CUR/(?:min|perc)"),
        ), text
