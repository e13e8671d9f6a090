"""Test tables randomly generated from pools of edge-case values. All text is synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import FIRST_POLL_TIME

TEXTS = [
    *(
        None,
        "",
        " ",
        "nan",
        " nan",
        "N/A",
        "None",
        "none",
        "#hash",
        "a,b",
        "  padded\t",
    ),
    *('say "hi"', '"', '""', "it's", "back\\slash", "ends\\", '\\"', '",\\', "\\n"),
    *("line\nbreak", "crlf\r\nbreak", "cr\ronly", "\nleading", "trailing\r\n", "\r"),
    *(
        "\xa0no-break\xa0",
        "\ufeffmark",
        "nul\x00byte",
        "\x85next\u2028line",
        "Pe\u0301cs",
    ),
    *(
        "\U0001f50c" * 20,
        "\U0001f50c" * 100,
        "\uffe6",
        "x" * 101,
        "y" * 99 + "  ",
        "long " * 9000,
    ),
]
CITIES = [
    None,
    "",
    "Budapest",
    "Budapest",
    "Budapest",
    "Debrecen",
    "Pécs",
    "Eger",
    "Érd",
    "eger",
]
COUNTIES = [None, "", "Budapest", "Pest", "Pest", "Heves", "pest"]
STATES = [
    None,
    "",
    "Pest",
    "Pest megye",
    "Heves ",
    "Heves",
    "HU-BU",
    "Hungary",
    "Unknown",
    "pest",
]
REGIONS = [
    *(
        None,
        None,
        "",
        "\xa0",
        " megye",
        "Pest vármegye",
        "Pest County megye",
        "Pest megye County",
    ),
    *("\tHeves\xa0 megye\n", "Hungary", "HU-BU", "Burgenland", "N/A"),
]
OPERATORS = [
    None,
    "",
    "Unknown",
    "Business Owner",
    "Business Owner",
    "Voltra",
    "voltra",
    "Ampér",
]
TITLES = [
    *(
        None,
        "",
        "Voltra",
        "Voltra",
        "Voltra",
        "voltra ",
        "Voltr",
        "Voltrá",
        "Vooltra",
        "...",
    ),
    *(
        "None",
        "Tesla (including non-tesla)",
        "Tesla (Tesla-only charging)",
        "(Unknown Operator)",
    ),
    *(
        "(Business Owner at Location)",
        "(Unknown Operator) (HU)",
        "Amp.hu",
        "A (U (HU)K) Zrt.",
    ),
]
TARIFFS = [
    *(
        None,
        "",
        " ",
        "FREE",
        "Ingyenes",
        "0 Ft",
        "0.00 Ft",
        "120 Ft/kWh",
        "10.- Ft/kWh",
        "Paid",
    ),
    *("120 Ft/kWh, 0 Ft/perc", "AC: 110 Ft/kWh hotel", "100\xa0Ft/kWh"),
    *("95,- Ft/kWh", "95.- Ft/kWh"),
    *(
        "AC: 115 Ft/kWh, DC: 149 Ft/kWh",
        "AC:\n89,5\u2009HUF/kWh",
        "DC 149 Ft/kWh",
        "25 Ft/perc",
    ),
    *("Access: none. AC/DC: 315 Ft/kWh", "55 Ft/kWh, DC: 0 HUF/kWh", "AC: 0 HUF/kWh"),
    *("1.2.3 Ft/kWh", "79 Ft/kWh + 15 Ft/min after 2h"),
    *("Day: 135 Ft/kWh | Night: 85 Ft/kWh", "PARKOLÁSI DÍJ"),
    *(
        "DC 75kW: 325 Ft/kWh",
        "9999.995 Ft/kWh",
        "1.005 Ft/kWh",
        "12345 Ft/min",
        "İ 7 Ft/kWh",
    ),
]
HOURS = [None, "", " ", "Open 24/7", "ÉJJEL-NAPPAL", "10-24", "0 - 24H", "8-18"]
POSTCODES = [
    None,
    "",
    "1011",
    " 1011 ",
    "1011.0",
    "+7",
    "-0",
    "H-1011",
    "12.5",
    "1e3",
    str(2**31),
]
DATE_STRINGS = [
    *(
        None,
        "",
        "yesterday",
        "2019-05-14T23:59:59Z",
        "2020-02-29",
        "2021-02-29",
        "2019-13-01",
    ),
    *(
        "2019-5-4",
        " 2019-05-14",
        "2019-05-145",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31 x",
    ),
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        "nan",
        "inf",
        "Infinity",
        "12,5",
        "twelve",
        "0x10",
        "1d",
        "\t5",
        "٣",
        "1e400",
    ),
    *(
        "12",
        " 12.0 ",
        "+.5",
        "5.",
        "-0",
        "1.2e1",
        "1E-400",
        "1.005",
        "-1.005",
        "2.675",
        "0.125",
    ),
    *(
        "9999.994",
        "9999.995",
        "9999.999999995",
        "-10000",
        "47.123456785",
        "2147483648",
        "1e19",
    ),
]
BOOLEAN_STRINGS = [None, "", "true", "TRUE", "True ", "1", "False"]
FLAGS = [True, True, False, None]
PRICES = [
    None,
    None,
    0,
    -28.31,
    28.29,
    28.3,
    84.9,
    99,
    99,
    99.5,
    100.01,
    149,
    150.01,
    9999.99,
]
POWERS = [None, math.nan, -1.0, 0.0, 3.7, 7.0, 7.4, 22.0, 50.0, 150.0, 1000.0, 1000.5]
COUNTS = [None, 0, -1, 1, 2, 2, 4, 2**31 - 1]
DATES = [
    None,
    date(1500, 3, 1),
    date(2019, 1, 31),
    date(2019, 2, 1),
    date(2020, 6, 5),
    date.max,
]
CONNECTOR_TYPES = [
    None,
    "",
    "Type 2",
    "Type 2",
    "CCS",
    "a, b",
    "\U0001f50c",
    "\uffe6",
    *"ABCDEFG",
]

# Towns near the capital, the two sides of the date line, the pole and the origin.
TOWN_COORDINATES = [(47.5, 19.05)] * 4 + [(47.53, 19.1), (47.8, 19.4), (46.43, 20.32)]
EDGE_CASE_COORDINATES = [
    (-16.5, 179.99995),
    (-16.5, -179.99995),
    (89.9999, 10.0),
    (0.0, 0.0),
]
OUT_OF_RANGE_COORDINATES = [(90.5, 19.0), (47.5, -180.5), (9999.5, -9999.5)]
MISSING_COORDINATES = [(None, 19.0), (47.5, None), (math.nan, math.nan)]

MALFORMED_LISTS = [
    None,
    "",
    "none",
    "[{'ID': 1}",
    "[{'ID': 1}] tail",
    "{'ID': 1}",
    "[1]",
    "[None]",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"ID": 1}',
    '[{"ID": 1}',
    '[{"ID": 1}] tail',
    "[{}, 7]",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, respecting only key and non-null constraints."""
    generator = _RowGenerator(seed)
    feed = [generator.delivery(i) for i in range(400)]
    connectors = [generator.connector() for _ in range(500)]
    return {
        "poi_responses": [generator.response(i) for i in range(60)],
        "poi_raw": [generator.raw_row(3 * i - 5) for i in range(400)],
        "poi_feed": feed + generator.sample(feed, 40) + [feed[0]] * 30,
        "station_exports": [generator.export_line(2 * i) for i in range(600)],
        "stations": [generator.station(i) for i in (*range(-5, 395), 2**63 - 1)],
        "connectors": connectors + generator.sample(connectors, 50),
        "user_locations": [
            {"location_id": i, **generator.position()} for i in range(120)
        ],
        "gazetteer": [generator.place(i) for i in generator.sample(range(1000), 80)],
        "county_aliases": [
            {"alias_name": name, "county": county}
            for county, names in {
                "Pest": ["Pest", "Pest megye"],
                "Heves": ["Heves "],
                "Budapest": ["HU-BU"],
                None: ["Hungary", "Unknown"],
            }.items()
            for name in names
        ],
        "counties": [
            {"county": county, "area_km2": area}
            for county, area in {
                "Budapest": 525,
                "Pest": 0,
                "Heves": math.nan,
                "Vas": 3336,
            }.items()
        ],
    }


class _RowGenerator(Random):
    def text(self, common_values: list) -> str | None:
        return self.choice(common_values if self.random() < 0.85 else TEXTS)

    def each(self, pool: list, *names: str) -> dict:
        return {name: self.choice(pool) for name in names}

    def maybe(self, value: object) -> object:
        return value if self.random() < 0.9 else None

    def position(self, is_known: bool = False) -> dict:
        edge_cases = (
            EDGE_CASE_COORDINATES
            + OUT_OF_RANGE_COORDINATES
            + ([] if is_known else MISSING_COORDINATES)
        )
        if self.random() < 0.15:
            latitude, longitude = self.choice(edge_cases)
        else:
            jitter = self.choice([0, 0.001, 0.05, 0.2])
            latitude, longitude = (
                round(degrees + self.uniform(-jitter, jitter), 8)
                for degrees in self.choice(TOWN_COORDINATES)
            )
        return {"latitude": latitude, "longitude": longitude}

    def instant(self) -> datetime:
        day_offset = self.choice([-40, -8, 0, 1])
        return FIRST_POLL_TIME + timedelta(
            day_offset, self.choice([0, 9000, 86399]), self.choice([0, 999_999])
        )

    def connector_list(self) -> list[dict]:
        return [
            {
                "ID": self.maybe(2**40 + i),
                "ConnectionType": self.maybe(
                    {"Title": self.choice(CONNECTOR_TYPES), "IsObsolete": False}
                ),
                "StatusType": self.maybe({"IsOperational": self.choice(FLAGS)}),
                "PowerKW": self.choice([None, 22, 7.4, 1e-7]),
                "Comments": self.text(
                    [None, "None left", "x': True", "true\\/", "\x07\u200b"]
                ),
                "Further": [1, {"Nested": None}],
            }
            for i in range(self.randrange(4))
        ]

    def raw_row(self, row_no: int) -> dict:
        is_well_formed = self.random() < 0.8
        connections = (
            repr(self.connector_list())
            if is_well_formed
            else self.choice(MALFORMED_LISTS)
        )
        return {
            "row_no": row_no,
            "id": self.maybe(self.randrange(300)),
            **self.position(),
            "town": self.text(CITIES),
            "state_or_province": self.text(STATES),
            "postcode": self.text(POSTCODES),
            "country_title": self.text(["Hungary"]),
            "access_comments": self.choice(TEXTS),
            "connections": connections,
            "number_of_points": self.choice([*COUNTS, 2.5, math.nan, 2.0**31]),
            "usage_cost": self.text(TARIFFS),
            "operator_title": self.choice(TITLES),
            **self.each(DATE_STRINGS, "date_last_verified", "date_created"),
            **self.each(
                FLAGS, "is_operational", "is_pay_at_location", "is_membership_required"
            ),
        }

    def document(self) -> dict:
        raw = self.raw_row(0)
        address = {
            **{
                axis.title(): self.maybe(value)
                for axis, value in self.position(True).items()
            },
            "Town": raw["town"],
            "StateOrProvince": raw["state_or_province"],
            "Postcode": raw["postcode"],
            "Country": self.maybe({"Title": raw["country_title"]}),
            "AccessComments": raw["access_comments"],
        }
        fields = {
            "ID": raw["id"],
            "AddressInfo": self.maybe(address),
            "Connections": self.maybe([*map(self.maybe, self.connector_list())]),
            "NumberOfPoints": self.choice(COUNTS),
            "StatusType": {"IsOperational": self.maybe(True)},
            "UsageCost": raw["usage_cost"],
            "DateCreated": raw["date_created"],
            "OperatorInfo": {
                "Title": self.choice([None, "Voltra", "None"]),
                "Further": [[]],
            },
        }
        return {name: value for name, value in fields.items() if self.random() < 0.95}

    def response(self, response_id: int) -> dict:
        documents = [self.document() for _ in range(self.randrange(12))]
        json_options = {
            "indent": self.choice([None, 2]),
            "ensure_ascii": self.choice([True, False]),
        }
        body = (
            json.dumps(documents, **json_options)
            if self.random() < 0.7
            else self.choice(MALFORMED_BODIES)
        )
        return {"response_id": response_id, "fetched_at": self.instant(), "body": body}

    def delivery(self, delivery_id: int) -> dict:
        raw = self.raw_row(0)
        address_fields = (
            "town",
            "state_or_province",
            "postcode",
            "latitude",
            "longitude",
        )
        address = {name: raw[name] for name in address_fields}
        address["country"] = {"title": raw["country_title"]}
        connections = [
            self.maybe({"power_kw": self.choice(POWERS)})
            for _ in range(self.randrange(3))
        ]
        return {
            "delivery_id": delivery_id,
            "fetched_at": self.instant(),
            "station_id": self.choice([390, self.randrange(370, 420)]),
            "address_info": self.maybe(address),
            "operator_info": self.maybe({"title": self.choice(TITLES[:4])}),
            "status_type": self.maybe({"is_operational": raw["is_operational"]}),
            "number_of_points": self.maybe(2),
            "connections": self.maybe(connections),
            **{
                name: raw[name]
                for name in ("usage_cost", "date_created", "date_last_verified")
            },
        }

    def export_line(self, line_no: int) -> dict:
        def sample_numeric_string(default: str) -> str | None:
            return default if self.random() < 0.85 else self.choice(NUMERIC_STRINGS)

        export_no = self.choice([-1, 2, 3, 10])
        is_new = export_no in (-1, 3)
        known_id = sample_numeric_string(
            self.choice(["{}", "{}.0"]).format(self.randrange(300, 1400))
        )
        return {
            "line_no": line_no,
            "export_no": export_no,
            "id": str(1000 + line_no) if is_new else known_id,
            "latitude": sample_numeric_string("47.5"),
            "longitude": sample_numeric_string("19.000000005"),
            "num_charging_points": self.choice(NUMERIC_STRINGS),
            "ac_price_huf_kwh": self.choice(NUMERIC_STRINGS),
            "dc_price_huf_kwh": sample_numeric_string("149"),
            "city": self.text(CITIES),
            "county": self.text(COUNTIES),
            "postal_code": self.text(POSTCODES),
            "country": self.text(["Hungary"]),
            "operator": self.text(OPERATORS),
            **self.each(TEXTS, "access_comments", "notes", "tesla_type"),
            **self.each(DATE_STRINGS, "last_verified_date", "creation_date"),
            **self.each(
                BOOLEAN_STRINGS, "is_operational", "is_free", "is_pay_at_location"
            ),
        }

    def station(self, station_id: int) -> dict:
        return {
            "station_id": station_id,
            **self.position(is_known=True),
            "city": self.text(CITIES),
            "county": self.text(COUNTIES),
            "postal_code": self.text(POSTCODES[:3]),
            "operator": self.text(OPERATORS),
            "num_charging_points": self.choice(COUNTS),
            "usage_cost": self.choice([None, "", "Paid"]),
            "access_comments": self.text(HOURS),
            "created_at": self.maybe(self.instant()),
            "is_free": self.choice([False, False, False, True, None]),
            **self.each(TEXTS, "notes", "original_text"),
            **self.each(DATES, "last_verified_date", "creation_date"),
            **self.each(
                PRICES,
                "ac_price_huf_kwh",
                "dc_price_huf_kwh",
                "time_based_price_huf_min",
            ),
            **self.each(
                FLAGS, "is_operational", "is_paid_unspecified", "is_inaccessible"
            ),
            **self.each(FLAGS, "is_pay_at_location", "is_membership_required"),
        }

    def place(self, place_id: int) -> dict:
        address = {
            **self.each(REGIONS, "county", "state", "state_district", "iso3166_2_lvl6"),
            **{
                name: self.text([None, None, "", "Eger"])
                for name in ("city", "town", "hamlet")
            },
            "postcode": self.text(POSTCODES),
        }
        return {"place_id": place_id, **self.position(), "address": self.maybe(address)}

    def connector(self) -> dict:
        return {
            "station_id": self.choice([7, self.randrange(420), self.randrange(420)]),
            "pos": self.randrange(3),
            "connection_id": self.maybe(self.randrange(5)),
            "connection_type_title": self.choice(CONNECTOR_TYPES),
            "power_kw": self.choice(POWERS),
            "quantity": self.choice(COUNTS),
            "comments": self.text([None]),
            **self.each([None, "", "One", "Two"], "level_title", "current_type_title"),
            **self.each(FLAGS, "is_operational", "is_fast_charge_capable"),
        }
