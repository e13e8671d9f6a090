"""Tests for decoding connector lists and response bodies, using Python's parsers as a reference."""

from __future__ import annotations

import json
from itertools import count
from math import inf
from operator import itemgetter
from random import Random

import pytest

from chargelens.operators.connectors import decode_connections
from chargelens.operators.documents import parse_responses
from chargelens.plans import cleaning, cleaning_sql
from chargelens.schemas import CONNECTOR_PATHS
from chargelens.sources.store import Store
from tests.builders import FIRST_POLL_TIME, create_df, read_rows
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.plain_python import get_nested_value, parse_dict_list

# Synthetic inputs, several of them intentionally malformed.
LITERALS = [
    "[]",
    "[{'Comments': 'None left, True story'}]",
    """[{'Comments': "it says 'ID': None"}]""",
    r"[{'Comments': 'bell \x07, plug \U0001f50c, octal \101, slash \/'}]",
    r"[{'Comments': 'ends in \\', 'Level': None}]",
    '[{"Comments": "double", "Level": None},]',
    "[{'Comments':None,\n 'Further': (1, 2)}]",
    "[{'Comments': null}]",
    "[{'Comments': 'whole'}, {'Comments': 'cut",
    "[{'Comments': 'a'}], [{'Comments': 'b'}]",
    "[{'Comments': 'a'}]]",
    "[{'Comments': 'a'}]], 'x': [1",
    "[{'Comments': 'a'}], 'x': []",
    "[{'Comments': 'a'}]}, 'x': {'y': []",
    "[{'Comments': 'a'}, None]",
    "[{'Comments': 'a'}, '']",
    "[[{'Comments': 'a'}]]",
    "{'Comments': 'lone'}",
    "({'Comments': 'in a tuple', 'Further': []},)",
    "[__import__('os')]",
    "None",
]
RESPONSE_BODY_CASES = {
    "[]": None,
    ' [\n{"ID": 1, "Further": [null]} ] ': None,
    '[{"ID": "text"}]': None,
    None: "empty",
    " ": "empty",
    '{"error": "quota"}': "not_an_array",
    "<html></html>": "not_an_array",
    '[{"ID": 1}, {"ID"': "malformed_array",
    '[{"ID": 1}] and more': "malformed_array",
    '[{"ID":1}]],"x":[1': "malformed_array",
    '[{"ID":1}],"x":1': "malformed_array",
    '[]},"complete":true,"lists":{"x":[]': "malformed_array",
    '[{"ID": 1}, 2]': "malformed_array",
    '[{"ID": 1}, null]': "malformed_array",
    "[{'ID': 1}]": "malformed_array",
}


def test_literal_decoding_matches_python_parser(spark):
    rows = [
        {"row_no": row_no, "connections": text} for row_no, text in enumerate(LITERALS)
    ]
    decoded = decode_connections(create_df(spark, "poi_raw", rows)).collect()
    with pytest.warns(SyntaxWarning, match="invalid escape"):
        expected = [parse_dict_list(row.connections) for row in decoded]
    for row, items in zip(decoded, expected):
        assert row.decode_status == (
            "malformed" if items is None else "decoded"
        ), row.connections
        assert [c.Comments for c in row.connectors or []] == [
            c["Comments"] for c in items or []
        ]


def test_only_well_formed_object_arrays_are_valid_responses(spark):
    rows = [
        {"response_id": response_id, "fetched_at": FIRST_POLL_TIME, "body": body}
        for response_id, body in enumerate(RESPONSE_BODY_CASES)
    ]
    parsed = parse_responses(create_df(spark, "poi_responses", rows)).collect()
    assert (
        dict(zip(RESPONSE_BODY_CASES, (row.reason for row in parsed)))
        == RESPONSE_BODY_CASES
    )
    assert all((row.documents is None) == bool(row.reason) for row in parsed)


def damaged(text):
    """Yield fuzzed copies of the text with random deletions and inserted syntax fragments."""
    rng = Random(1)
    tokens = [
        *"[]{},:'\" 1",
        "],[",
        "}],",
        '],"x":[',
        "], 'x': [",
        '},"x":{"y":',
        "None",
        "null",
    ]
    for _ in range(3000):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([0, len(mutated), rng.randrange(len(mutated))])
            inserted = rng.choice(["", *tokens])
            delete_count = rng.randrange(3)
            mutated = mutated[:offset] + inserted + mutated[offset + delete_count :]
        yield mutated


def test_fuzzed_body_parsing_matches_python_parser(spark):
    def get_expected_size(body):
        try:
            items = json.loads(body)
        except ValueError:
            return None
        is_valid = isinstance(items, list) and all(
            isinstance(item, dict) for item in items
        )
        return len(items) if is_valid else None

    bodies = list(
        damaged('[{"ID": 1, "Connections": [{"ID": 2}]}, {"UsageCost": "a"}]')
    )
    rows = [
        {"response_id": 1, "fetched_at": FIRST_POLL_TIME, "body": body}
        for body in bodies
    ]
    sizes_df = parse_responses(create_df(spark, "poi_responses", rows)).selectExpr(
        "array_size(documents)"
    )
    assert [
        body
        for body, (size,) in zip(bodies, sizes_df.collect())
        if size != get_expected_size(body)
    ] == []


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_fuzzed_literal_decoding_matches_python_parser(spark):
    texts = damaged(
        "[{'ID': 1, 'Level': {'Title': 'a'}}, {'Amps': None, 'Further': [True]}]"
    )
    rows = [{"row_no": 1, "connections": text} for text in texts]
    for row in decode_connections(create_df(spark, "poi_raw", rows)).collect():
        items = parse_dict_list(row.connections)
        assert (row.connectors and len(row.connectors)) == (
            items and len(items)
        ), row.connections


@pytest.mark.parametrize("comment", ["plain", "true"])
def test_numbers_parse_identically_with_and_without_fast_path(spark, comment):
    templates = [
        "[{'PowerKW': 1e999, 'Comments': '%s'}]",
        "[{'Amps': 32.0, 'Comments': '%s'}]",
    ]
    rows = [{"row_no": 1, "connections": template % comment} for template in templates]
    decoded_df = decode_connections(create_df(spark, "poi_raw", rows)).selectExpr(
        "inline(connectors)"
    )
    assert decoded_df.select("PowerKW", "Amps").collect() == [(inf, None), (None, 32)]


def test_connector_table_matches_reference(spark, data_dir, output_dir):
    valid_row_nos = {
        row["row_no"] for row in fetch_sql_rows(cleaning_sql.CLEAN_GEOGRAPHY, data_dir)
    }
    rows = [
        row for row in read_rows(data_dir, "poi_raw") if row["row_no"] in valid_row_nos
    ]
    parsed_by_row = {row["row_no"]: parse_dict_list(row["connections"]) for row in rows}

    def get_field(connector, path):
        value = get_nested_value(connector, path)
        return float(value) if path == "PowerKW" and value is not None else value

    expected = [
        (
            row["row_no"],
            pos,
            row["id"],
            *(get_field(item, path) for path in CONNECTOR_PATHS.values()),
        )
        for row in rows
        for pos, item in enumerate(parsed_by_row[row["row_no"]] or [])
    ]
    assert_same_rows(
        cleaning.clean_connections(spark, data_dir, output_dir).collect(), expected
    )

    snapshot = Store(spark, output_dir).snapshot()
    assert snapshot.read("connectors").count() == len(expected)
    assert snapshot.notes["decoded_stations"] == sum(
        item is not None for item in parsed_by_row.values()
    )
    assert {row.row_no for row in snapshot.read("malformed_connections").collect()} == {
        row["row_no"]
        for row in rows
        if row["connections"] and parsed_by_row[row["row_no"]] is None
    }


def test_ordinals_are_consecutive_across_decoded_rows(spark, data_dir):
    ordinals, expected = count(), []
    for row in sorted(read_rows(data_dir, "poi_raw"), key=itemgetter("row_no")):
        if (items := parse_dict_list(row["connections"])) is not None:
            audit = ("decoded", len(items), next(ordinals))
        else:
            audit = ("malformed" if row["connections"] else "missing", None, None)
        expected.append((row["row_no"], row["id"], *audit))
    assert_same_rows(cleaning.station_ordinal(spark, data_dir).collect(), expected)
