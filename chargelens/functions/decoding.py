"""Strict parsing of object arrays serialised as JSON or Python literals."""

from __future__ import annotations

import ast
import json
import uuid
import warnings

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from chargelens.functions.binding import bind_once
from chargelens.functions.text import contains_any
from chargelens.schemas import BOOLEAN, TEXT, build_schema

# Python constants and their JSON equivalents.
_PYTHON_TO_JSON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}

# Keys placed before and after the input in its envelope; random so the input cannot forge them.
_SENTINELS = [uuid.uuid4().hex for _ in range(2)]


def parse_json_objects(
    text: Column,
    element_schema: StructType,
    exact_types: bool = False,
    **json_options: bool,
) -> Column:
    """Parse a complete JSON array of objects, returning null for any other input.

    ``from_json`` alone would accept a single object, ignore trailing content and return partial
    results for malformed input. The input is therefore parsed as the first value of an object that
    must contain exactly the two sentinel keys. A type mismatch nulls only the affected field,
    unless ``exact_types`` is set. ``json_options`` are passed to Spark's JSON reader.
    """
    start_key, end_key = _SENTINELS
    envelope = F.concat(
        F.lit(f'{{"lists":{{"{start_key}":'),
        text,
        F.lit(f',"{end_key}":[]}},"complete":true}}'),
    )
    flags = {
        "allowSingleQuotes": False,
        "allowNonNumericNumbers": False,
        **json_options,
    }
    options = {name: str(enabled).lower() for name, enabled in flags.items()}

    def parse(fields: StructType) -> Column:
        schema = build_schema(
            lists=MapType(TEXT, ArrayType(fields)), complete=BOOLEAN, damage=TEXT
        )
        return F.from_json(
            envelope, schema, {**options, "columnNameOfCorruptRecord": "damage"}
        )

    def extract_if_valid(parsed: Column) -> Column:
        objects = F.get(F.map_values(parsed["lists"]), 0)
        well_formed = parsed["damage"].isNull()
        if not exact_types:
            # With no fields to convert, the second parse can only fail on a syntax error.
            well_formed |= parse(build_schema())["damage"].isNull()
        is_complete = parsed["complete"] & (
            F.map_keys(parsed["lists"]) == F.lit(_SENTINELS)
        )
        only_objects = F.forall(objects, lambda item: item.isNotNull())
        return F.when(is_complete & only_objects & well_formed, objects)

    return bind_once(parse(element_schema), extract_if_valid)


def parse_repr_objects(text: Column, element_schema: StructType) -> Column:
    """Parse the ``repr`` of a list of dictionaries without leaving the JVM.

    This fast path returns null for ambiguous input; ``python_literal_to_json`` is the fallback.
    Converted constants are prefixed with a newline, which JSON allows between values but not in
    strings, so a replacement inside a quoted string fails the parse instead of corrupting the data.
    """
    is_json_compatible = ~contains_any(
        text, [*_PYTHON_TO_JSON_CONSTANTS.values(), "\\/"]
    )
    json_str = text
    for python_const, json_const in _PYTHON_TO_JSON_CONSTANTS.items():
        json_str = F.regexp_replace(json_str, f"': {python_const}", f"':\n{json_const}")
    objects = parse_json_objects(
        json_str, element_schema, exact_types=True, allowSingleQuotes=True
    )
    return F.when(is_json_compatible, objects)


def python_literal_to_json(text: Column) -> Column:
    """Convert a list literal to JSON with Python's parser, returning null for any other input.

    Integral floats are converted to fit integer fields. Infinities are preserved as ``Infinity``.
    """

    def coerce_floats(value: object) -> object:
        if isinstance(value, dict):
            return {key: coerce_floats(item) for key, item in value.items()}
        return int(value) if isinstance(value, float) and value.is_integer() else value

    def convert(literal: str) -> str | None:
        try:
            items = ast.literal_eval(literal)
            if not isinstance(items, list):
                return None
            return json.dumps(
                list(map(coerce_floats, items)), skipkeys=True, default=repr
            )
        except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
            return None

    @F.arrow_udf(TEXT)
    def python_literal_as_json(literals: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore"):
            converted = [
                convert(item) if item else None for item in literals.to_pylist()
            ]
        return pa.array(converted, pa.string())

    return python_literal_as_json(text)
