"""Normalisation of station operator names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelens.functions.text import empty_to_null

UNKNOWN_OPERATOR = "Unknown"

# Canonical operator names, keyed by exact registry title.
OPERATOR_ALIASES = {
    "Tesla (including non-tesla)": "Tesla",
    "Tesla (Tesla-only charging)": "Tesla",
    "(Unknown Operator)": "Unknown",
    "(Business Owner at Location)": "Business Owner",
    "(Private Residence/Individual)": "Private Individual",
}

# Country and parent-company tags, removed in this order from anywhere in the name.
OPERATOR_TAGS = (" (HU)", " (UK)", " (Hungary)", " (RWE eMobility)")

# Vehicle compatibility of Tesla sites, keyed by registry title.
TESLA_TYPES = {
    "Tesla (including non-tesla)": "Multi-brand",
    "Tesla (Tesla-only charging)": "Tesla-only",
}


def operator_name(
    title: Column, aliases: Mapping[str, str] = OPERATOR_ALIASES, strict: bool = False
) -> Column:
    """Return the canonical operator name for a registry title; never null."""
    title_or_default = F.coalesce(empty_to_null(title), F.lit(UNKNOWN_OPERATOR))
    return strip_operator_tags(
        resolve_operator_alias(title_or_default, aliases), strict
    )


def resolve_operator_alias(
    title: Column, aliases: Mapping[str, str] = OPERATOR_ALIASES
) -> Column:
    """Map an alias to its canonical name, leaving other titles unchanged."""
    return F.coalesce(_lookup(title, aliases), title)


def strip_operator_tags(name: Column, strict: bool = False) -> Column:
    """Remove tags and dots from a name. ``strict`` also removes a trailing ``.hu`` entirely."""
    for tag in OPERATOR_TAGS:
        name = F.replace(name, F.lit(tag))
    if strict:
        name = F.regexp_replace(name, r"\.hu\z", "")
    return F.replace(name, F.lit("."))


def tesla_type(title: Column) -> Column:
    """Map the raw title to ``Multi-brand`` or ``Tesla-only``, or to null for other operators."""
    return _lookup(title, TESLA_TYPES)


def _lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    entries = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.try_element_at(entries.cast("map<string,string>"), key)
