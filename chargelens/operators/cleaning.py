"""Cleaning pipeline: raw station rows to typed rows with geography, prices and operator names."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.functions import tariffs
from chargelens.functions.coercion import parse_date, parse_integer, whole_count
from chargelens.functions.names import quoted_col
from chargelens.functions.operator_names import operator_name, tesla_type
from chargelens.functions.text import empty_to_null
from chargelens.operators.columns import nullify_empty_values, require_columns
from chargelens.operators.geocoding import Geocoder
from chargelens.operators.geography import drop_unresolved, fill_geography
from chargelens.schemas import CORE_FIELDS, INT, PRICE_COLUMNS, CoreField

log = logging.getLogger(__name__)


def build_core_table(raw: DataFrame, keep: Sequence[str] = ("row_no",)) -> DataFrame:
    """Select the ``keep`` columns, then the core columns renamed and cast to the core schema.

    The input may use raw column names, dotted document paths or core names. Missing core
    columns are logged and filled with null. Empty strings and NaN become null.
    """
    require_columns(raw, keep, "The raw table")
    input_types = dict(raw.dtypes)
    columns, missing = [], []
    for field in CORE_FIELDS:
        candidate_names = (field.raw_column, field.document_path, field.name)
        source = next((name for name in candidate_names if name in input_types), None)
        if source is None:
            missing.append(field.raw_column)
        columns.append(
            _core_column(field, source, is_text=input_types.get(source) == "string")
        )
    if missing:
        log.warning("Core columns absent from the input: %s", ", ".join(missing))
    return nullify_empty_values(raw.select(*keep, *columns))


def convert_types(core: DataFrame) -> DataFrame:
    """Cast postcodes and point counts to integers and timestamps to dates, or null if invalid."""
    return core.withColumns(_typed_columns())


def parse_tariffs(
    df: DataFrame, column: str = "usage_cost", strict: bool = False
) -> DataFrame:
    """Parse the tariff text, adding the original text, three flags, three prices, fees and notes.

    ``strict`` prevents prices that end in zero from being misclassified as free charging.
    """
    for projection in _tariff_projections(column, strict):
        df = df.withColumns(projection)
    return df.drop("_tariff", "_tariff_class", "_ac", "_dc")


def false_free_tariffs(core: DataFrame) -> DataFrame:
    """Return rows misclassified as free because a price ends in zero, with their actual prices."""
    misclassified = core.filter(tariffs.is_misclassified_as_free(F.lower("usage_cost")))
    reparsed = parse_tariffs(misclassified, strict=True)
    return reparsed.select(
        "row_no", "station_id", "usage_cost", *PRICE_COLUMNS.values()
    )


def normalize_operators(df: DataFrame, strict: bool = False) -> DataFrame:
    """Standardise ``operator`` and derive ``tesla_type`` from its original value."""
    return df.withColumns(_operator_columns(strict))


def add_station_prices(geocoded: DataFrame, strict: bool = False) -> DataFrame:
    """Build the priced table by casting types and parsing tariffs on geocoded rows.

    Connector lists, which make up most of a raw row, are dropped and stored in a separate table.
    """
    return parse_tariffs(
        convert_types(geocoded.drop("county_source", "connections")), strict=strict
    )


def finalize_stations(geocoded: DataFrame, strict: bool = False) -> DataFrame:
    """Cast types, parse tariffs and standardise operator names on geocoded rows."""
    return normalize_operators(add_station_prices(geocoded, strict), strict)


def clean_stations(
    raw: DataFrame, aliases: DataFrame, geocoder: Geocoder, strict: bool = False
) -> DataFrame:
    """Run the full cleaning pipeline. Needs no shuffle if the gazetteer and alias table are small."""
    geocoded = fill_geography(build_core_table(raw), aliases, geocoder)
    return finalize_stations(drop_unresolved(geocoded), strict)


@cache
def _core_column(field: CoreField, source: str | None, is_text: bool) -> Column:
    if source is None:
        value = F.lit(None).cast(field.data_type)
    elif field.name == "connections":
        value = quoted_col(source)
    elif field.name == "station_id" and is_text:
        value = parse_integer(quoted_col(source), field.data_type)
    else:
        value = quoted_col(source).try_cast(field.data_type)
    return value.alias(field.name)


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "postal_code": parse_integer(F.col("postal_code"), INT, allow_exponent=False),
        "num_charging_points": whole_count(F.col("num_charging_points")),
        "creation_date": parse_date(F.col("creation_date")),
        "last_verified_date": parse_date(F.col("last_verified_date")),
    }


@cache
def _tariff_projections(column: str, strict: bool) -> list[dict[str, Column]]:
    """Build successive projections so that shared subexpressions are evaluated once per row."""
    text = F.col("_tariff")
    tariff_class = F.col("_tariff_class")

    def when_priced(value: Column) -> Column:
        return F.when(tariff_class.isNull(), value)

    ac_price = tariffs.ac_price_or_fallback(text, F.col("_ac"), F.col("_dc"))
    original = empty_to_null(quoted_col(column))
    return [
        {"original_text": original, "_tariff": F.lower(original)},
        {"_tariff_class": tariffs.classify_tariff(text, strict)},
        {
            f"_{label}": when_priced(tariffs.extract_labelled_price(text, label))
            for label in ("ac", "dc")
        },
        {
            "is_free": tariff_class.eqNullSafe(tariffs.FREE_NOTE),
            "is_paid_unspecified": tariff_class.eqNullSafe(tariffs.UNSPECIFIED_NOTE),
            "is_inaccessible": tariff_class.eqNullSafe(tariffs.RESTRICTED_NOTE),
            "ac_price_huf_kwh": when_priced(ac_price),
            "dc_price_huf_kwh": F.col("_dc"),
            "time_based_price_huf_min": when_priced(tariffs.extract_minute_price(text)),
            "additional_fees": when_priced(tariffs.fee_note(text)),
            "notes": F.coalesce(tariff_class, tariffs.scheme_note(text)),
        },
    ]


@cache
def _operator_columns(strict: bool) -> dict[str, Column]:
    title = F.col("operator")
    return {
        "operator": operator_name(title, strict=strict),
        "tesla_type": tesla_type(title),
    }
