"""The end-to-end cleaning job for the raw table, plus an entry point for each step."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.operators import cleaning, connectors, geography, spelling
from chargelens.operators.geocoding import extract_addresses
from chargelens.plans.inputs import (
    read_core_rows,
    read_geocoded_rows,
    read_geocoder,
    read_standardized_rows,
)
from chargelens.schemas import PRICE_COLUMNS
from chargelens.sources.county_names import read_county_aliases
from chargelens.sources.registry_files import RAW_TABLE
from chargelens.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_metrics,
)
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, spread

log = logging.getLogger(__name__)

_ROW = ("row_no", "station_id")


def clean_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = RAW_TABLE,
    strict: bool = False,
) -> DataFrame:
    """Standardise the geography, data types, tariffs and operator names of raw stations.

    Writes ``priced_stations`` (before operator normalisation) and ``cleaned_stations``, both as CSV.
    """
    priced_df, metrics = materialize_with_metrics(
        cleaning.add_station_prices(
            read_geocoded_rows(spark, data_dir, source), strict
        ),
        "priced-rows",
        kept=F.count("county"),
    )
    log.info(
        "Dropped %d of %d rows for lack of a county",
        _count_dropped(metrics),
        metrics["rows"],
    )
    priced_df = geography.drop_unresolved(priced_df)
    cleaned_df = cleaning.normalize_operators(priced_df, strict)
    with Store(spark, output_dir).transaction() as txn:
        tables = {"priced_stations": priced_df, "cleaned_stations": cleaned_df}
        txn.replace_all(tables, file_format="csv")
        txn.notes["rows_without_county"] = _count_dropped(metrics)
    return cleaned_df


def clean_connections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = RAW_TABLE,
) -> DataFrame:
    """Decode the cleaned stations' connector lists and explode them to one row per connector.

    Writes ``connectors`` and ``malformed_connections``, both as CSV.
    """
    geocoded_df = read_geocoded_rows(spark, data_dir, source)
    resolved_df = geography.drop_unresolved(geocoded_df).select(*_ROW, "connections")
    undecoded_text = F.when(F.isnull("connectors"), F.col("connections"))
    decoded_df, metrics = materialize_with_metrics(
        connectors.decode_connections(resolved_df).withColumn(
            "connections", undecoded_text
        ),
        "decoded-lists",
        decoded=F.count("connectors"),
    )
    tables = {
        "connectors": connectors.explode_connections(decoded_df),
        "malformed_connections": connectors.malformed_connections(decoded_df),
    }
    with Store(spark, output_dir).transaction() as txn:
        row_counts = txn.replace_all(tables, file_format="csv")
        txn.notes["decoded_stations"] = metrics["decoded"]
    log.info(
        "Decoded %d connectors from %d stations; %d lists were malformed",
        row_counts["connectors"],
        metrics["decoded"],
        row_counts["malformed_connections"],
    )
    return tables["connectors"]


def clean_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise counties, fill nulls from the nearest address and drop rows without a county.

    Existing values are never overwritten. Logs the number of dropped rows and remaining missing
    values.
    """
    has_county = F.isnotnull("county")
    geocoded_df, metrics = checkpoint_with_metrics(
        read_geocoded_rows(spark, data_dir).select(
            *_ROW, *geography.GEOGRAPHY_COLUMNS, "county_source"
        ),
        kept=F.count("county"),
        without_city=F.count_if(has_county & F.isnull("city")),
        without_postcode=F.count_if(has_county & F.isnull("postal_code")),
    )
    log.info(
        "Dropped %d rows without a county; of the rest, %d lack a city and %d a postcode",
        _count_dropped(metrics),
        metrics["without_city"],
        metrics["without_postcode"],
    )
    return geography.drop_unresolved(geocoded_df)


def standardize_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw state or province to its standard county using the alias table.

    Spellings must match exactly. Rows whose ``outcome`` is ``unlisted`` show which aliases to add.
    """
    return read_standardized_rows(spark, data_dir).select(
        *_ROW, "state", "county", "outcome"
    )


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that need geocoding, by missing field.

    Run this before cleaning to see how much of the output will depend on the gazetteer.
    """
    return geography.count_geocoding_backlog(read_standardized_rows(spark, data_dir))


def extract_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the county, city and postcode from each gazetteer address.

    Gazetteers store these under varying keys and add suffixes such as ``megye`` to county names.
    """
    return extract_addresses(read_table(spark, data_dir, "gazetteer"))


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest address for every raw row with a missing county, city or postcode.

    Rows with no place within 5 km are kept with a null address. The distance indicates how
    reliable a geocoded value is.
    """
    geocoder = read_geocoder(spark, data_dir)
    return geography.reverse_geocode(read_standardized_rows(spark, data_dir), geocoder)


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw postcodes, charging point counts and timestamps without failing on invalid input.

    Invalid values such as ``H-1234`` or 2.5 points become null; no rows are dropped.
    """
    return cleaning.convert_types(read_core_rows(spark, data_dir)).select(
        *_ROW,
        "postal_code",
        "num_charging_points",
        "creation_date",
        "last_verified_date",
    )


def classify_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag free, restricted and unspecified tariffs, and annotate fees and special pricing.

    The flags are mutually exclusive. Prices are only extracted from unflagged tariffs.
    """
    flag_columns = ("is_free", "is_inaccessible", "is_paid_unspecified")
    parsed_df = cleaning.parse_tariffs(read_core_rows(spark, data_dir))
    return parsed_df.select(
        "row_no", "original_text", *flag_columns, "additional_fees", "notes"
    )


def parse_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract AC, DC and per-minute prices from the tariff text.

    A per-kWh price without an ``AC:`` or ``DC:`` label is treated as the AC price.
    """
    return cleaning.parse_tariffs(read_core_rows(spark, data_dir)).select(
        *_ROW, *PRICE_COLUMNS.values()
    )


def false_free_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tariffs misclassified as free because a price ends in zero, and extract their prices.

    These are the rows whose tariff columns change when cleaning runs with ``strict``.
    """
    return cleaning.false_free_tariffs(read_core_rows(spark, data_dir))


def normalize_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise operator names and classify Tesla sites as Tesla-only or multi-brand.

    Country tags and dots are removed so that one company is not counted as several.
    """
    normalized_df = cleaning.normalize_operators(read_core_rows(spark, data_dir))
    return normalized_df.select(*_ROW, "operator", "tesla_type")


def operator_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new operator aliases by fuzzy matching rare spellings to more frequent names.

    Matches have an edit distance of at most 1. Nothing is renamed; the list is for manual review.
    """
    return spelling.operator_name_variants(normalize_operators(spark, data_dir))


def suggest_county_aliases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_votes: int = 3,
    min_percent: float = 90,
) -> DataFrame:
    """Suggest a county for each unlisted state spelling, based on its stations' locations.

    Writes ``county_aliases`` with both the existing and the proposed aliases. Using that table
    reduces the number of rows that cleaning has to geocode or drop.
    """
    aliases_df = read_county_aliases(spark, data_dir)
    suggestions_df = checkpoint(
        geography.suggest_aliases(
            read_core_rows(spark, data_dir),
            aliases_df,
            read_geocoder(spark, data_dir),
            read_table(spark, data_dir, "counties"),
            min_votes,
            min_percent,
        )
    )
    proposed_df = suggestions_df.filter("is_proposed").select("state", "leading_county")
    with Store(spark, output_dir).transaction() as txn:
        txn.replace(
            "county_aliases",
            aliases_df.select("alias_name", "county").union(proposed_df),
        )
    return suggestions_df


def station_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit connector decoding and assign each decoded row a sequence number alongside its id.

    The sequence number maps connector files that were keyed by a counter to real station ids.
    """
    connections_df = spread(
        read_core_rows(spark, data_dir).select(*_ROW, "connections")
    )
    return connectors.station_ordinal(connections_df)


def _count_dropped(metrics: dict[str, int]) -> int:
    return metrics["rows"] - metrics["kept"]
