"""Data quality jobs: input profiling, cleaning validation and audits of the loaded tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import sum_or_zero
from chargelens.operators import equipment, geography, market, profiling, validation
from chargelens.operators.cleaning import normalize_operators, parse_tariffs
from chargelens.operators.connectors import decode_connections, explode_connections
from chargelens.plans.inputs import read_core_rows, read_geocoded_rows, read_geocoder
from chargelens.schemas import CONNECTOR_DOCUMENT_SCHEMA, PRICE_COLUMNS, prune_schema
from chargelens.session import run_concurrently
from chargelens.sources.county_names import read_county_aliases
from chargelens.sources.registry_files import RAW_TABLE
from chargelens.sources.scratch import materialize
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, spread

# Raw columns whose spelling variants the cleaning rules must cover.
RULE_COLUMNS = ("state_or_province", "usage_cost", "operator_title")

# Poll feed fields whose cardinality is tracked.
FEED_FIELDS = {
    "station_id": "station_id",
    "town": "address_info.town",
    "postcode": "address_info.postcode",
    "usage_cost": "usage_cost",
    "operator_title": "operator_info.title",
}


def validate_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = RAW_TABLE,
) -> DataFrame:
    """Compare the raw and cleaned tables and compute a quality score from 0 to 100.

    Publishes the returned ``summary`` and the sections ``stage_counts``, ``completeness``,
    ``operators``, ``connector_types`` and ``connector_power``.
    """
    df, observations = _prepare_validation_rows(spark, data_dir, source)
    df = materialize(df, "validated-rows")
    resolved = geography.drop_unresolved(df)
    connectors = explode_connections(resolved, [], validation.VALIDATED_PATHS)

    def build_summary_tables() -> dict[str, DataFrame]:
        summary = spark.createDataFrame(validation.summarize_cleaning(df).toArrow())
        return {"summary": summary, "completeness": validation.completeness(summary)}

    with Store(spark, output_dir).transaction() as output:
        write_tasks = [
            lambda: output.replace_all(build_summary_tables()),
            lambda: output.replace(
                "connector_power", equipment.power_stats(connectors)
            ),
            lambda: output.replace(
                "connector_types", validation.get_top_connector_types(connectors)
            ),
            lambda: output.replace(
                "operators", validation.compute_operator_completeness(resolved)
            ),
            lambda: output.replace(
                "stage_counts", validation.stage_counts(spark, observations)
            ),
        ]
        run_concurrently(spark, write_tasks)
    return output.read("summary")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage.

    A sharp drop at the geography stage suggests new county spellings or missing gazetteer entries.
    """
    df, observations = _prepare_validation_rows(spark, data_dir)
    df.write.format("noop").mode("append").save()
    return validation.stage_counts(spark, observations)


def cleaning_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of coordinates, prices, operators and connectors after cleaning.

    Each count includes its denominator; for example, price completeness covers paid stations only.
    """
    df, _ = _prepare_validation_rows(spark, data_dir)
    return validation.completeness(validation.summarize_cleaning(df))


def operator_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned stations per normalized operator name, with percentages.

    A growing share of ``Unknown`` makes the operator reports less reliable.
    """
    resolved = geography.drop_unresolved(read_geocoded_rows(spark, data_dir))
    return validation.compute_operator_completeness(normalize_operators(resolved))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, missing value count and total of every raw column.

    Empty strings and NaN count as missing. Run this first when onboarding a new source.
    """
    return profiling.profile_columns(read_table(spark, data_dir, "poi_raw"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw states, tariff texts and operator titles with their frequencies.

    Use this to prioritize new cleaning rules for the most frequent mishandled values.
    """
    return profiling.count_values(read_table(spark, data_dir, "poi_raw"), RULE_COLUMNS)


def distinct_values(
    spark: SparkSession, data_dir: str, column: str = "usage_cost"
) -> DataFrame:
    """List the distinct values of a raw column without normalizing them."""
    return profiling.get_distinct_values(read_table(spark, data_dir, "poi_raw"), column)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of stations, towns, postcodes, tariffs and operators in the feed.

    Sketches provide monthly and overall counts in a single scan, typically within 0.5%.
    """
    fields = {name: F.col(path) for name, path in FEED_FIELDS.items()}
    feed = read_table(spark, data_dir, "poi_feed")
    return profiling.approx_distinct_profile(feed, fields, F.col("fetched_at"))


def data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded stations with missing or inconsistent data, each with its first issue.

    A paid station without an AC price is flagged as missing a price even if it has a DC price.
    """
    return market.data_issues(read_table(spark, data_dir, "stations"))


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stations against the gazetteer for invalid coordinates and county mismatches.

    This catches swapped or zeroed coordinates, which the loader accepts.
    """
    return geography.misplaced_stations(
        spread(read_table(spark, data_dir, "stations")),
        read_county_aliases(spark, data_dir),
        read_geocoder(spark, data_dir),
    )


def reconcile_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stations and connectors to find orphan records and count or status mismatches.

    A station appears once per type of discrepancy.
    """
    return equipment.reconcile_connectors(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "connectors"),
    )


def _prepare_validation_rows(
    spark: SparkSession, data_dir: str, source: str = RAW_TABLE
) -> tuple[DataFrame, dict[str, Observation]]:
    """Return the validation columns for all rows, resolved or not, and per-stage observations."""
    aliases = read_county_aliases(spark, data_dir)
    geocoder = read_geocoder(spark, data_dir)
    fields = prune_schema(
        CONNECTOR_DOCUMENT_SCHEMA, validation.VALIDATED_PATHS.values()
    )
    resolved_count = F.count("county")
    connector_count = sum_or_zero(
        F.when(F.isnotnull("county"), F.array_size("connectors"))
    )
    df, observations = validation.observe_stages(
        read_core_rows(spark, data_dir, source),
        {
            "raw": (spread, F.count("*")),
            "geography": (
                lambda core: geography.fill_geography(core, aliases, geocoder),
                resolved_count,
            ),
            "prices": (parse_tariffs, resolved_count),
            "operators": (normalize_operators, resolved_count),
            "connectors": (partial(decode_connections, fields=fields), connector_count),
        },
    )
    location_columns = ("station_id", "latitude", "longitude", "county")
    tariff_columns = ("is_free", "is_inaccessible", *PRICE_COLUMNS.values())
    return (
        df.select(*location_columns, "operator", *tariff_columns, "connectors"),
        observations,
    )
