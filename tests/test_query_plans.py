"""Tests for physical plan properties that results on small datasets cannot reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from chargelens.operators import cleaning, merging
from chargelens.operators.joins import MAX_BROADCAST_KEYS, broadcast_keys_if_small
from chargelens.plans.catalog import JOBS
from chargelens.plans.inputs import read_geocoder
from chargelens.sources.tables import read_table

SHUFFLE_PATTERN = re.compile(r"\bExchange ")
PYTHON_UDF_PATTERN = re.compile(r"EvalPython|InArrow|InPandas")


@pytest.fixture
def plan_of(settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "flatten_documents",
        "standardize_county",
        "convert_types",
        "parse_tariffs",
        "false_free_tariffs",
        "normalize_operators",
        "classify_stations",
        "data_issues",
        "nearest_stations",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert not SHUFFLE_PATTERN.search(plan) and not PYTHON_UDF_PATTERN.search(plan)


def test_connector_count_prunes_nested_schema_to_id(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["flatten_documents"](spark, sample_dir))
    assert "connections:array<struct<id:bigint>>" in plan


def test_cleaning_avoids_shuffles_and_geocodes_once(spark, sample_dir, plan_of):
    raw, aliases = (
        read_table(spark, sample_dir, name) for name in ("poi_raw", "county_aliases")
    )
    plan = plan_of(
        cleaning.clean_stations(raw, aliases, read_geocoder(spark, sample_dir))
    )
    assert not SHUFFLE_PATTERN.search(plan)
    assert len(PYTHON_UDF_PATTERN.findall(plan)) == 1
    assert "connections" not in plan


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("top_cities", {"city"}, ""),
        (
            "operator_avg_ac_price",
            {"operator", "is_free", "ac_price_huf_kwh"},
            "is_free",
        ),
        (
            "county_market_share",
            {"county", "operator", "is_operational"},
            "is_operational",
        ),
    ],
)
def test_reports_prune_columns_and_push_filters(
    spark, sample_dir, plan_of, name, columns, pushed
):
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(JOBS[name](spark, sample_dir))
    )
    assert scans
    for filters, schema in scans:
        assert pushed in filters
        assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "name",
    [
        "standardize_county",
        "constraint_violations",
        "reconcile_connectors",
        "price_outliers",
        "price_by_power_band",
        "underserved_counties",
        "county_market_share",
    ],
)
@pytest.mark.usefixtures("too_large_to_broadcast")
def test_joins_do_not_force_broadcast(spark, sample_dir, plan_of, name):
    assert not re.search("Broadcast|Cartesian", plan_of(JOBS[name](spark, sample_dir)))


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_large_upsert_scans_and_shuffles_stations_once(spark, sample_dir, plan_of):
    stations = read_table(spark, sample_dir, "stations")
    plan = plan_of(
        merging.upsert_stations(stations, stations.withColumn("export_no", F.lit(1)))
    )
    assert plan.count("FileScan") == 1
    assert len(SHUFFLE_PATTERN.findall(plan)) <= 2


def test_keys_are_broadcast_only_up_to_the_limit(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, keys = spark.range(10), spark.range(5)
    assert "Broadcast" in plan_of(
        df.join(broadcast_keys_if_small(keys, MAX_BROADCAST_KEYS), "id")
    )
    keys_over_limit = broadcast_keys_if_small(keys, MAX_BROADCAST_KEYS + 1)
    assert "Broadcast" not in plan_of(df.join(keys_over_limit, "id"))


def test_skewed_key_slice_boundaries_are_not_parsed_per_row(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["operator_uptime"](spark, sample_dir))
    assert "aggregate(" in plan and "from_json" not in plan
