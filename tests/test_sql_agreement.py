"""Tests that every job expressible in SQL matches its reference query in DuckDB."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from chargelens.plans.catalog import JOBS
from tests.comparison import assert_matches_sql

# These jobs are tested elsewhere against Python implementations, error bounds or held-out rows.
WITHOUT_SQL = {
    "clean_connections",
    "station_ordinal",
    "validate_cleaning",
    "stage_counts",
    "cleaning_completeness",
    "conform_stations",
    "merge_exports",
    "city_coverage",
    "expansion_sites",
    "approx_distinct_profile",
    "approx_price_quantiles",
    "service_regions",
    "estimate_ac_prices",
    "predict_out_of_service",
}


def get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in WITHOUT_SQL])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "load_stations",
        "upsert_stations",
        "resume_export_loads",
        "stream_upsert_stations",
    ],
)
def test_shuffle_joins_match_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def test_only_exempt_jobs_lack_reference_sql():
    assert {name for name in JOBS if get_reference_sql(name) is None} == WITHOUT_SQL
