"""Tests for multi-table publishing jobs: stored outputs, reruns and failure recovery."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chargelens.errors import SchemaError
from chargelens.operators.dashboards import Selection
from chargelens.plans import dashboards_sql, end_to_end_sql, refresh
from chargelens.plans.end_to_end import responses_to_reports
from chargelens.sources.store import Store
from tests.builders import create_arrow_table, list_data_files, station, write_tables
from tests.comparison import assert_matches_sql
from tests.interruptions import stopped_at


def test_pipeline_resumes_from_first_incomplete_stage(spark, awkward_dir, output_dir):
    store = Store(spark, output_dir)
    with stopped_at(lambda notes: "clean" in notes["stages"]):
        responses_to_reports(spark, awkward_dir, output_dir)
    assert list(store.snapshot()) == ["bad_responses", "raw_stations"]
    raw_files = list_data_files(output_dir, "raw_stations")
    with stopped_at(lambda notes: "load" in notes["stages"], committed=True):
        responses_to_reports(spark, awkward_dir, output_dir)

    report = responses_to_reports(spark, awkward_dir, output_dir)
    assert_matches_sql(report, end_to_end_sql.RESPONSES_TO_REPORTS, awkward_dir)
    assert list_data_files(output_dir, "raw_stations") == raw_files
    load_metrics = store.snapshot().notes["stages"]["load"]
    assert load_metrics["rows_in"] == sum(load_metrics["rows_out"].values()) > 0

    with stopped_at(lambda notes: list(notes["stages"]) == ["acquire"]):
        responses_to_reports(spark, awkward_dir, output_dir)


def test_publish_overwrites_reports_and_registers_stations_view(
    spark, tmp_path, output_dir
):
    for count in (3, 2):
        rows = [station(station_id) for station_id in range(count)]
        data_dir = write_tables(tmp_path / str(count), stations=rows)
        refresh.publish_sql_reports(spark, data_dir, output_dir)
    snapshot = Store(spark, output_dir).snapshot()
    assert len(list(snapshot)) == 13
    status_counts_df = spark.read.parquet(f"{output_dir}/status_counts")
    assert status_counts_df.select("station_count").collect() == [(2,)]
    assert spark.sql("SELECT count(*) FROM stations").collect() == [(2,)]


def test_schema_mismatch_publishes_no_reports(spark, tmp_path, output_dir):
    table = create_arrow_table("stations", [station(1)]).drop_columns("county")
    pq.write_table(table, tmp_path / "stations.parquet")
    with pytest.raises(SchemaError, match="county"):
        refresh.publish_sql_reports(spark, str(tmp_path), output_dir)
    assert not list(Store(spark, output_dir).snapshot())


@pytest.mark.parametrize(
    ("job", "sheets"),
    [
        (refresh.refresh_growth_dashboard, ["capacity_trend", "cumulative_growth"]),
        (
            refresh.refresh_operations_dashboard,
            ["accessibility_kpis", "payment_by_operator"],
        ),
    ],
)
def test_selections_apply_before_aggregation(
    spark, awkward_dir, output_dir, job, sheets
):
    selections = [
        Selection("all"),
        Selection("some", counties=["Pest", None], statuses=[True, None]),
        Selection("none", counties=[]),
    ]
    totals = job(spark, awkward_dir, output_dir, selections)
    assert [
        row.station_total for row in totals.filter("selection = 'none'").collect()
    ] == [0] * 4

    filter_cte = """WITH stations AS (FROM main.stations
        WHERE coalesce(county, 'Pest') = 'Pest' AND is_operational IS NOT FALSE)"""
    for name in sheets:
        sheet_df = (
            Store(spark, output_dir).read(name).filter(F.col("selection") == "some")
        )
        sql = f"{filter_cte} FROM ({getattr(dashboards_sql, name.upper())})"
        assert_matches_sql(sheet_df.drop("selection"), sql, awkward_dir)
