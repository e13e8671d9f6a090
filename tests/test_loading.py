"""Tests for loading, appending and merging exports, and resuming after an interruption."""

from __future__ import annotations

from datetime import datetime

import pytest
from chargelens.plans import loading, loading_sql
from chargelens.sources.store import Store
from tests.builders import list_data_files, build_export_lines, station, write_tables
from tests.comparison import assert_matches_sql
from tests.interruptions import stopped_at

FIRST_LOAD_TIME = datetime(2020, 1, 1)


@pytest.fixture
def revisions_dir(tmp_path):
    existing_rows = [
        station(1, city="Eger", ac_price_huf_kwh=80, created_at=FIRST_LOAD_TIME),
        station(2, city="", is_operational=None, created_at=FIRST_LOAD_TIME),
    ]
    exports = build_export_lines(
        [
            {"id": "3.0", "ac_price_huf_kwh": "1.005", "is_operational": "True"},
            {"id": "#4"},
        ],
        [
            {"id": "1", "longitude": "20", "ac_price_huf_kwh": "99"},
            {"id": "5"},
            {"id": "5.0"},
        ],
        [{"id": "3", "city": "Pécs", "ac_price_huf_kwh": "7"}, {"id": "6"}],
        [{"id": "6", "is_operational": "true"}],
        [{"id": "7", "latitude": "10000"}],
    )
    return write_tables(
        tmp_path / "data", stations=existing_rows, station_exports=exports
    )


def test_every_line_is_loaded_quarantined_or_recorded_as_conflict(
    spark, revisions_dir, output_dir
):
    stations_df = loading.load_stations(spark, revisions_dir, output_dir)
    assert sorted(row.station_id for row in stations_df.collect()) == [1, 3, 6]
    snapshot = Store(spark, output_dir).snapshot()
    conflicts_df = snapshot.read("conflicts").select(
        "station_id", "export_no", "first_export_no"
    )
    assert sorted(conflicts_df.collect()) == [(3, 3, 1), (6, 4, 3)]
    quarantined_rows = snapshot.read("quarantine").collect()
    assert {row.fields.station_id: row.violations for row in quarantined_rows} == {
        "#4": [("station_id", "missing")],
        "5": [("station_id", "duplicate")],
        "5.0": [("station_id", "duplicate")],
        "7": [("latitude", "overflow")],
    }


def test_defaults_apply_only_to_columns_missing_from_file(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text("longitude,ID,latitude\n19.5,1,47.5\n")
    (tmp_path / "wider.csv").write_text(
        "ID,latitude,longitude,is_operational\n2,47,19,\n"
    )
    loaded_df = loading.load_stations(
        spark, str(tmp_path), exports=["narrow.csv", "wider.csv"]
    )
    actual_df = loaded_df.select(
        "station_id", "is_operational", "is_free", "city", "point_lon"
    )
    assert sorted(actual_df.collect()) == [
        (1, True, False, None, 19.5),
        (2, False, False, None, 19),
    ]


def test_upsert_updates_location_and_status_but_preserves_prices(
    spark, revisions_dir, output_dir
):
    merged = sorted(loading.upsert_stations(spark, revisions_dir, output_dir).collect())
    updated, unchanged, inserted, _ = merged
    assert (updated.city, updated.point_lon, updated.is_operational) == (
        None,
        20,
        False,
    )
    assert (updated.ac_price_huf_kwh, updated.created_at) == (80, FIRST_LOAD_TIME)
    assert (unchanged.city, unchanged.is_operational) == ("", None)
    assert (inserted.city, str(inserted.ac_price_huf_kwh)) == ("Pécs", "1.01")

    rerun_df = loading.upsert_stations(
        spark, revisions_dir, output_dir, loaded_at=FIRST_LOAD_TIME
    )
    assert sorted(rerun_df.collect()) == merged


def test_rejected_export_appends_no_rows(spark, revisions_dir, output_dir):
    outcomes_df = loading.append_stations(spark, revisions_dir, output_dir)
    assert [(row.outcome, row.table_rows) for row in outcomes_df.collect()] == [
        ("appended", 3),
        ("refused", 3),
        ("refused", 3),
        ("appended", 4),
        ("appended", 4),
    ]
    snapshot = Store(spark, output_dir).snapshot()
    assert sorted(row.station_id for row in snapshot.read("stations").collect()) == [
        1,
        2,
        3,
        6,
    ]
    rejected_keys_df = snapshot.read("refused_keys").select("export_no", "station_id")
    assert sorted(rejected_keys_df.collect()) == [(2, 1), (3, 3)]


def test_ledger_tracks_exports_by_file_name(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, stations=[station(1)])
    for month in ("march", "april"):
        csv_text = f"ID,latitude,longitude,city\n1,47,19,{month}\n,47,19,no id\n"
        (tmp_path / f"{month}.csv").write_text(csv_text)
    loading.merge_exports(spark, data_dir, output_dir, ["march.csv"])
    ledger_df = loading.merge_exports(
        spark, data_dir, output_dir, ["april.csv", "march.csv"]
    )
    assert [(row.export_no, row.updated_count) for row in ledger_df.collect()] == [
        (1, 1),
        (2, 1),
    ]
    snapshot = Store(spark, output_dir).snapshot()
    assert snapshot.read("stations").first().city == "april"
    quarantine_df = snapshot.read("quarantine").select("export_no", "line_no")
    assert sorted(quarantine_df.collect()) == [(1, 2), (2, 2)]


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_merge_resumes_idempotently(
    spark, revisions_dir, output_dir, committed
):
    store = Store(spark, output_dir)
    with stopped_at(lambda metadata: len(metadata.get("ledger", [])) == 2, committed):
        loading.merge_exports(spark, revisions_dir, output_dir)
    first_station = store.read("stations").filter("station_id = 1").first()
    assert first_station.city == (None if committed else "Eger")

    ledger_df = loading.merge_exports(spark, revisions_dir, output_dir)
    assert_matches_sql(ledger_df, loading_sql.RESUME_EXPORT_LOADS, revisions_dir)
    assert_matches_sql(
        store.read("stations"), loading_sql.UPSERT_STATIONS, revisions_dir
    )
    assert store.read("quarantine").count() == 4

    files = list_data_files(output_dir, "stations")
    assert (
        loading.merge_exports(spark, revisions_dir, output_dir).collect()
        == ledger_df.collect()
    )
    assert list_data_files(output_dir, "stations") == files
