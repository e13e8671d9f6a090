"""Tests that streaming jobs match batch results in any arrival order and recover on restart."""

from __future__ import annotations

import os
from random import Random

import pytest
from pyspark.sql import functions as F

from chargelens.errors import ConfigurationError
from chargelens.plans import streams, streams_sql
from chargelens.sources.store import Store
from chargelens.streaming.counting import filter_new_facts
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    COUNTY_ALIASES,
    FIRST_POLL_TIME,
    list_data_files,
    delivery,
    create_df,
    append_files,
    station,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.interruptions import stopped_at
from tests.task_metrics import recording_tasks, count_shuffled_rows

parametrize_streams = pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_landed_responses, streams_sql.STREAM_LANDED_RESPONSES),
        (streams.stream_latest_stations, streams_sql.STREAM_LATEST_STATIONS),
        (streams.stream_upsert_stations, streams_sql.STREAM_UPSERT_STATIONS),
        (streams.stream_daily_county_status, streams_sql.STREAM_DAILY_COUNTY_STATUS),
        (streams.stream_outages, streams_sql.STREAM_OUTAGES),
    ],
    ids=["responses", "latest", "upsert", "county_status", "outages"],
)


@parametrize_streams
def test_processes_exactly_once_when_interrupted_before_or_after_commit(
    spark, tmp_path, output_dir, job, sql
):
    tables = generate_edge_case_tables(seed=2)
    data_path = tmp_path / "data"
    for name in ("poi_feed", "poi_responses"):
        rows = tables.pop(name)
        append_files(data_path, name, *(rows[start::3] for start in range(3)))
    data_dir = write_tables(data_path, **tables)

    with stopped_at(
        lambda notes: 0 in notes.get("last_batches", {}).values(), committed=True
    ):
        job(spark, data_dir, output_dir)
    with stopped_at(lambda notes: 2 in notes.get("last_batches", {}).values()):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)


@parametrize_streams
def test_ingests_rows_added_to_single_file_source(
    spark, tmp_path, output_dir, job, sql
):
    tables = generate_edge_case_tables(seed=3)
    initial_tables = {name: tables[name][::2] for name in ("poi_feed", "poi_responses")}
    job(spark, write_tables(tmp_path, **tables | initial_tables), output_dir, batches=1)
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(job(spark, data_dir, output_dir, batches=1), sql, data_dir)


def test_ingests_old_files_but_rejects_changed_source_dir(spark, tmp_path, output_dir):
    data_dir = append_files(tmp_path, "poi_feed", [delivery(1, 1, 0, True)])
    streams.stream_latest_stations(spark, data_dir, output_dir)
    append_files(tmp_path, "poi_feed", [delivery(2, 2, 0, True)])
    os.utime(tmp_path / "poi_feed.parquet" / "part-001.parquet", (1, 1))
    assert streams.stream_latest_stations(spark, data_dir, output_dir).count() == 2
    with pytest.raises(ConfigurationError, match="of its own"):
        streams.stream_latest_stations(
            spark, append_files(tmp_path / "other", "poi_feed", []), output_dir
        )


@pytest.mark.parametrize(
    ("job", "first_day"),
    [
        (streams.stream_outages, ["outages/ended_on=", "status_polls/fetch_date="]),
        (streams.stream_daily_county_status, ["counted_facts/fetch_date="]),
    ],
)
def test_batch_prunes_earlier_date_partitions(
    spark, tmp_path, output_dir, job, first_day
):
    def run_batch(*hours):
        polls = [delivery(hour, 1, hour, hour % 2 == 1) for hour in hours]
        job(spark, append_files(tmp_path, "poi_feed", polls), output_dir)

    write_tables(tmp_path, county_aliases=COUNTY_ALIASES)
    run_batch(0, 1, 2)
    for partition_prefix in first_day:
        files = list_data_files(
            output_dir, f"{partition_prefix}{FIRST_POLL_TIME.date()}"
        )
        assert files
        for path in files:
            path.write_text("damaged on purpose, so that reading it fails")
    run_batch(24, 25)


def test_late_deliveries_split_extend_and_close_an_outage(spark, tmp_path, output_dir):
    def process_polls(*polls):
        data_dir = append_files(
            tmp_path,
            "poi_feed",
            [delivery(hour, 1, hour, is_up) for hour, is_up in polls],
        )
        rows = streams.stream_outages(spark, data_dir, output_dir).collect()
        return sorted(
            (row.started_at.hour, row.ended_at and row.ended_at.hour, row.down_polls)
            for row in rows
        )

    assert process_polls((2, False), (3, False), (6, False), (8, False)) == [
        (2, None, 4)
    ]
    assert process_polls((5, True), (6, False), (7, None)) == [(2, 5, 2), (6, None, 2)]
    assert process_polls((1, False), (9, True)) == [(1, 5, 3), (6, 9, 2)]


def test_outages_match_sql_across_slightly_out_of_order_batches(spark, tmp_path):
    rng = Random(4)
    polls = [
        delivery(delivery_id, rng.randrange(12), rng.randrange(60), rng.random() < 0.25)
        for delivery_id in range(600)
    ]
    arrivals = sorted(
        polls + rng.sample(polls, 60),
        key=lambda poll: (poll["fetched_at"] - FIRST_POLL_TIME).total_seconds()
        + rng.gauss(0, 9000),
    )
    batches = (arrivals[start : start + 132] for start in range(0, len(arrivals), 132))
    data_dir = append_files(tmp_path, "poi_feed", *batches)
    outages = streams.stream_outages(spark, data_dir, batches=5)
    assert_matches_sql(outages, streams_sql.STREAM_OUTAGES, data_dir)


def test_outages_are_written_to_one_file_per_end_date(
    spark, settings, tmp_path, output_dir
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    batches = [
        [
            delivery(100 * hour + n, n, hour, hour % 2 == 1)
            for hour in hours
            for n in range(40)
        ]
        for hours in ((0, 1), (24, 25))
    ]
    data_dir = append_files(tmp_path, "poi_feed", *batches)
    assert streams.stream_outages(spark, data_dir, output_dir).count() == 80
    assert len(list_data_files(output_dir, "outages")) == 2


def test_operational_station_polls_are_shuffled_only_for_log_write(spark, tmp_path):
    polls = [delivery(n, n % 100, n // 100, n != 307) for n in range(800)]
    data_dir = append_files(tmp_path, "poi_feed", polls[:400], polls[400:])
    with recording_tasks(spark, tmp_path / "events") as tasks:
        outages = streams.stream_outages(spark, data_dir)
    assert count_shuffled_rows(tasks) < 1.2 * len(polls)
    assert_matches_sql(outages, streams_sql.STREAM_OUTAGES, data_dir)


def test_outages_handle_duplicates_nulls_and_late_first_failure(spark, tmp_path):
    null_id_polls = [delivery(1, None, 0, False), delivery(2, None, 1, True)]
    operational_polls = [
        delivery(3, 7, 1, True),
        delivery(4, 7, 5, True),
        delivery(5, 0, 0, True),
    ]
    late_polls = [
        delivery(6, 7, 2, False),
        delivery(6, 7, 2, False),
        delivery(7, 7, 3, None),
    ]
    data_dir = append_files(
        tmp_path, "poi_feed", null_id_polls + operational_polls, [], late_polls
    )
    rows = (
        streams.stream_outages(spark, data_dir).orderBy("first_delivery_id").collect()
    )
    actual = [(row.station_id, row.started_at.hour, row.ended_at.hour) for row in rows]
    assert actual == [(None, 0, 1), (7, 2, 5)]
    assert [row.down_polls for row in rows] == [1, 1]


@pytest.mark.parametrize("is_large", [False, True])
def test_county_status_counts_duplicates_and_nulls_once(
    spark, request, tmp_path, is_large
):
    if is_large:
        request.getfixturevalue("too_large_to_broadcast")
    observations = [
        (1, "Pest", False),
        (1, None, False),
        (2, "", None),
        (None, "Nowhere", True),
    ]
    polls = [
        delivery(
            n, station_id, n, is_operational, address_info={"state_or_province": state}
        )
        for n, (station_id, state, is_operational) in enumerate(observations * 2)
    ]
    write_tables(tmp_path, county_aliases=COUNTY_ALIASES)
    data_dir = append_files(tmp_path, "poi_feed", polls[:4] * 2, [], polls * 2)
    rows = (
        streams.stream_daily_county_status(spark, data_dir).orderBy("county").collect()
    )
    day = FIRST_POLL_TIME.date()
    assert rows == [(day, None, 6, 2, 2, 2, 3, 1), (day, "Pest", 2, 0, 2, 0, 1, 1)]


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_large_batch_is_deduplicated_against_log_in_one_join(
    spark, tmp_path, output_dir
):
    def count_new_facts(start, end):
        facts = spark.range(start, end).withColumn(
            "fetch_date", F.lit(FIRST_POLL_TIME.date())
        )
        with Store(spark, output_dir).transaction() as txn:
            return filter_new_facts(txn, "seen", facts).count()

    assert count_new_facts(0, 1000) == 1000
    with recording_tasks(spark, tmp_path / "events") as tasks:
        assert count_new_facts(900, 1900) == 900
    # The batch is shuffled three times (distinct, join, write by date) and the log once (join).
    assert count_shuffled_rows(tasks) <= 4 * 1000


def test_newly_landed_responses_are_appended_once(spark, tmp_path, output_dir):
    # The second body is intentionally truncated JSON.
    for response_id, body in enumerate(
        ['[{"ID": 1}, {}]', '[{"ID": 9}', '[{"ID": 1}, {"ID": 2}]']
    ):
        response = {
            "response_id": response_id,
            "fetched_at": FIRST_POLL_TIME,
            "body": body,
        }
        data_dir = append_files(tmp_path, "poi_responses", [response])
        ingestion_summary = streams.stream_landed_responses(spark, data_dir, output_dir)
    assert ingestion_summary.collect() == [(FIRST_POLL_TIME.date(), 3, 1, 4, 2, 0)]
    snapshot = Store(spark, output_dir).snapshot()
    raw_df = snapshot.read("raw_stations").select("response_id", "pos", "id")
    assert sorted(raw_df.collect()) == [(0, 0, 1), (0, 1, None), (2, 0, 1), (2, 1, 2)]
    assert snapshot.read("bad_responses").select("response_id").collect() == [(1,)]


def test_rejected_deliveries_are_quarantined_with_violations(
    spark, tmp_path, output_dir
):
    valid = {"state_or_province": "Pest", "latitude": 47.1, "longitude": 19.2}
    addresses = [
        valid,
        valid | {"state_or_province": None},
        valid | {"town": "x" * 101},
    ]
    feed = [
        delivery(n, 1, n, None, address_info=address)
        for n, address in enumerate(addresses)
    ]
    append_files(tmp_path, "poi_feed", feed)
    data_dir = write_tables(
        tmp_path, stations=[], gazetteer=[], county_aliases=COUNTY_ALIASES
    )
    with Store(spark, output_dir).transaction() as txn:
        txn.replace(
            "stations", create_df(spark, "stations", [station(1, notes="kept")])
        )
    streams.stream_upsert_stations(spark, data_dir, output_dir)

    snapshot = Store(spark, output_dir).snapshot()
    merged_df = snapshot.read("stations").select(
        "last_delivery_id", "point_lon", "notes"
    )
    assert merged_df.collect() == [(0, 19.2, "kept")]
    rejected_df = snapshot.read("rejected_deliveries").select(
        "delivery_id", "violations"
    )
    assert dict(rejected_df.collect()) == {
        1: [("county", "missing")],
        2: [("city", "too_long")],
    }
