"""Tests that the daily history selects each station's latest poll with minimal shuffling."""

from __future__ import annotations

from chargelens.plans import history, history_sql
from tests.builders import delivery, write_tables
from tests.comparison import assert_matches_sql
from tests.task_metrics import recording_tasks, count_shuffled_rows


def test_market_shares_do_not_recompute_station_states(spark, tmp_path):
    polls = [delivery(n, n % 500, 24 * (n // 500), True) for n in range(1000)]
    data_dir = write_tables(tmp_path, poi_feed=polls)
    with recording_tasks(spark, tmp_path / "events") as tasks:
        metrics_df = history.backfill_daily_network(spark, data_dir)
    # One shuffle finds each day's latest poll, and another computes its validity interval.
    assert count_shuffled_rows(tasks) < 2.2 * len(polls)
    assert_matches_sql(metrics_df, history_sql.BACKFILL_DAILY_NETWORK, data_dir)


def test_shuffles_only_latest_daily_poll_without_sort_aggregate(spark, tmp_path):
    polls = [delivery(n, 1, n / 100, True, number_of_points=n) for n in range(1000)]
    with recording_tasks(spark, tmp_path / "events") as tasks:
        metrics_df = history.backfill_daily_network(
            spark, write_tables(tmp_path, poi_feed=polls)
        )
    assert [row.charging_points for row in metrics_df.collect()] == [999]
    assert count_shuffled_rows(tasks) < 20
    assert "SortAggregate" not in (tmp_path / "events" / "tasks").read_text()


def test_selects_latest_poll_with_ties_duplicates_and_nulls(spark, tmp_path):
    attributes = {
        "operator_info": {"title": "Volt"},
        "usage_cost": "95 Ft/kWh",
        "number_of_points": 2,
    }
    polls = [
        delivery(9, 1, 0, True, **attributes),
        delivery(2, 1, 1, None),
        delivery(1, 1, 1, True, **attributes),
        delivery(3, None, 2, True, **attributes),
        delivery(4, 2, 24, False, operator_info={"title": ""}, usage_cost=""),
    ]
    metrics_df = history.backfill_daily_network(
        spark, write_tables(tmp_path, poi_feed=polls * 2)
    )
    assert sorted(
        (row.snapshot_date.day, *row[1:]) for row in metrics_df.collect()
    ) == [
        (8, "Unknown", 1, 1, 0, 0, 50, None),
        (8, "Volt", 1, 1, 1, 2, 50, 95),
        (9, "Unknown", 2, 1, 0, 0, 200 / 3, None),
        (9, "Volt", 1, 0, 1, 2, 100 / 3, 95),
    ]
