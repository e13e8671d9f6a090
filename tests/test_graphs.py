"""Tests for the iterative spatial jobs: duplicate sites, charging hops and site selection."""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import functions as F

from chargelens.operators.components import connected_components
from chargelens.plans import spatial, spatial_sql
from tests.builders import place, read_rows, station, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plain_python import select_sites_greedily

DEGREES_PER_METRE = 1 / 111_195


def test_long_chains_become_one_component_each(spark):
    edges_df = spark.range(20_000).select(
        F.col("id").alias("a"), (F.col("id") + 2).alias("b")
    )
    components = connected_components(edges_df).groupBy("component")
    stats_df = components.agg(
        F.count("*"), F.min(F.col("node") % 2), F.max(F.col("node") % 2)
    )
    assert_same_rows(
        stats_df.drop("component").collect(), [(10_001, 0, 0), (10_001, 1, 1)]
    )


def test_duplicate_sites_in_dense_clusters_near_distance_threshold(spark, tmp_path):
    rng = Random(7)

    def generate_cluster(count, latitude, metres):
        spread = metres * DEGREES_PER_METRE
        return [
            (latitude + rng.uniform(0, spread), 19 + rng.uniform(0, spread))
            for _ in range(count)
        ]

    # Dense clusters with gaps just below or above the distance threshold, plus sparse stations.
    offsets = [0, 30.9, 61.95]
    positions = [
        point
        for offset in offsets
        for point in generate_cluster(90, 47 + offset * DEGREES_PER_METRE, 1)
    ]
    positions += generate_cluster(250, 48, 500)
    rows = [
        station(station_id, *point, operator="Voltra")
        for station_id, point in enumerate(positions)
    ]
    data_dir = write_tables(tmp_path, stations=rows)
    sites_df = spatial.duplicate_sites(spark, data_dir)
    assert_matches_sql(sites_df, spatial_sql.DUPLICATE_SITES, data_dir)
    assert {row.site_size for row in sites_df.filter("station_id < 270").collect()} == {
        180,
        90,
    }


def test_centre_links_to_dense_arc_only_if_a_station_is_within_threshold(
    spark, tmp_path
):
    rows = []
    for case in range(12):
        rows.append(station(case, 0, 0, operator=str(case)))
        for step in range(200):
            angle = case + step / 500
            metres = 29.98 if case % 2 and step == 77 else 30.02
            position = (
                metres * DEGREES_PER_METRE * trig_fn(angle)
                for trig_fn in (math.sin, math.cos)
            )
            rows.append(
                station(1000 * (case + 1) + step, *position, operator=str(case))
            )
    sites_df = spatial.duplicate_sites(spark, write_tables(tmp_path, stations=rows))
    centres_df = sites_df.filter("station_id < 12").select("station_id", "site_size")
    assert sorted(centres_df.collect()) == [(case, 201) for case in range(1, 12, 2)]


def test_hops_increase_along_chain_and_are_null_when_unreachable(spark, tmp_path):
    stops = [*range(1, 26), 28, 29]
    stations = [station(stop, 47.5 - 0.4 * stop, 19.04) for stop in stops]
    connectors = [
        {"station_id": stop, "pos": 0, "is_fast_charge_capable": True} for stop in stops
    ]
    data_dir = write_tables(tmp_path, stations=stations, connectors=connectors)
    cells = spatial.charging_hops(spark, data_dir).orderBy(F.desc("cell_row")).collect()
    assert [cell.hops for cell in cells] == [*range(1, 26), None, None]


def test_expansion_sites_match_greedy_reference(spark, data_dir):
    tables = (
        read_rows(data_dir, name)
        for name in ("user_locations", "stations", "gazetteer")
    )
    assert_same_rows(
        spatial.expansion_sites(spark, data_dir).collect(),
        select_sites_greedily(*tables),
    )


def test_batched_site_selection_matches_sequential_selection(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("chargelens.operators.planning.SPOTS_PER_TASK", 2)
    rng = Random(8)

    def sample_position():
        return {"latitude": rng.uniform(47, 47.5), "longitude": rng.uniform(19, 19.8)}

    users = [
        {"location_id": location_id, **sample_position()} for location_id in range(600)
    ]
    stations = [station(station_id, **sample_position()) for station_id in range(5)]
    places = [place(place_id, **sample_position()) for place_id in range(300)]
    data_dir = write_tables(
        tmp_path, user_locations=users, stations=stations, gazetteer=places
    )
    selected_sites = spatial.expansion_sites(spark, data_dir).collect()
    assert len(selected_sites) == 20
    assert_same_rows(selected_sites, select_sites_greedily(users, stations, places))
