"""Tests for approximate aggregates against exact values, and for models against holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargelens.operators import models, regions
from chargelens.plans import learning, pricing, quality
from chargelens.schemas import PRICE, PRICE_COLUMNS
from chargelens.sources.tables import read_table
from tests.builders import read_rows, get_sample_dir, station, write_tables
from tests.comparison import assert_same_rows
from tests.plain_python import get_nested_value


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in read_rows(data_dir, "poi_feed"):
        for field, path in quality.FEED_FIELDS.items():
            value = get_nested_value(row, path)
            for month in (row["fetched_at"].date().replace(day=1), None):
                values[field, month] += [] if value is None else [value]
    profile = quality.approx_distinct_profile(spark, data_dir).collect()
    assert_same_rows((row[:2] for row in profile), values)
    for field, month, value_count, estimate in profile:
        assert value_count == len(values[field, month])
        assert estimate == pytest.approx(len(set(values[field, month])), rel=0.02)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "stations"):
        for price_type, column in PRICE_COLUMNS.items():
            if row[column] is not None:
                groups[row["county"], price_type].append(row[column])
    quantiles = pricing.approx_price_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(groups)
    for county, price_type, percentile, count, estimate in quantiles:
        prices = sorted(groups[county, price_type])
        ranks = range(
            bisect_left(prices, estimate) + 1, bisect_right(prices, estimate) + 1
        )
        assert count == len(prices)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.01 * count + 1
        )


def test_regions_converge_and_assign_stations_to_nearest_centroid(spark, data_dir):
    positions = {
        row["station_id"]: (float(row["latitude"]), float(row["longitude"]))
        for row in read_rows(data_dir, "stations")
        if row["is_operational"]
        and 45.7 <= float(row["latitude"]) <= 48.6
        and 16.1 <= float(row["longitude"]) <= 22.9
    }
    assigned = learning.service_regions(spark, data_dir).collect()
    assert sorted(row.station_id for row in assigned) == sorted(positions)
    if not assigned:
        return

    km_per_degree = np.array([111.2, 75.6])
    points = np.array([positions[row.station_id] for row in assigned]) * km_per_degree
    centroids = (
        np.array([(row.centre_latitude, row.centre_longitude) for row in assigned])
        * km_per_degree
    )
    labels = np.array([row.region_no for row in assigned])
    assigned_distances = np.linalg.norm(points - centroids, axis=1)
    assert set(labels) <= set(range(1, 21))
    for label in set(labels):
        (centroid,) = np.unique(centroids[labels == label], axis=0)
        assert np.linalg.norm(points[labels == label].mean(axis=0) - centroid) <= 1
        assert (
            np.linalg.norm(points - centroid, axis=1) >= assigned_distances - 0.001
        ).all()
    assert (assigned_distances**2).sum() <= 0.07 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_regions_are_independent_of_row_order(spark, sample_dir):
    stations_df = read_table(spark, sample_dir, "stations")
    first_df, second_df = (
        regions.service_regions(df) for df in (stations_df, stations_df.repartition(5))
    )
    assert_same_rows(first_df.collect(), second_df.collect())


def test_price_model_beats_median_baseline_on_holdout(spark, sample_dir):
    estimates_df = learning.estimate_ac_prices(spark, sample_dir)
    labelled = estimates_df.dropna().toPandas().astype({"ac_price_huf_kwh": float})
    holdout = labelled[labelled.held_out]
    train = labelled[~labelled.held_out]
    model_mae = (holdout.estimated_price - holdout.ac_price_huf_kwh).abs().mean()
    baseline_mae = (
        (train.ac_price_huf_kwh.median() - holdout.ac_price_huf_kwh).abs().mean()
    )
    assert 0.15 <= labelled.held_out.mean() <= 0.25
    assert model_mae <= 0.7 * baseline_mae
    reported = tuple(models.compute_holdout_mae(estimates_df).first())
    assert reported == pytest.approx((len(holdout), model_mae, baseline_mae))


def test_holdout_prices_do_not_leak_into_training(spark):
    data_dir = get_sample_dir("sf0.001")
    stations_df, connectors_df = (
        read_table(spark, data_dir, name) for name in ("stations", "connectors")
    )
    baseline = models.estimate_ac_prices(stations_df, connectors_df).collect()
    is_held_out = F.col("station_id").isin(
        [row.station_id for row in baseline if row.held_out]
    )
    price = F.when(is_held_out, F.lit(5000).cast(PRICE)).otherwise(
        F.col("ac_price_huf_kwh")
    )
    retrained_df = models.estimate_ac_prices(
        stations_df.withColumn("ac_price_huf_kwh", price), connectors_df
    )
    assert_same_rows(
        retrained_df.select("station_id", "estimated_price").collect(),
        [(row.station_id, row.estimated_price) for row in baseline],
    )


def test_failure_scores_meet_holdout_auc_and_calibration_thresholds(spark):
    scores_df = learning.predict_out_of_service(spark, get_sample_dir("sf0.1"))
    labelled = scores_df.dropna().toPandas()
    holdout = labelled[labelled.held_out]
    is_down = ~holdout.is_operational
    rank_sum = holdout.down_probability.rank()[is_down].sum()
    auc = (rank_sum - is_down.sum() * (is_down.sum() + 1) / 2) / (
        is_down.sum() * (~is_down).sum()
    )
    assert 0.15 <= labelled.held_out.mean() <= 0.25
    assert auc >= 0.65
    assert holdout.down_probability.mean() == pytest.approx(is_down.mean(), abs=0.03)
    assert models.compute_holdout_auc(scores_df) == pytest.approx(auc, abs=0.005)


@pytest.fixture
def uniform_dir(tmp_path):
    """Write stations with identical features and labels, so the models have no signal."""
    rows = [
        station(station_id, is_free=False, ac_price_huf_kwh=99)
        for station_id in range(10)
    ]
    return write_tables(tmp_path, stations=rows, connectors=[])


@pytest.mark.parametrize("data_dir", ["awkward", "empty", "uniform"], indirect=True)
def test_every_station_gets_a_valid_prediction(spark, data_dir):
    stations = read_rows(data_dir, "stations")
    prices = learning.estimate_ac_prices(spark, data_dir).collect()
    assert len(prices) == sum(row["is_free"] is False for row in stations)
    assert all(np.isfinite(row.estimated_price) for row in prices)
    assert not any(row.held_out for row in prices if row.ac_price_huf_kwh is None)

    scores = learning.predict_out_of_service(spark, data_dir).collect()
    assert len(scores) == len(stations)
    assert all(0 <= row.down_probability <= 1 for row in scores)
    assert not any(row.held_out for row in scores if row.is_operational is None)
