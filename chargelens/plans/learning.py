"""Machine learning jobs: region clustering, price estimation and outage prediction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import models, regions
from chargelens.sources.tables import read_table

log = logging.getLogger(__name__)


def service_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operational stations by location into 20 compact service regions.

    Unlike counties, the regions reflect the network layout, which suits maintenance and coverage
    planning.
    """
    return regions.service_regions(read_table(spark, data_dir, "stations"))


def estimate_ac_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AC price of every paid station and log the holdout mean absolute error.

    This imputes prices for tariffs that specify none. The holdout set is 20% of priced stations.
    """
    estimates = models.estimate_ac_prices(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "connectors"),
    )
    log.info(
        "Mean absolute error on %d held-out stations: %s for the model, %s for the median",
        *models.compute_holdout_mae(estimates).first(),
    )
    return estimates


def predict_out_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's probability of being out of service and log the holdout ROC AUC.

    High scores show which stations to verify first. The holdout set is 20% of the stations with a
    known status.
    """
    scores = models.predict_out_of_service(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "connectors"),
    )
    log.info(
        "Area under the ROC curve on held-out stations: %.3f",
        models.compute_holdout_auc(scores),
    )
    return scores
