"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargelens.errors import ConfigurationError
from chargelens.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and not is_local_mode(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="chargelens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df``, collecting a ``rows`` count and ``aggregates`` in the same pass."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return checkpoint(observed_df), observation.get


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Observe a ``rows`` count and ``aggregates`` during the returned DataFrame's next action.

    Call this after the last shuffle: only the final stage counts retried tasks exactly once.
    """
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **aggregates}.items()
    ]
    return df.observe(observation, *metric_exprs), observation


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics for
    broadcast decisions. Iterative joins need this: a checkpoint inherits the product of its inputs'
    size estimates, so the number of digits in the estimate doubles with every iteration.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df``, collecting a ``rows`` count and ``aggregates`` in the same pass."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return materialize(observed_df, prefix), observation.get
