"""Connected components of near-duplicates, each labelled with its minimum id.

Tasks reduce their edges to star graphs with ``merge_local_components`` to avoid emitting every
pair in a dense component. ``label_components`` then merges the stars across tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm.skew import lookup_join
from chargelens.sources.scratch import materialize_with_metrics


def merge_local_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into existing ``roots`` and return each node's smallest connected node."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def min_id_per_component(ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def label_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each non-root ``node``, given edges ``node`` > ``parent``.

    Each iteration points every node at its minimum parent's minimum parent and reassigns its other
    edges to those parents (Liu and Tarjan, 2019). Overlapping stars merge in two or three
    iterations, and chain depth halves with each one.
    """
    edges, metrics = materialize_with_metrics(
        input_edges.select("node", "parent").distinct(), "links"
    )
    num_changed = metrics["rows"]
    while num_changed:
        edges, metrics = materialize_with_metrics(
            _shortcut_edges(edges, metrics["rows"]), "links", moved=F.count_if("moved")
        )
        num_changed = metrics["moved"]
    return edges.select("node", F.col("parent").alias("component_id"))


def _shortcut_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    min_parents = (
        edges.select("node", "parent")
        .union(edges.select("parent", F.lit(None)))
        .groupBy("node")
        .agg(F.min("parent"), F.count("*"))
    )
    for join_key, parent_column in (("node", "best"), ("parent", "grandparent")):
        lookup_df = min_parents.toDF(join_key, parent_column, "key_rows")
        edges = lookup_join(
            edges, lookup_df, [join_key], F.struct("node", "parent"), 2 * num_edges
        )
    dst = F.coalesce("grandparent", "parent")
    src = F.when(F.col("parent") == F.col("best"), F.col("node")).otherwise(
        F.col("best")
    )
    return (
        edges.filter(src != dst)
        .select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("parent"),
            ((src != F.col("node")) | (dst != F.col("parent"))).alias("moved"),
        )
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )
