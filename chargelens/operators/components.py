"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.sources.scratch import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a ``component``, the id of one member.

    In each iteration, every node is relabelled with the id of the lowest-hashed node among itself
    and its neighbours. This shrinks the graph by a constant factor regardless of topology, so even
    a very long path needs only O(log n) iterations.
    """
    label_mappings: list[DataFrame] = []
    edges = edge_list.select("a", "b")
    while True:
        mapping = materialize(
            _choose_labels(edges, seed=len(label_mappings)), "component-names"
        )
        label_mappings.append(mapping)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mapping), "component-edges"
        )
        if not metrics["rows"]:
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = mapping.join(labels.toDF("name", "later_name"), "name", "left").select(
            "node", F.coalesce("later_name", "name").alias("name")
        )
    return labels.withColumnRenamed("name", "component")


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    priority_a, priority_b = (F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab")
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(priority_a < priority_b, F.col("a"))
            .otherwise(F.col("b"))
            .alias("name"),
            F.least(priority_a, priority_b).alias("priority"),
        )
        .groupBy("node")
        .agg(F.min_by("name", "priority").alias("name"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    endpoints = ("name_a", "name_b")
    return (
        edges.join(labels.toDF("a", "name_a"), "a")
        .join(labels.toDF("b", "name_b"), "b")
        .filter(F.col("name_a") != F.col("name_b"))
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )
