"""Post-cleaning data quality checks: row retention, completeness and an overall quality score."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import percent, ratio, sum_or_zero
from chargelens.functions.operator_names import UNKNOWN_OPERATOR
from chargelens.functions.text import any_of
from chargelens.operators.shares import with_share
from chargelens.schemas import CONNECTOR_PATHS, PRICE_COLUMNS
from chargelens.sources.scratch import observe_metrics

# The report uses only these connector fields, so no others need decoding.
VALIDATED_PATHS = {
    name: CONNECTOR_PATHS[name]
    for name in ("connection_type_title", "is_operational", "power_kw")
}

# Weights of the quality score components.
QUALITY_WEIGHTS = {
    "coordinates": 0.2,
    "prices": 0.3,
    "operators": 0.2,
    "connectors": 0.3,
}

# Maps each completeness count to its denominator.
_COMPLETENESS_BASES = {
    "raw_with_coords": "raw_count",
    "clean_with_coords": "clean_count",
    "free_count": "clean_count",
    "paid_count": "clean_count",
    "restricted_count": "clean_count",
    "priced_count": "paid_count",
    "unknown_operator_count": "clean_count",
    "operational_connector_count": "connector_count",
}


def observe_stages(
    df: DataFrame, stages: Mapping[str, tuple[Callable[[DataFrame], DataFrame], Column]]
) -> tuple[DataFrame, dict[str, Observation]]:
    """Apply each stage's transform and observe its remaining row count as the ``left`` metric.

    The observations are populated by the next action.
    """
    observations = {}
    for name, (transform, count_expr) in stages.items():
        df, observations[name] = observe_metrics(transform(df), left=count_expr)
    return df, observations


def summarize_cleaning(df: DataFrame) -> DataFrame:
    """Compute a one-row summary of counts and the quality score in a single pass.

    ``df`` must contain every raw row after the cleaning steps and ``decode_connections``, including
    the rows that cleaning drops for having a null county.
    """
    is_valid = F.isnotnull("county")
    has_coords = F.isnotnull("latitude") & F.isnotnull("longitude")
    has_price = any_of(F.isnotnull(name) for name in PRICE_COLUMNS.values())
    operational = F.filter(
        "connectors", lambda connector: connector["StatusType"]["IsOperational"]
    )
    counts = df.agg(
        F.count("*").alias("raw_count"),
        F.count("county").alias("clean_count"),
        percent(F.count("county"), F.count("*")).alias("kept_pct"),
        F.count_if(has_coords).alias("raw_with_coords"),
        F.count_if(is_valid & has_coords).alias("clean_with_coords"),
        F.count_distinct("county").alias("county_count"),
        F.count_if(is_valid & F.col("is_free")).alias("free_count"),
        F.count_if(is_valid & ~F.col("is_free")).alias("paid_count"),
        F.count_if(is_valid & F.col("is_inaccessible")).alias("restricted_count"),
        F.count_if(is_valid & has_price).alias("priced_count"),
        F.count_if(is_valid & (F.col("operator") == UNKNOWN_OPERATOR)).alias(
            "unknown_operator_count"
        ),
        sum_or_zero(F.when(is_valid, F.array_size("connectors"))).alias(
            "connector_count"
        ),
        sum_or_zero(F.when(is_valid, F.array_size(operational))).alias(
            "operational_connector_count"
        ),
    )
    return counts.withColumn("quality_score", quality_score())


def quality_score() -> Column:
    """Compute weighted completeness, from 0 to 100, from the ``summarize_cleaning`` counts."""
    station_count = F.col("clean_count")
    ratios = {
        "coordinates": ratio(F.col("clean_with_coords"), station_count),
        "prices": ratio(F.col("priced_count"), F.greatest("paid_count", F.lit(1))),
        "operators": 1 - ratio(F.col("unknown_operator_count"), station_count),
        "connectors": ratio(
            F.col("operational_connector_count"), F.col("connector_count")
        ),
    }
    return 100 * sum(
        ratios[component] * weight for component, weight in QUALITY_WEIGHTS.items()
    )


def stage_counts(
    spark: SparkSession, observations: Mapping[str, Observation]
) -> DataFrame:
    """Return each observed stage's row count and its percentage of the first stage's count."""
    counts = [
        F.lit(observation.get["left"]).cast("long")
        for observation in observations.values()
    ]
    stages = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            count.alias("row_count"),
            percent(count, counts[0]).alias("pct_of_raw"),
        )
        for stage_no, (stage, count) in enumerate(zip(observations, counts), start=1)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*stages)))


def completeness(summary: DataFrame) -> DataFrame:
    """Return each geography, price, operator and connector count as a percentage of its base."""
    measures = [
        F.struct(
            F.lit(count_column).alias("measure"),
            F.col(count_column).alias("row_count"),
            F.col(base_column).alias("base_count"),
            percent(F.col(count_column), F.col(base_column)).alias("share_pct"),
        )
        for count_column, base_column in _COMPLETENESS_BASES.items()
    ]
    return summary.select(F.inline(F.array(*measures)))


def compute_operator_completeness(cleaned: DataFrame) -> DataFrame:
    """Return the count and percentage of cleaned stations per operator, including ``Unknown``."""
    counts = cleaned.groupBy("operator").agg(F.count("*").alias("station_count"))
    return with_share(counts, "station_count")


def get_top_connector_types(connectors: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent connector types and their shares.

    Connectors with a null title count towards the total but are not ranked.
    """
    counts = connectors.groupBy(F.col("connection_type_title").alias("title")).agg(
        F.count("*").alias("connection_count")
    )
    order_by = F.desc("connection_count"), "title"
    known_types = with_share(counts, "connection_count").dropna(subset="title")
    top_types = known_types.orderBy(*order_by).limit(top_n)
    return top_types.withColumn(
        "title_rank", F.row_number().over(Window.orderBy(*order_by))
    )
