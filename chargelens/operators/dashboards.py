"""Aggregate tables and interactive filters for the growth and accessibility dashboards.

Each sheet's aggregation takes extra grouping columns in ``by``, so all selections are computed in
a single pass.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions import categories
from chargelens.functions.arithmetic import mean_price, percent, ratio, sum_or_zero
from chargelens.functions.text import any_of
from chargelens.operators.market import count_stations, growth_timeline


def _payment_method() -> Column:
    return categories.payment_method(
        F.col("is_pay_at_location"), F.col("is_membership_required")
    )


def _availability() -> Column:
    return categories.availability_class(F.col("access_comments"))


def _accessibility() -> Column:
    return categories.accessibility_score(
        F.col("is_free"), F.col("is_membership_required"), F.col("is_pay_at_location")
    )


def _mean_position() -> list[Column]:
    axes = ("latitude", "longitude")
    return [F.avg(F.col(axis).cast("double")).alias(f"mean_{axis}") for axis in axes]


@dataclass(frozen=True)
class Selection:
    """A named dashboard filter. A station must match every given list, using null-safe equality."""

    name: str
    counties: Collection[str | None] | None = None
    payment_methods: Collection[str] | None = None
    availability: Collection[str] | None = None
    statuses: Collection[bool | None] | None = None
    status_operators: Collection[tuple[bool | None, str | None]] | None = None

    def condition(self) -> Column:
        """Build the filter predicate for this selection."""
        status = F.col("is_operational")
        operator = F.col("operator")
        predicate = F.lit(True)
        for column, allowed_values in (
            (F.col("county"), self.counties),
            (_payment_method(), self.payment_methods),
            (_availability(), self.availability),
            (status, self.statuses),
        ):
            if allowed_values is not None:
                predicate &= any_of(
                    column.eqNullSafe(value) for value in allowed_values
                )
        if self.status_operators is not None:
            predicate &= any_of(
                status.eqNullSafe(allowed_status)
                & operator.eqNullSafe(allowed_operator)
                for allowed_status, allowed_operator in self.status_operators
            )
        return predicate


def apply_selections(stations: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Return one row per station and matching selection, labelled in the ``selection`` column."""
    if (
        len({selection.name for selection in selections}) != len(selections)
        or not selections
    ):
        raise ValueError("Give at least one selection, and each a name of its own")
    names = F.array(
        *(F.when(selection.condition(), selection.name) for selection in selections)
    )
    return stations.withColumn("selection", F.explode(names)).filter(
        F.isnotnull("selection")
    )


def classify_stations(stations: DataFrame) -> DataFrame:
    """Return the dashboards' calculated fields for each station."""
    category = categories.price_category(F.col("is_free"), F.col("is_paid_unspecified"))
    return stations.select(
        "station_id",
        _payment_method().alias("payment_method"),
        _accessibility().alias("accessibility_score"),
        _availability().alias("availability_class"),
        category.alias("price_category"),
        categories.has_pricing(F.col("ac_price_huf_kwh")).alias("has_ac_pricing"),
        categories.has_pricing(F.col("dc_price_huf_kwh")).alias("has_dc_pricing"),
    )


def yearly_capacity(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count stations and charging points added per year; undated stations have a null year."""
    return stations.groupBy(*by, F.year("creation_date").alias("creation_year")).agg(
        F.count("*").alias("station_count"),
        F.sum("num_charging_points").alias("charging_points"),
    )


def capacity_trend(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``yearly_capacity`` with a least-squares trend line for each of its two series."""
    year = F.col("creation_year")
    group_window = Window.partitionBy(*by)
    trend_columns = {}
    for prefix, series in (
        ("stations", "station_count"),
        ("points", "charging_points"),
    ):
        slope = F.regr_slope(series, year).over(group_window)
        mean_year = F.regr_avgx(series, year).over(group_window)
        mean_value = F.regr_avgy(series, year).over(group_window)
        trend_columns[f"{prefix}_slope"] = F.when(year.isNotNull(), slope)
        trend_columns[f"{prefix}_trend"] = mean_value + slope * (year - mean_year)
    return yearly_capacity(stations, by).withColumns(trend_columns)


def operator_scorecard(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the station count and mean number of charging points per status and operator."""
    return stations.groupBy(*by, "is_operational", "operator").agg(
        F.count("*").alias("station_count"),
        F.avg("num_charging_points").alias("avg_charging_points"),
    )


def cumulative_growth(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute monthly station additions and their running total; undated stations sort first."""
    cumulative_window = Window.partitionBy(*by).orderBy(F.asc_nulls_first("month"))
    return growth_timeline(stations, by).withColumn(
        "cumulative_stations", F.sum("stations_added").over(cumulative_window)
    )


def postal_coverage(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one map marker per postcode and city; ``county`` is ``*`` if there are several."""
    county = F.when(F.min("county") != F.max("county"), "*").otherwise(F.min("county"))
    return stations.groupBy(*by, "postal_code", "city").agg(
        county.alias("county"), F.count("*").alias("station_count"), *_mean_position()
    )


def accessibility_kpis(
    stations: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Compute station count, mean accessibility score and membership share, per county and overall.

    If ``groups`` is given, KPIs are reported for each of its rows, including groups with no stations.
    """
    by = [] if groups is None else groups.columns
    per_county = stations.groupBy(*by, "county").agg(
        F.count("*").alias("stations"),
        F.sum(_accessibility()).alias("score"),
        F.count_if("is_membership_required").alias("members_only"),
    )
    rollup_input = (
        per_county if groups is None else per_county.unionByName(groups, True)
    )
    overall = rollup_input.groupBy(*by).agg(
        F.lit(True).alias("is_overall"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("stations", "score", "members_only")
        ),
    )
    station_count = F.col("stations")
    return (
        per_county.withColumn("is_overall", F.lit(False))
        .unionByName(overall, allowMissingColumns=True)
        .select(
            *by,
            "is_overall",
            "county",
            station_count.alias("station_count"),
            ratio(F.col("score"), station_count).alias("avg_accessibility_score"),
            ratio(F.col("members_only"), station_count).alias("membership_share"),
        )
    )


def membership_share(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of stations, from 0 to 1, that are known to require a membership."""
    station_count = F.count("station_id")
    return stations.groupBy(*by).agg(
        station_count.alias("station_count"),
        ratio(F.count_if("is_membership_required"), station_count).alias(
            "membership_share"
        ),
    )


def payment_by_operator(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count stations per operator and payment method, largest operators first."""
    counts = count_stations(
        stations, *by, "operator", _payment_method().alias("payment_method")
    )
    total = F.sum("station_count").over(Window.partitionBy(*by, "operator"))
    return counts.withColumn("operator_total", total).orderBy(
        *by, F.desc("operator_total"), F.asc_nulls_last("operator"), "payment_method"
    )


def availability_centroids(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the station count and centroid per availability (opening hours) class."""
    return stations.groupBy(*by, _availability().alias("availability_class")).agg(
        F.count("*").alias("station_count"), *_mean_position()
    )


def accessibility_over_time(stations: DataFrame) -> DataFrame:
    """Aggregate accessibility, opening hours and prices by county and station creation year."""
    always_open_count = F.count_if(_availability() == categories.ALWAYS_OPEN)
    paid_price = F.when(~F.col("is_free"), F.col("ac_price_huf_kwh"))
    cohorts = (
        stations.filter(F.isnotnull("creation_date"))
        .groupBy("county", F.year("creation_date").alias("creation_year"))
        .agg(
            F.count("*").alias("station_count"),
            F.avg(_accessibility()).alias("avg_accessibility_score"),
            percent(always_open_count, F.count("*")).alias("always_open_pct"),
            mean_price(paid_price).alias("avg_ac_price"),
            F.sum(_accessibility()).alias("score"),
        )
    )
    cumulative_window = Window.partitionBy("county").orderBy("creation_year")
    previous_year_window = cumulative_window.rangeBetween(-1, -1)
    return cohorts.withColumns(
        {
            "previous_year_score": F.max("avg_accessibility_score").over(
                previous_year_window
            ),
            "network_score": F.sum("score").over(cumulative_window)
            / F.sum("station_count").over(cumulative_window),
        }
    ).drop("score")
