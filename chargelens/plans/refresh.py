"""Publishing sets of reports and dashboard sheets, all from one state of the station table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import sum_or_zero
from chargelens.functions.categories import ALWAYS_OPEN
from chargelens.operators import dashboards, hulls, market, pricing, proximity
from chargelens.operators.columns import require_schema
from chargelens.operators.dashboards import Selection, apply_selections
from chargelens.schemas import LONG, STATIONS_SCHEMA, TEXT, build_schema
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, create_local_dataframe

ANALYSIS_REPORTS = (
    market.status_counts,
    market.top_cities,
    market.operator_share,
    pricing.operator_avg_ac_price,
    market.monthly_additions,
    market.points_distribution,
    market.county_density,
    market.data_issues,
    proximity.nearest_stations,
    hulls.city_coverage,
    pricing.pricing_model_mix,
    pricing.operator_strategy,
    pricing.city_competition,
)

GROWTH_SHEETS = (
    dashboards.capacity_trend,
    market.status_counts,
    dashboards.operator_scorecard,
    dashboards.cumulative_growth,
)
GROWTH_SELECTIONS = (
    Selection("all"),
    Selection("down", statuses=[False]),
    Selection(
        "pairs",
        status_operators=[
            (True, "Business Owner"),
            (False, "Unknown"),
            (None, "Unknown"),
        ],
    ),
)

OPERATIONS_SHEETS = (
    dashboards.postal_coverage,
    dashboards.payment_by_operator,
    dashboards.availability_centroids,
)
OPERATIONS_SELECTIONS = (
    Selection("all"),
    Selection("capital", counties=["Budapest"]),
    Selection(
        "always_open",
        availability=[ALWAYS_OPEN],
        payment_methods=["Pay at Location", "Membership Required"],
    ),
)

# The names under which a report may count stations.
_STATION_COUNTS = (
    "station_count",
    "no_of_charging_stations",
    "stations_added",
    "stations_in_city",
    "total_stations",
)


def publish_sql_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the thirteen analysis reports and return each one's row and station totals.

    The table also becomes the temporary view ``stations``, for ad-hoc SQL in the same session.
    """
    stations = read_table(spark, data_dir, "stations")
    require_schema(stations, STATIONS_SCHEMA, "stations")
    stations.createOrReplaceTempView("stations")
    reports = {report.__name__: report(stations) for report in ANALYSIS_REPORTS}
    with Store(spark, output_dir).transaction() as output:
        output.replace_all(reports)

    def totals(name: str) -> DataFrame:
        report = output.read(name)
        counted = _station_count_column(report)
        total = F.lit(None).cast(LONG) if counted is None else sum_or_zero(counted)
        return report.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total.alias("station_total"),
        )

    return reduce(DataFrame.union, map(totals, reports))


def refresh_growth_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Sequence[Selection] = GROWTH_SELECTIONS,
) -> DataFrame:
    """Publish the growth dashboard's sheets for each selection and return their totals."""
    selected = apply_selections(read_table(spark, data_dir, "stations"), selections)
    sheets = {
        sheet.__name__: sheet(selected, by=["selection"]) for sheet in GROWTH_SHEETS
    }
    return _publish_sheets(Store(spark, output_dir), sheets, selections)


def refresh_operations_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Sequence[Selection] = OPERATIONS_SELECTIONS,
) -> DataFrame:
    """Publish the coverage and accessibility sheets for each selection and return their totals."""
    selected = apply_selections(read_table(spark, data_dir, "stations"), selections)
    sheets = {
        sheet.__name__: sheet(selected, by=["selection"]) for sheet in OPERATIONS_SHEETS
    }
    names = [{"selection": each.name} for each in selections]
    sheets["accessibility_kpis"] = dashboards.accessibility_kpis(
        selected, create_local_dataframe(spark, names, build_schema(selection=TEXT))
    )
    return _publish_sheets(Store(spark, output_dir), sheets, selections)


def refresh_pricing_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the histogram of AC prices and return it."""
    histogram = pricing.ac_price_histogram(read_table(spark, data_dir, "stations"))
    with Store(spark, output_dir).transaction() as output:
        output.replace("ac_price_histogram", histogram)
    return output.read("ac_price_histogram")


def _publish_sheets(
    store: Store, sheets: Mapping[str, DataFrame], selections: Sequence[Selection]
) -> DataFrame:
    """Write each sheet with a folder per selection, and total what was written."""
    with store.transaction() as output:
        output.replace_all(sheets, partition_by=["selection"])

    def contributions(name: str) -> DataFrame:
        sheet = output.read(name)
        return sheet.select(
            "selection", F.lit(name), F.lit(1), _station_count_column(sheet)
        )

    # A blank row for every pair keeps the sheets that a selection leaves empty in the result.
    blanks = create_local_dataframe(
        store.spark,
        [
            {"selection": each.name, "sheet": name}
            for each in selections
            for name in sheets
        ],
        build_schema(selection=TEXT, sheet=TEXT, rows=LONG, stations=LONG),
    )
    return (
        reduce(DataFrame.union, map(contributions, sheets), blanks)
        .groupBy("selection", "sheet")
        .agg(
            F.count("rows").alias("row_count"),
            sum_or_zero("stations").alias("station_total"),
        )
    )


def _station_count_column(report: DataFrame) -> Column | None:
    """How many stations a report's row stands for; rows beneath an overall row count for none."""
    counted = next(
        (F.col(name) for name in _STATION_COUNTS if name in report.columns), None
    )
    return (
        F.when(F.col("is_overall"), counted)
        if "is_overall" in report.columns
        else counted
    )
