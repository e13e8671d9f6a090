"""DuckDB reference queries for ``refresh``."""

from chargelens.plans import (
    dashboards_sql,
    market_sql,
    pricing_sql,
    quality_sql,
    spatial_sql,
)

_CITY_SIZES = "SELECT count(*) AS size FROM stations WHERE is_operational GROUP BY city"

# Report name -> (query, station count column).
_REPORTS = {
    "status_counts": (market_sql.STATUS_COUNTS, "station_count"),
    "top_cities": (market_sql.TOP_CITIES, "no_of_charging_stations"),
    "operator_share": (market_sql.OPERATOR_SHARE, "station_count"),
    "operator_avg_ac_price": (pricing_sql.OPERATOR_AVG_AC_PRICE, None),
    "monthly_additions": (market_sql.MONTHLY_ADDITIONS, "stations_added"),
    "points_distribution": (market_sql.POINTS_DISTRIBUTION, "station_count"),
    "county_density": (market_sql.COUNTY_DENSITY, "station_count"),
    "data_issues": (quality_sql.DATA_ISSUES, None),
    "nearest_stations": (spatial_sql.NEAREST_STATIONS, None),
    "city_coverage": (f"FROM ({_CITY_SIZES}) WHERE size >= 2", "size"),
    "pricing_model_mix": (pricing_sql.PRICING_MODEL_MIX, "station_count"),
    "operator_strategy": (pricing_sql.OPERATOR_STRATEGY, "total_stations"),
    "city_competition": (pricing_sql.CITY_COMPETITION, "station_count"),
}


def _build_totals_sql(query: str, count_expr: str | None) -> str:
    total = f"coalesce(sum({count_expr}), 0)" if count_expr else "NULL"
    return f"count(*) AS row_count, {total}::BIGINT AS station_total FROM ({query})"


def _build_dashboard_query(
    selections: dict[str, str], sheets: dict[str, tuple[str, str]]
) -> str:
    return "WITH everything AS (FROM stations) " + " UNION ALL ".join(
        f"""(WITH stations AS (FROM everything WHERE {condition})
        SELECT '{selection}' AS selection, '{name}' AS sheet, {_build_totals_sql(*sheet)})"""
        for selection, condition in selections.items()
        for name, sheet in sheets.items()
    )


PUBLISH_SQL_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {_build_totals_sql(*report)}"
    for name, report in _REPORTS.items()
)

REFRESH_GROWTH_DASHBOARD = _build_dashboard_query(
    {
        "all": "true",
        "down": "NOT is_operational",
        "pairs": "operator = if(is_operational, 'Business Owner', 'Unknown')",
    },
    {
        "capacity_trend": (dashboards_sql.CAPACITY_TREND, "station_count"),
        "status_counts": (market_sql.STATUS_COUNTS, "station_count"),
        "operator_scorecard": (dashboards_sql.OPERATOR_SCORECARD, "station_count"),
        "cumulative_growth": (dashboards_sql.CUMULATIVE_GROWTH, "stations_added"),
    },
)

REFRESH_OPERATIONS_DASHBOARD = _build_dashboard_query(
    {
        "all": "true",
        "capital": "county = 'Budapest'",
        "always_open": f"{dashboards_sql.ALWAYS_OPEN} AND {dashboards_sql.PAYMENT} <> 'Unknown'",
    },
    {
        "postal_coverage": (dashboards_sql.POSTAL_COVERAGE, "station_count"),
        "accessibility_kpis": (
            dashboards_sql.ACCESSIBILITY_KPIS,
            "if(is_overall, station_count, 0)",
        ),
        "payment_by_operator": (dashboards_sql.PAYMENT_BY_OPERATOR, "station_count"),
        "availability_centroids": (
            dashboards_sql.AVAILABILITY_CENTROIDS,
            "station_count",
        ),
    },
)

REFRESH_PRICING_DASHBOARD = """
WITH bins AS (
    SELECT n::INT AS bin_no, (n * 28.3)::DOUBLE AS bin_start, count(station_id) AS station_count
    FROM range(-400, 400) numbers(n)
    LEFT JOIN stations ON ac_price_huf_kwh >= n * 28.3 AND ac_price_huf_kwh < (n + 1) * 28.3
    GROUP BY n
)
SELECT * FROM bins
QUALIFY bin_no BETWEEN min(bin_no) FILTER (station_count > 0) OVER ()
    AND max(bin_no) FILTER (station_count > 0) OVER ()
"""
